"""Which features live scoring would have lacked because the hours behind them arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.operators.features import DAILY_LAG_COLUMNS, ROLLING_SPECS, TEMP_LAGS
from cirrus.operators.windows import chunk_window, finish, halo_chunks

# (feature, source column, first and last hour before the row that it needs)
NEEDED_HOURS = (
    *((f"temp_lag_{k}", "temperature_2m", k, k) for k in TEMP_LAGS),
    *((f"{name}_lag_24", source, 24, 24) for name, source in DAILY_LAG_COLUMNS),
    *((f"{prefix}_{n}", source, n, 1) for prefix, source, _, n in ROLLING_SPECS),
)


def serving_gaps(panel: DataFrame) -> DataFrame:
    """Per station and lag or rolling feature: hours known in training, and in live scoring.

    A feature is known once every hour it needs has a value. Live scoring also needs all of them
    to have arrived no later than the row itself.
    """
    sources = sorted({source for _, source, _, _ in NEEDED_HOURS})
    longest = max(first for _, _, first, _ in NEEDED_HOURS)
    chunked = halo_chunks(panel.select("location_id", "observation_time", "ingestion_time", *sources), "observation_time",
                          lookback=longest)
    window = chunk_window(["location_id"])
    arrived = []
    for feature, source, first, last in NEEDED_HOURS:
        frame = window.rangeBetween(-first, -last)
        complete = F.count(source).over(frame) == first - last + 1
        arrived.append(F.when(complete, F.max("ingestion_time").over(frame)).alias(feature))
    rows = finish(chunked.select("location_id", "ingestion_time", "_chunk", "_home", "_hour", *arrived))
    counts = rows.groupBy("location_id").agg(*[
        F.struct(F.count(f).alias("training_hours"), F.count_if(F.col(f) <= F.col("ingestion_time")).alias("serving_hours"))
        .alias(f) for f, *_ in NEEDED_HOURS])
    listed = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}.training_hours"), F.col(f"{f}.serving_hours"))
                       for f, *_ in NEEDED_HOURS])
    return counts.select("location_id", F.inline(listed)).withColumn(
        "missing_share", 1 - F.try_divide("serving_hours", "training_hours"))
