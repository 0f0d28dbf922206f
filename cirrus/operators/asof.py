"""Backward as-of join of provider forecasts onto the clean panel.

For a panel hour t the candidates are forecast rows of the same station with
``valid_time <= t`` and ``issue_time <= t``; the greatest valid time wins, then the greatest
issue time. A forecast row becomes eligible at ``e = greatest(valid_time, issue_time)``, so the
answer is the running maximum of ``struct(valid_time, issue_time, ...)`` over rows with
``e <= t``. Carrying the whole struct keeps a NULL measure NULL instead of filling it from an
older forecast.

The running maximum is a two-level prefix scan, so a station with a huge forecast history is
never sorted in one task: per (station, time chunk) a maximum, a small window over chunk
maxima, and a window inside each chunk over that chunk's forecast and panel rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrus.config import FORECAST_PROVIDER, PROVIDER_MEASURES
from cirrus.functions.derived import hour_index
from cirrus.operators.outlooks import forecast_hours
from cirrus.operators.windows import DEFAULT_CHUNK_HOURS

PROVIDER_COLUMNS = ["provider_issue_time", "provider_valid_time", "provider_lead_hours",
                    *[f"provider_{m}" for m in PROVIDER_MEASURES]]


def asof_provider_forecast(panel: DataFrame, forecasts: DataFrame, provider: str = FORECAST_PROVIDER,
                           chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    fc = forecast_hours(forecasts, None, None, provider, columns=PROVIDER_MEASURES)
    payload = F.struct(
        F.col("valid_time").alias("v"), F.col("issue_time").alias("i"), F.col("lead_time_hours").alias("lead"),
        *[F.col(m).alias(m) for m in PROVIDER_MEASURES])
    eligible_at = F.greatest("valid_time", "issue_time")
    events = fc.select("location_id", eligible_at.alias("_t"), F.lit(0).alias("_kind"), payload.alias("_s"))
    rows = panel.select("location_id", F.col("observation_time").alias("_t"), F.lit(1).alias("_kind"),
                        F.lit(None).cast(events.schema["_s"].dataType).alias("_s"))
    both = events.unionByName(rows).withColumn("_c", F.floor(hour_index("_t") / chunk_hours).cast("long"))

    summary = both.groupBy("location_id", "_c").agg(F.max("_s").alias("_cmax"))
    carry_w = Window.partitionBy("location_id").orderBy("_c").rangeBetween(Window.unboundedPreceding, -1)
    carry = summary.select("location_id", "_c", F.max("_cmax").over(carry_w).alias("_carry"))

    inner_w = Window.partitionBy("location_id", "_c").orderBy("_t", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.withColumn("_within", F.max("_s").over(inner_w)).filter(F.col("_kind") == 1)
    best = F.greatest(F.col("_within"), F.col("_carry"))
    out = running.join(carry, ["location_id", "_c"], "left").withColumn("_b", best)
    return out.select(
        "location_id", F.col("_t").alias("observation_time"),
        F.col("_b.i").alias("provider_issue_time"), F.col("_b.v").alias("provider_valid_time"),
        F.col("_b.lead").alias("provider_lead_hours"),
        *[F.col(f"_b.{m}").alias(f"provider_{m}") for m in PROVIDER_MEASURES])
