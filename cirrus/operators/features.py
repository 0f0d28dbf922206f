"""Per-row and per-series features over the clean panel.

Row features (calendar, physical, labels, regime, units) are plain projections. Series
features (lags, rolling statistics, tendencies) look up exact hours of the same station in one
chunked window, so a missing hour gives NULL instead of borrowing a neighbour's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.config import SCALED_COLUMNS
from cirrus.functions import codes as C
from cirrus.functions.derived import calendar_columns, filled_measures, physical_columns, unit_columns
from cirrus.operators.targets import values_at_offsets
from cirrus.operators.windows import chunk_window, finish, halo_chunks

KEY = ["location_id", "observation_time"]

TEMP_LAGS = (1, 3, 6, 12, 24, 48)
DAILY_LAG_COLUMNS = (("humidity", "relative_humidity_2m"), ("pressure", "pressure_msl"), ("wind", "wind_speed_10m"))
TENDENCY_STEPS = (1, 3, 6)
# (output prefix, source column, statistic, window hours)
ROLLING_SPECS = (
    ("temp_mean", "temperature_2m", "mean", 3),
    ("temp_mean", "temperature_2m", "mean", 6),
    ("temp_mean", "temperature_2m", "mean", 24),
    ("temp_std", "temperature_2m", "std", 6),
    ("temp_std", "temperature_2m", "std", 24),
    ("humidity_mean", "relative_humidity_2m", "mean", 6),
    ("humidity_mean", "relative_humidity_2m", "mean", 24),
    ("wind_mean", "wind_speed_10m", "mean", 6),
    ("wind_mean", "wind_speed_10m", "mean", 24),
)


def calendar_features(panel: DataFrame) -> DataFrame:
    cols = calendar_columns("observation_time")
    return panel.select(*KEY, *[c.alias(n) for n, c in cols.items()])


def physical_features(panel: DataFrame) -> DataFrame:
    return panel.select(*KEY, *[c.alias(n) for n, c in physical_columns().items()])


def weather_labels(panel: DataFrame) -> DataFrame:
    sector = C.compass_index("wind_direction_10m")
    return panel.select(
        *KEY,
        C.condition_label("weather_code").alias("condition"),
        C.condition_index("weather_code").alias("condition_index"),
        C.compass_label(sector).alias("sector"),
        sector.alias("sector_index"),
        C.rain_intensity("precipitation").alias("intensity"),
    )


def weather_regime(panel: DataFrame) -> DataFrame:
    return panel.select(*KEY, C.weather_regime("weather_code", "precipitation", "wind_speed_10m",
                                               "temperature_2m").alias("regime"))


def fill_measures(panel: DataFrame, display: bool = False) -> DataFrame:
    """The panel with measure fallbacks applied (see ``filled_measures``)."""
    return panel.withColumns(filled_measures(display))


def convert_units(panel: DataFrame) -> DataFrame:
    return panel.select(*KEY, *[c.alias(n) for n, c in unit_columns().items()])


def enrich_stations(panel: DataFrame, stations: DataFrame) -> DataFrame:
    """Coordinates and elevation of each row's station, 0.0 when unknown.

    The stations side is a small dimension; adaptive execution broadcasts it once its real
    size is known and falls back to a sort-merge join otherwise.
    """
    dims = stations.select("location_id", "latitude", "longitude", "elevation")
    joined = panel.select(*KEY).join(dims, "location_id", "left")
    return joined.select(*KEY, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                 for c in ("latitude", "longitude", "elevation")])


def lag_features(panel: DataFrame) -> DataFrame:
    lookups = [("temperature_2m", -k) for k in TEMP_LAGS] + [(src, -24) for _, src in DAILY_LAG_COLUMNS]
    wide, names = values_at_offsets(panel.select(*KEY, "temperature_2m", *[s for _, s in DAILY_LAG_COLUMNS]),
                                    lookups)
    cols = [F.col(names[("temperature_2m", -k)]).alias(f"temp_lag_{k}") for k in TEMP_LAGS]
    cols += [F.col(names[(src, -24)]).alias(f"{name}_lag_24") for name, src in DAILY_LAG_COLUMNS]
    return wide.select(*KEY, *cols)


def pressure_tendency(panel: DataFrame) -> DataFrame:
    wide, names = values_at_offsets(panel.select(*KEY, "pressure_msl"),
                                    [("pressure_msl", -k) for k in TENDENCY_STEPS])
    return wide.select(*KEY, *[(F.col("pressure_msl") - F.col(names[("pressure_msl", -k)])).alias(f"tendency_{k}")
                               for k in TENDENCY_STEPS])


def rolling_features(panel: DataFrame) -> DataFrame:
    """Trailing statistics over the previous n hours, defined only when all n are present."""
    sources = sorted({s for _, s, _, _ in ROLLING_SPECS})
    longest = max(n for *_, n in ROLLING_SPECS)
    chunked = halo_chunks(panel.select(*KEY, *sources), "observation_time", lookback=longest)
    w = chunk_window(["location_id"])
    cols = []
    for prefix, src, stat, n in ROLLING_SPECS:
        frame = w.rangeBetween(-n, -1)
        value = F.avg(src).over(frame) if stat == "mean" else F.stddev_samp(src).over(frame)
        complete = F.count(src).over(frame) == n
        cols.append(F.when(complete, value).alias(f"{prefix}_{n}"))
    return finish(chunked.select(*KEY, "_chunk", "_home", "_hour", *cols))


def standardize_stats(panel: DataFrame, split: DataFrame, columns=SCALED_COLUMNS) -> DataFrame:
    """Mean and population deviation of each column over training rows of all stations.

    A single grouped pass with partial aggregation; the result has one row per column and is
    small enough to broadcast back to the panel. A zero or undefined deviation is stored as 1.
    """
    train = panel.join(split.filter(F.col("split") == "train").select(*KEY), KEY, "left_semi")
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.when(F.col(f"{c}__std").isNull() | (F.col(f"{c}__std") == 0), F.lit(1.0))
                 .otherwise(F.col(f"{c}__std")).alias("std"))
        for c in columns])
    return wide.select(F.inline(rows))


def apply_standardize(panel: DataFrame, stats: DataFrame, columns=SCALED_COLUMNS) -> DataFrame:
    """Add ``s_<column>`` z-scores using a stats table with one row per column."""
    pivot = stats.agg(*[F.first(F.when(F.col("column_name") == c, F.struct("mean", "std")), ignorenulls=True)
                        .alias(f"_st_{c}") for c in columns])
    joined = panel.crossJoin(F.broadcast(pivot))
    scaled = [((F.col(c) - F.col(f"_st_{c}.mean")) / F.col(f"_st_{c}.std")).alias(f"s_{c}") for c in columns]
    return joined.select(*panel.columns, *scaled)
