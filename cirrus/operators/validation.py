"""Observation validation: dedupe, physical ranges, gaps, missingness and the clean panel.

The clean panel (one row per station and hour of one provider, NaN read as NULL, out-of-range
rows removed) is the input of every feature, target and summary job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.config import (
    DEFAULT_PROVIDER,
    HOURLY_COLUMNS,
    MAX_GAP_HOURS,
    MAX_MISSING_FRACTION,
    MEASURES,
    VALID_RANGES,
)
from cirrus.functions.codes import nan_to_null
from cirrus.functions.derived import hours_between
from cirrus.operators.windows import previous_time

OBS_KEY = ("location_id", "observation_time")


def conform_observations(df: DataFrame) -> DataFrame:
    """Canonical hourly columns with NaN read as NULL; absent measures become typed NULLs."""
    cols = []
    for m in MEASURES:
        cols.append(nan_to_null(F.col(m)).alias(m) if m in df.columns else F.lit(None).cast("double").alias(m))
    code = F.col("weather_code").cast("long") if "weather_code" in df.columns else F.lit(None).cast("long")
    keep = [c for c in df.columns if c not in HOURLY_COLUMNS]
    return df.select(*keep, *cols, code.alias("weather_code"))


def out_of_range(column: str, lo: float, hi: float) -> Column:
    """True when a non-NULL value lies outside the inclusive range."""
    c = F.col(column)
    return F.coalesce(~c.between(lo, hi), F.lit(False))


def failed_columns() -> Column:
    """Measures outside their range, in range-table order (empty when the row is accepted)."""
    flagged = [F.when(out_of_range(c, lo, hi), F.lit(c)) for c, lo, hi in VALID_RANGES]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def any_out_of_range() -> Column:
    expr = F.lit(False)
    for c, lo, hi in VALID_RANGES:
        expr = expr | out_of_range(c, lo, hi)
    return expr


def first_write(df: DataFrame, keys: Sequence[str], with_deliveries: bool = False) -> DataFrame:
    """One row per key: the earliest ``ingestion_time`` wins (first write wins).

    A grouped ``min`` over a struct led by ``ingestion_time`` keeps a whole row with partial
    (map-side) aggregation; the remaining struct fields make ties deterministic. The key
    includes the hour, so the shuffle is spread evenly whatever the station skew.
    """
    payload = [c for c in df.columns if c not in keys and c != "ingestion_time"]
    row = F.struct(F.col("ingestion_time"), *[F.col(c) for c in payload])
    aggs = [F.min(row).alias("_r")]
    if with_deliveries:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_r.{c}").alias(c) for c in payload]
    cols.append(F.col("_r.ingestion_time").alias("ingestion_time"))
    if with_deliveries:
        cols.append(F.col("deliveries"))
    return out.select(*cols)


def provider_rows(observations: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """One provider's observations, conformed; the filter is pushed into the scan."""
    rows = observations.filter(F.col("provider") == provider).drop("provider")
    return conform_observations(rows)


def deduped_rows(observations: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """One provider, NaN as NULL, one row per (station, hour): the first write."""
    return first_write(provider_rows(observations, provider), OBS_KEY)


def clean_panel(observations: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """The clean silver panel: deduplicated, in-range rows of one provider."""
    deduped = deduped_rows(observations, provider)
    panel = deduped.filter(~any_out_of_range())
    order = ["location_id", "observation_time", *HOURLY_COLUMNS, "ingestion_time"]
    return panel.select(*order)


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """Collapse re-delivered observations of all providers to the first write per key."""
    rows = conform_observations(observations)
    out = first_write(rows, ("location_id", "provider", "observation_time"), with_deliveries=True)
    order = ["location_id", "provider", "observation_time", *HOURLY_COLUMNS, "ingestion_time", "deliveries"]
    return out.select(*order)


def range_filter(observations: DataFrame) -> DataFrame:
    """Every observation row with the measures outside their ranges and an accepted flag."""
    rows = conform_observations(observations)
    failed = failed_columns()
    return rows.select(
        "location_id", "provider", "observation_time", "ingestion_time",
        failed.alias("failed_columns"), (F.size(failed) == 0).alias("accepted"),
    )


def quarantine(observations: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Rows removed by validation with the reason: later duplicates and out-of-range rows."""
    rows = provider_rows(observations, provider)
    kept = first_write(rows, OBS_KEY).select(
        *OBS_KEY, F.col("ingestion_time").alias("_kept_at"),
        F.struct(*[F.col(c) for c in HOURLY_COLUMNS]).alias("_kept_row"))
    joined = rows.join(kept, on=list(OBS_KEY), how="inner")
    is_kept = (F.col("ingestion_time") == F.col("_kept_at")) & (
        F.struct(*[F.col(c) for c in HOURLY_COLUMNS]).eqNullSafe(F.col("_kept_row")))
    # Exact copies of the kept row are duplicates too; keep a single survivor per key.
    from pyspark.sql import Window

    w = Window.partitionBy(*OBS_KEY).orderBy(F.col("ingestion_time"), *[F.col(c) for c in HOURLY_COLUMNS])
    ranked = joined.withColumn("_is_kept", is_kept & (F.row_number().over(w) == 1))
    failed = failed_columns()
    reason = (F.when(~F.col("_is_kept"), F.lit("duplicate"))
              .when(F.size(failed) > 0, F.concat(F.lit("out_of_range:"), F.array_join(failed, ","))))
    return ranked.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop(
        "_kept_at", "_kept_row", "_is_kept")


def null_share(columns: Sequence[str]) -> Column:
    """Per-row share of NULL values among ``columns``."""
    total = sum((F.col(c).isNull().cast("double") for c in columns), F.lit(0.0))
    return total / len(columns)


def detect_gaps(observations: DataFrame, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """Consecutive distinct observation hours per station and provider further apart than the limit."""
    times = observations.select("location_id", "provider", "observation_time").distinct()
    with_prev = previous_time(times, ("location_id", "provider"), "observation_time", "gap_start")
    gap = hours_between(F.col("observation_time"), F.col("gap_start"))
    return with_prev.filter(F.col("gap_start").isNotNull() & (gap > max_gap_hours)).select(
        "location_id", "provider", "gap_start", F.col("observation_time").alias("gap_end"),
        gap.alias("gap_hours"))


def validation_report(observations: DataFrame, provider: str = DEFAULT_PROVIDER,
                      max_gap_hours: float = MAX_GAP_HOURS,
                      max_missing: float = MAX_MISSING_FRACTION) -> DataFrame:
    """Per station: rows in and out, duplicates, rejections, gaps, missingness and the verdict."""
    rows = provider_rows(observations, provider)
    rows_in = rows.groupBy("location_id").agg(F.count(F.lit(1)).alias("rows_in"))
    deduped = first_write(rows, OBS_KEY)
    ranged = [c for c, _, _ in VALID_RANGES]
    per_station = deduped.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("_deduped"),
        F.count_if(any_out_of_range()).alias("_out_of_range"),
        F.avg(null_share(ranged)).alias("missing_fraction"),
    )
    gaps = detect_gaps(deduped.withColumn("provider", F.lit(provider)), max_gap_hours) \
        .groupBy("location_id").agg(F.count(F.lit(1)).alias("gap_count"))
    out = (rows_in.join(per_station, "location_id", "left").join(gaps, "location_id", "left")
           .withColumn("gap_count", F.coalesce(F.col("gap_count"), F.lit(0)).cast("long")))
    duplicates = F.col("rows_in") - F.col("_deduped")
    rejected = duplicates + F.col("_out_of_range")
    issues = (F.col("gap_count") > 0).cast("int") + (F.col("missing_fraction") > max_missing).cast("int")
    return out.select(
        "location_id", "rows_in", duplicates.alias("duplicate_rows"), rejected.alias("rejected_rows"),
        (F.col("rows_in") - rejected).alias("rows_out"), "gap_count", "missing_fraction",
        issues.cast("int").alias("issues"), (issues == 0).alias("passed"),
    )


def missingness(observations: DataFrame, provider: str = DEFAULT_PROVIDER,
                max_missing: float = MAX_MISSING_FRACTION) -> DataFrame:
    """Per station and measure the NULL share, plus the station's mean share against the limit."""
    deduped = deduped_rows(observations, provider)
    measures = list(HOURLY_COLUMNS)
    aggs = [F.avg(F.col(m).isNull().cast("double")).alias(m) for m in measures]
    per_station = deduped.groupBy("location_id").agg(*aggs)
    station_fraction = sum((F.col(m) for m in MEASURES), F.lit(0.0)) / len(MEASURES)
    with_station = per_station.withColumn("station_fraction", station_fraction)
    stack = ", ".join(f"'{m}', `{m}`" for m in measures)
    long = with_station.selectExpr(
        "location_id", "station_fraction", f"stack({len(measures)}, {stack}) as (measure, null_fraction)")
    return long.select(
        "location_id", "measure", F.col("null_fraction").cast("double").alias("null_fraction"),
        "station_fraction", (F.col("station_fraction") > max_missing).alias("over_limit"))


def quality_scorecard(observations: DataFrame, provider: str = DEFAULT_PROVIDER,
                      timely_hours: float = 3.0) -> DataFrame:
    """Per station completeness, validity and timeliness of the deduplicated feed."""
    deduped = deduped_rows(observations, provider)
    delay = hours_between(F.col("ingestion_time"), F.col("observation_time"))
    return deduped.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.lit(1.0) - F.avg(null_share(MEASURES))).alias("completeness"),
        F.avg((~any_out_of_range()).cast("double")).alias("validity"),
        F.avg((delay < timely_hours).cast("double")).alias("timeliness"),
        F.max("ingestion_time").alias("last_ingested"),
    )
