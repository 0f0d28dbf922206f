"""Validation jobs over the stored observations, with reference SQL for DuckDB."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.config import DEFAULT_PROVIDER, HOURLY_COLUMNS, MEASURES, VALID_RANGES
from cirrus.operators import validation as V
from cirrus.operators.arrivals import NEEDED_HOURS, serving_gaps
from cirrus.plans.common import PANEL_CTES_SQL, RANGE_VIOLATION_SQL, load, panel
from cirrus.session import scratch_path


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    """The clean silver panel of the reanalysis feed."""
    return panel(spark, root)


class ValidationFailed(RuntimeError):
    """Raised in strict mode when a station has a validation issue."""


def publish_silver(spark: SparkSession, root: str, out_dir: str, provider: str = DEFAULT_PROVIDER,
                   strict: bool = False) -> DataFrame:
    """Validate and write the silver layer: panel by date, quarantine with reasons, report.

    In strict mode the job fails before writing the panel when any station has an issue.
    Returns the written panel read back from storage.
    """
    return publish_rows(spark, load(spark, root, "observations"), out_dir, provider, strict)


def publish_rows(spark: SparkSession, observations: DataFrame, out_dir: str, provider: str = DEFAULT_PROVIDER,
                 strict: bool = False) -> DataFrame:
    """``publish_silver`` for given observation rows."""
    report = V.validation_report(observations, provider)
    report_path = os.path.join(out_dir, "validation_report")
    report.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    if strict:
        failing = report.filter(~F.col("passed")).limit(1).count()
        if failing:
            raise ValidationFailed("validation found issues; see the validation report")
    removed = V.quarantine(observations, provider).withColumn("day", F.to_date("observation_time"))
    removed.write.mode("overwrite").partitionBy("day").parquet(os.path.join(out_dir, "quarantine"))
    silver = V.clean_panel(observations, provider).withColumn("day", F.to_date("observation_time"))
    panel_path = os.path.join(out_dir, "panel")
    # Spread each day over many writers (by station), sorted so files prune well by station and time.
    (silver.repartition("day", "location_id").sortWithinPartitions("day", "location_id", "observation_time")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("day").parquet(panel_path))
    return spark.read.schema(silver.schema).parquet(panel_path)


def silver_days(spark: SparkSession, root: str) -> DataFrame:
    """Publish the silver layer to a new shared folder and count, per date, what went in and out."""
    out_dir = scratch_path(spark, f"silver-{uuid.uuid4().hex}")
    published = publish_silver(spark, root, out_dir).select(
        F.to_date("observation_time").alias("date"), "location_id", F.lit("published").alias("fate"))
    removed = spark.read.parquet(os.path.join(out_dir, "quarantine")).select(
        F.to_date("observation_time").alias("date"), "location_id", F.col("reason").alias("fate"))
    is_published, is_repeat = F.col("fate") == "published", F.col("fate") == "duplicate"
    return published.unionByName(removed).groupBy("date").agg(
        F.count("*").alias("rows_in"), F.count_if(is_repeat).alias("duplicate_rows"),
        F.count_if(~is_published & ~is_repeat).alias("out_of_range_rows"), F.count_if(is_published).alias("rows_out"),
        F.count_distinct(F.when(is_published, F.col("location_id"))).alias("stations"))


def validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows that validation removes, each with its reason (duplicate or out of range)."""
    rows = V.quarantine(load(spark, root, "observations"))
    return rows.select("location_id", "observation_time", "ingestion_time", "reason")


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per station rows in and out, duplicates, rejects, gaps, missingness and verdict."""
    return V.validation_report(load(spark, root, "observations"))


def serving_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """How often each lag and rolling feature would have been missing in live scoring, per station."""
    return serving_gaps(panel(spark, root))


_GAP_FEATURES = " UNION ALL ".join(
    f"""SELECT p.location_id, '{feature}' AS feature, p.ingestion_time,
  (SELECT CASE WHEN count(b.{source}) = {first - last + 1} THEN max(b.ingestion_time) END FROM panel b
   WHERE b.location_id = p.location_id AND b.observation_time >= p.observation_time - INTERVAL {first} HOUR
     AND b.observation_time <= p.observation_time - INTERVAL {last} HOUR) AS arrived
FROM panel p""" for feature, source, first, last in NEEDED_HOURS)

SERVING_GAP_AUDIT_SQL = f"""
WITH {PANEL_CTES_SQL},
f AS ({_GAP_FEATURES})
SELECT location_id, feature, count(arrived) AS training_hours,
  count(*) FILTER (WHERE arrived <= ingestion_time) AS serving_hours,
  CASE WHEN count(arrived) > 0 THEN 1 - count(*) FILTER (WHERE arrived <= ingestion_time) / count(arrived) END AS missing_share
FROM f GROUP BY 1, 2
"""


def missingness(spark: SparkSession, root: str) -> DataFrame:
    """Per station and measure the NULL share, and the station's mean share."""
    return V.missingness(load(spark, root, "observations"))


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per station completeness, validity and timeliness of the feed."""
    return V.quality_scorecard(load(spark, root, "observations"))


def detect_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps longer than a day between consecutive observation hours."""
    return V.detect_gaps(load(spark, root, "observations"))


def range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every observation row with its out-of-range measures."""
    return V.range_filter(load(spark, root, "observations"))


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """One observation per station, provider and hour: the first write."""
    return V.dedupe_observations(load(spark, root, "observations"))


_COLS = ", ".join(["location_id", "observation_time", *HOURLY_COLUMNS, "ingestion_time"])

VALIDATE_OBSERVATIONS_SQL = f"WITH {PANEL_CTES_SQL}\nSELECT {_COLS} FROM panel"

_NULL_SHARE = " + ".join(f"CAST({c} IS NULL AS DOUBLE)" for c, _, _ in VALID_RANGES)
_MEASURE_NULL_SHARE = " + ".join(f"CAST({c} IS NULL AS DOUBLE)" for c in MEASURES)

DETECT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT location_id, provider, observation_time FROM observations),
p AS (SELECT *, lag(observation_time) OVER (PARTITION BY location_id, provider ORDER BY observation_time) AS prev
      FROM t)
SELECT location_id, provider, prev AS gap_start, observation_time AS gap_end,
       (epoch_us(observation_time) - epoch_us(prev)) / 3600000000.0 AS gap_hours
FROM p WHERE prev IS NOT NULL AND (epoch_us(observation_time) - epoch_us(prev)) / 3600000000.0 > 24
"""

VALIDATION_REPORT_SQL = f"""
WITH {PANEL_CTES_SQL},
rows_in AS (SELECT location_id, count(*) AS rows_in FROM conformed GROUP BY 1),
d AS (SELECT location_id, count(*) AS n_dedup,
             count(*) FILTER (WHERE {RANGE_VIOLATION_SQL}) AS n_bad,
             avg(({_NULL_SHARE}) / {len(VALID_RANGES)}) AS missing_fraction
      FROM deduped GROUP BY 1),
p AS (SELECT location_id, observation_time,
             lag(observation_time) OVER (PARTITION BY location_id ORDER BY observation_time) AS prev FROM deduped),
g AS (SELECT location_id, count(*) FILTER (
        WHERE prev IS NOT NULL AND (epoch_us(observation_time) - epoch_us(prev)) / 3600000000.0 > 24) AS gap_count
      FROM p GROUP BY 1)
SELECT r.location_id, r.rows_in, r.rows_in - d.n_dedup AS duplicate_rows,
       r.rows_in - d.n_dedup + d.n_bad AS rejected_rows, d.n_dedup - d.n_bad AS rows_out,
       coalesce(g.gap_count, 0) AS gap_count, d.missing_fraction,
       CAST((coalesce(g.gap_count, 0) > 0) AS INTEGER) + CAST((d.missing_fraction > 0.5) AS INTEGER) AS issues,
       (coalesce(g.gap_count, 0) = 0 AND NOT d.missing_fraction > 0.5) AS passed
FROM rows_in r JOIN d USING (location_id) LEFT JOIN g USING (location_id)
"""

_STACK = " UNION ALL ".join(
    f"SELECT location_id, '{m}' AS measure, avg(CAST({m} IS NULL AS DOUBLE)) AS null_fraction FROM deduped GROUP BY 1"
    for m in HOURLY_COLUMNS)

MISSINGNESS_SQL = f"""
WITH {PANEL_CTES_SQL},
s AS (SELECT location_id, avg(({_MEASURE_NULL_SHARE}) / {len(MEASURES)}) AS station_fraction
      FROM deduped GROUP BY 1),
m AS ({_STACK})
SELECT m.location_id, m.measure, m.null_fraction, s.station_fraction, s.station_fraction > 0.5 AS over_limit
FROM m JOIN s USING (location_id)
"""

QUALITY_SCORECARD_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT location_id, count(*) AS row_count,
       1 - avg(({_MEASURE_NULL_SHARE}) / {len(MEASURES)}) AS completeness,
       avg(CAST(NOT ({RANGE_VIOLATION_SQL}) AS DOUBLE)) AS validity,
       avg(CAST((epoch_us(ingestion_time) - epoch_us(observation_time)) / 3600000000.0 < 3 AS DOUBLE)) AS timeliness,
       max(ingestion_time) AS last_ingested
FROM deduped GROUP BY 1
"""

_FAILED = ", ".join(
    f"CASE WHEN coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END NOT BETWEEN {lo} AND {hi}, false) "
    f"THEN '{c}' END" for c, lo, hi in VALID_RANGES)

RANGE_FILTER_SQL = f"""
WITH f AS (
  SELECT location_id, provider, observation_time, ingestion_time,
         list_filter([{_FAILED}], lambda x: x IS NOT NULL) AS failed_columns
  FROM observations)
SELECT *, len(failed_columns) = 0 AS accepted FROM f
"""

_ALL_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in HOURLY_COLUMNS)
_CONFORMED_ALL = ",\n    ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES)

DEDUPE_OBSERVATIONS_SQL = f"""
WITH c AS (
  SELECT location_id, provider, observation_time, {_CONFORMED_ALL}, weather_code, ingestion_time FROM observations),
r AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, provider, observation_time
                               ORDER BY ingestion_time, {_ALL_TIE}) AS _rn,
            count(*) OVER (PARTITION BY location_id, provider, observation_time) AS deliveries
  FROM c)
SELECT * EXCLUDE (_rn) FROM r WHERE _rn = 1
"""
