"""Shared loaders and DuckDB SQL fragments used by the query jobs and their reference SQL.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the stored tables.
The SQL fragments build the same clean panel in DuckDB so that reference SQL for a job can be
written against the raw tables registered as views under their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cirrus.config import DEFAULT_PROVIDER, HOURLY_COLUMNS, MEASURES, VALID_RANGES
from cirrus.operators.validation import clean_panel
from cirrus.session import apply_runtime_conf, checkpoint_dir, scratch_path
from cirrus.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table below ``root`` with the library's session settings applied."""
    apply_runtime_conf(spark)
    return read_table(spark, root, name)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, below the shared checkpoint folder."""
    return scratch_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def panel(spark: SparkSession, root: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """The clean panel of one provider read from the stored observations."""
    return clean_panel(load(spark, root, "observations"), provider)


def shared_panel(spark: SparkSession, root: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """The clean panel computed once and written to the shared checkpoint folder.

    For jobs that read the panel several times (splits, scaling, features, drift sides): the
    dedupe and range check run once, and every later reference reads the written rows instead
    of recomputing them, which also cuts the lineage a lost executor would replay.
    """
    checkpoint_dir(spark)
    return panel(spark, root, provider).checkpoint()


def _nan_null(c: str) -> str:
    # By its text: DuckDB 2.0 lets some stored NaN values pass isnan() and comparisons.
    return f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN NULL ELSE {c} END AS {c}"


def _range_violation() -> str:
    return " OR ".join(f"coalesce({c} NOT BETWEEN {lo} AND {hi}, false)" for c, lo, hi in VALID_RANGES)


_MEASURE_SELECT = ",\n    ".join(_nan_null(m) for m in MEASURES)
_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in HOURLY_COLUMNS)
RANGE_VIOLATION_SQL = _range_violation()

# DuckDB CTEs: `conformed` (one provider, NaN as NULL), `deduped` (first write per station
# and hour) and `panel` (deduped rows within the physical ranges).
PANEL_CTES_SQL = f"""
conformed AS (
  SELECT location_id, observation_time,
    {_MEASURE_SELECT},
    weather_code, ingestion_time
  FROM observations WHERE provider = '{DEFAULT_PROVIDER}'
),
deduped AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, observation_time
                                 ORDER BY ingestion_time, {_TIE_BREAK}) AS _rn
    FROM conformed) WHERE _rn = 1
),
panel AS (
  SELECT * FROM deduped WHERE NOT ({RANGE_VIOLATION_SQL})
)"""
