"""Typed readers for the stored tables.

Every table is read with an explicit schema so that a job never depends on schema inference,
and Catalyst can push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cirrus.config import HOURLY_COLUMNS, MEASURES
from cirrus.session import scratch_path

_TS = T.TimestampType()
_D = T.DoubleType()
_S = T.StringType()


def _measure_fields() -> list[T.StructField]:
    return [T.StructField(m, _D) for m in MEASURES] + [T.StructField("weather_code", T.LongType())]


SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType([
        T.StructField("location_id", _S), T.StructField("name", _S),
        T.StructField("latitude", _D), T.StructField("longitude", _D), T.StructField("elevation", _D),
        T.StructField("timezone", _S), T.StructField("created_at", _TS),
    ]),
    "observations": T.StructType(
        [T.StructField("location_id", _S), T.StructField("provider", _S), T.StructField("observation_time", _TS)]
        + _measure_fields() + [T.StructField("ingestion_time", _TS)]
    ),
    "forecasts": T.StructType(
        [T.StructField("location_id", _S), T.StructField("provider", _S), T.StructField("request_id", _S),
         T.StructField("fetched_at", _TS), T.StructField("issue_time", _TS), T.StructField("valid_time", _TS),
         T.StructField("lead_time_hours", _D)]
        + _measure_fields()
    ),
    "payloads": T.StructType([
        T.StructField("payload_id", T.LongType()), T.StructField("location_id", _S), T.StructField("provider", _S),
        T.StructField("kind", _S), T.StructField("request_id", _S), T.StructField("fetched_at", _TS),
        T.StructField("landed_at", _TS), T.StructField("body", _S),
    ]),
    "predictions": T.StructType([
        T.StructField("prediction_id", T.LongType()), T.StructField("request_id", _S),
        T.StructField("model_version_id", _S), T.StructField("location_id", _S), T.StructField("task", _S),
        T.StructField("horizon_hours", T.IntegerType()), T.StructField("issue_time", _TS),
        T.StructField("valid_time", _TS), T.StructField("prediction", _D), T.StructField("probability", _D),
        T.StructField("label", _S), T.StructField("p10", _D), T.StructField("p50", _D), T.StructField("p90", _D),
        T.StructField("created_at", _TS),
    ]),
    "model_versions": T.StructType([
        T.StructField("version_id", _S), T.StructField("model_name", _S), T.StructField("task", _S),
        T.StructField("horizon_hours", T.IntegerType()), T.StructField("location_id", _S),
        T.StructField("stage", _S), T.StructField("training_run_id", _S), T.StructField("artifact_path", _S),
        T.StructField("metrics", T.MapType(_S, _D)), T.StructField("created_at", _TS),
    ]),
    "deployments": T.StructType([
        T.StructField("deployment_id", T.LongType()), T.StructField("model_version_id", _S),
        T.StructField("task", _S), T.StructField("horizon_hours", T.IntegerType()),
        T.StructField("location_id", _S), T.StructField("action", _S), T.StructField("actor", _S),
        T.StructField("created_at", _TS),
    ]),
    "training_runs": T.StructType([
        T.StructField("run_id", _S), T.StructField("model_name", _S), T.StructField("task", _S),
        T.StructField("horizon_hours", T.IntegerType()), T.StructField("dataset_version_id", _S),
        T.StructField("feature_version_id", _S), T.StructField("hyperparameters", T.MapType(_S, _S)),
        T.StructField("metrics", T.MapType(_S, _D)), T.StructField("seed", T.IntegerType()),
        T.StructField("duration_seconds", _D), T.StructField("git_commit", _S), T.StructField("created_at", _TS),
    ]),
    "alert_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("alert_type", _S), T.StructField("severity", _S),
        T.StructField("scope", _S), T.StructField("message", _S), T.StructField("recommendation", _S),
        T.StructField("requested_at", _TS),
    ]),
    "alert_actions": T.StructType([
        T.StructField("action_id", T.LongType()), T.StructField("alert_request_id", T.LongType()),
        T.StructField("action", _S), T.StructField("actor", _S), T.StructField("acted_at", _TS),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table below ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def hourly_columns() -> tuple[str, ...]:
    return HOURLY_COLUMNS


def stored_path(df: DataFrame, name: str, options: dict[str, int] | None = None) -> str:
    """Where ``df`` was written as Parquet, below the shared checkpoint folder. ``options`` are those of the writer."""
    path = scratch_path(df.sparkSession, "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.options(**(options or {})).parquet(path)
    return path


def stored(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """``df`` written by ``stored_path`` and read back, so that each later reader takes only the columns it needs."""
    return df.sparkSession.read.parquet(stored_path(df, name, options))
