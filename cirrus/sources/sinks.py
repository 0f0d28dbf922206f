"""Idempotent appends to Parquet tables.

Parquet has no MERGE, so every stored table is append-only with one writer: rows whose key is
already stored are removed with an anti-join before the append, which makes a replayed batch
(after a failure or a restart) add nothing. Counts of real inserts are observed during the
write itself, not by a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def days_of(rows: DataFrame) -> list[date]:
    """The different values of ``day``: at most one per calendar day, so few enough for a filter."""
    return [r.day for r in rows.select("day").distinct().collect() if r.day is not None]


def read_days(spark: SparkSession, path: str, days: Sequence[date], schema: T.StructType) -> DataFrame:
    """Rows of some days of a table stored by ``day``; other days' files are not opened."""
    stored = read_if_exists(spark, path, schema)
    if stored is None or not days:
        return spark.createDataFrame([], schema)
    return stored.filter(F.col("day").isin(*days))


def append_absent_by_day(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str], time: str,
                         existing: DataFrame | None = None) -> int:
    """``append_absent`` for a table stored by the date of ``time``, which is part of ``key``.

    Only the dates that ``rows`` touch are read, so an append costs the same however long the
    stored history is. ``existing`` is read within those dates' bounds.
    """
    rows = rows.withColumn("day", F.to_date(time)).persist()
    try:
        days = days_of(rows)
        new = rows.join(read_days(spark, path, days, rows.schema).select(*key), list(key), "left_anti")
        if existing is not None and days:
            end = max(days) + timedelta(days=1)
            within = existing.filter((F.col(time) >= F.lit(min(days)).cast("timestamp")) & (F.col(time) < F.lit(end).cast("timestamp")))
            new = new.join(within.select(*key), list(key), "left_anti")
        counter = Observation()
        new.observe(counter, F.count(F.lit(1)).alias("inserted")).write.mode("append").partitionBy("day").parquet(path)
        return int(counter.get.get("inserted", 0))
    finally:
        rows.unpersist()


def append_absent(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str],
                  partition_by: Sequence[str] = (), existing: DataFrame | None = None) -> int:
    """Append the rows whose key is absent from the table at ``path``; return how many were added.

    ``existing`` adds another table whose keys also count as stored (for example the original
    table a stream started from).
    """
    stored = read_if_exists(spark, path, rows.schema)
    new = rows
    for table in (stored, existing):
        if table is not None:
            new = new.join(table.select(*key).distinct(), list(key), "left_anti")
    counter = Observation()
    observed = new.observe(counter, F.count(F.lit(1)).alias("inserted"))
    writer = observed.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(counter.get.get("inserted", 0))


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Plain append for event logs whose rows are new by construction."""
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
