"""Keep the published clean panel current: add a delivery, rewrite only the dates that change.

The panel, its quarantine and the daily rollup are stored by date. A refresh reads the stored rows of
the delivered dates only, so its work follows the delivery and not the history.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.config import DEFAULT_PROVIDER, HOURLY_COLUMNS
from cirrus.operators import outlooks as O
from cirrus.operators import validation as V
from cirrus.plans.common import PANEL_CTES_SQL, load, run_folder
from cirrus.plans.quality import publish_rows
from cirrus.sources.sinks import days_of, read_days

DELIVERY_SINCE = datetime(2024, 12, 1, tzinfo=timezone.utc)
KEY = ["location_id", "observation_time"]


def judge_delivery(rows: DataFrame, published: DataFrame, removed: DataFrame) -> DataFrame:
    """Delivered rows with the reason why they stay out of the panel (NULL: they go in).

    The first write of an hour wins, whether it was published or rejected. Rows that an earlier run
    of the same delivery has already placed are left out.
    """
    order = Window.partitionBy(*KEY).orderBy("ingestion_time", *HOURLY_COLUMNS)
    first = rows.withColumn("_first", F.row_number().over(order) == 1)
    stored = published.select(*KEY, F.col("ingestion_time").alias("_published"))
    known = removed.select(*KEY).distinct().withColumn("_removed", F.lit(True))
    joined = first.join(stored, KEY, "left").join(known, KEY, "left")
    placed = F.col("_first") & F.coalesce(F.col("_published") == F.col("ingestion_time"), F.lit(False))
    is_new = F.col("_first") & F.col("_published").isNull() & F.col("_removed").isNull()
    failed = V.failed_columns()
    reason = F.when(~is_new, F.lit("duplicate")).when(
        F.size(failed) > 0, F.concat(F.lit("out_of_range:"), F.array_join(failed, ",")))
    return joined.filter(~placed).join(removed.select(*KEY, "ingestion_time"), [*KEY, "ingestion_time"], "left_anti") \
        .select(*rows.columns, reason.alias("reason"))


def _replace_days(rows: DataFrame, path: str) -> None:
    (rows.repartition("day", "location_id").sortWithinPartitions("day", "location_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def refresh_silver(spark: SparkSession, delivery: DataFrame, silver_dir: str,
                   provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Bring the silver layer in ``silver_dir`` up to date; return the row counts of the changed dates.

    The quarantine is written last, and everything before it gives the same files again, so a refresh
    that broke off can simply be repeated.
    """
    panel_path, quarantine_path, rollup_path = (os.path.join(silver_dir, p) for p in ("panel", "quarantine", "daily_rollup"))
    work = run_folder(spark, "silver-refresh")
    rows = V.provider_rows(delivery, provider).withColumn("day", F.to_date("observation_time"))
    panel_columns = [*KEY, *HOURLY_COLUMNS, "ingestion_time", "day"]
    schema = rows.select(*panel_columns).schema
    days = days_of(rows)
    judged = judge_delivery(rows, read_days(spark, panel_path, days, schema), read_days(spark, quarantine_path, days, schema))
    judged.write.parquet(f"{work}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{work}/judged")

    added = judged.filter(F.col("reason").isNull()).select(*panel_columns)
    changed = days_of(added)
    merged = read_days(spark, panel_path, changed, schema).select(*panel_columns).unionByName(added)
    merged.write.parquet(f"{work}/panel")
    merged = spark.read.schema(schema).parquet(f"{work}/panel")
    if changed:
        _replace_days(O.daily_rollup(merged), rollup_path)
        _replace_days(merged, panel_path)
    judged.filter(F.col("reason").isNotNull()).write.mode("append").partitionBy("day").parquet(quarantine_path)

    after = merged.groupBy("day").agg(F.count("*").alias("rows_after"))
    new = added.groupBy("day").agg(F.count("*").alias("rows_added"), F.count_distinct("location_id").alias("stations"))
    return after.join(new, "day").select(
        F.col("day").alias("date"), (F.col("rows_after") - F.col("rows_added")).alias("rows_before"), "rows_added",
        "rows_after", "stations")


def silver_refresh(spark: SparkSession, root: str, since: datetime = DELIVERY_SINCE, silver_dir: str | None = None) -> DataFrame:
    """Publish the observations ingested before ``since``, then refresh with those delivered from then on."""
    out = silver_dir or run_folder(spark, "silver")
    observations = load(spark, root, "observations")
    published = publish_rows(spark, observations.filter(F.col("ingestion_time") < F.lit(since)), out)
    _replace_days(O.daily_rollup(published), os.path.join(out, "daily_rollup"))
    return refresh_silver(spark, observations.filter(F.col("ingestion_time") >= F.lit(since)), out)


SILVER_REFRESH_SQL = f"""
WITH {PANEL_CTES_SQL},
p AS (SELECT CAST(observation_time AS DATE) AS date, location_id,
             ingestion_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AS added FROM panel)
SELECT date, count(*) FILTER (WHERE NOT added) AS rows_before, count(*) FILTER (WHERE added) AS rows_added,
  count(*) AS rows_after, count(DISTINCT location_id) FILTER (WHERE added) AS stations
FROM p GROUP BY 1 HAVING bool_or(added)
"""
