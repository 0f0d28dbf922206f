"""Current header per forecast run, kept while fetches and re-fetches stream in.

A fetch shows up as rows of the forecast table, as a landed payload, or as both. The running
aggregate of each run (its set of request ids, first and last fetch) is Spark's own checkpointed
streaming state. Every batch appends the runs it changed. Since these values only ever grow
towards the final header, the stored updates can be merged in any order and any number of times,
so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.sources import payloads as PL
from cirrus.sources.sinks import append_rows

RUN_KEY = ["location_id", "provider", "issue_time"]


def fetches(forecasts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every sighting of a forecast request, with the run it belongs to."""
    columns = [*RUN_KEY, "request_id", "fetched_at"]
    accepted = PL.parse_hourly_blocks(payloads.filter(F.col("kind") == "forecast")).filter(F.col("reject_reason").isNull())
    landed = accepted.withColumn("issue_time", F.date_trunc("hour", "fetched_at"))
    return forecasts.select(*columns).unionByName(landed.select(*columns))


def run_header_stream(forecasts: DataFrame, payloads: DataFrame, updates: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append the new state of every run that a batch of fetches touches to the table at ``updates``."""
    headers = fetches(forecasts, payloads).groupBy(*RUN_KEY).agg(
        F.max(F.struct("fetched_at", "request_id")).alias("latest"),
        F.size(F.collect_set("request_id")).cast("long").alias("fetches"), F.min("fetched_at").alias("first_fetch"))
    rows = headers.select(*RUN_KEY, "latest.request_id", "fetches", "first_fetch",
                          F.col("latest.fetched_at").alias("last_fetch"))

    def store(batch: DataFrame, _epoch: int) -> None:
        append_rows(batch, updates)

    writer = rows.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="300 seconds")
    return writer.start()


def current_headers(spark: SparkSession, updates: str) -> DataFrame:
    """One header per run: the request of its latest fetch wins, ties go to the greatest request id."""
    return spark.read.parquet(updates).groupBy(*RUN_KEY).agg(
        F.max_by("request_id", F.struct("last_fetch", "request_id")).alias("request_id"),
        F.max("fetches").alias("fetches"), F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"))
