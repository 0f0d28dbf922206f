"""Station catalog and backfill planning over the stored tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.config import DEFAULT_PROVIDER


def derived_station_id(name: Column, latitude: Column, longitude: Column) -> Column:
    """Id a station name would get: lower-case, runs of non [a-z0-9] as '_', trimmed of '_';
    else 'station_<int(lat*100)>_<int(lon*100)>' (truncated toward zero), or NULL without coordinates."""
    slug = F.regexp_replace(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    fallback = F.when(latitude.isNotNull() & longitude.isNotNull(), F.concat(
        F.lit("station_"), (latitude * 100).cast("long").cast("string"), F.lit("_"),
        (longitude * 100).cast("long").cast("string")))
    return F.when(name.isNull() | (slug == ""), fallback).otherwise(slug)


def station_catalog(stations: DataFrame, *sources: DataFrame) -> DataFrame:
    """Every location id known to any stored table, with its stored attributes and derived id."""
    ids = stations.select("location_id")
    for src in sources:
        ids = ids.unionByName(src.select("location_id"))
    ids = ids.distinct()
    attrs = stations.select("location_id", "name", "latitude", "longitude", "elevation", "timezone",
                            F.lit(True).alias("_in"))
    out = ids.join(attrs, "location_id", "left")
    return out.select("location_id", "name", "latitude", "longitude", "elevation", "timezone",
                      F.coalesce(F.col("_in"), F.lit(False)).alias("in_stations"),
                      derived_station_id(F.col("name"), F.col("latitude"), F.col("longitude")).alias("derived_id"))


def backfill_plan(stations: DataFrame, observations: DataFrame, as_of: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
                  min_rows: int = 1000, start_date: date = date(2024, 1, 1),
                  provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """Stations with fewer than ``min_rows`` stored hours, and the date range to request."""
    stored = observations.filter(F.col("provider") == provider).select("location_id", "observation_time").distinct() \
        .groupBy("location_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    out = stations.select("location_id").distinct().join(stored, "location_id", "left") \
        .fillna(0, ["stored_rows"]).filter(F.col("stored_rows") < min_rows)
    end = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), 1)
    return out.select("location_id", F.col("stored_rows").cast("long").alias("stored_rows"),
                      F.lit(start_date).alias("start_date"), end.alias("end_date"))
