"""Ingestion jobs over landed payloads and the station catalog, with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.config import MEASURES
from cirrus.plans.common import load
from cirrus.sources import catalog as CT
from cirrus.sources import payloads as PL


def ingest_archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows from landed archive payloads whose key is not stored yet."""
    return PL.ingest_archive_payloads(load(spark, root, "payloads"), load(spark, root, "observations"))


def ingest_forecast_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows of runs from landed payloads that are not stored yet."""
    return PL.ingest_forecast_payloads(load(spark, root, "payloads"), load(spark, root, "forecasts"))


def payload_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Per archive payload, how many observation rows it would really add (first write wins)."""
    return PL.inserts_per_payload(load(spark, root, "payloads"), load(spark, root, "observations"))


def parse_daily_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows of every landed payload with canonical names, latest fetch winning."""
    return PL.parse_daily_blocks(load(spark, root, "payloads"))


def ingestion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day the payloads, stations, rejects and parsed rows."""
    return PL.ingestion_audit(load(spark, root, "payloads"))


def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every station id found in any stored table, with its derived id."""
    return CT.station_catalog(load(spark, root, "stations"), load(spark, root, "observations"),
                              load(spark, root, "forecasts"), load(spark, root, "payloads"))


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Stations with too little stored history and the dates to request."""
    return CT.backfill_plan(load(spark, root, "stations"), load(spark, root, "observations"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _num(block: str, name: str) -> str:
    v = f"TRY_CAST(json_extract_string(body, '$.{block}.{name}[' || i || ']') AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


_HOURLY_VALUES = ",\n    ".join(f"{_num('hourly', m)} AS {m}" for m in MEASURES)

PARSED_HOURLY_CTES_SQL = f"""
pj AS (SELECT *, json_valid(body) AS ok_json FROM payloads),
acc AS (SELECT *, CAST(json_array_length(body, '$.hourly.time') AS BIGINT) AS n FROM pj
        WHERE ok_json AND json_type(body, '$.hourly') = 'OBJECT' AND json_type(body, '$.hourly.time') = 'ARRAY'),
hx AS (SELECT *, unnest(range(0, n)) AS i FROM acc),
hrows AS (
  SELECT payload_id, location_id, provider, kind, request_id, fetched_at, landed_at, i AS position,
    strptime(json_extract_string(body, '$.hourly.time[' || i || ']'), '%Y-%m-%dT%H:%M')::TIMESTAMP AT TIME ZONE 'UTC'
      AS time,
    {_HOURLY_VALUES},
    CASE WHEN {_num('hourly', 'weather_code')} = floor({_num('hourly', 'weather_code')})
         THEN CAST({_num('hourly', 'weather_code')} AS BIGINT) END AS weather_code
  FROM hx)"""

_COLS = ", ".join([*MEASURES, "weather_code"])

INGEST_ARCHIVE_PAYLOADS_SQL = f"""
WITH {PARSED_HOURLY_CTES_SQL},
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider, time
                                                  ORDER BY landed_at, payload_id) AS rk
                     FROM hrows WHERE kind = 'archive' AND time IS NOT NULL) WHERE rk = 1)
SELECT b.location_id, b.provider, b.time AS observation_time, {', '.join('b.' + c for c in [*MEASURES, 'weather_code'])}
FROM b WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.location_id = b.location_id
                         AND o.provider = b.provider AND o.observation_time = b.time)
"""

INGEST_FORECAST_PAYLOADS_SQL = f"""
WITH {PARSED_HOURLY_CTES_SQL},
f AS (SELECT *, date_trunc('hour', fetched_at) AS issue_time FROM hrows WHERE kind = 'forecast' AND time IS NOT NULL),
ch AS (SELECT location_id, provider, issue_time, arg_min(payload_id, (fetched_at, payload_id)) AS payload_id
       FROM f GROUP BY ALL),
r AS (SELECT f.* FROM f JOIN ch USING (location_id, provider, issue_time, payload_id)),
fi AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, provider, issue_time, time
                                                   ORDER BY position) AS rk FROM r) WHERE rk = 1)
SELECT location_id, provider, issue_time, time AS valid_time,
  (epoch_us(time) - epoch_us(issue_time)) / 3600000000.0 AS lead_time_hours, request_id, {_COLS}
FROM fi WHERE NOT EXISTS (SELECT 1 FROM forecasts s WHERE s.location_id = fi.location_id
                          AND s.provider = fi.provider AND s.issue_time = fi.issue_time)
"""

_DAILY_VALUES = ",\n    ".join(f"{_num('daily', src)} AS {dst}" for src, dst in PL.DAILY_RENAMES)

DAILY_ROWS_CTES_SQL = f"""
pj AS (SELECT *, CAST(json_array_length(body, '$.daily.time') AS BIGINT) AS n FROM payloads
            WHERE json_valid(body) AND json_type(body, '$.daily') = 'OBJECT'
              AND json_type(body, '$.daily.time') = 'ARRAY'),
dx AS (SELECT *, unnest(range(0, n)) AS i FROM pj),
d AS (SELECT location_id, provider, kind, fetched_at, payload_id, i,
        TRY_CAST(json_extract_string(body, '$.daily.time[' || i || ']') AS DATE) AS day,
        {_DAILY_VALUES}
      FROM dx),
r AS (SELECT *, row_number() OVER (PARTITION BY location_id, provider, kind, day
                                   ORDER BY fetched_at DESC, payload_id DESC, i) AS rk FROM d WHERE day IS NOT NULL)"""

PARSE_DAILY_BLOCKS_SQL = f"""
WITH {DAILY_ROWS_CTES_SQL}
SELECT location_id, provider, kind, day, {', '.join(d for _, d in PL.DAILY_RENAMES)} FROM r WHERE rk = 1
"""

INGESTION_AUDIT_SQL = f"""
WITH {PARSED_HOURLY_CTES_SQL},
pr AS (SELECT payload_id, count(*) AS n FROM hrows WHERE time IS NOT NULL GROUP BY 1),
pp AS (SELECT p.payload_id, p.location_id, p.kind, CAST(p.landed_at AS DATE) AS landed_date,
              p.payload_id NOT IN (SELECT payload_id FROM acc) AS rejected, coalesce(pr.n, 0) AS n
       FROM payloads p LEFT JOIN pr USING (payload_id))
SELECT landed_date, count(*) AS payloads, count(DISTINCT location_id) AS stations,
  count(*) FILTER (WHERE rejected) AS rejected,
  CAST(sum(CASE WHEN kind = 'archive' THEN n ELSE 0 END) AS BIGINT) AS observation_rows,
  CAST(sum(CASE WHEN kind = 'forecast' THEN n ELSE 0 END) AS BIGINT) AS forecast_rows
FROM pp GROUP BY 1
"""

STATION_CATALOG_SQL = """
WITH ids AS (SELECT location_id FROM stations UNION SELECT location_id FROM observations
             UNION SELECT location_id FROM forecasts UNION SELECT location_id FROM payloads),
j AS (SELECT i.location_id, s.name, s.latitude, s.longitude, s.elevation, s.timezone, s.location_id IS NOT NULL AS in_stations,
             trim(regexp_replace(lower(s.name), '[^a-z0-9]+', '_', 'g'), '_') AS slug
      FROM ids i LEFT JOIN stations s USING (location_id))
SELECT location_id, name, latitude, longitude, elevation, timezone, in_stations,
  CASE WHEN name IS NULL OR slug = '' THEN
         CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN
           'station_' || CAST(trunc(latitude * 100) AS BIGINT) || '_' || CAST(trunc(longitude * 100) AS BIGINT) END
       ELSE slug END AS derived_id
FROM j
"""

BACKFILL_PLAN_SQL = """
WITH c AS (SELECT location_id, count(DISTINCT observation_time) AS n FROM observations
           WHERE provider = 'reanalysis' GROUP BY 1),
s AS (SELECT DISTINCT location_id FROM stations)
SELECT s.location_id, coalesce(c.n, 0) AS stored_rows, DATE '2024-01-01' AS start_date, DATE '2024-12-31' AS end_date
FROM s LEFT JOIN c USING (location_id) WHERE coalesce(c.n, 0) < 1000
"""
