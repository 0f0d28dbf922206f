"""Feature and target jobs over the clean panel, with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.config import TASKS, TEMPERATURE_HORIZONS
from cirrus.operators import features as FE
from cirrus.operators import targets as TG
from cirrus.operators.targets import seasonal_offset
from cirrus.plans.common import PANEL_CTES_SQL, load, panel


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar parts and cyclic encodings for every clean panel hour."""
    return FE.calendar_features(panel(spark, root))


def physical_features(spark: SparkSession, root: str) -> DataFrame:
    """Dew-point depression, feels-like delta, wind-direction components and apparent fallback."""
    return FE.physical_features(panel(spark, root))


def weather_labels(spark: SparkSession, root: str) -> DataFrame:
    """Condition, compass sector and rain intensity of every clean panel hour."""
    return FE.weather_labels(panel(spark, root))


def weather_regime(spark: SparkSession, root: str) -> DataFrame:
    """One weather regime per clean panel hour by the ordered rule list."""
    return FE.weather_regime(panel(spark, root))


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    """The clean panel in imperial and SI display units."""
    return FE.convert_units(panel(spark, root))


def enrich_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station coordinates and elevation for every clean panel hour, 0.0 when unknown."""
    return FE.enrich_stations(panel(spark, root), load(spark, root, "stations"))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Values exactly 1 to 48 hours earlier of the same station."""
    return FE.lag_features(panel(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing means and deviations over full windows, excluding the current hour."""
    return FE.rolling_features(panel(spark, root))


def pressure_tendency(spark: SparkSession, root: str) -> DataFrame:
    """Sea-level pressure change over 1, 3 and 6 hours."""
    return FE.pressure_tendency(panel(spark, root))


def build_targets(spark: SparkSession, root: str) -> DataFrame:
    """Labels for all 46 task-horizon pairs of every clean panel hour, in long form."""
    return TG.build_targets(panel(spark, root))


def persistence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The current value as the forecast for every task and horizon."""
    return TG.persistence_forecast(panel(spark, root))


def seasonal_naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Temperature one day or one week before the valid time."""
    return TG.seasonal_naive_forecast(panel(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CALENDAR_FEATURES_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT location_id, observation_time,
  CAST(hour(observation_time) AS INTEGER) AS hour, CAST(day(observation_time) AS INTEGER) AS day,
  CAST(isodow(observation_time) - 1 AS INTEGER) AS weekday, CAST(dayofyear(observation_time) AS INTEGER) AS day_of_year,
  CAST(weekofyear(observation_time) AS INTEGER) AS week, CAST(month(observation_time) AS INTEGER) AS month,
  CAST((month(observation_time) % 12) // 3 + 1 AS INTEGER) AS season,
  sin(2 * pi() * hour(observation_time) / 24) AS hour_sin, cos(2 * pi() * hour(observation_time) / 24) AS hour_cos,
  sin(2 * pi() * dayofyear(observation_time) / 365.25) AS doy_sin,
  cos(2 * pi() * dayofyear(observation_time) / 365.25) AS doy_cos
FROM panel
"""

PHYSICAL_FEATURES_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT location_id, observation_time,
  coalesce(apparent_temperature, temperature_2m) AS apparent_filled,
  temperature_2m - dew_point_2m AS dewpoint_depression,
  CASE WHEN temperature_2m IS NULL THEN NULL ELSE coalesce(apparent_temperature - temperature_2m, 0.0) END AS feels_delta,
  sin(radians(coalesce(wind_direction_10m, 0.0))) AS wind_dir_sin,
  cos(radians(coalesce(wind_direction_10m, 0.0))) AS wind_dir_cos
FROM panel
"""

CONDITION_INDEX_SQL = """CASE WHEN {c} IS NULL THEN NULL WHEN {c} = 0 THEN 0 WHEN {c} <= 2 THEN 1 WHEN {c} = 3 THEN 2
  WHEN {c} IN (45, 48) THEN 3 WHEN {c} BETWEEN 51 AND 57 OR {c} BETWEEN 61 AND 65 THEN 4
  WHEN {c} BETWEEN 66 AND 67 OR {c} BETWEEN 80 AND 82 THEN 5
  WHEN {c} BETWEEN 71 AND 77 OR {c} IN (85, 86) THEN 6 WHEN {c} >= 95 THEN 7 ELSE 2 END"""
COMPASS_INDEX_SQL = "CAST(floor((((({d}) % 360) + 360) % 360) / 22.5 + 0.5) AS INTEGER) % 16"
CONDITION_LIST_SQL = "['clear','partly_cloudy','cloudy','fog','rain','heavy_rain','snow','thunderstorm']"
COMPASS_LIST_SQL = "['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']"

WEATHER_LABELS_SQL = f"""
WITH {PANEL_CTES_SQL},
x AS (SELECT location_id, observation_time, precipitation,
        CAST({CONDITION_INDEX_SQL.format(c='weather_code')} AS INTEGER) AS condition_index,
        CAST({COMPASS_INDEX_SQL.format(d='wind_direction_10m')} AS INTEGER) AS sector_index FROM panel)
SELECT location_id, observation_time,
  coalesce({CONDITION_LIST_SQL}[condition_index + 1], 'cloudy') AS condition, condition_index,
  {COMPASS_LIST_SQL}[sector_index + 1] AS sector, sector_index,
  CASE WHEN precipitation IS NULL OR precipitation < 0.2 THEN 'no_rain' WHEN precipitation < 2.5 THEN 'light'
       WHEN precipitation < 7.5 THEN 'moderate' WHEN precipitation < 64.5 THEN 'heavy' ELSE 'very_heavy' END AS intensity
FROM x
"""

WEATHER_REGIME_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT location_id, observation_time,
  CASE WHEN weather_code <= 1 THEN 'clear' WHEN weather_code BETWEEN 2 AND 3 THEN 'cloudy'
       WHEN weather_code BETWEEN 51 AND 67 THEN 'rainy'
       WHEN weather_code BETWEEN 63 AND 67 OR precipitation >= 7.5 THEN 'heavy_rain'
       WHEN weather_code BETWEEN 95 AND 99 THEN 'storm' WHEN wind_speed_10m >= 30 THEN 'high_wind'
       WHEN temperature_2m >= 40 THEN 'extreme_heat' WHEN temperature_2m <= 0 THEN 'cold' ELSE 'moderate' END AS regime
FROM panel
"""

CONVERT_UNITS_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT location_id, observation_time, temperature_2m * 9 / 5 + 32 AS temperature_f,
  wind_speed_10m * 0.621371 AS wind_mph, wind_speed_10m / 3.6 AS wind_ms, wind_gusts_10m * 0.621371 AS gust_mph,
  pressure_msl * 0.02953 AS pressure_inhg
FROM panel
"""

ENRICH_STATIONS_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT p.location_id, p.observation_time, coalesce(s.latitude, 0.0) AS latitude,
  coalesce(s.longitude, 0.0) AS longitude, coalesce(s.elevation, 0.0) AS elevation
FROM panel p LEFT JOIN stations s ON s.location_id = p.location_id
"""


def _at_sql(alias: str, column: str, hours: int) -> str:
    return (f"(SELECT {alias}.{column} FROM panel {alias} WHERE {alias}.location_id = p.location_id "
            f"AND {alias}.observation_time = p.observation_time + INTERVAL ({hours}) HOUR)")


LAG_FEATURES_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT p.location_id, p.observation_time,
  {', '.join(f"{_at_sql('b', 'temperature_2m', -k)} AS temp_lag_{k}" for k in FE.TEMP_LAGS)},
  {', '.join(f"{_at_sql('b', src, -24)} AS {name}_lag_24" for name, src in FE.DAILY_LAG_COLUMNS)}
FROM panel p
"""

PRESSURE_TENDENCY_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT p.location_id, p.observation_time,
  {', '.join(f"p.pressure_msl - {_at_sql('b', 'pressure_msl', -k)} AS tendency_{k}" for k in FE.TENDENCY_STEPS)}
FROM panel p
"""


def _rolling_sql(prefix: str, src: str, stat: str, n: int) -> str:
    fn = "avg" if stat == "mean" else "stddev_samp"
    return (f"(SELECT CASE WHEN count(b.{src}) = {n} THEN {fn}(b.{src}) END FROM panel b "
            f"WHERE b.location_id = p.location_id AND b.observation_time >= p.observation_time - INTERVAL {n} HOUR "
            f"AND b.observation_time < p.observation_time) AS {prefix}_{n}")


ROLLING_FEATURES_SQL = f"""
WITH {PANEL_CTES_SQL}
SELECT p.location_id, p.observation_time, {', '.join(_rolling_sql(*s) for s in FE.ROLLING_SPECS)}
FROM panel p
"""

_PAIRS_VALUES = ", ".join(f"('{t.name}', '{t.source}', {h})" for t in TASKS for h in t.horizons)
_SOURCE_COLUMNS = sorted({t.source for t in TASKS})
_SOURCE_CASE = "CASE " + " ".join(f"WHEN q.src = '{s}' THEN CAST(b.{s} AS DOUBLE)" for s in _SOURCE_COLUMNS) + " END"
_SOURCE_CASE_NOW = "CASE " + " ".join(f"WHEN q.src = '{s}' THEN CAST(p.{s} AS DOUBLE)" for s in _SOURCE_COLUMNS) + " END"


def encode_sql(task: str, value: str) -> str:
    """DuckDB expression encoding a raw source value as the task's label."""
    return (f"CASE WHEN {task} = 'rain_occurrence' THEN CASE WHEN {value} IS NULL THEN NULL "
            f"WHEN {value} > 0.2 THEN 1.0 ELSE 0.0 END "
            f"WHEN {task} = 'wind_direction' THEN CAST({COMPASS_INDEX_SQL.format(d=value)} AS DOUBLE) "
            f"WHEN {task} = 'weather_condition' THEN CAST({CONDITION_INDEX_SQL.format(c=value)} AS DOUBLE) "
            f"ELSE {value} END")


TASK_PAIRS_SQL = f"SELECT * FROM (VALUES {_PAIRS_VALUES}) AS t(task, src, h)"

BUILD_TARGETS_SQL = f"""
WITH {PANEL_CTES_SQL},
q AS ({TASK_PAIRS_SQL}),
j AS (
  SELECT p.location_id, p.observation_time, q.task, CAST(q.h AS INTEGER) AS horizon_hours, {_SOURCE_CASE} AS v
  FROM panel p CROSS JOIN q
  LEFT JOIN panel b ON b.location_id = p.location_id AND b.observation_time = p.observation_time + to_hours(q.h))
SELECT location_id, observation_time, task, horizon_hours, {encode_sql('task', 'v')} AS label FROM j
"""

PERSISTENCE_FORECAST_SQL = f"""
WITH {PANEL_CTES_SQL},
q AS ({TASK_PAIRS_SQL}),
j AS (
  SELECT p.location_id, p.observation_time, q.task, CAST(q.h AS INTEGER) AS horizon_hours,
         p.observation_time + to_hours(q.h) AS valid_time, {_SOURCE_CASE_NOW} AS v
  FROM panel p CROSS JOIN q)
SELECT location_id, observation_time, task, horizon_hours, valid_time, {encode_sql('task', 'v')} AS forecast FROM j
"""

_SEASONAL_VALUES = ", ".join(f"({h}, {m}, {seasonal_offset(h, m)})" for h in TEMPERATURE_HORIZONS for m in (24, 168))

SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {PANEL_CTES_SQL},
q AS (SELECT * FROM (VALUES {_SEASONAL_VALUES}) AS t(h, m, off))
SELECT p.location_id, p.observation_time, CAST(q.h AS INTEGER) AS horizon_hours, CAST(q.m AS INTEGER) AS season_hours,
  b.temperature_2m AS forecast
FROM panel p CROSS JOIN q
LEFT JOIN panel b ON b.location_id = p.location_id AND b.observation_time = p.observation_time + to_hours(q.off)
"""
