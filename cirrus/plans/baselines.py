"""Baseline forecast jobs: persistence, seasonal naive, climatology and their scoreboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.operators import targets as TG
from cirrus.plans.common import PANEL_CTES_SQL, panel


def station_persistence_skill(spark: SparkSession, root: str) -> DataFrame:
    """How good is a 24-hour persistence forecast of temperature at each station."""
    return TG.persistence_skill(panel(spark, root), horizon=24)


STATION_PERSISTENCE_SKILL_SQL = f"""
WITH {PANEL_CTES_SQL},
pairs AS (
  SELECT a.location_id, a.temperature_2m AS forecast, b.temperature_2m AS actual
  FROM panel a JOIN panel b
    ON a.location_id = b.location_id AND b.observation_time = a.observation_time + INTERVAL 24 HOUR
  WHERE a.temperature_2m IS NOT NULL AND b.temperature_2m IS NOT NULL)
SELECT location_id, count(*) AS n, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse, avg(forecast - actual) AS bias
FROM pairs GROUP BY location_id
"""
