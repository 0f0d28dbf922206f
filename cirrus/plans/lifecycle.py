"""Registry, gate, health, retraining and alerting jobs, with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.operators import drift as D
from cirrus.operators import lifecycle as L
from cirrus.operators import verification as VF
from cirrus.plans.common import load, run_folder, shared_panel
from cirrus.plans.training import register_events, with_run
from cirrus.plans.verification import verified


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate verdict for every registered version and for the run."""
    return L.quality_gate(load(spark, root, "model_versions"))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every registered version within its task and horizon."""
    return L.leaderboard(load(spark, root, "model_versions"))


def registry_state(spark: SparkSession, root: str) -> DataFrame:
    """Current stage of every model version from the stage-event log."""
    return L.registry_state(load(spark, root, "model_versions"), load(spark, root, "deployments"))


def select_champions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Promote and retire events that make the best passing new version champion, appended to the deployment log.

    A rerun with the same ``out_dir`` finds the champions in place and adds nothing.
    """
    out = out_dir or run_folder(spark, "promotion")
    known = with_run(load(spark, root, "deployments"), out, "deployments")
    events = L.select_champions(load(spark, root, "model_versions"), load(spark, root, "training_runs"), known)
    return register_events(events, out, known).select("model_version_id", "task", "horizon_hours", "action")


def model_health(spark: SparkSession, root: str) -> DataFrame:
    """Trailing MAE of each model against its registered baseline MAE."""
    return L.model_health(VF.trailing_performance(verified(spark, root)), load(spark, root, "model_versions"))


def rollback_degraded(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace champions that have become far worse than their baseline by the newest retired version.

    The promotions are appended to the deployment log below ``out_dir``.
    """
    out = out_dir or run_folder(spark, "rollback")
    versions, known = load(spark, root, "model_versions"), with_run(load(spark, root, "deployments"), out, "deployments")
    found = L.degraded_champions(versions, known, VF.trailing_performance(verified(spark, root)))
    # Written first, as the log that it is derived from changes next.
    path = f"{run_folder(spark, 'degraded')}/champions"
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    events = found.filter(F.col("restored_version_id").isNotNull()).select(
        F.col("restored_version_id").alias("model_version_id"), "task", "horizon_hours", F.lit("promote").alias("action"))
    register_events(events, out, known, actor="rollback")
    return found


def retrain_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Whether and why each task should be retrained."""
    p = shared_panel(spark, root)
    health = L.model_health(VF.trailing_performance(VF.verify_forecasts(load(spark, root, "predictions"), p)),
                            load(spark, root, "model_versions"))
    return L.retrain_decisions(D.drift_report(p), health, load(spark, root, "training_runs"))


def stale_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose newest observation is over a day old."""
    return L.stale_stations(load(spark, root, "observations"))


def raise_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert requests that pass the 30-minute cooldown."""
    return L.raise_alerts(load(spark, root, "alert_requests"))


def alert_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every emitted alert from operator actions."""
    return L.alert_status(L.raise_alerts(load(spark, root, "alert_requests")), load(spark, root, "alert_actions"))


def training_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counts and mean duration over the training run log."""
    return L.training_run_stats(load(spark, root, "training_runs"))


def history_page(spark: SparkSession, root: str) -> DataFrame:
    """The newest page of stored predictions with positions and the match count."""
    return L.history_page(load(spark, root, "predictions"))


def operations_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row operations summary at a given time."""
    return L.operations_summary(
        load(spark, root, "alert_requests"), load(spark, root, "alert_actions"), load(spark, root, "model_versions"),
        load(spark, root, "deployments"), load(spark, root, "predictions"), load(spark, root, "observations"),
        load(spark, root, "training_runs"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _m(name: str) -> str:
    return f"CASE WHEN isnan(metrics['{name}']) THEN NULL ELSE metrics['{name}'] END"


QUALITY_GATE_SQL = f"""
WITH g AS (
  SELECT version_id, task, horizon_hours,
    CASE task WHEN 'temperature' THEN coalesce({_m('mase')} < 5.0 AND {_m('skill_vs_persistence')} >= 0.0, false)
              WHEN 'rain_occurrence' THEN coalesce({_m('pr_auc')} >= 0.05, false)
              WHEN 'weather_condition' THEN coalesce({_m('accuracy')} >= 0.15, false)
              ELSE true END AS passes
  FROM model_versions)
SELECT *, bool_or(passes) OVER () AS run_passes FROM g
"""

LEADERBOARD_SQL = f"""
WITH m AS (SELECT version_id, model_name, task, horizon_hours, {_m('mae')} AS mae, {_m('accuracy')} AS accuracy
           FROM model_versions)
SELECT *, CAST(row_number() OVER (
  PARTITION BY task, horizon_hours
  ORDER BY CASE WHEN task IN ('rain_occurrence', 'wind_direction', 'weather_condition') THEN -accuracy ELSE mae END
           ASC NULLS LAST, model_name, version_id) AS INTEGER) AS board_rank
FROM m
"""

STALE_STATIONS_SQL = """
WITH l AS (SELECT location_id, max(observation_time) AS last_time FROM observations
           WHERE observation_time <= TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY 1)
SELECT location_id, last_time,
  (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_time)) / 3600000000.0 AS hours_stale
FROM l WHERE (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_time)) / 3600000000.0 > 24
"""

# Cooldown as a recursive fold over each (type, scope) in request order.
EMITTED_ALERTS_CTES_SQL = """
r AS (SELECT *, row_number() OVER (PARTITION BY alert_type, scope ORDER BY requested_at, request_id) AS rn
      FROM alert_requests),
f AS (
  SELECT alert_type, scope, rn, request_id, requested_at AS last_emitted, true AS emitted FROM r WHERE rn = 1
  UNION ALL
  SELECT r.alert_type, r.scope, r.rn, r.request_id,
    CASE WHEN r.requested_at - f.last_emitted >= INTERVAL 30 MINUTE THEN r.requested_at ELSE f.last_emitted END,
    r.requested_at - f.last_emitted >= INTERVAL 30 MINUTE
  FROM f JOIN r ON r.alert_type = f.alert_type AND r.scope = f.scope AND r.rn = f.rn + 1),
emitted AS (SELECT a.request_id, a.alert_type, a.severity, a.scope, a.message, a.recommendation, a.requested_at,
                   'open' AS status
            FROM alert_requests a JOIN f ON f.request_id = a.request_id WHERE f.emitted)"""

RAISE_ALERTS_SQL = f"WITH RECURSIVE {EMITTED_ALERTS_CTES_SQL}\nSELECT * FROM emitted"

ALERT_STATUS_SQL = f"""
WITH RECURSIVE {EMITTED_ALERTS_CTES_SQL},
act AS (SELECT alert_request_id AS request_id, acted_at, action_id,
               CASE lower(trim(action)) WHEN 'acknowledge' THEN 'acknowledged' WHEN 'resolve' THEN 'resolved' END AS s
        FROM alert_actions),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY acted_at DESC, action_id DESC) AS rk
                     FROM act WHERE s IS NOT NULL) WHERE rk = 1)
SELECT e.request_id, e.alert_type, e.scope, coalesce(l.s, 'open') AS status,
       coalesce(l.acted_at, e.requested_at) AS status_at
FROM emitted e LEFT JOIN l USING (request_id)
"""

TRAINING_RUN_STATS_SQL = """
SELECT count(*) AS runs, count(DISTINCT model_name) AS models, count(DISTINCT task) AS tasks,
  count(*) FILTER (WHERE metrics IS NULL) AS failed, coalesce(avg(coalesce(duration_seconds, 0.0)), 0.0) AS mean_duration
FROM training_runs
"""

HISTORY_PAGE_SQL = """
WITH o AS (SELECT prediction_id, location_id, task, created_at, prediction,
                  row_number() OVER (ORDER BY created_at DESC, prediction_id DESC) AS page_position,
                  count(*) OVER () AS total
           FROM predictions)
SELECT * FROM o WHERE page_position BETWEEN 1 AND 50
"""
