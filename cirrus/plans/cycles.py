"""End-to-end runs: the monitoring cycle, full training from landed payloads, and retraining.

Each run composes the table jobs of this library over one consistent snapshot of the inputs
and writes its outputs (verifications, drift and performance events, alerts, models, registry
events) as append-only tables under an output folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.config import TASK_NAMES, AlertConfig
from cirrus.operators import drift as D
from cirrus.operators import lifecycle as L
from cirrus.operators import models as MD
from cirrus.operators import validation as V
from cirrus.operators import verification as VF
from cirrus.plans.common import load, run_folder
from cirrus.plans.serving import champions_of, latest_feature_rows, score_champions, store_predictions
from cirrus.plans.training import matrix_of, promote_best, train, with_run
from cirrus.session import checkpoint_dir
from cirrus.sources import payloads as PL
from cirrus.sources.sinks import append_absent, append_rows, read_if_exists
from cirrus.sources.tables import stored

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def alert_candidates(drift: DataFrame, health: DataFrame, stale: DataFrame, model_versions: DataFrame,
                     as_of: datetime, alerts: AlertConfig = AlertConfig()) -> DataFrame:
    """Alert requests raised by one cycle: detected drift, stale stations and unhealthy models."""
    ts = F.lit(as_of).cast("timestamp")
    sev = alerts.severities
    d = drift.filter("detected").select(
        F.lit("data_drift").alias("alert_type"), F.lit(sev["data_drift"]).alias("severity"),
        F.concat_ws(":", "location_id", "feature").alias("scope"),
        F.format_string("drift in %s at %s (psi %.3f, p %.3g)", F.col("feature"), F.col("location_id"),
                        F.coalesce(F.col("psi"), F.lit(0.0)), F.coalesce(F.col("p_value"), F.lit(1.0))).alias("message"),
        F.lit("review the feed and consider retraining").alias("recommendation"))
    s = stale.select(
        F.lit("stale_data").alias("alert_type"), F.lit(sev["stale_data"]).alias("severity"),
        F.col("location_id").alias("scope"),
        F.format_string("no observation for %.1f hours", F.col("hours_stale")).alias("message"),
        F.lit("check the ingestion of this station").alias("recommendation"))
    horizons = model_versions.select(F.col("version_id").alias("model_version_id"), "horizon_hours")
    h = health.filter(~F.col("healthy")).join(horizons, "model_version_id", "left").select(
        F.lit("performance_degradation").alias("alert_type"), F.lit(sev["performance_degradation"]).alias("severity"),
        F.concat_ws("@", "task", F.col("horizon_hours").cast("string")).alias("scope"),
        F.format_string("trailing MAE %.3f of %s", F.coalesce(F.col("mae"), F.lit(float("nan"))),
                        F.col("model_version_id")).alias("message"),
        F.lit("retrain or roll back the champion").alias("recommendation"))
    return d.unionByName(s).unionByName(h).withColumn("requested_at", ts)


def monitoring_cycle(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """One monitoring run: verify, drift, trailing metrics, health, staleness, then alerts.

    New alert requests get ids after the stored ones and go through the cooldown together with
    the stored request history and the alerts of earlier cycles in ``out_dir``. Returns this cycle's requests with an ``emitted`` flag; every
    intermediate result is appended under ``out_dir``.
    """
    out = out_dir or run_folder(spark, "monitoring")
    observations = load(spark, root, "observations")
    checkpoint_dir(spark)
    panel = V.clean_panel(observations).checkpoint()
    versions = load(spark, root, "model_versions")
    verified = VF.verify_forecasts(load(spark, root, "predictions"), panel)
    append_absent(spark, verified, f"{out}/verifications", VF.VERIFY_KEY)
    verified = spark.read.parquet(f"{out}/verifications")
    drift = D.drift_report(panel).withColumn("checked_at", F.lit(as_of).cast("timestamp"))
    append_rows(drift, f"{out}/drift_events")
    # This cycle's events only, read back rather than computed again.
    drift = spark.read.parquet(f"{out}/drift_events").filter(F.col("checked_at") == F.lit(as_of).cast("timestamp")).distinct()
    trailing = VF.trailing_performance(verified)
    append_rows(trailing.withColumn("checked_at", F.lit(as_of).cast("timestamp")), f"{out}/performance_events")
    health = L.model_health(trailing, versions)
    stale = L.stale_stations(observations, as_of)
    history = load(spark, root, "alert_requests")
    # Alerts of earlier cycles count for the cooldown and for the ids.
    raised = read_if_exists(spark, f"{out}/alerts")
    if raised is not None:
        history = history.unionByName(raised.select(*history.columns))
    new = alert_candidates(drift, health, stale, versions, as_of)
    next_id = history.agg(F.coalesce(F.max("request_id"), F.lit(0)).alias("_m"))
    # Ids for this cycle's requests: a window over the cycle's few candidates only.
    ordered = new.withColumn("_o", F.row_number().over(Window.orderBy("alert_type", "scope")))
    new = ordered.crossJoin(next_id).select(
        (F.col("_m") + F.col("_o")).cast("long").alias("request_id"), "alert_type", "severity", "scope", "message",
        "recommendation", "requested_at")
    emitted = L.raise_alerts(history.unionByName(new)).select("request_id")
    result = new.join(emitted.withColumn("emitted", F.lit(True)), "request_id", "left") \
        .withColumn("emitted", F.coalesce(F.col("emitted"), F.lit(False)))
    append_rows(result.filter("emitted").drop("emitted").withColumn("status", F.lit("open")), f"{out}/alerts")
    return result


def train_and_register(spark: SparkSession, root: str, out_dir: str, tasks: Sequence[str] | None = None,
                       extra_observations: DataFrame | None = None, created_at: datetime | None = None,
                       extra_forecasts: DataFrame | None = None, families: Sequence[str] = MD.FAMILIES) -> DataFrame:
    """Fit every labelled (task, horizon) of ``tasks`` with every family, evaluate on the test split, save
    and register the models, and make the best passing version per key champion in place of the one
    before. Returns the registered versions."""
    checkpoint_dir(spark)
    observations = load(spark, root, "observations")
    if extra_observations is not None:
        observations = observations.unionByName(extra_observations, allowMissingColumns=True)
    panel = V.clean_panel(observations).checkpoint()
    stats, matrix = matrix_of(spark, root, panel, extra_forecasts)
    wanted = [t for t in TASK_NAMES if tasks is None or t in tasks]
    quantile_pairs = [p for p in MD.QUANTILE_PAIRS if p[0] in wanted] if "quantile_boosted" in families else []
    new, _ = train(spark, matrix, stats, panel, out_dir, wanted, [f for f in families if f != "quantile_boosted"], quantile_pairs, created_at)
    versions, events = promote_best(spark, root, out_dir, created_at)
    board = L.leaderboard(versions).select("version_id", "board_rank")
    passing = L.quality_gate(versions).select("version_id", "passes")
    state = L.registry_state(versions, events).select("version_id", F.col("stage").alias("current_stage"))
    return new.join(board, "version_id").join(passing, "version_id").join(state, "version_id").select(
        "version_id", "model_name", "task", "horizon_hours", "metrics", "board_rank", "passes", "current_stage", "artifact_path")


def full_training(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the landed archive and forecast payloads, then train, evaluate, gate and register every model."""
    out = out_dir or run_folder(spark, "training")
    payloads = load(spark, root, "payloads")
    landed = PL.ingest_archive_payloads(payloads, load(spark, root, "observations")) \
        .withColumn("ingestion_time", F.current_timestamp())
    # Stored, since the features read forecasts several times.
    forecasts = stored(PL.ingest_forecast_payloads(payloads, load(spark, root, "forecasts")), "landed-forecasts")
    return train_and_register(spark, root, out, extra_observations=landed, extra_forecasts=forecasts)


def retrain(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Retrain only the tasks that the retraining decision flags, and report why."""
    out = out_dir or run_folder(spark, "retraining")
    checkpoint_dir(spark)
    panel = V.clean_panel(load(spark, root, "observations")).checkpoint()
    versions = load(spark, root, "model_versions")
    health = L.model_health(VF.trailing_performance(VF.verify_forecasts(load(spark, root, "predictions"), panel)),
                            versions)
    decisions = L.retrain_decisions(D.drift_report(panel), health, load(spark, root, "training_runs"), as_of)
    flagged = [r["task"] for r in decisions.filter("retrain").select("task").collect()]
    registered = train_and_register(spark, root, out, tasks=flagged) if flagged else None
    if registered is None:
        return decisions.select("task", "reason", F.lit(0).cast("long").alias("models_trained"),
                                F.lit(None).cast("string").alias("promoted_version"))
    summary = registered.groupBy("task").agg(
        F.count(F.lit(1)).alias("models_trained"),
        F.max(F.when(F.col("current_stage") == "Champion", F.col("version_id"))).alias("promoted_version"))
    return decisions.join(summary, "task", "left").select(
        "task", "reason", F.coalesce(F.col("models_trained"), F.lit(0)).cast("long").alias("models_trained"),
        "promoted_version")


def forecast_cycle(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One production run: ingest what the landed payloads add, rebuild the clean panel over old and new
    rows, and apply every champion to the newest hour of every station.

    New observations and forecasts, rejected payloads with their reason, and the predictions are
    appended to tables below ``out_dir``. A rerun with the same folder adds no observation, forecast or
    rejected payload and returns the same forecasts.
    """
    out = out_dir or run_folder(spark, "forecast-cycle")
    checkpoint_dir(spark)
    payloads = load(spark, root, "payloads")

    def current(name: str) -> DataFrame:
        return with_run(load(spark, root, name), out, name)

    observed = PL.ingest_archive_payloads(payloads, current("observations")).withColumn("ingestion_time", F.current_timestamp())
    append_absent(spark, observed.select(*current("observations").columns), f"{out}/observations", ["location_id", "provider", "observation_time"])
    fetched = PL.with_fetch_time(PL.ingest_forecast_payloads(payloads, current("forecasts")), payloads)
    append_absent(spark, fetched.select(*current("forecasts").columns), f"{out}/forecasts",
                  ["location_id", "provider", "issue_time", "valid_time", "request_id"])
    append_absent(spark, PL.rejected_payloads(PL.parse_hourly_blocks(payloads)), f"{out}/rejected_payloads", ["payload_id"])

    panel = V.clean_panel(current("observations")).checkpoint()
    champions = champions_of(load(spark, root, "model_versions"), load(spark, root, "deployments"))
    latest = latest_feature_rows(spark, root, panel, current("forecasts"))
    scores = store_predictions(score_champions(champions, latest, current("forecasts")), f"{out}/predictions")
    return scores.select("location_id", "champion_version_id", "task", "horizon_hours", "issue_time", "valid_time", "model_version_id",
                         "prediction", "probability", "label", "p10", "p50", "p90")
