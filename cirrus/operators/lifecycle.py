"""Model registry, quality gate, health, retraining decisions and alerting as table jobs.

The registry is an append-only event log; the current stage of a version is derived by
replaying it. Alert cooldowns depend on the last *emitted* alert, which no window function
can express, so the fold runs in pandas over sorted partitions of (type, scope, burst, chunk): a
burst ends at a gap of at least one cooldown, after which the next request is always emitted,
so bursts are independent, and long bursts are cut into chunks that tasks share.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.config import CLASS_TASKS, AlertConfig, GateConfig
from cirrus.operators.cooldown import BURST, chunk_entries
from cirrus.operators.windows import prefix_max

DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def metric(name: str, col: str = "metrics") -> Column:
    """A metric from a map column; absent or NaN reads as NULL."""
    v = F.col(col).getItem(name)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def quality_gate(model_versions: DataFrame, gate: GateConfig = GateConfig()) -> DataFrame:
    task = F.col("task")
    temp_ok = (metric("mase") < gate.max_mase) & (metric("skill_vs_persistence") >= gate.min_skill)
    if gate.must_beat_persistence:
        temp_ok = temp_ok & (metric("skill_vs_persistence") > 0)
    passes = (F.when(task == "temperature", F.coalesce(temp_ok, F.lit(False)))
              .when(task == "rain_occurrence", F.coalesce(metric("pr_auc") >= gate.min_pr_auc, F.lit(False)))
              .when(task == "weather_condition", F.coalesce(metric("accuracy") >= gate.min_accuracy, F.lit(False)))
              .otherwise(F.lit(True)))
    rows = model_versions.select("version_id", "task", "horizon_hours", passes.alias("passes"))
    run = rows.agg(F.coalesce(F.bool_or("passes"), F.lit(False)).alias("run_passes"))
    return rows.crossJoin(F.broadcast(run))


def leaderboard(model_versions: DataFrame) -> DataFrame:
    """Rank versions per (task, horizon): error tasks by MAE up, class tasks by accuracy down."""
    rows = model_versions.select("version_id", "model_name", "task", "horizon_hours",
                                 metric("mae").alias("mae"), metric("accuracy").alias("accuracy"))
    by_accuracy = F.col("task").isin("rain_occurrence", *CLASS_TASKS)
    key = F.when(by_accuracy, -F.col("accuracy")).otherwise(F.col("mae"))
    w = Window.partitionBy("task", "horizon_hours").orderBy(key.asc_nulls_last(), "model_name", "version_id")
    return rows.withColumn("board_rank", F.row_number().over(w).cast("int"))


REGISTRY_SCHEMA = T.StructType([
    T.StructField("version_id", T.StringType()), T.StructField("task", T.StringType()),
    T.StructField("horizon_hours", T.IntegerType()), T.StructField("stage", T.StringType()),
    T.StructField("last_event_id", T.LongType()),
])


def _replay_registry(frame: pd.DataFrame) -> pd.DataFrame:
    """Replay one (task, horizon) key's stage events in event order."""
    versions = frame[frame["kind"] == "version"]
    events = frame[frame["kind"] == "event"].sort_values("deployment_id")
    stage = dict(zip(versions["version_id"], versions["stage"]))
    last = {v: None for v in stage}
    retired_log: list[tuple[int, str]] = []

    def retire(v: str, event_id: int) -> None:
        stage[v] = "Retired"
        last[v] = event_id
        retired_log.append((event_id, v))

    for ev in events.itertuples(index=False):
        v, action, eid = ev.version_id, ev.action, int(ev.deployment_id)
        if v not in stage:
            continue
        if action == "promote":
            for other, st in list(stage.items()):
                if other != v and st == "Champion":
                    retire(other, eid)
            stage[v] = "Champion"
            last[v] = eid
        elif action == "approve":
            stage[v] = "Candidate"
            last[v] = eid
        elif action in ("retire", "archive"):
            retire(v, eid)
        elif action == "rollback":
            target = next((w for e, w in reversed(retired_log) if w != v), None)
            if target is None:
                continue
            retire(v, eid)
            stage[target] = "Champion"
            last[target] = eid
    first = frame.iloc[0]
    return pd.DataFrame({
        "version_id": list(stage.keys()),
        "task": first["task"],
        "horizon_hours": int(first["horizon_hours"]),
        "stage": list(stage.values()),
        "last_event_id": pd.array([last[v] for v in stage], dtype="Int64"),
    })


def registry_state(model_versions: DataFrame, deployments: DataFrame) -> DataFrame:
    """Current stage of every version: its registered stage, then the event log replayed per key.

    The replay is a small state machine per (task, horizon); the registry holds a handful of
    versions per key, so each group is tiny and keys replay in parallel.
    """
    versions = model_versions.select(
        F.lit("version").alias("kind"), "version_id", "task", "horizon_hours", "stage",
        F.lit(None).cast("long").alias("deployment_id"), F.lit(None).cast("string").alias("action"))
    known = model_versions.select(F.col("version_id").alias("model_version_id"),
                                  F.col("task").alias("_vt"), F.col("horizon_hours").alias("_vh"))
    events = deployments.join(known, "model_version_id").select(
        F.lit("event").alias("kind"), F.col("model_version_id").alias("version_id"),
        F.col("_vt").alias("task"), F.col("_vh").alias("horizon_hours"), F.lit(None).cast("string").alias("stage"),
        "deployment_id", F.lower(F.trim("action")).alias("action"))
    return versions.unionByName(events).groupBy("task", "horizon_hours").applyInPandas(
        _replay_registry, REGISTRY_SCHEMA)


def newest_batch_candidates(model_versions: DataFrame, training_runs: DataFrame) -> DataFrame:
    newest = training_runs.agg(F.max_by("dataset_version_id", F.struct("created_at", "run_id")).alias("_ds"))
    runs = training_runs.select(F.col("run_id").alias("training_run_id"), "dataset_version_id")
    return model_versions.join(runs, "training_run_id").join(F.broadcast(newest),
                                                             F.col("dataset_version_id") == F.col("_ds")) \
        .drop("_ds", "dataset_version_id")


def select_champions(model_versions: DataFrame, training_runs: DataFrame, deployments: DataFrame,
                     gate: GateConfig = GateConfig()) -> DataFrame:
    """Stage events that promote the best passing candidate of the newest batch per key."""
    cands = newest_batch_candidates(model_versions, training_runs).select("version_id")
    board = leaderboard(model_versions).select("version_id", "task", "horizon_hours", "board_rank")
    passing = quality_gate(model_versions, gate).filter("passes").select("version_id")
    eligible = board.join(cands, "version_id", "left_semi").join(passing, "version_id", "left_semi")
    best = eligible.groupBy("task", "horizon_hours").agg(
        F.min_by("version_id", F.struct("board_rank", "version_id")).alias("best"))
    state = registry_state(model_versions, deployments)
    champions = state.filter(F.col("stage") == "Champion").select("task", "horizon_hours",
                                                                   F.col("version_id").alias("champion"))
    with_champ = best.join(champions, ["task", "horizon_hours"], "left")
    best_is_champion = with_champ.groupBy("task", "horizon_hours", "best").agg(
        F.coalesce(F.bool_or(F.col("champion") == F.col("best")), F.lit(False)).alias("_already"))
    promotes = best_is_champion.filter(~F.col("_already")).select(
        F.col("best").alias("model_version_id"), "task", "horizon_hours", F.lit("promote").alias("action"))
    retires = with_champ.join(best_is_champion.filter(~F.col("_already")).select("task", "horizon_hours"),
                              ["task", "horizon_hours"], "left_semi") \
        .filter(F.col("champion").isNotNull() & (F.col("champion") != F.col("best"))) \
        .select(F.col("champion").alias("model_version_id"), "task", "horizon_hours", F.lit("retire").alias("action"))
    return promotes.unionByName(retires)


def model_health(trailing: DataFrame, model_versions: DataFrame, tolerance: float = 1.5) -> DataFrame:
    base = model_versions.select(F.col("version_id").alias("model_version_id"), metric("mae").alias("baseline_mae"))
    joined = trailing.join(base, "model_version_id")
    ratio = F.when(F.col("baseline_mae").isNull() | (F.col("baseline_mae") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("mae") / F.col("baseline_mae"))
    healthy = F.coalesce(F.col("mae") <= F.lit(tolerance) * F.col("baseline_mae"), F.lit(False))
    return joined.select("model_version_id", "task", "mae", "baseline_mae", ratio.alias("ratio"),
                         healthy.alias("healthy"))


def degraded_champions(model_versions: DataFrame, deployments: DataFrame, trailing: DataFrame,
                       tolerance: float = 1.5) -> DataFrame:
    """Champions whose trailing error is above ``tolerance`` times their baseline, each with the
    newest retired version of its task and horizon (NULL: there is none to go back to)."""
    key = ["task", "horizon_hours"]
    age = F.struct("created_at", "version_id")
    state = registry_state(model_versions, deployments).select("version_id", "stage") \
        .join(model_versions.select("version_id", *key, "created_at"), "version_id")
    newest = state.groupBy(*key).agg(
        F.max(F.when(F.col("stage") == "Champion", age)).alias("champion"),
        F.max(F.when(F.col("stage") == "Retired", age)).alias("retired"))
    health = model_health(trailing, model_versions, tolerance).filter(F.col("mae") > tolerance * F.col("baseline_mae")) \
        .select(F.col("model_version_id").alias("degraded_version_id"), "task", "mae", "baseline_mae")
    return newest.select(*key, F.col("champion.version_id").alias("degraded_version_id"),
                         F.col("retired.version_id").alias("restored_version_id")) \
        .join(health, ["degraded_version_id", "task"]) \
        .select(*key, "degraded_version_id", "mae", "baseline_mae", "restored_version_id")


def retrain_decisions(drift: DataFrame, health: DataFrame, training_runs: DataFrame,
                      as_of: datetime = DEFAULT_AS_OF, alerts: AlertConfig = AlertConfig()) -> DataFrame:
    confirmed = drift.agg((F.count_if(F.col("detected")) >= alerts.confirm_drift_events).alias("confirmed_drift"))
    degraded = health.groupBy("task").agg(F.bool_or(~F.col("healthy")).alias("degraded"))
    runs = training_runs.filter(F.col("created_at") <= F.lit(as_of)).groupBy("task") \
        .agg(F.max("created_at").alias("_last"))
    tasks = training_runs.select("task").union(health.select("task")).distinct()
    rows = tasks.join(degraded, "task", "left").join(runs, "task", "left").crossJoin(F.broadcast(confirmed))
    deg = F.coalesce(F.col("degraded"), F.lit(False))
    drift_ok = F.col("confirmed_drift")
    reason = (F.when(drift_ok & deg, F.lit("drift+degradation"))
              .when(deg, F.lit("performance_degradation"))
              .when(drift_ok, F.lit("confirmed_drift"))
              .otherwise(F.lit("no_trigger")))
    age = F.unix_seconds(F.lit(as_of).cast("timestamp")) - F.unix_seconds(F.col("_last"))
    due = F.col("_last").isNull() | (age > alerts.retrain_interval_seconds)
    return rows.select("task", drift_ok.alias("confirmed_drift"), deg.alias("degraded"), reason.alias("reason"),
                       due.alias("due_by_time"), ((reason != "no_trigger") | due).alias("retrain"))


def stale_stations(observations: DataFrame, as_of: datetime = DEFAULT_AS_OF, stale_hours: float = 24) -> DataFrame:
    last = observations.filter(F.col("observation_time") <= F.lit(as_of)).groupBy("location_id") \
        .agg(F.max("observation_time").alias("last_time"))
    hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_time")) / 3.6e9
    return last.select("location_id", "last_time", hours.alias("hours_stale")).filter(F.col("hours_stale") > stale_hours)


ALERT_FIELDS = ["request_id", "alert_type", "severity", "scope", "message", "recommendation", "requested_at"]
ALERT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("alert_type", T.StringType()),
    T.StructField("severity", T.StringType()), T.StructField("scope", T.StringType()),
    T.StructField("message", T.StringType()), T.StructField("recommendation", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])


def _cooldown_partitions(cooldown: int):
    """Greedy cooldown over a partition sorted by (type, scope, burst, chunk, time, id).

    One Python call per partition (not per group); a chunk may span Arrow batches, so the
    current key and its last emitted time carry over from batch to batch.
    """
    def run(batches):
        key, last = None, 0
        for pdf in batches:
            keep = []
            for *k, before, t in zip(*[pdf[c] for c in (*BURST, "_chunk", "_before", "_at")]):
                if k != key:
                    key, last = k, before
                ok = t - last >= cooldown
                keep.append(ok)
                if ok:
                    last = t
            yield pdf[keep][ALERT_FIELDS]

    return run


def raise_alerts(requests: DataFrame, alerts: AlertConfig = AlertConfig()) -> DataFrame:
    """Requests that survive the cooldown, with status 'open'.

    A burst of one (type, scope) ends at a gap of at least one cooldown; the next request is
    then always emitted, so bursts are independent. Long bursts are cut into chunks that know the
    last emission before them. Rows are hash-partitioned by burst and chunk, sorted inside each
    partition, and folded by one pandas call per partition.
    """
    cooldown = alerts.cooldown_minutes * 60_000_000
    keys = ["alert_type", "scope"]
    rows = requests.select(*ALERT_FIELDS)
    with_prev = prefix_max(rows, keys, "requested_at", F.col("requested_at"), "_prev")
    gap = F.unix_micros("requested_at") - F.unix_micros("_prev")
    starts = with_prev.withColumn("_start", F.when(F.col("_prev").isNull() | (gap >= cooldown), F.col("requested_at")))
    bursts = prefix_max(starts, keys, "requested_at", F.col("_start"), "_burst", inclusive=True)
    since_start = F.unix_micros("requested_at") - F.unix_micros("_burst")
    chunks = bursts.select(*ALERT_FIELDS, "_burst", F.unix_micros("requested_at").alias("_at"),
                           F.floor(since_start / (cooldown * alerts.chunk_cooldowns)).alias("_chunk"))
    entries = chunk_entries(chunks, cooldown).withColumnsRenamed({c: f"{c}_" for c in (*BURST, "_chunk")})
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in (*BURST, "_chunk")]
    # The first chunk of a burst has no emission within a cooldown before it.
    ordered = chunks.join(entries, same, "left").select(
        *ALERT_FIELDS, "_burst", "_chunk", "_at", F.coalesce("_before", F.unix_micros("_burst") - cooldown).alias("_before")) \
        .repartition(*BURST, "_chunk").sortWithinPartitions(*BURST, "_chunk", "_at", "request_id")
    emitted = ordered.mapInPandas(_cooldown_partitions(cooldown), ALERT_SCHEMA)
    return emitted.withColumn("status", F.lit("open"))


def alert_status(emitted: DataFrame, actions: DataFrame) -> DataFrame:
    mapped = F.lower(F.trim("action"))
    status = F.when(mapped == "acknowledge", F.lit("acknowledged")).when(mapped == "resolve", F.lit("resolved"))
    acts = actions.select(F.col("alert_request_id").alias("request_id"), status.alias("_s"), "acted_at", "action_id") \
        .filter(F.col("_s").isNotNull())
    latest = acts.join(emitted.select("request_id"), "request_id", "left_semi").groupBy("request_id").agg(
        F.max(F.struct("acted_at", "action_id", "_s")).alias("_l"))
    out = emitted.join(latest, "request_id", "left")
    return out.select("request_id", "alert_type", "scope",
                      F.coalesce(F.col("_l._s"), F.lit("open")).alias("status"),
                      F.coalesce(F.col("_l.acted_at"), F.col("requested_at")).alias("status_at"))


def training_run_stats(training_runs: DataFrame) -> DataFrame:
    return training_runs.agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("model_name").alias("models"),
        F.count_distinct("task").alias("tasks"), F.count_if(F.col("metrics").isNull()).alias("failed"),
        F.coalesce(F.avg(F.coalesce(F.col("duration_seconds"), F.lit(0.0))), F.lit(0.0)).alias("mean_duration"))


def history_page(predictions: DataFrame, location_id: str | None = None, task: str | None = None,
                 offset: int = 0, limit: int = 50) -> DataFrame:
    """One page of predictions, newest first, with its position and the total match count.

    The page is a distributed top-k (``offset + limit`` rows per partition, then merged); the
    position window runs over that bounded page only.
    """
    rows = predictions
    if location_id is not None:
        rows = rows.filter(F.col("location_id") == location_id)
    if task is not None:
        rows = rows.filter(F.col("task") == task)
    order = [F.col("created_at").desc(), F.col("prediction_id").desc()]
    top = rows.select("prediction_id", "location_id", "task", "created_at", "prediction") \
        .orderBy(*order).limit(offset + limit)
    positioned = top.withColumn("page_position", F.row_number().over(Window.orderBy(*order)).cast("long")) \
        .filter(F.col("page_position") > offset)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return positioned.crossJoin(F.broadcast(total))


def operations_summary(alert_requests: DataFrame, alert_actions: DataFrame, model_versions: DataFrame,
                       deployments: DataFrame, predictions: DataFrame, observations: DataFrame,
                       training_runs: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp")
    emitted = raise_alerts(alert_requests.filter(F.col("requested_at") <= ts))
    status = alert_status(emitted, alert_actions.filter(F.col("acted_at") <= ts))
    open_alerts = status.agg(F.count_if(F.col("status") == "open").alias("open_alerts"))
    state = registry_state(model_versions.filter(F.col("created_at") <= ts),
                           deployments.filter(F.col("created_at") <= ts))
    champions = state.agg(F.count_if(F.col("stage") == "Champion").alias("champions"))
    preds = predictions.filter(F.col("created_at") <= ts).agg(
        F.count_if(F.col("created_at") > ts - F.expr("INTERVAL 24 HOURS")).alias("predictions_24h"),
        F.count_if(F.col("created_at") > ts - F.expr("INTERVAL 7 DAYS")).alias("predictions_7d"),
        F.max("created_at").alias("last_prediction"))
    ingest = observations.filter(F.col("ingestion_time") <= ts).agg(F.max("ingestion_time").alias("last_ingestion"))
    train = training_runs.filter(F.col("created_at") <= ts).agg(F.max("created_at").alias("last_training"))
    one = open_alerts.crossJoin(champions).crossJoin(preds).crossJoin(ingest).crossJoin(train)
    return one.select("open_alerts", "champions", "predictions_24h", "predictions_7d", "last_ingestion",
                      "last_prediction", "last_training")

