"""One training run: fit, save, measure on the test split and register every model.

A run writes to its own tables below an output folder: ``models`` (one folder per run), ``model_versions``,
``training_runs``, and stage events in ``deployments``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.functions.derived import add_hours
from cirrus.operators import datasets as DS
from cirrus.operators import features as FE
from cirrus.operators import lifecycle as L
from cirrus.operators import metrics as M
from cirrus.operators import models as MD
from cirrus.plans.common import load
from cirrus.sources.sinks import append_rows, read_if_exists
from cirrus.sources.tables import SCHEMAS, stored

SEED = 42


def matrix_of(spark: SparkSession, root: str, panel: DataFrame, extra_forecasts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scaler statistics and the stored training matrix of a clean panel, with the stored and any extra provider forecasts."""
    forecasts = load(spark, root, "forecasts")
    if extra_forecasts is not None:
        forecasts = forecasts.unionByName(extra_forecasts, allowMissingColumns=True)
    stats = stored(FE.standardize_stats(panel, DS.chronological_split(panel)), "scaler")
    features = DS.feature_table(panel, forecasts, load(spark, root, "stations"), stats, labelled=True)
    return stats, stored(MD.training_matrix(features, panel), "training-matrix")


def test_metrics(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """``version_id``, ``n_test`` and the metric map of every model; the keys depend on the kind of task."""
    rows = predictions.select(
        F.col("version_id").alias("model_version_id"), "task", "horizon_hours", "location_id", "threshold",
        F.col("observation_time").alias("issue_time"), add_hours(F.col("observation_time"), F.col("horizon_hours")).alias("valid_time"),
        F.col("forecast").alias("forecast_value"), F.col("label").alias("actual_value"), F.col("low").alias("p10"),
        F.col("forecast").alias("p50"), F.col("high").alias("p90"))
    points, ranges = rows.filter(F.col("p10").isNull()), rows.filter(F.col("p10").isNotNull())
    # Rain flags follow each model's own threshold.
    flags = points.withColumn("forecast_value", (F.col("forecast_value") >= F.col("threshold")).cast("double"))
    parts = [
        (M.regression_metrics(points), {"mae": "mae", "rmse": "rmse", "r2": "r2"}),
        (M.mase(points), {"mase": "mase"}),
        (M.skill_score(points, panel), {"skill": "skill_vs_persistence"}),
        (M.binary_metrics(flags), {"accuracy": "accuracy", "f1": "f1"}),
        (M.pr_auc(points), {"pr_auc": "pr_auc"}),
        (M.probability_scores(points), {"brier": "brier"}),
        (M.rain_rows(points).groupBy(*M.GROUP).agg(F.first("threshold").alias("t")), {"t": "optimal_threshold"}),
        (M.macro_f1(points), {"accuracy": "accuracy", "macro_f1": "macro_f1"}),
        (M.interval_metrics(ranges), {"pinball_10": "pinball_10", "pinball_50": "pinball_50", "pinball_90": "pinball_90",
                                      "coverage": "coverage_10_90", "width": "interval_width"}),
    ]
    long = [part.select("model_version_id", F.inline(F.array(*[F.struct(F.lit(new).alias("key"), F.col(old).cast("double").alias("number"))
                                                               for old, new in names.items()]))) for part, names in parts]
    maps = reduce(DataFrame.unionByName, long).groupBy("model_version_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "number"))).alias("metrics"))
    counts = rows.groupBy("model_version_id").agg(F.count(F.lit(1)).alias("n_test"))
    return counts.join(maps, "model_version_id", "left").withColumnRenamed("model_version_id", "version_id")


def train(spark: SparkSession, matrix: DataFrame, stats: DataFrame, panel: DataFrame, out_dir: str, tasks: Sequence[str],
          families: Sequence[str], quantile_pairs: Sequence[tuple[str, int]] = (), created_at: datetime | None = None,
          dataset_version_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit every family for every labelled (task, horizon), save the models, and register a version and a
    training run for each. Returns the registered versions with ``n_test``, and all test predictions.

    Versions of quantile models have the task name with ``_quantile`` after it.
    """
    stamp = created_at or datetime.now(timezone.utc)
    pairs = MD.label_pairs(matrix, tasks)
    have = set(MD.label_pairs(matrix, sorted({t for t, _ in quantile_pairs})))
    fitted = MD.fit_models(matrix, pairs, families, [p for p in quantile_pairs if p in have], SEED)
    folder = f"{out_dir}/models/{uuid.uuid4().hex}"
    paths = MD.save_models(fitted, folder, MD.MODEL_FEATURES, [r.asDict() for r in stats.collect()]) if fitted else []
    named = []
    for i, (f, path) in enumerate(zip(fitted, paths)):
        task = f"{f.task}_quantile" if f.kind == "quantile" else f.task
        run = "run_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        named.append((i, "mv_" + hashlib.sha256(run.encode()).hexdigest()[:16], run, task, path, f.threshold))
    ids = spark.createDataFrame(named, "model int, version_id string, training_run_id string, registered_task string, "
                                       "artifact_path string, threshold double")
    test = matrix.filter(F.col("split") == "test")
    scored = MD.predict(fitted, test).join(F.broadcast(ids), "model").withColumn("task", F.col("registered_task"))
    predictions = stored(scored.drop("model", "registered_task", "training_run_id", "artifact_path"), "test-predictions")
    models = spark.createDataFrame([(n[1], f.family, n[3], f.horizon) for n, f in zip(named, fitted)],
                                   "version_id string, model_name string, task string, horizon_hours int")
    versions = (models.join(ids.select("version_id", "training_run_id", "artifact_path"), "version_id")
                .join(test_metrics(predictions, panel), "version_id", "left")
                .select("version_id", "model_name", "task", "horizon_hours", F.lit(None).cast("string").alias("location_id"),
                        F.lit("Candidate").alias("stage"), "training_run_id", "artifact_path",
                        F.coalesce("metrics", F.create_map().cast("map<string,double>")).alias("metrics"),
                        F.lit(stamp).cast("timestamp").alias("created_at"), F.coalesce("n_test", F.lit(0)).alias("n_test")))
    versions = stored(versions, "versions")
    append_rows(versions.drop("n_test"), f"{out_dir}/model_versions")
    append_rows(versions.select(
        F.col("training_run_id").alias("run_id"), "model_name", "task", "horizon_hours",
        F.lit(dataset_version_id or dataset_version(matrix)).alias("dataset_version_id"),
        F.lit(DS.feature_version_id()).alias("feature_version_id"), F.create_map().cast("map<string,string>").alias("hyperparameters"),
        "metrics", F.lit(SEED).alias("seed"), F.lit(None).cast("double").alias("duration_seconds"),
        F.lit(None).cast("string").alias("git_commit"), "created_at"), f"{out_dir}/training_runs")
    return versions, predictions


def dataset_version(matrix: DataFrame) -> str:
    """The content-derived id that the manifest of this training set has."""
    row = DS.dataset_manifest(matrix).select("dataset_version_id").first()
    return row[0] if row else "ds_empty"


def register_events(events: DataFrame, out_dir: str, known: DataFrame, actor: str = "training", created_at: datetime | None = None) -> DataFrame:
    """Append stage events to the deployment log below ``out_dir``; ids go on after those of ``known``.

    Retirements come first, so that a key never has two champions.
    """
    spark = events.sparkSession
    last = known.agg(F.coalesce(F.max("deployment_id"), F.lit(0))).first()[0]
    # A few events per task and horizon at most.
    rows = [(last + i + 1, r["model_version_id"], r["task"], r["horizon_hours"], None, r["action"], actor, created_at or datetime.now(timezone.utc))
            for i, r in enumerate(sorted(events.collect(), key=lambda r: (r["action"] != "retire", r["task"], r["horizon_hours"])))]
    appended = spark.createDataFrame(rows, SCHEMAS["deployments"])
    append_rows(appended, f"{out_dir}/deployments")
    return appended


def with_run(table: DataFrame, out_dir: str, name: str) -> DataFrame:
    """A stored table together with what runs have written to the one of that name below ``out_dir``."""
    new = read_if_exists(table.sparkSession, f"{out_dir}/{name}", SCHEMAS[name])
    return table if new is None else table.unionByName(new)


def promote_best(spark: SparkSession, root: str, out_dir: str, created_at: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Make the best passing version of the newest run champion of its task and horizon and retire the one before.

    Champions of the stored registry count too. Returns all versions and all stage events after that.
    """
    versions, runs, events = (with_run(load(spark, root, name), out_dir, name) for name in ("model_versions", "training_runs", "deployments"))
    register_events(L.select_champions(versions, runs, events), out_dir, events, created_at=created_at)
    return versions, with_run(load(spark, root, "deployments"), out_dir, "deployments")
