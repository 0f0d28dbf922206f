"""Verification of stored predictions against later observations, and error breakdowns.

Verification is an equi-join of deduplicated predictions to the clean panel on
(station, valid hour); the key includes the hour, so no station funnels into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.config import CLASS_TASKS, FORECAST_PROVIDER, TASK_NAMES, TASKS, VERIFICATION_BUCKETS
from cirrus.functions import codes as C
from cirrus.functions.derived import hours_between, round_half_even
from cirrus.operators.outlooks import error_stats, forecast_hours, lead_bucket

VERIFY_KEY = ["model_version_id", "task", "location_id", "valid_time"]
SOURCES = sorted({t.source for t in TASKS})


def newest_predictions(predictions: DataFrame, key=VERIFY_KEY) -> DataFrame:
    """One prediction per key: the newest ``created_at``, then the largest ``prediction_id``."""
    payload = [c for c in predictions.columns if c not in key]
    order = F.struct("created_at", "prediction_id")
    picked = predictions.groupBy(*key).agg(F.max_by(F.struct(*payload), order).alias("_r"))
    return picked.select(*key, *[F.col(f"_r.{c}").alias(c) for c in payload])


def task_source_value(task: Column) -> Column:
    """The panel column a task is built from, chosen per row."""
    expr = None
    for t in TASKS:
        expr = F.when(task == t.name, F.col(t.source).cast("double")) if expr is None else \
            expr.when(task == t.name, F.col(t.source).cast("double"))
    return expr


def attach_actuals(rows: DataFrame, panel: DataFrame, at: str = "valid_time", out: str = "actual_value",
                   encode: bool = True) -> DataFrame:
    """Join each row to the panel hour ``at`` of its station and add the task's value there."""
    obs = panel.select(F.col("location_id").alias("_loc"), F.col("observation_time").alias("_at"), *SOURCES)
    joined = rows.join(obs, (rows["location_id"] == obs["_loc"]) & (rows[at] == obs["_at"]), "inner")
    # Pick the source column once, then encode it, so the encoding reads one column.
    picked = joined.withColumn("_raw", task_source_value(F.col("task"))).drop("_loc", "_at", *SOURCES)
    value = C.task_encoding(F.col("task"), F.col("_raw")) if encode else F.col("_raw")
    return picked.withColumn(out, value).drop("_raw")


def forecast_value() -> Column:
    """What a prediction is judged by: the probability for rain occurrence, else the predicted value."""
    return F.when(F.col("task") == "rain_occurrence", F.col("probability")).otherwise(F.col("prediction"))


def forecast_error() -> Column:
    """Forecast minus actual value; for class tasks 0 for the right class and 1 for a wrong one."""
    wrong = F.when(F.col("forecast_value").isNotNull(),
                   F.when(F.col("forecast_value") == F.col("actual_value"), F.lit(0.0)).otherwise(F.lit(1.0)))
    return F.when(F.col("task").isin(*CLASS_TASKS), wrong).otherwise(F.col("forecast_value") - F.col("actual_value"))


def verify_forecasts(predictions: DataFrame, panel: DataFrame, verified: DataFrame | None = None) -> DataFrame:
    """Verify each (model, task, station, valid hour) once against the observation at that hour."""
    known = predictions.filter(F.col("task").isin(*TASK_NAMES) & F.col("prediction").isNotNull())
    newest = newest_predictions(known.select(
        *VERIFY_KEY, "issue_time", "horizon_hours", "prediction", "probability", "created_at", "prediction_id"))
    if verified is not None:
        newest = newest.join(verified.select(*VERIFY_KEY), VERIFY_KEY, "left_anti")
    rows = newest.withColumn("forecast_value", forecast_value())
    joined = attach_actuals(rows, panel).filter(F.col("actual_value").isNotNull())
    return joined.select(
        *VERIFY_KEY, "issue_time", "horizon_hours",
        hours_between(F.col("valid_time"), F.col("issue_time")).alias("lead_time_hours"),
        "forecast_value", "actual_value", forecast_error().alias("error"))


def quantile_rows(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Newest quantile predictions per key joined to the observed value at their valid hour."""
    known = predictions.filter(F.col("task").isin(*TASK_NAMES) & F.col("p10").isNotNull()
                               & F.col("p50").isNotNull() & F.col("p90").isNotNull())
    newest = newest_predictions(known.select(*VERIFY_KEY, "horizon_hours", "p10", "p50", "p90", "created_at",
                                             "prediction_id"))
    return attach_actuals(newest, panel).filter(F.col("actual_value").isNotNull())


def verification_summary(verified: DataFrame) -> DataFrame:
    """Counts and errors by (task, lead), by task and overall, in one expanded aggregation."""
    rows = verified.filter(F.col("error").isNotNull())
    sets = F.array(
        F.struct(F.lit("task_lead").alias("grouping"), F.col("task").alias("g_task"),
                 F.col("lead_time_hours").alias("g_lead")),
        F.struct(F.lit("task").alias("grouping"), F.col("task").alias("g_task"),
                 F.lit(None).cast("double").alias("g_lead")),
        F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("g_task"),
                 F.lit(None).cast("double").alias("g_lead")),
    )
    expanded = rows.select("error", F.inline(sets))
    return expanded.groupBy("grouping", F.col("g_task").alias("task"), F.col("g_lead").alias("lead_time_hours")) \
        .agg(*error_stats(F.col("error")))


def lead_bucket_errors(verified: DataFrame, buckets=VERIFICATION_BUCKETS) -> DataFrame:
    err = F.coalesce(F.col("error"), F.col("forecast_value") - F.col("actual_value"))
    rows = verified.withColumn("_err", err).filter(F.col("_err").isNotNull()) \
        .withColumn("bucket", lead_bucket(F.col("lead_time_hours"), buckets)).filter(F.col("bucket").isNotNull())
    agg = rows.groupBy("task", "bucket").agg(*error_stats(F.col("_err")),
                                             F.median("lead_time_hours").alias("_median"))
    return agg.select("task", "bucket", F.concat(F.col("_median").cast("int").cast("string"), F.lit("h")).alias("label"),
                      "n", "mae", "rmse", "bias")


def trailing_performance(verified: DataFrame, window_hours: int = 168) -> DataFrame:
    """Per model and task, errors over the last ``window_hours`` of verified valid times."""
    ends = verified.groupBy("model_version_id", "task").agg(F.max("valid_time").alias("window_end"))
    start = F.col("window_end") - F.make_dt_interval(hours=F.lit(window_hours))
    rows = verified.join(ends, ["model_version_id", "task"]).withColumn("window_start", start) \
        .filter((F.col("valid_time") > F.col("window_start")) & F.col("error").isNotNull())
    return rows.groupBy("model_version_id", "task", "window_start", "window_end").agg(*error_stats(F.col("error"))) \
        .select("model_version_id", "task", "window_start", "window_end", "n", "mae", "rmse", "bias")


def promotion_impact(deployments: DataFrame, verified: DataFrame, hours: int = 168) -> DataFrame:
    """Per promotion, the mean error of its task and horizon in the ``hours`` before and after it.

    Errors are summed by issue time first, so promotions meet one row per hour and not every prediction.
    """
    key = ["task", "horizon_hours"]
    errors = verified.groupBy(*key, "issue_time").agg(
        F.count("*").alias("_rows"), F.count("error").alias("_n"), F.sum(F.abs("error")).alias("_sum"))
    promotions = deployments.filter(F.col("action") == "promote") \
        .select("deployment_id", "model_version_id", *key, "created_at")
    width, issued, promoted = F.make_dt_interval(hours=F.lit(hours)), F.col("issue_time"), F.col("created_at")
    near = promotions.select("deployment_id", *key, "created_at").join(errors, key) \
        .filter((issued >= promoted - width) & (issued < promoted + width))

    def side(name: str, inside: Column) -> list[Column]:
        total = lambda column: F.sum(F.when(inside, F.col(column)))
        return [F.coalesce(total("_rows"), F.lit(0)).alias(f"n_{name}"), (total("_sum") / F.nullif(total("_n"), F.lit(0))).alias(f"mae_{name}")]

    sides = near.groupBy("deployment_id").agg(*side("before", issued < promoted), *side("after", issued >= promoted))
    before, after = F.col("mae_before"), F.col("mae_after")
    return promotions.join(sides, "deployment_id", "left").fillna(0, ["n_before", "n_after"]).select(
        "deployment_id", "model_version_id", *key, "created_at", "n_before", "mae_before", "n_after", "mae_after",
        (100 * (after - before) / F.nullif(before, F.lit(0.0))).alias("change_pct"))


def error_analysis(verified: DataFrame, panel: DataFrame) -> DataFrame:
    """Temperature errors by regime, hour, month, weekday and 4-hour block, in one expanded scan."""
    rows = verified.filter((F.col("task") == "temperature") & F.col("error").isNotNull())
    regimes = panel.select(
        "location_id", F.col("observation_time").alias("valid_time"),
        C.weather_regime("weather_code", "precipitation", "wind_speed_10m", "temperature_2m").alias("regime"))
    tagged = rows.join(regimes, ["location_id", "valid_time"], "left") \
        .withColumn("regime", F.coalesce(F.col("regime"), F.lit("moderate")))
    vt = F.col("valid_time")
    dims = F.array(*[F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("dimension_value"))
                     for name, value in (("regime", F.col("regime")), ("hour", F.hour(vt)), ("month", F.month(vt)),
                                         ("weekday", F.weekday(vt)), ("block", (F.hour(vt) / 4).cast("int")))])
    return tagged.select("error", F.inline(dims)).groupBy("dimension", "dimension_value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("error")).alias("mae"))


def compare_forecasters(verified: DataFrame, forecasts: DataFrame, panel: DataFrame,
                        provider: str = FORECAST_PROVIDER) -> DataFrame:
    """Temperature models against the provider's newest earlier run and persistence."""
    rows = verified.filter(F.col("task") == "temperature").select(
        "model_version_id", "horizon_hours", "location_id", "valid_time", "issue_time", "forecast_value",
        "actual_value")
    runs = forecast_hours(forecasts, None, None, provider, columns=("temperature_2m",)).select(
        "location_id", "valid_time", F.col("issue_time").alias("_run_issue"), F.col("temperature_2m").alias("_pt"))
    cand = rows.join(runs, ["location_id", "valid_time"]).filter(F.col("_run_issue") <= F.col("issue_time"))
    key = ["model_version_id", "location_id", "valid_time"]
    # The newest earlier run decides, even when its value is NULL (then the row is dropped).
    newest_run = cand.groupBy(*key).agg(F.max(F.struct("_run_issue", "_pt")).alias("_n")) \
        .select(*key, F.col("_n._pt").alias("provider_value"))
    persistence = panel.select("location_id", F.col("observation_time").alias("issue_time"),
                               F.col("temperature_2m").alias("persistence_value"))
    both = rows.join(newest_run, key).join(persistence, ["location_id", "issue_time"]) \
        .filter(F.col("provider_value").isNotNull() & F.col("persistence_value").isNotNull())
    agg = both.groupBy("model_version_id", "horizon_hours").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast_value") - F.col("actual_value"))).alias("model_mae"),
        F.avg(F.abs(F.col("provider_value") - F.col("actual_value"))).alias("provider_mae"),
        F.avg(F.abs(F.col("persistence_value") - F.col("actual_value"))).alias("persistence_mae"),
    )

    def improvement(base: str) -> Column:
        return F.when(F.col(base) != 0, F.lit(100.0) * (F.col(base) - F.col("model_mae")) / F.col(base))

    return agg.select("model_version_id", "horizon_hours", "n", "model_mae", "provider_mae", "persistence_mae",
                      improvement("provider_mae").alias("improvement_vs_provider"),
                      improvement("persistence_mae").alias("improvement_vs_persistence"))


def hurdle_rainfall(predictions: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Combine the newest rain-occurrence probability and rain amount of each station, issue and horizon."""
    key = ["location_id", "issue_time", "horizon_hours", "task"]
    rows = predictions.filter(F.col("task").isin("rain_occurrence", "precipitation_amount"))
    newest = newest_predictions(rows.select(*key, "prediction", "probability", "created_at", "prediction_id"), key)
    paired = newest.groupBy("location_id", "issue_time", "horizon_hours").agg(
        F.max(F.when(F.col("task") == "rain_occurrence", F.col("probability"))).alias("probability"),
        F.max(F.when(F.col("task") == "precipitation_amount", F.col("prediction"))).alias("_amount"),
    ).filter(F.col("probability").isNotNull() & F.col("_amount").isNotNull())
    p, a = F.col("probability"), F.col("_amount")
    wet = round_half_even(F.greatest(F.lit(0.1), a * F.sqrt(p)), 2)
    dry = p < threshold
    return paired.select(
        "location_id", "issue_time", "horizon_hours", "probability",
        F.when(dry, F.lit(0.0)).otherwise(wet).alias("rain_mm"),
        F.when(dry, F.lit(0.0)).otherwise(wet).alias("lower_mm"),
        F.when(dry, round_half_even(F.lit(0.5) * p, 2)).otherwise(wet).alias("upper_mm"),
    )
