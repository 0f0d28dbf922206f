"""Forecast quality metrics computed per group in one distributed pass.

Every metric takes verified rows and grouping keys, so one job scores all models, tasks and
horizons. Curve metrics (ROC and PR areas) need cumulative counts over scores; they are
computed as a two-level prefix sum (per score bucket, then within the bucket) so that no
group's scores have to be sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.config import CLASS_TASKS, REGRESSION_TASKS
from cirrus.functions.derived import add_hours
from cirrus.operators.verification import attach_actuals

GROUP = ["model_version_id", "task", "horizon_hours"]


def _y() -> Column:
    return F.col("actual_value")


def _p() -> Column:
    return F.col("forecast_value")


def regression_rows(verified: DataFrame) -> DataFrame:
    return verified.filter(F.col("task").isin(*REGRESSION_TASKS) & _p().isNotNull() & _y().isNotNull())


def rain_rows(verified: DataFrame) -> DataFrame:
    return verified.filter((F.col("task") == "rain_occurrence") & _p().isNotNull() & _y().isNotNull())


def regression_metrics(verified: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """n, MAE, RMSE and R2; a constant actual gives R2 1 when every forecast is exact, else 0."""
    err = _p() - _y()
    agg = regression_rows(verified).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(_y()) * F.count(F.lit(1))).alias("_sst"),
        (F.max(_y()) == F.min(_y())).alias("_constant"),
    )
    r2 = F.when(F.col("_constant"), F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.select(*group, "n", "mae", "rmse", r2.alias("r2"))


def mase(verified: DataFrame, seasonal_hours: int = 24, group: Sequence[str] = GROUP) -> DataFrame:
    """MAE scaled by the mean absolute seasonal difference of the verified actuals.

    The seasonal partner of a row is the same station's verified row ``seasonal_hours`` earlier
    in the same group (one hour for groups of at most ``seasonal_hours`` rows). The look-up is
    an equi-join on (group, station, hour), which spreads evenly across tasks.
    """
    rows = regression_rows(verified)
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(_p() - _y())).alias("mae"))
    lag = F.when(F.col("n") <= seasonal_hours, F.lit(1)).otherwise(F.lit(seasonal_hours))
    lagged = rows.join(sizes.select(*group, "n"), list(group)).withColumn(
        "_prev_time", add_hours(F.col("valid_time"), -lag))
    earlier = rows.select(*group, "location_id", F.col("valid_time").alias("_prev_time"),
                          F.col("actual_value").alias("_y0"))
    pairs = lagged.join(earlier, [*group, "location_id", "_prev_time"])
    scale = pairs.groupBy(*group).agg(F.avg(F.abs(F.col("actual_value") - F.col("_y0"))).alias("scale"))
    out = sizes.join(scale, list(group), "left")
    value = F.when(F.col("scale").isNull(), F.lit(None).cast("double")) \
        .when(F.col("scale") == 0, F.lit(float("inf"))).otherwise(F.col("mae") / F.col("scale"))
    return out.select(*group, "n", "mae", "scale", value.alias("mase"))


def skill_score(verified: DataFrame, panel: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Skill against row-wise persistence of the task's own column at the issue hour."""
    rows = regression_rows(verified)
    with_base = attach_actuals(rows, panel, at="issue_time", out="_base", encode=False) \
        .filter(F.col("_base").isNotNull())
    agg = with_base.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((_p() - _y()) ** 2).alias("sse_model"),
        F.sum((F.col("_base") - _y()) ** 2).alias("sse_persistence"),
    )
    skill = F.when(F.col("sse_persistence") == 0, F.lit(0.0)) \
        .otherwise(F.lit(1.0) - F.col("sse_model") / F.col("sse_persistence"))
    return agg.select(*group, "n", "sse_model", "sse_persistence", skill.alias("skill"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def binary_metrics(verified: DataFrame, threshold: float = 0.45, group: Sequence[str] = GROUP) -> DataFrame:
    rows = rain_rows(verified)
    pred = _p() >= threshold
    pos = _y() == 1.0
    agg = rows.groupBy(*group).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(2 * tp, 2 * tp + fp + fn)
    return agg.select(*group, "tp", "fp", "fn", "tn", _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def macro_f1(verified: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Accuracy and unweighted mean F1 over the classes present in actuals or forecasts."""
    rows = verified.filter(F.col("task").isin(*CLASS_TASKS) & _p().isNotNull() & _y().isNotNull())
    hit = _p() == _y()
    per_row = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(hit.cast("double")).alias("accuracy"))
    entries = F.array(
        F.struct(_y().alias("c"), F.lit(1).alias("in_y"), hit.cast("int").alias("in_p"), hit.cast("int").alias("tp")),
        F.when(~hit, F.struct(_p().alias("c"), F.lit(0).alias("in_y"), F.lit(1).alias("in_p"), F.lit(0).alias("tp"))),
    )
    per_class = rows.select(*group, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")) \
        .groupBy(*group, F.col("e.c").alias("c")).agg(
            F.sum("e.in_y").alias("ny"), F.sum("e.in_p").alias("np"), F.sum("e.tp").alias("tp"))
    f1 = _ratio(2 * F.col("tp"), F.col("ny") + F.col("np"))
    macro = per_class.groupBy(*group).agg(F.count(F.lit(1)).cast("int").alias("classes"), F.avg(f1).alias("macro_f1"))
    return per_row.join(macro, list(group)).select(*group, "n", "classes", "accuracy", "macro_f1")


def score_counts(rows: DataFrame, group: Sequence[str], buckets: int = 1024) -> DataFrame:
    """Per distinct score: positives and negatives at it and strictly above it.

    Two-level prefix sum: counts per (group, score) and per (group, bucket) are aggregated
    with map-side combine; a small window runs over bucket totals, and the within-bucket
    window only sees the distinct scores of one bucket.
    """
    s = _p()
    per_score = rows.groupBy(*group, s.alias("score")).agg(
        F.count_if(_y() == 1.0).alias("pos"), F.count_if(_y() != 1.0).alias("neg"))
    per_score = per_score.withColumn("_b", F.floor(F.col("score") * buckets).cast("long"))
    per_bucket = per_score.groupBy(*group, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above_w = Window.partitionBy(*group).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*group, "_b", F.coalesce(F.sum("_bp").over(above_w), F.lit(0)).alias("_cp"),
                              F.coalesce(F.sum("_bn").over(above_w), F.lit(0)).alias("_cn"))
    inner = Window.partitionBy(*group, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = per_score.select(*group, "_b", "score", "pos", "neg",
                              F.coalesce(F.sum("pos").over(inner), F.lit(0)).alias("_wp"),
                              F.coalesce(F.sum("neg").over(inner), F.lit(0)).alias("_wn"))
    out = within.join(carry, [*group, "_b"])
    return out.select(*group, "score", "pos", "neg", (F.col("_wp") + F.col("_cp")).alias("pos_above"),
                      (F.col("_wn") + F.col("_cn")).alias("neg_above"))


def roc_auc(verified: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """P(random positive scores above random negative), ties counting one half."""
    counts = score_counts(rain_rows(verified), group)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    neg_below = F.col("negatives") - F.col("neg_above") - F.col("neg")
    contrib = counts.join(totals, list(group)).groupBy(*group, "positives", "negatives").agg(
        F.sum(F.col("pos") * (neg_below + 0.5 * F.col("neg"))).alias("_u"))
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("_u") / (F.col("positives") * F.col("negatives")))
    return contrib.select(*group, "positives", "negatives", auc.alias("auc"))


def pr_auc(verified: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Trapezoid area under the precision-recall curve starting at (recall 0, precision 1)."""
    counts = score_counts(rain_rows(verified), group)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("positives"), (F.sum("pos") + F.sum("neg")).alias("n"))
    c = counts.join(totals, list(group))
    tp = F.col("pos_above") + F.col("pos")
    fp = F.col("neg_above") + F.col("neg")
    prev_tp, prev_fp = F.col("pos_above"), F.col("neg_above")
    recall = F.try_divide(tp, F.col("positives"))
    prev_recall = F.try_divide(prev_tp, F.col("positives"))
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    area = c.groupBy(*group, "positives", "n").agg(
        F.sum((recall - prev_recall) * (precision + prev_precision) / 2.0).alias("_a"))
    one_class = (F.col("positives") == 0) | (F.col("positives") == F.col("n"))
    return area.select(*group, "positives", "n",
                       F.when(one_class, F.lit(None).cast("double")).otherwise(F.col("_a")).alias("pr_auc"))


def probability_scores(verified: DataFrame, group: Sequence[str] = GROUP, eps: float = 1e-6) -> DataFrame:
    rows = rain_rows(verified)
    q = F.least(F.greatest(_p(), F.lit(eps)), F.lit(1.0 - eps))
    ll = _y() * F.log(q) + (F.lit(1.0) - _y()) * F.log(F.lit(1.0) - q)
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg((_p() - _y()) ** 2).alias("brier"), (-F.avg(ll)).alias("log_loss"))


def calibration_error(verified: DataFrame, bins: int = 10, group: Sequence[str] = GROUP) -> DataFrame:
    rows = rain_rows(verified)
    b = F.least(F.floor(_p() * bins), F.lit(bins - 1))
    per_bin = rows.groupBy(*group, b.alias("_bin")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(_y()).alias("_my"), F.avg(_p()).alias("_mp"))
    return per_bin.groupBy(*group).agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).cast("int").alias("bins"),
        F.avg(F.abs(F.col("_my") - F.col("_mp"))).alias("calibration_error"))


THRESHOLD_STEPS = 46


def threshold_value(i: Column) -> Column:
    """Candidate decision threshold number ``i``: 0.05 + 0.02 * i."""
    return F.lit(0.05) + F.lit(0.02) * i.cast("double")


def tune_threshold(verified: DataFrame, group: Sequence[str] = ("model_version_id", "horizon_hours")) -> DataFrame:
    """Best-F1 threshold per group over 46 candidates, ties to the lowest threshold.

    Each row is expanded to the candidates inside the scan and reduced by partial
    aggregation, so only 46 small counters per group reach the shuffle.
    """
    rows = rain_rows(verified).select(*group, "forecast_value", "actual_value")
    t = threshold_value(F.col("_i"))
    expanded = rows.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS - 1))))
    pred = _p() >= t
    pos = _y() == 1.0
    counts = expanded.groupBy(*group, "_i").agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"), F.count_if(~pred & pos).alias("fn"))
    f1 = _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    scored = counts.select(*group, "_i", f1.alias("f1"))
    best = scored.groupBy(*group).agg(F.max_by(F.struct("_i", "f1"), F.struct(F.col("f1"), -F.col("_i"))).alias("_b"))
    return best.select(*group, threshold_value(F.col("_b._i")).alias("best_threshold"),
                       F.col("_b.f1").alias("best_f1"))


def interval_metrics(rows: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Pinball losses at 0.1/0.5/0.9, inclusive coverage of [p10, p90] and mean width."""
    y = _y()

    def pinball(q: float, col: str) -> Column:
        d = y - F.col(col)
        return F.avg(F.greatest(F.lit(q) * d, F.lit(q - 1.0) * d))

    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        pinball(0.1, "p10").alias("pinball_10"), pinball(0.5, "p50").alias("pinball_50"),
        pinball(0.9, "p90").alias("pinball_90"),
        F.avg(((F.col("p10") <= y) & (y <= F.col("p90"))).cast("double")).alias("coverage"),
        F.avg(F.col("p90") - F.col("p10")).alias("width"),
    )
