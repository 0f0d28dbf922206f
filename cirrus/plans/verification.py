"""Verification and metric jobs over stored predictions, with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.config import CLASS_TASKS, REGRESSION_TASKS, TASK_NAMES, TASKS, VERIFICATION_BUCKETS
from cirrus.operators import metrics as M
from cirrus.operators import verification as VF
from cirrus.plans.common import PANEL_CTES_SQL, load, panel, shared_panel
from cirrus.plans.features import encode_sql


def verified(spark: SparkSession, root: str) -> DataFrame:
    """Verification rows of every stored prediction (nothing verified yet)."""
    return VF.verify_forecasts(load(spark, root, "predictions"), panel(spark, root))


def verify_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Verification rows of every stored prediction against later observations."""
    return verified(spark, root)


def verification_summary(spark: SparkSession, root: str) -> DataFrame:
    """Verification errors by task and lead, by task and overall."""
    return VF.verification_summary(verified(spark, root))


def lead_bucket_errors(spark: SparkSession, root: str) -> DataFrame:
    """Verification errors per task in lead-time buckets."""
    return VF.lead_bucket_errors(verified(spark, root))


def trailing_performance(spark: SparkSession, root: str) -> DataFrame:
    """Errors per model and task over the last week of verified hours."""
    return VF.trailing_performance(verified(spark, root))


def promotion_impact(spark: SparkSession, root: str) -> DataFrame:
    """Forecast errors in the week before and the week after each promotion."""
    return VF.promotion_impact(load(spark, root, "deployments"), verified(spark, root))


def error_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Temperature errors by regime, hour, month, weekday and 4-hour block."""
    p = shared_panel(spark, root)
    return VF.error_analysis(VF.verify_forecasts(load(spark, root, "predictions"), p), p)


def compare_forecasters(spark: SparkSession, root: str) -> DataFrame:
    """Temperature models against the provider and persistence on shared hours."""
    p = shared_panel(spark, root)
    return VF.compare_forecasters(VF.verify_forecasts(load(spark, root, "predictions"), p),
                                  load(spark, root, "forecasts"), p)


def hurdle_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Hurdle rainfall forecast with bounds from occurrence and amount predictions."""
    return VF.hurdle_rainfall(load(spark, root, "predictions"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and R2 per model, task and horizon."""
    return M.regression_metrics(verified(spark, root))


def mase(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute scaled error per model, task and horizon."""
    return M.mase(verified(spark, root))


def skill_score(spark: SparkSession, root: str) -> DataFrame:
    """Skill against persistence per model, task and horizon."""
    p = shared_panel(spark, root)
    return M.skill_score(VF.verify_forecasts(load(spark, root, "predictions"), p), p)


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of rain-occurrence models."""
    return M.binary_metrics(verified(spark, root))


def macro_f1(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro F1 of the class models."""
    return M.macro_f1(verified(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC area of rain-occurrence probabilities."""
    return M.roc_auc(verified(spark, root))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid precision-recall area of rain-occurrence probabilities."""
    return M.pr_auc(verified(spark, root))


def probability_scores(spark: SparkSession, root: str) -> DataFrame:
    """Brier score and log loss of rain-occurrence probabilities."""
    return M.probability_scores(verified(spark, root))


def calibration_error(spark: SparkSession, root: str) -> DataFrame:
    """Expected calibration error over ten equal-width bins."""
    return M.calibration_error(verified(spark, root))


def tune_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The F1-best decision threshold per rain model and horizon."""
    return M.tune_threshold(verified(spark, root))


def interval_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Pinball losses, coverage and width of quantile forecasts."""
    return M.interval_metrics(VF.quantile_rows(load(spark, root, "predictions"), panel(spark, root)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _in(names) -> str:
    return "(" + ", ".join(f"'{n}'" for n in names) + ")"


_SOURCE_BY_TASK = "CASE n.task " + " ".join(f"WHEN '{t.name}' THEN CAST(p.{t.source} AS DOUBLE)" for t in TASKS) + " END"
_SOURCE_AT_ISSUE = "CASE v.task " + " ".join(f"WHEN '{t.name}' THEN CAST(p.{t.source} AS DOUBLE)" for t in TASKS) + " END"

# DuckDB CTEs ending in `verified`: newest known-task prediction per key, joined to the panel.
VERIFIED_CTES_SQL = f"""{PANEL_CTES_SQL},
nw AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version_id, task, location_id, valid_time
                               ORDER BY created_at DESC, prediction_id DESC) AS _rn
  FROM predictions WHERE task IN {_in(TASK_NAMES)} AND prediction IS NOT NULL) WHERE _rn = 1),
vj AS (SELECT n.*, CASE WHEN n.task = 'rain_occurrence' THEN n.probability ELSE n.prediction END AS forecast_value,
              {encode_sql('n.task', _SOURCE_BY_TASK)} AS actual_value
       FROM nw n JOIN panel p ON p.location_id = n.location_id AND p.observation_time = n.valid_time),
verified AS (
  SELECT model_version_id, task, location_id, valid_time, issue_time, horizon_hours,
         (epoch_us(valid_time) - epoch_us(issue_time)) / 3600000000.0 AS lead_time_hours, forecast_value, actual_value,
         CASE WHEN task IN {_in(CLASS_TASKS)} THEN CASE WHEN forecast_value IS NULL THEN NULL
              WHEN forecast_value = actual_value THEN 0.0 ELSE 1.0 END
              ELSE forecast_value - actual_value END AS error
  FROM vj WHERE actual_value IS NOT NULL)"""

VERIFY_FORECASTS_SQL = f"WITH {VERIFIED_CTES_SQL}\nSELECT * FROM verified"

_G = "model_version_id, task, horizon_hours"
_REG = f"reg AS (SELECT * FROM verified WHERE task IN {_in(REGRESSION_TASKS)} AND forecast_value IS NOT NULL)"
_RAIN = "rain AS (SELECT * FROM verified WHERE task = 'rain_occurrence' AND forecast_value IS NOT NULL)"

REGRESSION_METRICS_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_REG},
a AS (SELECT {_G}, count(*) AS n, avg(abs(forecast_value - actual_value)) AS mae,
             sqrt(avg((forecast_value - actual_value) ^ 2)) AS rmse, sum((forecast_value - actual_value) ^ 2) AS sse,
             avg(actual_value) AS my, max(actual_value) = min(actual_value) AS constant FROM reg GROUP BY ALL),
b AS (SELECT r.model_version_id, r.task, r.horizon_hours, sum((r.actual_value - a.my) ^ 2) AS sst
      FROM reg r JOIN a USING (model_version_id, task, horizon_hours) GROUP BY ALL)
SELECT {_G}, n, mae, rmse,
  CASE WHEN constant THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
FROM a JOIN b USING (model_version_id, task, horizon_hours)
"""

MASE_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_REG},
s AS (SELECT {_G}, count(*) AS n, avg(abs(forecast_value - actual_value)) AS mae FROM reg GROUP BY ALL),
pairs AS (
  SELECT r.model_version_id, r.task, r.horizon_hours, abs(r.actual_value - e.actual_value) AS d
  FROM reg r JOIN s USING (model_version_id, task, horizon_hours)
  JOIN reg e ON e.model_version_id = r.model_version_id AND e.task = r.task AND e.horizon_hours = r.horizon_hours
   AND e.location_id = r.location_id
   AND e.valid_time = r.valid_time - to_hours(CASE WHEN s.n <= 24 THEN 1 ELSE 24 END)),
sc AS (SELECT {_G}, avg(d) AS scale FROM pairs GROUP BY ALL)
SELECT {_G}, n, mae, scale,
  CASE WHEN scale IS NULL THEN NULL WHEN scale = 0 THEN 'Infinity'::DOUBLE ELSE mae / scale END AS mase
FROM s LEFT JOIN sc USING (model_version_id, task, horizon_hours)
"""

SKILL_SCORE_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_REG},
b AS (SELECT v.*, {_SOURCE_AT_ISSUE} AS base
      FROM reg v JOIN panel p ON p.location_id = v.location_id AND p.observation_time = v.issue_time),
a AS (SELECT {_G}, count(*) AS n, sum((forecast_value - actual_value) ^ 2) AS sse_model,
             sum((base - actual_value) ^ 2) AS sse_persistence FROM b WHERE base IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sse_persistence = 0 THEN 0.0 ELSE 1 - sse_model / sse_persistence END AS skill FROM a
"""

BINARY_METRICS_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_RAIN},
c AS (SELECT {_G},
        count(*) FILTER (WHERE forecast_value >= 0.45 AND actual_value = 1) AS tp,
        count(*) FILTER (WHERE forecast_value >= 0.45 AND actual_value <> 1) AS fp,
        count(*) FILTER (WHERE forecast_value < 0.45 AND actual_value = 1) AS fn,
        count(*) FILTER (WHERE forecast_value < 0.45 AND actual_value <> 1) AS tn FROM rain GROUP BY ALL)
SELECT *, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

MACRO_F1_SQL = f"""
WITH {VERIFIED_CTES_SQL},
k AS (SELECT * FROM verified WHERE task IN {_in(CLASS_TASKS)} AND forecast_value IS NOT NULL),
cls AS (SELECT DISTINCT {_G}, actual_value AS c FROM k UNION SELECT DISTINCT {_G}, forecast_value FROM k),
pc AS (SELECT cls.model_version_id, cls.task, cls.horizon_hours, cls.c,
         count(*) FILTER (WHERE k.actual_value = cls.c AND k.forecast_value = cls.c) AS tp,
         count(*) FILTER (WHERE k.actual_value = cls.c) AS ny, count(*) FILTER (WHERE k.forecast_value = cls.c) AS np
       FROM cls JOIN k USING (model_version_id, task, horizon_hours) GROUP BY ALL),
m AS (SELECT {_G}, CAST(count(*) AS INTEGER) AS classes,
             avg(CASE WHEN ny + np = 0 THEN 0.0 ELSE 2.0 * tp / (ny + np) END) AS macro_f1 FROM pc GROUP BY ALL),
a AS (SELECT {_G}, count(*) AS n, avg(CAST(forecast_value = actual_value AS DOUBLE)) AS accuracy FROM k GROUP BY ALL)
SELECT {_G}, n, classes, accuracy, macro_f1 FROM a JOIN m USING (model_version_id, task, horizon_hours)
"""

ROC_AUC_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_RAIN},
t AS (SELECT {_G}, count(*) FILTER (WHERE actual_value = 1) AS positives,
             count(*) FILTER (WHERE actual_value <> 1) AS negatives FROM rain GROUP BY ALL),
u AS (SELECT a.model_version_id, a.task, a.horizon_hours,
             sum(CASE WHEN a.forecast_value > b.forecast_value THEN 1.0
                      WHEN a.forecast_value = b.forecast_value THEN 0.5 ELSE 0.0 END) AS u
      FROM rain a JOIN rain b USING (model_version_id, task, horizon_hours)
      WHERE a.actual_value = 1 AND b.actual_value <> 1 GROUP BY ALL)
SELECT t.*, CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE u.u / (positives * negatives) END AS auc
FROM t LEFT JOIN u USING (model_version_id, task, horizon_hours)
"""

PR_AUC_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_RAIN},
t AS (SELECT {_G}, count(*) FILTER (WHERE actual_value = 1) AS positives, count(*) AS n FROM rain GROUP BY ALL),
s AS (SELECT {_G}, forecast_value AS score, count(*) FILTER (WHERE actual_value = 1) AS pos,
             count(*) FILTER (WHERE actual_value <> 1) AS neg FROM rain GROUP BY ALL),
c AS (SELECT s.*, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM s
      WINDOW w AS (PARTITION BY model_version_id, task, horizon_hours ORDER BY score DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT c.*, t.positives, t.n, tp / t.positives AS recall, tp / (tp + fp) AS precision
        FROM c JOIN t USING (model_version_id, task, horizon_hours)),
seg AS (SELECT *, coalesce(lag(recall) OVER w, 0.0) AS prev_recall, coalesce(lag(precision) OVER w, 1.0) AS prev_precision
        FROM pts WINDOW w AS (PARTITION BY model_version_id, task, horizon_hours ORDER BY score DESC))
SELECT {_G}, positives, n,
  CASE WHEN positives = 0 OR positives = n THEN NULL
       ELSE sum((recall - prev_recall) * (precision + prev_precision) / 2) END AS pr_auc
FROM seg GROUP BY {_G}, positives, n
"""

PROBABILITY_SCORES_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_RAIN},
q AS (SELECT *, least(greatest(forecast_value, 1e-6), 1 - 1e-6) AS q FROM rain)
SELECT {_G}, count(*) AS n, avg((forecast_value - actual_value) ^ 2) AS brier,
  -avg(actual_value * ln(q) + (1 - actual_value) * ln(1 - q)) AS log_loss
FROM q GROUP BY ALL
"""

CALIBRATION_ERROR_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_RAIN},
b AS (SELECT {_G}, least(floor(forecast_value * 10), 9) AS bin, count(*) AS n, avg(actual_value) AS my,
             avg(forecast_value) AS mp FROM rain GROUP BY ALL)
SELECT {_G}, sum(n) AS n, CAST(count(*) AS INTEGER) AS bins, avg(abs(my - mp)) AS calibration_error
FROM b GROUP BY ALL
"""

TUNE_THRESHOLD_SQL = f"""
WITH {VERIFIED_CTES_SQL},
{_RAIN},
th AS (SELECT range AS i, 0.05 + 0.02 * range AS t FROM range(0, 46)),
c AS (SELECT r.model_version_id, r.horizon_hours, th.i, th.t,
             count(*) FILTER (WHERE r.forecast_value >= th.t AND r.actual_value = 1) AS tp,
             count(*) FILTER (WHERE r.forecast_value >= th.t AND r.actual_value <> 1) AS fp,
             count(*) FILTER (WHERE r.forecast_value < th.t AND r.actual_value = 1) AS fn
      FROM rain r CROSS JOIN th GROUP BY ALL),
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version_id, horizon_hours ORDER BY f1 DESC, i) AS rk FROM f)
SELECT model_version_id, horizon_hours, t AS best_threshold, f1 AS best_f1 FROM r WHERE rk = 1
"""

INTERVAL_METRICS_SQL = f"""
WITH {PANEL_CTES_SQL},
nw AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version_id, task, location_id, valid_time
                               ORDER BY created_at DESC, prediction_id DESC) AS _rn
  FROM predictions WHERE task IN {_in(TASK_NAMES)} AND p10 IS NOT NULL AND p50 IS NOT NULL AND p90 IS NOT NULL)
  WHERE _rn = 1),
j AS (SELECT n.*, {encode_sql('n.task', _SOURCE_BY_TASK)} AS y
      FROM nw n JOIN panel p ON p.location_id = n.location_id AND p.observation_time = n.valid_time)
SELECT {_G}, count(*) AS n,
  avg(greatest(0.1 * (y - p10), (0.1 - 1) * (y - p10))) AS pinball_10,
  avg(greatest(0.5 * (y - p50), (0.5 - 1) * (y - p50))) AS pinball_50,
  avg(greatest(0.9 * (y - p90), (0.9 - 1) * (y - p90))) AS pinball_90,
  avg(CAST(p10 <= y AND y <= p90 AS DOUBLE)) AS coverage, avg(p90 - p10) AS width
FROM j WHERE y IS NOT NULL GROUP BY ALL
"""

VERIFICATION_SUMMARY_SQL = f"""
WITH {VERIFIED_CTES_SQL}
SELECT CASE WHEN GROUPING(task) = 1 THEN 'all' WHEN GROUPING(lead_time_hours) = 1 THEN 'task' ELSE 'task_lead' END
         AS grouping,
  task, lead_time_hours, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM verified WHERE error IS NOT NULL
GROUP BY GROUPING SETS ((task, lead_time_hours), (task), ())
"""

_VB_CASE = "CASE " + " ".join(
    f"WHEN lead_time_hours > {lo} AND lead_time_hours <= {hi} THEN '{label}'" for label, lo, hi in VERIFICATION_BUCKETS
) + " END"

LEAD_BUCKET_ERRORS_SQL = f"""
WITH {VERIFIED_CTES_SQL},
e AS (SELECT task, lead_time_hours, coalesce(error, forecast_value - actual_value) AS err, {_VB_CASE} AS bucket
      FROM verified)
SELECT task, bucket, CAST(CAST(trunc(median(lead_time_hours)) AS BIGINT) AS VARCHAR) || 'h' AS label, count(*) AS n,
  avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse, avg(err) AS bias
FROM e WHERE err IS NOT NULL AND bucket IS NOT NULL GROUP BY task, bucket
"""

TRAILING_PERFORMANCE_SQL = f"""
WITH {VERIFIED_CTES_SQL},
en AS (SELECT model_version_id, task, max(valid_time) AS window_end FROM verified GROUP BY ALL)
SELECT v.model_version_id, v.task, en.window_end - INTERVAL 168 HOUR AS window_start, en.window_end, count(*) AS n,
  avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM verified v JOIN en USING (model_version_id, task)
WHERE v.valid_time > en.window_end - INTERVAL 168 HOUR AND error IS NOT NULL
GROUP BY v.model_version_id, v.task, en.window_end
"""

PROMOTION_IMPACT_SQL = f"""
WITH {VERIFIED_CTES_SQL},
s AS (
  SELECT d.deployment_id, d.model_version_id, d.task, d.horizon_hours, d.created_at,
    count(v.task) FILTER (WHERE v.issue_time < d.created_at) AS n_before,
    avg(abs(v.error)) FILTER (WHERE v.issue_time < d.created_at) AS mae_before,
    count(v.task) FILTER (WHERE v.issue_time >= d.created_at) AS n_after,
    avg(abs(v.error)) FILTER (WHERE v.issue_time >= d.created_at) AS mae_after
  FROM deployments d LEFT JOIN verified v ON v.task = d.task AND v.horizon_hours = d.horizon_hours
    AND v.issue_time >= d.created_at - INTERVAL 168 HOUR AND v.issue_time < d.created_at + INTERVAL 168 HOUR
  WHERE d.action = 'promote' GROUP BY ALL)
SELECT *, CASE WHEN mae_before <> 0 THEN 100 * (mae_after - mae_before) / mae_before END AS change_pct FROM s
"""

ERROR_ANALYSIS_SQL = f"""
WITH {VERIFIED_CTES_SQL},
t AS (SELECT v.error, v.valid_time, coalesce(
        CASE WHEN p.location_id IS NULL THEN NULL
             WHEN p.weather_code <= 1 THEN 'clear' WHEN p.weather_code BETWEEN 2 AND 3 THEN 'cloudy'
             WHEN p.weather_code BETWEEN 51 AND 67 THEN 'rainy'
             WHEN p.weather_code BETWEEN 63 AND 67 OR p.precipitation >= 7.5 THEN 'heavy_rain'
             WHEN p.weather_code BETWEEN 95 AND 99 THEN 'storm' WHEN p.wind_speed_10m >= 30 THEN 'high_wind'
             WHEN p.temperature_2m >= 40 THEN 'extreme_heat' WHEN p.temperature_2m <= 0 THEN 'cold'
             ELSE 'moderate' END, 'moderate') AS regime
      FROM verified v LEFT JOIN panel p ON p.location_id = v.location_id AND p.observation_time = v.valid_time
      WHERE v.task = 'temperature' AND v.error IS NOT NULL),
d AS (SELECT 'regime' AS dimension, regime AS dimension_value, error FROM t
      UNION ALL SELECT 'hour', CAST(hour(valid_time) AS VARCHAR), error FROM t
      UNION ALL SELECT 'month', CAST(month(valid_time) AS VARCHAR), error FROM t
      UNION ALL SELECT 'weekday', CAST(isodow(valid_time) - 1 AS VARCHAR), error FROM t
      UNION ALL SELECT 'block', CAST(hour(valid_time) // 4 AS VARCHAR), error FROM t)
SELECT dimension, dimension_value, count(*) AS n, avg(abs(error)) AS mae FROM d GROUP BY ALL
"""

COMPARE_FORECASTERS_SQL = f"""
WITH {VERIFIED_CTES_SQL},
fcx AS (
  SELECT location_id, issue_time, valid_time, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t,
         row_number() OVER (PARTITION BY location_id, provider, issue_time, valid_time
                            ORDER BY fetched_at DESC, request_id DESC) AS _rn
  FROM forecasts WHERE provider = 'globalmodel'),
fr AS (SELECT * FROM fcx WHERE _rn = 1),
tv AS (SELECT * FROM verified WHERE task = 'temperature'),
pv AS (SELECT model_version_id, location_id, valid_time, provider_value FROM (
         SELECT v.model_version_id, v.location_id, v.valid_time, f.t AS provider_value,
                row_number() OVER (PARTITION BY v.model_version_id, v.location_id, v.valid_time
                                   ORDER BY f.issue_time DESC) AS _rk
         FROM tv v JOIN fr f ON f.location_id = v.location_id AND f.valid_time = v.valid_time
         AND f.issue_time <= v.issue_time) WHERE _rk = 1),
j AS (SELECT v.*, pv.provider_value, p.temperature_2m AS persistence_value
      FROM tv v JOIN pv USING (model_version_id, location_id, valid_time)
      JOIN panel p ON p.location_id = v.location_id AND p.observation_time = v.issue_time
      WHERE pv.provider_value IS NOT NULL AND p.temperature_2m IS NOT NULL),
a AS (SELECT model_version_id, horizon_hours, count(*) AS n, avg(abs(forecast_value - actual_value)) AS model_mae,
             avg(abs(provider_value - actual_value)) AS provider_mae,
             avg(abs(persistence_value - actual_value)) AS persistence_mae FROM j GROUP BY ALL)
SELECT *, CASE WHEN provider_mae <> 0 THEN 100 * (provider_mae - model_mae) / provider_mae END
         AS improvement_vs_provider,
       CASE WHEN persistence_mae <> 0 THEN 100 * (persistence_mae - model_mae) / persistence_mae END
         AS improvement_vs_persistence
FROM a
"""

HURDLE_RAINFALL_SQL = """
WITH nw AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, issue_time, horizon_hours, task
                               ORDER BY created_at DESC, prediction_id DESC) AS _rn
  FROM predictions WHERE task IN ('rain_occurrence', 'precipitation_amount')) WHERE _rn = 1),
pr AS (SELECT location_id, issue_time, horizon_hours,
              max(CASE WHEN task = 'rain_occurrence' THEN probability END) AS p,
              max(CASE WHEN task = 'precipitation_amount' THEN prediction END) AS a FROM nw GROUP BY ALL),
k AS (SELECT *, round_even(CAST(greatest(0.1, a * sqrt(p)) AS DECIMAL(38, 10)), 2) AS wet FROM pr
      WHERE p IS NOT NULL AND a IS NOT NULL)
SELECT location_id, issue_time, horizon_hours, p AS probability,
  CASE WHEN p < 0.45 THEN 0.0 ELSE CAST(wet AS DOUBLE) END AS rain_mm,
  CASE WHEN p < 0.45 THEN 0.0 ELSE CAST(wet AS DOUBLE) END AS lower_mm,
  CASE WHEN p < 0.45 THEN CAST(round_even(CAST(0.5 * p AS DECIMAL(38, 10)), 2) AS DOUBLE)
       ELSE CAST(wet AS DOUBLE) END AS upper_mm
FROM k
"""
