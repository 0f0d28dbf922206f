"""Dataset jobs: splits, folds, training sets, feature table, sequences, baselines and audits,
with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.config import PROVIDER_MEASURES, SCALED_COLUMNS, TEMPERATURE_HORIZONS
from cirrus.operators import asof as AS
from cirrus.operators import datasets as DS
from cirrus.operators import features as FE
from cirrus.operators import targets as TG
from cirrus.plans.common import PANEL_CTES_SQL, load, panel, run_folder, shared_panel
from cirrus.plans.features import BUILD_TARGETS_SQL
from cirrus.sources.sinks import append_rows
from cirrus.sources.tables import stored


def split_of(spark: SparkSession, root: str) -> DataFrame:
    """Train, validation or test for every clean panel hour (shared by the dataset jobs)."""
    return DS.chronological_split(panel(spark, root))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Train, validation or test for every clean panel hour from the 0.70 and 0.85 time quantiles."""
    return split_of(spark, root)


def chronological_split_approx(spark: SparkSession, root: str) -> DataFrame:
    """The chronological split from sketched time quantiles, reporting the bounds used."""
    return DS.chronological_split(panel(spark, root), approximate=True)


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    """Two expanding folds over the training hours, each tested on a later block of hours."""
    p = shared_panel(spark, root)
    return DS.expanding_folds(p, DS.chronological_split(p))


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled station hour, task and horizon with its split, written once for all fits together with its manifest."""
    out = run_folder(spark, "training-set")
    publish_training_set(spark, root, out)
    return spark.read.parquet(f"{out}/training_set").select("location_id", "observation_time", "task", "horizon_hours", "label", "split")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows, station hours and time bounds per split with a content-derived dataset id, also stored as JSON."""
    manifest = DS.dataset_manifest(DS.labelled_hours(shared_panel(spark, root)))
    return write_manifest(manifest, run_folder(spark, "manifest"))


def write_manifest(manifest: DataFrame, out_dir: str) -> DataFrame:
    """Store the manifest with the feature list as one JSON document below ``out_dir``; return its rows."""
    manifest = stored(manifest, "manifest")
    splits = F.sort_array(F.collect_list(F.struct("split", "row_count", "station_hours", "first_time", "last_time")))
    document = manifest.agg(F.first("dataset_version_id").alias("dataset_version_id"), splits.alias("splits")).withColumns({
        "feature_version_id": F.lit(DS.feature_version_id()), "features": F.array(*[F.lit(n) for n in DS.FEATURE_NAMES])})
    document.coalesce(1).write.mode("overwrite").json(f"{out_dir}/manifest")
    return manifest


def publish_training_set(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the training set once for all fits: one folder per split, plus the manifest as JSON.

    Returns the manifest rows.
    """
    hours = stored(DS.labelled_hours(shared_panel(spark, root)), "labelled-hours")
    # An hour has dozens of labels. They are written where the hour is, to one open file per split, because
    # moving and sorting them takes most of the time.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, "4")
    try:
        DS.training_set(hours).write.mode("overwrite").option("maxRecordsPerFile", 5_000_000).partitionBy("split").parquet(f"{out_dir}/training_set")
    finally:
        spark.conf.set(writers, before)
    return write_manifest(DS.dataset_manifest(hours), out_dir)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of the nine scaled measures over training rows."""
    p = shared_panel(spark, root)
    return FE.standardize_stats(p, DS.chronological_split(p))


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    """Complete 24-hour windows of scaled feature rows per station, labelled 24 hours ahead."""
    p = shared_panel(spark, root)
    return DS.sequence_windows(p, FE.standardize_stats(p, DS.chronological_split(p)))


def asof_provider_forecast(spark: SparkSession, root: str) -> DataFrame:
    """For each clean hour the latest provider forecast already issued and valid by then."""
    return AS.asof_provider_forecast(panel(spark, root), load(spark, root, "forecasts"))


def provider_error_features(spark: SparkSession, root: str) -> DataFrame:
    """Previous-hour provider error and its bias and MAE over the previous 24 full hours."""
    p = shared_panel(spark, root)
    return DS.provider_error_features(AS.asof_provider_forecast(p, load(spark, root, "forecasts")), p)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The full model-input table per clean panel hour."""
    p = shared_panel(spark, root)
    stats = FE.standardize_stats(p, DS.chronological_split(p))
    return DS.feature_table(p, load(spark, root, "forecasts"), load(spark, root, "stations"), stats)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The full model-input table per clean panel hour."""
    return feature_table(spark, root)


def feature_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Leakage counts per station in the as-of feature table."""
    return DS.feature_leakage_audit(asof_provider_forecast(spark, root))


def label_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per station and horizon whether labels or the scaler look past their limits."""
    p = shared_panel(spark, root)
    return DS.label_leakage_audit(p, DS.chronological_split(p))


def climatology_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Mean training label by hour and month, else the overall mean, for every hour and horizon."""
    p = shared_panel(spark, root)
    return DS.climatology_forecast(p, DS.chronological_split(p))


def baseline_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Validation rows of the four temperature baselines in long form (baseline, horizon, label, forecast).

    Every part is cut down to the validation hours before anything is joined or grouped.
    """
    p = shared_panel(spark, root)
    split = DS.chronological_split(p)

    def validation(rows: DataFrame) -> DataFrame:
        return DS.with_split(rows, p).filter(F.col("split") == "validation").drop("split").dropna(subset=["location_id", "observation_time"])

    key = ["location_id", "observation_time", "horizon_hours"]
    wide, names = TG.values_at_offsets(p.select("location_id", "observation_time", "temperature_2m"),
                                       [("temperature_2m", h) for h in TEMPERATURE_HORIZONS])
    arr = F.array(*[F.struct(F.lit(h).cast("int").alias("horizon_hours"),
                             F.col(names[("temperature_2m", h)]).alias("label")) for h in TEMPERATURE_HORIZONS])
    labels = validation(wide).select("location_id", "observation_time", "temperature_2m", F.inline(arr))
    seasonal = validation(TG.seasonal_naive_forecast(p)).groupBy(*key).pivot("season_hours", [24, 168]).agg(F.first("forecast"))
    clim = validation(DS.climatology_forecast(p, split)).withColumnRenamed("forecast", "climatology")
    joined = labels.join(seasonal, key, "left").join(clim, key, "left")
    arr2 = F.array(*[F.struct(F.lit(name).alias("baseline"), col.alias("forecast")) for name, col in (
        ("persistence", F.col("temperature_2m")), ("seasonal_24", F.col("24")), ("seasonal_168", F.col("168")),
        ("climatology", F.col("climatology")))])
    return joined.select(*key, "label", F.inline(arr2))


def baseline_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Validation MAE and RMSE of the four temperature baselines per horizon; their forecasts are stored first."""
    path = f"{run_folder(spark, 'baselines')}/predictions"
    append_rows(baseline_predictions(spark, root), path)
    rows = spark.read.parquet(path).filter(F.col("label").isNotNull() & F.col("forecast").isNotNull())
    err = F.col("forecast") - F.col("label")
    return rows.groupBy("baseline", "horizon_hours").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SPLIT_CTES_SQL = f"""{PANEL_CTES_SQL},
qb AS (SELECT quantile_cont(CAST(epoch_us(observation_time) AS DOUBLE), 0.70) AS q1,
              quantile_cont(CAST(epoch_us(observation_time) AS DOUBLE), 0.85) AS q2 FROM panel),
split AS (SELECT p.location_id, p.observation_time,
                 CASE WHEN epoch_us(p.observation_time) <= qb.q1 THEN 'train'
                      WHEN epoch_us(p.observation_time) <= qb.q2 THEN 'validation' ELSE 'test' END AS split
          FROM panel p CROSS JOIN qb)"""

CHRONOLOGICAL_SPLIT_SQL = f"WITH {SPLIT_CTES_SQL}\nSELECT * FROM split"

EXPANDING_FOLDS_SQL = f"""
WITH {SPLIT_CTES_SQL},
h AS (SELECT observation_time, row_number() OVER (ORDER BY observation_time) AS rk
      FROM (SELECT DISTINCT observation_time FROM split WHERE split = 'train')),
n AS (SELECT count(*) AS n FROM h),
f AS (SELECT fold, n, n // 3 AS size FROM n CROSS JOIN (VALUES (1), (2)) AS t(fold)),
r AS (SELECT f.fold, h.observation_time,
             CASE WHEN h.rk < f.n - (2 - f.fold + 1) * f.size + 1 THEN 'train'
                  WHEN h.rk <= f.n - (2 - f.fold) * f.size THEN 'test' END AS role
      FROM h CROSS JOIN f)
SELECT CAST(r.fold AS INTEGER) AS fold, s.location_id, s.observation_time, r.role
FROM split s JOIN r USING (observation_time) WHERE s.split = 'train' AND r.role IS NOT NULL
"""

BUILD_TRAINING_SET_SQL = f"""
WITH t AS ({BUILD_TARGETS_SQL}), s AS (WITH {SPLIT_CTES_SQL} SELECT * FROM split)
SELECT t.location_id, t.observation_time, t.task, t.horizon_hours, t.label, s.split
FROM t JOIN s USING (location_id, observation_time) WHERE t.label IS NOT NULL
"""

_STATS_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(p.{c}) AS n, avg(p.{c}) AS mean, "
    f"CASE WHEN stddev_pop(p.{c}) IS NULL OR stddev_pop(p.{c}) = 0 THEN 1.0 ELSE stddev_pop(p.{c}) END AS std "
    f"FROM panel p JOIN split s USING (location_id, observation_time) WHERE s.split = 'train'"
    for c in SCALED_COLUMNS)

STANDARDIZE_SQL = f"WITH {SPLIT_CTES_SQL}\n{_STATS_UNION}"

_SCALED_VEC = ", ".join(f"coalesce((b.{c} - st_{c}.mean) / st_{c}.std, 0.0)" for c in SCALED_COLUMNS)
_ST_JOINS = " ".join(f"CROSS JOIN (SELECT mean, std FROM st WHERE column_name = '{c}') AS st_{c}"
                     for c in SCALED_COLUMNS)

SEQUENCE_WINDOWS_SQL = f"""
WITH {SPLIT_CTES_SQL},
st AS ({_STATS_UNION}),
vec AS (SELECT b.location_id, b.observation_time, [{_SCALED_VEC}] AS v FROM panel b {_ST_JOINS}),
w AS (SELECT p.location_id, p.observation_time AS end_time, count(*) AS n, list(v.v ORDER BY v.observation_time) AS features
      FROM panel p JOIN vec v ON v.location_id = p.location_id
       AND v.observation_time BETWEEN p.observation_time - INTERVAL 23 HOUR AND p.observation_time
      GROUP BY ALL),
lab AS (SELECT p.location_id, p.observation_time AS end_time, l.temperature_2m AS label FROM panel p
        JOIN panel l ON l.location_id = p.location_id AND l.observation_time = p.observation_time + INTERVAL 24 HOUR)
SELECT w.location_id, w.end_time, w.features, lab.label FROM w JOIN lab USING (location_id, end_time)
WHERE w.n = 24 AND lab.label IS NOT NULL
"""

_FC_COLS = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in PROVIDER_MEASURES)
_PROVIDER_SELECT = ", ".join(f"f.{m} AS provider_{m}" for m in PROVIDER_MEASURES)

ASOF_CTES_SQL = f"""{PANEL_CTES_SQL},
fcr AS (SELECT location_id, issue_time, valid_time, lead_time_hours, {_FC_COLS},
               row_number() OVER (PARTITION BY location_id, issue_time, valid_time
                                  ORDER BY fetched_at DESC, request_id DESC) AS _rn
        FROM forecasts WHERE provider = 'globalmodel'),
fc1 AS (SELECT * FROM fcr WHERE _rn = 1),
cand AS (SELECT p.location_id, p.observation_time, f.issue_time AS provider_issue_time,
                f.valid_time AS provider_valid_time, f.lead_time_hours AS provider_lead_hours, {_PROVIDER_SELECT},
                row_number() OVER (PARTITION BY p.location_id, p.observation_time
                                   ORDER BY f.valid_time DESC, f.issue_time DESC) AS _rk
         FROM panel p LEFT JOIN fc1 f ON f.location_id = p.location_id AND f.valid_time <= p.observation_time
          AND f.issue_time <= p.observation_time),
asf AS (SELECT * EXCLUDE (_rk) FROM cand WHERE _rk = 1)"""

ASOF_PROVIDER_FORECAST_SQL = f"WITH {ASOF_CTES_SQL}\nSELECT * FROM asf"

PROVIDER_ERROR_FEATURES_SQL = f"""
WITH {ASOF_CTES_SQL},
e AS (SELECT a.location_id, a.observation_time, a.provider_temperature_2m - p.temperature_2m AS err
      FROM asf a JOIN panel p USING (location_id, observation_time))
SELECT x.location_id, x.observation_time,
  (SELECT y.err FROM e y WHERE y.location_id = x.location_id
     AND y.observation_time = x.observation_time - INTERVAL 1 HOUR) AS err_prev,
  (SELECT CASE WHEN count(y.err) = 24 THEN avg(y.err) END FROM e y WHERE y.location_id = x.location_id
     AND y.observation_time >= x.observation_time - INTERVAL 24 HOUR AND y.observation_time < x.observation_time)
     AS bias_24,
  (SELECT CASE WHEN count(y.err) = 24 THEN avg(abs(y.err)) END FROM e y WHERE y.location_id = x.location_id
     AND y.observation_time >= x.observation_time - INTERVAL 24 HOUR AND y.observation_time < x.observation_time)
     AS mae_24
FROM e x
"""

FEATURE_LEAKAGE_AUDIT_SQL = f"""
WITH {ASOF_CTES_SQL}
SELECT location_id, count(*) FILTER (WHERE observation_time > TIMESTAMPTZ '2024-12-31 00:00:00+00') AS future_rows,
  count(*) FILTER (WHERE provider_issue_time > observation_time) AS late_forecast_rows, CAST(0 AS INTEGER) AS bad_columns,
  count(*) FILTER (WHERE observation_time > TIMESTAMPTZ '2024-12-31 00:00:00+00')
    + count(*) FILTER (WHERE provider_issue_time > observation_time) AS violations
FROM asf GROUP BY location_id
"""

_H_VALUES = ", ".join(f"({h})" for h in TEMPERATURE_HORIZONS)

TEMPERATURE_LABELS_CTE_SQL = f"""tl AS (
  SELECT p.location_id, p.observation_time, CAST(q.h AS INTEGER) AS horizon_hours, b.temperature_2m AS label
  FROM panel p CROSS JOIN (VALUES {_H_VALUES}) AS q(h)
  LEFT JOIN panel b ON b.location_id = p.location_id AND b.observation_time = p.observation_time + to_hours(q.h))"""

LABEL_LEAKAGE_AUDIT_SQL = f"""
WITH {SPLIT_CTES_SQL},
{TEMPERATURE_LABELS_CTE_SQL},
per AS (SELECT location_id, horizon_hours, max(observation_time) FILTER (WHERE label IS NOT NULL) AS last_labeled
        FROM tl GROUP BY ALL),
en AS (SELECT location_id, max(observation_time) AS data_end FROM panel GROUP BY 1),
sc AS (SELECT coalesce(epoch_us(max(s.observation_time)) > (SELECT q1 FROM qb), false) AS scaler_violation
       FROM split s WHERE s.split = 'train')
SELECT per.location_id, per.horizon_hours, per.last_labeled, en.data_end,
  coalesce(per.last_labeled + to_hours(per.horizon_hours) > en.data_end + INTERVAL 1 MINUTE, false) AS label_violation,
  sc.scaler_violation
FROM per JOIN en USING (location_id) CROSS JOIN sc
"""

CLIMATOLOGY_CTES_SQL = f"""{SPLIT_CTES_SQL},
{TEMPERATURE_LABELS_CTE_SQL},
tls AS (SELECT tl.*, s.split, hour(tl.observation_time) AS hh, month(tl.observation_time) AS mm
        FROM tl JOIN split s USING (location_id, observation_time)),
cell AS (SELECT horizon_hours, hh, mm, avg(label) AS c FROM tls WHERE split = 'train' AND label IS NOT NULL GROUP BY ALL),
overall AS (SELECT horizon_hours, avg(label) AS a FROM tls WHERE split = 'train' AND label IS NOT NULL GROUP BY ALL),
clim AS (SELECT t.location_id, t.observation_time, t.horizon_hours, coalesce(cell.c, overall.a) AS forecast
         FROM tls t LEFT JOIN cell USING (horizon_hours, hh, mm) LEFT JOIN overall USING (horizon_hours))"""

CLIMATOLOGY_FORECAST_SQL = f"WITH {CLIMATOLOGY_CTES_SQL}\nSELECT * FROM clim"

BASELINE_SCOREBOARD_SQL = f"""
WITH {CLIMATOLOGY_CTES_SQL},
v AS (SELECT t.location_id, t.observation_time, t.horizon_hours, t.label, p.temperature_2m AS persistence,
        (SELECT b.temperature_2m FROM panel b WHERE b.location_id = t.location_id
           AND b.observation_time = t.observation_time + to_hours(t.horizon_hours - 24 * CAST(ceil(t.horizon_hours / 24) AS INTEGER)))
           AS seasonal_24,
        (SELECT b.temperature_2m FROM panel b WHERE b.location_id = t.location_id
           AND b.observation_time = t.observation_time + to_hours(t.horizon_hours - 168 * CAST(ceil(t.horizon_hours / 168) AS INTEGER)))
           AS seasonal_168,
        c.forecast AS climatology
      FROM tls t JOIN panel p USING (location_id, observation_time)
      LEFT JOIN clim c USING (location_id, observation_time, horizon_hours)
      WHERE t.split = 'validation'),
l AS (SELECT 'persistence' AS baseline, horizon_hours, label, persistence AS f FROM v
      UNION ALL SELECT 'seasonal_24', horizon_hours, label, seasonal_24 FROM v
      UNION ALL SELECT 'seasonal_168', horizon_hours, label, seasonal_168 FROM v
      UNION ALL SELECT 'climatology', horizon_hours, label, climatology FROM v)
SELECT baseline, horizon_hours, count(*) AS n, avg(abs(f - label)) AS mae, sqrt(avg((f - label) ^ 2)) AS rmse
FROM l WHERE label IS NOT NULL AND f IS NOT NULL GROUP BY ALL
"""
