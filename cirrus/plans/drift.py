"""Drift jobs (PSI, KS test, drift report), with reference SQL for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.config import DRIFT_FEATURES
from cirrus.operators import drift as D
from cirrus.plans.common import PANEL_CTES_SQL, shared_panel


def psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index per station and feature, latest week against earlier history."""
    return D.psi(shared_panel(spark, root)).drop("edges")


def psi_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same index with sketched reference deciles, reporting the edges used."""
    out = D.psi(shared_panel(spark, root), approximate=True)
    return out.select("location_id", "feature", "reference_n", "current_n", "edges", "out_of_range", "psi")


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and p-value per station and feature."""
    return D.ks_test(shared_panel(spark, root))


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """PSI, KS and a drift flag per station and feature, with the periods compared."""
    return D.drift_report(shared_panel(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UNPIVOT = " UNION ALL ".join(
    f"SELECT location_id, side, observation_time, '{f}' AS feature, {f} AS value FROM sided" for f in DRIFT_FEATURES)
_FEATURE_LIST = ", ".join(f"('{f}')" for f in DRIFT_FEATURES)

DRIFT_CTES_SQL = f"""{PANEL_CTES_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY observation_time DESC) AS _rk FROM panel),
sided AS (SELECT *, CASE WHEN _rk <= 168 THEN 'current' ELSE 'reference' END AS side FROM ranked),
vals AS (SELECT * FROM ({_UNPIVOT}) WHERE value IS NOT NULL),
keys AS (SELECT s.location_id, f.feature FROM (SELECT DISTINCT location_id FROM panel) s
         CROSS JOIN (VALUES {_FEATURE_LIST}) AS f(feature))"""

PSI_SQL = f"""
WITH {DRIFT_CTES_SQL},
sv AS (SELECT location_id, feature, list_sort(list(value)) AS v, count(*) AS n
       FROM vals WHERE side = 'reference' GROUP BY ALL),
ed AS (SELECT location_id, feature, list_sort(list_distinct(list_transform(range(0, 11), lambda i:
         v[(i * (n - 1)) // 10 + 1]
         + ((i * (n - 1)) % 10) / 10.0 * (v[least((i * (n - 1)) // 10 + 2, n)] - v[(i * (n - 1)) // 10 + 1])))) AS e
       FROM sv),
t AS (SELECT v.*, ed.e, len(ed.e) - 1 AS bins,
             (v.value < ed.e[1] OR v.value > ed.e[len(ed.e)]) AS outside,
             least(len(list_filter(ed.e, lambda x: x <= v.value)) - 1, len(ed.e) - 2) AS bin
      FROM vals v LEFT JOIN ed USING (location_id, feature)),
cnt AS (SELECT location_id, feature, count(*) FILTER (WHERE side = 'reference') AS reference_n,
               count(*) FILTER (WHERE side = 'current') AS current_n,
               count(*) FILTER (WHERE side = 'current' AND coalesce(outside, false)) AS out_of_range
        FROM t GROUP BY ALL),
grid AS (SELECT location_id, feature, bins, unnest(range(0, bins)) AS bin FROM ed JOIN
          (SELECT location_id, feature, len(e) - 1 AS bins FROM ed) USING (location_id, feature) WHERE bins >= 2),
pb AS (SELECT location_id, feature, bin, count(*) FILTER (WHERE side = 'reference') AS r,
              count(*) FILTER (WHERE side = 'current') AS c
       FROM t WHERE bins >= 2 AND NOT outside GROUP BY ALL),
full_bins AS (SELECT g.location_id, g.feature, g.bins, g.bin, coalesce(pb.r, 0) AS r, coalesce(pb.c, 0) AS c
        FROM grid g LEFT JOIN pb USING (location_id, feature, bin)),
sh AS (SELECT *, (r + 1e-6) / (sum(r) OVER w + 1e-6 * bins) AS rs, (c + 1e-6) / (sum(c) OVER w + 1e-6 * bins) AS cs
       FROM full_bins WINDOW w AS (PARTITION BY location_id, feature)),
ps AS (SELECT location_id, feature, sum((cs - rs) * ln(cs / rs)) AS psi FROM sh GROUP BY ALL)
SELECT k.location_id, k.feature, coalesce(cnt.reference_n, 0) AS reference_n, coalesce(cnt.current_n, 0) AS current_n,
  coalesce(cnt.out_of_range, 0) AS out_of_range,
  CASE WHEN coalesce(cnt.reference_n, 0) < 2 OR coalesce(cnt.current_n, 0) < 2 THEN NULL
       WHEN len(ed.e) < 3 THEN 0.0 ELSE ps.psi END AS psi
FROM keys k LEFT JOIN cnt USING (location_id, feature) LEFT JOIN ed USING (location_id, feature)
LEFT JOIN ps USING (location_id, feature)
"""

KS_TEST_SQL = f"""
WITH {DRIFT_CTES_SQL},
pv AS (SELECT location_id, feature, value, count(*) FILTER (WHERE side = 'reference') AS r,
              count(*) FILTER (WHERE side = 'current') AS c FROM vals GROUP BY ALL),
cdf AS (SELECT *, sum(r) OVER w AS cr, sum(c) OVER w AS cc, sum(r) OVER t AS n, sum(c) OVER t AS m FROM pv
        WINDOW w AS (PARTITION BY location_id, feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               t AS (PARTITION BY location_id, feature)),
st AS (SELECT location_id, feature, n, m, max(abs(cr / nullif(n, 0) - cc / nullif(m, 0))) AS d
       FROM cdf GROUP BY location_id, feature, n, m),
z AS (SELECT *, d * sqrt(n * m / (n + m)) AS z FROM st),
pz AS (SELECT location_id, feature,
              2 * sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * z * z)) AS s
       FROM z CROSS JOIN range(1, 101) AS r(k) WHERE d IS NOT NULL GROUP BY ALL)
SELECT k.location_id, k.feature, z.d AS ks_statistic,
  CASE WHEN z.d IS NULL THEN NULL WHEN z.z < 0.2 THEN 1.0 ELSE least(greatest(pz.s, 0.0), 1.0) END AS p_value
FROM keys k LEFT JOIN z USING (location_id, feature) LEFT JOIN pz USING (location_id, feature)
"""

DRIFT_REPORT_SQL = f"""
WITH p AS ({PSI_SQL}), k AS ({KS_TEST_SQL}),
per AS (
  WITH {DRIFT_CTES_SQL}
  SELECT location_id,
    strftime(min(observation_time) FILTER (WHERE side = 'reference'), '%Y-%m-%d %H:%M:%S') || '__' ||
    strftime(max(observation_time) FILTER (WHERE side = 'reference'), '%Y-%m-%d %H:%M:%S') AS reference_period,
    strftime(min(observation_time) FILTER (WHERE side = 'current'), '%Y-%m-%d %H:%M:%S') || '__' ||
    strftime(max(observation_time) FILTER (WHERE side = 'current'), '%Y-%m-%d %H:%M:%S') AS current_period
  FROM sided GROUP BY ALL)
SELECT p.location_id, p.feature, per.reference_period, per.current_period, p.psi, k.ks_statistic, k.p_value,
  0.25 AS threshold, (coalesce(p.psi, 0) > 0.25 OR coalesce(k.p_value < 0.05, false)) AS detected,
  CASE WHEN coalesce(p.psi, 0) > 0.25 OR coalesce(k.p_value < 0.05, false) THEN 'drift'
       WHEN p.psi > 0.15 THEN 'warning' ELSE 'ok' END AS status
FROM p JOIN k USING (location_id, feature) LEFT JOIN per USING (location_id)
"""
