"""Example cases: validation, dedupe, labels, leakage, drift, gate and alert cooldown."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions import codes as C
from cirrus.operators import datasets as DS
from cirrus.operators import lifecycle as L
from cirrus.operators import validation as V
from tests.helpers import T0, observation_rows, observations


def test_clean_frame_passes_validation(spark):
    obs = observations(spark, observation_rows("s1", range(72)))
    report = V.validation_report(obs).collect()[0]
    assert report["rows_in"] == 72 and report["rejected_rows"] == 0 and report["passed"]
    assert V.clean_panel(obs).count() == 72


def test_out_of_range_row_is_rejected_without_failing(spark):
    obs = observations(spark, observation_rows("s1", range(72), overrides={0: {"temperature_2m": 200.0}}))
    report = V.validation_report(obs).collect()[0]
    assert report["rejected_rows"] == 1 and report["rows_out"] == 71 and report["passed"]
    failed = V.range_filter(obs).filter(~F.col("accepted")).collect()
    assert [r["failed_columns"] for r in failed] == [["temperature_2m"]]


def test_values_on_range_limits_pass(spark):
    limits = {0: {"relative_humidity_2m": 100.0, "pressure_msl": 870.0, "temperature_2m": -90.0},
              1: {"wind_direction_10m": 360.0, "visibility": 0.0, "apparent_temperature": 70.0}}
    obs = observations(spark, observation_rows("s1", range(2), overrides=limits))
    assert V.clean_panel(obs).count() == 2


def test_first_write_wins_for_a_repeated_key(spark):
    first = observation_rows("s1", [0], overrides={0: {"temperature_2m": 20.0}})
    later = observation_rows("s1", [0], overrides={0: {"temperature_2m": 21.0}}, ingested_after=timedelta(days=3))
    rows = V.dedupe_observations(observations(spark, first + later)).collect()
    assert len(rows) == 1 and rows[0]["temperature_2m"] == 20.0 and rows[0]["deliveries"] == 2


def test_nan_reads_as_null(spark):
    obs = observations(spark, observation_rows("s1", [0], overrides={0: {"temperature_2m": float("nan")}}))
    assert V.clean_panel(obs).collect()[0]["temperature_2m"] is None


def test_gap_of_exactly_the_limit_is_not_a_gap(spark):
    obs = observations(spark, observation_rows("s1", [0, 24, 49]))
    gaps = V.detect_gaps(obs).collect()
    assert [(g["gap_hours"]) for g in gaps] == [25.0]


def test_compass_condition_and_intensity_boundaries(spark):
    df = spark.createDataFrame(
        [(11.25, 4, 0.2), (348.75, 63, 2.5), (360.0, 66, None), (-10.0, 95, 64.5), (None, None, 0.19)],
        "d double, code long, mm double")
    out = df.select(C.compass_index("d").alias("s"), C.compass_label(C.compass_index("d")).alias("sl"),
                    C.condition_index("code").alias("c"), C.condition_label("code").alias("cl"),
                    C.rain_intensity("mm").alias("i"), C.rain_flag("mm").alias("r")).collect()
    assert [(r["s"], r["sl"]) for r in out] == [(1, "NNE"), (0, "N"), (0, "N"), (0, "N"), (None, None)]
    assert [(r["c"], r["cl"]) for r in out] == [(2, "cloudy"), (4, "rain"), (5, "heavy_rain"), (7, "thunderstorm"),
                                                (None, "cloudy")]
    assert [r["i"] for r in out] == ["light", "moderate", "no_rain", "very_heavy", "no_rain"]
    assert [r["r"] for r in out] == [0.0, 1.0, None, 1.0, 0.0]


def test_regime_rule_order_keeps_codes_63_to_67_rainy(spark):
    df = spark.createDataFrame([(65, 10.0, 5.0, 20.0), (None, 8.0, 5.0, 20.0), (None, None, 31.0, 45.0),
                                (None, None, None, -1.0)], "c long, p double, w double, t double")
    out = [r[0] for r in df.select(C.weather_regime("c", "p", "w", "t")).collect()]
    assert out == ["rainy", "heavy_rain", "high_wind", "cold"]


def _leak_frame(spark, times, extra_column=None):
    schema = "location_id string, observation_time timestamp, provider_issue_time timestamp"
    rows = [("s1", t, t - timedelta(hours=1)) for t in times]
    df = spark.createDataFrame(rows, schema)
    if extra_column:
        df = df.withColumn(extra_column, F.lit(1.0))
    return df


def test_future_rows_are_counted_as_leakage(spark):
    issued = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)
    past = _leak_frame(spark, [datetime(2025, 6, 1, h, tzinfo=timezone.utc) for h in (10, 11)])
    assert DS.feature_leakage_audit(past, issued).collect()[0]["violations"] == 0
    future = _leak_frame(spark, [datetime(2025, 6, 1, 13, tzinfo=timezone.utc)])
    assert DS.feature_leakage_audit(future, issued).collect()[0]["future_rows"] == 1


def test_non_causal_column_name_is_leakage(spark):
    df = _leak_frame(spark, [T0], extra_column="lead_temperature")
    row = DS.feature_leakage_audit(df, datetime(2030, 1, 1, tzinfo=timezone.utc)).collect()[0]
    assert row["bad_columns"] == 1 and row["violations"] == 1


def _versions(spark, rows):
    schema = T.StructType([
        T.StructField("version_id", T.StringType()), T.StructField("model_name", T.StringType()),
        T.StructField("task", T.StringType()), T.StructField("horizon_hours", T.IntegerType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    ])
    return spark.createDataFrame(rows, schema)


def test_quality_gate_cases(spark):
    versions = _versions(spark, [
        ("bad", "m1", "temperature", 24, {"mase": 1.2, "skill_vs_persistence": -0.1}),
        ("good", "m2", "temperature", 24, {"mase": 0.5, "skill_vs_persistence": 0.2}),
        ("nan", "m3", "rain_occurrence", 1, {"pr_auc": float("nan")}),
        ("other", "m4", "humidity", 6, {}),
    ])
    out = {r["version_id"]: r for r in L.quality_gate(versions).collect()}
    assert not out["bad"]["passes"] and out["good"]["passes"] and not out["nan"]["passes"] and out["other"]["passes"]
    assert all(r["run_passes"] for r in out.values())


def test_cooldown_emits_only_after_thirty_minutes(spark):
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(i, "data_drift", "WARNING", "s1:temperature_2m", "made-up message", None, t + timedelta(minutes=m))
            for i, m in enumerate([0, 20, 30, 59])]
    rows.append((9, "data_drift", "WARNING", "s2:temperature_2m", "made-up message", None, t))
    requests = spark.createDataFrame(rows, L.ALERT_SCHEMA)
    emitted = sorted(r["request_id"] for r in L.raise_alerts(requests).collect())
    assert emitted == [0, 2, 9]


def test_registry_replay_promote_retire_and_rollback(spark):
    versions = spark.createDataFrame(
        [("a", "temperature", 24, "Candidate"), ("b", "temperature", 24, "Candidate"), ("c", "temperature", 24, "Staging")],
        "version_id string, task string, horizon_hours int, stage string")
    events = spark.createDataFrame(
        [(1, "a", "temperature", 24, "promote"), (2, "b", "temperature", 24, "promote"),
         (3, "b", "temperature", 24, "rollback"), (4, "zzz", "temperature", 24, "promote"),
         (5, "c", "temperature", 24, "approve ")],
        "deployment_id long, model_version_id string, task string, horizon_hours int, action string")
    state = {r["version_id"]: (r["stage"], r["last_event_id"]) for r in L.registry_state(versions, events).collect()}
    assert state == {"a": ("Champion", 3), "b": ("Retired", 3), "c": ("Candidate", 5)}


def test_measure_fallbacks(spark):
    from cirrus.operators import features as FE

    df = spark.createDataFrame([(20.0, None, 60.0, None, 10.0, None, 1013.0, None)],
                               "temperature_2m double, apparent_temperature double, relative_humidity_2m double, "
                               "dew_point_2m double, wind_speed_10m double, wind_gusts_10m double, "
                               "pressure_msl double, surface_pressure double")
    plain = FE.fill_measures(df).collect()[0]
    assert plain["apparent_temperature"] == 20.0 and plain["wind_gusts_10m"] is None
    shown = FE.fill_measures(df, display=True).collect()[0]
    assert abs(shown["wind_gusts_10m"] - 13.5) < 1e-9 and shown["surface_pressure"] == 1013.0
    assert abs(shown["dew_point_2m"] - 12.0) < 1e-9


def test_quarantine_holds_every_rejected_row(spark, root_medium):
    from cirrus.sources.tables import read_table

    obs = read_table(spark, root_medium, "observations")
    rejected = V.validation_report(obs).agg(F.sum("rejected_rows")).first()[0]
    assert V.quarantine(obs).count() == rejected
