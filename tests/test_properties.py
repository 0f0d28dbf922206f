"""Properties of the time-series operators: causality, station isolation, independence from
partitioning, chunk-edge correctness against a brute-force look-up, and idempotent loads."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from cirrus.operators import features as FE
from cirrus.operators import targets as TG
from cirrus.operators import validation as V
from cirrus.operators.windows import previous_time
from tests.helpers import observation_rows, observations

KEY = ["location_id", "observation_time"]


def _hours_with_gaps(n: int) -> list[int]:
    return [i for i in range(n) if i % 37 not in (5, 6) and i % 101 != 50]


def _sorted(df) -> pd.DataFrame:
    return df.toPandas().sort_values(KEY).reset_index(drop=True)


def test_lags_match_brute_force_across_chunk_edges(spark):
    hours = _hours_with_gaps(1600)
    panel = V.clean_panel(observations(spark, observation_rows("s1", hours)))
    lags = _sorted(FE.lag_features(panel)).set_index("observation_time")
    temps = _sorted(panel.select(*KEY, "temperature_2m")).set_index("observation_time")["temperature_2m"]
    for k in FE.TEMP_LAGS:
        expected = temps.reindex(temps.index - pd.Timedelta(hours=k)).to_numpy()
        got = lags[f"temp_lag_{k}"].to_numpy()
        assert ((pd.isna(expected) & pd.isna(got)) | (expected == got)).all(), k


def test_rolling_means_need_full_windows(spark):
    hours = _hours_with_gaps(900)
    panel = V.clean_panel(observations(spark, observation_rows("s1", hours)))
    out = _sorted(FE.rolling_features(panel)).set_index("observation_time")
    temps = _sorted(panel.select(*KEY, "temperature_2m")).set_index("observation_time")["temperature_2m"]
    for t, row in out.iterrows():
        window = [t - pd.Timedelta(hours=h) for h in range(1, 7)]
        present = [temps.get(w) for w in window if w in temps.index]
        if len(present) == 6:
            assert abs(row["temp_mean_6"] - sum(present) / 6) < 1e-9
        else:
            assert pd.isna(row["temp_mean_6"])


def test_future_rows_do_not_change_past_features(spark):
    hours = list(range(200))
    base = observations(spark, observation_rows("s1", hours))
    changed = observations(spark, observation_rows("s1", hours, overrides={h: {"temperature_2m": -50.0}
                                                                           for h in range(150, 200)}))
    cut = F.col("observation_time") < F.lit(pd.Timestamp("2025-01-01T00:00Z") + pd.Timedelta(hours=150))
    a = _sorted(FE.lag_features(V.clean_panel(base)).filter(cut))
    b = _sorted(FE.lag_features(V.clean_panel(changed)).filter(cut))
    pd.testing.assert_frame_equal(a, b)


def test_adding_a_station_leaves_others_unchanged(spark):
    one = observations(spark, observation_rows("s1", _hours_with_gaps(300)))
    two = one.unionByName(observations(spark, observation_rows("s2", range(0, 300, 2))))
    a = _sorted(TG.build_targets(V.clean_panel(one)).filter(F.col("task") == "temperature"))
    b = _sorted(TG.build_targets(V.clean_panel(two)).filter((F.col("task") == "temperature")
                                                            & (F.col("location_id") == "s1")))
    a = a.sort_values(["observation_time", "horizon_hours"]).reset_index(drop=True)
    b = b.sort_values(["observation_time", "horizon_hours"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_results_ignore_partitioning_and_order(spark):
    rows = observation_rows("s1", _hours_with_gaps(400)) + observation_rows("s2", range(100, 500))
    obs = observations(spark, rows)
    shuffled = obs.repartition(7).orderBy(F.rand(3))
    a = _sorted(FE.pressure_tendency(V.clean_panel(obs)))
    b = _sorted(FE.pressure_tendency(V.clean_panel(shuffled)))
    pd.testing.assert_frame_equal(a, b)


def test_previous_time_spans_chunks(spark):
    times = [0, 1, 2, 5000, 5001, 20000]
    df = observations(spark, observation_rows("s1", times)).select("location_id", "observation_time")
    out = previous_time(df, ["location_id"], "observation_time", "prev", chunk_seconds=3600 * 24) \
        .orderBy("observation_time").collect()
    got = [None if r["prev"] is None else r["prev"] for r in out]
    assert got[0] is None and got[1:] == [r["observation_time"] for r in out[:-1]]
