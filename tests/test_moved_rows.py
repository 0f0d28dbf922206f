"""Jobs move one row per station hour, not one per label. The observations are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cirrus.operators import datasets as DS
from cirrus.operators import targets as TG
from cirrus.operators.validation import clean_panel
from tests.helpers import observation_rows, observations


@pytest.fixture(scope="module")
def panel(spark):
    return clean_panel(observations(spark, observation_rows("a", range(120)) + observation_rows("b", range(0, 90, 3)))).localCheckpoint()


def test_climatology_joins_hours_before_it_makes_a_row_per_horizon(panel):
    forecast = DS.climatology_forecast(panel, DS.chronological_split(panel))
    lines = forecast._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_key = next(i for i, line in enumerate(lines) if "Join Inner" in line and "location_id" in line and "observation_time" in line)
    assert next(i for i, line in enumerate(lines) if "Generate inline" in line) < by_key


def test_training_set_is_made_from_hours_without_moving_labels(panel):
    hours = DS.labelled_hours(panel).localCheckpoint()
    rows = DS.training_set(hours)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
    expected = TG.build_targets(panel).filter(F.col("label").isNotNull()).join(DS.chronological_split(panel), DS.KEY).select(*rows.columns)
    assert rows.count() > 1000 and not rows.exceptAll(expected).count() and not expected.exceptAll(rows).count()
