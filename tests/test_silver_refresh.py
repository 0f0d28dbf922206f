"""Refreshing the published panel: same rows as a full publication, untouched dates stay as they are."""

from __future__ import annotations

import os

import pytest

from cirrus.config import HOURLY_COLUMNS
from cirrus.plans import quality, silver
from cirrus.sources.sinks import append_absent_by_day, read_days
from tests.helpers import T0, observation_rows, observations

KEY = ["location_id", "observation_time"]


def _files(folder: str) -> dict[str, set[str]]:
    return {day: set(os.listdir(os.path.join(folder, day))) for day in os.listdir(folder) if day.startswith("day=")}


def test_only_changed_dates_are_rewritten_and_rejected_hours_stay_taken(spark, tmp_path):
    """Made-up hours of three days; hour 30 was rejected before and comes again with a good value."""
    out = str(tmp_path / "silver")
    stored = observation_rows("a", [0, 1, 30, 50], overrides={30: {"temperature_2m": 900.0}})
    quality.publish_rows(spark, observations(spark, stored), out)
    before = _files(f"{out}/panel")
    later = observation_rows("a", [1, 2, 30]) + observation_rows("b", [3])
    later = [(*row[:-1], T0.replace(year=2026)) for row in later]
    changes = silver.refresh_silver(spark, observations(spark, later), out).collect()
    assert [(str(c.date), c.rows_before, c.rows_added, c.rows_after, c.stations) for c in changes] == [("2025-01-01", 2, 2, 4, 2)]
    after = _files(f"{out}/panel")
    assert after.keys() == before.keys() and {d for d in after if after[d] != before[d]} == {"day=2025-01-01"}
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["duplicate", "duplicate", "out_of_range:temperature_2m"]


def test_append_by_day_reads_only_touched_dates(spark, tmp_path):
    path, key = str(tmp_path / "observations"), ["location_id", "provider", "observation_time"]
    rows = observations(spark, observation_rows("a", range(72))).select(*key, *HOURLY_COLUMNS)
    assert append_absent_by_day(spark, rows, path, key, "observation_time") == 72
    assert append_absent_by_day(spark, rows, path, key, "observation_time") == 0
    later = observations(spark, observation_rows("a", range(70, 80))).select(*key, *HOURLY_COLUMNS)
    assert append_absent_by_day(spark, later, path, key, "observation_time", existing=rows) == 8
    stored = spark.read.parquet(path)
    plan = read_days(spark, path, [T0.date()], stored.schema)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan or "PartitionFilters: [(day" in plan, plan
    assert read_days(spark, path, [T0.date()], stored.schema).count() == 24
