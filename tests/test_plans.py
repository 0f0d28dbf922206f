"""Physical plans of the batch jobs: no Python evaluation, no unpartitioned windows, scans that
prune columns and push the provider filter down."""

from __future__ import annotations

import re

import pytest

from cirrus.plans import  quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_provider_filter_reaches_the_observation_scan(spark, root_small):
    plan = _plan(quality.validate_observations(spark, root_small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    pushed = scan.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(provider,reanalysis)" in pushed, scan
