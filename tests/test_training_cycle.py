"""Training registers saved models with metrics, and scoring uses them."""

from __future__ import annotations

import pytest
from cirrus.plans import lifecycle


def test_promotion_is_done_once(spark, root_medium, tmp_path):
    first = lifecycle.select_champions(spark, root_medium, tmp_path.as_uri()).collect()
    assert first and lifecycle.select_champions(spark, root_medium, tmp_path.as_uri()).count() == 0
    log = spark.read.parquet(f"{tmp_path.as_uri()}/deployments")
    assert log.count() == len(first) == log.select("deployment_id").distinct().count()
