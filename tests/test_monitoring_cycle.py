"""Monitoring cycles that share an output folder share the alert cooldown."""

from __future__ import annotations

from datetime import timedelta

from cirrus.plans.cycles import DEFAULT_AS_OF, monitoring_cycle


def test_second_cycle_within_the_cooldown_raises_nothing_again(spark, root_small, tmp_path):
    out = str(tmp_path / "monitoring")
    first = {(r.alert_type, r.scope) for r in monitoring_cycle(spark, root_small, DEFAULT_AS_OF, out).filter("emitted").collect()}
    second = monitoring_cycle(spark, root_small, DEFAULT_AS_OF + timedelta(minutes=10), out).filter("emitted").collect()
    assert first and not first & {(r.alert_type, r.scope) for r in second}
    ids = [r.request_id for r in spark.read.parquet(f"{out}/alerts").collect()]
    assert len(ids) == len(set(ids))
