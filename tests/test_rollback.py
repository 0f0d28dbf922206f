"""Champions far above their baseline give way to the newest retired version."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cirrus.operators import lifecycle as L
from cirrus.plans import lifecycle
from cirrus.plans.common import load
from cirrus.plans.training import with_run
from cirrus.sources.tables import SCHEMAS

DAY = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _version(spark, version_id: str, task: str, stage: str, age: int, mae: float | None) -> tuple:
    values = {"version_id": version_id, "model_name": "made-up", "task": task, "horizon_hours": 6, "stage": stage,
              "created_at": DAY - timedelta(days=age), "metrics": {} if mae is None else {"mae": mae},
              "artifact_path": "none", "training_run_id": "none"}
    return tuple(values.get(f.name) for f in SCHEMAS["model_versions"].fields)


def test_only_degraded_champions_are_replaced(spark):
    """Worked by hand: errors of 1.6 against a limit of 1.5 times the baseline."""
    versions = spark.createDataFrame([
        _version(spark, "bad", "temperature", "Champion", 1, 1.0), _version(spark, "old", "temperature", "Retired", 9, 1.0),
        _version(spark, "newer", "temperature", "Retired", 5, 1.0), _version(spark, "fine", "humidity", "Champion", 1, 1.2),
        _version(spark, "spare", "humidity", "Retired", 5, 1.0), _version(spark, "alone", "pressure", "Champion", 1, 1.0),
        _version(spark, "unknown", "wind_speed", "Champion", 1, None)], SCHEMAS["model_versions"])
    trailing = spark.createDataFrame([("bad", "temperature", 1.6), ("fine", "humidity", 1.6), ("alone", "pressure", 1.6),
                                      ("unknown", "wind_speed", 1.6)], "model_version_id string, task string, mae double")
    found = L.degraded_champions(versions, spark.createDataFrame([], SCHEMAS["deployments"]), trailing)
    assert {(r.task, r.degraded_version_id, r.restored_version_id) for r in found.collect()} == {
        ("temperature", "bad", "newer"), ("pressure", "alone", None)}


def test_restored_versions_become_the_only_champions(spark, root_medium, tmp_path):
    out = str(tmp_path / "rollback")
    before = {r.version_id: r for r in lifecycle.registry_state(spark, root_medium).collect()}
    found = lifecycle.rollback_degraded(spark, root_medium, out).collect()
    log = with_run(load(spark, root_medium, "deployments"), out, "deployments")
    after = L.registry_state(load(spark, root_medium, "model_versions"), log).collect()
    restored = {(r.task, r.horizon_hours): r.restored_version_id for r in found if r.restored_version_id}
    for key, version in restored.items():
        assert [r.version_id for r in after if (r.task, r.horizon_hours) == key and r.stage == "Champion"] == [version]
    assert all(r.stage == before[r.version_id].stage for r in after if (r.task, r.horizon_hours) not in restored)
