"""The chunked alert cooldown against a plain fold, on made-up requests with endless bursts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from cirrus.config import AlertConfig
from cirrus.operators.lifecycle import ALERT_SCHEMA, raise_alerts

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _request(number: int, scope: str, minute: float) -> tuple:
    return number, "stale_data", "WARNING", scope, "made up", None, START + timedelta(minutes=minute)


def _emitted(rows: list[tuple], cooldown: timedelta) -> list[int]:
    last, out = {}, []
    for row in sorted(rows, key=lambda r: (r[6], r[0])):
        if row[3] not in last or row[6] - last[row[3]] >= cooldown:
            last[row[3]] = row[6]
            out.append(row[0])
    return sorted(out)


def test_endless_burst_equals_plain_fold(spark):
    rng = random.Random(7)
    minutes = {"busy": [i * 7 for i in range(1500)] + [i * 7 for i in range(0, 1500, 5)],
               "irregular": [rng.randrange(20_000) / 2 for _ in range(1500)],
               "exact": [i * 30 for i in range(100)],
               "quiet": [0, 20, 30, 59, 5000]}
    pairs = [(scope, m) for scope, ms in minutes.items() for m in ms]
    rng.shuffle(pairs)
    rows = [_request(i, scope, m) for i, (scope, m) in enumerate(pairs)]
    requests = spark.createDataFrame(rows, ALERT_SCHEMA).repartition(4)
    for chunk_cooldowns in (1, 3, 48):
        got = raise_alerts(requests, AlertConfig(chunk_cooldowns=chunk_cooldowns))
        assert sorted(r.request_id for r in got.collect()) == _emitted(rows, timedelta(minutes=30))


def test_no_requests_raise_no_alerts(spark):
    assert raise_alerts(spark.createDataFrame([], ALERT_SCHEMA)).count() == 0
