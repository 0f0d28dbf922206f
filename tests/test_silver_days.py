"""Daily counts of the published panel add up to the observations that went in."""

from __future__ import annotations

from pyspark.sql import functions as F

from cirrus.plans import quality
from cirrus.plans.common import load


def test_daily_counts_add_up(spark, root_small):
    days = quality.silver_days(spark, root_small).collect()
    given = load(spark, root_small, "observations").filter("provider = 'reanalysis'").groupBy(
        F.to_date("observation_time").alias("date")).count().collect()
    assert {r.date: r.rows_in for r in days} == {r.date: r["count"] for r in given}
    assert all(r.rows_in == r.duplicate_rows + r.out_of_range_rows + r.rows_out for r in days)
    assert sum(r.rows_out for r in days) == quality.validate_observations(spark, root_small).count()
    assert sum(r.duplicate_rows for r in days) > 0
