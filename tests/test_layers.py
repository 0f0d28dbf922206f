"""Written layers: the silver panel with its quarantine and report, and the training set with its manifest."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cirrus.operators import validation as V
from cirrus.plans import datasets, quality
from cirrus.sources.tables import read_table


def test_silver_layer_round_trip(spark, root_small):
    out = tempfile.mkdtemp(prefix="cirrus-silver-")
    written = quality.publish_silver(spark, root_small, out)
    obs = read_table(spark, root_small, "observations")
    assert written.count() == V.clean_panel(obs).count()
    report = spark.read.parquet(os.path.join(out, "validation_report"))
    rejected = report.agg(F.sum("rejected_rows")).first()[0]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == rejected
    if report.filter(~F.col("passed")).count():
        with pytest.raises(quality.ValidationFailed):
            quality.publish_silver(spark, root_small, tempfile.mkdtemp(prefix="cirrus-strict-"), strict=True)


def test_training_set_manifest_is_stable(spark, root_small):
    first, second = (tempfile.mkdtemp(prefix="cirrus-train-") for _ in range(2))
    m1 = datasets.publish_training_set(spark, root_small, first)
    m2 = datasets.publish_training_set(spark, root_small, second)
    ids = {r["dataset_version_id"] for r in m1.collect()} | {r["dataset_version_id"] for r in m2.collect()}
    assert len(ids) == 1 and next(iter(ids)).startswith("ds_") and len(next(iter(ids))) == 19
    doc = spark.read.json(os.path.join(first, "manifest")).first()
    assert doc["feature_version_id"].startswith("feat_") and {s["split"] for s in doc["splits"]} <= {
        "train", "validation", "test"}
    stored = spark.read.parquet(os.path.join(first, "training_set"))
    assert stored.count() == sum(s["row_count"] for s in doc["splits"])
