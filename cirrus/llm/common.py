"""Helpers shared by the corpus operators: table reading, shared intermediate tables, free names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cirrus.session import apply_runtime_conf, checkpoint_dir


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table below ``root``; any file system that Spark can open."""
    apply_runtime_conf(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, below the checkpoint folder that all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it, and the
    optimiser knows its size, so that a small table is broadcast and a large one is not.
    """
    path = new_shared_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
