"""From raw documents to packed training sequences, one stage after the other.

Each stage works on all documents that the one before kept, and is stored before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrus.llm import packing, quality_classifier, quality_rules, secrets, simhash
from cirrus.llm.common import new_shared_folder, read_corpus_table, written


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_well_formed(docs)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, finds good."""
    model = quality_classifier.fit_text_model(quality_classifier.labelled_documents(spark, sf_dir))
    return quality_classifier.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secrets.redact(docs, new_shared_folder(spark, "secret-ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences, with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", keep_well_formed),
    ("quality_classifier", keep_good),
    ("near_duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
