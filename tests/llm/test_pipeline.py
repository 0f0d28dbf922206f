"""The corpus pipeline from stored documents to packed sequences, on stored and on made-up small tables."""

from __future__ import annotations

import corpus_pipeline
from cirrus.llm.common import read_corpus_table


def test_every_stage_takes_an_empty_table(spark, root_small):
    docs = read_corpus_table(spark, root_small, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root_small).count() == 0, name


def test_documents_become_full_sequences(spark, root_small):
    docs = read_corpus_table(spark, root_small, "documents")
    pieces = corpus_pipeline.run(spark, root_small).collect()
    packed = {row.doc_id for row in pieces}
    assert packed and packed < {row.doc_id for row in docs.select("doc_id").collect()}
    by_sequence: dict[int, list] = {}
    for row in pieces:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        # Pieces follow each other without gaps and fit into the sequence.
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
