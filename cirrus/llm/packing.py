"""Packing documents into training sequences along a space-filling curve.

Each document becomes a vector of hashed token counts, projected to three dimensions. A Hilbert
curve through that space gives one number per document; documents close on the curve are alike.
In curve order the documents form one long stream of ids, which is cut every ``length`` ids, so
that a sequence holds related documents and only the last one needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.common import read_corpus_table, written
from cirrus.llm.tokens import shared_tokenizer, text_encoder

SEQUENCE_LENGTH = 4096
END_OF_TEXT = 2
DIMENSIONS = 3
BITS = 16  # per dimension
HASHED_TOKENS = 1 << 16


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below ``2**bits`` (Skilling's transform)."""
    x = points.astype(np.int64).T.copy()
    dimensions = len(x)
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for i in range(dimensions):
            inverted = (x[i] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(inverted, lower, swapped)
            x[i] ^= swapped
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            keys = (keys << 1) | ((x[i] >> level) & 1)
    return keys


def _encoded(docs: DataFrame, definition: Broadcast[str], end: int) -> DataFrame:
    """``row`` (a number of its own for each row), ``doc``, ``ids``, ``n`` and curve position of every document."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(definition.value)
        directions = np.random.default_rng(0).uniform(-1, 1, (HASHED_TOKENS, DIMENSIONS)).astype(np.float32)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                ids = [x + last for x in encoder.encode(part["text"].tolist())]
                # The mean direction of a document's tokens; most lie near 0, and tanh spreads those.
                means = np.array([directions.take(np.frombuffer(x, "<u4") % HASHED_TOKENS, axis=0).mean(axis=0, dtype=np.float64) for x in ids])
                cells = ((np.tanh(4 * means) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
                yield pd.DataFrame({"row": part["row"], "doc": part["doc"], "ids": ids, "n": [len(x) // 4 for x in ids],
                                    "curve": hilbert_keys(cells)})

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc", "text")
    return numbered.mapInPandas(encode, "row long, doc long, ids binary, n long, curve long")


def _stream_positions(encoded: DataFrame) -> DataFrame:
    """``row`` and ``at``: how many ids come before each document on the curve.

    Range partitions hold consecutive stretches of the curve. Sums run within each, and on top of
    the totals of those before, of which there is one per partition.
    """
    ordered = written(encoded.select("curve", "doc", "row", "n").repartitionByRange("curve", "doc", "row")
                      .withColumn("part", F.spark_partition_id()), "curve-order")
    before = lambda window, n: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = ordered.groupBy("part").agg(F.sum("n").alias("total"))
    parts = written(parts.select("part", before(Window.orderBy("part"), "total").alias("start")), "curve-parts")
    within = before(Window.partitionBy("part").orderBy("curve", "doc", "row"), "n")
    return ordered.withColumn("inside", within).join(parts, "part").select("row", (F.col("start") + F.col("inside")).alias("at"))


def pack_along_curve(docs: DataFrame, definition: Broadcast[str], length: int = SEQUENCE_LENGTH, end: int = END_OF_TEXT) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``length`` ids.

    ``docs`` has ``doc`` (a number) and ``text`` (NULL counts as empty; an empty text is its end
    id alone). Returns ``doc``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian
    unsigned 32-bit). Every id lies in one piece. All sequences but the last are full. Repeated
    rows are packed as often as they come.
    """
    # The ids are shuffled once and stored once; zstandard keeps them small.
    encoded = written(_encoded(docs, definition, end), "encoded", compression="zstd")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for doc, ids, n, at in zip(batch["doc"], batch["ids"], batch["n"], batch["at"]):
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    pieces.append((doc, start, size, n, sequence, offset, ids[4 * start:4 * (start + size)]))
                    start += size
            yield pd.DataFrame(pieces, columns=["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    # The positions are small next to the ids: hashing them spares a sort of the ids.
    placed = encoded.join(written(_stream_positions(encoded), "positions").hint("shuffle_hash"), "row")
    return placed.select("doc", "ids", "n", "at").mapInPandas(
        cut, "doc long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def assemble_sequences(pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad: int = 0) -> DataFrame:
    """``sequence_id`` and its ``ids``, exactly ``length`` of them: the pieces in order, then ``pad``."""
    def join(sequence: pd.DataFrame) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(sequence.sort_values("offset")["ids"]), "<u4").astype(np.int64)
        return pd.DataFrame({"sequence_id": sequence["sequence_id"].iloc[:1], "ids": [np.pad(ids, (0, length - len(ids)), constant_values=pad)]})

    return pieces.groupBy("sequence_id").applyInPandas(join, "sequence_id long, ids array<long>")


def pack(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their places and ids; ``assemble_sequences`` joins them."""
    definition = shared_tokenizer(docs.sparkSession, tokenizer)
    pieces = pack_along_curve(docs.select(F.col("doc_id").cast("long").alias("doc"), "text"), definition)
    return pieces.select(F.col("doc").alias("doc_id"), "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places and CRC-32 of the pieces of all stored documents in training sequences of 4096 ids, related documents together."""
    return pack(read_corpus_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
