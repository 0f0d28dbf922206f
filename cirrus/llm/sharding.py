"""Shards of nearly equal size by histogram sort.

Documents are ordered by a hash of their text, then by key. The boundaries between shards are
found by counting: each round adds up the exact bytes in finer intervals around the boundaries
that are not yet settled, until each has as many bytes below it as it should, within a tolerance.
Then every row moves once, to the range it belongs to. Equal texts are neighbours, so only a
group of copies larger than the tolerance is ever divided between shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.common import read_corpus_table, written

SHARDS = 8
TOLERANCE = 0.002  # of a shard's bytes
# A row's place in the order has 128 bits: the text's hash, then the key. Each round looks at the
# next bits, as many as given here.
ROUNDS = (12, 16, 16, 16, 4, 16, 16, 16, 16)
LOWEST = -(1 << 63)


@dataclass
class Boundary:
    """A searched place in the order: ``target`` bytes lie below it."""

    target: float
    prefix: int = 0  # the bits known so far
    below: int = 0  # exact bytes below the prefix
    place: int | None = None  # the boundary, once settled

    def refine(self, counts: list[tuple[int, int]], bits: int, left: int, tolerance: float) -> None:
        """Go to the interval where the target is reached; settle on an edge that is near enough."""
        for digit, size in counts:
            if self.below + size > self.target:
                self.prefix = (self.prefix << bits) | digit
                under, over = self.target - self.below, self.below + size - self.target
                if min(under, over) <= tolerance or not left:
                    self.place = (self.prefix + (over < under)) << left
                return
            self.below += size
        self.place = 1 << 128  # nothing is left above


def _unsigned(value: Column) -> Column:
    """Flips the sign bit, so that the bits of a number sort like the number."""
    return value.bitwiseXOR(F.lit(LOWEST).cast("long"))


def _bits(known: int, bits: int) -> Column:
    """The ``bits`` of a row's place that follow the first ``known``."""
    word, start = ("hash", known) if known < 64 else ("doc", known - 64)
    return F.shiftrightunsigned(_unsigned(F.col(word)), 64 - start - bits).bitwiseAND(F.lit((1 << bits) - 1).cast("long"))


def find_boundaries(rows: DataFrame, targets: list[float], tolerance: float) -> list[int]:
    """128-bit places with about ``targets`` bytes of ``rows`` (hash, doc, size) below them."""
    boundaries, known = [Boundary(target) for target in targets], 0
    for bits in ROUNDS:
        unsettled = [b for b in boundaries if b.place is None]
        if not unsettled:
            break
        inside = rows
        if known:
            # Few intervals are searched, at most one for each boundary.
            prefixes = sorted({b.prefix for b in unsettled})
            spark = rows.sparkSession
            signed = lambda x: x - (1 << 64) if x >= 1 << 63 else x
            wide = [(signed(p >> max(0, known - 64)), signed(p & ((1 << max(0, known - 64)) - 1)), i) for i, p in enumerate(prefixes)]
            first = F.shiftrightunsigned(_unsigned(F.col("hash")), max(0, 64 - known))
            second = F.shiftrightunsigned(_unsigned(F.col("doc")), 128 - known) if known > 64 else F.lit(0)
            searched = F.broadcast(spark.createDataFrame(wide, "h long, d long, interval int"))
            inside = rows.join(searched, (first == F.col("h")) & (second == F.col("d")))
        else:
            prefixes, inside = [0], rows.withColumn("interval", F.lit(0))
        counted = inside.groupBy("interval", _bits(known, bits).alias("digit")).agg(F.sum("size").alias("size")).collect()
        by_prefix: dict[int, list[tuple[int, int]]] = {p: [] for p in prefixes}
        for row in counted:
            by_prefix[prefixes[row.interval]].append((row.digit, row.size))
        known += bits
        for boundary in unsettled:
            boundary.refine(sorted(by_prefix[boundary.prefix]), bits, 128 - known, tolerance)
    return sorted(b.place for b in boundaries)


def shard_by_bytes(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` (any columns, with ``hash``, ``doc`` and ``size``) with ``shard`` and ``slot``.

    Shards are numbered from 0, and so are the slots in each, without gaps. Every shard is made of
    several ranges, each sorted by one task. A NULL ``doc`` sorts first.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("doc", F.coalesce("doc", F.lit(LOWEST).cast("long")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)  # of one shard
    targets = [total * i / (shards * ranges) for i in range(1, shards * ranges)]
    places = find_boundaries(rows, targets, tolerance * total / shards) if total else []
    # For each value of the first bits: the ranges that begin below it, and the boundaries inside.
    shift = 128 - ROUNDS[0]
    cells: list[list[tuple[int, int]]] = [[] for _ in range(1 << ROUNDS[0])]
    for place in places:
        if place < 1 << 128:
            cells[place >> shift].append(((place >> 64) - (1 << 63), (place & ((1 << 64) - 1)) - (1 << 63)))
    table, before = [], 0
    for cell, inside in enumerate(cells):
        table.append((cell, before, inside))
        before += len(inside)
    looked_up = F.broadcast(spark.createDataFrame(table, "cell long, before int, inside array<struct<hash: long, doc: long>>"))
    passed = F.size(F.filter("inside", lambda b: (b.hash < F.col("hash")) | ((b.hash == F.col("hash")) & (b.doc <= F.col("doc")))))
    ranged = (rows.join(looked_up, _bits(0, ROUNDS[0]) == F.col("cell"))
              .withColumn("range", F.col("before") + passed).drop("cell", "before", "inside"))
    counts = {row.range: row["count"] for row in ranged.groupBy("range").count().collect()}
    starts, slot = [], 0
    for number in range(shards * ranges):
        slot = 0 if number % ranges == 0 else slot
        starts.append((number, number // ranges, slot))
        slot += counts.get(number, 0)
    starts = F.broadcast(spark.createDataFrame(starts, "range int, shard int, first long"))
    within = F.row_number().over(Window.partitionBy("range").orderBy("hash", "doc")) - 1
    return ranged.withColumn("slot", within).join(starts, "range").withColumn("slot", F.col("slot") + F.col("first")).drop("range", "first")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents in eight shards of nearly equal bytes, with size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    rows = read_corpus_table(spark, root, "documents").select(
        F.col("doc_id").cast("long").alias("doc"), F.xxhash64(text).alias("hash"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = shard_by_bytes(written(rows, "document-sizes"))
    return sharded.select(F.col("doc").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
