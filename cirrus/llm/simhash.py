"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits. Two fingerprints that differ in at most four bits are linked, and
the documents of linked fingerprints form groups. To find the links without comparing all
pairs, a fingerprint is cut into three segments, and segments are decoded with the binary Golay
code [23,12,7], in which every word lies within three bits of exactly one codeword:

* Two segments that differ in at most two bits share a codeword that lies within four bits of
  each (the codeword nearest to a word between them).
* With at most four differing bits in three segments, either some segment is equal, and one of
  the other two differs in at most two bits, or two segments differ in exactly one bit each.

So a fingerprint gets the keys (segment, codeword near another segment) for each ordered pair
of segments, and, for the second case, keys with one bit of the segment flipped and the nearest
codeword of the other. All linked pairs meet in a key; those that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.common import free_name, read_corpus_table, written
from cirrus.llm.components import component_roots

SEED = 42
MAX_BITS = 4
# Lowest bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Segment pairs (flipped, decoded) for two segments with one differing bit each.
FLIPPED_PAIRS = ((1, 0), (2, 0), (1, 2))
# The generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# Buckets up to this size are compared by vector operations over many buckets at once.
SMALL_BUCKET = 4


def fingerprint(text: str | None, words: int) -> int:
    """The signed 64-bit SimHash of a text: majority bits of the hashes of its word shingles.

    ASCII letters count as lower case. A text with fewer than ``words`` words is one shingle;
    one without words (or NULL) has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(tokens))
    digest = xxhash.xxh64_digest  # big-endian bytes; joining them is faster than making numbers
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in
                                     zip(starts[: len(tokens) - size + 1].tolist(), ends[size - 1:].tolist())]), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """``doc`` and ``fingerprint`` for every row of ``docs``; long texts are read whole."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "fingerprint": [fingerprint(t, words) for t in batch["text"]]})

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInPandas(
        compute, "doc long, fingerprint long")


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of every 23-bit word, and per syndrome the error patterns of up to four bits.

    Patterns come lightest first, so that the first one leads to the nearest codeword; rows are
    filled up with -1.
    """
    syndromes = np.arange(1 << 23, dtype=np.int32)
    for bit in range(22, 10, -1):
        syndromes ^= ((syndromes >> bit) & 1) * np.int32(GENERATOR << (bit - 11))
    words = np.arange(1 << 23, dtype=np.uint32)
    weights = np.bitwise_count(words)
    light = words[weights <= 4]
    light = light[np.argsort(weights[light], kind="stable")]
    order = np.argsort(syndromes[light], kind="stable")
    of, first = np.unique(syndromes[light][order], return_index=True)
    place = np.arange(len(light)) - np.repeat(first, np.diff(np.append(first, len(light))))
    patterns = np.full((len(of), place.max() + 1), -1, np.int64)
    patterns[syndromes[light][order], place] = light[order]
    return syndromes.astype(np.int16), patterns


def _bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of fingerprints (unsigned 64-bit), and for each key the row it belongs to."""
    syndromes, patterns = _golay_tables()
    rows = np.arange(len(prints))
    segments = [((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    # The index of a codeword is its upper 12 bits, of which the code makes the rest.
    near = []
    for segment in segments:
        errors = patterns[syndromes[segment]]
        near.append(np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11))
    keys, owners = [], []
    for i, segment in enumerate(segments):
        for j in range(3):
            if i != j:
                row, column = np.nonzero(near[j] >= 0)
                keys.append(((3 * i + j) << 34) | (segment[row] << 12) | near[j][row, column])
                owners.append(rows[row])
    for i, j in FLIPPED_PAIRS:
        for bit in range(SEGMENTS[i][1]):
            keys.append(((3 * i + j) << 34) | ((segments[i] ^ (1 << bit)) << 12) | near[j][:, 0])
            owners.append(rows)
    return np.concatenate(keys), np.concatenate(owners)


def _spanning_links(prints: np.ndarray, docs: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected in one bucket, at most one per member.

    Each member found is compared only with those not found yet, so a bucket of near copies
    takes about one pass and not all pairs.
    """
    links, left = [], np.arange(len(prints))
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            at = found.pop()
            close = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            links += [(int(docs[at]), int(docs[other])) for other in left[close]]
            found += left[close].tolist()
            left = left[~close]
    return links


def _links_in_buckets(keys: np.ndarray, prints: np.ndarray, docs: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links between the members of each bucket; the rows come sorted by key."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    links = []
    for step in range(1, SMALL_BUCKET):
        a = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step])) if len(keys) > step else np.empty(0, int)
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        links.append(np.stack([docs[a], docs[a + step]], axis=1))
    for at, size in zip(first[sizes > SMALL_BUCKET].tolist(), sizes[sizes > SMALL_BUCKET].tolist()):
        links.append(np.array(_spanning_links(prints[at:at + size], docs[at:at + size], max_bits), np.int64).reshape(-1, 2))
    pairs = np.unique(np.sort(np.concatenate(links), axis=1), axis=0)
    return pd.DataFrame({"node": pairs[:, 1], "to": pairs[:, 0]})


def near_links(representatives: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``node`` > ``to`` that connect all fingerprints within ``max_bits`` (at most 4) bits.

    ``representatives`` has one row per different fingerprint: ``fingerprint`` and ``doc``. Links
    that follow from others may be missing, never one that connects two groups.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints, docs = batch["fingerprint"].to_numpy(np.int64), batch["doc"].to_numpy(np.int64)
            for at in range(0, len(prints), 2000):
                keys, rows = _bucket_keys(prints[at:at + 2000].view(np.uint64))
                yield pd.DataFrame({"key": keys, "fingerprint": prints[at + rows], "doc": docs[at + rows]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []  # the last bucket may go on in the next batch
        for batch in batches:
            rows = batch[["key", "fingerprint", "doc"]].to_numpy(np.int64)
            whole = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            if whole or (waiting and len(rows) and waiting[-1][-1, 0] != rows[0, 0]):
                ready = np.concatenate([*waiting, rows[:whole]])
                waiting = []
                yield _links_in_buckets(ready[:, 0], ready[:, 1].astype(np.uint64), ready[:, 2], max_bits)
            if len(rows):
                waiting.append(rows[whole:])
        if waiting:
            ready = np.concatenate(waiting)
            yield _links_in_buckets(ready[:, 0], ready[:, 1].astype(np.uint64), ready[:, 2], max_bits)

    keys = representatives.select("fingerprint", "doc").mapInPandas(keyed, "key long, fingerprint long, doc long")
    return (keys.repartition("key").sortWithinPartitions("key")
            .mapInPandas(linked, "node long, to long").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    component_id is the smallest key reachable over links of at most ``max_bits`` differing bits,
    the row's own included. Texts without words have fingerprint zero and are linked like any
    other. Repeated rows get equal results. A row with a NULL key gets the group of its
    fingerprint, or NULL if no row with a key shares it.
    """
    prints = written(fingerprints(docs, key, text, words), "fingerprints")
    representatives = written(prints.groupBy("fingerprint").agg(F.min("doc").alias("doc")), "representatives")
    roots = component_roots(near_links(representatives.where("doc IS NOT NULL"), max_bits))
    groups = (representatives.join(roots, F.col("doc") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("root", "doc").alias("component_id")))
    return prints.join(groups, "fingerprint").select(F.col("doc").alias(key), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group one row with the smallest key stays.

    Repeated rows are copies too. Rows with a NULL key are grouped like any other, and one of them
    stays only where no row of the group has a key.
    """
    # Keys may repeat or be missing, so rows are told apart by a number, stored to stay the same.
    row = free_name(docs, "row")
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(numbered, row, text, words, max_bits).select(F.col(row).alias("at"), "component_id")
    keys = numbered.select(F.col(row).alias("at"), F.col(key).alias("key"))
    first = F.min(F.struct(F.col("key").isNull(), "key", "at"))["at"]
    kept = written(groups.join(keys, "at").groupBy("component_id").agg(first.alias(row)).select(row), "kept")
    # The numbers are small next to the texts: hashing them spares a sort of the texts.
    return numbered.join(kept.hint("shuffle_hash"), row, "left_semi").select(*docs.columns)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint, as 16 hexadecimal digits, and near-duplicate group of every stored document."""
    groups = near_duplicate_groups(read_corpus_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
