"""Near-duplicate embeddings by p-stable hashing, each link checked by its exact cosine.

Vectors are scaled to length one. Each of many tables projects them on random normal directions
and rounds the results to steps; vectors with equal steps share a bucket. A pair with the smallest
cosine that counts meets in some table with a probability of 98 %, closer ones almost surely.

Copies come in groups that may hold a large part of all rows, so their pairs are never listed.
Equal vectors are one node. A vector whose angle to the first vector of one of its buckets is at
most half the angle that links joins that one's ball. Members of a ball are all linked, because
their angles to its centre add up to at most the whole. Between balls, the angle to a centre often
tells that all or none of a ball's members are linked; only what is left is compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.common import read_corpus_table, written
from cirrus.llm.components import component_roots

MIN_COSINE = 0.95
TABLES = 32
PROJECTIONS = 16
STEP = 2.0
SEED = 20
# Tables whose buckets offer centres of balls.
CENTRE_TABLES = 8
# Larger buckets are compared in several tasks, part by part.
PART = 4096
# Signs of random projections, kept with each vector to tell distant ones apart without it.
SKETCH_WORDS = 2
# Allowance for rounding where angles are added up.
MARGIN = 1e-6


def _hashed(width: int):
    """Bucket keys of all tables and a sketch of signs for each vector."""
    random = np.random.default_rng(SEED)
    directions = random.normal(size=(width, TABLES * PROJECTIONS))
    offsets = random.uniform(0, STEP, TABLES * PROJECTIONS)
    mixers = random.integers(-2 ** 63, 2 ** 63 - 1, (TABLES, PROJECTIONS), np.int64) | 1
    planes = random.normal(size=(width, 64 * SKETCH_WORDS))

    def compute(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = np.floor((unit @ directions + offsets) / STEP).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
        with np.errstate(over="ignore"):
            keys = (steps * mixers).sum(axis=2) + np.arange(TABLES) * mixers[0, 0]
        return keys, np.packbits(unit @ planes > 0, axis=1).view(">i8").astype(np.int64)

    return compute


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length, in double precision and scaled to length one."""
    stacked = np.stack(vectors).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return stacked / np.sqrt((stacked ** 2).sum(axis=1, keepdims=True))


def _with_keys(nodes: DataFrame) -> DataFrame:
    """``node``, ``sketch`` and ``keys`` of each vector; vectors of different lengths share no key."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashers = {}
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].map(len)):
                hashers[width] = hashers.get(width) or _hashed(width)
                for at in range(0, len(rows), 2048):
                    part = rows.iloc[at:at + 2048]
                    keys, sketch = hashers[width](_unit(part["vector"]))
                    yield pd.DataFrame({"node": part["node"], "keys": list(keys + width), "sketch": list(sketch)})

    return nodes.mapInPandas(compute, "node long, keys array<long>, sketch array<long>")


def _with_cosine(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``pairs`` with the cosine of the vectors of nodes ``a`` and ``b``."""
    a, b = (nodes.select(F.col("node").alias(side), F.col("vector").alias(f"vector_{side}")) for side in "ab")
    both = pairs.join(a, "a").join(b, "b").where(F.size("vector_a") == F.size("vector_b"))
    kept = [c for c in both.columns if not c.startswith("vector_")]

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cosine = np.zeros(len(batch))
            for _, at in pd.Series(range(len(batch))).groupby(batch["vector_a"].map(len).to_numpy()):
                rows = batch.iloc[at]
                cosine[at] = (_unit(rows["vector_a"]) * _unit(rows["vector_b"])).sum(axis=1)
            yield batch[kept].assign(cosine=cosine)

    return both.mapInPandas(compute, both.select(*kept, F.lit(0.0).alias("cosine")).schema)


def _sketch_limit(angle):
    """How many signs of a sketch may differ at this angle (radians; number or column), with room to spare."""
    share = angle / np.pi
    bits = 64 * SKETCH_WORDS
    return bits * share + 6 * (bits * share * (1 - share)) ** 0.5


def _balls(nodes: DataFrame, keyed: DataFrame, angle: float) -> DataFrame:
    """``node``, its ``ball`` (the node at the centre) and its angle ``off`` the centre."""
    places = keyed.select("node", "sketch", F.explode(F.slice("keys", 1, CENTRE_TABLES)).alias("key"))
    first = places.groupBy("key").agg(F.min(F.struct("node", "sketch")).alias("first"), F.count("*").alias("n")).where("n > 1")
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("first.sketch")[i])) for i in range(SKETCH_WORDS))
    offered = (places.join(first, "key").where((F.col("node") != F.col("first.node")) & (differing <= _sketch_limit(angle / 2)))
               .select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct())
    joined = (_with_cosine(offered, nodes).where(F.col("cosine") >= np.cos(angle / 2 - MARGIN))
              .groupBy("a").agg(F.min(F.struct("b", F.acos(F.least("cosine", F.lit(1.0))).alias("off"))).alias("to")))
    return (nodes.select("node", "n").join(joined, F.col("node") == F.col("a"), "left")
            .select("node", "n", F.coalesce("to.b", "node").alias("ball"), F.coalesce("to.off", F.lit(0.0)).alias("off")))


def _close_in_parts(entries: DataFrame, angle: float) -> DataFrame:
    """Pairs of balls ``a`` < ``b`` that share a bucket and whose sketches don't rule out a link."""
    sizes = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.expr(f"int(ceil(size / {PART}))")
    own = F.pmod(F.xxhash64("ball"), parts).cast("int")
    # Each part meets each other part, and itself, in a task of its own.
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    spread = (entries.join(sizes, "key").withColumn("own", own).withColumn("other", other)
              .withColumn("group", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))))

    def pairs_of(rows: pd.DataFrame) -> pd.DataFrame:
        groups, keys = rows["group"].to_numpy(), rows["key"].to_numpy()
        ball, own, other = (rows[c].to_numpy() for c in ("ball", "own", "other"))
        reach, sketch = rows["reach"].to_numpy(), np.stack(rows["sketch"]).astype(np.int64).view(np.uint64)
        ends = np.append(np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(rows))
        end = np.repeat(ends, np.diff(np.append(0, ends)))
        found, here, step = [], np.arange(len(rows)), 1
        while len(here := here[here + step < end[here]]):
            there = here + step
            meet = (keys[here] == keys[there]) & ((own[here] == other[here]) | (own[here] != own[there]))
            differing = np.bitwise_count(sketch[here] ^ sketch[there]).sum(axis=1)
            near = meet & (differing <= _sketch_limit(np.minimum(angle + reach[here] + reach[there], np.pi)))
            found.append(np.stack([ball[here[near]], ball[there[near]]], axis=1))
            step += 1
        pairs = np.unique(np.sort(np.concatenate([np.zeros((0, 2), np.int64), *found]), axis=1), axis=0)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None  # the last group may go on in the next batch
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            if len(rows):
                last = int(np.searchsorted(rows["group"].to_numpy(), rows["group"].iloc[-1]))
                waiting = rows.iloc[last:]
                if last:
                    yield pairs_of(rows.iloc[:last])
        if waiting is not None:
            yield pairs_of(waiting)

    return (spread.select("group", "key", "ball", "own", "other", "reach", "sketch").repartition("group")
            .sortWithinPartitions("group").mapInPandas(compute, "a long, b long").distinct())


def _links_between(members: DataFrame, balls: DataFrame, pairs: DataFrame, nodes: DataFrame, min_cosine: float) -> DataFrame:
    """``node``, its ``ball``, an ``other`` ball and ``n``, the rows in that one linked to the node."""
    angle = float(np.arccos(min_cosine))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    towards = (members.select("node", "ball").join(both.select(F.col("a").alias("ball"), F.col("b").alias("other")), "ball")
               .join(balls.select(F.col("ball").alias("other"), "reach", F.col("n").alias("in_ball")), "other"))
    measured = written(_with_cosine(towards.withColumnsRenamed({"node": "a", "other": "b"}), nodes), "to-centres")
    off = F.acos(F.least("cosine", F.lit(1.0)))
    alone = F.col("reach") == 0
    whole = F.when(alone, F.col("cosine") >= min_cosine).otherwise(off + F.col("reach") <= angle - MARGIN)
    open_ = ~alone & ~whole & (off - F.col("reach") <= angle + MARGIN)
    certain = measured.where(whole).select(F.col("a").alias("node"), "ball", F.col("b").alias("other"), F.col("in_ball").alias("n"))
    singly = (measured.where(open_).select("a", "ball", F.col("b").alias("other"))
              .join(members.select(F.col("ball").alias("other"), F.col("node").alias("b"), "n"), "other"))
    linked = _with_cosine(singly, nodes).where(F.col("cosine") >= min_cosine)
    return certain.unionByName(linked.groupBy(F.col("a").alias("node"), "ball", "other").agg(F.sum("n").alias("n")))


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row of ``table``.

    n_links counts the other rows within ``min_cosine``; component_id is the smallest key reachable
    over links, the row's own included; kept tells whether it is the row's own. Vectors that are NULL,
    empty or zero, or hold NULL or a number that is not finite, are linked with nothing, and vectors
    of different lengths aren't either. Rows with equal keys count as different ones. A row with a
    NULL key counts as a link, gives its component no name, and is kept only if nothing names it.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(numbers, lambda x: x != 0)
    # Adding 0 makes a negative zero equal to the other one.
    usable = F.when(F.coalesce(finite, F.lit(False)), F.transform(F.col(vector), lambda x: x + F.lit(0).cast("byte")))
    rows = written(table.select(F.col(key).alias("key"), usable.alias("vector")), "vectors")
    nodes = written(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.count("*").alias("n"), F.min("key").alias("least"))
                    .withColumn("node", F.monotonically_increasing_id()), "nodes")
    keyed = written(_with_keys(nodes.select("node", "vector")), "keys")
    members = written(_balls(nodes, keyed, float(np.arccos(min_cosine))), "members")
    balls = written(members.groupBy("ball").agg(F.max("off").alias("reach"), F.sum("n").alias("n"))
                    .join(keyed.select(F.col("node").alias("ball"), "sketch"), "ball"), "balls")
    entries = (members.select("node", "ball").join(keyed.select("node", F.explode("keys").alias("key")), "node")
               .select("key", "ball").distinct().join(balls.select("ball", "reach", "sketch"), "ball"))
    pairs = written(_close_in_parts(written(entries, "entries"), float(np.arccos(min_cosine))), "pairs")
    links = written(_links_between(members, balls, pairs, nodes, min_cosine), "links")

    roots = component_roots(links.where("ball > other").select(F.col("ball").alias("node"), F.col("other").alias("to")))
    placed = written(members.join(roots.withColumnRenamed("node", "ball"), "ball", "left").withColumn("root", F.coalesce("root", "ball"))
                     .join(nodes.select("node", "least"), "node"), "placed")
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    counts = links.groupBy("node").agg(F.sum("n").alias("elsewhere"))
    results = (placed.join(names, "root").join(balls.select("ball", F.col("n").alias("in_ball")), "ball").join(counts, "node", "left")
               .select("node", (F.col("in_ball") - 1 + F.coalesce("elsewhere", F.lit(0))).alias("n_links"), "component_id"))
    found = rows.join(nodes.select("vector", "node"), "vector", "left").join(results, "node", "left")
    component = F.coalesce("component_id", "key")
    return found.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))


def group_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding."""
    return near_duplicate_vectors(read_corpus_table(spark, root, "embeddings"))
