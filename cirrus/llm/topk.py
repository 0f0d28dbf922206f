"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector. No score is kept at first: each task only counts
scores per query and interval, the counts are added up, and the interval that holds a query's
k-th best score is divided again, until few candidates remain or the score itself is known. Then
only scores from there on are kept, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.common import read_corpus_table, written

BINS = 1024
BLOCK = 4096  # queries searched together: their vectors and thresholds are what is sent to tasks
CHUNK = 2048  # vectors scored at once in a task
SCALE = 1024


def usable_vectors(table: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id`` and integer ``vector`` (each component times ``scale``, rounded down).

    Vectors that are NULL, or hold NULL or a number that is not finite, are left out.
    """
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (table.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector")))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every sum is a whole number below 2**53."""
    if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of candidates that include each query's ``k`` best."""
    context = vectors.sparkSession.sparkContext
    width = queries.shape[1]
    sent = context.broadcast((ids, queries))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Candidate ids and scores (queries by candidates); a query's own row gets no score."""
        ids, queries = sent.value
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.iloc[at:at + CHUNK]
                same = part["vector"].map(len) == width
                if same.any():
                    yield part["id"][same].to_numpy(), _scores(queries, np.stack(part["vector"][same]).astype(np.int64))

    # By Cauchy-Schwarz no score is further from 0 than this.
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] or 0.0
    reach = int(np.sqrt(longest) * np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1).max())) + 2
    low = np.full(len(ids), -reach, np.int64)  # the k-th best score is at least this, and below low + size
    size, above = 2 * reach, np.zeros(len(ids), np.int64)  # above: scores from low + size on
    while size > 1:
        step = -(-size // BINS)
        state = context.broadcast((low, size, step))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            low, size, step = state.value
            own, totals = sent.value[0], np.zeros((len(low), BINS), np.int64)
            rows = np.arange(len(low))[:, None] * BINS
            for candidates, scores in scored(batches):
                over = scores - low[:, None]
                counted = (over >= 0) & (over < size) & (own[:, None] != candidates)
                totals += np.bincount((over // step + rows)[counted], minlength=totals.size).reshape(totals.shape)
            query, interval = np.nonzero(totals)
            yield pd.DataFrame({"query": query, "interval": interval, "n": totals[query, interval]})

        histogram = vectors.mapInPandas(count, "query long, interval long, n long").groupBy("query", "interval").agg(F.sum("n").alias("n"))
        # Of each query, the highest interval with k scores in or above it; else all scores count.
        best_first = Window.partitionBy("query").orderBy(F.desc("interval"))
        known = vectors.sparkSession.createDataFrame(pd.DataFrame({"query": np.arange(len(ids)), "above": above}))
        reached = (histogram.withColumn("so_far", F.sum("n").over(best_first)).join(F.broadcast(known), "query")
                   .where("above + so_far >= %d" % k).groupBy("query")
                   .agg(F.max(F.struct("interval", (F.col("above") + F.col("so_far") - F.col("n")).alias("above"), "n")).alias("at"))
                   .select("query", "at.*").toPandas())
        found = np.full(len(ids), -1)
        found[reached["query"]] = reached["interval"]
        above[reached["query"]] = reached["above"]
        low = np.where(found >= 0, low + found * step, low)
        size = step
        few = (reached["above"] + reached["n"]).max() <= 4 * k if len(reached) else True
        if few:
            break
    least = context.broadcast(np.where(found >= 0, low, -reach))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = sent.value[0]
        for candidates, scores in scored(batches):
            order = np.argsort(candidates, kind="stable")
            candidates, scores = candidates[order], scores[:, order]
            query, at = np.nonzero((scores >= least.value[:, None]) & (own[:, None] != candidates))
            # Of many equal scores only the k smallest ids of a chunk can matter.
            rows = pd.DataFrame({"query_id": own[query], "vec_id": candidates[at], "score": scores[query, at]})
            yield rows[rows.groupby(["query_id", "score"]).cumcount() < k]

    return vectors.mapInPandas(keep, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, or all, if there are fewer.

    Both tables have ``id`` and ``vector`` (integers). A query doesn't find rows with its own id;
    vectors of another length than the query's are no candidates. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores go to the smaller id.
    """
    vectors = written(vectors, "vectors")
    queries = written(queries.dropDuplicates(["id"]).select("id", "vector", F.size("vector").alias("width")), "queries")
    found = None
    # Blocks of bounded size pass through the driver, one after the other.
    for width in [row.width for row in queries.select("width").distinct().collect()]:
        last = None
        while True:
            rest = queries.where(F.col("width") == width) if last is None else queries.where((F.col("width") == width) & (F.col("id") > last))
            block = rest.orderBy("id").limit(BLOCK).toPandas()
            if block.empty:
                break
            last = int(block["id"].iloc[-1])
            part = _search_block(vectors, block["id"].to_numpy(np.int64), np.stack(block["vector"]).astype(np.int64).reshape(-1, width), k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches, among all stored embeddings, of every hundredth one."""
    vectors = usable_vectors(read_corpus_table(spark, root, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("id % 100 = 0"))
