"""Whitening of embeddings: uncorrelated components of variance one, by Spark's block matrices.

Different vectors are counted once, so that copies don't pull the axes towards themselves. Their
centred rows form a distributed matrix, whose transpose times itself is the scatter matrix. That one
is as small as a vector is short, so its eigenvectors are found locally, and a second distributed
product projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.common import read_corpus_table, written
from cirrus.llm.topk import usable_vectors

ROWS_PER_BLOCK = 1024
COMPONENTS = 16
SCALE = 64
SHIFT = 1_000_000
# Rows multiplied in one task.
GROUP_BYTES = 32 << 20
# Axes with less than this share of all variance are rounding errors.
NO_VARIANCE = 1e-12


def _positions(rows: DataFrame) -> DataFrame:
    """``rows`` stored with ``at``, their places from 0 on without gaps, as matrices need them."""
    # An increasing id holds the task's number above its lower 33 bits and the row's place in the task below.
    numbered = written(rows.withColumn("id_in_task", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("id_in_task", 33).alias("task")
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = numbered.groupBy(task).agg(F.count("*").alias("n")).select("task", F.coalesce(before, F.lit(0)).alias("start"))
    in_task = F.col("id_in_task").bitwiseAND((1 << 33) - 1)
    return (numbered.withColumn("task", task).join(F.broadcast(starts), "task")
            .withColumn("at", F.col("start") + in_task).drop("task", "start", "id_in_task"))


def _blocks(rows: DataFrame, vector: str, width: int) -> BlockMatrix:
    """The matrix with each row's ``vector`` (doubles) at its place ``at``."""
    table = MLUtils.convertVectorColumnsFromML(rows.select("at", array_to_vector(vector).alias("v")), "v")
    return IndexedRowMatrix(table, numCols=width).toBlockMatrix(ROWS_PER_BLOCK, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The result has one block, and PySpark's ``multiply`` would send all rows to the one task that
    makes it. Scala's version can multiply groups of row blocks apart and add the products up.
    """
    groups = -(-matrix.numRows() * matrix.numCols() * 8 // GROUP_BYTES)
    turned, plain = (m._java_matrix_wrapper._java_model for m in (matrix.transpose(), matrix))
    return BlockMatrix(turned.multiply(plain, max(1, groups)), matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _project(matrix: BlockMatrix, axes: np.ndarray) -> BlockMatrix:
    """Each row's coordinates along the columns of ``axes``."""
    height, width = axes.shape
    block = ((0, 0), DenseMatrix(height, width, axes.ravel(order="F")))
    return matrix.multiply(BlockMatrix(SparkSession.active().sparkContext.parallelize([block], 1), height, width))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every row's coordinates along the axes of greatest variance, scaled to variance one.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers. Means and variances are those
    of the different vectors. Returns a row per id and component, from 1 by falling variance:
    ``id``, ``component``, ``n`` (different vectors), ``deviation`` (the squared distance from the
    mean times n squared, exact; it fails beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariances of the result are from the
    identity). Axes without variance can't be scaled and are left out, so equal vectors alone give
    no rows. Only vectors of the most frequent length (of equally frequent ones, the longest) take part.
    """
    spark = vectors.sparkSession
    none = spark.createDataFrame([], "id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    length = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None or not length["width"]:
        return none
    width = length["width"]
    different = _positions(vectors.where(F.size("vector") == width).select("vector").distinct())
    sums = [row["s"] for row in different.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    n = different.count()

    # n times the distance from the mean is a whole number, so nothing is lost before the division.
    scaled = F.zip_with("vector", F.array(*[F.lit(int(s)).cast("long") for s in sums]), lambda x, s: x * n - s)
    centred = written(different.select("at", "vector", scaled.alias("scaled")), "centred")
    matrix = _blocks(centred.withColumn("row", F.transform("scaled", lambda y: y / F.lit(float(n)))), "row", width)
    covariance = _scatter(matrix) / n
    variances, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > NO_VARIANCE * np.trace(covariance)]
    if not order:
        return none
    projected = _project(matrix, axes[:, order] / np.sqrt(variances[order]))
    rows = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    rows = written(rows.toDF("at", "v").select("at", vector_to_array("v").alias("row")), "whitened")
    error = float(np.abs(_scatter(_blocks(rows, "row", len(order))) / n - np.eye(len(order))).max())

    deviation = F.aggregate("scaled", F.lit(0).cast("long"), lambda total, y: total + y * y)
    known = centred.select("at", "vector", deviation.alias("deviation")).join(rows, "at")
    explained = F.array(*[F.lit(float(variances[i] / np.trace(covariance))) for i in order])
    return (vectors.join(known, "vector").select("id", "deviation", F.posexplode("row").alias("place", "whitened"))
            .select("id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every stored embedding, on a grid of 1/64.

    The grid is moved by a million, which changes no component: rows are centred before they are multiplied.
    """
    vectors = usable_vectors(read_corpus_table(spark, root, "embeddings"), "vec_id", "embedding", SCALE)
    moved = vectors.select("id", F.transform("vector", lambda x: x + SHIFT).alias("vector"))
    return whiten(moved).withColumnRenamed("id", "vec_id")
