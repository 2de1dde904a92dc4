"""Whitening of embeddings: uncorrelated components of unit variance, by distributed block matrices.

The centred vectors are the rows of a block matrix. Its product with its own transpose is the
scatter matrix, as small as a vector is long; the eigenvectors found there, divided by the
standard deviations along them, are the matrix that projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.numbering import number_rows

SCALE, SHIFT = 1024, 100_000
BLOCK_ROWS = 1024
LEAST_SHARE = 1e-12  # of the largest variance; directions below it are noise of the arithmetic
LARGEST = float(2**63)


def scatter_matrix(rows: BlockMatrix, splits: int) -> np.ndarray:
    """rows' x rows. The row blocks are multiplied and summed in ``splits`` parts first.

    Python's ``multiply`` has no such argument, and without it one task would get all rows.
    """
    turned = rows.transpose()
    product = turned._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the ``components`` directions of largest variance, one row each.

    An entry c counts as the integer floor(1024 c) + 100,000. All sound vectors are fitted: those
    not null and without null or non-finite entries; of several lengths the most frequent (then
    the largest) is kept. Returns ``key``, component (from 1, by falling variance), n (vectors
    fitted), deviation (n squared times the squared distance from the mean, exact; null where it
    exceeds 64 bits), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the result is from the identity, at most).
    Directions without variance cannot be scaled and are left out, so a single vector, equal
    vectors and an empty table give no row. Repeated rows count and come out as often as they stand.
    """
    spark = vectors.sparkSession
    entries = F.col(f"`{vector}`").cast("array<double>")
    sound = vectors.select(F.lit("").alias("all"), F.col(f"`{key}`").alias("key"), entries.alias("v")).where(
        F.size("v") > 0).where(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    lengths = sound.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d, n = (lengths["d"], lengths["count"]) if lengths else (1, 0)
    whole = F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x")
    rows = number_rows(sound.where(F.size("v") == d).select("all", "key", whole), "all", ["key"])
    sums = [r["total"] for r in rows.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("total")).orderBy("i").collect()]

    far = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<long>"), lambda x, total: x * n - total)  # n times the distance, exact
    rows = rows.select("key", "at", far.alias("far"))
    about = F.aggregate("far", F.lit(0.0), lambda total, w: total + w.cast("double") * w)
    exact = F.aggregate("far", F.lit(0).cast("long"), lambda total, w: total + w * w)
    deviation = F.when(about < LARGEST * (1 - 1e-9), exact)
    centred = rows.select(F.col("at").alias("index"), array_to_vector(F.transform("far", lambda w: w / n)).alias("vector"))
    names = ["key", "n", "deviation", "whitened", "explained", "identity_error"]
    if n:
        matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, d).toBlockMatrix(BLOCK_ROWS, d)
        matrix.persist(StorageLevel.MEMORY_AND_DISK)  # three products read it
        splits = max(1, min(-(-n // BLOCK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions"))))
        variance, directions = np.linalg.eigh(scatter_matrix(matrix, splits) / n)
        order = np.argsort(-variance)[:components]
        order = order[variance[order] > LEAST_SHARE * max(variance.max(), 0)]
    else:
        order = np.zeros(0, int)
    if not len(order):
        empty = rows.where("false").select("key", F.lit(1).alias("component"), *[F.lit(0.0).alias(c) for c in names[1:]])
        return _typed(empty, key)

    k = len(order)
    by = directions[:, order] / np.sqrt(variance[order])
    whitening = spark.sparkContext.parallelize([((0, 0), DenseMatrix(d, k, by.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(whitening, d, k)).toIndexedRowMatrix().rows
    projected = projected.map(lambda row: (row.index, row.vector.toArray().tolist())).toDF("at long, whitened array<double>").checkpoint()
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    spread = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(spread, pairs))
    explained = F.array(*[F.lit(float(share)) for share in variance[order] / variance.sum()])
    out = rows.select("at", "key", deviation.alias("deviation")).join(projected, "at")
    out = out.select("key", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("i", "of"))
    return _typed(out.select("key", (F.col("i") + 1).alias("component"), F.lit(n).alias("n"), "deviation", "of.whitened", "of.explained",
                             F.lit(error).alias("identity_error")), key)


def _typed(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(
        F.col("key").alias(key), F.col("component").cast("int"), F.col("n").cast("long"), F.col("deviation").cast("long"),
        "whitened", "explained", "identity_error")
