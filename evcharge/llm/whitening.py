"""Whitening of embedding vectors with distributed block matrices.

The distinct vectors are centred, numbered and cut into the blocks of a
``BlockMatrix``. The transposed matrix times itself gives the scatter matrix,
whose eigenvectors are found on the driver: it has one row and column per
dimension, whatever the number of vectors. A second block multiplication
projects all vectors on the scaled eigenvectors.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window, functions as F

from evcharge.llm.common import stored

ROWS_PER_BLOCK = 2048
BLOCKS_PER_TASK = 8
RESULT = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared work folder, with a column ``i`` that counts them from 0 without gaps.

    A row's number is its place in its file plus the rows of the files before
    it, so it stays the same when a task runs again.
    """
    placed = stored(rows, name).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    before = F.sum("held").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = placed.groupBy("file").agg(F.count("*").alias("held")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.join(files, "file").withColumn("i", F.col("before") + F.col("place")).drop("file", "before", "place")


def gram(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself, summed up in tasks of a few blocks each."""
    tasks = -(-matrix.numRows() // (matrix.rowsPerBlock * BLOCKS_PER_TASK))
    # PySpark's multiply lacks the argument that splits the long inner dimension over tasks.
    wrapper = matrix.transpose()._java_matrix_wrapper
    product = wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns), largest first; directions in which nothing varies are left out."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(initial=0), 0) * len(values) * np.finfo(float).eps]
    return values[order], vectors[:, order]


def _whiten_length(rows: DataFrame, dims: int, components: int) -> DataFrame | None:
    """As whiten_vectors, for rows (id, x) whose vectors all have ``dims`` entries; None when nothing varies."""
    spark = rows.sparkSession
    keyed = rows.select("id", "x", F.xxhash64("x").alias("k1"), F.xxhash64(F.lit(1), "x").alias("k2"))
    fit = numbered(keyed.select("k1", "k2", "x").distinct(), "whitening-fit")
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.col("x")[d]) for d in range(dims)]).first()
    apart = F.zip_with("x", F.array(*[F.lit(s) for s in sums]), lambda x, s: x * n - s)
    fit = fit.withColumn("apart", apart)
    centred = fit.select("i", array_to_vector(F.transform("apart", lambda a: a / F.lit(float(n)))).alias("v"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "v"), n, dims).toBlockMatrix(ROWS_PER_BLOCK, dims)
    covariance = gram(matrix) / n
    values, axes = principal_axes(covariance, components)
    if not len(values):
        return None
    scaled = DenseMatrix(dims, len(values), (axes / np.sqrt(values)).ravel(order="F").tolist())
    white = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), scaled)], 1), dims, len(values)))
    error = float(np.abs(gram(white) / n - np.eye(len(values))).max())
    found = callMLlibFunc("getIndexedRows", white.toIndexedRowMatrix()._java_matrix_wrapper._java_model).toDF("i", "w")
    found = MLUtils.convertVectorColumnsToML(found, "w").select("i", vector_to_array("w").alias("w"))
    deviation = F.aggregate("apart", F.lit(0).cast("long"), lambda total, a: total + a * a)
    distinct = fit.select("i", "k1", "k2", deviation.alias("deviation")).join(found, "i").drop("i")
    explained = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return keyed.drop("x").join(distinct, ["k1", "k2"]).select("id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def whiten_vectors(rows: DataFrame, components: int = 16) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): every row on each principal component.

    ``rows`` holds (id, x), x an array of whole numbers without nulls. Mean and
    covariance are those of the n distinct vectors, so copies of a vector carry
    no weight; they and repeated rows each get their own result rows.
    Components count from 1 by falling variance, and ``whitened`` has variance 1
    in each. ``deviation`` is the squared distance from the mean times n squared,
    ``explained`` a component's share of the whole variance, and
    ``identity_error`` the largest entry of the whitened vectors' covariance
    minus the identity. Directions in which the vectors do not vary have no
    component, so an empty table, empty vectors or a single distinct vector give
    no rows. Vectors of different lengths are whitened separately.
    """
    lengths = [r[0] for r in rows.select(F.size("x").alias("dims")).where("dims > 0").distinct().sort("dims").collect()]
    parts = [_whiten_length(rows.where(F.size("x") == dims), dims, components) for dims in lengths]
    empty = rows.sparkSession.createDataFrame([], RESULT)
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None] or [empty])
