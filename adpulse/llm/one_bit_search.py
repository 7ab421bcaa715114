"""Nearest neighbours by one-bit codes of randomly rotated vectors.

A vector is taken relative to the mean of all, scaled to length one and rotated at
random; the sign of each coordinate is its code, one bit a dimension. With two
correction scalars (its distance from the mean, and how well the code points in its
direction) the bits give an unbiased estimate of its inner product with a query, and
a bound on the error. Only vectors whose lower bound beats the k-th upper bound are
compared exactly.

Queries and vectors are dealt into blocks of bounded size, and every pair of blocks
meets in one task, which returns k neighbours a query at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
#: Standard deviations that the error bound allows the estimate to be off.
CONFIDENCE = 4.0


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared.

    Null, zero and shorter or longer vectors, and those with a null or non-finite
    component, take no part.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ok = (F.size(values) == dimensions) & finite & F.exists(values, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & ok).select("vec_id", values.alias("embedding"))


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every run."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed code bits, distance from the centre, and inner product of code and direction."""
    away = (vectors - centre) @ turn
    norm = np.linalg.norm(away, axis=1)
    fit = np.abs(away).sum(axis=1) / (np.maximum(norm, 1e-300) * np.sqrt(away.shape[1]))
    return np.packbits(away > 0, axis=1), norm, np.where(norm > 0, fit, 1.0)


def squared_distance_bounds(
    codes: np.ndarray, norm: np.ndarray, fit: np.ndarray, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds (queries by vectors) from the codes and scalars."""
    size = queries.shape[1]
    away = (queries - centre) @ turn
    length = np.linalg.norm(away, axis=1)[:, None]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    inner = away.astype(np.float32) @ signs.T / np.sqrt(size) / fit
    error = length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit * CONFIDENCE / np.sqrt(max(size - 1, 1))
    estimate = norm**2 + length**2 - 2 * norm * inner
    slack = 2 * norm * error + 1e-5 * (norm**2 + length**2)
    return estimate - slack, estimate + slack


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of every vector that `is_query` selects.

    Returns query_id, rank (from 1), vec_id and score, the exact Euclidean distance in
    double precision; ties go to the smaller vec_id. A query with fewer than k others
    gets them all. Vectors that `usable` leaves out are neither queries nor neighbours;
    the dimension is that of most vectors. Columns other than vec_id and embedding are
    ignored.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    result = f"query_id {kind}, vec_id {kind}, score double"
    sizes = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    vectors = usable(vectors, most["size"] if most else 0)
    count = vectors.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    centre = vectors.agg(Summarizer.mean(array_to_vector("embedding"))).first()[0].toArray()
    turn = rotation(most["size"])

    def add_codes(batches):
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            codes, norm, fit = encode(values, centre, turn)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norm), pa.array(fit)],
                ["vec_id", "embedding", "code", "norm", "fit"],
            )

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)

    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(queries) and len(others):
            asked, known = matrix(queries), matrix(others)
            codes = np.frombuffer(b"".join(others.column("code").to_pylist()), np.uint8).reshape(len(others), -1)
            norm, fit = others.column("norm").to_numpy(), others.column("fit").to_numpy()
            low, high = squared_distance_bounds(codes, norm, fit, asked, centre, turn)
            ids = others.column("vec_id").to_numpy()
            for i, query in enumerate(queries.column("vec_id").to_pylist()):
                low[i, ids == query] = high[i, ids == query] = np.inf
                edge = np.partition(high[i], k - 1)[k - 1] if len(ids) > k else np.inf
                near = np.flatnonzero((low[i] <= edge) & (low[i] < np.inf))
                exact = np.sqrt(((known[near] - asked[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                found[0] += [query] * len(best)
                found[1] += ids[near][best].tolist()
                found[2] += exact[best].tolist()
        return pa.table({"query_id": pa.array(found[0], queries.schema.field("vec_id").type),
                         "vec_id": pa.array(found[1], queries.schema.field("vec_id").type),
                         "score": pa.array(found[2], pa.float64())})

    asked = vectors.where(is_query)
    blocks = -(-count // VECTORS_PER_BLOCK)
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    block = lambda salt, n: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    coded = vectors.mapInArrow(add_codes, f"vec_id {kind}, embedding array<double>, code binary, norm double, fit double")
    others = coded.withColumn("block", block("vectors", blocks)).withColumn("query_block", every(query_blocks))
    queries = asked.withColumn("query_block", block("queries", query_blocks)).withColumn("block", every(blocks))
    near = queries.groupBy("block", "query_block").cogroup(others.groupBy("block", "query_block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
