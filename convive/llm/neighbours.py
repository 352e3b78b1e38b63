"""Nearest vectors by inner product, through cross-polytope hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.session import materialize

#: Tables, and buckets that each query looks at in every table.  With 12 of both,
#: over nine of ten neighbours are found among vectors spread evenly in 64
#: dimensions, which is the hardest case.
TABLES = 12
PROBES = 12
#: Vectors whose lengths differ by less than this factor form a band.
BAND = 1.1
_ROWS, _QUERIES = 20_000, 2_000  # at most about so many of a bucket in one task


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a fast
    Hadamard transform, on rows padded with zeros to a power of two."""
    width = 1 << (x.shape[1] - 1).bit_length()
    out = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, width)):
        out, step = out * signs, 1
        while step < width:
            low, high = np.moveaxis(out.reshape(-1, width // step // 2, 2, step), 2, 0)
            out, step = np.stack([low + high, low - high], axis=2).reshape(-1, width), 2 * step
    return out


def signed_axes(x: np.ndarray, seed: int, probes: int) -> np.ndarray:
    """The signed axes nearest to each rotated row, nearest first."""
    turned = rotate(x, seed)
    both = np.hstack([turned, -turned])
    return np.argsort(-both, axis=1, kind="stable")[:, :probes].astype(np.int32)


def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, vector ids, products) of each query's ``k`` best rows but its own."""
    by_id = np.argsort(ids, kind="stable")
    ids, rows = ids[by_id], rows[by_id]
    for at in range(0, len(queries), 256):
        q, q_ids = queries[at:at + 256], query_ids[at:at + 256]
        # Rounded, so that equal rows stay equal and go by their id.
        rough = np.round(q @ rows.T, 12)
        rough[q_ids[:, None] == ids[None]] = -np.inf
        best = np.argsort(-rough, axis=1, kind="stable")[:, :k]
        exact = (rows[best] * q[:, None]).sum(axis=2)
        found = np.take_along_axis(rough, best, 1) > -np.inf
        yield np.repeat(q_ids, found.sum(axis=1)), ids[best][found], exact[found]


def _hashed(vectors: DataFrame, dims: int, probes: int) -> DataFrame:
    """vec_id, vector, table_no and axis, for each bucket of each vector.

    Buckets go by direction alone, so no vector's length moves another's."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            for table in range(TABLES):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(x), table, np.int32)),
                     pa.array(list(signed_axes(x, table, probes)), pa.list_(pa.int32()))],
                    names=["vec_id", "vector", "table_no", "axes"])

    placed = vectors.mapInArrow(place, "vec_id long, vector array<double>, table_no int, axes array<int>")
    return placed.select("vec_id", "vector", "table_no", F.explode("axes").alias("axis"))


def _best_in_buckets(index: DataFrame, asked: DataFrame, dims: int, k: int) -> DataFrame:
    """query_id, vec_id, score of each query's best rows in every bucket it looks at.

    Buckets are cut into blocks of rows and of queries, and each pair of
    blocks is a task's group, so a bucket with most of the vectors spreads."""

    def compare(cell: pa.Table) -> pa.Table:
        x = cell.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        ids, asks = cell.column("vec_id").to_numpy(), cell.column("asks").to_numpy()
        parts = list(search(ids[~asks], x[~asks], ids[asks], x[asks], k)) if 0 < asks.sum() < len(x) else []
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    keys = ["table_no", "axis"]
    count = lambda df, name, size: df.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias(name))
    # One row per bucket: at most TABLES times twice the number of dimensions.
    blocks = F.broadcast(materialize(count(index, "row_blocks", _ROWS).join(
        count(asked, "query_blocks", _QUERIES), keys), "bucket-blocks"))

    def dealt(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (df.join(blocks, keys).withColumn(own[:-1], F.pmod(F.xxhash64("vec_id"), own))
                .withColumn(other[:-1], F.explode(F.expr(f"sequence(0L, {other} - 1)")))
                .select(*keys, "row_block", "query_block", "vec_id", "vector", F.lit(asks).alias("asks")))

    cells = dealt(index, "row_blocks", "query_blocks", False).union(
        dealt(asked, "query_blocks", "row_blocks", True))
    return cells.groupBy(*keys, "row_block", "query_block").applyInArrow(
        compare, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each
    row of ``queries`` (both vec_id and embedding), other than the row with
    the query's own vec_id.

    Vectors are rotated pseudo-randomly and put into the bucket of the nearest
    signed axis, in several tables; a query looks at its nearest buckets and
    compares itself exactly with all that they hold.  Long vectors can have
    large products in far directions, where no query looks; among many of
    similar length the best are near in direction too.  So every query is also
    compared with all vectors of each length band that has fewer than ``50 k``.
    Queries that find fewer than ``k`` rows so are compared with all.  The
    index keeps every row and is fitted on none.

    Returns query_id, rank from 1, vec_id and score, best first, ties by
    smaller vec_id.  Rows without id, without vector, with a zero vector, with
    null or non-finite values or with a length other than the most frequent
    one take no part; rows that repeat a vec_id count once per different vector.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select("vec_id", v.alias("vector")).where(F.col("vec_id").isNotNull() & fine)
                .where(F.exists("vector", lambda x: x != 0)))

    rows = materialize(usable(vectors).distinct(), "vectors")
    kinds = (rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "dims").first())
    dims, n = kinds or (1, 0)
    rows = rows.where(F.size("vector") == dims)
    asked = materialize(usable(queries).where(F.size("vector") == dims).distinct(), "queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    banded = rows.withColumn("band", F.coalesce(F.floor(F.log(length) / math.log(BAND)), F.lit(0)))
    sparse = banded.groupBy("band").count().where(F.col("count") < 50 * k)
    alone = materialize(banded.join(sparse, "band", "left_semi").drop("band"), "sparse-bands")
    dense = banded.join(sparse, "band", "left_anti").drop("band")
    one = [F.lit(0).alias("table_no"), F.lit(0).alias("axis")]
    whole = lambda some, asking: _best_in_buckets(some.select("*", *one), asking.select("*", *one), dims, k)
    found = materialize(
        _best_in_buckets(_hashed(dense, dims, 1), _hashed(asked, dims, PROBES), dims, k)
        .union(whole(alone, asked))
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "found-neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= min(k, n))
    few = asked.join(full.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti")
    if not few.isEmpty():
        found = found.union(whole(rows, few)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
