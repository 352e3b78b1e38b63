"""The most similar vectors of each vector, every pair scored once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.operators.indexing import hash_bucket


def _unit(vecs: pd.Series) -> np.ndarray:
    x = np.vstack(vecs.to_numpy()).astype(np.float64)
    length = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


def _best(near: np.ndarray, own: np.ndarray, other: np.ndarray, n: int) -> pd.DataFrame:
    """Per row of ``near`` its ``n`` largest values, ties to smaller ids in ``other``."""
    rows, columns = near.shape
    least = np.partition(near, columns - n, axis=1)[:, columns - n] if n < columns else near.min(axis=1)
    row, column = np.nonzero((near >= least[:, None]) & np.isfinite(near))
    order = np.lexsort((other[column], -near[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, np.arange(rows))[row]
    row, column = row[place < n], column[place < n]
    return pd.DataFrame({"id": own[row], "similar_id": other[column], "similarity": near[row, column]})


def most_similar(vectors: DataFrame, n: int = 10, block_rows: int = 2048) -> DataFrame:
    """(id, similar_id, similarity, rank): the ``n`` other rows of ``vectors`` (id,
    vec) with the greatest cosine, rounded to six decimals, ties to the smaller id.

    Rows are dealt to blocks, and each two blocks meet in one task, which serves
    both sides; a task hands on ``n`` rows for each of its own at most.  A vector of
    zeros has similarity 0 to all.
    """
    blocks = max(1, -(-vectors.count() // block_rows))
    cells = (vectors.select("id", "vec", hash_bucket("id", blocks).alias("block"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("id", "vec", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))

    def score(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        left, right = rows[rows["block"] == low], rows[rows["block"] == high]
        if left.empty or right.empty:
            return pd.DataFrame({"id": pd.Series(dtype=object), "similar_id": pd.Series(dtype=object),
                                 "similarity": pd.Series(dtype=float)})
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        near = np.round(_unit(left["vec"]) @ _unit(right["vec"]).T, 6) + 0.0
        if low == high:
            near = np.triu(near, 1) + np.triu(near, 1).T
            np.fill_diagonal(near, -np.inf)
            return _best(near, ids, others, n)
        return pd.concat([_best(near, ids, others, n), _best(near.T, others, ids, n)])

    id_type = vectors.schema["id"].dataType.simpleString()
    found = cells.groupBy("low", "high").applyInPandas(
        score, f"id {id_type}, similar_id {id_type}, similarity double")
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
