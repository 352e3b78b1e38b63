"""Vectors for users whom the trained model doesn't know yet.

A new user's vector is fitted to the own visits by the training loss, with every
given factor left as it is.  The loss is convex in one vector, so a few Newton
steps reach its least; each step is kept only if the loss falls, so a fitted vector
is never worse than none.  The expectation over random businesses, which training
draws anew for each edge, is taken over one even draw for all users.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.operators.indexing import hash_bucket
from convive.operators.weighted import draw_weighted

#: Even draws from the popularity distribution; they stand for all businesses.
DRAWS = 16_384
_USERS_PER_TASK = 64


def fit_vector(v: np.ndarray, w: np.ndarray, others: np.ndarray, chance: np.ndarray, steps: int = 12,
               ridge: float = 1e-3) -> np.ndarray:
    """The user vector with the least loss for visited businesses ``v`` with weights
    ``w``, against ``others`` drawn by ``chance``; ``ridge`` keeps it finite."""
    total, rough = w.sum(), others.astype(np.float32)

    def loss(u: np.ndarray, own: np.ndarray, drawn: np.ndarray) -> float:
        return w @ np.logaddexp(0, -own) + total * (chance @ np.logaddexp(0, drawn) + ridge / 2 * u @ u)

    # Scores are linear in the vector, so a move is scored once, whatever its size.
    u, own, drawn = np.zeros(v.shape[1]), np.zeros(len(v)), np.zeros(len(others))
    now = loss(u, own, drawn)
    for _ in range(steps):
        s, t = 1 / (1 + np.exp(own)), 1 / (1 + np.exp(-drawn))
        slope = -(w * s) @ v + total * ((chance * t) @ others + ridge * u)
        # Single precision will do for the bend, which only shapes the move.
        scaled = rough * np.sqrt(chance * t * (1 - t)).astype(np.float32)[:, None]
        bend = ((w * s * (1 - s))[:, None] * v).T @ v + total * (scaled.T @ scaled + ridge * np.eye(len(u)))
        move, size = np.linalg.solve(bend, slope), 1.0
        by_own, by_drawn = v @ move, others @ move
        while size > 1e-4 and (new := loss(u - size * move, own - size * by_own, drawn - size * by_drawn)) >= now:
            size /= 2
        if size <= 1e-4:
            break
        gained, now = now - new, new
        u, own, drawn = u - size * move, own - size * by_own, drawn - size * by_drawn
        if gained < 1e-9 * total:
            break
    return u


def fit_new_users(curated: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  popularity: DataFrame) -> DataFrame:
    """(user_id, vec, gamma, n_edges) of users without factors who visited a business
    with factors; gamma is 0, as before training."""
    edges = (curated.join(user_factors.select("user_id"), "user_id", "left_anti")
             .groupBy("user_id", "business_id").agg(F.sum("edge_weight").alias("w"), F.count("*").alias("n"))
             .join(item_factors, "business_id"))
    chances = popularity.join(item_factors, "business_id").select(F.col("business_id").alias("item"),
                                                                  F.col("prob").alias("w"))
    even = curated.sparkSession.range(DRAWS).select(((F.col("id") + 0.5) / DRAWS).alias("u"))
    drawn = (draw_weighted(even, chances, "u").groupBy(F.col("item").alias("business_id")).count()
             .join(item_factors, "business_id").orderBy("business_id").collect())  # DRAWS rows at most
    others = np.array([r["vec"] for r in drawn], float)
    chance = np.array([r["count"] for r in drawn], float) / max(1, sum(r["count"] for r in drawn))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for user, own in rows.sort_values("business_id").groupby("user_id"):
            u = fit_vector(np.vstack(own["vec"]).astype(float), own["w"].to_numpy(), others, chance)
            out.append((user, u.astype(np.float32), np.float32(0), own["n"].sum()))
        return pd.DataFrame(out, columns=["user_id", "vec", "gamma", "n_edges"])

    tasks = max(1, -(-edges.select("user_id").distinct().count() // _USERS_PER_TASK))
    # A user takes long for a few bytes, so that tasks must not be put together by their size.
    return edges.withColumn("task", hash_bucket("user_id", tasks)).repartition(tasks, "task").groupBy(
        "task").applyInPandas(
        fit, "user_id string, vec array<float>, gamma float, n_edges long")


def all_user_factors(user_factors: DataFrame, new_users: DataFrame) -> DataFrame:
    """The factor table that serves known and new users."""
    return user_factors.select("user_id", "vec", "gamma").unionByName(new_users.select("user_id", "vec", "gamma"))
