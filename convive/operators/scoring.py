"""Blocked scoring of query vectors against all item vectors.

Ranking a request (or evaluation case) needs its score with every item.
Materialising query x item rows as a cross join would create
n_queries * n_items rows.  Instead queries and items are cut into blocks;
each (query block, item block) pair meets once in a ``cogroup``.  A task
returns only what survives locally - the top rows per query, or per query
counts - and Spark merges the partial results with a small aggregation.

Items are sent once per query block and queries once per item block, so
blocks are large: what is moved stays small beside the input.  A task scores
them tile by tile, so that scores stay in the processor's cache: of a tile only
the best score of each set of items is kept, or how many scores are greater than
the target's.  Neither time nor memory goes into storing and reading all scores.

Exactness: scores are first computed in single precision, whose error has a
known bound.  Within that bound of a decision boundary (the n-th score of a
top-n, or a target's score) they are recomputed in strict array order in
double precision, which is bit-identical to ``convive.functions.dot``; ties
are then broken by item id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.operators.indexing import hash_bucket

TAGS = ["halal", "south_asian", "vegetarian", "gluten_free"]
EARTH_RADIUS_KM = 6371.0
# Scores that a task holds at once: a tile of so many items, dealt to sets, and some queries.
_CELLS = 262_144
TILE_ITEMS, SET_ITEMS = 1024, 32
Q_BLOCK_ROWS = 65_536
I_BLOCK_ROWS = 131_072

QUERY_FILTER_COLS = ["f_halal", "f_south_asian", "f_vegetarian", "f_gluten_free", "f_min_stars",
                     "f_city_lc", "f_max_km", "f_lat", "f_lon"]
ITEM_META_COLS = ["has_meta", "tag_halal", "tag_south_asian", "tag_vegetarian", "tag_gluten_free",
                  "stars", "city_lc", "latitude", "longitude"]


# ------------------------------------------------------------ numpy helpers

def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """The vectors of a column as rows, in their own precision."""
    flat = table[column].combine_chunks()
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def exact_scores(q: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Row by row of q (m, d) and items (m, d): sums in array order, like ``functions.dot``."""
    q, items = q.astype(np.float64), items.astype(np.float64)
    acc = np.zeros(len(items), dtype=np.float64)
    for k in range(items.shape[1]):
        acc = acc + q[:, k] * items[:, k]
    return acc


class _Scores:
    """Scores of a block's queries with its items, and how far each query's can be off."""

    def __init__(self, q: np.ndarray, items: np.ndarray):
        length = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x, dtype=np.float64))
        self.q, self.items = q, items
        most = length(q) * length(items).max()
        # Single precision overflows for very long vectors only.
        self.kind = np.float32 if np.all(most < 1e30) else np.float64
        self.error = (q.shape[1] + 8) * np.finfo(self.kind).eps * most + 1e-30
        self._q, self._items = (x.astype(self.kind, copy=False) for x in (q, items))

    def slices(self, own: slice = slice(None), items: slice = slice(None)):
        """(first query, scores with the items) of a few of the queries ``own`` at a time."""
        q, items = self._q[own], self._items[items]
        rows = max(1, _CELLS // max(1, len(items)))
        for start in range(0, len(q), rows):
            yield start, (items @ q[start:start + rows].T).T

    def tiles(self, own: slice):
        """(first item, scores of items by queries) of a tile at a time, for one of ``_chunks``."""
        for at in range(0, len(self.items), TILE_ITEMS):
            for _, scores in self.slices(own, slice(at, at + TILE_ITEMS)):
                yield at, scores.T

    def pairs(self, r: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Scores of each query of ``r`` with its row of items in ``j``."""
        return np.matmul(self._items[j], self._q[r][:, :, None])[:, :, 0]

    def exact(self, r: np.ndarray, j: np.ndarray) -> np.ndarray:
        some = [exact_scores(self.q[r[k:k + 65_536]], self.items[j[k:k + 65_536]]) for k in range(0, len(r), 65_536)]
        return np.concatenate(some) if some else np.zeros(0)


def _chunks(n: int) -> list[slice]:
    """The queries of a block, as many at a time as a tile has."""
    size = max(1, _CELLS // TILE_ITEMS)
    return [slice(k, min(n, k + size)) for k in range(0, n, size)]


def _by_set(reduce, tile: np.ndarray, **how) -> np.ndarray:
    """A tile with each set of items reduced to one row; the last set can be smaller."""
    full = len(tile) // SET_ITEMS * SET_ITEMS
    sets = reduce(tile[:full].reshape(-1, SET_ITEMS, tile.shape[1]), axis=1, **how)
    return sets if full == len(tile) else np.vstack([sets, reduce(tile[full:], axis=0, **how)])


def _number_true(tile: np.ndarray) -> np.ndarray:
    """How many items of a tile hold for each query."""
    return _by_set(np.add.reduce, tile.view(np.uint8), dtype=np.uint8).sum(axis=0, dtype=np.int64)


def _bool(s: pd.Series) -> np.ndarray:
    return np.asarray([bool(v) if v is not None and v == v else False for v in s.to_numpy()],
                      dtype=bool)


def _num(s: pd.Series) -> np.ndarray:
    return pd.to_numeric(s, errors="coerce").astype("float64").to_numpy()


def _haversine(lat1, lon1, lat2, lon2):
    p1, l1, p2, l2 = (np.radians(x) for x in (lat1, lon1, lat2, lon2))
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    return EARTH_RADIUS_KM * 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def _points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Places as points on a sphere of radius 1."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


class ItemFilter:
    """Which items pass a query's filters.

    Items without a business row pass every filter; null filter fields are
    unset; a true tag flag needs that tag; ``min_stars > 0`` needs stars
    null, NaN or at least min_stars; a city needs an equal lower-cased
    city; the distance filter applies when max distance, latitude and
    longitude are all non-null and non-zero and then drops items with both
    coordinates non-null, non-zero and farther away.

    Distances of a whole tile are compared by the straight line between points on
    the sphere; only where rounding could matter are they computed by the formula.
    """

    def __init__(self, queries: pd.DataFrame, items: pd.DataFrame):
        self.free = ~_bool(items["has_meta"])
        bits = lambda df, prefix: sum(_bool(df[prefix + t]).astype(np.uint8) << k for k, t in enumerate(TAGS))
        self.tags, self.lacks = bits(queries, "f_"), ~bits(items, "tag_")
        least, stars = np.nan_to_num(_num(queries["f_min_stars"])), _num(items["stars"])
        # Stars as numbers of their place among all that occur, which compare faster.
        rated, stars = np.unique(np.where(np.isnan(stars), np.inf, stars), return_inverse=True)
        self.stars = stars.astype(np.int32)
        self.min_stars = np.where(least > 0, np.searchsorted(rated, least), 0).astype(np.int32)
        codes, names = pd.factorize(items["city_lc"])
        asked = pd.Index(names).get_indexer(queries["f_city_lc"])
        self.city, self.asked = codes.astype(np.int32), np.where(asked < 0, -2, asked).astype(np.int32)
        self.any_city = queries["f_city_lc"].isna().to_numpy()
        self.most, *self.at = (np.nan_to_num(_num(queries[c])) for c in ("f_max_km", "f_lat", "f_lon"))
        self.near_only = (self.most != 0) & (self.at[0] != 0) & (self.at[1] != 0)
        self.place = _num(items["latitude"]), _num(items["longitude"])
        self.located = (np.nan_to_num(self.place[0]) != 0) & (np.nan_to_num(self.place[1]) != 0)
        # With the angle x between two points, a filter asks for sin(x / 2) ** 2 up to ``reach``.
        angle = self.most / (2 * EARTH_RADIUS_KM)
        reach = np.where(angle < 0, -1, np.where(angle > 1.6, 2, np.sin(np.clip(angle, 0, np.pi / 2)) ** 2))
        # The product of two of these rows is how far sin(x / 2) ** 2 is beyond that.
        with np.errstate(invalid="ignore"):
            self.points = np.column_stack([_points(*self.place) / -2, np.ones(len(items))])
            self.points_at = np.column_stack([_points(*self.at), 0.5 - reach])
        self.error = 1e-14 * (1 + max((np.abs(x[np.isfinite(x)]).max(initial=0) for x in (*self.place, *self.at))))

    def _attributes(self, r: np.ndarray, j: np.ndarray) -> np.ndarray:
        ok = (self.tags[r] & self.lacks[j]) == 0
        ok &= self.stars[j] >= self.min_stars[r]
        ok &= (self.city[j] == self.asked[r]) | self.any_city[r]
        return ok

    def _near(self, r: np.ndarray, j: np.ndarray) -> np.ndarray:
        return _haversine(self.at[0][r], self.at[1][r], self.place[0][j], self.place[1][j]) <= self.most[r]

    def pairs(self, r: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether item ``j`` passes the filters of query ``r``, pair by pair."""
        ok = self._attributes(r, j)
        far = np.flatnonzero(ok & self.near_only[r] & self.located[j])
        ok[far] = self._near(r[far], j[far])
        return ok | self.free[j]

    def tile(self, own: slice, at: int, n: int) -> np.ndarray:
        """Whether the ``n`` items from ``at`` on pass the filters of the queries ``own``: items by queries."""
        r, j = np.arange(own.start, own.stop), np.arange(at, at + n)
        ok = self._attributes(r[None], j[:, None])
        limited = np.flatnonzero(self.near_only[own])
        if len(limited):
            if len(limited) == limited[-1] - limited[0] + 1:  # as a slice, which is faster
                limited = slice(limited[0], limited[-1] + 1)
            r = r[limited]
            beyond = self.points[j] @ self.points_at[r].T
            near = beyond <= -self.error
            i, k = np.divmod(np.flatnonzero(near != (beyond <= self.error)), len(r))
            near[i, k] = self._near(r[k], j[i])
            near |= ~self.located[j, None]
            ok[:, limited] &= near
        return ok | self.free[j, None]


# ------------------------------------------------------------ blocking

def _blocks(n: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n / rows_per_block))


def _pair_blocks(queries: DataFrame, items: DataFrame, q_key: str, i_key: str,
                 n_q: int, n_i: int, q_block_rows: int, i_block_rows: int, min_q_blocks: int):
    # Several blocks of thousands of queries for each core: a core that gets one more than others is soon done.
    qb = max(_blocks(n_q, q_block_rows), min(min_q_blocks, max(1, n_q)), min(4 * min_q_blocks, n_q // 8192))
    ib = _blocks(n_i, i_block_rows)
    q = (queries.withColumn("_rb", hash_bucket(q_key, qb))
         .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.lit(ib - 1)))))
    i = (items.withColumn("_ib", hash_bucket(i_key, ib))
         .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    # A pair of blocks takes long for its few bytes, so each gets a partition of its own, or nearly.
    return tuple(x.repartition(4 * qb * ib, "_rb", "_ib").groupBy("_rb", "_ib") for x in (q, i))


def _count(df: DataFrame) -> int:
    return df.count()


def top_n_blocked(queries: DataFrame, items: DataFrame, *, q_key: str = "qid",
                  i_key: str = "item_id", n_col: str = "top_n", with_filters: bool = False,
                  count_col: str | None = None, q_block_rows: int = Q_BLOCK_ROWS,
                  i_block_rows: int = I_BLOCK_ROWS, min_q_blocks: int | None = None) -> DataFrame:
    """Top ``n_col`` items per query by (score desc, item id asc).

    ``queries``: (q_key, qvec array<double>, n_col int[, filter columns]);
    ``items``: (i_key, ivec array<float|double>[, item meta columns]).
    Returns (q_key, i_key, score, rank) - ``score`` exact in double.  With
    ``count_col`` set, also returns per-query counts of passing items as a
    second DataFrame (q_key, count_col).
    """
    spark = queries.sparkSession
    if min_q_blocks is None:
        min_q_blocks = spark.sparkContext.defaultParallelism
    n_q, n_i = _count(queries), _count(items)
    qcols = [q_key, "qvec", n_col] + (QUERY_FILTER_COLS if with_filters else [])
    icols = [i_key, "ivec"] + (ITEM_META_COLS if with_filters else [])
    q, i = _pair_blocks(queries.select(*qcols), items.select(*icols), q_key, i_key, n_q, n_i,
                        q_block_rows, i_block_rows, min_q_blocks)
    q_type = queries.schema[q_key].dataType.simpleString()
    i_type = items.schema[i_key].dataType.simpleString()
    schema = f"{q_key} {q_type}, {i_key} {i_type}, score double, n_pass long"

    def score_block(queries: pa.Table, items: pa.Table) -> pa.Table:
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        n_pass = np.zeros(len(queries), dtype=np.int64)
        if len(queries) and len(items):
            if with_filters:  # queries with a distance filter together, as their tiles take longer
                queries = queries.sort_by("f_max_km")
            tops = queries[n_col].to_pandas().fillna(10).to_numpy(np.int64)
            filters = ItemFilter(*(t.select(c).to_pandas() for t, c in (
                (queries, QUERY_FILTER_COLS), (items, ITEM_META_COLS)))) if with_filters else None
            if tops.max() <= 0:  # only counts are asked for
                for own in _chunks(len(queries)):
                    n_pass[own] = len(items) if filters is None else sum(
                        _number_true(filters.tile(own, at, min(TILE_ITEMS, len(items) - at)))
                        for at in range(0, len(items), TILE_ITEMS))
            else:
                scores = _Scores(_matrix(queries, "qvec"), _matrix(items, "ivec"))
                order = pc.rank(items[i_key], tiebreaker="first").to_numpy()
                found += [_best(scores, own, tops, filters, order, n_pass) for own in _chunks(len(queries))]
        r, j, score = (np.concatenate(x) for x in zip(*found))
        out = pa.table([queries[q_key].take(pa.array(r)), items[i_key].take(pa.array(j)), pa.array(score),
                        pa.array(np.full(len(r), -1))], names=names)
        if count_col is None or not len(items):
            return out
        nothing = (pa.nulls(len(queries), t) for t in (items.schema.field(i_key).type, pa.float64()))
        return pa.concat_tables([out, pa.table([queries[q_key], *nothing, pa.array(n_pass)], names=names)])

    names = [q_key, i_key, "score", "n_pass"]
    return q.cogroup(i).applyInArrow(score_block, schema)


def _best(scores: _Scores, own: slice, tops: np.ndarray, filters: ItemFilter | None, order: np.ndarray,
          n_pass: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, item, score) of the top rows of the queries ``own``, ties by ``order``;
    their numbers of passing items go to ``n_pass``."""
    best, lowest = [], -np.finfo(scores.kind).max / 2
    n_pass[own] = len(order) if filters is None else 0
    for at, tile in scores.tiles(own):
        if filters is not None:
            passing = filters.tile(own, at, len(tile))
            n_pass[own] += _number_true(passing)
            tile += ~passing * lowest
        best.append(_by_set(np.maximum.reduce, tile))
    best = np.ascontiguousarray(np.vstack(best).T)
    # n sets whose best reach a score hold n items that do, so that no lower one is among the top n.
    n, sets = np.minimum(np.maximum(tops[own], 0), n_pass[own]), best.shape[1]
    at = sets - np.clip(n, 1, sets)
    least = np.partition(best, np.unique(at), axis=1)[np.arange(len(best)), at] - 2 * scores.error[own]
    least = np.where(n > sets, -np.inf, least).clip(lowest / 2).astype(scores.kind)
    least[n == 0] = np.inf
    r, some = np.nonzero(best >= least[:, None])
    found = [(r[:0], r[:0])]
    for k in range(0, len(r), 2048):
        own_r = r[k:k + 2048]
        j = some[k:k + 2048, None] * SET_ITEMS + np.arange(SET_ITEMS)
        there = j < len(order)
        j = np.minimum(j, len(order) - 1)
        i, c = np.nonzero(there & (scores.pairs(own.start + own_r, j) >= least[own_r, None]))
        pair = own_r[i], j[i, c]
        if filters is not None:
            ok = filters.pairs(own.start + pair[0], pair[1])
            pair = pair[0][ok], pair[1][ok]
        found.append(pair)
    r, j = (np.concatenate(x) for x in zip(*found))
    exact = scores.exact(own.start + r, j)
    by = np.lexsort((order[j], -exact, r))
    r, j, exact = r[by], j[by], exact[by]
    top = np.arange(len(r)) - np.searchsorted(r, r) < n[r]
    return own.start + r[top], j[top], exact[top]


def merge_top_n(partial: DataFrame, queries: DataFrame, *, q_key: str = "qid",
                i_key: str = "item_id", n_col: str = "top_n") -> DataFrame:
    """Global top-n from per-item-block top-n lists (bounded rows per query)."""
    from pyspark.sql import Window

    rows = partial.where(F.col("n_pass") < 0).select(q_key, i_key, "score")
    w = Window.partitionBy(q_key).orderBy(F.col("score").desc(), F.col(i_key).asc())
    tops = queries.select(q_key, F.coalesce(F.col(n_col), F.lit(10)).alias("_n"))
    return (rows.withColumn("rank", F.row_number().over(w))
            .join(tops, q_key)
            .where(F.col("rank") <= F.col("_n"))
            .select(q_key, i_key, "score", F.col("rank").cast("int").alias("rank")))


def merge_counts(partial: DataFrame, q_key: str = "qid", out: str = "n_candidates") -> DataFrame:
    return (partial.where(F.col("n_pass") >= 0).groupBy(q_key)
            .agg(F.sum("n_pass").cast("long").alias(out)))


def rank_blocked(cases: DataFrame, items: DataFrame, *, q_key: str = "qid",
                 i_key: str = "item_id", q_block_rows: int = Q_BLOCK_ROWS, i_block_rows: int = I_BLOCK_ROWS,
                 min_q_blocks: int | None = None) -> DataFrame:
    """Per case: unmasked items ranked ahead of the target, and unmasked items.

    ``cases``: (q_key, qvec, target_id, target_score double, masked
    array<item id>).  An item is ahead when its score is greater, or equal
    with a smaller id.  Returns (q_key, n_ahead, n_unmasked), summed over
    item blocks.
    """
    spark = cases.sparkSession
    if min_q_blocks is None:
        min_q_blocks = spark.sparkContext.defaultParallelism
    n_q, n_i = _count(cases), _count(items)
    q, i = _pair_blocks(cases.select(q_key, "qvec", "target_id", "target_score", "masked"),
                        items.select(i_key, "ivec"), q_key, i_key, n_q, n_i,
                        q_block_rows, i_block_rows, min_q_blocks)
    q_type = cases.schema[q_key].dataType.simpleString()
    schema = f"{q_key} {q_type}, n_ahead long, n_unmasked long"

    def rank_block(cases: pa.Table, items: pa.Table) -> pa.Table:
        if not len(cases) or not len(items):
            return pa.table([cases[q_key].slice(0, 0), pa.array([], pa.int64()), pa.array([], pa.int64())], names=names)
        scores = _Scores(_matrix(cases, "qvec"), _matrix(items, "ivec"))
        target = cases["target_score"].to_numpy()
        # Ids of targets and items as places in their common order.
        ids = pa.chunked_array([*items[i_key].chunks, *cases["target_id"].chunks])
        order = pc.rank(ids, tiebreaker="min").to_numpy().astype(np.int64)
        order, target_order = order[:len(items)], order[len(items):]
        error = np.maximum(scores.error, np.abs(target) * 1e-6)
        least, most = ((target + e).astype(scores.kind) for e in (-error, error))

        def ahead(r: np.ndarray, j: np.ndarray) -> np.ndarray:
            exact = scores.exact(r, j)
            return (exact > target[r]) | ((exact == target[r]) & (order[j] < target_order[r]))

        n_ahead = np.zeros(len(cases), dtype=np.int64)
        for own in _chunks(len(cases)):
            close = []
            for at, tile in scores.tiles(own):
                surely = tile > most[own]
                n_ahead[own] += _number_true(surely)
                j, r = np.divmod(np.flatnonzero(surely != (tile >= least[own])), tile.shape[1])
                close.append((own.start + r, at + j))
            r, j = (np.concatenate(x) for x in zip(*close))
            n_ahead += np.bincount(r[ahead(r, j)], minlength=len(cases))
        r, j = _masked(cases["masked"], items[i_key])
        n_ahead -= np.bincount(r[ahead(r, j)], minlength=len(cases))
        n_unmasked = len(items) - np.bincount(r, minlength=len(cases))
        return pa.table([cases[q_key], pa.array(n_ahead), pa.array(n_unmasked)], names=names)

    names = [q_key, "n_ahead", "n_unmasked"]
    res = q.cogroup(i).applyInArrow(rank_block, schema)
    return res.groupBy(q_key).agg(F.sum("n_ahead").cast("long").alias("n_ahead"),
                                  F.sum("n_unmasked").cast("long").alias("n_unmasked"))


def _masked(lists: pa.ChunkedArray, ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (case, item) pairs of items named in the cases' lists."""
    r = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    last = len(ids) - 1 - np.arange(len(ids))  # of rows with one id the last one is meant
    j = pc.index_in(pc.list_flatten(lists), value_set=ids.take(pa.array(last)).combine_chunks())
    known = pc.is_valid(j).to_numpy()
    pairs = np.unique(r[known] * len(ids) + last[pc.drop_null(j).to_numpy()])
    return np.divmod(pairs, len(ids))
