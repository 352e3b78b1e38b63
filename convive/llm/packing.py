"""Packing documents into training sequences by vector best-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.llm.tokens import encoder, slices
from convive.session import materialize


def best_fit(counts: dict[int, int], tokens: int, documents: int | None = None,
             attention: int | None = None, weights: tuple[float, ...] = (1.0, 0.01, 0.01),
             by: str = "norm") -> list[tuple[int, ...]]:
    """Packs ``counts[length]`` pieces of each length, longest first.

    A sequence holds at most ``tokens`` tokens and ``documents`` pieces, and
    its attention cost (the sum of squared lengths) stays within
    ``attention``; by default the latter two never bind.  Among the sequences
    with room under every limit, a piece goes where the weighted norm of the
    remaining shares is least (``by="norm"``) or where the weighted product of
    room and need is greatest (``by="dot"``).

    Pieces of one length are alike, and so are sequences filled alike, so both
    are handled as runs: the work and the result depend on the number of
    different lengths, not of pieces.  Returns runs (length, first, pieces,
    sequence, each, offset): from the piece numbered ``first`` of that length
    on, ``each`` pieces go to every sequence from ``sequence`` on, at
    ``offset``.
    """
    room = np.array([tokens, documents or tokens, attention or tokens * tokens], np.int64)
    weight = np.array(weights)
    left = np.empty((0, 3), np.int64)  # of each group of sequences filled alike
    start, size = np.empty(0, np.int64), np.empty(0, np.int64)
    made, runs = 0, []
    for length in sorted(counts, reverse=True):
        need, todo, first = np.array([length, 1, length * length]), counts[length], 0
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits of a sequence")
        while todo:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if fits.size:
                if by == "dot":
                    score = -((left[fits] / room) * (need / room) * weight).sum(axis=1)
                else:
                    score = (weight * ((left[fits] - need) / room) ** 2).sum(axis=1)
                at = fits[score.argmin()]
            else:  # new sequences, as many as this length fills
                each = int((room // need).min())
                at = size.size
                left, start = np.vstack([left, room]), np.append(start, made)
                size = np.append(size, -(-todo // each))
                made += int(size[at])
            each = min(int((left[at] // need).min()), todo)
            n = min(int(size[at]), todo // each)
            runs.append((length, first, n * each, int(start[at]), each, tokens - int(left[at, 0])))
            if n < size[at]:  # the others of the group stay as they were
                left, start = np.vstack([left, left[at]]), np.append(start, start[at] + n)
                size = np.append(size, size[at] - n)
                size[at] = n
            left[at] -= need * each
            todo, first = todo - n * each, first + n * each
        open_ = left[:, 0] > 0
        left, start, size = left[open_], start[open_], size[open_]
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, tokens: int = 1024,
                 with_ids: bool = True) -> DataFrame:
    """The ids of each document and ``end_id``, cut into pieces of ``tokens``
    ids only if there are more; the first piece takes what is left over.
    ``nth`` numbers the pieces of one length within a task, from 0."""
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64()), ("nth", pa.int64())]
    if with_ids:
        fields.append(("ids", pa.binary()))
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = [0] * (tokens + 1)  # pieces of each length so far
        for batch in batches:
            pairs = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for some in slices(pairs, lambda p: len(p[1]), 1 << 20):
                rows = []
                for (doc_id, _), ids in zip(some, encoder(tokenizer).encode([t for _, t in some])):
                    ids += end
                    n = len(ids) // 4
                    ends = range((n - 1) % tokens + 1, n + 1, tokens)
                    for i, b in enumerate(ends):
                        a = ends[i - 1] if i else 0
                        x = ids[4 * a:4 * b]
                        rows.append((doc_id, i, a, b - a, zlib.crc32(x), met[b - a], x))
                        met[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)],
                    schema=pa.schema(fields))

    names = "doc_id long, piece int, start long, length long, ids_crc32 long, nth long"
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, names + ", ids binary" * with_ids))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, tokens: int = 1024,
                   with_ids: bool = True, **limits) -> DataFrame:
    """Packs ``docs`` (doc_id, text; null text: empty) into few sequences.

    Returns one row per piece: doc_id, piece, start (ids of its document before
    it), length, ids_crc32, ids if asked for (little-endian unsigned 32-bit
    integers), sequence_id and offset (its place there, without gaps).  Every
    row of ``docs`` is packed, also rows that repeat a doc_id.

    Ids are written once.  Pieces of one length are numbered through from the
    counts of each task, a small table beside the pieces.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, tokens, with_ids)
                         .withColumn("part", F.spark_partition_id()), "pieces")
    parts = materialize(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row per length up to `tokens`.
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        best_fit(counts, tokens, **limits), "run_length long, first long, pieces long, "
        "sequence long, each long, run_offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    at = F.col("rank") - F.col("first")
    # The runs depend on the number of different lengths alone.
    return (numbered.join(F.broadcast(runs), (F.col("length") == F.col("run_length"))
                          & (at >= 0) & (at < F.col("pieces")))
            .withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
            .withColumn("offset", F.col("run_offset") + at % F.col("each") * F.col("length"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
                    "sequence_id", "offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per packed sequence: sequence_id, doc_ids, lengths and ids, in
    order.  A sequence's pieces are few, as its tokens are limited."""
    return (pieces.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids"))).alias("p"))
            .select("sequence_id", F.col("p.doc_id").alias("doc_ids"),
                    F.col("p.length").alias("lengths"),
                    F.expr("aggregate(p.ids, cast('' as binary), (a, x) -> a || x)").alias("ids")))
