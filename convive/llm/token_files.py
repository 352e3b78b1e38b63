"""Token files that give any token without decoding its neighbours.

A file row holds a run of documents.  Their ids are stored as directly
addressable codes: the low byte of each id on the first level, and for ids
that need more, the next byte on the next level.  A bitmap marks which
entries continue, and a rank directory counts the marks before each block of
512, so that the place of an entry on the next level takes one look-up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convive.llm.tokens import encoder, slices

_BLOCK = 512
_ROW = ("part int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
        "levels array<binary>, marks array<binary>, ranks array<binary>")
_ROW_TYPE = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    *((n, pa.list_(pa.binary())) for n in ("levels", "marks", "ranks"))])


def pack_ids(ids: np.ndarray) -> dict[str, list[bytes]]:
    """The levels, continuation bitmaps and rank directories of some ids."""
    out: dict[str, list[bytes]] = {"levels": [], "marks": [], "ranks": []}
    rest = ids.astype(np.uint32)
    while True:
        out["levels"].append((rest & 255).astype(np.uint8).tobytes())
        more = rest > 255
        if not more.any():
            return out
        bits = np.packbits(np.pad(more, (0, -more.size % _BLOCK)))
        counts = np.bitwise_count(bits).reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.uint32)
        out["marks"].append(bits.tobytes())
        out["ranks"].append((np.cumsum(counts, dtype=np.uint32) - counts).tobytes())
        rest = rest[more] >> 8


def unpack_ids(row: dict) -> np.ndarray:
    """All ids of a file row."""
    levels = [np.frombuffer(x, np.uint8) for x in row["levels"]]
    ids = levels[-1].astype(np.uint32)
    for low, marks in zip(levels[-2::-1], row["marks"][::-1]):
        more = np.unpackbits(np.frombuffer(marks, np.uint8), count=low.size).astype(bool)
        high, ids = ids, low.astype(np.uint32)
        ids[more] |= high << 8
    return ids


def ids_at(row: dict, places: np.ndarray) -> np.ndarray:
    """The ids at some places of a file row, each read by itself."""
    at = np.asarray(places, np.int64)
    out, live = np.zeros(at.size, np.uint32), np.arange(at.size)
    for k, level in enumerate(row["levels"]):
        out[live] |= np.frombuffer(level, np.uint8)[at].astype(np.uint32) << np.uint32(8 * k)
        if k == len(row["marks"]):
            break
        blocks = np.frombuffer(row["marks"][k], np.uint8).reshape(-1, _BLOCK // 8)
        bits = np.unpackbits(blocks[at // _BLOCK], axis=1)
        more = bits[np.arange(at.size), at % _BLOCK].astype(bool)
        before = (bits * (np.arange(_BLOCK) < (at % _BLOCK)[:, None])).sum(axis=1)
        at = (np.frombuffer(row["ranks"][k], np.uint32)[at // _BLOCK] + before)[more]
        live = live[more]
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      row_tokens: int = 1 << 19) -> None:
    """Writes the ids of every document, each followed by ``end_id``, in
    ascending ``doc_id`` order to a new folder ``path``.

    ``docs`` has doc_id and text; other columns are ignored.  A null text is
    an empty one, a null doc_id comes first, and rows that repeat a doc_id
    follow each other.  ``tokenizer`` holds the contents of a tokenizer file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32).tobytes()
        ids: list[bytes] = []
        names: list = []

        def row() -> pa.RecordBatch:
            nonlocal first
            n = [len(x) // 4 for x in ids]
            packed = pack_ids(np.frombuffer(b"".join(ids), np.uint32))
            out = {"part": part, "first": first, "n_tokens": sum(n), "doc_ids": names[:],
                   "doc_tokens": n} | packed
            first += sum(n)
            ids.clear(), names.clear()
            return pa.RecordBatch.from_pylist([out], schema=_ROW_TYPE)

        held = 0
        for batch in batches:
            pairs = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for some in slices(pairs, lambda p: len(p[1]), 1 << 20):
                for (doc_id, _), x in zip(some, encoder(tokenizer).encode([t for _, t in some])):
                    names.append(doc_id)
                    ids.append(x + end)
                    held += len(x) // 4 + 1
                    if held >= row_tokens:
                        yield row()
                        held = 0
        if ids:
            yield row()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id"), F.crc32("text")]
    (texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, _ROW)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents
    before it), n_tokens, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers) and, if asked for, ids."""
    files = spark.read.schema(_ROW).parquet(path)
    fields = [("doc_id", pa.int64()), ("part", pa.int32()), ("at", pa.int64()),
              ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    if with_ids:
        fields.append(("ids", pa.list_(pa.int64())))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, n = unpack_ids(row), np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(n)
                each = [ids[a:b] for a, b in zip(ends - n, ends)]
                out = [row["doc_ids"], [row["part"]] * n.size, row["first"] + ends - n, n,
                       [zlib.crc32(x.tobytes()) for x in each], each]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, (_, t) in zip(out, fields)], schema=pa.schema(fields))

    names = "doc_id long, part int, at long, n_tokens long, ids_crc32 long"
    rows = files.mapInArrow(decode, names + ", ids array<long>" * with_ids)
    # One row per written part: few, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32",
        *["ids"] * with_ids)
