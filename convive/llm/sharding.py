"""Shards along a Hilbert curve through document metadata."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convive.llm.ranks import with_rank
from convive.session import materialize

LEVELS = 6  # the curve runs through 2**LEVELS steps of each dimension


def curve_steps(dims: int) -> list[int]:
    """The Hilbert curve as a table: entry ``state * 2**dims + cell`` holds
    ``next state * 2**dims + place on the curve`` for one halving of all
    dimensions.  A state is the entry corner and direction of the curve."""
    cells = 1 << dims
    turn = lambda x, k: ((x << k % dims) | (x >> dims - k % dims)) & (cells - 1)
    gray = [i ^ (i >> 1) for i in range(cells)]
    ones = lambda i: (~i & (i + 1)).bit_length() - 1
    table = []
    for state in range(cells * dims):
        corner, way = divmod(state, dims)
        for cell in range(cells):
            place = gray.index(turn(cell ^ corner, dims - (way + 1) % dims))
            enters = gray[2 * ((place - 1) // 2)] if place else 0
            along = 0 if not place else ones(place - 1 if place % 2 == 0 else place)
            new = (corner ^ turn(enters, way + 1)) * dims + (way + along + 1) % dims
            table.append(new * cells + place)
    return table


def hilbert_index(columns: list[Column], levels: int = LEVELS) -> Column:
    """The place on the curve of a cell with whole coordinates from 0."""
    dims = len(columns)
    table = F.lit(curve_steps(dims))

    def step(acc: Column, level: Column) -> Column:
        bits = [F.expr("cast(0 as bigint)")] + columns
        cell = reduce(lambda x, c: x * 2 + F.getbit(c.cast("long"), level), bits)
        found = F.element_at(table, (acc["state"] * (1 << dims) + cell + 1).cast("int"))
        return F.struct(F.shiftright(found, dims).cast("long").alias("state"),
                        (acc["place"] * (1 << dims) + found % (1 << dims)).alias("place"))

    start = F.struct(F.lit(0).cast("long").alias("state"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(F.lit(list(range(levels))[::-1]), start, step, lambda acc: acc["place"])


def _as_number(name: str, kind: str) -> Column:
    """A number in the order of the column (text: of its first seven bytes); null: -1."""
    if kind != "string":
        return F.coalesce(F.col(name).cast("double"), F.lit(-1.0))
    head = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 7)), 14, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("double"), F.lit(-1.0))


def _cuts_below(x: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.lit([float(c) for c in cuts]).cast("array<double>"), lambda c: c < x))


def shard_documents(docs: DataFrame, shards: int = 40,
                    dimensions: tuple[str, ...] = ("source", "lang", "size")) -> DataFrame:
    """Assigns ``docs`` (doc_id, text and the dimensions) to ``shards`` shards
    whose row counts differ by one at most.

    The dimensions are cut at their quantiles, rows are sorted along the
    Hilbert curve through the cells, and the order is cut into equal runs.
    Each shard then covers small ranges of all dimensions, so readers can skip
    it by its column statistics.  ``size`` is the UTF-8 length of the text
    (null: 0) plus 16.  Equal texts with equal metadata stand together.

    Returns doc_id, the dimensions, size, text_crc32 (null text: that of an
    empty one), shard and slot (the row's place in its shard, from 0).
    """
    text = F.coalesce("text", F.lit(""))
    own = [d for d in dimensions if d != "size"]
    rows = materialize(docs.select(
        "doc_id", *own, (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-metadata")
    kinds = dict(rows.dtypes)
    numbers = {d: _as_number(d, kinds[d]) for d in dimensions}
    steps = [i / (1 << LEVELS) for i in range(1, 1 << LEVELS)]
    found = rows.agg(F.count("*").alias("n"), *(
        F.percentile_approx(x, steps, 10_000).alias(d) for d, x in numbers.items())).first()
    cells = [_cuts_below(x, found[d] or []) for d, x in numbers.items()]
    names = [f"cell_{i}" for i in range(len(cells))]
    placed = (rows.select("*", *(c.alias(n) for c, n in zip(cells, names)))
              .withColumn("curve_at", hilbert_index([F.col(n) for n in names])))
    n = max(found["n"], 1)
    return (with_rank(placed.drop(*names), ["curve_at", "text_crc32", "doc_id"], name="shard-order")
            .withColumn("shard", F.expr(f"cast(rank * {shards} div {n} as int)"))
            .withColumn("slot", F.expr(f"rank - (shard * {n}L + {shards - 1}) div {shards}"))
            .drop("rank"))


def write_shards(docs: DataFrame, path: str, shards: int = 40, **settings) -> None:
    """Writes ``docs`` to a new folder, one folder per shard, in slot order."""
    at = (shard_documents(docs, shards, **settings).groupBy("doc_id")
          .agg(F.min(F.struct("shard", "slot")).alias("place"))
          .withColumnRenamed("doc_id", "placed_doc"))
    (docs.join(at, docs["doc_id"].eqNullSafe(F.col("placed_doc"))).drop("placed_doc")
     .select(*(docs[c] for c in docs.columns), "place.shard", "place.slot")
     .repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
