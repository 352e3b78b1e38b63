"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convive.llm.ranks import with_rank
from convive.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Random offsets that are tried for each part of a source.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """One row per source: its size, its place in code-point order (null last)
    and the words that it should give.

    All sizes together are shared by weight.  No source gives more than
    ``most_repeats`` times its size; what it can't take goes to the others by
    weight.  A source is full exactly if, once all sources with less room per
    weight are full, the rest still suffices to fill it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_room = Window.orderBy("room_per_weight", "source_no")
    s = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("source_no", F.row_number().over(in_order))
         .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                            (F.col("source_no") - 1) % len(weights) + 1))
         .withColumn("room", F.col("source_size") * most_repeats)
         .withColumn("room_per_weight", F.col("room") / F.col("weight"))
         .withColumn("total", F.sum("source_size").over(everything)))
    fuller = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    s = s.withColumn("full", F.coalesce(F.sum("room").over(fuller), F.lit(0))
                     + F.col("room_per_weight") * F.sum("weight").over(onward) <= F.col("total"))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(everything),
                                       F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return s.select("source", "source_no", "source_size",
                    F.when(F.col("full"), F.col("room").cast("double"))
                    .otherwise(left * F.col("weight") / open_weight).alias("target"))


def _copies(share: Column, offset: Column) -> Column:
    """The whole numbers that the sum of expected copies passes on a document."""
    passed = lambda n: F.floor(share * n + offset)
    return passed(F.col("rank") + 1) - passed(F.col("rank"))


def _with_offset(sources: DataFrame, docs: DataFrame, share: str, wanted: Column, to_spare: Column,
                 part: str, seed: int) -> DataFrame:
    """``sources`` with the columns ``<part>_offset`` and ``<part>_given``: the
    random offset by which ``docs`` give the words ``wanted`` most nearly, and
    what they give by it.  One that leaves more open than ``to_spare`` allows
    is taken only if all do."""
    offset = lambda i: F.pmod(F.xxhash64(F.lit(seed), F.lit(part), F.lit(i), "source_no"),
                              F.lit(1 << 30)) / float(1 << 30)
    given = docs.groupBy("source_no").agg(F.array(*(
        F.sum(_copies(F.col(share), offset(i)) * F.col("size")) for i in range(OFFSETS))).alias("tries"))
    words = lambda i: F.coalesce(F.get("tries", F.lit(i)), F.lit(0))
    left = lambda i: F.col("target") - F.col("given_before") - words(i)
    best = F.array_min(F.array(*(F.struct(
        F.greatest(-left(i), left(i) - to_spare, F.lit(0.0)), F.abs(wanted - words(i)),
        offset(i).alias("offset"), words(i).alias("given")) for i in range(OFFSETS))))
    return (sources.join(given, "source_no", "left").withColumn("best", best)
            .withColumn(f"{part}_offset", F.col("best.offset")).withColumn(f"{part}_given", F.col("best.given"))
            .drop("best", "tries"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, source, text).

    The documents of a source stand in order of size.  Their expected copies
    are summed along that order from one random offset, and a document is taken
    once for each whole number that the sum passes on it.  As a single document
    can hold much of its source, the longer ones, with half of the words or
    more, are drawn first; the expected copies of the shorter ones then make up
    for what those gave too much or too little.  Of ``OFFSETS`` random offsets
    the one that comes nearest to the target is kept.  Reruns agree.

    Returns doc_id, source, size (words; null text: 0), source_size, target,
    copies (``most_repeats`` at most) and taken (words), one row per row of
    ``docs``.  Null sources are one source; a source without words has the
    target 0 and gives nothing.
    """
    # Four classes for each doubling of the size.
    sizes = materialize(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("size_class", F.floor(4 * F.log2(F.col("size") + 1.0))), "mix-sizes")
    # One row per source.
    sources = materialize(source_targets(sizes, weights, most_repeats), "mix-sources")
    names = sources.select("source_no", F.col("source").alias("name"))
    known = sizes.join(names, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    upward = Window.partitionBy("source_no").orderBy("size_class")
    short = (known.groupBy("source_no", "size_class").agg(F.sum("size").alias("words"))
             .withColumn("short_size", F.sum("words").over(upward)).join(sources, "source_no")
             .where(2 * F.col("short_size") <= F.col("source_size")).groupBy("source_no")
             .agg(F.max("size_class").alias("short_class"), F.max("short_size").alias("short_size")))
    share = lambda words, size: F.when(F.col(size) > 0, words / F.col(size)).otherwise(0.0)
    # Written, so that its small size is known and a source with most rows isn't joined in one task.
    plan = materialize(sources.join(short, "source_no", "left").fillna({"short_class": -1, "short_size": 0})
                       .withColumn("long_share", share(F.col("target"), "source_size")), "mix-parts")
    ranked = with_rank(known, ["size", "doc_id"], "source_no", "mix-order")
    is_short = F.col("size_class") <= F.col("short_class")
    part = lambda plan, own: ranked.join(plan.drop("source"), "source_no").where(own)

    most = F.col("short_size") * float(most_repeats)
    even = F.col("long_share") * (F.col("source_size") - F.col("short_size"))
    plan = _with_offset(plan.withColumn("given_before", F.lit(0)), part(plan, ~is_short), "long_share",
                        even, most, "long", seed)
    left = F.greatest(F.lit(0.0), F.least(most, F.col("target") - F.col("long_given")))
    plan = materialize(plan.withColumn("given_before", F.col("long_given"))
                       .withColumn("short_share", share(left, "short_size")), "mix-long")
    plan = materialize(_with_offset(plan, part(plan, is_short), "short_share", left, F.lit(float("inf")),
                                    "short", seed), "mix-plan")
    copies = F.when(is_short, _copies(F.col("short_share"), F.col("short_offset"))).otherwise(
        _copies(F.col("long_share"), F.col("long_offset")))
    return (ranked.join(plan.drop("source"), "source_no").withColumn("copies", copies.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_sources` takes it.

    Rows that repeat a doc_id within a source are taken equally often."""
    plan = (mix_sources(docs, **settings).groupBy("doc_id", "source")
            .agg(F.max("copies").alias("copies_taken"))
            .select(F.col("doc_id").alias("mix_doc"), F.col("source").alias("mix_source"),
                    "copies_taken").where("copies_taken > 0"))
    taken = docs.join(plan, docs["doc_id"].eqNullSafe(F.col("mix_doc"))
                      & docs["source"].eqNullSafe(F.col("mix_source")))
    return (taken.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies_taken"))))
            .select(*(docs[c] for c in docs.columns)))
