"""How far the sources of each language differ in the terms they use.

Terms get a share of each source's and each language's occurrences, smoothed and
in exact billionths.  Two shares p and q differ by ``(p - q)^2 / (p + q)``,
rounded down.

Most terms occur equally often in a source as many others do.  A source's terms
therefore fall into few levels.  For a block of terms, indicator columns (source,
level) multiplied by their transpose count how many terms lie on each pair of
levels of each two sources.  Each pair of levels is then priced once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convive.operators.indexing import hash_bucket
from convive.session import materialize

#: Bytes of terms: letters and all beyond ASCII, with A-Z lower-cased; others part terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Terms a task counts before it hands them on.
_MOST_HELD = 500_000
#: Terms of a matrix block, sources of a side, and indicator columns of one product.
TERMS, SOURCES, COLUMNS = 8192, 64, 1024
UNIT = 1_000_000_000


def count_terms(docs: DataFrame) -> DataFrame:
    """Parts of the counts (lang, source, term, n, n_docs) of whole texts."""
    fields = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("n_docs", pa.int64())])

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in held.items():
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                     pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                     pa.array([n_docs[t] for t in n], pa.int64())], schema=fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.encode().translate(_TERM_BYTES).split()
                n, n_docs = held[lang, source]
                n.update(terms)
                n_docs.update(set(terms))
            if sum(len(n) for n, _ in held.values()) > _MOST_HELD:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, n_docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (n + 2) / (total + 2 * terms))``, exact at any size."""
    wide = lambda c: c.cast("decimal(28,0)")
    return F.lit(1) + F.call_function("div", wide(n + 2) * F.lit(UNIT).cast("decimal(10,0)"),
                                      wide(F.greatest(total + 2 * terms, F.lit(1))))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def joint_prices(shares: np.ndarray) -> np.ndarray:
    """The summed distance of each two columns of ``shares`` (terms x sources).

    Terms with similar shares are multiplied together, so that a product has
    few levels; a product counts fewer terms than single precision holds exactly."""
    n, sources = shares.shape
    total = np.zeros((sources, sources), np.int64)
    shares = shares[np.argsort(shares.max(axis=1), kind="stable")]
    at, rows = 0, 2048
    while at < n:
        part = shares[at:at + rows]
        levels, code = np.unique(part + (np.arange(sources) << 31), return_inverse=True)
        if len(levels) > max(COLUMNS, sources) and rows > 16:
            rows //= 2
            continue
        marks = np.zeros((len(part), len(levels)), np.float32)
        marks[np.arange(len(part))[:, None], code.reshape(part.shape)] = 1
        joint = (marks.T @ marks).astype(np.int64)
        p = levels & (1 << 31) - 1
        gap = p[:, None] - p
        priced = joint * (gap * gap // (p[:, None] + p))
        first = np.searchsorted(levels >> 31, np.arange(sources))
        total += np.add.reduceat(np.add.reduceat(priced, first, axis=0), first, axis=1)
        at += len(part)
    return total


def _pair_prices(terms: DataFrame, groups: DataFrame, n_blocks: int) -> DataFrame:
    """(lang, a, b, value, terms): what blocks of terms add to the distance of the
    sources numbered a < b, and how many terms they hold."""
    sides = F.expr("sequence(0, sides - 1)")
    # Each row meets every side of sources, its own included.
    meet = lambda df: (df.withColumn("own", F.expr(f"at div {SOURCES}")).withColumn("other", F.explode(sides))
                       .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    cells = meet(terms).select("lang", "low", "high", hash_bucket("term", n_blocks).alias("block"),
                               "term", "at", "p")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    # Columns of their own, as both sides of the cogroup come from one table.
    bases = meet(groups).select(*(F.col(c).alias(c) for c in ("lang", "low", "high", "at", "p0")), blocks)

    def price(key: tuple, cells: pd.DataFrame, bases: pd.DataFrame) -> pd.DataFrame:
        lang, low, high, _ = key
        if cells.empty:
            return pd.DataFrame({"lang": [], "a": [], "b": [], "value": [], "terms": []}).astype(
                {"lang": object, "a": int, "b": int, "value": int, "terms": int})
        bases = bases.sort_values("at")
        sources = bases["at"].to_numpy()
        row, names = pd.factorize(cells["term"])
        shares = np.tile(bases["p0"].to_numpy(), (len(names), 1))
        shares[row, np.searchsorted(sources, cells["at"])] = cells["p"]
        total = joint_prices(shares)
        side = sources // SOURCES
        a, b = np.nonzero((side[:, None] == low) & (side == high) & (sources[:, None] < sources))
        return pd.DataFrame({"lang": lang, "a": sources[a], "b": sources[b], "value": total[a, b],
                             "terms": len(names)})

    keys = ["lang", "low", "high", "block"]
    return (cells.groupBy(*keys).cogroup(bases.groupBy(*keys))
            .applyInPandas(price, "lang string, a long, b long, value long, terms long"))


def source_divergence(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    ``docs``: text, lang, source; null reads as empty.  A language's terms are
    those in ``least_docs`` of its documents or more.  Returns lang, source, part,
    item, value and rank (from 1, by falling value, then item in byte order):

    * part ``pair``: every other source of the language and the distance to it,
      summed over all its terms (0 if it has none);
    * part ``term``: up to ``most_terms`` terms which the source uses more than
      its language does.

    Repeated rows count each time; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    term = Window.partitionBy("lang", "term")
    # Dealt by term, so that counts and what follows per term share one shuffle.
    counts = (count_terms(docs).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
              .withColumn("lang_docs", F.sum("n_docs").over(term))
              .withColumn("lang_n", F.sum("n").over(term))
              .withColumn("leads", (F.col("source") == F.min("source").over(term)).cast("long"))
              .where(F.col("lang_docs") >= least_docs).drop("n_docs", "lang_docs"))
    counts = materialize(counts, "term-counts")
    by_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("leads").alias("n_terms"))
    by_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    n_sources = F.count("*").over(Window.partitionBy("lang"))
    groups = (docs.select("lang", "source").distinct()
              .join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
              .na.fill(0, ["total", "lang_total", "n_terms"])
              .withColumn("p0", share(none, F.col("total"), F.col("n_terms")))
              .withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
              .withColumn("sides", F.ceil(n_sources / SOURCES).cast("int")))
    groups = materialize(groups, "sources")
    terms = (counts.join(groups, ["lang", "source"])
             .withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms"))))

    most = groups.agg(F.max("n_terms")).first()[0] or 0
    prices = (_pair_prices(terms, groups, most // TERMS + 1).groupBy("lang", "a", "b")
              .agg(F.sum("value").alias("value"), F.sum("terms").alias("terms")))
    one, two = (groups.select("lang", "n_terms", *(F.col(c).alias(f"{c}_{i}") for c in ("source", "at", "p0")))
                for i in (1, 2))
    # Terms that occur in neither source aren't in its blocks; they differ alike.
    pairs = (one.join(two.drop("n_terms"), "lang").where("at_1 <> at_2")
             .withColumn("a", F.least("at_1", "at_2")).withColumn("b", F.greatest("at_1", "at_2"))
             .join(prices, ["lang", "a", "b"], "left").na.fill(0, ["value", "terms"])
             .select("lang", F.col("source_1").alias("source"), F.lit("pair").alias("part"),
                     F.col("source_2").alias("item"),
                     (F.col("value") + (F.col("n_terms") - F.col("terms"))
                      * distance(F.col("p0_1"), F.col("p0_2"))).alias("value")))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    typical = (terms.withColumn("q", q).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       distance(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(typical).where(F.col("rank") <= most_terms))
