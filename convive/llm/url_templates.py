"""URL filters: given rules first, then learned path templates of each host."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convive.llm.words import text_counts
from convive.session import materialize

#: Parts of a page that aren't its text.
_MARKUP = r"(?is)<(script|style|nav|footer|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null if none does.

    A rule such as ``example.com/en/`` fits the host and its subdomains, if
    the path starts with the rule's."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(verdict)
    return name, verdict


def label_pages(pages: DataFrame, most_symbols: float = 0.1) -> DataFrame:
    """page_id, url and ``good``, 1 if the text of ``html`` reads as prose: 50
    words or more, at most half of them in repeated windows of three, and at
    most ``most_symbols`` of its characters symbols."""
    text = F.regexp_replace("html", _MARKUP, " ")
    counts = text_counts(pages.select(F.col("page_id").alias("doc_id"), "url", text.alias("text")), "url")
    prose = ((F.col("n_words") >= 50) & (2 * F.col("n_repeat_words") <= F.col("n_words"))
             & (F.col("n_symbols") <= most_symbols * F.col("word_chars")))
    return counts.select(F.col("doc_id").alias("page_id"), "url", prose.cast("int").alias("good"))


def learn_templates(shapes: DataFrame, depth: int = 6, least_pages: int = 20, differs: float = 3.0,
                    weight: float = 10.0) -> DataFrame:
    """The template of each shape and the share of good pages it stands for.

    ``shapes`` has host, parts (the path's segments), n and good (pages).  From
    the root of each host, a segment stays as it is if it holds ``least_pages``
    and its share of good ones differs from its siblings' by ``differs``
    standard errors, however large the host; all others merge into ``*``.  Segments from
    ``depth`` on are one.  Returns host, parts, template and purity: the
    template's share of good pages, drawn towards the host's and that towards
    the overall share by ``weight`` pages."""
    deepest = min(depth, shapes.agg(F.max(F.size("parts"))).first()[0] or 0)
    rows = shapes.withColumn("template", F.lit(""))
    sums = lambda df, by, n, good: df.groupBy(*by).agg(F.sum("n").alias(n), F.sum("good").alias(good))
    for level in range(deepest):
        part = F.get("parts", F.lit(level)) if level < depth - 1 else F.concat_ws("/", F.slice("parts", depth, 1 << 20))
        rows = rows.withColumn("part", F.coalesce(part, F.lit("")))
        own = sums(rows, ["host", "template", "part"], "own_n", "own_good")
        parents = own.groupBy("host", "template").agg(F.sum("own_n").alias("all_n"), F.sum("own_good").alias("all_good"))
        others = F.greatest(F.col("all_n") - F.col("own_n"), F.lit(1))
        rate = F.col("all_good") / F.col("all_n")
        gap = F.abs(F.col("own_good") / F.col("own_n") - (F.col("all_good") - F.col("own_good")) / others)
        error = F.sqrt(F.greatest(rate * (1 - rate), F.lit(1e-4)) * (1 / F.col("own_n") + 1 / others))
        stays = ((F.col("own_n") >= least_pages) & (F.col("own_n") < F.col("all_n"))
                 & (gap >= differs * error))
        named = own.join(parents, ["host", "template"]).select(
            "host", "template", "part", F.when(F.col("part") == "", "").when(stays, F.concat(F.lit("/"), "part"))
            .otherwise("/*").alias("step"))
        rows = (rows.join(named, ["host", "template", "part"])
                .withColumn("template", F.concat("template", "step")).drop("part", "step"))
        rows = materialize(rows, "url-level")
    templates = sums(rows, ["host", "template"], "own_n", "own_good")
    hosts = sums(rows, ["host"], "host_n", "host_good")
    n, good = rows.agg(F.sum("n"), F.sum("good")).first()
    overall = (good if good is not None else 1) / (n or 1)
    of_host = (F.col("host_good") + weight * overall) / (F.col("host_n") + weight)
    purity = templates.join(hosts, "host").select(
        "host", "template", ((F.col("own_good") + weight * of_host) / (F.col("own_n") + weight)).alias("purity"))
    return rows.join(purity, ["host", "template"]).select("host", "parts", "template", "purity")


def judge_urls(labelled: DataFrame, rules: dict[str, str], least_purity: float = 0.5, **settings) -> DataFrame:
    """Judges every row of ``labelled`` (page_id, url, good: 1, 0 or null).

    Returns page_id, host, path, rule (the longest that fits, or null),
    template, purity and verdict: the rule's, or else ``block`` if the
    template's purity is under ``least_purity``.  Numbers in a path are alike.
    A null URL and one without ``://`` have an empty host and path."""
    host, path = url_parts(F.col("url"))
    parts = F.split(F.regexp_replace(F.regexp_replace("path", r"^/|/$", ""), "[0-9]+", "0"), "/")
    rows = materialize(labelled.select("page_id", host.alias("host"), path.alias("path"), "good")
                       .withColumn("parts", parts), "page-urls")
    shapes = rows.groupBy("host", "parts").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    known = learn_templates(shapes.withColumn("n", F.greatest("n", F.lit(1e-9))), **settings)
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return rows.join(known, ["host", "parts"]).select(
        "page_id", "host", "path", rule.alias("rule"), "template", "purity",
        F.coalesce(verdict, learned).alias("verdict"))
