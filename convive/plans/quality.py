"""Data-quality flags and trust scores over staged reviews.

Flags (a review may carry several):

* ``rapid`` - the user's previous review (by review time, then id) is at
  most 5 minutes older;
* ``burst`` - the user wrote at least 5 reviews on this UTC calendar date;
* ``repeated_text`` - the user posted the same normalised text at least twice;
* ``coordinated`` - the same normalised text appears under at least 2 users.

``trust = 1 - 0.125 * n_flags``.  Normalised text is trimmed and
lower-cased; null or empty text never flags.

Skew: one account can hold a large share of all reviews.  The ordered
window for ``rapid`` is therefore partitioned by (user, date), never by user
alone; the previous review of a day's first review comes from a per
(user, date) summary whose size is bounded by the number of distinct days.
Text flags use a 256-bit digest of the normalised text as key, so long
texts are never shuffled, and are computed by aggregation (map-side
partial counts) before joining back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.functions import text_key, utc_date
from convive.plans.staging import KEPT_VERSIONS_CTE

RAPID_SECONDS = 300
BURST_MIN = 5
FLAG_WEIGHT = 0.125
FLAG_NAMES = ["rapid", "burst", "repeated_text", "coordinated"]
FLAG_COLUMNS = ["review_id", "user_id", "rapid", "burst", "repeated_text", "coordinated",
                "n_flags", "trust"]


def time_flags(staged: DataFrame, rapid_seconds: int = RAPID_SECONDS,
               burst_min: int = BURST_MIN) -> DataFrame:
    """rapid and burst; both depend only on the same user's reviews."""
    day = staged.withColumn("visit_date", utc_date("review_ts"))
    # Per (user, date): number of reviews and the last (ts, id) of the day.
    daily = (day.groupBy("user_id", "visit_date")
             .agg(F.max(F.struct("review_ts", "review_id")).alias("_last")))
    prev_day_last = (daily
                     .withColumn("_prev_last", F.lag("_last").over(
                         Window.partitionBy("user_id").orderBy("visit_date")))
                     .select("user_id", "visit_date",
                             F.col("_prev_last.review_ts").alias("_prev_day_ts")))
    w = Window.partitionBy("user_id", "visit_date").orderBy("review_ts", "review_id")
    wall = Window.partitionBy("user_id", "visit_date")
    out = (day
           .withColumn("_prev_ts", F.lag("review_ts").over(w))
           .withColumn("_day_n", F.count(F.lit(1)).over(wall))
           .join(prev_day_last, ["user_id", "visit_date"], "left")
           .withColumn("_prev", F.coalesce("_prev_ts", "_prev_day_ts"))
           .withColumn("rapid", F.col("_prev").isNotNull()
                       & (F.unix_micros("review_ts") - F.unix_micros("_prev")
                          <= F.lit(rapid_seconds * 1_000_000)))
           .withColumn("burst", F.col("_day_n") >= burst_min)
           .drop("_prev_ts", "_prev_day_ts", "_prev", "_day_n"))
    return out


def key_text_flags(keyed: DataFrame, key: str) -> DataFrame:
    """repeated_text and coordinated from a text digest column ``key``.

    Counts per (user, digest) and distinct users per digest are
    aggregations (map-side partial counts), joined back on (user, digest).
    """
    k = F.col(key)
    per_user_text = (keyed.where(k.isNotNull())
                     .groupBy("user_id", key).agg(F.count(F.lit(1)).alias("_n_ut")))
    per_text = per_user_text.groupBy(key).agg(F.count(F.lit(1)).alias("_n_users"))
    per_key = (per_user_text.join(per_text, key)
               .select("user_id", key,
                       (F.col("_n_ut") >= 2).alias("repeated_text"),
                       (F.col("_n_users") >= 2).alias("coordinated")))
    return (keyed.join(per_key, ["user_id", key], "left")
            .withColumn("repeated_text", F.coalesce("repeated_text", F.lit(False)))
            .withColumn("coordinated", F.coalesce("coordinated", F.lit(False))))


def with_text_key(staged: DataFrame) -> DataFrame:
    """Staged rows with what the flags need of their text, as ``_tkey``."""
    return staged.withColumn("_tkey", F.unhex(text_key("text")))


def flagged(staged: DataFrame, rapid_seconds: int = RAPID_SECONDS,
            burst_min: int = BURST_MIN) -> DataFrame:
    """Staged rows with the four flags, ``n_flags`` and ``trust`` added.

    Rows that have a ``_tkey`` (see :func:`with_text_key`) need no text.  The key is
    made first, so that no text is shuffled unless the caller reads it."""
    keyed = staged if "_tkey" in staged.columns else with_text_key(staged)
    out = key_text_flags(time_flags(keyed, rapid_seconds, burst_min), "_tkey").drop("_tkey")
    n = sum(F.col(f).cast("int") for f in FLAG_NAMES)
    return (out.withColumn("n_flags", n.cast("int"))
            .withColumn("trust", F.lit(1.0) - F.lit(FLAG_WEIGHT) * F.col("n_flags")))


def flag_reviews(staged: DataFrame) -> DataFrame:
    return flagged(staged).select(*FLAG_COLUMNS)


def dq_report(flags: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Number and share of staged reviews per flag, plus 'any' and 'quarantined'.

    Shares divide by the staged row count ('quarantined' by staged plus
    quarantined rows); 0 when the divisor is 0.  Both counts are single-row
    aggregates combined through a scalar subquery.
    """
    n_quarantined = quarantine.select(F.count(F.lit(1))).scalar()
    sums = flags.agg(
        F.count(F.lit(1)).alias("staged"),
        *[F.coalesce(F.sum(F.col(f).cast("long")), F.lit(0)).alias(f) for f in FLAG_NAMES],
        F.coalesce(F.sum((F.col("n_flags") >= 1).cast("long")), F.lit(0)).alias("any"),
    ).withColumn("quarantined", n_quarantined)
    names = FLAG_NAMES + ["any", "quarantined"]
    items = ", ".join(f"'{f}', {f}" for f in names)
    rows = sums.selectExpr("staged", "quarantined AS _q",
                           f"stack({len(names)}, {items}) AS (flag, n)")
    divisor = F.when(F.col("flag") == "quarantined", F.col("staged") + F.col("_q")) \
        .otherwise(F.col("staged"))
    return rows.select(
        "flag", F.col("n").cast("long").alias("n"),
        F.when(divisor > 0, F.col("n") / divisor).otherwise(F.lit(0.0)).cast("double").alias("share"))


def flag_rates_by_business(flagged_rows: DataFrame) -> DataFrame:
    """Per business: staged reviews, the share carrying each flag and any
    flag, and their mean trust.  Review spam aimed at one business shows as
    high shares there.  One aggregation with partial sums before the
    shuffle, so a business holding a large part of all reviews costs one
    row per task, not its reviews."""
    return flagged_rows.groupBy("business_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_reviews"),
        *[F.avg(F.col(f).cast("double")).alias(f"share_{f}") for f in FLAG_NAMES],
        F.avg((F.col("n_flags") >= 1).cast("double")).alias("share_any"),
        F.avg("trust").cast("double").alias("mean_trust"))


def coordinated_texts(staged: DataFrame) -> DataFrame:
    """Normalised texts posted by at least 2 distinct users.

    Aggregates by the text digest first (partial aggregation per user and
    text), keeping one representative normalised text per digest.
    """
    from convive.functions import norm_text

    keyed = (staged.withColumn("norm_text", norm_text("text"))
             .where(F.col("norm_text").isNotNull())
             .withColumn("_tkey", F.sha2("norm_text", 256)))
    per_user = keyed.groupBy("_tkey", "user_id").agg(
        F.first("norm_text").alias("norm_text"), F.count(F.lit(1)).alias("_n"),
        F.min("review_ts").alias("_first"), F.max("review_ts").alias("_last"))
    return (per_user.groupBy("_tkey").agg(
        F.first("norm_text").alias("norm_text"),
        F.count(F.lit(1)).alias("n_users"),
        F.sum("_n").alias("n_reviews"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"))
        .where(F.col("n_users") >= 2)
        .select("norm_text", "n_users", F.col("n_reviews").cast("long").alias("n_reviews"),
                "first_ts", "last_ts"))


# ------------------------------------------------------- reference SQL (DuckDB)
# Follows ``staging.KEPT_VERSIONS_CTE``; defines ``flags`` (one row per staged
# review with the flag columns) with plain per-user windows.

FLAGS_CTE = r"""
flag_base AS (
  SELECT s.*, CAST(s.review_ts AT TIME ZONE 'UTC' AS DATE) AS visit_date,
         CASE WHEN length(lower(regexp_replace(text, '^\s+|\s+$', '', 'g'))) > 0
              THEN lower(regexp_replace(text, '^\s+|\s+$', '', 'g')) END AS norm
  FROM staged s),
shared_texts AS (
  SELECT norm FROM flag_base WHERE norm IS NOT NULL
  GROUP BY norm HAVING count(DISTINCT user_id) >= 2),
flag_raw AS (
  SELECT review_id, user_id,
    coalesce(epoch_us(review_ts) - epoch_us(lag(review_ts) OVER (
      PARTITION BY user_id ORDER BY review_ts, review_id)) <= 300000000, false) AS rapid,
    count(*) OVER (PARTITION BY user_id, visit_date) >= 5 AS burst,
    CASE WHEN norm IS NULL THEN false
         ELSE count(*) OVER (PARTITION BY user_id, norm) >= 2 END AS repeated_text,
    CASE WHEN norm IS NULL THEN false
         ELSE norm IN (SELECT norm FROM shared_texts) END AS coordinated
  FROM flag_base),
flags AS (
  SELECT *, CAST(rapid AS INTEGER) + CAST(burst AS INTEGER) + CAST(repeated_text AS INTEGER)
            + CAST(coordinated AS INTEGER) AS n_flags,
         1e0 - 0.125e0 * (CAST(rapid AS INTEGER) + CAST(burst AS INTEGER)
            + CAST(repeated_text AS INTEGER) + CAST(coordinated AS INTEGER)) AS trust
  FROM flag_raw)"""

FLAG_REVIEWS_SQL = f"WITH {KEPT_VERSIONS_CTE},\n{FLAGS_CTE}\nSELECT * FROM flags"

DQ_REPORT_SQL = f"""WITH {KEPT_VERSIONS_CTE},
{FLAGS_CTE},
n AS (SELECT (SELECT count(*) FROM flags) AS staged, (SELECT count(*) FROM quarantined) AS q),
c AS (
  SELECT 'rapid' AS flag, count(*) FILTER (WHERE rapid) AS n FROM flags
  UNION ALL SELECT 'burst', count(*) FILTER (WHERE burst) FROM flags
  UNION ALL SELECT 'repeated_text', count(*) FILTER (WHERE repeated_text) FROM flags
  UNION ALL SELECT 'coordinated', count(*) FILTER (WHERE coordinated) FROM flags
  UNION ALL SELECT 'any', count(*) FILTER (WHERE n_flags >= 1) FROM flags
  UNION ALL SELECT 'quarantined', count(*) FROM quarantined)
SELECT flag, CAST(c.n AS BIGINT) AS n,
       CASE WHEN flag = 'quarantined' THEN
              CASE WHEN staged + q > 0 THEN c.n / (staged + q) ELSE 0e0 END
            ELSE CASE WHEN staged > 0 THEN c.n / staged ELSE 0e0 END END AS share
FROM c, n"""

FLAG_RATES_BY_BUSINESS_SQL = f"""WITH {KEPT_VERSIONS_CTE},
{FLAGS_CTE}
SELECT s.business_id, count(*) AS n_reviews,
       avg(CAST(f.rapid AS DOUBLE)) AS share_rapid, avg(CAST(f.burst AS DOUBLE)) AS share_burst,
       avg(CAST(f.repeated_text AS DOUBLE)) AS share_repeated_text,
       avg(CAST(f.coordinated AS DOUBLE)) AS share_coordinated,
       avg(CAST(f.n_flags >= 1 AS DOUBLE)) AS share_any, avg(f.trust) AS mean_trust
FROM flags f JOIN staged s USING (review_id)
GROUP BY s.business_id"""

COORDINATED_TEXTS_SQL = f"""WITH {KEPT_VERSIONS_CTE},
{FLAGS_CTE}
SELECT norm AS norm_text, count(DISTINCT user_id) AS n_users, count(*) AS n_reviews,
       min(review_ts) AS first_ts, max(review_ts) AS last_ts
FROM flag_base WHERE norm IS NOT NULL
GROUP BY norm HAVING count(DISTINCT user_id) >= 2"""
