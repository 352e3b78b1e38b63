"""Staging of raw review deliveries.

A review id can arrive several times: edits (later ``ingested_at``) and
exact re-deliveries.  Staging keeps one *kept version* per review id - the
latest ``ingested_at``; ties go to the greater ``stars`` string, then the
greater ``text`` (null lowest) - and judges that version alone:

* valid (user, business and review time present, stars exactly 1..5 with an
  optional ".0") -> one row of the staged table with integer stars;
* otherwise -> one row of the quarantine table with the first failing reason.

A review whose kept version is invalid is absent from the staged table even
when an older version was valid.  "Latest version per key" is associative,
so merging a new delivery into the kept versions of earlier deliveries gives
the same table as staging everything at once; :func:`merge_delivery` relies
on that for incremental loads and for the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convive.functions import parse_stars, utc_timestamp
from convive.sources.sinks import current_version, read_buckets, replace_buckets

STAGED_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "review_ts",
                  "text", "ingested_at"]
QUARANTINE_COLUMNS = ["review_id", "reason", "stars_raw", "user_id", "business_id", "ingested_at"]
RAW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "review_ts", "text",
               "ingested_at"]
# Number of hash buckets of the kept-version table; a merge rewrites only
# the buckets that the new delivery touches.
DEFAULT_BUCKETS = 64

def _version_order():
    return [
    F.col("ingested_at").desc(),
    F.col("stars").desc_nulls_last(),
    F.col("text").desc_nulls_last(),
    # Full ties on the three ordering columns are resolved on the remaining
    # columns only to make the choice deterministic.
    F.col("useful").desc_nulls_last(),
    F.col("review_ts").desc_nulls_last(),
    F.col("user_id").asc_nulls_last(),
    F.col("business_id").asc_nulls_last(),
    ]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per review_id: its kept version, with ``reason`` (null when
    valid) and ``stars_int``.

    Versions per id are few (edits and re-deliveries), so the window's
    per-key partitions are small; the shuffle is on review_id only.
    """
    w = Window.partitionBy("review_id").orderBy(*_version_order())
    kept = (raw.select(*RAW_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))
    return judge(kept)


def judge(kept: DataFrame) -> DataFrame:
    stars_int = parse_stars("stars")
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(F.col("business_id").isNull(), F.lit("null_business"))
              .when(F.col("review_ts").isNull(), F.lit("null_ts"))
              .when(stars_int.isNull(), F.lit("bad_stars")))
    return kept.withColumn("stars_int", stars_int).withColumn("reason", reason)


def staged_from_kept(kept: DataFrame) -> DataFrame:
    return (kept.where(F.col("reason").isNull())
            .select("review_id", "user_id", "business_id", F.col("stars_int").alias("stars"),
                    "useful", "review_ts", "text", "ingested_at"))


def quarantine_from_kept(kept: DataFrame) -> DataFrame:
    return (kept.where(F.col("reason").isNotNull())
            .select("review_id", "reason", F.col("stars").alias("stars_raw"), "user_id",
                    "business_id", "ingested_at"))


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Typed, current row per valid review id."""
    return staged_from_kept(latest_versions(raw))


def quarantine_reviews(raw: DataFrame) -> DataFrame:
    """Review ids whose kept version is invalid, with the first failing reason."""
    return quarantine_from_kept(latest_versions(raw))


# ---------------------------------------------------------------- merging

def _bucket(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def kept_table(raw: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Kept versions with their raw columns and hash bucket, the layout that
    :func:`merge_delivery` maintains."""
    return latest_versions(raw).withColumn("bucket", _bucket("review_id", buckets))


def write_kept(raw: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    replace_buckets(kept_table(raw, buckets), path)


def merge_delivery(spark: SparkSession, delivery: DataFrame, path: str,
                   buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a delivery of raw review rows into the kept-version table at ``path``.

    Only the hash buckets that the delivery touches are read and written anew,
    beside the old ones, which are in use until the merge is complete.  Merging
    the same delivery twice changes nothing.
    """
    rows = delivery.select(*RAW_COLUMNS)
    if current_version(spark, path) is not None:
        # At most `buckets` numbers.
        touched = F.broadcast(rows.select(_bucket("review_id", buckets).alias("bucket")).distinct())
        rows = rows.unionByName(read_kept(spark, path).join(touched, "bucket", "left_semi").select(*RAW_COLUMNS))
    replace_buckets(kept_table(rows, buckets), path)


def read_kept(spark: SparkSession, path: str) -> DataFrame:
    return read_buckets(spark, path)


def staged_table(spark: SparkSession, path: str) -> DataFrame:
    """The staged table as maintained by :func:`merge_delivery`."""
    return staged_from_kept(read_kept(spark, path))


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    return quarantine_from_kept(read_kept(spark, path))


def merge_reviews(spark: SparkSession, raw: DataFrame, path: str,
                  cutoff: str = "2024-01-01 00:00:00", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Stage the deliveries before ``cutoff`` into a kept table at ``path``,
    merge the later rows into it in place, and return the staged table."""
    cut = utc_timestamp(cutoff)
    write_kept(raw.where(F.col("ingested_at") < cut), path, buckets)
    merge_delivery(spark, raw.where(F.col("ingested_at") >= cut), path, buckets)
    return staged_table(spark, path)


# ------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the staging rules over the raw ``reviews`` table,
# used by the tests to check the DataFrame jobs.

KEPT_VERSIONS_CTE = r"""
kept_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (
      PARTITION BY review_id
      ORDER BY ingested_at DESC, stars DESC NULLS LAST, text DESC NULLS LAST,
               useful DESC NULLS LAST, review_ts DESC NULLS LAST,
               user_id ASC NULLS LAST, business_id ASC NULLS LAST) AS rn
    FROM reviews r) t
  WHERE rn = 1),
kept_typed AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '^[1-5](\.0)?$')
                 THEN CAST(substr(regexp_replace(stars, '^\s+|\s+$', '', 'g'), 1, 1) AS INTEGER)
            END AS stars_int
  FROM kept_raw),
kept AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'null_user'
                 WHEN business_id IS NULL THEN 'null_business'
                 WHEN review_ts IS NULL THEN 'null_ts'
                 WHEN stars_int IS NULL THEN 'bad_stars' END AS reason
  FROM kept_typed),
staged AS (
  SELECT review_id, user_id, business_id, stars_int AS stars, useful, review_ts, text, ingested_at
  FROM kept WHERE reason IS NULL),
quarantined AS (
  SELECT review_id, reason, stars AS stars_raw, user_id, business_id, ingested_at
  FROM kept WHERE reason IS NOT NULL)"""

STAGED_REVIEWS_SQL = f"WITH {KEPT_VERSIONS_CTE}\nSELECT * FROM staged"
QUARANTINED_REVIEWS_SQL = f"WITH {KEPT_VERSIONS_CTE}\nSELECT * FROM quarantined"
