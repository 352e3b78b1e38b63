"""Explicit schemas of the input tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, which compares the
Parquet footer schema with the expected one and fails before any data is
scanned when a column is missing or has another type.  Columns are pruned
by the jobs' own ``select`` calls, so Catalyst pushes projections and
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_F = T.FloatType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "reviews": _struct(
        ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _S),
        ("useful", _I), ("review_ts", _TS), ("text", _S), ("ingested_at", _TS)),
    "reviewers": _struct(
        ("user_id", _S), ("name", _S), ("member_since", _TS), ("review_count", _I),
        ("friends", _S), ("fans", _I), ("average_stars", _D)),
    "businesses": _struct(
        ("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
        ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
        ("review_count", _I), ("is_open", _I), ("categories", _S),
        ("attributes", _struct(("price_range", _I), ("good_for_groups", _B),
                               ("takes_reservations", _B)))),
    "tag_keywords": _struct(("keyword", _S), ("tag", _S)),
    "user_factors": _struct(("user_id", _S), ("vec", T.ArrayType(_F)), ("gamma", _F)),
    "item_factors": _struct(("business_id", _S), ("vec", T.ArrayType(_F))),
    "rec_requests": _struct(
        ("request_id", _L), ("requested_at", _TS), ("kind", _S), ("user_id", _S),
        ("user_ids", T.ArrayType(_S)), ("top_n", _I),
        ("filters", _struct(("halal", _B), ("south_asian", _B), ("vegetarian", _B),
                            ("gluten_free", _B), ("min_stars", _D), ("city", _S),
                            ("max_distance_km", _D), ("latitude", _D), ("longitude", _D)))),
}


class SchemaMismatch(ValueError):
    """Raised when a table on disk does not carry the expected columns/types."""


def _strip_nullability(dt: T.DataType) -> str:
    return dt.simpleString()


def check_schema(actual: T.StructType, expected: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _strip_nullability(have[f.name]) != _strip_nullability(f.dataType):
            problems.append(
                f"column {f.name}: {have[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, validate: bool = True) -> DataFrame:
    """Read one Parquet table with its explicit schema.

    ``validate`` reads only the footer to compare schemas; extra columns on
    disk are allowed and ignored.
    """
    expected = SCHEMAS[name]
    if validate:
        check_schema(spark.read.parquet(path).schema, expected, name)
    return spark.read.schema(expected).parquet(path)


class Tables:
    """Readers for the tables of one data folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def reviews(self) -> DataFrame:
        return self.read("reviews")

    def reviewers(self) -> DataFrame:
        return self.read("reviewers")

    def businesses(self) -> DataFrame:
        return self.read("businesses")

    def tag_keywords(self) -> DataFrame:
        return self.read("tag_keywords")

    def user_factors(self) -> DataFrame:
        return self.read("user_factors")

    def item_factors(self) -> DataFrame:
        return self.read("item_factors")

    def rec_requests(self) -> DataFrame:
        return self.read("rec_requests")
