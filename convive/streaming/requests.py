"""Recommendation requests answered as they arrive on a stream.

Requests land as Parquet files and are read with Structured Streaming.
Each micro-batch (``foreachBatch``) keeps one row per request id, drops the
ids already handled by an earlier batch (a retried request is answered
once), answers the rest against the fixed factor and business tables with
the batch serving plan, and writes three tables, each into its own
``batch_id=N`` folder:

* ``answers`` - ranked recommendation rows;
* ``rejected`` - requests that cannot be answered, with the reason;
* ``handled`` - every request id this batch took (answered or not).

Writing a batch's folders again replaces them, so a micro-batch that is
run again after a restart leaves the same rows; the "already handled" test
looks only at earlier batches, so the re-run batch still answers its own
requests.  The item table (vectors joined with business attributes) is
built once per state folder and read by every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convive.operators.checks import assert_unique
from convive.plans import serving
from convive.session import checkpoint_root
from convive.sources.tables import SCHEMAS
from convive.streaming.keyed import path_exists, table_exists

ANSWER_COLUMNS = ["request_id", "kind", "rank", "business_id", "name", "score", "stars", "city",
                  "distance_km", "group_size"]
REJECTED_COLUMNS = ["request_id", "kind", "reason"]


class RequestStreamTables:
    """Answer, rejected and handled tables of a request stream below
    ``state_dir``; factor and business tables are fixed for its lifetime."""

    def __init__(self, spark: SparkSession, state_dir: str, user_factors: DataFrame,
                 item_factors: DataFrame, businesses: DataFrame, tag_keywords: DataFrame):
        self.spark = spark
        root = state_dir.rstrip("/")
        self.answers_path = f"{root}/answers"
        self.rejected_path = f"{root}/rejected"
        self.handled_path = f"{root}/handled"
        self.items_path = f"{root}/items"
        checkpoint_root(spark)
        assert_unique(user_factors, ["user_id"], "user_factors")
        assert_unique(item_factors, ["business_id"], "item_factors")
        self.user_factors = user_factors
        if not table_exists(spark, self.items_path):
            (serving.item_table(item_factors, businesses, tag_keywords)
             .write.mode("overwrite").parquet(self.items_path))
        self.items = spark.read.parquet(self.items_path)
        empty = spark.createDataFrame([], SCHEMAS["rec_requests"])
        self._answer_schema = self._with_batch(
            serving.serve_requests(empty, user_factors, self.items, check_unique=False)
            .select(*ANSWER_COLUMNS).schema)
        self._rejected_schema = self._with_batch(
            serving.rejected_requests(empty, user_factors).select(*REJECTED_COLUMNS).schema)
        self._handled_schema = self._with_batch(
            T.StructType([T.StructField("request_id", T.LongType())]))

    @staticmethod
    def _with_batch(schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def answers(self) -> DataFrame:
        return self._read(self.answers_path, self._answer_schema).select(*ANSWER_COLUMNS)

    def rejected(self) -> DataFrame:
        return self._read(self.rejected_path, self._rejected_schema).select(*REJECTED_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Answer one micro-batch of request rows (``foreachBatch``)."""
        req = serving.distinct_requests(batch)
        handled = self._read(self.handled_path, self._handled_schema)
        earlier = (handled.where(F.col("batch_id") < F.lit(batch_id)).select("request_id")
                   .join(req.select("request_id"), "request_id", "left_semi"))
        fresh = req.join(earlier, "request_id", "left_anti")
        fresh = fresh.checkpoint()
        out = {
            self.answers_path: serving.serve_requests(fresh, self.user_factors, self.items,
                                                      check_unique=False).select(*ANSWER_COLUMNS),
            self.rejected_path: serving.rejected_requests(fresh, self.user_factors)
            .select(*REJECTED_COLUMNS),
            self.handled_path: fresh.select("request_id"),
        }
        for path, df in out.items():
            df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_request_stream(spark: SparkSession, source_dir: str, state_dir: str,
                       checkpoint_dir: str, user_factors: DataFrame, item_factors: DataFrame,
                       businesses: DataFrame, tag_keywords: DataFrame,
                       max_files_per_trigger: int = 1,
                       trigger: dict | None = None) -> RequestStreamTables:
    """Answer the request files in ``source_dir``; see
    :func:`convive.streaming.reviews.run_review_stream` for triggers and
    restarts."""
    tables = RequestStreamTables(spark, state_dir, user_factors, item_factors, businesses,
                                 tag_keywords)
    stream = (spark.readStream.schema(SCHEMAS["rec_requests"])
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    query = (stream.writeStream.foreachBatch(tables.process)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(**(trigger or {"availableNow": True}))
             .start())
    query.awaitTermination()
    return tables
