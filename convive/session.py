"""Spark session settings used by the jobs and a checkpoint-folder helper."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "convive",
                  extra: dict | None = None) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; the session setting is
    read, never replaced.  When it is unset (tests, local runs) a fresh
    folder under the system temporary directory is set for this session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="convive-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """For tables that the caller wrote itself and has no more use for."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


#: Tables written since the innermost open ``scratch_tables`` began.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes, at the end, the tables that ``materialize`` wrote within.

    What is read later has to be written within as ``lasting``.  Spark deletes the
    shuffle files of finished steps once the driver's garbage is collected, which a
    driver with little garbage would put off while disks fill up."""
    made: list[str] = []
    token = _scratch.set(made)
    try:
        yield
    finally:
        _scratch.reset(token)
        for path in made:
            delete_folder(spark, path)
        spark.sparkContext._jvm.System.gc()


def materialize(df, name: str, lasting: bool = False):
    """Write ``df`` as a Parquet table in a new folder under the checkpoint
    root and read it back: the lineage is cut, the data survives executor
    loss, and later reads get column pruning and filter pushdown."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    made = _scratch.get()
    if made is not None and not lasting:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
