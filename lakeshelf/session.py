"""Spark session settings and shared work folders.

Jobs in this library that need a place to write intermediate tables (lineage
cuts, staged loads, example stores) take it from ``spark.checkpoint.dir``: on a
cluster that setting names a shared, fault-tolerant folder. Only when it is
unset and Spark runs in local mode does :func:`work_dir` pick a local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Landing files travel whole through Arrow batches: few rows per batch. Spark also caps a batch
    # at spark.sql.execution.arrow.maxBytesPerBatch (64 MB by default) on its own.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lakeshelf",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library's jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a local one only in local mode when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="lakeshelf-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint root for one job's own tables. Spark makes the folder when it writes."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/lakeshelf/{purpose}-{uuid.uuid4().hex[:12]}"


_own_tables: set[str] = set()
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def _write(df: DataFrame, purpose: str, blocks: tuple[list[str], ...]) -> str:
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    _own_tables.add(path)
    if blocks:
        blocks[-1].append(path)
    return path


def materialize(df: DataFrame, purpose: str = "kept") -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    The result is a short plan leaf without lineage: later plans stay small, and a lost executor
    cannot force what produced it to rerun. As a table it also has its true size, by which Spark
    decides whether to broadcast it; a checkpoint would keep the estimate of the plan behind it.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, purpose, _blocks.get()))


def write_table(df: DataFrame, purpose: str) -> str:
    """Write what a block of :func:`intermediate_tables` is to leave behind, and return where. A block around that one deletes it."""
    return _write(df, purpose, _blocks.get()[:-1])


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end of the block what :func:`materialize` wrote in it."""
    block: list[str] = []
    token = _blocks.set((*_blocks.get(), block))
    try:
        yield
    finally:
        _blocks.reset(token)
        for path in block:
            delete_table(spark, path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this module wrote in this process; any other path is an error."""
    _own_tables.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
