"""Streaming jobs: continuous customer ingest, running counts per file, change logs applied from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators import history as H
from lakeshelf.session import work_dir
from lakeshelf.sources import landing as L
from lakeshelf.streaming import autoload as S

RAW_COLUMNS = L.KNOWN_COLUMNS + (L.RESCUE, L.FILE)


def _drain(query) -> None:
    """Let a running stream take everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _ingest(spark: SparkSession, base_dir: str, continuous: bool) -> str:
    root = work_dir(spark, "customers-stream")
    table = f"{root}/table"
    query = S.start_customer_ingest(spark, base_dir, "landing_files.parquet", table, f"{root}/checkpoint",
                                    continuous_every="1 second" if continuous else None)
    if continuous:
        _drain(query)
    else:
        query.awaitTermination()
    # A restart from the checkpoint finds nothing new and writes nothing.
    S.start_customer_ingest(spark, base_dir, "landing_files.parquet", table, f"{root}/checkpoint").awaitTermination()
    return table


def autoload_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw customers table kept up to date by a running stream over the landing listing."""
    table = _ingest(spark, base_dir, continuous=True)
    return spark.read.parquet(table).select(*RAW_COLUMNS)


def stream_rows_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running row counts per source file name, maintained as stream state while the ingest runs."""
    table = _ingest(spark, base_dir, continuous=False)
    root = work_dir(spark, "file-counts")
    S.start_rows_per_file(spark, table, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return S.latest_counts(spark, f"{root}/counts")


def stream_change_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current table states maintained from change rows and table events read as streams.

    Both logs are copied exactly once into checkpointed Parquet sinks (a
    restart appends nothing twice); rows arriving late or twice land in their
    own version and the replay applies versions in order, so they change
    nothing.
    """
    root = work_dir(spark, "change-stream")
    for name in ("customer_ops", "table_log"):
        for _ in range(2):
            S.start_log_copy(spark, base_dir, f"{name}.parquet", f"{root}/{name}", f"{root}/{name}-ck").awaitTermination()
    ops = spark.read.parquet(f"{root}/customer_ops")
    log = spark.read.parquet(f"{root}/table_log")
    return H.current_states(ops, log)
