"""Small landing listings built by the tests (all file names and rows are made up for the tests)."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ROOT = "/volumes/test/landing/input"
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def delivery(path: str, text: str | bytes, day: int, late_days: int = 0):
    data = text.encode("utf-8") if isinstance(text, str) else text
    at = T0 + timedelta(days=day)
    return (path, at, at - timedelta(days=late_days), len(data), data)


def listing(spark, rows, as_files: bool = True):
    """A listing DataFrame; by default written to Parquet and read back, as a real listing table is."""
    df = spark.createDataFrame(rows, LISTING_SCHEMA)
    if not as_files:
        return df
    folder = tempfile.mkdtemp(prefix="run-listing-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "landing_files.parquet"))
    return spark.read.parquet(os.path.join(folder, "landing_files.parquet"))


def work_folder() -> str:
    return tempfile.mkdtemp(prefix="run-table-", dir="/tmp")
