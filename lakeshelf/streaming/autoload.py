"""Structured Streaming ingest of landing files and of table change logs.

The landing listing is read as a stream of file deliveries. A stateful step
keyed by path remembers every path it has taken (the checkpointed state store
is the record of files found), so each path is loaded once, with its first
delivered content, however often it is delivered again. Files are parsed and
appended to a Parquet sink whose commit log makes each micro-batch one atomic,
exactly-once version. Counts per file name are kept as running state and
emitted per batch. Everything restarts from its checkpoint.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from lakeshelf.functions.csvparse import decode, split_records
from lakeshelf.sources import landing as L

# Ship this module's state functions with the job, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_DELIVERY_RECORDS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("first_arrival", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("record_no", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])
FILE_COLUMN = L.FILE
SEEN = T.StructType([T.StructField("first_arrival", T.TimestampType())])
FILE_COUNT = T.StructType([
    T.StructField(L.FILE, T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])
COUNT_STATE = T.StructType([
    T.StructField("n_rows", T.LongType()),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])


def table_stream(spark: SparkSession, folder: str, name_glob: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet tables in ``folder`` whose names match ``name_glob``, be they files or folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes the path of a folder or a pattern; braces make a pattern of a plain name, which may be a single file's.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name_glob}}}")


def _first_delivery_records(key, batches, state):
    """Parse the earliest delivery of a path the first time the path is seen; ignore it afterwards."""
    if state.exists:
        for _ in batches:
            pass
        return
    best = None
    for pdf in batches:
        if len(pdf) == 0:
            continue
        row = pdf.loc[pdf["arrival_time"].idxmin()]
        if best is None or row["arrival_time"] < best["arrival_time"]:
            best = row
    if best is None:
        return
    state.update((best["arrival_time"],))
    rows = split_records(decode(best["content"]))
    header, records = (rows[0], rows[1:]) if rows else ([], [])
    yield pd.DataFrame({"path": [key[0]] * len(records), "first_arrival": [best["arrival_time"]] * len(records),
                        "header": [header] * len(records), "record_no": list(range(1, len(records) + 1)),
                        "fields": records})


def first_delivery_records(deliveries: DataFrame) -> DataFrame:
    """CSV records of each path's earliest delivery, once per path; later deliveries are ignored.

    The state store keyed by path is the checkpointed record of files found.
    """
    return (deliveries.select("path", "arrival_time", "content").groupBy("path")
            .applyInPandasWithState(_first_delivery_records, FIRST_DELIVERY_RECORDS, SEEN, "append",
                                    GroupStateTimeout.NoTimeout))


def customer_rows(deliveries: DataFrame) -> DataFrame:
    """Parsed customer rows (the raw table's columns plus ``first_arrival``) of a delivery stream."""
    rows = first_delivery_records(L.files_under(deliveries, "/input/", ".csv"))
    return L.project_customers(rows, L.KNOWN_COLUMNS, rescue="unknown", extra=("first_arrival",))


def _trigger(writer, continuous_every: str | None):
    return writer.trigger(processingTime=continuous_every) if continuous_every else writer.trigger(availableNow=True)


def start_customer_ingest(spark: SparkSession, listing_folder: str, listing_glob: str, table_path: str,
                          checkpoint: str, continuous_every: str | None = None) -> StreamingQuery:
    """Start the customer ingest: backlog then stop, or keep running every ``continuous_every``."""
    schema = spark.read.parquet(f"{listing_folder.rstrip('/')}/{listing_glob}").schema
    stream = table_stream(spark, listing_folder, listing_glob, schema)
    writer = (customer_rows(stream).writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, continuous_every).start()


def _count_rows(key, batches, state):
    n, last, seq = (state.get if state.exists else (0, None, 0))
    for pdf in batches:
        n += len(pdf)
        if len(pdf):
            m = pdf["first_arrival"].max()
            last = m if last is None or m > last else last
    seq += 1
    state.update((n, last, seq))
    yield pd.DataFrame({FILE_COLUMN: [key[0]], "n_rows": [n], "last_arrival": [last], "seq": [seq]})


def start_rows_per_file(spark: SparkSession, table_path: str, counts_path: str, checkpoint: str,
                        continuous_every: str | None = None) -> StreamingQuery:
    """Running row counts per source file name over the ingested table, updated every batch."""
    schema = spark.read.parquet(table_path).schema
    stream = spark.readStream.schema(schema).parquet(table_path).select(L.FILE, "first_arrival")
    counts = stream.groupBy(L.FILE).applyInPandasWithState(
        _count_rows, FILE_COUNT, COUNT_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = (counts.writeStream.format("parquet").option("path", counts_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, continuous_every).start()


def latest_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest running count of every file name."""
    counts = spark.read.parquet(counts_path)
    return counts.groupBy(L.FILE).agg(F.max_by(F.struct("n_rows", "last_arrival"), "seq").alias("c")).select(
        L.FILE, "c.n_rows", "c.last_arrival")


def start_log_copy(spark: SparkSession, folder: str, name_glob: str, target: str, checkpoint: str) -> StreamingQuery:
    """Append the rows of a change log, as they arrive, to an exactly-once Parquet copy."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name_glob}").schema
    stream = table_stream(spark, folder, name_glob, schema)
    return (stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())
