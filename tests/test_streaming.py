"""Structured Streaming ingest over a made-up listing: same rows as the batch load, restarts add nothing."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import rows_of
from landing_fixtures import LISTING_SCHEMA, ROOT, delivery
from lakeshelf.operators import ingest as I
from lakeshelf.plans import streams
from lakeshelf.sources import landing as L
from lakeshelf.streaming import autoload as S

BASE = "CustomerID,FullName,Email,SignUpDate,City,Country\n"


def listing_folder(spark, rows) -> str:
    """A folder holding the listing as one Parquet file named like the input table."""
    folder = tempfile.mkdtemp(prefix="run-stream-in-", dir="/tmp")
    staging = os.path.join(folder, "_staging")
    spark.createDataFrame(rows, LISTING_SCHEMA).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    shutil.copy(os.path.join(staging, part), os.path.join(folder, "landing_files.parquet"))
    return folder


def test_stream_matches_batch_and_restart_adds_nothing(spark):
    rows = [
        delivery(f"{ROOT}/1/one.csv", BASE + "C1,Ann,a@x,2020,Oslo,Norway\nC2,Bo,b@x,2021,Lima,Peru,extra\n", 0),
        delivery(f"{ROOT}/1/one.csv", BASE + "C9,Zed,z@x,2024,Oslo,Norway\n", 3),
        delivery(f"{ROOT}/2/two.csv", BASE + "C3,Cy,c@x,2022,Rome,Italy\n", 1),
        delivery(f"{ROOT}/2/skip.txt", "not csv", 1),
    ]
    folder = listing_folder(spark, rows)
    out = tempfile.mkdtemp(prefix="run-stream-out-", dir="/tmp")
    table, checkpoint = f"{out}/table", f"{out}/checkpoint"
    S.start_customer_ingest(spark, folder, "landing_files.parquet", table, checkpoint).awaitTermination()
    first = spark.read.parquet(table).count()
    S.start_customer_ingest(spark, folder, "landing_files.parquet", table, checkpoint).awaitTermination()
    streamed = spark.read.parquet(table).select(*L.KNOWN_COLUMNS, L.RESCUE, L.FILE)
    assert streamed.count() == first == 3

    batch = I.CsvAutoLoader(spark, tempfile.mkdtemp(prefix="run-table-", dir="/tmp"))
    batch.run(spark.read.parquet(os.path.join(folder, "landing_files.parquet")))
    expected = batch.read().select(*[F.col(c) for c in L.KNOWN_COLUMNS if c in batch.read().columns])
    assert rows_of(streamed.select(*expected.columns).collect()) == rows_of(expected.collect())

    counts = f"{out}/counts"
    S.start_rows_per_file(spark, table, counts, f"{out}/counts-checkpoint").awaitTermination()
    got = {r[L.FILE]: r["n_rows"] for r in S.latest_counts(spark, counts).collect()}
    assert got == {"one.csv": 2, "two.csv": 1}


def test_stream_rescues_values_of_unknown_columns(spark):
    # A made-up ninth column, and a field beyond the header.
    header = ",".join([*L.KNOWN_COLUMNS, "Shoe"])
    rows = [delivery(f"{ROOT}/1/one.csv", f"{header}\nC1,Ann,a@x,2020,Oslo,Norway,12,Gold,43,more\nC2,Bo,b@x,2021,Lima,Peru,13,Gold\n", 0)]
    out = tempfile.mkdtemp(prefix="run-stream-out-", dir="/tmp")
    S.start_customer_ingest(spark, listing_folder(spark, rows), "landing_files.parquet", f"{out}/table", f"{out}/checkpoint").awaitTermination()
    got = {r.CustomerID: r[L.RESCUE] for r in spark.read.parquet(f"{out}/table").collect()}
    assert got == {"C1": '{"Shoe":"43","_c9":"more"}', "C2": None}


def part_files(spark, rows) -> str:
    """A folder holding the listing as a folder of three part files named like the input table."""
    folder = tempfile.mkdtemp(prefix="run-stream-in-", dir="/tmp")
    spark.createDataFrame(rows, LISTING_SCHEMA).repartition(3).write.parquet(f"{folder}/landing_files.parquet")
    return folder


def three_files() -> list[tuple]:
    return [delivery(f"{ROOT}/{n}/{n}.csv", BASE + f"C{n},Ann,a@x,2020,Oslo,Norway\n", n) for n in range(1, 4)]


def test_running_ingest_takes_a_listing_in_part_files(spark):
    table = streams._ingest(spark, part_files(spark, three_files()), continuous=True)
    assert sorted(r.CustomerID for r in spark.read.parquet(table).collect()) == ["C1", "C2", "C3"]


def test_change_log_in_part_files_is_copied_once(spark):
    folder = part_files(spark, three_files())
    for _ in range(2):
        S.start_log_copy(spark, folder, "landing_files.parquet", f"{folder}/copy", f"{folder}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{folder}/copy").count() == 3


def test_rows_per_file_of_a_listing_in_part_files(spark):
    counts = streams.stream_rows_per_file(spark, part_files(spark, three_files()))
    assert sorted((r[L.FILE], r.n_rows) for r in counts.collect()) == [("1.csv", 1), ("2.csv", 1), ("3.csv", 1)]
