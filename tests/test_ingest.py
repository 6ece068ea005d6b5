"""Exactly-once loads, crash recovery, drift modes and schema merging (listings are made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from landing_fixtures import ROOT, delivery, listing, work_folder
from lakeshelf.operators import ingest as I
from lakeshelf.sources import landing as L
from lakeshelf.tables.store import InterruptedWrite, LoadTable, SchemaMismatch

BASE = "CustomerID,FullName,Email,SignUpDate,City,Country\n"


def base_files():
    return [
        delivery(f"{ROOT}/1/one.csv", BASE + "C1,Ann,a@x,2020,Oslo,Norway\nC2,Bo,b@x,2021,Lima,Peru\n", 0),
        delivery(f"{ROOT}/2/2024/01/two.csv", BASE + "C3,Cy,c@x,2022,Rome,Italy\n", 1),
        delivery(f"{ROOT}/2/notes.txt", "not a csv", 1),
        delivery(f"{ROOT}/3/empty.csv", "", 2),
        delivery(f"{ROOT}/3/header_only.csv", BASE, 2),
        # The same path delivered again later with new content: loads take the first content only.
        delivery(f"{ROOT}/1/one.csv", BASE + "C9,Zed,z@x,2024,Oslo,Norway\n", 5),
        # A repeated listing row (same path and arrival time).
        delivery(f"{ROOT}/2/2024/01/two.csv", BASE + "C3,Cy,c@x,2022,Rome,Italy\n", 1),
        # A late file: modified a month before it arrived.
        delivery(f"{ROOT}/4/late.csv", BASE + "C4,Di,d@x,2019,Kyiv,Ukraine\n", 6, late_days=30),
    ]


def ids(df):
    return sorted(r["CustomerID"] for r in df.select("CustomerID").collect())


def test_each_file_loads_once_and_reruns_add_nothing(spark):
    files = listing(spark, base_files())
    loader = I.CsvAutoLoader(spark, work_folder())
    first = loader.run(files)
    assert first is not None
    assert ids(loader.read()) == ["C1", "C2", "C3", "C4"]
    version = loader.table.latest_version()
    assert loader.run(files) is None
    assert loader.table.latest_version() == version
    loaded = sorted(r["path"] for r in loader.table.loaded_paths().collect())
    assert f"{ROOT}/2/notes.txt" not in loaded and f"{ROOT}/3/empty.csv" in loaded


def test_interrupted_load_leaves_nothing_and_rerun_loads_once(spark):
    files = listing(spark, base_files())
    loader = I.CsvAutoLoader(spark, work_folder())
    with pytest.raises(InterruptedWrite):
        loader.run(files, interrupt_before_commit=True)
    assert loader.read().count() == 0
    assert loader.table.loaded_paths().count() == 0
    loader.run(files)
    loader.run(files)
    assert ids(loader.read()) == ["C1", "C2", "C3", "C4"]


def with_phone():
    return base_files() + [delivery(f"{ROOT}/4/phone.csv", BASE.strip() + ",Phone\nC5,Ed,e@x,2023,Bern,Swiss,555\n", 7)]


def test_add_new_columns_stores_schema_fails_then_loads(spark):
    files = listing(spark, with_phone())
    loader = I.CsvAutoLoader(spark, work_folder(), mode=I.ADD_NEW_COLUMNS)
    with pytest.raises(I.NewColumnsFound) as found:
        loader.run(files)
    assert found.value.stored and loader.read().count() == 0
    assert loader.stored_columns()[-1] == "Phone"
    loader.run(files)
    table = loader.read()
    assert ids(table) == ["C1", "C2", "C3", "C4", "C5"]
    assert table.where("Phone = '555'").count() == 1 and table.where("Phone IS NULL").count() == 4


def test_fail_mode_keeps_failing_and_stores_nothing(spark):
    files = listing(spark, with_phone())
    loader = I.CsvAutoLoader(spark, work_folder(), mode=I.FAIL_ON_NEW_COLUMNS)
    for _ in range(2):
        with pytest.raises(I.NewColumnsFound) as found:
            loader.run(files)
        assert not found.value.stored
    assert loader.stored_columns() == list(L.BASE_COLUMNS)


def test_rescue_and_none_modes(spark):
    files = listing(spark, with_phone())
    rescue = I.CsvAutoLoader(spark, work_folder(), mode=I.RESCUE)
    rescue.run(files)
    row = rescue.read().where("CustomerID = 'C5'").first()
    assert json.loads(row[L.RESCUE]) == {"Phone": "555"}
    none = I.CsvAutoLoader(spark, work_folder(), mode=I.NONE)
    none.run(files)
    assert L.RESCUE not in none.read().columns and none.read().count() == 5


def test_copy_into_takes_first_header_and_is_idempotent(spark):
    files = listing(spark, with_phone())
    loader = I.CopyIntoLoader(spark, work_folder())
    assert loader.table.columns() == []
    loader.run(files)
    loader.run(files)
    table = loader.read()
    assert table.columns[:6] == list(L.BASE_COLUMNS) and "Phone" in table.columns
    assert table.count() == 5


def test_schema_merging_and_time_travel(spark):
    table = LoadTable(spark, work_folder())
    table.create(["a", "b"])
    table.append(spark.createDataFrame([("1", "x")], "a string, b string"))
    wider = spark.createDataFrame([("2", "y", "z")], "a string, b string, c string")
    with pytest.raises(SchemaMismatch):
        table.append(wider)
    assert table.latest_version() == 1
    table.append(wider, merge_schema=True)
    assert table.columns() == ["a", "b", "c"]
    assert sorted(tuple(r) for r in table.read().collect()) == [("1", "x", None), ("2", "y", "z")]
    assert [tuple(r) for r in table.read(version=1).collect()] == [("1", "x")]
    with pytest.raises(ValueError):
        table.read(version=7)


def test_first_arrival_choice_without_file_scan(spark):
    files = listing(spark, base_files(), as_files=False)
    chosen = L.first_arrivals(L.files_under(files, "/input/", ".csv"))
    one = chosen.where(F.col("path").endswith("/one.csv")).first()
    assert b"C9" not in bytes(one["content"])
    assert chosen.count() == 5


def test_json_lines_loader(spark):
    # Made-up JSON-lines exports: key case varies, a null, an unknown key, a blank line.
    text_a = '{"customerid": "C1", "FullName": "Ann", "Email": null, "Extra": "x"}\n\n{"CustomerID": "C2", "City": "Oslo"}\n'
    text_b = '﻿{"CustomerID": "C3", "Phone": "555", "Country": "Perú"}'
    files = listing(spark, [delivery("/volumes/test/landing/input_json/1/a.json", text_a, 0),
                            delivery("/volumes/test/landing/input_json/2/b.json", text_b, 1),
                            delivery("/volumes/test/landing/input_json/2/b.json", '{"CustomerID": "C9"}', 2)])
    columns = L.BASE_COLUMNS + ("Phone",)
    loader = I.JsonLinesLoader(spark, work_folder(), columns)
    loader.run(files)
    version = loader.table.latest_version()
    assert loader.run(files) is None and loader.table.latest_version() == version
    rows = {r["CustomerID"]: r for r in loader.read().collect()}
    assert sorted(rows) == ["C1", "C2", "C3"]
    assert rows["C1"]["FullName"] == "Ann" and rows["C1"]["Email"] is None
    assert json.loads(rows["C1"][L.RESCUE]) == {"Extra": "x"} and rows["C2"][L.RESCUE] is None
    assert rows["C3"]["Country"] == "Perú" and rows["C3"]["Phone"] == "555" and rows["C3"][L.FILE] == "b.json"


def test_embedded_parquet_loader(spark):
    import io

    import pyarrow as pa
    import pyarrow.parquet as pq

    def parquet_bytes(table):
        sink = io.BytesIO()
        pq.write_table(table, sink)
        return sink.getvalue()

    # Made-up Parquet exports; the second file lacks City and Country.
    full = pa.table({c: [f"{c}-1", f"{c}-2"] for c in L.BASE_COLUMNS})
    partial = pa.table({"CustomerID": ["C7"], "FullName": ["Gil"], "Email": ["g@x"], "SignUpDate": ["2020"]})
    files = listing(spark, [delivery("/volumes/test/landing/input_parquet/p1.parquet", parquet_bytes(full), 0),
                            delivery("/volumes/test/landing/input_parquet/p2.parquet", parquet_bytes(partial), 1)])
    loader = I.ParquetFileLoader(spark, work_folder(), L.BASE_COLUMNS)
    loader.run(files)
    assert loader.run(files) is None
    rows = {r["CustomerID"]: r for r in loader.read().collect()}
    assert sorted(rows) == ["C7", "CustomerID-1", "CustomerID-2"]
    assert rows["C7"]["City"] is None and rows["C7"][L.FILE] == "p2.parquet"
