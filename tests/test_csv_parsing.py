"""CSV tokenizing and header-based projection of landing files (inputs are made up for the tests)."""

import json

import pytest

from landing_fixtures import ROOT, delivery, listing
from lakeshelf.functions.csvparse import decode, split_physical_lines, split_records
from lakeshelf.sources import landing as L


def test_split_records_handles_quotes_blank_lines_and_line_ends():
    text = decode("﻿A,B,C\r\n1,\"x, y\",\"say \"\"hi\"\"\"\r\n\r\n2,,\"two\nlines\"\n3,z".encode())
    assert split_records(text) == [
        ["A", "B", "C"],
        ["1", "x, y", 'say "hi"'],
        ["2", None, "two\nlines"],
        ["3", "z"],
    ]


def test_physical_lines_do_not_join_quoted_line_breaks():
    assert split_physical_lines('A,B\n"x\ny",2\n\n') == [["A", "B"], ["x"], ['y"', "2"]]


def test_empty_and_header_only_files_have_no_records():
    assert split_records("") == []
    assert split_records("A,B\n") == [["A", "B"]]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [
        delivery(f"{ROOT}/1/a.csv", "customerid,FULLNAME,Email,SignUpDate,City,Country\nC1,Ann,a@x,,Oslo,Norway\n", 0),
        # Reordered header without City, one record with an extra field and one with too few.
        delivery(f"{ROOT}/2/b [1].csv", "Country,CustomerID,FullName\nPeru,C2,Bo,EXTRA\nChile\n", 1),
        # A column outside the known ones.
        delivery(f"{ROOT}/3/c+d.csv", "CustomerID,FullName,Email,SignUpDate,City,Country,Phone\n"
                                      "C3,Cy,c@x,2020,Rome,Italy,+39 1\n", 2),
    ]
    files = L.first_arrivals(listing(spark, rows))
    return L.csv_rows(files, keep=("path",))


def test_columns_match_header_names_ignoring_case(parsed):
    out = L.project_customers(parsed, L.BASE_COLUMNS, rescue="beyond").orderBy(L.FILE, "CustomerID").collect()
    by_file = {(r[L.FILE], r["CustomerID"]): r for r in out}
    ann = by_file[("a.csv", "C1")]
    assert (ann["FullName"], ann["SignUpDate"], ann["City"], ann["Country"]) == ("Ann", None, "Oslo", "Norway")
    bo = by_file[("b [1].csv", "C2")]
    assert (bo["FullName"], bo["City"], bo["Country"]) == ("Bo", None, "Peru")
    assert json.loads(bo[L.RESCUE]) == {"_c3": "EXTRA"}
    short = by_file[("b [1].csv", None)]
    assert short["Country"] == "Chile" and short["FullName"] is None and short[L.RESCUE] is None


def test_rescue_keeps_unknown_columns_in_header_order(parsed):
    out = L.project_customers(parsed, L.BASE_COLUMNS, rescue="unknown", known=L.BASE_COLUMNS)
    row = out.where("CustomerID = 'C3'").first()
    assert json.loads(row[L.RESCUE]) == {"Phone": "+39 1"}
    assert row[L.FILE] == "c+d.csv"


def test_dropping_unknown_values(parsed):
    out = L.project_customers(parsed, L.BASE_COLUMNS, rescue=None)
    assert L.RESCUE not in out.columns
    assert out.count() == 4


def test_header_is_the_first_record_of_any_length():
    from lakeshelf.functions.csvparse import decode, first_record

    def header_of(content):
        return first_record(decode(content))


    big = ("A,B,C\n" + "1,2,3\n" * 20000).encode()
    assert header_of(big) == ["A", "B", "C"]
    quoted = ('"A\nx",B\n' + "1,2\n" * 20000).encode()
    assert header_of(quoted) == ["A\nx", "B"]
    wide = (",".join(f"c{i}" for i in range(20000)) + "\n1\n").encode()
    assert header_of(wide)[-1] == "c19999"
    assert header_of(b"") == [] and header_of("﻿A,B".encode()) == ["A", "B"]


def test_fields_of_any_length_load(spark):
    """A very long value and a quote that never closes, read through the function that jobs use."""
    from lakeshelf.functions.csvparse import csv_records

    long, open_quote = "x" * 200_000, 'A\n"' + "y\n" * 100_000
    files = spark.createDataFrame([(1, bytearray(f"A\n{long}\n".encode())), (2, bytearray(open_quote.encode()))], "n int, content binary")
    got = {r[0]: r[1] for r in files.select("n", csv_records("content")).collect()}
    assert got[1] == [["A"], [long]]
    assert got[2] == [["A"], ["y\n" * 100_000]]


def test_repeated_and_blank_header_names_are_rescued_by_position(spark):
    from lakeshelf.sources.landing import rescued_json, unknown_columns

    row = spark.createDataFrame([(["CustomerID", "Phone", "Phone", None, "customerid"], ["C1", "1", "2", "3", "C2"])],
                                "header array<string>, fields array<string>")
    got = row.select(rescued_json(unknown_columns(("CustomerID",)))).first()[0]
    assert got == '{"Phone":"1","_c2":"2","_c3":"3","_c4":"C2"}'


def test_files_are_handed_on_one_by_one():
    import pyarrow as pa

    from lakeshelf.functions.csvparse import csv_records

    long = "A,B\n" + "1,\n" * 2500  # more records than are held as Python objects
    batch = pa.array([long.encode(), b"", None, b"A\nx\n"])
    got = list(csv_records.func(iter([batch])))
    assert [len(part) for part in got] == [1, 1, 1, 1]
    assert [part[0].as_py() for part in got] == [split_records(long), [], [], [["A"], ["x"]]]


def test_first_load_gives_names_and_values(spark, tmp_path):
    from landing_fixtures import LISTING_SCHEMA, ROOT, delivery

    from lakeshelf.plans import landing

    rows = [delivery(f"{ROOT}/1/a.csv", "Only,Header\n", 0), delivery(f"{ROOT}/1/b.csv", "Id,,Town\n1,x,Oslo,more\n2\n", 1),
            delivery(f"{ROOT}/1/c.csv", "Other\n3\n", 2)]
    spark.createDataFrame(rows, LISTING_SCHEMA).write.parquet(f"{tmp_path}/landing_files.parquet")
    got = sorted((tuple(r.column_names), tuple(r.column_values)) for r in landing.load_schemaless_first_load(spark, str(tmp_path)).collect())
    assert got == [(("Id", "Town"), ("1", "Oslo")), (("Id", "Town"), ("2", None))]
