"""Loads that continue a table across sessions, and the report on arriving headers, against plain Python."""

import csv
import io
from collections import defaultdict

import duckdb
import pytest

from compare import data_dir, rows_of, spark_rows
from lakeshelf.plans import landing
from lakeshelf.tables.store import LoadTable


def arrivals(base):
    """Every arrival of a customer CSV in order: path, time, and its records with the header first."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT DISTINCT path, arrival_time, content FROM '{base}/landing_files.parquet' "
                       "WHERE contains(path, '/input/') AND suffix(path, '.csv') ORDER BY arrival_time, path").fetchall()
    csv.field_size_limit(1 << 30)
    return [(path, at, [r for r in csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline="")) if r]) for path, at, content in rows]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_each_month_adds_its_new_files(spark, sf):
    base = data_dir(sf)
    months = [m for (m,) in duckdb.sql(f"SELECT DISTINCT date_trunc('month', arrival_time AT TIME ZONE 'UTC')::DATE m FROM '{base}/landing_files.parquet' ORDER BY m").fetchall()]
    added, seen = defaultdict(lambda: [0, 0]), set()
    for path, at, records in arrivals(base):
        if path not in seen:
            seen.add(path)
            added[at.date().replace(day=1)][0] += 1
            added[at.date().replace(day=1)][1] += max(len(records) - 1, 0)
    expected, total = [], 0
    for month in months:
        total += added[month][1]
        expected.append((month, *added[month], total))
    assert spark_rows(landing.load_into_existing_table(spark, base))[1] == rows_of(expected)


def test_a_second_call_changes_nothing(spark, tmp_path):
    base = data_dir("sf0.001")
    landing.load_monthly(spark, base, f"{tmp_path}/table")
    before = LoadTable(spark, f"{tmp_path}/table").history().count()
    assert {version for _, version in landing.load_monthly(spark, base, f"{tmp_path}/table")} == {None}
    assert LoadTable(spark, f"{tmp_path}/table").history().count() == before


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_header_shapes(spark, sf):
    groups, first_days = defaultdict(list), {}
    for path, at, records in arrivals(data_dir(sf)):
        if records:
            key = (path.split("/input/")[1].split("/")[0], at.date(), ",".join(records[0]))
            groups[key].append((at, path, len(records) - 1))
            first_days.setdefault((key[0], key[2]), at.date())
    expected = [(*key, len(files), sum(n for *_, n in files), min(files)[1], first_days[key[0], key[2]] == key[1]) for key, files in groups.items()]
    assert spark_rows(landing.header_shape_report(spark, data_dir(sf)))[1] == rows_of(expected)
