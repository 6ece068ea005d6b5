"""The customer dimension against plain Python, and on a small made-up listing."""

import re
from collections import defaultdict
from datetime import date

import duckdb
import pytest

from compare import data_dir, rows_of, spark_rows
from landing_fixtures import ROOT, delivery, listing, work_folder
from lakeshelf.plans import customers
from test_monthly_loads import arrivals


def as_date(text):
    for pattern, order in ((r"(\d{4})-(\d\d)-(\d\d)(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?", (1, 2, 3)), (r"(\d\d)/(\d\d)/(\d{4})", (3, 1, 2))):
        match = re.fullmatch(pattern, text or "", re.ASCII)
        if match:
            try:
                return date(*(int(match[i]) for i in order))
            except ValueError:
                return None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dimension_matches_plain_python(spark, sf):
    base = data_dir(sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    modified = dict(con.execute(f"SELECT path, arg_min(modification_time, arrival_time) FROM '{base}/landing_files.parquet' GROUP BY path").fetchall())
    records, seen = defaultdict(dict), set()
    for path, _, rows in arrivals(base):
        if path in seen or not rows:
            continue
        seen.add(path)
        names = [name.lower() for name in rows[0]]
        for i, fields in enumerate(rows[1:]):
            row = {name: value.strip(" ") or None for name, value in zip(names, fields)}
            if len(fields) == len(names) and row.get("customerid"):
                at, place = modified[path], (path.encode(), i)
                if at not in records[row["customerid"]] or place > records[row["customerid"]][at][0]:
                    records[row["customerid"]][at] = (place, row)
    expected = []
    for key, by_time in records.items():
        values, periods = {}, []
        for at in sorted(by_time):
            values |= by_time[at][1]
            now = [as_date(values.get(name.lower())) if name == "SignUpDate" else values.get(name.lower()) for name in customers.DIMENSION.values()]
            if not periods or periods[-1][0] != now:
                periods.append((now, at))
        ends = [at for _, at in periods[1:]] + [None]
        expected += [(key, *now, at.timestamp(), end and end.timestamp(), end is None) for (now, at), end in zip(periods, ends)]
    got = customers.customer_dimension_history(spark, base).selectExpr(
        "customer_id", *customers.DIMENSION, "unix_micros(valid_from) / 1e6", "unix_micros(valid_to) / 1e6", "is_current")
    assert expected and spark_rows(got)[1] == rows_of(expected)


def test_late_files_split_periods_and_bad_records_are_kept_aside(spark):
    # Made-up records: the second file to arrive describes a time before the first.
    files = listing(spark, [
        delivery(f"{ROOT}/1/a.csv", "CustomerID,FullName,City,SignUpDate\nC1, Ann ,Rome,02/30/2024\n,No Id,Rome,\nC2,Bo\n", 40),
        delivery(f"{ROOT}/1/b.csv", "CustomerID,FullName\nC1,Anne\n", 50, late_days=45),
        delivery(f"{ROOT}/1/c.csv", "FullName,CustomerID,Phone\nAnn,C1,\n", 60)])
    dimension, quarantine = customers.write_customer_dimension(spark, files, work_folder())
    got = spark.read.parquet(dimension).orderBy("valid_from").selectExpr(
        "customer_id", "full_name", "city", "signup_date", "dayofyear(valid_from)", "dayofyear(valid_to)", "is_current")
    assert [tuple(r) for r in got.collect()] == [("C1", "Anne", None, None, 6, 41, False), ("C1", "Ann", "Rome", None, 41, None, True)]
    assert sorted((r.path[-5:], r.record_no) for r in spark.read.parquet(quarantine).collect()) == [("a.csv", 2), ("a.csv", 3)]
