"""Rows that landing files gained when rewritten after their load."""

from collections import Counter

import pytest

from compare import data_dir, rows_of, spark_rows
from landing_fixtures import ROOT, delivery, listing, work_folder
from lakeshelf.operators.ingest import CsvAutoLoader
from lakeshelf.plans import landing
from test_monthly_loads import arrivals


def test_only_gained_records_are_added_once(spark):
    # Made-up files: two paths share a base name; the first is rewritten twice.
    head = "CustomerID,FullName\n"
    first = [delivery(f"{ROOT}/1/a.csv", head + "C1,Ann\nC2,Bo\n", 1), delivery(f"{ROOT}/2/a.csv", head + "C3,Cy\n", 1)]
    second = first + [delivery(f"{ROOT}/1/a.csv", "FullName,CustomerID\nBo,C2\nAnn,C1\nAnn,C1\nCy,C3\n", 5)] * 2
    third = second + [delivery(f"{ROOT}/1/a.csv", head + "C1,Ann\nC4,Di\nC3,Cy\n", 9)]
    loader = CsvAutoLoader(spark, work_folder())
    loader.run_until_loaded(listing(spark, first))

    def added(rows):
        return sorted(r.CustomerID for r in landing.backfill_rewrites(loader, listing(spark, rows)).collect())

    assert [added(rows) for rows in (first, second, second, third, third)] == [[], ["C1", "C3"], [], ["C4"], []]
    assert sorted(r.CustomerID for r in loader.read().collect()) == ["C1", "C1", "C2", "C3", "C3", "C4"]
    assert loader.run(listing(spark, third)) is None


def test_contents_of_files_that_came_once_are_not_moved(spark, request):
    # Made-up files: of many, one comes again and one has no arrival time for its second delivery.
    text = "CustomerID,FullName\n" + "C1,Ann\n" * 50
    rows = [delivery(f"{ROOT}/1/{i}.csv", text, 1) for i in range(200)] + [delivery(f"{ROOT}/1/7.csv", text + "C2,Bo\n", 5)] * 2
    rows.append((f"{ROOT}/1/8.csv", None, *rows[0][2:]))
    loader = CsvAutoLoader(spark, work_folder())
    loader.run_until_loaded(listing(spark, rows[:200]))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3000")  # the listing is larger, the files to compare are not
    compared = landing.rewritten_files(loader, listing(spark, rows))
    assert sorted((r["path"], r["latest"]) for r in compared.collect()) == [(f"{ROOT}/1/7.csv", False), (f"{ROOT}/1/7.csv", True)]
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r.CustomerID for r in landing.backfill_rewrites(loader, listing(spark, rows)).collect()] == ["C2"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_added_customers_match_plain_python(spark, sf):
    base = data_dir(sf)
    contents = {}
    for path, _, rows in arrivals(base):
        names = [name.lower() for name in rows[0]] if rows else []
        records = Counter((tuple(sorted((n, v) for n, v in zip(names, row))), tuple(row[len(names):])) for row in rows[1:])
        contents.setdefault(path, []).append(records)
    expected = [(dict(record)["customerid"], path.rsplit("/", 1)[1]) for path, found in contents.items()
                for record, _ in (found[-1] - found[0]).elements()]
    assert spark_rows(landing.backfill_rewritten_files(spark, base).select("CustomerID", "__file"))[1] == rows_of(expected)
