"""Changes of tables' files: contents against a brute-force replay, and which files each change touches."""

import os

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import data_dir, rows_of, spark_rows
from lakeshelf.plans import rewrites
from lakeshelf.tables.filetables import FileTables
from replay_brute_force import highest, replay

VALUES = ["full_name", "email", "signup_date", "city", "country", "phone"]
COUNTRY = VALUES.index("country")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    base = data_dir(request.param)
    log = pd.read_parquet(f"{base}/table_log.parquet")
    return base, log, replay(pd.read_parquet(f"{base}/customer_ops.parquet"), log), highest(log)


def left(world, gone):
    """Rows of every table's latest state for which ``gone`` is not true, one version later."""
    _, _, states, latest = world
    return rows_of((t, m + 1, key, *values) for t, m in latest.items() for key, values in states[t, m].items()
                   if not gone(dict(zip(VALUES, values))))


def test_delete_by_rewriting(spark, world):
    assert spark_rows(rewrites.delete_rewrite(spark, world[0]))[1] == left(world, lambda r: r["signup_date"] is None or r["email"] == "")


def test_delete_by_markers(spark, world):
    assert spark_rows(rewrites.delete_with_markers(spark, world[0]))[1] == left(world, lambda r: r["country"] == "Germany")


def test_compaction_counts(spark, world):
    base, _, states, latest = world
    expected = []
    for table, m in latest.items():
        marked = sum(values[COUNTRY] == "Germany" for values in states[table, m].values())
        if marked:
            expected.append((table, m + 2, marked, len(states[table, m]) - marked))
    rows = rewrites.compact_marked_files(spark, base).collect()
    assert sorted((r.table_id, r.version, r.rows_dropped, r.table_rows) for r in rows) == sorted(expected)
    assert all(r.files_rewritten > 0 and r.bytes_rewritten > 0 and r.rows_kept <= r.table_rows for r in rows)


def test_rollback_keeps_all_versions(spark, world):
    base, log, states, latest = world
    actions = {(r.table_id, r.version): r.action for r in log.itertuples() if r.version == r.version}
    expected = []
    for table, m in latest.items():
        countries = [values[COUNTRY] for values in states[table, m].values()]
        german, indian = countries.count("Germany"), countries.count("India")
        expected += [(table, m, actions[table, m], len(countries), german), (table, m + 1, "UPDATE", len(countries), german + indian),
                     (table, m + 2, "DELETE", len(countries) - german - indian, 0), (table, m + 3, "RESTORE", len(countries), german)]
    assert spark_rows(rewrites.rollback_bad_changes(spark, base))[1] == rows_of(expected)


def test_erased_customers_and_the_versions_that_held_them(spark, world):
    base, log, states, latest = world
    ops = pd.read_parquet(f"{base}/customer_ops.parquet", columns=["customer_id", "email"]).dropna()
    erased = set(ops[ops["email"].str.lower().str.endswith("@mail.example.com")]["customer_id"])
    expected = []
    for table in set(log["table_id"]):
        m = latest[table]
        gone = sum(key in erased for key in states[table, m])
        expected.append((table, gone, len(states[table, m]) - gone, sum(bool(erased & states[table, v].keys()) for v in range(m + 1))))
    assert spark_rows(rewrites.erase_customers(spark, base))[1] == rows_of(expected)


def test_vacuum_stages(spark, world):
    from lakeshelf.plans.landing import autoload_customers_csv

    rows = {r.stage: (r.readable, r.n_rows) for r in rewrites.vacuum_execute(spark, world[0]).collect()}
    table = autoload_customers_csv(spark, world[0])
    assert rows["created"] == (True, 0) and rows["loaded"] == (False, None)
    assert 0 < rows["deleted"][1] < rows["extended"][1] < table.count()


# -- files ---------------------------------------------------------------------------------------------

@pytest.fixture
def tables(spark, tmp_path):
    """Two small tables at versions 5 and 0, whose files hold ten keys each."""
    made = FileTables(spark, f"{tmp_path}/tables", ("key", "value"))
    rows = spark.range(40).selectExpr("id % 2 table_id", "string(id) key", "if(id % 5 = 0, null, string(id % 4)) value")
    versions = spark.createDataFrame([(0, 5, "WRITE"), (1, 0, "WRITE"), (2, 0, "CREATE TABLE")], "table_id long, version long, action string")
    made.append(rows.repartition(4, F.col("key").cast("int") % 20 >= 10), versions)
    return made


def keys(tables, versions=None):
    target = versions and tables.spark.createDataFrame(versions, "table_id long, version long")
    return sorted((r.table_id, r.version, int(r.key), r.value) for r in tables.read(target).collect())


def in_use(tables):
    return {r.path: r.marks for r in tables.files().collect()}


def on_disk(tables):
    return {os.path.relpath(os.path.join(d, f), f"{tables.root}/data") for d, _, files in os.walk(f"{tables.root}/data") for f in files
            if f.startswith("part-")}


def test_only_files_with_matches_are_written_anew(tables):
    before, rows = in_use(tables), keys(tables)
    tables.delete(F.col("key") == "4")
    after = in_use(tables)
    assert len(before.keys() - after.keys()) == 1 and len(after) == len(before)
    assert keys(tables) == [(t, v + 1, k, value) for t, v, k, value in rows if k != 4]
    assert keys(tables, [(0, 5), (1, 0)]) == rows
    tables.delete(F.col("value") > "9")  # matches nothing, and is unknown for nulls
    assert in_use(tables) == after


def test_markers_add_up_and_compaction_folds_them_in(tables):
    files, rows = on_disk(tables), keys(tables)
    tables.mark_deleted(F.col("value") == "1")
    first = keys(tables)
    tables.mark_deleted(F.col("key").cast("int") < 10)
    assert on_disk(tables) == files
    expected = [(t, k, value) for t, _, k, value in rows if value != "1" and k >= 10]
    assert [(t, k, v) for t, _, k, v in keys(tables)] == expected
    tables.compact()
    assert set(in_use(tables).values()) == {None} and [(t, k, v) for t, _, k, v in keys(tables)] == expected
    tables.restore(tables.spark.createDataFrame([(0, 6), (1, 1)], "table_id long, version long"))
    assert [(t, k, v) for t, _, k, v in keys(tables)] == [(t, k, v) for t, _, k, v in first]


def test_vacuum_deletes_only_own_stale_files(tables, spark):
    tables.update({"value": F.concat("value", "key")}, F.col("key") == "6")
    rows, stray = keys(tables), f"{tables.root}/data/note.txt"
    with open(stray, "w") as f:
        f.write("not a data file")
    later = FileTables(spark.newSession(), tables.root, ("key", "value"))
    assert later.vacuum() == 0 and keys(later) == rows
    assert tables.vacuum() == 1 and tables.vacuum() == 0
    assert on_disk(tables) == set(in_use(tables)) and os.path.exists(stray) and keys(later) == rows
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        keys(tables, [(0, 5)])
    assert len(keys(tables, [(1, 0)])) == 20


# -- clustered appends -----------------------------------------------------------------------------------
