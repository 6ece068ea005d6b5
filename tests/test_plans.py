"""Plan checks: row paths stay in the JVM, filters reach the scan, contents are scanned once."""

import re

from pyspark.sql import functions as F

from compare import data_dir, rows_of
from lakeshelf.operators import history as H
from lakeshelf.plans import governance, versions
from lakeshelf.sources import landing as L
from lakeshelf.sources.tables import Inputs


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_and_governed_reads_use_no_python(spark):
    base = data_dir("sf0.01")
    for df in (versions.apply_commits_current(spark, base), versions.change_feed_between_versions(spark, base),
               governance.row_filter_read(spark, base)):
        plan = executed(df)
        assert "EvalPython" not in plan and "InPandas" not in plan


def test_landing_filters_reach_the_scan_and_contents_are_read_once(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    files = L.first_arrivals(L.files_under(inp.landing_files, "/input/", ".csv"))
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*StringContains\(path,/input/\)", plan)
    scans_with_content = [line for line in plan.splitlines() if "FileScan parquet" in line and "content" in line]
    assert len(scans_with_content) == 1


def test_last_writer_wins_is_partially_aggregated(spark):
    inp = Inputs(spark, data_dir("sf0.01"))
    plan = executed(H.current_states(inp.customer_ops, inp.table_log))
    assert "partial_max_by" in plan


def test_change_feed_brings_each_change_together_once(spark):
    """Rows are shuffled for the states that copies start from and once for all changes, however many restores there are."""
    plan = executed(versions.change_feed_between_versions(spark, data_dir("sf0.01"))).split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*customer_id", plan)) == 2


def test_version_diffs_read_and_shuffle_each_change_once(spark):
    """The rows of both versions come from one pass over the changes and stay together by key."""
    for diff in (versions.version_diff_by_key, versions.version_diff_rows):
        plan = executed(diff(spark, data_dir("sf0.01"))).split("== Initial Plan ==")[0]
        assert len(re.findall(r"FileScan parquet[^\n]*op_seq", plan)) == 1
        assert len(re.findall(r"Exchange hashpartitioning\([^)]*customer_id", plan)) == 1


def test_deletes_are_found_without_reading_all_changes_again(spark):
    ops = Inputs(spark, data_dir("sf0.01")).customer_ops
    changes = H.last_changes(ops)
    deletes = changes.where("change_type = 'delete'").select("table_id", "version", H.KEY)
    assert "customer_ops.parquet" in executed(changes) and "customer_ops.parquet" not in executed(deletes)
    last = ops.groupBy("table_id", "version", H.KEY).agg(F.max_by(F.lower("change_type"), "op_seq").alias("last"))
    assert rows_of(deletes.collect()) == rows_of(last.where("last = 'delete'").select("table_id", "version", H.KEY).collect())
