"""Jobs that bring many versioned tables into step: refreshing copies, and recovery to one moment after an incident."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.columns import ts_lit, utc
from lakeshelf.operators import history as H
from lakeshelf.operators.catalog import drop_states, recovery_cutoff
from lakeshelf.operators.graph import follow_single_parent
from lakeshelf.plans.versions import customer_tables, effective_times
from lakeshelf.session import materialize
from lakeshelf.tables.changelog import ChangeLogTables

VALUES = list(H.VALUE_COLUMNS)


def refresh_deep_clones(tables: ChangeLogTables) -> DataFrame:
    """Give every deep clone its source's current rows, writing only the differences.

    A clone of a clone ends up with the rows of the first table of their chain, so all are compared with that one and
    committed at once. Dropped clones, and clones of dropped tables, are left alone. Returns ``table_id, source_table_id``
    and the changes made: ``inserted, updated, deleted`` and ``n_rows``, the rows afterwards.
    """
    log = tables.log
    live = drop_states(log).where(~F.col("dropped")).select("table_id")
    copies = (log.where((F.col("version") == 0) & (F.col("action") == "DEEP CLONE") & F.col("source_table_id").isNotNull())
              .select("table_id", "source_table_id").join(live, "table_id")
              .join(live.withColumnRenamed("table_id", "source_table_id"), "source_table_id"))
    roots = follow_single_parent(copies.select(F.col("table_id").alias("node"), F.col("source_table_id").alias("parent"), F.lit(False).alias("shallow")))
    rows = materialize(tables.current().select("table_id", H.KEY, F.struct(*VALUES).alias("row")), "current-rows")
    none = F.lit(None).cast(rows.schema["row"].dataType)
    before = rows.join(roots.select(F.col("node").alias("table_id")), "table_id").select("table_id", H.KEY, F.col("row").alias("old"), none.alias("new"))
    after = rows.withColumnRenamed("table_id", "root").join(roots, "root").select(
        F.col("node").alias("table_id"), H.KEY, none.alias("old"), F.col("row").alias("new"))
    compared = before.unionByName(after).groupBy("table_id", H.KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~H.rows_equal("old", "new"), "update"))
    compared = materialize(compared.select("table_id", H.KEY, change.alias("change_type"), "new"), "differences")
    changes = compared.where(F.col("change_type").isNotNull())
    if not changes.isEmpty():
        tables.apply(changes.select("table_id", "change_type", H.KEY, "new.*"))
    counts = compared.groupBy("table_id").agg(
        *[F.count_if(F.coalesce(F.col("change_type") == kind, F.lit(False))).alias(name)
          for kind, name in (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"))], F.count("new").alias("n_rows"))
    return copies.join(counts, "table_id", "left").fillna(0, counts.columns[1:])


def refresh_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring every deep clone up to date with its source; per clone the changes, its version and its rows afterwards."""
    tables = customer_tables(spark, base_dir)
    refreshed = refresh_deep_clones(tables)
    return refreshed.join(H.highest_versions(H.commits(tables.log)), "table_id").select(
        "table_id", "source_table_id", "version", "inserted", "updated", "deleted", "n_rows")


def recover(tables: ChangeLogTables, moment: datetime, now: datetime) -> DataFrame:
    """Bring all tables to their state at ``moment``: drop later ones, undrop those dropped since, restore the rest.

    Returns ``table_id, outcome, version`` for every table that exists at either time. Tables dropped longer ago than the
    recovery window are ``lost``. History stays: a restore is a new version, and a drop can be undone.
    """
    log = tables.log
    commits = H.commits(log)
    times = effective_times(commits, tables.ops)

    def existing(at: datetime) -> DataFrame:
        held = times.where(F.col("effective_ts") <= ts_lit(at)).groupBy("table_id").agg(F.max("version").alias("version"))
        return held.join(drop_states(log, at).where(~F.col("dropped")), "table_id", "left_semi")

    then, today = existing(moment), existing(now).select("table_id", F.lit(True).alias("exists"))
    highest = H.highest_versions(commits).withColumnRenamed("version", "highest")
    both = then.join(today, "table_id", "full").join(highest, "table_id").join(drop_states(log, now), "table_id")
    outcome = (F.when(F.col("version").isNull(), "removed")
               .when(F.col("exists").isNull(), F.when(F.col("dropped_at") < recovery_cutoff(now), "lost").otherwise("undropped"))
               .when(F.col("version") < F.col("highest"), "restored").otherwise("unchanged"))
    decided = materialize(both.select("table_id", outcome.alias("outcome"), "version", "highest"), "outcomes")
    back = decided.where(F.col("outcome").isin("undropped", "restored") & (F.col("version") < F.col("highest")))
    tables.drop(decided.where("outcome = 'removed'"))
    tables.undrop(decided.where("outcome = 'undropped'"))
    tables.restore(back.select("table_id", F.col("version").alias("restore_version")))
    return decided.select("table_id", "outcome", F.when(~F.col("outcome").isin("removed", "lost"), F.col("version")).alias("version"))


def recover_tables_to_time(spark: SparkSession, base_dir: str, moment: datetime = utc(2024, 12, 20)) -> DataFrame:
    """Recover all tables to one moment; per table what was done, the version it is back at, and its rows as read afterwards."""
    tables = customer_tables(spark, base_dir)
    outcomes = recover(tables, moment, tables.clock())
    counts = tables.current().groupBy("table_id").agg(F.count("*").alias("n"))
    n_rows = F.when(F.col("version").isNotNull(), F.coalesce("n", F.lit(0)))
    return outcomes.join(counts, "table_id", "left").select("table_id", "outcome", "version", n_rows.alias("n_rows"))
