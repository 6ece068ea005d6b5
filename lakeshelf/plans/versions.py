"""Jobs over versioned customer tables: current state, time travel, diffs and history.

Each job takes the folder holding the input tables and returns a DataFrame;
all the work happens in Spark when the result is evaluated (the small commit
metadata is resolved eagerly, see :mod:`lakeshelf.operators.history`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.columns import ts_lit, utc, utc_day
from lakeshelf.operators import history as H
from lakeshelf.operators.catalog import COPY_ACTIONS, END_OF_PERIOD, drop_states, latest_events, live_names, recovery_cutoff
from lakeshelf.session import materialize, work_dir
from lakeshelf.sources.tables import Inputs
from lakeshelf.tables.changelog import ChangeLogTables

ROW = list(H.ROW_COLUMNS)
VALUES = list(H.VALUE_COLUMNS)


def _states(inp: Inputs, targets: DataFrame) -> DataFrame:
    """States at ``targets(table_id, version)`` as ``table_id, version`` plus row columns."""
    commit_df = H.commits(inp.table_log)
    tagged = targets.select(F.col("table_id").alias("t_table"), F.col("version").alias("t_version"),
                            "table_id", "version")
    rows = H.states_at(inp.customer_ops, commit_df, tagged, ["t_table", "t_version"])
    return rows.select(F.col("t_table").alias("table_id"), F.col("t_version").alias("version"), *ROW)


def apply_commits_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of every versioned table, rebuilt from its commits."""
    inp = Inputs(spark, base_dir)
    return H.current_states(inp.customer_ops, inp.table_log)


def snapshot_as_of_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each table as of half its highest version (rounded down)."""
    inp = Inputs(spark, base_dir)
    commit_df = H.commits(inp.table_log)
    targets = H.highest_versions(commit_df).select("table_id", F.floor(F.col("version") / 2).cast("long")
                                                   .alias("version"))
    H.check_versions_exist(commit_df, targets)
    return _states(inp, targets)


def effective_times(commit_df: DataFrame, customer_ops: DataFrame) -> DataFrame:
    """Time of each version as the latest event time up to it, so skewed clocks never reorder versions.

    A version known only from its row changes takes the time of the versions before it.
    """
    every = H.all_versions(customer_ops, commit_df).select("table_id", "version")
    timed = every.join(commit_df.select("table_id", "version", "event_ts"), ["table_id", "version"], "left")
    highest = H.highest_versions(commit_df).withColumnRenamed("version", "highest")
    upto = Window.partitionBy("table_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return (timed.join(highest, "table_id").where(F.col("version") <= F.col("highest"))
            .select("table_id", "version", F.max("event_ts").over(upto).alias("effective_ts")))


def snapshot_as_of_timestamp(spark: SparkSession, base_dir: str, at=utc(2024, 10, 1)) -> DataFrame:
    """Each table as it was at a point in time; tables created later are absent."""
    inp = Inputs(spark, base_dir)
    commit_df = H.commits(inp.table_log)
    targets = (effective_times(commit_df, inp.customer_ops).where(F.col("effective_ts") <= ts_lit(at))
               .groupBy("table_id").agg(F.max("version").alias("version")))
    return _states(inp, targets)


def restore_to_version(spark: SparkSession, base_dir: str, to_version: int = 1, min_highest: int = 3) -> DataFrame:
    """Restore every table with enough history to an old version, committed as a new version without data."""
    tables = customer_tables(spark, base_dir)
    highest = H.highest_versions(H.commits(tables.log)).where(F.col("version") >= min_highest)
    tables.restore(highest.select("table_id", F.lit(to_version).cast("long").alias("restore_version")))
    return tables.current().join(highest.select("table_id"), "table_id", "left_semi").select("table_id", "version",
                                                                                            *ROW)


def _half_and_highest(inp: Inputs) -> DataFrame:
    """``table_id, customer_id, a, b``: each key's values at half its table's highest version and at the highest, NULL if absent."""
    commit_df = H.commits(inp.table_log)
    highest = H.highest_versions(commit_df)
    both = (highest.select("table_id", F.floor(F.col("version") / 2).cast("long").alias("version"),
                           F.lit("a").alias("side"))
            .unionByName(highest.select("table_id", "version", F.lit("b").alias("side"))))
    tagged = both.select(F.col("table_id").alias("t_table"), "side", "table_id", "version")
    return H.states_at(inp.customer_ops, commit_df, tagged, ["t_table"], sides=("a", "b")).withColumnRenamed("t_table", "table_id")


def version_diff_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys added, removed or changed between half the highest version and the highest."""
    change = (F.when(F.col("a").isNull(), F.lit("insert"))
              .when(F.col("b").isNull(), F.lit("delete"))
              .when(~H.rows_equal("a", "b"), F.lit("update")))
    return (_half_and_highest(Inputs(spark, base_dir)).withColumn("change", change).where("change is not null")
            .select("table_id", H.KEY, "change", *[F.col(f"b.{c}").alias(c) for c in VALUES]))


def version_diff_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows removed and added between half the highest version and the highest.

    A key has one row at most in each version and is part of it, so rows differ where their keys' values do.
    """
    differing = _half_and_highest(Inputs(spark, base_dir)).where(F.col("a").isNull() | F.col("b").isNull() | ~H.rows_equal("a", "b"))
    sides = F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(version).alias("row")) for side, version in (("removed", "a"), ("added", "b"))]))
    return differing.select("table_id", H.KEY, sides).where("row is not null").select("table_id", "side", H.KEY, "row.*")


def change_feed_between_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each version changed relative to the one before, per key."""
    inp = Inputs(spark, base_dir)
    changes = H.change_feed(inp.customer_ops, inp.table_log)
    return changes.where(F.col("version") >= 1).select("table_id", "version", H.KEY, "change_type", *VALUES)


def _counts_per_version(inp: Inputs) -> DataFrame:
    changes = H.change_feed(inp.customer_ops, inp.table_log, include_version_zero=True)
    return (changes.groupBy("table_id", "version")
            .agg(F.count_if(F.col("change_type") == "insert").alias("inserted"),
                 F.count_if(F.col("change_type") == "update").alias("updated"),
                 F.count_if(F.col("change_type") == "delete").alias("deleted")))


def daily_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and UTC day: versions committed and customers inserted, updated and deleted."""
    inp = Inputs(spark, base_dir)
    commit_df = H.commits(inp.table_log)
    counts = _counts_per_version(inp).where(F.col("version") >= 1)
    per_version = commit_df.select("table_id", "version", utc_day(F.col("event_ts")).alias("day")) \
        .join(counts, ["table_id", "version"], "left")
    return (per_version.groupBy("table_id", "day")
            .agg(F.count("*").alias("versions"),
                 F.coalesce(F.sum("inserted"), F.lit(0)).cast("long").alias("inserted"),
                 F.coalesce(F.sum("updated"), F.lit(0)).cast("long").alias("updated"),
                 F.coalesce(F.sum("deleted"), F.lit(0)).cast("long").alias("deleted")))


def table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every table with operation, author and row-change counts, newest first."""
    inp = Inputs(spark, base_dir)
    commit_df = H.commits(inp.table_log)
    counts = _counts_per_version(inp)
    # Running row counts go through every version, including those known only from their changes.
    every = H.all_versions(inp.customer_ops, commit_df).select("table_id", "version")
    upto = Window.partitionBy("table_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    sizes = (every.join(counts, ["table_id", "version"], "left").fillna(0, ["inserted", "updated", "deleted"])
             .withColumn("n_rows", F.sum(F.col("inserted") - F.col("deleted")).over(upto)))
    rows = commit_df.join(sizes, ["table_id", "version"], "left")
    return (rows.select("table_id", "version", "event_ts", "principal", "action", "restore_version",
                        F.col("n_rows").cast("long").alias("n_rows"), F.col("inserted").cast("long").alias("inserted"),
                        F.col("deleted").cast("long").alias("deleted"), F.col("updated").cast("long").alias("updated"))
            .orderBy(F.col("table_id"), F.col("version").desc()))


def most_deleted_customer(customer_ops: DataFrame) -> str | None:
    """The customer with the most delete changes, repeated deliveries counted once; of several the smallest."""
    deletes = customer_ops.where((F.lower("change_type") == "delete") & F.col(H.KEY).isNotNull()).distinct()
    first = deletes.groupBy(H.KEY).count().orderBy(F.desc("count"), H.KEY).first()
    return first and first[0]


def key_history(spark: SparkSession, base_dir: str, customer_id: str | None = None) -> DataFrame:
    """Every change of one customer's record in every table, clones and restores included, with who made it.

    Only this customer's changes are replayed. By default it is the one with the most deletes.
    """
    inp = Inputs(spark, base_dir)
    own = inp.customer_ops.where(F.col(H.KEY) == (customer_id or most_deleted_customer(inp.customer_ops)))
    events = H.commits(inp.table_log).select("table_id", "version", "action", "event_ts", "principal")
    changes = H.change_feed(own, inp.table_log, include_version_zero=True)
    return changes.join(events, ["table_id", "version"], "left").select(
        "table_id", "version", H.KEY, "change_type", "action", "event_ts", "principal", *VALUES)


def last_change_per_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The version since which each current value stands unchanged, and who committed it.

    The last insert of a customer starts all of its values; a later change starts those that it alters. Both are found among
    the changes of one customer in one table, so no state but the last is looked at.
    """
    inp = Inputs(spark, base_dir)
    row = Window.partitionBy("table_id", H.KEY).orderBy("version")
    steps = H.change_feed(inp.customer_ops, inp.table_log, include_version_zero=True).select(
        "table_id", H.KEY, "version", "change_type", *VALUES,
        *[F.lag(c).over(row).alias(f"old_{c}") for c in VALUES])
    starts = {c: (F.col("change_type") == "insert") | ~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in VALUES}
    latest = steps.groupBy("table_id", H.KEY).agg(
        F.max_by("change_type", "version").alias("change_type"),
        *[F.max_by(F.struct(F.col(c).alias("value"), F.col("version")), F.when(starts[c], F.col("version"))).alias(c) for c in VALUES])
    values = latest.where(F.col("change_type") != "delete").select("table_id", H.KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.value").alias("value"), F.col(f"{c}.version").alias("version")) for c in VALUES])))
    events = inp.table_log.select("table_id", "version", "event_ts", "principal", "action")
    return values.join(events, ["table_id", "version"], "left").select(
        "table_id", H.KEY, "column_name", "value", "version", "event_ts", "principal", "action")


def copy_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each copied table and its source have moved apart since the copy."""
    inp = Inputs(spark, base_dir)
    copies = inp.table_log.where((F.col("version") == 0) & F.col("source_table_id").isNotNull() & F.col("action").isin(*COPY_ACTIONS)).select(
        "table_id", "source_table_id", "source_version", "action")
    rows = materialize(H.current_states(inp.customer_ops, inp.table_log).select("table_id", H.KEY, F.struct(*VALUES).alias("row")), "current-rows")
    none = F.lit(None).cast(rows.schema["row"].dataType)
    in_copy = rows.join(copies.select("table_id"), "table_id").select("table_id", H.KEY, F.col("row").alias("c"), none.alias("s"))
    in_source = rows.withColumnRenamed("table_id", "source_table_id").join(copies.select("table_id", "source_table_id"), "source_table_id").select(
        "table_id", H.KEY, none.alias("c"), F.col("row").alias("s"))
    both = in_copy.unionByName(in_source).groupBy("table_id", H.KEY).agg(F.max("c").alias("c"), F.max("s").alias("s"))
    shared, same = F.col("c").isNotNull() & F.col("s").isNotNull(), H.rows_equal("c", "s")
    counts = both.groupBy("table_id").agg(
        F.count_if(shared & same).alias("same_rows"), F.count_if(shared & ~same).alias("changed_rows"),
        F.count_if(F.col("s").isNull()).alias("only_in_copy"), F.count_if(F.col("c").isNull()).alias("only_in_source"))
    latest = H.highest_versions(H.commits(inp.table_log)).toDF("source_table_id", "latest")
    return (copies.join(latest, "source_table_id", "left").join(counts, "table_id", "left").fillna(0, counts.columns[1:])
            .select("table_id", "source_table_id", "action", (F.col("latest") - F.col("source_version")).alias("versions_behind"), *counts.columns[1:]))


def scan_table_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of every live table, by its three-part name."""
    inp = Inputs(spark, base_dir)
    names = live_names(inp.table_log)
    states = H.current_states(inp.customer_ops, inp.table_log)
    return names.join(states, "table_id").select("table_full_name", *ROW)


def scan_table_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of the table at each storage location (the one with the latest event there)."""
    inp = Inputs(spark, base_dir)
    owners = (inp.table_log.groupBy("location").agg(F.max_by("table_id", "event_id").alias("table_id")))
    states = H.current_states(inp.customer_ops, inp.table_log)
    return owners.join(states, "table_id").select("location", *ROW)


def ctas_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save every table's current rows as a new table (version 0, no properties, no clustering)."""
    tables = customer_tables(spark, base_dir)
    copies = tables.copy_tables("ctas")
    return (copies.join(tables.current().drop("version"), "table_id")
            .select("source_table_id", *ROW))


def table_properties(table_log: DataFrame) -> DataFrame:
    """``table_id, properties``: all property maps merged in event order, later values winning."""
    entries = (table_log.where(F.col("properties").isNotNull())
               .select("table_id", "event_id", F.explode("properties").alias("k", "v"))
               .groupBy("table_id", "k").agg(F.max_by("v", "event_id").alias("v")))
    return entries.groupBy("table_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "v")))).alias("properties"))


def cluster_columns(table_log: DataFrame) -> DataFrame:
    """``table_id, cluster_columns`` of each table's latest CLUSTER BY event."""
    return (table_log.where(F.col("action") == "CLUSTER BY")
            .groupBy("table_id").agg(F.max_by("cluster_columns", "event_id").alias("cluster_columns")))


def deep_clone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deep-clone every table; report each clone's rows, carried properties and clustering, and history length."""
    tables = customer_tables(spark, base_dir)
    copies = tables.copy_tables("deep")
    log = tables.log
    counts = tables.current().groupBy("table_id").agg(F.count("*").alias("n_rows"))
    versions = log.where(F.col("version").isNotNull()).groupBy("table_id").agg(F.count("*").alias("history_versions"))
    clusters = log.where(F.col("version") == 0).select("table_id", "cluster_columns")
    out = (copies.join(counts, "table_id", "left").join(table_properties(log), "table_id", "left")
           .join(clusters, "table_id", "left").join(versions, "table_id", "left"))
    return out.select("source_table_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      "properties", "cluster_columns", F.col("history_versions").cast("long"))


def shallow_clone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 0 of every shallow clone: its source's state at the pinned version."""
    inp = Inputs(spark, base_dir)
    clones = (inp.table_log.where((F.col("action") == "SHALLOW CLONE") & F.col("source_table_id").isNotNull())
              .select(F.col("table_id").alias("clone_id"), F.col("source_table_id").alias("table_id"),
                      F.col("source_version").alias("version")))
    commit_df = H.commits(inp.table_log)
    rows = H.states_at(inp.customer_ops, commit_df, clones, ["clone_id"])
    return rows.select(F.col("clone_id").alias("table_id"), *ROW)


def customer_tables(spark: SparkSession, base_dir: str) -> ChangeLogTables:
    """The versioned tables of the input logs, with new versions written under a fresh folder."""
    inp = Inputs(spark, base_dir)
    # The jobs act at the end of the period covered by the logs.
    return ChangeLogTables(spark, work_dir(spark, "tables"), inp.customer_ops, inp.table_log,
                           clock=lambda: END_OF_PERIOD)


def update_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole tables after ``SET country='Germany', city=upper(city) WHERE country='DE'`` (one version each)."""
    tables = customer_tables(spark, base_dir)
    tables.update({"country": F.lit("Germany"), "city": F.upper("city")}, F.col("country") == "DE",
                  "country = 'DE'")
    return tables.current().select("table_id", "version", *ROW)


def undrop_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undrop every table dropped in the recovery window whose name is still free; report rows recovered."""
    tables = customer_tables(spark, base_dir)
    log = tables.log
    drops = drop_states(log)
    latest = latest_events(log)
    recent = (drops.where(F.col("dropped") & (F.col("dropped_at") >= recovery_cutoff()))
              .join(latest.select("table_id", "full_name"), "table_id"))
    holders = (latest.join(drops.where(~F.col("dropped")), "table_id", "left_semi")
               .select(F.col("table_id").alias("other_id"), F.col("full_name").alias("other_name"),
                       F.col("event_ts").alias("other_ts")))
    taken = (recent.join(holders, (F.col("other_name") == F.col("full_name")) & (F.col("other_id") != F.col("table_id"))
                         & (F.col("other_ts") > F.col("dropped_at")))
             .select("table_id").distinct().withColumn("taken", F.lit(True)))
    decided = recent.join(taken, "table_id", "left").select(
        "table_id", "full_name", F.col("taken").isNull().alias("undone"))
    decided = materialize(decided)
    tables.undrop(decided.where("undone").select("table_id"))
    back = drop_states(tables.log).where(~F.col("dropped")).select("table_id")
    counts = (tables.current().join(back, "table_id", "left_semi").groupBy("table_id")
              .agg(F.count("*").alias("n")))
    out = decided.join(counts, "table_id", "left")
    return out.select("table_id", "full_name", "undone",
                      F.when(F.col("undone"), F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("n_rows"))


def table_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns and types of every table with its name, type, location, owner and creation time."""
    inp = Inputs(spark, base_dir)
    latest = latest_events(inp.table_log)
    first = (inp.table_log.where(F.col("version") == 0)
             .groupBy("table_id").agg(F.max_by(F.struct("principal", "event_ts"), "event_id").alias("v0")))
    has_phone = (inp.customer_ops.where(F.col("phone").isNotNull()).select("table_id").distinct()
                 .withColumn("has_phone", F.lit(True)))
    cols = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("col_name")) for i, c in enumerate(ROW)])
    base = (latest.join(first, "table_id", "left").join(has_phone, "table_id", "left")
            .select("*", F.explode(cols).alias("c"))
            .where((F.col("c.col_name") != "phone") | F.col("has_phone").isNotNull()))
    return base.select("table_id", F.col("c.position").alias("position"), F.col("c.col_name").alias("col_name"),
                       F.lit("string").alias("data_type"), "full_name", "table_type", "location",
                       F.col("v0.principal").alias("owner"), F.col("v0.event_ts").alias("created_at"))


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check table_columns.
TABLE_COLUMNS_SQL = """
WITH latest AS (
  SELECT table_id, arg_max(catalog_name || '.' || schema_name || '.' || table_name, event_id) AS full_name,
         arg_max(table_type, event_id) AS table_type, arg_max(location, event_id) AS location
  FROM table_log GROUP BY table_id),
first_version AS (
  SELECT table_id, arg_max(principal, event_id) AS owner, arg_max(event_ts, event_id) AS created_at
  FROM table_log WHERE version = 0 GROUP BY table_id),
with_phone AS (SELECT DISTINCT table_id FROM customer_ops WHERE phone IS NOT NULL),
cols AS (
  SELECT 0 AS position, 'customer_id' AS col_name UNION ALL SELECT 1, 'full_name' UNION ALL SELECT 2, 'email'
  UNION ALL SELECT 3, 'signup_date' UNION ALL SELECT 4, 'city' UNION ALL SELECT 5, 'country'
  UNION ALL SELECT 6, 'phone')
SELECT l.table_id, CAST(c.position AS INTEGER) AS position, c.col_name, 'string' AS data_type, l.full_name,
       l.table_type, l.location, f.owner, f.created_at
FROM latest l JOIN cols c ON c.col_name <> 'phone' OR l.table_id IN (SELECT table_id FROM with_phone)
LEFT JOIN first_version f USING (table_id)
"""
