"""Governed reads: group membership, row filters, column masks and exposure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.columns import matches_wildcard, normalized_name
from lakeshelf.operators import governance as G
from lakeshelf.operators import history as H
from lakeshelf.operators.catalog import copy_edges, latest_events, live_names
from lakeshelf.operators.graph import closure
from lakeshelf.session import materialize
from lakeshelf.sources.tables import Inputs

ROW = list(H.ROW_COLUMNS)


def effective_group_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's and service principal's groups, nested groups included."""
    return G.principal_groups(Inputs(spark, base_dir).memberships)


def _reader(principal: str) -> F.Column:
    return normalized_name(F.lit(principal))


def _live_tables(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    names = live_names(inp.table_log)
    rows = names.join(H.current_states(inp.customer_ops, inp.table_log), "table_id").select(
        F.col("table_full_name").alias("table_key"), *ROW)
    tables = names.select(F.col("table_full_name").alias("table_key"), "table_name")
    return tables, rows


def _governed(inp: Inputs, tables: DataFrame, rows: DataFrame, principal: str, mask: bool, filt: bool) -> DataFrame:
    readers = inp.spark.range(1).select(_reader(principal).alias("principal"))
    groups = G.principal_groups(inp.memberships)
    access = G.access_by_table(inp.access_rules, tables, readers, groups).drop("principal")
    joined = rows.join(access, "table_key")
    if filt:
        joined = joined.where(G.visible())
    cols = G.masked_columns(ROW) if mask else [F.col(c) for c in ROW]
    return joined.select("table_key", *cols)


def row_filter_read(spark: SparkSession, base_dir: str, principal: str = "dara.mensah@example.org") -> DataFrame:
    """Live tables as one user sees them under row filters; values unmasked."""
    inp = Inputs(spark, base_dir)
    tables, rows = _live_tables(inp)
    out = _governed(inp, tables, rows, principal, mask=False, filt=True)
    return out.withColumnRenamed("table_key", "table_full_name")


def column_mask_read(spark: SparkSession, base_dir: str, principal: str = "ana.voss@example.org") -> DataFrame:
    """Live tables as one user sees them under column masks; all rows."""
    inp = Inputs(spark, base_dir)
    tables, rows = _live_tables(inp)
    out = _governed(inp, tables, rows, principal, mask=True, filt=False)
    return out.withColumnRenamed("table_key", "table_full_name")


def governed_snapshot_read(spark: SparkSession, base_dir: str, principal: str = "hana.ruiz@example.org") -> DataFrame:
    """Past versions (half the highest) read with today's filters, then masks."""
    inp = Inputs(spark, base_dir)
    commit_df = H.commits(inp.table_log)
    targets = H.highest_versions(commit_df).select(
        F.col("table_id").alias("table_key"), "table_id", F.floor(F.col("version") / 2).cast("long").alias("version"))
    rows = H.states_at(inp.customer_ops, commit_df, targets, ["table_key"])
    tables = latest_events(inp.table_log).select(F.col("table_id").alias("table_key"), "table_name")
    out = _governed(inp, tables, rows, principal, mask=True, filt=True)
    return out.withColumnRenamed("table_key", "table_id")


def pii_exposure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per principal and live table: rows visible and which personal-data columns are in clear.

    Rows are first counted per table and filter value, so the expansion to
    every principal works on those counts, not on the rows.
    """
    inp = Inputs(spark, base_dir)
    tables, rows = _live_tables(inp)
    readers = G.all_principals(inp.memberships)
    groups = G.principal_groups(inp.memberships)
    access = G.access_by_table(inp.access_rules, tables, readers, groups)
    tested = G.filter_columns(inp.access_rules)
    counts = rows.groupBy("table_key", *tested).agg(F.count("*").alias("n"))
    per_reader = access.join(counts, "table_key", "left")
    seen = F.when(F.col("n").isNotNull() & G.visible(tested), F.col("n")).otherwise(F.lit(0))
    clear = F.array_compact(F.array(*[F.when(~F.col(f"masked_{c}"), F.lit(c)) for c in sorted(G.MASKABLE)]))
    out = per_reader.groupBy("principal", "table_key").agg(
        F.sum(seen).cast("long").alias("visible_rows"), F.first(clear).alias("clear_columns"))
    return out.select("principal", F.col("table_key").alias("table_full_name"), "visible_rows", "clear_columns")


def policy_function(spark: SparkSession, base_dir: str, extra_principal: str = "unknown_user@example.org") -> DataFrame:
    """The row-visibility function evaluated for every principal, live table and country value."""
    inp = Inputs(spark, base_dir)
    tables, rows = _live_tables(inp)
    readers = G.all_principals(inp.memberships).unionByName(
        spark.range(1).select(_reader(extra_principal).alias("principal"))).distinct()
    groups = G.principal_groups(inp.memberships)
    access = G.access_by_table(inp.access_rules, tables, readers, groups)
    values = rows.select("table_key", "country").distinct()
    out = access.join(values, "table_key")
    return out.select("principal", F.col("table_key").alias("table_full_name"), "country",
                      G.visible(["country"]).alias("visible"))


def masks_lost_in_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that a person sees in clear in a copied table although they are masked for them in a table it comes from."""
    inp = Inputs(spark, base_dir)
    names = latest_events(inp.table_log).select("table_id", "table_name")
    rules = inp.access_rules.where(F.lower(F.trim("rule_kind")) == "column_mask").select(
        "table_pattern", normalized_name(F.col("column_name")).alias("column_name"), normalized_name(F.col("group_name")).alias("group_name"))
    applied = names.join(rules, matches_wildcard(F.col("table_name"), F.col("table_pattern"))).select("table_id", "column_name", "group_name")
    clear = applied.join(G.principal_groups(inp.memberships), "group_name").select("table_id", "column_name", "principal")
    people = G.all_principals(inp.memberships)  # a table of fixed size, like the rules
    masked = materialize(applied.select("table_id", "column_name").distinct().join(people).join(
        clear, ["table_id", "column_name", "principal"], "left_anti"), "masked-columns")
    edges = copy_edges(inp.table_log).select(F.col("table_id").alias("src"), F.col("source_table_id").alias("dst"))
    ancestors = closure(edges).select(F.col("node").alias("table_id"), F.col("reached").alias("ancestor_table_id"))
    return (ancestors.join(masked.withColumnRenamed("table_id", "ancestor_table_id"), "ancestor_table_id")
            .join(masked, ["table_id", "column_name", "principal"], "left_anti")
            .select("table_id", "ancestor_table_id", "principal", "column_name"))


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
MASKS_LOST_IN_COPIES_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT lower(trim(principal)) AS p, lower(trim(group_name)) AS g, lower(trim(member_type)) AS t FROM memberships),
principals AS (SELECT DISTINCT p FROM m WHERE t IN ('user', 'service_principal')),
reach(p, g) AS (SELECT m.p, m.g FROM m JOIN principals USING (p) UNION SELECT r.p, m.g FROM reach r JOIN m ON m.p = r.g),
edges AS (SELECT DISTINCT table_id, source_table_id FROM table_log WHERE source_table_id IS NOT NULL),
ancestors(t, a) AS (SELECT * FROM edges UNION SELECT x.t, e.source_table_id FROM ancestors x JOIN edges e ON e.table_id = x.a),
names AS (SELECT table_id, arg_max(table_name, event_id) AS name FROM table_log GROUP BY table_id),
rules AS (SELECT table_id, lower(trim(column_name)) AS col, lower(trim(group_name)) AS g FROM names JOIN access_rules
          ON lower(trim(rule_kind)) = 'column_mask'
             AND name ILIKE replace(replace(replace(table_pattern, '%', '!%'), '_', '!_'), '*', '%') ESCAPE '!'),
masked AS (SELECT DISTINCT table_id, col, p FROM rules, principals
           EXCEPT SELECT table_id, col, p FROM rules JOIN reach USING (g))
SELECT t AS table_id, a AS ancestor_table_id, p AS principal, col AS column_name FROM ancestors JOIN masked ON table_id = a
WHERE t <> a AND NOT EXISTS (SELECT 1 FROM masked c WHERE c.table_id = t AND c.col = masked.col AND c.p = masked.p)
"""

EFFECTIVE_GROUP_MEMBERSHIP_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT lower(trim(principal)) AS p, lower(trim(group_name)) AS g, lower(trim(member_type)) AS t
  FROM memberships),
principals AS (SELECT DISTINCT p FROM m WHERE t IN ('user', 'service_principal')),
reach(principal, group_name) AS (
  SELECT m.p, m.g FROM m JOIN principals USING (p)
  UNION
  SELECT r.principal, m.g FROM reach r JOIN m ON m.p = r.group_name)
SELECT DISTINCT principal, group_name FROM reach WHERE principal <> group_name
"""
