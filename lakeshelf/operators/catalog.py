"""Catalog state derived from the table event log: names, drops and lineage.

Everything here is an aggregate over ``table_log``; "latest" always means the
highest ``event_id`` of a table, which follows commit order even where event
clocks are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.functions.columns import minus_micros, ts_lit, utc, MICROS_PER_DAY

CREATE_ACTIONS = ("CREATE TABLE", "CREATE TABLE AS SELECT", "DEEP CLONE", "SHALLOW CLONE")
COPY_ACTIONS = ("CREATE TABLE AS SELECT", "DEEP CLONE", "SHALLOW CLONE")
END_OF_PERIOD = utc(2025, 1, 1)
RECOVERY_DAYS = 7


def full_name() -> F.Column:
    return F.concat_ws(".", "catalog_name", "schema_name", "table_name")


def latest_events(table_log: DataFrame) -> DataFrame:
    """Each table's latest event: its current name, type and location."""
    latest = (table_log.groupBy("table_id")
              .agg(F.max_by(F.struct("event_id", "event_ts", "catalog_name", "schema_name", "table_name",
                                     "table_type", "location"), "event_id").alias("e"),
                   F.max("event_id").alias("latest_event_id")))
    return latest.select("table_id", "e.*").withColumn("full_name", full_name())


def drop_states(table_log: DataFrame, now=END_OF_PERIOD) -> DataFrame:
    """``table_id, dropped, dropped_at`` for every table: dropped if its latest DROP/UNDROP is a DROP."""
    toggles = (table_log.where(F.col("action").isin("DROP TABLE", "UNDROP TABLE"))
               .where(F.col("event_ts") <= ts_lit(now))
               .groupBy("table_id")
               .agg(F.max_by(F.struct("action", "event_ts"), "event_id").alias("t")))
    tables = table_log.select("table_id").distinct()
    joined = tables.join(toggles, "table_id", "left")
    dropped = F.coalesce(F.col("t.action") == "DROP TABLE", F.lit(False))
    return joined.select("table_id", dropped.alias("dropped"),
                         F.when(dropped, F.col("t.event_ts")).alias("dropped_at"))


def recovery_cutoff(now=END_OF_PERIOD, days: int = RECOVERY_DAYS):
    return minus_micros(ts_lit(now), F.lit(days * MICROS_PER_DAY))


def live_names(table_log: DataFrame) -> DataFrame:
    """``table_full_name, table_name, table_id`` of every name held by a table that is not dropped."""
    creates = (table_log.where(F.col("action").isin(*CREATE_ACTIONS))
               .withColumn("table_full_name", full_name())
               .groupBy("table_full_name")
               .agg(F.max_by(F.struct("table_id", "table_name"), "event_id").alias("h")))
    live = drop_states(table_log).where(~F.col("dropped")).select("table_id")
    return (creates.select("table_full_name", "h.table_name", "h.table_id")
            .join(live, "table_id", "left_semi").select("table_full_name", "table_name", "table_id"))


def existing_tables(table_log: DataFrame) -> DataFrame:
    """Tables not dropped at the end of the period, named by their latest event."""
    return (latest_events(table_log).join(drop_states(table_log).where(~F.col("dropped")), "table_id", "left_semi"))


def copy_edges(table_log: DataFrame, actions=None) -> DataFrame:
    """``table_id, source_table_id, action`` of copy events (clones and CTAS)."""
    edges = table_log.where(F.col("source_table_id").isNotNull())
    if actions is not None:
        edges = edges.where(F.col("action").isin(*actions))
    return edges.select("table_id", "source_table_id", "action", "event_id")
