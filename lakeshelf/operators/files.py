"""Data files of versioned tables: replay of the file log and ownership of storage paths.

``file_log`` holds add and remove actions per commit; within one commit a
remove comes before an add of the same path. A path is live at a version when
its last action up to that version is an add. Storage listings are matched to
tables by location prefix through an equi-join on each path's ancestor folders,
never by comparing every path with every location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.functions.columns import interval_micros, minus_micros, ts_lit, MICROS_PER_DAY, MICROS_PER_HOUR

DEFAULT_FILE_RETENTION_MICROS = 168 * MICROS_PER_HOUR
DEFAULT_LOG_RETENTION_MICROS = 30 * MICROS_PER_DAY


def _action_order() -> Column:
    return F.struct(F.col("version"), (F.col("action") == "add").cast("int").alias("is_add"))


def live_files(file_log: DataFrame) -> DataFrame:
    """Files live at each table's highest version, with the attributes of their latest add."""
    latest = (file_log.groupBy("table_id", "path")
              .agg(F.max_by(F.struct("action", "size_bytes", "num_records", "deleted_rows", "min_customer_id",
                                     "max_customer_id", "commit_ts", "version"), _action_order()).alias("f")))
    return latest.where(F.col("f.action") == "add").select("table_id", "path", "f.*").drop("action")


def latest_removes(file_log: DataFrame) -> DataFrame:
    """``table_id, path, removed_ts``: commit time of each path's latest remove."""
    return (file_log.where(F.col("action") == "remove").groupBy("table_id", "path")
            .agg(F.max_by("commit_ts", "version").alias("removed_ts")))


def liveness_intervals(file_log: DataFrame) -> DataFrame:
    """``table_id, path, start_version, end_version``: live for start <= v < end (end NULL: still live)."""
    events = file_log.select("table_id", "path", "version", "action").distinct()
    order = Window.partitionBy("table_id", "path").orderBy(_action_order())
    events = events.withColumn("next_version", F.lead("version").over(order))
    return (events.where(F.col("action") == "add")
            .select("table_id", "path", F.col("version").alias("start_version"),
                    F.col("next_version").alias("end_version"))
            .where(F.col("end_version").isNull() | (F.col("end_version") > F.col("start_version"))))


def is_absolute(path: Column) -> Column:
    return path.startswith("/") | path.contains("://")


def full_path(path: Column, location: Column) -> Column:
    """A file-log path as an absolute path: relative ones sit under the table's location."""
    return F.when(is_absolute(path), path).otherwise(F.concat(F.rtrim(location, F.lit("/")), F.lit("/"), path))


def path_owners(storage: DataFrame, locations: DataFrame) -> DataFrame:
    """Storage paths under a table location: ``storage columns, table_id, location, hidden``.

    ``locations(table_id, location)``. ``hidden`` marks paths with a segment
    below the location that starts with '_' or '.' (logs, markers, temp files).
    Each path is expanded into its ancestor folders and joined on equality.
    """
    parts = F.split(F.col("path"), "/")
    ancestors = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.struct(
            F.array_join(F.slice(parts, 1, i), "/").alias("prefix"),
            F.exists(F.slice(parts, i + 1, F.size(parts) - i),
                     lambda s: F.left(s, F.lit(1)).isin("_", ".")).alias("hidden")))
    expanded = storage.select("*", F.explode(ancestors).alias("a")).select(
        *storage.columns, F.col("a.prefix").alias("prefix"), F.col("a.hidden").alias("hidden"))
    locs = locations.select("table_id", F.rtrim(F.col("location"), F.lit("/")).alias("prefix"), "location").distinct()
    return expanded.join(locs, "prefix").drop("prefix")


def table_retentions(table_log: DataFrame) -> DataFrame:
    """``table_id, file_retention, log_retention`` in microseconds from the latest property values."""
    def latest(key: str, alias: str) -> DataFrame:
        return (table_log.where(F.col("properties").isNotNull())
                .select("table_id", "event_id", F.col("properties").getItem(key).alias("v"))
                .where(F.col("v").isNotNull())
                .groupBy("table_id").agg(F.max_by("v", "event_id").alias(alias)))

    tables = table_log.select("table_id").distinct()
    out = (tables.join(latest("delta.deletedFileRetentionDuration", "file_text"), "table_id", "left")
           .join(latest("delta.logRetentionDuration", "log_text"), "table_id", "left"))
    return out.select("table_id",
                      F.coalesce(interval_micros(F.col("file_text")), F.lit(DEFAULT_FILE_RETENTION_MICROS))
                      .alias("file_retention"),
                      F.coalesce(interval_micros(F.col("log_text")), F.lit(DEFAULT_LOG_RETENTION_MICROS))
                      .alias("log_retention"))


def cutoff(now, retention: Column) -> Column:
    return minus_micros(ts_lit(now), retention)
