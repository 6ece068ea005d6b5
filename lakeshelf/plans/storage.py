"""Storage jobs: table detail, compaction, clustering quality, retention, vacuum and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.columns import ts_lit, utc
from lakeshelf.operators.catalog import END_OF_PERIOD, drop_states, latest_events, recovery_cutoff
from lakeshelf.operators.files import (
    cutoff, full_path, is_absolute, latest_removes, live_files, liveness_intervals, path_owners, table_retentions)
from lakeshelf.operators.layout import running_sums
from lakeshelf.plans.catalog import _TOGGLES_AND_LATEST as _CATALOG_STATE
from lakeshelf.plans.versions import cluster_columns, table_properties
from lakeshelf.sources.tables import Inputs


def table_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, bytes, rows, location, properties and clustering of each table's current version."""
    inp = Inputs(spark, base_dir)
    live = live_files(inp.file_log)
    sizes = live.groupBy("table_id").agg(
        F.count("*").alias("num_files"), F.sum("size_bytes").alias("size_bytes"),
        F.sum(F.col("num_records") - F.coalesce("deleted_rows", F.lit(0))).alias("rows"),
        F.count_if(F.col("num_records").isNull()).alias("missing"))
    log = inp.table_log
    versions = (log.where(F.col("version").isNotNull()).groupBy("table_id")
                .agg(F.min_by("event_ts", "version").alias("created_at"), F.max("event_ts").alias("last_modified")))
    out = (latest_events(log).join(sizes, "table_id", "left").join(versions, "table_id", "left")
           .join(table_properties(log), "table_id", "left").join(cluster_columns(log), "table_id", "left"))
    return out.select(
        "table_id", "location", "table_type",
        F.coalesce("num_files", F.lit(0)).cast("long").alias("num_files"),
        F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes"),
        F.when(F.col("missing") > 0, F.lit(None)).otherwise(F.coalesce("rows", F.lit(0))).cast("long")
        .alias("num_rows"),
        "created_at", "last_modified", "properties", "cluster_columns")


def clustering_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping key ranges of each table's live files: pairs that overlap and the deepest overlap.

    Pairs are counted without forming them: a pair does not overlap exactly when
    one file ends before the other starts, so overlapping pairs are all pairs
    minus, for each file, the number of files ending before it starts. A sweep
    over range starts and ends gives the same counts and the depth.
    """
    inp = Inputs(spark, base_dir)
    files = live_files(inp.file_log).where(F.col("min_customer_id").isNotNull() & F.col("max_customer_id").isNotNull())
    # At equal keys a start sorts before an end: ranges are inclusive.
    points = (files.select("table_id", F.col("min_customer_id").alias("k"), F.lit(0).alias("kind"))
              .unionByName(files.select("table_id", F.col("max_customer_id").alias("k"), F.lit(1).alias("kind"))))
    points = points.withColumn("step", F.when(F.col("kind") == 0, 1).otherwise(-1))
    swept = running_sums(points, "table_id", ["k", "kind"], {"ends_so_far": "kind", "depth": "step"})
    per_table = swept.groupBy("table_id").agg(
        F.count_if(F.col("kind") == 0).alias("n"),
        F.sum(F.when(F.col("kind") == 0, F.col("ends_so_far")).otherwise(0)).alias("disjoint"),
        F.max("depth").alias("max_depth"))
    tables = inp.file_log.select("table_id").distinct()
    per_table = tables.join(per_table, "table_id", "left").fillna(0, ["n", "disjoint"])
    n = F.col("n").cast("long")
    return per_table.select("table_id", n.alias("num_files"),
                            (n * (n - 1) / 2 - F.col("disjoint")).cast("long").alias("overlap_pairs"),
                            F.coalesce("max_depth", F.lit(0)).cast("long").alias("max_depth"))


def _owned_storage(inp: Inputs, tables: DataFrame) -> DataFrame:
    """Visible storage files under the locations of ``tables(table_id, location)``."""
    owned = path_owners(inp.storage_files.select("path", "size_bytes", "modification_time"), tables)
    return owned.where(~F.col("hidden")).drop("hidden")


def vacuum_candidates(inp: Inputs, now=END_OF_PERIOD) -> DataFrame:
    """``table_id, path, size_bytes, reason`` of files a vacuum at ``now`` may delete."""
    log = inp.table_log
    tables = latest_events(log).join(drop_states(log, now).where(~F.col("dropped")), "table_id", "left_semi") \
        .select("table_id", "location")
    owned = _owned_storage(inp, tables)
    fl = inp.file_log.join(tables, "table_id").withColumn("full", full_path(F.col("path"), F.col("location")))
    named = fl.select("table_id", F.col("full").alias("path")).distinct().withColumn("named", F.lit(True))
    live = live_files(fl.drop("path").withColumnRenamed("full", "path")).select("table_id", "path") \
        .withColumn("live", F.lit(True))
    removed = latest_removes(fl.drop("path").withColumnRenamed("full", "path"))
    ret = table_retentions(log)
    c = (owned.join(live, ["table_id", "path"], "left").join(named, ["table_id", "path"], "left")
         .join(removed, ["table_id", "path"], "left").join(ret, "table_id", "left"))
    limit = cutoff(now, F.col("file_retention"))
    reason = (F.when(F.col("live").isNotNull(), F.lit(None))
              .when(F.col("removed_ts").isNotNull() & (F.col("removed_ts") < limit), F.lit("expired"))
              .when(F.col("named").isNull() & (F.col("modification_time") < limit), F.lit("untracked")))
    return c.select("table_id", "path", "size_bytes", reason.alias("reason")).where(F.col("reason").isNotNull())


def vacuum_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files a vacuum at the end of the period may delete; the current version stays intact."""
    return vacuum_candidates(Inputs(spark, base_dir))


def readable_versions(spark: SparkSession, base_dir: str, now=END_OF_PERIOD) -> DataFrame:
    """Whether each version stays in the log and keeps its files under the table's retention settings."""
    inp = Inputs(spark, base_dir)
    log = inp.table_log
    ret = table_retentions(log)
    versions = log.where(F.col("version").isNotNull()).select("table_id", "version", "event_ts")
    by_version = Window.partitionBy("table_id").orderBy("version")
    versions = (versions.withColumn("next_ts", F.lead("event_ts").over(by_version))
                .withColumn("highest", F.max("version").over(Window.partitionBy("table_id")))
                .join(ret, "table_id", "left"))
    in_history = (F.col("version") == F.col("highest")) | (F.col("next_ts") >= cutoff(now, F.col("log_retention")))

    # Files gone from the current version whose latest remove is older than the file retention.
    live_now = live_files(inp.file_log).select("table_id", "path")
    gone = (latest_removes(inp.file_log).join(live_now, ["table_id", "path"], "left_anti")
            .join(ret, "table_id").where(F.col("removed_ts") < cutoff(now, F.col("file_retention"))))
    spans = liveness_intervals(inp.file_log).join(gone.select("table_id", "path"), ["table_id", "path"], "left_semi")
    deltas = (spans.select("table_id", F.col("start_version").alias("version"), F.lit(1).alias("d"))
              .unionByName(spans.where(F.col("end_version").isNotNull())
                           .select("table_id", F.col("end_version").alias("version"), F.lit(-1).alias("d")))
              .groupBy("table_id", "version").agg(F.sum("d").alias("d")))
    # Sweep over every version that starts or ends a span as well as the logged ones.
    upto = by_version.rowsBetween(Window.unboundedPreceding, 0)
    points = (deltas.unionByName(versions.select("table_id", "version", F.lit(0).cast("long").alias("d")))
              .groupBy("table_id", "version").agg(F.sum("d").alias("d"))
              .withColumn("missing", F.sum("d").over(upto)).drop("d"))
    versions = versions.join(points, ["table_id", "version"], "left")
    files_kept = F.col("missing") <= 0
    return versions.select("table_id", "version", in_history.alias("in_history"), files_kept.alias("files_kept"),
                           (in_history & files_kept).alias("readable"))


def orphan_files(spark: SparkSession, base_dir: str, old_before=utc(2024, 12, 25)) -> DataFrame:
    """Files under table locations that no commit ever recorded."""
    inp = Inputs(spark, base_dir)
    locations = inp.table_log.select("table_id", "location").distinct()
    owned = _owned_storage(inp, locations)
    named = (inp.file_log.select("table_id", "path").distinct().join(locations, "table_id")
             .select(full_path(F.col("path"), F.col("location")).alias("path")).distinct())
    orphans = owned.join(named, "path", "left_anti")
    return (orphans.groupBy("path").agg(F.min("table_id").alias("table_id"), F.first("size_bytes").alias("size_bytes"),
                                        F.first("modification_time").alias("modification_time"))
            .select("path", "table_id", "size_bytes", "modification_time",
                    (F.col("modification_time") < ts_lit(old_before)).alias("old")))


def stale_shallow_clones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shallow clones whose referenced source files a vacuum of the source would delete."""
    inp = Inputs(spark, base_dir)
    clones = (inp.table_log.where((F.col("version") == 0) & (F.col("action") == "SHALLOW CLONE"))
              .select("table_id", "source_table_id"))
    at_risk = vacuum_candidates(inp).select(F.col("path").alias("path"))
    live = live_files(inp.file_log).where(is_absolute(F.col("path"))).join(clones, "table_id")
    hit = live.join(at_risk, "path", "left_semi")
    return hit.groupBy("table_id", "source_table_id").agg(
        F.count("*").alias("files_at_risk"), F.sum("size_bytes").cast("long").alias("bytes_at_risk"))


def storage_reclaim_by_namespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog and schema: tables, live bytes, bytes a vacuum frees and bytes a purge frees."""
    inp = Inputs(spark, base_dir)
    log = inp.table_log
    latest = latest_events(log)
    drops = drop_states(log)
    tables = latest.join(drops, "table_id").select("table_id", "catalog_name", "schema_name", "location",
                                                   "table_type", "dropped", "dropped_at")
    alive = tables.where(~F.col("dropped"))
    live = live_files(inp.file_log).join(alive.select("table_id"), "table_id", "left_semi") \
        .groupBy("table_id").agg(F.sum("size_bytes").alias("live_bytes"))
    vac = vacuum_candidates(inp).groupBy("table_id").agg(F.sum("size_bytes").alias("vacuum_bytes"))
    purgeable = tables.where(F.col("dropped") & (F.upper("table_type") == "MANAGED")
                             & (F.col("dropped_at") < recovery_cutoff()))
    purge = (path_owners(inp.storage_files.select("path", "size_bytes"), purgeable.select("table_id", "location"))
             .groupBy("table_id").agg(F.sum("size_bytes").alias("purge_bytes")))
    per_table = (tables.join(live, "table_id", "left").join(vac, "table_id", "left").join(purge, "table_id", "left"))
    return (per_table.groupBy("catalog_name", "schema_name")
            .agg(F.count_if(~F.col("dropped")).alias("tables"),
                 F.coalesce(F.sum("live_bytes"), F.lit(0)).cast("long").alias("live_bytes"),
                 F.coalesce(F.sum("vacuum_bytes"), F.lit(0)).cast("long").alias("vacuum_bytes"),
                 F.coalesce(F.sum("purge_bytes"), F.lit(0)).cast("long").alias("purge_bytes"))
            .select("catalog_name", "schema_name", F.col("tables").cast("long"), "live_bytes", "vacuum_bytes",
                    "purge_bytes"))


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check the jobs above.
_LIVE_FILES = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_id, path
                               ORDER BY version DESC, CASE WHEN action = 'add' THEN 1 ELSE 0 END DESC) AS rn
  FROM file_log),
live AS (SELECT * FROM ranked WHERE rn = 1 AND action = 'add')"""

TABLE_DETAIL_SQL = f"""
WITH {_LIVE_FILES},
sizes AS (
  SELECT table_id, count(*) AS num_files, sum(size_bytes) AS size_bytes,
         CASE WHEN count(*) FILTER (WHERE num_records IS NULL) > 0 THEN NULL
              ELSE sum(num_records - coalesce(deleted_rows, 0)) END AS num_rows
  FROM live GROUP BY table_id),
latest AS (
  SELECT table_id, arg_max(location, event_id) AS location, arg_max(table_type, event_id) AS table_type,
         max(event_ts) FILTER (WHERE version = 0) AS created_at,
         max(event_ts) FILTER (WHERE version IS NOT NULL) AS last_modified,
         arg_max(cluster_columns, event_id) FILTER (WHERE action = 'CLUSTER BY') AS cluster_columns
  FROM table_log GROUP BY table_id),
entries AS (
  SELECT table_id, event_id, unnest(map_entries(properties)) AS e FROM table_log WHERE properties IS NOT NULL),
merged AS (SELECT table_id, e.key AS k, arg_max(e.value, event_id) AS v FROM entries GROUP BY table_id, e.key),
props AS (SELECT table_id, map_from_entries(list({{'key': k, 'value': v}} ORDER BY k)) AS properties
          FROM merged GROUP BY table_id)
SELECT l.table_id, l.location, l.table_type, CAST(coalesce(s.num_files, 0) AS BIGINT) AS num_files,
       CAST(coalesce(s.size_bytes, 0) AS BIGINT) AS size_bytes,
       CAST(CASE WHEN s.table_id IS NULL THEN 0 ELSE s.num_rows END AS BIGINT) AS num_rows,
       l.created_at, l.last_modified, p.properties, l.cluster_columns
FROM latest l LEFT JOIN sizes s USING (table_id) LEFT JOIN props p USING (table_id)
"""

CLUSTERING_OVERLAP_REPORT_SQL = f"""
WITH {_LIVE_FILES},
f AS (SELECT table_id, path, min_customer_id AS lo, max_customer_id AS hi FROM live
      WHERE min_customer_id IS NOT NULL AND max_customer_id IS NOT NULL),
tables AS (SELECT DISTINCT table_id FROM file_log),
cnt AS (SELECT table_id, count(*) AS n FROM f GROUP BY table_id),
pairs AS (SELECT a.table_id, count(*) AS n FROM f a JOIN f b
          ON a.table_id = b.table_id AND a.path < b.path AND a.lo <= b.hi AND b.lo <= a.hi GROUP BY a.table_id),
depth AS (SELECT a.table_id, max((SELECT count(*) FROM f b
                                  WHERE b.table_id = a.table_id AND b.lo <= a.lo AND a.lo <= b.hi)) AS d
          FROM f a GROUP BY a.table_id)
SELECT t.table_id, CAST(coalesce(cnt.n, 0) AS BIGINT) AS num_files, CAST(coalesce(pairs.n, 0) AS BIGINT) AS overlap_pairs,
       CAST(coalesce(depth.d, 0) AS BIGINT) AS max_depth
FROM tables t LEFT JOIN cnt USING (table_id) LEFT JOIN pairs USING (table_id) LEFT JOIN depth USING (table_id)
"""

_RETENTION_HOURS = """
texts AS (
  SELECT table_id,
         arg_max(properties['delta.deletedFileRetentionDuration'], event_id)
           FILTER (WHERE properties['delta.deletedFileRetentionDuration'] IS NOT NULL) AS file_txt,
         arg_max(properties['delta.logRetentionDuration'], event_id)
           FILTER (WHERE properties['delta.logRetentionDuration'] IS NOT NULL) AS log_txt
  FROM table_log GROUP BY table_id),
ret AS (
  SELECT table_id,
         coalesce(CASE WHEN regexp_matches(lower(file_txt), '^\\s*interval\\s+\\d+\\s+(day|days|hour|hours)\\s*$')
                       THEN CAST(regexp_extract(file_txt, '(\\d+)', 1) AS BIGINT)
                            * CASE WHEN contains(lower(file_txt), 'day') THEN 24 ELSE 1 END END, 168) AS file_hours,
         coalesce(CASE WHEN regexp_matches(lower(log_txt), '^\\s*interval\\s+\\d+\\s+(day|days|hour|hours)\\s*$')
                       THEN CAST(regexp_extract(log_txt, '(\\d+)', 1) AS BIGINT)
                            * CASE WHEN contains(lower(log_txt), 'day') THEN 24 ELSE 1 END END, 720) AS log_hours
  FROM texts)"""

VACUUM_PLAN_SQL = f"""
WITH toggles AS (
  SELECT table_id, arg_max(action, event_id) AS action
  FROM table_log WHERE action IN ('DROP TABLE', 'UNDROP TABLE') GROUP BY table_id),
tables AS (
  SELECT l.table_id, l.location FROM
    (SELECT table_id, arg_max(location, event_id) AS location FROM table_log GROUP BY table_id) l
  LEFT JOIN toggles t USING (table_id) WHERE t.action IS NULL OR t.action <> 'DROP TABLE'),
{_RETENTION_HOURS},
fl AS (SELECT f.*, CASE WHEN starts_with(f.path, '/') OR contains(f.path, '://') THEN f.path
                        ELSE t.location || '/' || f.path END AS fullpath
       FROM file_log f JOIN tables t USING (table_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_id, fullpath
                                        ORDER BY version DESC, CASE WHEN action = 'add' THEN 1 ELSE 0 END DESC) AS rn
           FROM fl),
live AS (SELECT table_id, fullpath FROM ranked WHERE rn = 1 AND action = 'add'),
removed AS (SELECT table_id, fullpath, arg_max(commit_ts, version) AS removed_ts FROM fl WHERE action = 'remove'
            GROUP BY table_id, fullpath),
named AS (SELECT DISTINCT table_id, fullpath FROM fl),
owned AS (SELECT s.path, s.size_bytes, s.modification_time, t.table_id FROM storage_files s JOIN tables t
          ON starts_with(s.path, t.location || '/')
          WHERE NOT regexp_matches(substr(s.path, length(t.location) + 2), '(^|/)[_.]')),
classified AS (
  SELECT o.table_id, o.path, o.size_bytes,
         CASE WHEN lv.fullpath IS NOT NULL THEN NULL
              WHEN r.removed_ts IS NOT NULL
                   AND r.removed_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' - ret.file_hours * INTERVAL 1 HOUR
                THEN 'expired'
              WHEN n.fullpath IS NULL
                   AND o.modification_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' - ret.file_hours * INTERVAL 1 HOUR
                THEN 'untracked' END AS reason
  FROM owned o JOIN ret USING (table_id)
  LEFT JOIN live lv ON lv.table_id = o.table_id AND lv.fullpath = o.path
  LEFT JOIN removed r ON r.table_id = o.table_id AND r.fullpath = o.path
  LEFT JOIN named n ON n.table_id = o.table_id AND n.fullpath = o.path)
SELECT table_id, path, size_bytes, reason FROM classified WHERE reason IS NOT NULL
"""

READABLE_VERSIONS_SQL = f"""
WITH {_RETENTION_HOURS},
vers AS (SELECT table_id, version, event_ts,
                lead(event_ts) OVER (PARTITION BY table_id ORDER BY version) AS next_ts,
                max(version) OVER (PARTITION BY table_id) AS highest
         FROM table_log WHERE version IS NOT NULL),
acts AS (SELECT DISTINCT table_id, path, version, action FROM file_log),
state AS (SELECT v.table_id, v.version, a.path,
                 arg_max(a.action, a.version * 2 + CASE WHEN a.action = 'add' THEN 1 ELSE 0 END) AS last_action
          FROM vers v JOIN acts a ON a.table_id = v.table_id AND a.version <= v.version
          GROUP BY v.table_id, v.version, a.path),
live_at AS (SELECT table_id, version, path FROM state WHERE last_action = 'add'),
now_state AS (SELECT table_id, path,
                     arg_max(action, version * 2 + CASE WHEN action = 'add' THEN 1 ELSE 0 END) AS last_action
              FROM acts GROUP BY table_id, path),
removed AS (SELECT table_id, path, arg_max(commit_ts, version) AS removed_ts FROM file_log WHERE action = 'remove'
            GROUP BY table_id, path),
bad AS (SELECT DISTINCT l.table_id, l.version FROM live_at l
        JOIN now_state n USING (table_id, path) JOIN removed r USING (table_id, path) JOIN ret USING (table_id)
        WHERE n.last_action <> 'add'
          AND r.removed_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' - ret.file_hours * INTERVAL 1 HOUR)
SELECT v.table_id, v.version,
       coalesce(v.version = v.highest
                OR v.next_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - ret.log_hours * INTERVAL 1 HOUR, false)
         AS in_history,
       b.table_id IS NULL AS files_kept,
       coalesce(v.version = v.highest
                OR v.next_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - ret.log_hours * INTERVAL 1 HOUR, false)
         AND b.table_id IS NULL AS readable
FROM vers v JOIN ret USING (table_id) LEFT JOIN bad b USING (table_id, version)
"""

ORPHAN_FILES_SQL = """
WITH locs AS (SELECT DISTINCT table_id, location FROM table_log),
owned AS (SELECT s.path, l.table_id, s.size_bytes, s.modification_time FROM storage_files s JOIN locs l
          ON starts_with(s.path, l.location || '/')
          WHERE NOT regexp_matches(substr(s.path, length(l.location) + 2), '(^|/)[_.]')),
named AS (SELECT DISTINCT CASE WHEN starts_with(f.path, '/') OR contains(f.path, '://') THEN f.path
                               ELSE l.location || '/' || f.path END AS path
          FROM file_log f JOIN locs l USING (table_id))
SELECT o.path, min(o.table_id) AS table_id, any_value(o.size_bytes) AS size_bytes,
       any_value(o.modification_time) AS modification_time,
       any_value(o.modification_time) < TIMESTAMPTZ '2024-12-25 00:00:00+00' AS old
FROM owned o WHERE o.path NOT IN (SELECT path FROM named) GROUP BY o.path
"""

STALE_SHALLOW_CLONES_SQL = f"""
WITH deletable AS ({VACUUM_PLAN_SQL}),
{_LIVE_FILES},
clones AS (SELECT table_id, source_table_id FROM table_log WHERE version = 0 AND action = 'SHALLOW CLONE')
SELECT c.table_id, c.source_table_id, count(*) AS files_at_risk, CAST(sum(l.size_bytes) AS BIGINT) AS bytes_at_risk
FROM live l JOIN clones c USING (table_id)
WHERE (starts_with(l.path, '/') OR contains(l.path, '://')) AND l.path IN (SELECT path FROM deletable)
GROUP BY c.table_id, c.source_table_id
"""

STORAGE_RECLAIM_BY_NAMESPACE_SQL = f"""
WITH deletable AS ({VACUUM_PLAN_SQL}),
{_LIVE_FILES},
{_CATALOG_STATE.replace(chr(10) + "live AS (", chr(10) + "live_tables AS (")},
tables AS (SELECT l.*, coalesce(t.action = 'DROP TABLE', false) AS dropped,
                  CASE WHEN t.action = 'DROP TABLE' THEN t.ts END AS dropped_at
           FROM latest l LEFT JOIN toggles t USING (table_id)),
live_bytes AS (SELECT table_id, sum(size_bytes) AS b FROM live GROUP BY table_id),
vacuum_bytes AS (SELECT table_id, sum(size_bytes) AS b FROM deletable GROUP BY table_id),
purge_bytes AS (SELECT t.table_id, sum(s.size_bytes) AS b FROM tables t JOIN storage_files s
                ON starts_with(s.path, t.location || '/')
                WHERE t.dropped AND upper(t.table_type) = 'MANAGED'
                  AND t.dropped_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 7 DAY
                GROUP BY t.table_id)
SELECT catalog_name, schema_name, count(*) FILTER (WHERE NOT dropped) AS tables,
       CAST(coalesce(sum(CASE WHEN NOT dropped THEN lb.b END), 0) AS BIGINT) AS live_bytes,
       CAST(coalesce(sum(vb.b), 0) AS BIGINT) AS vacuum_bytes,
       CAST(coalesce(sum(pb.b), 0) AS BIGINT) AS purge_bytes
FROM tables LEFT JOIN live_bytes lb USING (table_id) LEFT JOIN vacuum_bytes vb USING (table_id)
LEFT JOIN purge_bytes pb USING (table_id)
GROUP BY catalog_name, schema_name
"""
