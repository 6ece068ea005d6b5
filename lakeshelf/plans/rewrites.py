"""Jobs that change the files of customer tables: deletes, compaction, rollback and vacuum.

Each job stores the tables of the commit logs as files of their own, at their latest version, and goes on from there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.columns import ts_lit, utc
from lakeshelf.operators import history as H
from lakeshelf.session import materialize, work_dir
from lakeshelf.sources import landing as L
from lakeshelf.sources.tables import Inputs
from lakeshelf.tables.filetables import FileTables


def store_tables(spark: SparkSession, base_dir: str) -> FileTables:
    """Every table's current rows as data files, at the highest version in its log."""
    inp = Inputs(spark, base_dir)
    commit_df = H.commits(inp.table_log)
    latest = commit_df.groupBy("table_id").agg(F.max("version").alias("version"), F.max_by("action", "version").alias("action"))
    tables = FileTables(spark, work_dir(spark, "tables"), H.ROW_COLUMNS)
    tables.append(H.current_states(inp.customer_ops, inp.table_log), latest, cluster_by=(H.KEY,))
    return tables


def delete_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table after deleting customers without a sign-up date or with an empty e-mail: only files with such rows are rewritten."""
    tables = store_tables(spark, base_dir)
    tables.delete(F.col("signup_date").isNull() | (F.col("email") == ""))
    return tables.read()


def delete_with_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table after deleting the customers of one country by marking their rows; no data file is written."""
    tables = store_tables(spark, base_dir)
    tables.mark_deleted(F.col("country") == "Germany")
    return tables.read()


def compact_marked_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the files in which a delete marked rows: what was rewritten, and each table's rows afterwards."""
    tables = store_tables(spark, base_dir)
    tables.mark_deleted(F.col("country") == "Germany")
    marked = tables.latest()
    files = materialize(tables.files().where("marks is not null"), "marked-files")
    held = tables.rows_in(files.withColumn("marks", F.lit(None).cast("string"))).groupBy("table_id").agg(F.count("*").alias("held"))
    kept = tables.rows_in(files).groupBy("table_id").agg(F.count("*").alias("rows_kept"))
    tables.compact()
    sizes = files.groupBy("table_id").agg(F.count("*").alias("files_rewritten"), F.sum("size").alias("bytes_rewritten"))
    rows = tables.read().groupBy("table_id").agg(F.count("*").alias("table_rows"))
    counts = sizes.join(held, "table_id").join(kept, "table_id", "left").join(rows, "table_id", "left").fillna(0, ["rows_kept", "table_rows"])
    return counts.join(marked, "table_id").select(
        "table_id", (F.col("version") + 1).alias("version"), "files_rewritten", "bytes_rewritten",
        (F.col("held") - F.col("rows_kept")).alias("rows_dropped"), "rows_kept", "table_rows")


def rollback_bad_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undo a mistaken update and delete on every table; all four versions as a later session reads them."""
    tables = store_tables(spark, base_dir)
    good = materialize(tables.latest(), "good-versions")
    tables.update({"country": F.lit("Germany")}, F.col("country") == "India")
    tables.delete(F.col("country") == "Germany")
    tables.restore(good)

    later = FileTables(spark.newSession(), tables.root, H.ROW_COLUMNS)
    versions = later.versions()
    first = versions.groupBy("table_id").agg(F.min("version").alias("first"))
    steps = versions.join(first, "table_id")
    counts = None
    for step in range(4):
        rows = later.read(steps.where(F.col("version") == F.col("first") + step).select("table_id", "version"))
        found = rows.groupBy("table_id", "version").agg(F.count("*").alias("n_rows"), F.count_if(F.col("country") == "Germany").alias("germany_rows"))
        counts = found if counts is None else counts.unionByName(found)
    return versions.join(counts, ["table_id", "version"], "left").fillna(0, ["n_rows", "germany_rows"]).select(
        "table_id", "version", "action", "n_rows", "germany_rows")


def vacuum_execute(spark: SparkSession, base_dir: str, split_at=utc(2024, 7, 1), country: str = "India") -> DataFrame:
    """Load, delete, load the rest and vacuum a customers table; which of the four versions can still be read, and their rows."""
    files = L.first_arrivals(L.files_under(Inputs(spark, base_dir).landing_files, "/input/", ".csv"))
    rows = L.project_customers(L.csv_rows(files, keep=("path", "first_arrival")), L.KNOWN_COLUMNS, extra=("first_arrival",))
    rows = materialize(rows.withColumn("table_id", F.lit(0).cast("long")), "landed-rows")
    early = F.col("first_arrival") < ts_lit(split_at)

    table = FileTables(spark, work_dir(spark, "vacuumed"), (*L.KNOWN_COLUMNS, L.RESCUE, L.FILE))
    table.append(rows.limit(0), spark.createDataFrame([(0, 0, "CREATE TABLE")], "table_id long, version long, action string"))
    table.append(rows.where(early))
    table.delete(F.col("Country") == country)
    table.append(rows.where(~early))
    table.vacuum()

    found = []
    for version, stage in enumerate(("created", "loaded", "deleted", "extended")):
        target = spark.createDataFrame([(0, version)], "table_id long, version long")
        try:
            found.append((stage, True, table.read(target).count()))
        except AnalysisException as lost:
            if lost.getCondition() != "PATH_NOT_FOUND":
                raise
            found.append((stage, False, None))
    return spark.createDataFrame(found, "stage string, readable boolean, n_rows long")


def versions_with(customer_ops: DataFrame, table_log: DataFrame, customers: DataFrame) -> DataFrame:
    """``table_id, versions``: how many versions of each table held any of ``customers(customer_id)``.

    Only these customers' changes are replayed. Periods in which they were there are first reduced to the longest one from
    each version on, so what is added up has at most a row per version.
    """
    changes = H.change_feed(customer_ops.join(customers, H.KEY, "left_semi"), table_log, include_version_zero=True)
    end = H.highest_versions(H.commits(table_log)).select("table_id", (F.col("version") + 1).alias("end"))
    following = F.lead("version").over(Window.partitionBy("table_id", H.KEY).orderBy("version"))
    periods = (changes.withColumn("until", following).where("change_type != 'delete'").join(end, "table_id")
               .groupBy("table_id", "version").agg(F.max(F.coalesce("until", "end")).alias("until")))
    reached = F.max("until").over(Window.partitionBy("table_id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(F.col("until") - F.greatest("version", F.coalesce("reached", F.lit(0))), F.lit(0))
    return periods.withColumn("reached", reached).groupBy("table_id").agg(F.sum(added).alias("versions"))


def erase_customers(spark: SparkSession, base_dir: str, domain: str = "@mail.example.com") -> DataFrame:
    """Erase everyone who ever had an e-mail address of a partner from all tables, and the files that still hold them."""
    inp = Inputs(spark, base_dir)
    erased = materialize(inp.customer_ops.where(F.lower("email").endswith(domain) & F.col(H.KEY).isNotNull()).select(H.KEY).distinct(), "erased")
    tables = store_tables(spark, base_dir)
    before = materialize(tables.read().groupBy("table_id").agg(F.count("*").alias("before")), "rows-before")
    tables.delete_keys(erased)
    tables.vacuum()
    if tables.stored_rows().join(erased, H.KEY, "left_semi").limit(1).count():
        raise RuntimeError("a file still holds an erased customer")
    left = tables.read().groupBy("table_id").agg(F.count("*").alias("rows_left"))
    lost = versions_with(inp.customer_ops, inp.table_log, erased).withColumnRenamed("versions", "lost_versions")
    counts = inp.table_log.select("table_id").distinct().join(before, "table_id", "left").join(left, "table_id", "left").join(lost, "table_id", "left")
    return counts.fillna(0).select("table_id", (F.col("before") - F.col("rows_left")).alias("erased_rows"), "rows_left", "lost_versions")
