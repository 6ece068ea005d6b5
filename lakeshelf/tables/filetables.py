"""Tables kept as Parquet files of their own, with a log of the files that each version uses.

Layout under the folder of a set of tables::

    data/batch=<id>/table_id=<id>/part-*.parquet   rows; a file holds one table's rows and never changes
    marks/<id>/part-*.parquet                      positions of deleted rows: file and row number
    log/<n>/part-*.parquet                         one commit: a row per new version, and one per file it takes or drops

A delete or update finds the files with matching rows and writes those anew; a delete by markers only notes the rows'
positions; a restore takes up an old list of files. Rows are written before the log entry, which is the commit, so a job
that dies in between leaves files that no version names. Every version stays readable, in later sessions too, until a
vacuum deletes files that only old versions use. Then reading such a version fails as a whole, as one of its files is
missing. One writer at a time: a second one finds its commit's place taken and fails.

Only names of files pass through Spark's driver, as they do in any scan of these files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.layout import clustered
from lakeshelf.session import materialize
from lakeshelf.tables.store import _fs, exists, list_dirs

LOG = "table_id long, version long, action string, path string, size long, marks string, in_use boolean"
FILE = ["table_id", "path", "size", "marks"]


def _relative(path: str) -> Column:
    """A data file's path below the data folder: batch, table and name."""
    return F.substring_index(path, "/", -3)


class FileTables:
    """A set of tables with the same text columns; see the module's description."""

    def __init__(self, spark: SparkSession, root: str, columns: tuple[str, ...]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = list(columns)
        self._own_batches: set[str] = set()

    # -- what a version consists of ------------------------------------------------------------------
    def _commits(self) -> list[str]:
        return sorted(d for d in list_dirs(self.spark, f"{self.root}/log") if exists(self.spark, f"{self.root}/log/{d}/_SUCCESS"))

    def log(self) -> DataFrame:
        """Committed rows: those without a path name a version and the action that made it, the others its changes of files."""
        paths = [f"{self.root}/log/{commit}" for commit in self._commits()]
        return self.spark.read.schema(LOG).parquet(*paths) if paths else self.spark.createDataFrame([], LOG)

    def versions(self) -> DataFrame:
        """``table_id, version, action`` of every version."""
        return self.log().where("path is null").select("table_id", "version", "action")

    def latest(self) -> DataFrame:
        """``table_id, version``: each table's highest version."""
        return self.versions().groupBy("table_id").agg(F.max("version").alias("version"))

    def files(self, targets: DataFrame | None = None) -> DataFrame:
        """``table_id, path, size, marks`` of the files at ``targets(table_id, version)``, by default the latest versions."""
        upto = (targets if targets is not None else self.latest()).select("table_id", F.col("version").alias("upto"))
        changes = self.log().where("path is not null").join(upto, "table_id").where("version <= upto")
        last = F.max_by(F.struct("in_use", "size", "marks"), "version").alias("last")
        return changes.groupBy("table_id", "path").agg(last).where("last.in_use").select("table_id", "path", "last.size", "last.marks")

    # -- reads ---------------------------------------------------------------------------------------
    def read(self, targets: DataFrame | None = None) -> DataFrame:
        """``table_id, version`` and the rows at ``targets(table_id, version)``, one version a table, by default the latest."""
        targets = targets if targets is not None else self.latest()
        return self.rows_in(self.files(targets)).join(targets.select("table_id", "version"), "table_id").select("table_id", "version", *self.columns)

    def rows_in(self, files: DataFrame) -> DataFrame:
        """Rows of some files without those marked as deleted, with ``path`` and ``row``, their place."""
        files = materialize(files, "file-list")
        whole = self._scan(files.where("marks is null"))
        marked = files.where("marks is not null")
        batches = [row["marks"] for row in marked.select("marks").distinct().collect()]
        if not batches:
            return whole
        return whole.unionByName(self._scan(marked).join(self._marks(marked, batches), ["path", "row"], "left_anti"))

    def _scan(self, files: DataFrame) -> DataFrame:
        columns = ", ".join(f"`{c}` string" for c in self.columns)
        paths = [f"{self.root}/data/{row['path']}" for row in files.select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], f"table_id long, {columns}, path string, row long")
        found = self.spark.read.schema(f"{columns}, batch string, table_id long").option("basePath", f"{self.root}/data").parquet(*paths)
        return found.select("table_id", *self.columns, _relative("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))

    def _marks(self, files: DataFrame, batches: list[str]) -> DataFrame:
        """Positions of the rows that these files' own markers name: ``path, row``."""
        read = [self.spark.read.schema("path string, row long").parquet(f"{self.root}/marks/{b}").withColumn("marks", F.lit(b)) for b in batches]
        return reduce(DataFrame.unionByName, read).join(files.select("path", "marks"), ["path", "marks"], "left_semi").select("path", "row")

    # -- writes --------------------------------------------------------------------------------------
    def _write(self, rows: DataFrame) -> DataFrame:
        """Write rows as new files and list these like :meth:`files`."""
        batch = uuid.uuid4().hex
        self._own_batches.add(batch)
        rows.select("table_id", *self.columns, F.lit(batch).alias("batch")).write.mode("append").partitionBy("batch", "table_id").parquet(f"{self.root}/data")
        return self._list(batch)

    def _list(self, batch: str) -> DataFrame:
        folder = f"{self.root}/data/batch={batch}"
        if not exists(self.spark, folder):  # there were no rows
            return self.spark.createDataFrame([], "table_id long, path string, size long, marks string")
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        return listed.select(F.regexp_extract("path", r"/table_id=(-?\d+)/[^/]*$", 1).cast("long").alias("table_id"), _relative("path").alias("path"),
                             F.col("length").alias("size"), F.lit(None).cast("string").alias("marks"))

    def _commit(self, versions: DataFrame, taken: DataFrame, dropped: DataFrame | None = None) -> None:
        """Commit ``versions(table_id, version, action)`` with the files that they take and drop."""
        changes = taken.select(*FILE, F.lit(True).alias("in_use"))
        if dropped is not None:
            changes = changes.unionByName(dropped.select(*FILE, F.lit(False).alias("in_use")))
        rows = versions.unionByName(changes.join(versions, "table_id"), allowMissingColumns=True)
        rows.select(*[c.split()[0] for c in LOG.split(", ")]).write.parquet(f"{self.root}/log/{len(self._commits()):010d}")

    def _next(self, action: str) -> DataFrame:
        return self.latest().select("table_id", (F.col("version") + 1).alias("version"), F.lit(action).alias("action"))

    def append(self, rows: DataFrame, versions: DataFrame | None = None, action: str = "WRITE", cluster_by: tuple[str, ...] = ()) -> None:
        """Add ``rows`` (``table_id`` and the columns) as new files, with disjoint ranges of ``cluster_by`` if given.

        ``versions(table_id, version, action)`` starts tables at versions of their own; without it every table gets its next.
        """
        rows = clustered(rows, list(cluster_by), ["table_id"]) if cluster_by else rows
        self._commit(versions if versions is not None else self._next(action), self._write(rows))

    def _touched(self, pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Files of the latest versions that hold a row that ``pick`` takes from all rows."""
        files = materialize(self.files(), "files")
        hits = pick(self.rows_in(files)).select("path").distinct()
        return materialize(files.join(hits, "path", "left_semi").select(FILE), "touched-files")

    def delete(self, predicate: Column) -> None:
        """Delete rows for which ``predicate`` is true (an unknown one keeps the row) by writing anew the files that hold any."""
        self._rewrite(self._touched(lambda rows: rows.where(predicate)), "DELETE", lambda rows: rows.where(~F.coalesce(predicate, F.lit(False))))

    def delete_keys(self, keys: DataFrame) -> None:
        """Delete rows, in all tables, whose values are in ``keys`` (one or more of the columns); nulls are in no list."""
        self._rewrite(self._touched(lambda rows: rows.join(keys, keys.columns, "left_semi")), "DELETE",
                      lambda rows: rows.join(keys, keys.columns, "left_anti"))

    def update(self, assignments: dict[str, Column], predicate: Column) -> None:
        """Set columns of the rows for which ``predicate`` is true, every assignment seeing the old values."""
        hit = F.coalesce(predicate, F.lit(False))
        values = [F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in self.columns]
        self._rewrite(self._touched(lambda rows: rows.where(predicate)), "UPDATE", lambda rows: rows.select("table_id", *values))

    def compact(self) -> None:
        """Write files with marked rows anew without these rows; the tables' contents stay as they are."""
        self._rewrite(materialize(self.files().where("marks is not null"), "touched-files"), "OPTIMIZE", lambda rows: rows)

    def _rewrite(self, touched: DataFrame, action: str, change: Callable[[DataFrame], DataFrame]) -> None:
        self._commit(self._next(action), self._write(change(self.rows_in(touched))), touched)

    def mark_deleted(self, predicate: Column) -> None:
        """Delete rows for which ``predicate`` is true by noting where they are; no data file is written."""
        touched, batch = self._touched(lambda rows: rows.where(predicate)), uuid.uuid4().hex
        places = self.rows_in(touched).where(predicate).select("path", "row")
        earlier = touched.where("marks is not null")
        batches = [row["marks"] for row in earlier.select("marks").distinct().collect()]
        if batches:
            places = places.unionByName(self._marks(earlier, batches))
        places.write.parquet(f"{self.root}/marks/{batch}")
        self._commit(self._next("DELETE"), touched.withColumn("marks", F.lit(batch)))

    def restore(self, targets: DataFrame) -> None:
        """Make the files of ``targets(table_id, version)`` current again as a new version of these tables."""
        old = materialize(self.files(targets), "files")
        current = self.files().join(targets, "table_id", "left_semi")
        self._commit(self._next("RESTORE").join(targets.select("table_id"), "table_id", "left_semi"), old, current.join(old, ["table_id", "path"], "left_anti"))

    def stored_rows(self) -> DataFrame:
        """All rows in the data files that lie there, whether a version uses them or not."""
        if not exists(self.spark, f"{self.root}/data"):
            return self.spark.createDataFrame([], ", ".join(f"`{c}` string" for c in self.columns))
        return self.spark.read.schema(", ".join(f"`{c}` string" for c in self.columns)).parquet(f"{self.root}/data").select(*self.columns)

    def vacuum(self) -> int:
        """Delete the data files that no latest version uses, and return how many there were.

        Only files that were written through this object are deleted; what other sessions wrote stays for them to clear.
        """
        if not self._own_batches:
            return 0
        listed = reduce(DataFrame.unionByName, [self._list(batch) for batch in sorted(self._own_batches)])
        stale = [row["path"] for row in listed.join(self.files(), "path", "left_anti").select("path").collect()]
        for path in stale:
            fs, file = _fs(self.spark, f"{self.root}/data/{path}")
            fs.delete(file, False)
        return len(stale)
