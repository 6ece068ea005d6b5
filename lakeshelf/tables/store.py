"""A versioned Parquet table made of immutable loads, committed by history rows.

Layout under the table folder::

    data/load-<id>/part-*.parquet        rows of one committed load
    data/_pending-<id>/                  rows written but not yet committed (hidden from readers)
    _history/v<version>/part-*.parquet   one row per version: the commit record
    _loaded/load-<id>/part-*.parquet     source paths a load took (exactly-once bookkeeping)
    _schemas/v<n>/part-*.parquet         stored schema versions of a drifting ingest

A write puts its rows in a hidden pending folder, then appends the history row
(the commit point), then renames the folder into view. A job that dies before
the history row leaves only a hidden folder and no trace in ``_loaded``, so its
source files count as not loaded and the next run takes them again. A job that
dies after the history row is rolled forward by the next writer. Readers list
only visible folders, so a plain Parquet scan of ``data/`` (with the stored
schema) is the current table and later sessions see fresh data.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("n_files", T.LongType()),
    T.StructField("n_rows", T.LongType()),
])

SCHEMA_VERSION_SCHEMA = T.StructType([
    T.StructField("schema_version", T.IntegerType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("added", T.ArrayType(T.StringType())),
    T.StructField("first_file", T.StringType()),
])


class SchemaMismatch(Exception):
    """An append brings columns the table does not have and schema merging is off."""


class InterruptedWrite(Exception):
    """A write stopped after its data and before its commit (used to exercise recovery)."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def has_data_files(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(s.isFile() and not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)):
        raise IOError(f"could not rename {src} to {dst}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


class LoadTable:
    """A table of string columns built from committed loads; see the module doc for the layout."""

    def __init__(self, spark: SparkSession, root: str, clock=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock or (lambda: datetime.now(timezone.utc))
        self._history_rows: list | None = None
        self._schema_rows: list | None = None

    # -- metadata ---------------------------------------------------------------------------------
    @property
    def data_dir(self) -> str:
        return f"{self.root}/data"

    def _history_dirs(self) -> list[str]:
        base = f"{self.root}/_history"
        return sorted(d for d in list_dirs(self.spark, base) if d.startswith("v")
                      and has_data_files(self.spark, f"{base}/{d}"))

    def exists(self) -> bool:
        return bool(self._history_dirs())

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        dirs = self._history_dirs()
        if not dirs:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        paths = [f"{self.root}/_history/{d}" for d in dirs]
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(*paths).orderBy(F.col("version").desc())

    def _versions(self) -> list:
        """History rows (small: one per commit) for planning reads and writes; re-read after each commit."""
        if self._history_rows is None:
            self._history_rows = sorted(self.history().collect(), key=lambda r: r["version"])
        return self._history_rows

    def latest_version(self) -> int:
        dirs = self._history_dirs()
        return int(dirs[-1][1:]) if dirs else -1

    def columns(self, version: int | None = None) -> list[str]:
        rows = self._versions()
        if version is not None:
            rows = [r for r in rows if r["version"] <= version]
        if not rows:
            raise ValueError(f"table {self.root} has no version {version}")
        return list(rows[-1]["columns"] or [])

    def _commit(self, operation: str, load_id: str | None, columns: list[str], n_files: int, n_rows: int) -> int:
        version = self.latest_version() + 1
        row = (version, self.clock(), operation, load_id, columns, n_files, n_rows)
        target = f"{self.root}/_history/v{version:020d}"
        if has_data_files(self.spark, target):
            raise RuntimeError(f"version {version} of {self.root} was committed by another writer")
        self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(target)
        self._history_rows = None
        return version

    # -- writes ------------------------------------------------------------------------------------
    def create(self, columns: list[str] | None, operation: str = "CREATE TABLE") -> bool:
        """Create the table (``columns=None`` or empty: no columns until the first load). No-op if it exists."""
        if self.exists():
            return False
        mkdirs(self.spark, self.data_dir)
        self._commit(operation, None, list(columns or []), 0, 0)
        return True

    def _roll_forward(self) -> None:
        committed = {r["load_id"] for r in self._versions() if r["load_id"]}
        for d in list_dirs(self.spark, self.data_dir):
            if d.startswith("_pending-") and d[len("_pending-"):] in committed:
                rename(self.spark, f"{self.data_dir}/{d}", f"{self.data_dir}/load-{d[len('_pending-'):]}")

    def append(self, df: DataFrame, loaded_paths: DataFrame | None = None, merge_schema: bool = False,
               operation: str = "WRITE", cluster_by: list[str] | None = None,
               interrupt_before_commit: bool = False) -> int | None:
        """Append ``df`` as one new version; returns the version, or None when there was nothing to write.

        Column names match the table's ignoring case. New columns fail the
        append unless ``merge_schema`` (or the table has no columns yet); with
        it they are added after the existing ones, and older loads read NULL.
        """
        self._history_rows = None
        self._roll_forward()
        current = self.columns()
        lookup = {c.lower(): c for c in current}
        new = [c for c in df.columns if c.lower() not in lookup]
        if current and new and not merge_schema:
            raise SchemaMismatch(f"columns {new} are not in the table; enable schema merging to add them")
        columns = current + new
        out = df.select(*[F.col(c).alias(lookup.get(c.lower(), c)) for c in df.columns])
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        load_id = uuid.uuid4().hex
        pending = f"{self.data_dir}/_pending-{load_id}"
        out.write.parquet(pending)
        n_rows = self.spark.read.parquet(pending).count() if has_data_files(self.spark, pending) else 0
        n_files = 0
        if loaded_paths is not None:
            loaded_paths.select("path").write.parquet(f"{self.root}/_loaded/load-{load_id}")
            n_files = self.spark.read.parquet(f"{self.root}/_loaded/load-{load_id}").count()
        if n_rows == 0 and n_files == 0 and not new:
            return None
        if interrupt_before_commit:
            raise InterruptedWrite(f"load {load_id} stopped before its commit")
        version = self._commit(operation, load_id, columns, n_files, n_rows)
        if has_data_files(self.spark, pending):
            rename(self.spark, pending, f"{self.data_dir}/load-{load_id}")
        return version

    def insert_values(self, rows: list[tuple], types: dict[str, str] | None = None) -> int | None:
        """``INSERT INTO ... VALUES``: append literal rows by position; wrong arity or type fails before writing.

        ``types`` gives a Spark SQL type per column (default string); values must
        already be of that type, nothing is coerced.
        """
        columns = self.columns()
        types = types or {}
        for row in rows:
            if len(row) != len(columns):
                raise ValueError(f"row {row!r} has {len(row)} values; the table has {len(columns)} columns")
        schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
        df = self.spark.createDataFrame(rows, schema, verifySchema=True)
        return self.append(df, operation="WRITE")

    def commit_metadata(self, operation: str, columns: list[str] | None = None) -> int:
        """A version that changes no rows (schema or property changes)."""
        return self._commit(operation, None, columns if columns is not None else self.columns(), 0, 0)

    # -- reads -------------------------------------------------------------------------------------
    def schema(self, version: int | None = None) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns(version)])

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of the table at ``version`` (default: latest): its committed loads, with its schema."""
        rows = self._versions()
        if version is not None:
            if version not in {r["version"] for r in rows}:
                raise ValueError(f"table {self.root} has no version {version}")
            rows = [r for r in rows if r["version"] <= version]
        schema = self.schema(version)
        loads = []
        for r in rows:
            if not r["load_id"]:
                continue
            visible, pending = f"{self.data_dir}/load-{r['load_id']}", f"{self.data_dir}/_pending-{r['load_id']}"
            if has_data_files(self.spark, visible):
                loads.append(visible)
            elif has_data_files(self.spark, pending):
                loads.append(pending)
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*loads)

    def loaded_paths(self, none_if_empty: bool = False) -> DataFrame | None:
        """Source paths of committed loads (``None`` when asked and nothing was loaded yet)."""
        committed = [r["load_id"] for r in self._versions() if r["load_id"]]
        paths = [f"{self.root}/_loaded/load-{i}" for i in committed]
        paths = [p for p in paths if has_data_files(self.spark, p)]
        schema = T.StructType([T.StructField("path", T.StringType())])
        if not paths:
            return None if none_if_empty else self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def register(self, name: str) -> str:
        """Name the table in the session catalog, so views and later sessions can query it.

        The catalog entry points at the visible load folders with the stored
        schema; call again after a load to widen its schema and refresh it.
        """
        cols = ", ".join(f"`{c}` STRING" for c in self.columns())
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                       f"OPTIONS (path '{self.data_dir}', recursiveFileLookup 'true')")
        known = {f.name.lower() for f in self.spark.table(name).schema.fields}
        missing = [c for c in self.columns() if c.lower() not in known]
        if missing:
            added = ", ".join(f"`{c}` STRING" for c in missing)
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
        self.spark.catalog.refreshTable(name)
        return name

    # -- stored schema versions --------------------------------------------------------------------
    def schema_version_rows(self) -> list:
        """Stored schema versions as rows (small), re-read after each change."""
        if self._schema_rows is None:
            self._schema_rows = sorted(self.schema_versions().collect(), key=lambda r: r["schema_version"])
        return self._schema_rows

    def schema_versions(self) -> DataFrame:
        base = f"{self.root}/_schemas"
        dirs = sorted(d for d in list_dirs(self.spark, base) if has_data_files(self.spark, f"{base}/{d}"))
        if not dirs:
            return self.spark.createDataFrame([], SCHEMA_VERSION_SCHEMA)
        return self.spark.read.schema(SCHEMA_VERSION_SCHEMA).parquet(*[f"{base}/{d}" for d in dirs])

    def store_schema_version(self, version: int, columns: list[str], added: list[str], first_file: str | None) -> None:
        target = f"{self.root}/_schemas/v{version:010d}"
        self.spark.createDataFrame([(version, columns, added, first_file)], SCHEMA_VERSION_SCHEMA) \
            .coalesce(1).write.mode("overwrite").parquet(target)
        self._schema_rows = None
