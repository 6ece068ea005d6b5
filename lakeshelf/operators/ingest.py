"""Incremental, exactly-once file loads into a :class:`~lakeshelf.tables.store.LoadTable`.

A run takes the landing listing, keeps the paths it is responsible for, takes
each path once with the content of its first delivery, and drops every path a
committed load already took (an anti-join with the table's loaded paths, so a
rerun with nothing new writes nothing). The new files are parsed, checked
against the stored schema under the chosen drift mode, and appended as one
version together with the list of paths they came from.

Drift modes for CSV headers that bring columns the stored schema lacks:

``addNewColumns`` (default)
    store the widened schema and fail the run before writing; the rerun loads
    the files with the new columns.
``rescue``
    keep the schema; values of unknown columns (and fields past the header)
    go to ``_rescued_data`` as a JSON object.
``none``
    keep the schema and drop unknown values; never fail.
``failOnNewColumns``
    fail without storing anything; every rerun fails again.

Only the distinct headers of the new files reach the driver, never their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.columns import base_name, ts_lit
from lakeshelf.session import materialize
from lakeshelf.sources import landing as L
from lakeshelf.tables.store import LoadTable

ADD_NEW_COLUMNS = "addNewColumns"
RESCUE = "rescue"
NONE = "none"
FAIL_ON_NEW_COLUMNS = "failOnNewColumns"
MODES = (ADD_NEW_COLUMNS, RESCUE, NONE, FAIL_ON_NEW_COLUMNS)


class NewColumnsFound(Exception):
    """A run met columns outside the stored schema (the stored schema may have been widened)."""

    def __init__(self, columns: list[str], stored: bool):
        self.columns = columns
        self.stored = stored
        verb = "stored the wider schema; rerun to load" if stored else "stopping"
        super().__init__(f"new columns {columns}: {verb}")


class FileLoader:
    """Exactly-once bookkeeping shared by the CSV, JSON and Parquet loads."""

    def __init__(self, spark: SparkSession, table_root: str, folder: str, suffix: str):
        self.spark = spark
        self.table = LoadTable(spark, table_root)
        self.folder = folder
        self.suffix = suffix

    def pending(self, listing: DataFrame, arrived_before=None) -> DataFrame:
        """Files not yet loaded, each with its first-arrived content."""
        files = L.files_under(listing, self.folder, self.suffix)
        if arrived_before is not None:
            files = files.where(F.col("arrival_time") < ts_lit(arrived_before))
        return L.new_first_arrivals(files, self.table.loaded_paths(none_if_empty=True))

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)

    @staticmethod
    def nothing_new(pending: DataFrame) -> bool:
        """True when no file is pending (a keys-only probe: the contents are not read)."""
        return pending.select("path").limit(1).count() == 0


class CsvAutoLoader(FileLoader):
    """Incremental CSV load with header-based columns, schema tracking and drift handling."""

    def __init__(self, spark: SparkSession, table_root: str, mode: str = ADD_NEW_COLUMNS,
                 base_columns: tuple[str, ...] = L.BASE_COLUMNS, folder: str = "/input/", suffix: str = ".csv",
                 cluster_by: list[str] | None = None):
        if mode not in MODES:
            raise ValueError(f"unknown drift mode {mode}")
        super().__init__(spark, table_root, folder, suffix)
        self.mode = mode
        self.base_columns = tuple(base_columns)
        self.cluster_by = cluster_by
        extra = [] if mode == NONE else [L.RESCUE]
        self.table.create(list(base_columns) + extra + [L.FILE])
        if not self.table.schema_version_rows():
            self.table.store_schema_version(0, list(base_columns), [], None)

    def stored_columns(self) -> list[str]:
        return list(self.table.schema_version_rows()[-1]["columns"])

    def parse(self, listing: DataFrame, arrived_before=None) -> DataFrame:
        """The new files' records, written down so that reruns and the look at their headers don't parse them again."""
        return materialize(L.parse_csv(self.pending(listing, arrived_before)), "parsed-files")

    def _headers(self, parsed: DataFrame) -> list:
        """Distinct header shapes of the parsed files (with the first file showing each), in arrival order.

        An empty file has an empty header; its shape still counts, so a run knows it has files to record.
        """
        header = F.coalesce(F.get("rows", F.lit(0)), F.array().cast("array<string>"))
        return (parsed.select("path", "first_arrival", header.alias("header"))
                .groupBy(F.transform("header", lambda h: F.lower(h)).alias("key"))
                .agg(F.min_by(F.struct("header", "path"), F.struct("first_arrival", "path")).alias("h"),
                     F.min(F.struct("first_arrival", "path")).alias("at"))
                .orderBy("at").collect())

    def _new_columns(self, headers: list, stored: list[str]) -> list[tuple[list[str], str]]:
        """Walk the distinct headers in arrival order; new names per header."""
        seen = {c.lower() for c in stored}
        out = []
        for row in headers:
            header, path = row["h"]["header"], row["h"]["path"]
            added = []
            for name in header:
                if name is not None and name.lower() not in seen:
                    seen.add(name.lower())
                    added.append(name)
            if added:
                out.append((added, path))
        return out

    def run(self, listing: DataFrame, arrived_before=None, interrupt_before_commit: bool = False) -> int | None:
        """Load the new files; returns the committed version or None when nothing was new."""
        return self.load(self.parse(listing, arrived_before), interrupt_before_commit)

    def load(self, parsed: DataFrame, interrupt_before_commit: bool = False) -> int | None:
        """Load files as :meth:`parse` returns them."""
        stored = self.stored_columns()
        headers = self._headers(parsed)
        if not headers:
            return None
        if self.mode in (ADD_NEW_COLUMNS, FAIL_ON_NEW_COLUMNS):
            changes = self._new_columns(headers, stored)
            if changes:
                names = [c for added, _ in changes for c in added]
                if self.mode == FAIL_ON_NEW_COLUMNS:
                    raise NewColumnsFound(names, stored=False)
                version = self.table.schema_version_rows()[-1]["schema_version"]
                columns = list(stored)
                for added, path in changes:
                    version += 1
                    columns = columns + added
                    self.table.store_schema_version(version, columns, added, path)
                raise NewColumnsFound(names, stored=True)
        rows = L.data_records(parsed)
        if self.mode == RESCUE:
            out = L.project_customers(rows, tuple(stored), rescue="unknown", known=tuple(stored))
        elif self.mode == NONE:
            out = L.project_customers(rows, tuple(stored), rescue=None)
        else:
            out = L.project_customers(rows, tuple(stored), rescue="beyond")
        return self.table.append(out, loaded_paths=parsed.select("path"), merge_schema=True,
                                 operation="STREAMING UPDATE", cluster_by=self.cluster_by,
                                 interrupt_before_commit=interrupt_before_commit)

    def run_until_loaded(self, listing: DataFrame, arrived_before=None) -> int | None:
        """Rerun after each stored widening until a run succeeds. Every widening adds a column of the listing, so this ends."""
        parsed = self.parse(listing, arrived_before)
        while True:
            try:
                return self.load(parsed)
            except NewColumnsFound as e:
                if not e.stored:
                    raise


class JsonLinesLoader(FileLoader):
    """Incremental load of JSON-lines files: one row per object, values kept as text."""

    def __init__(self, spark: SparkSession, table_root: str, columns: tuple[str, ...], folder: str = "/input_json/",
                 suffix: str = ".json"):
        super().__init__(spark, table_root, folder, suffix)
        self.columns = tuple(columns)
        self.table.create(list(columns) + [L.RESCUE, L.FILE])

    def run(self, listing: DataFrame, arrived_before=None) -> int | None:
        pending = self.pending(listing, arrived_before)
        if self.nothing_new(pending):
            return None
        objects = json_objects(pending)
        out = objects.select(*[json_value(c).alias(c) for c in self.columns],
                             L.rescued_json(json_unknown(self.columns)).alias(L.RESCUE),
                             base_name(F.col("path")).alias(L.FILE))
        return self.table.append(out, loaded_paths=pending.select("path"), operation="STREAMING UPDATE")


class ParquetFileLoader(FileLoader):
    """Incremental load of Parquet files delivered as binary contents."""

    def __init__(self, spark: SparkSession, table_root: str, columns: tuple[str, ...],
                 folder: str = "/input_parquet/", suffix: str = ".parquet"):
        super().__init__(spark, table_root, folder, suffix)
        self.columns = tuple(columns)
        self.table.create(list(columns) + [L.FILE])

    def run(self, listing: DataFrame, arrived_before=None) -> int | None:
        from lakeshelf.sources.embedded import parquet_rows

        pending = self.pending(listing, arrived_before)
        if self.nothing_new(pending):
            return None
        rows = parquet_rows(pending, self.columns)
        out = rows.select(*self.columns, base_name(F.col("path")).alias(L.FILE))
        return self.table.append(out, loaded_paths=pending.select("path"), operation="STREAMING UPDATE")


def json_objects(files: DataFrame) -> DataFrame:
    """Non-blank lines of JSON-lines files as ``path, line_no, entries`` (key/value pairs in key order).

    Values are kept as their JSON text (strings unescaped); a JSON null is NULL.
    """
    text = F.regexp_replace(F.decode(F.col("content"), "UTF-8"), "^﻿", "")
    lines = files.select("path", *[c for c in ("first_arrival",) if c in files.columns],
                         F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.regexp_replace("line", "\r$", "")).where(F.trim("line") != "")
    parsed = F.from_json(F.col("line"), "map<string,string>")
    return lines.select("*", F.map_entries(parsed).alias("entries"))


def json_value(name: str) -> F.Column:
    """Value of a key matched ignoring case (the first such key), NULL when absent."""
    hit = F.filter(F.col("entries"), lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.get(hit, 0)["value"]


def json_unknown(known: tuple[str, ...]) -> F.Column:
    lowered = F.array(*[F.lit(k.lower()) for k in known])
    return F.filter(F.col("entries"), lambda e: ~F.array_contains(lowered, F.lower(e["key"])))


def distinct_headers(parsed: DataFrame) -> list[list[str]]:
    """Distinct CSV headers of parsed files in the order they first arrived (small: one per header shape)."""
    rows = (parsed.select("path", "first_arrival", F.get("rows", F.lit(0)).alias("header"))
            .where(F.size("header") > 0)
            .groupBy("header").agg(F.min(F.struct("first_arrival", "path")).alias("at"))
            .orderBy("at").collect())
    return [list(r["header"]) for r in rows]


def widen(columns: list[str], headers: list[list[str]]) -> list[str]:
    """Columns plus header names not yet present (compared ignoring case), spelled as first seen."""
    out = list(columns)
    seen = {c.lower() for c in out}
    for header in headers:
        for name in header:
            if name is not None and name.lower() not in seen:
                seen.add(name.lower())
                out.append(name)
    return out


class CopyIntoLoader(FileLoader):
    """Idempotent batch load: files never loaded before, into a table that may start without columns.

    The first load gives the table its columns (the header names, all
    strings); later loads widen it with new header names. Identity is the
    full path, so a rewritten file is not loaded again and a rerun adds nothing.
    Fields past a file's header are dropped.
    """

    def __init__(self, spark: SparkSession, table_root: str, folder: str = "/input/", suffix: str = ".csv"):
        super().__init__(spark, table_root, folder, suffix)
        self.table.create(None)

    def run(self, listing: DataFrame, arrived_before=None) -> int | None:
        parsed = materialize(L.parse_csv(self.pending(listing, arrived_before)), "parsed-files")
        if self.nothing_new(parsed):
            return None
        headers = distinct_headers(parsed)
        columns = widen(self.table.columns(), headers)
        if not columns:
            return None
        rows = L.data_records(parsed)
        out = rows.select(*[L.field_by_name(c).alias(c) for c in columns])
        return self.table.append(out, loaded_paths=parsed.select("path"), merge_schema=True, operation="COPY INTO")
