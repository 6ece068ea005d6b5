"""Landing files: select, de-duplicate and parse files from a binary file listing.

The listing has one row per file delivery: ``path, arrival_time,
modification_time, length, content`` (the shape of Spark's ``binaryFile``
source plus the time the file became visible). A path can be delivered again
with new content; loads take each path once, with the content of its first
arrival, while path-based reads see its latest content.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.functions.columns import base_name
from lakeshelf.functions.csvparse import csv_header, csv_physical_lines, csv_records
from lakeshelf.session import materialize

BASE_COLUMNS = ("CustomerID", "FullName", "Email", "SignUpDate", "City", "Country")
KNOWN_COLUMNS = BASE_COLUMNS + ("Phone", "LoyaltyTier")
RESCUE = "_rescued_data"
FILE = "__file"


def files_under(listing: DataFrame, folder: str | None, suffix: str | None) -> DataFrame:
    """Deliveries whose path contains ``folder`` (e.g. '/input/') and ends with ``suffix``."""
    cond = F.lit(True)
    if folder:
        cond = cond & F.col("path").contains(folder)
    if suffix:
        cond = cond & F.col("path").endswith(suffix)
    return listing.where(cond)


def _row_identity(listing: DataFrame) -> DataFrame | None:
    """``listing`` with the file and row position of each delivery, when it is a Parquet scan."""
    try:
        return listing.withColumn("_file", F.col("_metadata.file_path")).withColumn(
            "_row", F.col("_metadata.row_index"))
    except AnalysisException:
        return None


def _pick(listing: DataFrame, earliest: bool) -> DataFrame:
    """One delivery per path, chosen by arrival time, plus the path's first arrival.

    The choice is made on ``(path, arrival_time, row identity)`` only. The deliveries of paths that came more than once,
    which are rare, form a small table that one join brings to the scan, so contents are shuffled once at most, and not at
    all while Spark can broadcast that table. Listings that are not file scans fall back to choosing with
    ``min_by``/``max_by`` over the whole row.
    """
    cols = [c for c in ("arrival_time", "modification_time", "length", "content") if c in listing.columns]
    tagged = _row_identity(listing)
    pick = F.min_by if earliest else F.max_by
    if tagged is None:
        picked = (listing.groupBy("path")
                  .agg(pick(F.struct(*cols), "arrival_time").alias("f"), F.min("arrival_time").alias("first_arrival")))
        return picked.select("path", "first_arrival", *[F.col(f"f.{c}").alias(c) for c in cols])
    order = F.struct("arrival_time", "_file", "_row") if earliest else F.struct(
        "arrival_time", (-F.hash("_file")).alias("f"), (-F.col("_row")).alias("r"))
    keys = tagged.select("path", "arrival_time", "_file", "_row")
    per_path = (keys.groupBy("path")
                .agg(F.count("*").alias("n"), F.min("arrival_time").alias("first_arrival"),
                     pick(F.struct("_file", "_row"), order).alias("keep"))
                .where(F.col("n") > 1))
    chosen = (F.col("_file") == F.col("keep._file")) & (F.col("_row") == F.col("keep._row"))
    repeated = materialize(keys.join(per_path, "path").select("_file", "_row", "first_arrival", chosen.alias("chosen")), "repeated-paths")
    return (tagged.join(repeated, ["_file", "_row"], "left").where(F.coalesce("chosen", F.lit(True)))
            .select("path", F.coalesce("first_arrival", "arrival_time").alias("first_arrival"), *cols))


def new_first_arrivals(listing: DataFrame, loaded_paths: DataFrame | None) -> DataFrame:
    """First deliveries of the paths not in ``loaded_paths(path)`` (all paths when it is None).

    The choice is made on keys only: one row identity per path, minus the
    loaded paths (a join that moves paths, not contents). The content scan is
    then filtered by the identities that remain -- the new files of this run,
    usually few, so Spark can broadcast them.
    """
    if loaded_paths is None:
        return first_arrivals(listing)
    tagged = _row_identity(listing)
    cols = [c for c in ("arrival_time", "modification_time", "length", "content") if c in listing.columns]
    if tagged is None:
        return first_arrivals(listing).join(loaded_paths, "path", "left_anti")
    keys = tagged.select("path", "arrival_time", "_file", "_row")
    chosen = (keys.groupBy("path")
              .agg(F.min("arrival_time").alias("first_arrival"),
                   F.min_by(F.struct("_file", "_row"), F.struct("arrival_time", "_file", "_row")).alias("keep"))
              .join(loaded_paths, "path", "left_anti")
              .select(F.col("keep._file").alias("_file"), F.col("keep._row").alias("_row"), "first_arrival"))
    chosen = materialize(chosen, "new-paths")
    return tagged.join(chosen, ["_file", "_row"]).select("path", "first_arrival", *cols)


def first_arrivals(listing: DataFrame) -> DataFrame:
    """One row per path with the content of its earliest delivery (what a load takes)."""
    return _pick(listing, earliest=True)


def latest_arrivals(listing: DataFrame) -> DataFrame:
    """One row per path with the content of its latest delivery (what a path-based read sees)."""
    return _pick(listing, earliest=False)


def parse_csv(files: DataFrame, keep: tuple[str, ...] = ("path", "first_arrival")) -> DataFrame:
    """All records of each CSV file, its header first, as ``rows``: ``keep`` columns and one array a file."""
    return files.select(*[c for c in keep if c in files.columns], csv_records(F.col("content")).alias("rows"))


def data_records(parsed: DataFrame) -> DataFrame:
    """Data records of parsed files: ``header``, ``record_no`` (1-based) and ``fields`` beside the files' other columns."""
    kept = [c for c in parsed.columns if c != "rows"]
    split = parsed.select(*kept, F.get(F.col("rows"), 0).alias("header"),
                          F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(0))).alias("records"))
    return split.select(*kept, "header", F.posexplode("records").alias("pos", "fields")).select(
        *kept, "header", (F.col("pos") + 1).cast("long").alias("record_no"), "fields")


def csv_rows(files: DataFrame, keep: tuple[str, ...] = ("path", "first_arrival", "arrival_time")) -> DataFrame:
    """Data records of CSV files: ``keep`` columns, ``header``, ``record_no`` and ``fields``."""
    return data_records(parse_csv(files, keep))


def csv_headers(files: DataFrame, keep: tuple[str, ...] = ("path", "first_arrival", "arrival_time")) -> DataFrame:
    """Header record of each file, parsed without reading the rest of the records."""
    kept = [c for c in keep if c in files.columns]
    return files.select(*kept, csv_header(F.col("content")).alias("header"))


def csv_lines(files: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Physical lines of CSV files parsed one by one (no multi-line records)."""
    kept = [c for c in keep if c in files.columns]
    parsed = files.select(*kept, csv_physical_lines(F.col("content")).alias("rows"))
    return parsed.select(*kept, F.posexplode("rows").alias("pos", "fields"))


def header_index(name: str, header: str = "header") -> Column:
    """1-based position of ``name`` in the header, compared ignoring case; 0 when absent."""
    return F.array_position(F.transform(F.col(header), lambda h: F.lower(h)), F.lit(name.lower())).cast("int")


def field_by_name(name: str, header: str = "header", fields: str = "fields") -> Column:
    """The record's value for a column matched by header name, NULL when the header lacks it."""
    idx = header_index(name, header)
    return F.when(idx > 0, F.get(F.col(fields), idx - 1))


def beyond_header(header: str = "header", fields: str = "fields") -> Column:
    """Non-null fields past the end of the header as ``(key, value)`` entries keyed "_c<position>"."""
    header, fields = F.col(header), F.col(fields)
    n_header = F.size(header)
    positions = F.when(F.size(fields) > n_header, F.sequence(n_header, F.size(fields) - 1)).otherwise(
        F.array().cast("array<int>"))
    entries = F.transform(positions, lambda i: F.struct(F.concat(F.lit("_c"), i.cast("string")).alias("key"),
                                                        F.get(fields, i).alias("value")))
    return F.filter(entries, lambda e: e["value"].isNotNull())


def unknown_columns(known: tuple[str, ...], header: str = "header",
                    fields: str = "fields") -> Column:
    """Non-null values of header columns outside ``known`` as ``(header name, value)`` entries, in header order.

    A column without a name, or with one that an earlier column has, is named by its position: ``_c<position>``.
    """
    header, fields = F.col(header), F.col(fields)
    lowered = F.array(*[F.lit(k.lower()) for k in known])
    positions = F.when(F.size(header) > 0, F.sequence(F.lit(0), F.size(header) - 1)).otherwise(
        F.array().cast("array<int>"))
    names = F.transform(header, lambda h: F.lower(h))

    def entry(i: Column) -> Column:
        name = F.get(header, i)
        unnamed = name.isNull() | (F.array_position(names, F.lower(name)) != i + 1)
        return F.struct(F.when(unnamed, F.concat(F.lit("_c"), i.cast("string"))).otherwise(name).alias("key"),
                        F.get(fields, i).alias("value"))

    return F.filter(F.transform(positions, entry), lambda e: e["value"].isNotNull() & ~F.array_contains(lowered, F.lower(e["key"])))


def rescued_json(entries: Column) -> Column:
    """JSON object of the entries, NULL when there are none."""
    return F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries)))


def project_customers(rows: DataFrame, columns: tuple[str, ...], rescue: str | None = "beyond",
                      known: tuple[str, ...] | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Map parsed CSV records onto named columns by header name.

    ``rescue``: ``"beyond"`` keeps fields past the header in ``_rescued_data``;
    ``"unknown"`` also keeps values of header columns outside ``known``;
    ``None`` drops them and omits the column. ``__file`` is the base name.
    """
    cols = [field_by_name(c).alias(c) for c in columns]
    if rescue == "beyond":
        cols.append(rescued_json(beyond_header()).alias(RESCUE))
    elif rescue == "unknown":
        cols.append(rescued_json(F.concat(unknown_columns(known or columns), beyond_header())).alias(RESCUE))
    cols.append(base_name(F.col("path")).alias(FILE))
    return rows.select(*cols, *extra)
