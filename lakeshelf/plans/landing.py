"""Jobs over the landing volume: incremental loads, drift modes, path reads, views and audits.

Every job that loads writes its own table under a fresh folder of the
session's checkpoint root and returns a DataFrame over what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.columns import MICROS_PER_DAY, base_name, ts_lit, utc, utc_day
from lakeshelf.operators import history as H
from lakeshelf.operators.catalog import END_OF_PERIOD
from lakeshelf.operators import ingest as I
from lakeshelf.session import materialize, work_dir
from lakeshelf.sources import landing as L
from lakeshelf.sources.embedded import parquet_rows
from lakeshelf.sources.tables import Inputs
from lakeshelf.tables.changelog import ChangeLogTables
from lakeshelf.tables.store import InterruptedWrite, LoadTable, SchemaMismatch

RAW_COLUMNS = L.KNOWN_COLUMNS + (L.RESCUE, L.FILE)
FIRST_HALF_END = utc(2024, 7, 1)


def _select(df: DataFrame, columns) -> DataFrame:
    """Select columns by name ignoring case, under the given spelling; absent ones are NULL."""
    lookup = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(lookup[c.lower()]) if c.lower() in lookup else F.lit(None).cast("string")).alias(c)
                       for c in columns])


def load_customers(spark: SparkSession, base_dir: str, mode: str = I.ADD_NEW_COLUMNS) -> I.CsvAutoLoader:
    """Run the incremental customer load over the whole listing until it succeeds, then once more."""
    loader = I.CsvAutoLoader(spark, work_dir(spark, f"customers-{mode}"), mode=mode)
    listing = Inputs(spark, base_dir).landing_files
    loader.run_until_loaded(listing)
    loader.run(listing)
    return loader


def autoload_customers_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw customers table after the incremental CSV load of the four landing folders."""
    return _select(load_customers(spark, base_dir).read(), RAW_COLUMNS)


def rows_per_source_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded rows per source file name, counted from the written table."""
    table = load_customers(spark, base_dir).read()
    return table.groupBy(L.FILE).agg(F.count("*").alias("n_rows"))


def autoload_restart_exactly_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table after a stop, a crash mid-run, reruns and one more run: every file exactly once."""
    listing = Inputs(spark, base_dir).landing_files
    loader = I.CsvAutoLoader(spark, work_dir(spark, "customers-restart"))
    loader.run_until_loaded(listing, arrived_before=FIRST_HALF_END)
    while True:
        try:
            loader.run(listing, interrupt_before_commit=True)
            break
        except InterruptedWrite:
            break
        except I.NewColumnsFound as widened:
            if not widened.stored:
                raise
    loader.run_until_loaded(listing)
    loader.run(listing)
    return _select(loader.read(), RAW_COLUMNS)


def drift_add_new_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default drift mode: a new column widens the stored schema and fails the run; the rerun loads."""
    return _select(load_customers(spark, base_dir, I.ADD_NEW_COLUMNS).read(), RAW_COLUMNS)


def drift_rescue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescue mode: fixed schema, unexpected values kept in the rescued-data column."""
    table = load_customers(spark, base_dir, I.RESCUE).read()
    return _select(table, L.BASE_COLUMNS + (L.RESCUE, L.FILE))


def drift_none(spark: SparkSession, base_dir: str) -> DataFrame:
    """None mode: fixed schema, unexpected values dropped, never failing."""
    table = load_customers(spark, base_dir, I.NONE).read()
    return _select(table, L.BASE_COLUMNS + (L.FILE,))


def drift_fail_on_new_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fail mode with daily batches: the table as it stands when the job gets stuck on a new column."""
    listing = Inputs(spark, base_dir).landing_files
    loader = I.CsvAutoLoader(spark, work_dir(spark, "customers-fail"), mode=I.FAIL_ON_NEW_COLUMNS)
    base = F.array(*[F.lit(c.lower()) for c in L.BASE_COLUMNS])
    first_bad = (L.csv_headers(loader.pending(listing), keep=("path", "first_arrival"))
                 .where(F.exists("header", lambda h: ~F.array_contains(base, F.lower(h))))
                 .agg(F.min(utc_day(F.col("first_arrival"))).alias("day")).collect()[0]["day"])
    if first_bad is None:
        loader.run(listing)
    else:
        day_start = utc(first_bad.year, first_bad.month, first_bad.day)
        loader.run(listing, arrived_before=day_start)
        day_end = F.timestamp_micros(F.unix_micros(ts_lit(day_start)) + F.lit(MICROS_PER_DAY))
        end = spark.range(1).select(day_end.alias("t")).collect()[0]["t"]
        for _ in range(2):
            try:
                loader.run(listing, arrived_before=end)
            except I.NewColumnsFound:
                pass
    return _select(loader.read(), L.BASE_COLUMNS + (L.RESCUE, L.FILE))


def stored_schema_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema versions the drifting ingest stores as new columns appear."""
    return load_customers(spark, base_dir).table.schema_versions()


def rescued_data_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status row: rows and files whose unexpected values went to the rescued-data column."""
    table = load_customers(spark, base_dir, I.RESCUE).read()
    hit = table.where(F.col(L.RESCUE).isNotNull())
    return hit.agg(F.count("*").alias("rescued_rows"), F.countDistinct(L.FILE).alias("files")).select(
        "rescued_rows", "files",
        F.when(F.col("rescued_rows") > 0, F.lit("TRIGGERED")).otherwise(F.lit("OK")).alias("state"))


def load_monthly(spark: SparkSession, base_dir: str, location: str) -> list[tuple]:
    """Load each month's new customer files into the table at ``location``, every time from a new session.

    A session knows only the landing volume and the location: the table's own list of loaded files tells what is new.
    Returns ``(month, version)`` for each month with arrivals; the version is None where nothing was new.
    """
    month = F.trunc(utc_day(F.col("arrival_time")), "month")
    months = Inputs(spark, base_dir).landing_files.select(month.alias("month")).distinct().orderBy("month").collect()
    done = []
    for (first_day,) in months:
        session = spark.newSession()
        loader = I.CsvAutoLoader(session, location)
        end = utc(first_day.year + first_day.month // 12, first_day.month % 12 + 1, 1)
        done.append((first_day, loader.run_until_loaded(Inputs(session, base_dir).landing_files, arrived_before=end)))
    return done


def load_into_existing_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh one raw customers table month by month; per month the files and rows taken and the table's size afterwards."""
    location = work_dir(spark, "customers-monthly")
    months = spark.createDataFrame(load_monthly(spark, base_dir, location), "month date, version long")
    loads = LoadTable(spark, location).history().select("version", "n_files", "n_rows")
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    return months.join(loads, "version", "left").fillna(0, ["n_files", "n_rows"]).select(
        "month", F.col("n_files").alias("new_files"), F.col("n_rows").alias("rows_added"), F.sum("n_rows").over(upto).alias("table_rows"))


def rewritten_files(loader: I.CsvAutoLoader, listing: DataFrame) -> DataFrame:
    """``path, first_arrival, delivery, content, latest``: of files that came again, the latest content and what was loaded of them.

    Which deliveries these are follows from their times alone, so contents of files that came once are never moved.
    """
    files = (L.files_under(listing, loader.folder, loader.suffix).select("path", F.col("arrival_time").alias("first_arrival"), "content")
             .withColumn("delivery", F.concat_ws("#", "path", F.unix_micros("first_arrival"))))
    times = files.groupBy("path").agg(F.min("first_arrival").alias("first"), F.max("first_arrival").alias("last")).where("first < last")
    done = loader.table.loaded_paths().select(F.col("path").alias("delivery"), F.lit(True).alias("done"))
    compared = (files.select("path", "first_arrival", "delivery").distinct().join(times, "path").join(done, "delivery", "left")
                .withColumn("latest", (F.col("first_arrival") == F.col("last")) & F.col("done").isNull())
                .where(F.col("latest") | F.col("done") | (F.col("first_arrival") == F.col("first"))).select("path", "delivery", "latest"))
    return files.join(materialize(compared, "compared-files"), ["path", "delivery"]).dropDuplicates(["path", "delivery"])


def backfill_rewrites(loader: I.CsvAutoLoader, listing: DataFrame) -> DataFrame:
    """Append the records that loaded files gained when they were rewritten, and return them.

    A record found n times in a path's latest content and k times in what was loaded of it is appended n-k times. The
    deliveries dealt with are committed with the rows, beside the loaded paths, so a second run adds nothing.
    """
    parsed = materialize(L.parse_csv(rewritten_files(loader, listing), keep=("path", "first_arrival", "delivery", "latest")), "parsed-files")
    columns = I.widen(loader.stored_columns(), I.distinct_headers(parsed))
    rows = L.project_customers(L.data_records(parsed), tuple(columns), extra=("path", "first_arrival", "latest"))
    record = [*columns, L.RESCUE, L.FILE]
    counts = rows.groupBy("path", "first_arrival", "latest", *record).count().groupBy("path", *record).agg(
        (F.coalesce(F.max(F.when(F.col("latest"), F.col("count"))), F.lit(0)) - F.coalesce(F.max(F.when(~F.col("latest"), F.col("count"))), F.lit(0))).alias("more"))
    gained = materialize(counts.where("more > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "more"))).select(*record), "gained-rows")
    dealt_with = parsed.where("latest").select(F.col("delivery").alias("path"))
    if not dealt_with.isEmpty():
        loader.table.append(gained, loaded_paths=dealt_with, merge_schema=True)
    return gained


def backfill_rewritten_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the customer files, then add the rows that files gained when rewritten after their load; returns the added rows."""
    return _select(backfill_rewrites(load_customers(spark, base_dir), Inputs(spark, base_dir).landing_files), RAW_COLUMNS)


def header_shape_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which CSV headers arrive per landing folder and day, and whether a folder shows one for the first time."""
    arrivals = L.files_under(Inputs(spark, base_dir).landing_files, "/input/", ".csv").select("path", "arrival_time", "content")
    parsed = materialize(L.parse_csv(arrivals, keep=("path", "arrival_time")).where(F.size("rows") > 0).select(
        "path", "arrival_time", F.array_join(F.get("rows", F.lit(0)), ",", "").alias("header"), (F.size("rows") - 1).alias("n")), "headers")
    one = parsed.groupBy("path", "arrival_time").agg(F.min(F.struct("header", "n")).alias("a")).select("path", "arrival_time", "a.*")
    folder = F.regexp_extract("path", "/input/([^/]*)", 1)
    shapes = one.groupBy(folder.alias("folder"), utc_day(F.col("arrival_time")).alias("day"), "header").agg(
        F.count("*").alias("n_files"), F.sum("n").cast("long").alias("n_rows"), F.min(F.struct("arrival_time", "path")).alias("first"))
    earliest = shapes.groupBy("folder", "header").agg(F.min("day").alias("first_day"))
    return shapes.join(earliest, ["folder", "header"]).select(
        "folder", "day", "header", "n_files", "n_rows", F.col("first.path").alias("first_file"), (F.col("day") == F.col("first_day")).alias("is_new"))


# -- views -------------------------------------------------------------------------------------------

def view_persistent(spark: SparkSession, base_dir: str) -> DataFrame:
    """A lasting view over the raw table, created mid-load and read later from a new session."""
    listing = Inputs(spark, base_dir).landing_files
    root = work_dir(spark, "customers-view")
    loader = I.CsvAutoLoader(spark, root)
    loader.run_until_loaded(listing, arrived_before=FIRST_HALF_END)
    suffix = root.rsplit("-", 1)[-1]
    table_name = loader.table.register(f"raw_customers_{suffix}")
    view = f"customers_view_{suffix}"
    spark.sql(f"CREATE VIEW {view} WITH SCHEMA EVOLUTION AS SELECT * FROM {table_name}")
    loader.run_until_loaded(listing)
    loader.table.register(table_name)
    later = spark.newSession()
    return _select(later.table(view), RAW_COLUMNS)


def view_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """A session view of the German customers; a second view of the same name is refused."""
    table = autoload_customers_csv(spark, base_dir)
    name = "german_customers_" + work_dir(spark, "view").rsplit("-", 1)[-1]
    table.where(F.col("Country") == "Germany").createTempView(name)
    try:
        table.createTempView(name)
        raise RuntimeError("a second session view with the same name was accepted")
    except Exception as refused:
        if isinstance(refused, RuntimeError):
            raise
    if spark.newSession().catalog.tableExists(name):
        raise RuntimeError("a session view leaked into another session")
    return spark.table(name)


def view_global_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """A view shared by the application's sessions, replaced once, read from another session."""
    table = autoload_customers_csv(spark, base_dir)
    name = "country_customers_" + work_dir(spark, "view").rsplit("-", 1)[-1]
    table.where(F.col("Country") == "India").createOrReplaceGlobalTempView(name)
    table.where(F.col("Country") == "Japan").createOrReplaceGlobalTempView(name)
    return spark.newSession().table(f"global_temp.{name}")


# -- batch loads ---------------------------------------------------------------------------------

def copy_into_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """COPY INTO a table without columns, in two batches and a rerun; each file loaded once."""
    listing = Inputs(spark, base_dir).landing_files
    loader = I.CopyIntoLoader(spark, work_dir(spark, "copy-into"))
    for cutoff in (FIRST_HALF_END, None, None):
        loader.run(listing, arrived_before=cutoff)
    return _select(loader.read(), L.KNOWN_COLUMNS)


def load_schemaless_first_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """A table created without columns takes the header of its first load (the earliest file with data).

    As the columns depend on that file, they are returned as values: their names, and each row's values in the same order.
    """
    listing = L.files_under(Inputs(spark, base_dir).landing_files, "/input/", ".csv")
    table = LoadTable(spark, work_dir(spark, "schemaless"))
    table.create(None)
    if table.read().count() != 0 or table.columns():
        raise RuntimeError("a new table without columns must read as empty")
    files = L.first_arrivals(listing)
    with_data = L.parse_csv(files).where(F.size("rows") > 1)
    first = with_data.agg(F.min(F.struct("first_arrival", "path"))["path"].alias("path")).first()["path"]
    if first is not None:
        chosen = materialize(L.parse_csv(files.where(F.col("path") == first)), "parsed-files")
        header = chosen.select(F.get("rows", F.lit(0)).alias("header")).first()["header"]
        table.append(L.data_records(chosen).select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(header) if name is not None]),
                     loaded_paths=chosen.select("path"), operation="COPY INTO")
    columns = table.columns()
    return table.read().select(F.array(*map(F.lit, columns)).cast("array<string>").alias("column_names"),
                               F.array(*[F.col(f"`{c}`") for c in columns]).cast("array<string>").alias("column_values"))


def append_merge_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append rows with new columns: refused without schema merging, widening the table with it."""
    listing = L.files_under(Inputs(spark, base_dir).landing_files, "/input/", ".csv")
    parsed = materialize(L.parse_csv(L.first_arrivals(listing)), "parsed-files")
    rows = L.data_records(parsed)
    base = sorted(c.lower() for c in L.BASE_COLUMNS)
    lowered = F.array_sort(F.transform("header", lambda h: F.lower(h)))
    target_rows = rows.where(lowered == F.array(*[F.lit(c) for c in base]))
    extra = F.exists("header", lambda h: ~F.array_contains(F.array(*[F.lit(c) for c in base]), F.lower(h)))
    batch_rows = rows.where(extra)
    table = LoadTable(spark, work_dir(spark, "merge-schema"))
    table.create(list(L.BASE_COLUMNS))
    table.append(target_rows.select(*[L.field_by_name(c).alias(c) for c in L.BASE_COLUMNS]))
    new_columns = I.widen(list(L.BASE_COLUMNS), I.distinct_headers(parsed.join(batch_rows.select("path"), "path", "left_semi")))
    batch = batch_rows.select(*[L.field_by_name(c).alias(c) for c in new_columns])
    before = table.latest_version()
    try:
        table.append(batch)
        raise RuntimeError("an append with new columns was accepted without schema merging")
    except SchemaMismatch:
        if table.latest_version() != before:
            raise RuntimeError("a refused append changed the table")
    table.append(batch, merge_schema=True)
    return _select(table.read(), L.KNOWN_COLUMNS)


def insert_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """A declared employees table filled from the suppliers, then one literal row inserted by position."""
    suppliers = Inputs(spark, base_dir).table("supplier")
    table = LoadTable(spark, work_dir(spark, "employees"))
    table.create(["id", "name"])
    table.append(suppliers.select(F.col("s_suppkey").cast("string").alias("id"), F.col("s_name").alias("name")))
    try:
        table.insert_values([("1",)])
        raise RuntimeError("a row with the wrong number of values was accepted")
    except ValueError:
        pass
    table.insert_values([("0", "Head office")])
    return table.read().select(F.col("id").cast("long").alias("id"), "name")


def autoload_json_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental load of the JSON-lines exports, tagged with the source file name."""
    columns = L.BASE_COLUMNS + ("Phone",)
    loader = I.JsonLinesLoader(spark, work_dir(spark, "customers-json"), columns)
    listing = Inputs(spark, base_dir).landing_files
    loader.run(listing)
    loader.run(listing)
    return _select(loader.read(), columns + (L.RESCUE, L.FILE))


def autoload_parquet_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental load of the Parquet exports, tagged with the source file name."""
    loader = I.ParquetFileLoader(spark, work_dir(spark, "customers-parquet"), L.BASE_COLUMNS)
    listing = Inputs(spark, base_dir).landing_files
    loader.run(listing)
    loader.run(listing)
    return _select(loader.read(), L.BASE_COLUMNS + (L.FILE,))


# -- path reads ----------------------------------------------------------------------------------

def tag_source_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every CSV file (latest content) with their source file name and path; no table."""
    files = L.latest_arrivals(L.files_under(Inputs(spark, base_dir).landing_files, None, ".csv"))
    rows = L.csv_rows(files, keep=("path",))
    return rows.select(*[L.field_by_name(c).alias(c) for c in L.BASE_COLUMNS],
                       base_name(F.col("path")).alias(L.FILE), F.col("path").alias("source_path"))


def read_files_with_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customer CSVs under the landing root as one table, columns matched by header across files."""
    files = L.latest_arrivals(L.files_under(Inputs(spark, base_dir).landing_files, "/input/", ".csv"))
    parsed = materialize(L.parse_csv(files), "parsed-files")
    columns = I.widen([], I.distinct_headers(parsed))
    rows = L.data_records(parsed)
    out = rows.select(*[L.field_by_name(c).alias(c) for c in columns])
    return _select(out, L.KNOWN_COLUMNS)


def scan_csv_headerless(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw CSV read without a header: positional string columns, the header line kept as data."""
    listing = Inputs(spark, base_dir).landing_files
    files = L.latest_arrivals(listing.where(F.col("path").rlike(r"/input/1/[^/]*\.csv$")))
    shape = L.csv_rows(files, keep=("path", "first_arrival")).where(F.size("header") == 6)
    chosen = shape.agg(F.min_by("path", F.struct("first_arrival", "path")).alias("path"))
    lines = L.csv_lines(files.join(chosen, "path", "left_semi"), keep=("path",))
    return lines.select(*[F.get(F.col("fields"), i).alias(f"_c{i}") for i in range(6)])


def _json_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.latest_arrivals(L.files_under(Inputs(spark, base_dir).landing_files, "/input_json/", ".json"))


def scan_json_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON-lines exports read by path, columns the union of keys in order of first appearance."""
    objects = I.json_objects(_json_files(spark, base_dir))
    keys = (objects.select("first_arrival", "path", "line_no", F.posexplode(F.col("entries")).alias("k", "e"))
            .groupBy(F.col("e.key").alias("key")).agg(F.min(F.struct("first_arrival", "path", "line_no", "k")).alias("at"))
            .orderBy("at").collect())
    names = [r["key"] for r in keys]

    def value(name: str):
        hit = F.filter(F.col("entries"), lambda e: e["key"] == F.lit(name))
        return F.get(hit, 0)["value"].alias(name)

    return objects.select(*[value(n) for n in names])


def scan_parquet_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parquet exports read by path (latest content of each file), stored columns as they are."""
    files = L.latest_arrivals(L.files_under(Inputs(spark, base_dir).landing_files, "/input_parquet/", ".parquet"))
    return parquet_rows(files, L.BASE_COLUMNS).select(*L.BASE_COLUMNS)


def preview_limit(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """A repeatable preview: the first ``n`` rows of the Parquet exports by CustomerID then FullName."""
    return scan_parquet_path(spark, base_dir).orderBy(F.col("CustomerID").asc_nulls_first(),
                                                      F.col("FullName").asc_nulls_first()).limit(n)


# -- audits --------------------------------------------------------------------------------------

def ingest_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per daily load: files taken, repeats and decoys skipped, rows and bytes."""
    listing = L.files_under(Inputs(spark, base_dir).landing_files, "/input/", None)
    deliveries = listing.select("path", "arrival_time", "length", utc_day(F.col("arrival_time")).alias("load_date"))
    first = deliveries.groupBy("path").agg(F.min("arrival_time").alias("first_arrival"))
    per_day = (deliveries.join(first, "path").groupBy("load_date", "path")
               .agg(F.max("length").alias("bytes"), F.first("first_arrival").alias("first_arrival")))
    is_csv = F.col("path").endswith(".csv")
    first_day = utc_day(F.col("first_arrival"))
    status = (F.when(~is_csv, F.lit("ignored")).when(first_day == F.col("load_date"), F.lit("loaded"))
              .otherwise(F.lit("repeat")))
    counts = (L.csv_rows(L.first_arrivals(L.files_under(listing, None, ".csv")), keep=("path",))
              .groupBy("path").agg(F.count("*").alias("n")))
    out = per_day.withColumn("status", status).join(counts, "path", "left")
    return out.select("load_date", "path", "status",
                      F.when(F.col("status") == "loaded", F.coalesce("n", F.lit(0))).cast("long").alias("n_rows"),
                      F.col("bytes").cast("long").alias("bytes"))


def ingest_malformed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV records whose field count differs from their file's header, flagged for quarantine."""
    files = L.first_arrivals(L.files_under(Inputs(spark, base_dir).landing_files, "/input/", ".csv"))
    rows = L.csv_rows(files, keep=("path",))
    return (rows.where(F.size("fields") != F.size("header"))
            .select("path", base_name(F.col("path")).alias(L.FILE), "record_no",
                    F.size("fields").alias("n_fields"), F.size("header").alias("n_header")))


def late_and_changed_files(spark: SparkSession, base_dir: str, late_days: int = 7) -> DataFrame:
    """Paths that arrive late (old modification time) or change after their first arrival.

    The largest modification time seen before each arrival is a running
    maximum over arrival order, computed per arrival day (distributed) and
    carried across days from a small per-day aggregate.
    """
    rows = Inputs(spark, base_dir).landing_files.select(
        "path", "arrival_time", "modification_time", "length", F.sha2("content", 256).alias("digest")).distinct()
    rows = rows.withColumn("day", utc_day(F.col("arrival_time")))
    per_day = rows.groupBy("day").agg(F.max("modification_time").alias("day_max"))
    before_day = per_day.select("day", F.max("day_max").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("prev_days_max"))
    within = Window.partitionBy("day").orderBy(F.unix_micros("arrival_time")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.join(before_day, "day").withColumn("same_day_max", F.max("modification_time").over(within))
    seen_before = F.greatest("prev_days_max", "same_day_max")
    per_path = rows.groupBy("path").agg(
        F.min_by(F.struct("modification_time", seen_before.alias("seen")), "arrival_time").alias("first"),
        F.min("arrival_time").alias("first_arrival"),
        F.countDistinct("length", "digest").alias("contents"),
        F.countDistinct("arrival_time", "digest").alias("versions"))
    limit = F.timestamp_micros(F.unix_micros(F.col("first.seen")) - F.lit(late_days * MICROS_PER_DAY))
    late = F.coalesce(F.col("first.modification_time") < limit, F.lit(False))
    changed = F.col("contents") > 1
    return (per_path.select("path", "first_arrival", late.alias("late"), changed.alias("changed"),
                            F.col("versions").cast("long").alias("versions"))
            .where(F.col("late") | F.col("changed")))


def merge_upsert_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """MERGE the latest landed record per customer into the table with the smallest id, as one new version."""
    inp = Inputs(spark, base_dir)
    tables = ChangeLogTables(spark, work_dir(spark, "merge"), inp.customer_ops, inp.table_log,
                             clock=lambda: END_OF_PERIOD)
    target_id = H.commits(inp.table_log).agg(F.min("table_id")).first()[0]
    files = L.first_arrivals(L.files_under(inp.landing_files, "/input/", ".csv"))
    rows = L.csv_rows(files, keep=("path", "first_arrival"))
    src_cols = ("CustomerID", "FullName", "Email", "SignUpDate", "City", "Country")
    dst_cols = ("customer_id", "full_name", "email", "signup_date", "city", "country")
    source = rows.select(*[L.field_by_name(c).alias(d) for c, d in zip(src_cols, dst_cols)],
                         F.struct("first_arrival", "path", "record_no").alias("order")).where(
        F.col("customer_id").isNotNull())
    # The latest-arriving file wins, and within it the last record; path and record number rule out ties.
    latest = source.groupBy("customer_id").agg(F.max_by(F.struct(*dst_cols[1:]), "order").alias("s"))
    batch = latest.select("customer_id", "s.*")
    tables.merge(target_id, batch, set_on_match=list(dst_cols[1:]), insert_values={"phone": F.lit(None)})
    return tables.current().where(F.col("table_id") == target_id).select(*H.ROW_COLUMNS)


# Expected-result SQL (DuckDB) over the same tables, used by the tests to check the job above.
LATE_AND_CHANGED_FILES_SQL = """
WITH deliveries AS (SELECT DISTINCT path, arrival_time, modification_time, length, md5(content) AS h
                    FROM landing_files),
seen AS (SELECT d.*, (SELECT max(e.modification_time) FROM deliveries e WHERE e.arrival_time < d.arrival_time)
                       AS before_max
         FROM deliveries d),
per_path AS (SELECT path, min(arrival_time) AS first_arrival,
                    arg_min(modification_time, arrival_time) AS first_mtime,
                    arg_min(before_max, arrival_time) AS first_before_max,
                    count(DISTINCT (length, h)) AS contents, count(DISTINCT (arrival_time, h)) AS versions
             FROM seen GROUP BY path)
SELECT path, first_arrival, coalesce(first_mtime < first_before_max - INTERVAL 7 DAY, false) AS late,
       contents > 1 AS changed, CAST(versions AS BIGINT) AS versions
FROM per_path
WHERE coalesce(first_mtime < first_before_max - INTERVAL 7 DAY, false) OR contents > 1
"""

INSERT_VALUES_SQL = """
SELECT CAST(s_suppkey AS BIGINT) AS id, s_name AS name FROM supplier
UNION ALL SELECT 0, 'Head office'
"""
