"""Jobs that bring customer records from many places together: one record per customer, and their history over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.operators import history as H
from lakeshelf.operators.catalog import drop_states
from lakeshelf.session import materialize, work_dir
from lakeshelf.sources import landing as L
from lakeshelf.sources.tables import Inputs

DIMENSION = {"full_name": "FullName", "email": "Email", "signup_date": "SignUpDate", "city": "City", "country": "Country",
             "phone": "Phone", "loyalty_tier": "LoyaltyTier"}


def unified_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per customer of all tables that are not dropped: the most recently written value of each column.

    Empty values never replace others. ``conflicts`` names the columns on which the tables disagree.
    """
    inp = Inputs(spark, base_dir)
    live = drop_states(inp.table_log).where(~F.col("dropped")).select("table_id")
    rows = H.current_states(inp.customer_ops, inp.table_log, ("commit_ts",)).where(F.col(H.KEY).isNotNull()).join(live, "table_id")
    given = {c: F.when(F.trim(c) != "", F.col(c)) for c in H.VALUE_COLUMNS}
    newest = F.struct("commit_ts", (-F.col("table_id")).alias("table"))
    merged = rows.groupBy(H.KEY).agg(
        F.count("*").alias("n_tables"),
        *[F.max_by(c, F.when(value.isNotNull(), newest)).alias(c) for c, value in given.items()],
        *[(F.min(value) != F.max(value)).alias(f"{c}_differs") for c, value in given.items()])
    conflicts = F.filter(F.array(*[F.when(F.col(f"{c}_differs"), c) for c in sorted(given)]), lambda name: name.isNotNull())
    return merged.select(H.KEY, *H.VALUE_COLUMNS, "n_tables", conflicts.alias("conflicts"))


def as_date(text: Column) -> Column:
    """The date written as YYYY-MM-DD, MM/DD/YYYY or YYYY-MM-DDThh:mm:ssZ; NULL for any other text and for impossible dates."""
    text = F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    return F.regexp_extract(text, r"\A(\d{4}-\d\d-\d\d)(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?\z", 1).try_cast("date")


def customer_records(parsed: DataFrame) -> DataFrame:
    """Records of parsed files with trimmed text and ``complete``: whether they have an identifier and their header's fields.

    Each column is a struct with its value, or NULL if the file's header lacks it.
    """

    def value(name: str) -> Column:
        text = F.trim(L.field_by_name(name))
        return F.when(text != "", text)

    def column(name: str, header_name: str) -> Column:
        text = value(header_name)
        return F.when(L.header_index(header_name) > 0, F.struct((as_date(text) if name == "signup_date" else text).alias("value"))).alias(name)

    return L.data_records(parsed).select(
        "path", "record_no", "header", "fields", F.col("modification_time").alias("valid_from"), value("CustomerID").alias("customer_id"),
        *[column(name, header_name) for name, header_name in DIMENSION.items()],
        (value("CustomerID").isNotNull() & (F.size("fields") == F.size("header"))).alias("complete"))


def customer_periods(records: DataFrame) -> DataFrame:
    """The periods in which each customer's values stood, from complete :func:`customer_records`.

    Customers are followed month by month: what one month leaves behind is small and is handed to the next, so that a
    customer who is in every file doesn't end up in one task.
    """
    names = list(DIMENSION)
    month = ["customer_id", "month"]
    one = records.groupBy("customer_id", "valid_from").agg(
        F.max_by(F.struct(*names), F.struct("path", "record_no")).alias("r")).select(
        "customer_id", F.trunc("valid_from", "month").alias("month"), "valid_from", "r.*")
    one = materialize(one, "customer-records")

    earlier = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    left = one.groupBy(*month).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("valid_from"))).alias(c) for c in names])
    handed = left.select(*month, (F.count("*").over(earlier) > 0).alias("known"), *[F.last(c, True).over(earlier).alias(f"{c}_before") for c in names])

    within = Window.partitionBy(*month).orderBy("valid_from")
    filled = one.join(handed, month).select(
        *month, "valid_from", "known", *[f"{c}_before" for c in names],
        *[F.coalesce(F.last(c, True).over(within), f"{c}_before")["value"].alias(c) for c in names])
    first = F.row_number().over(within) == 1
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.when(first, F.col(f"{c}_before.value")).otherwise(F.lag(c).over(within))) for c in names])
    opened = materialize(filled.withColumn("same", same & (~first | F.col("known"))).where(~F.col("same")).select(*month, "valid_from", *names), "periods")

    starts = opened.groupBy(*month).agg(F.min("valid_from").alias("start"))
    later = starts.select(*month, F.lead("start").over(Window.partitionBy("customer_id").orderBy("month")).alias("next_month"))
    valid_to = F.coalesce(F.lead("valid_from").over(within), "next_month")
    return opened.join(later, month).select("customer_id", *names, "valid_from", valid_to.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def write_customer_dimension(spark: SparkSession, listing: DataFrame, location: str) -> tuple[str, str]:
    """Write the dimension and the quarantined records (with their path, place and fields) under ``location``; returns both paths."""
    files = L.first_arrivals(L.files_under(listing, "/input/", ".csv"))
    records = customer_records(materialize(L.parse_csv(files, keep=("path", "modification_time")), "parsed-files"))
    dimension, quarantine = f"{location}/dimension", f"{location}/quarantine"
    records.where(~F.col("complete")).select("path", "record_no", "header", "fields").write.parquet(quarantine)
    customer_periods(records.where("complete")).write.parquet(dimension)
    return dimension, quarantine


def customer_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed customer dimension with full history; late files take their place in the past, bad records are put aside."""
    dimension, _ = write_customer_dimension(spark, Inputs(spark, base_dir).landing_files, work_dir(spark, "customer-dimension"))
    return spark.read.parquet(dimension)
