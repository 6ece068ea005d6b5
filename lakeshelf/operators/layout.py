"""File layout: write rows clustered by columns so data files cover disjoint key ranges.

Clustering is a range shuffle on the clustering columns followed by a sort
inside each partition; each partition becomes one file, so files of one write
never overlap in key range and Parquet min/max statistics can skip whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.session import materialize


def clustered(df: DataFrame, keys: list[str], group_by: list[str] | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``group_by`` then ``keys``."""
    order = list(group_by or []) + list(keys)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_clustered(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    writer = clustered(df, keys, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def file_ranges(df: DataFrame, key: str, group_by: list[str] | None = None) -> DataFrame:
    """Key range of every data file behind ``df``: ``group_by, file, min_key, max_key, n``."""
    cols = list(group_by or [])
    return (df.select(*cols, F.col("_metadata.file_path").alias("file"), F.col(key).alias("k"))
            .groupBy(*cols, "file").agg(F.min("k").alias("min_key"), F.max("k").alias("max_key"),
                                        F.count("*").alias("n")))


def running_sums(df: DataFrame, group: str, order: list[str], sums: dict[str, str]) -> DataFrame:
    """``df`` with running sums within each group: ``sums`` names, for each new column, the one that it adds up.

    Rows are dealt out in sorted ranges, so a group of any size is spread over many tasks. Each range is summed on its own,
    and what earlier ranges of the group add up to is added: a table with a row for each group and range.
    """
    ranged = materialize(clustered(df, order, [group]).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "range").agg(*[F.sum(column).alias(name) for name, column in sums.items()]).select(
        group, "range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in sums])
    within = Window.partitionBy(group, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(totals, [group, "range"]).select(
        *df.columns, *[(F.sum(column).over(within) + F.col(f"{name}_before")).alias(name) for name, column in sums.items()])
