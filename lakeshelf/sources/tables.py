"""Read the project's input tables from a folder of Parquet tables.

Each table is stored as ``<base_dir>/<name>.parquet`` (a file or a folder of
part files). Only the columns a job selects are read: Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy accessors for the tables a lakehouse operations job reads."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def customer_ops(self) -> DataFrame:
        return self.table("customer_ops")

    @property
    def table_log(self) -> DataFrame:
        return self.table("table_log")

    @property
    def file_log(self) -> DataFrame:
        return self.table("file_log")

    @property
    def storage_files(self) -> DataFrame:
        return self.table("storage_files")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def memberships(self) -> DataFrame:
        return self.table("memberships")

    @property
    def access_rules(self) -> DataFrame:
        return self.table("access_rules")

    @property
    def alert_rules(self) -> DataFrame:
        return self.table("alert_rules")
