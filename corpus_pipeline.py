"""A corpus from raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a table, which is written before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import bpe, exact, minhash, packing, quality, repeats
from lakeshelf.llm.text import unused_name
from lakeshelf.session import delete_table, intermediate_tables, materialize, write_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the base rules and whose statistics the isolation forest does not find odd."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return quality.keep_good(docs, quality.fit_forest(docs, labels))


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number for each row that a second reading repeats: from its place in a file, or else written down."""
    try:
        placed = docs.withColumns({name: F.col("_metadata.row_index"), f"{name}_file": F.col("_metadata.file_path")})
    except AnalysisException:  # not a table in files
        return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
    files = sorted(file for (file,) in docs.select("_metadata.file_path").distinct().collect())
    names = docs.sparkSession.createDataFrame(list(zip(files, range(len(files)))), f"`{name}_file` string, `{name}_part` long")
    numbered = placed.join(F.broadcast(names), f"{name}_file")  # a row per file
    return numbered.withColumn(name, F.shiftleft(f"{name}_part", 40) + F.col(name)).select(*docs.columns, name)


def _keep_one_row(docs: DataFrame, group_rows: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """One row of each group: the one with the smallest identifier, a null one only if there is no other.

    Identifiers may repeat or be null, so rows are told apart by a number of their own. ``group_rows`` gets ``doc_id`` (the
    number) and ``text``, and returns ``doc_id`` and the column ``group``. Only the numbers of dropped rows are kept.
    """
    spark, name = docs.sparkSession, unused_name(docs.columns, "row_number")
    rows = _numbered(docs, name)
    with intermediate_tables(spark):
        groups = group_rows(rows.select(F.col(name).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
        order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
        named = materialize(rows.select(F.col(name).alias("row"), "doc_id").join(groups, "row"), "groups")
        first = named.groupBy("group").agg(F.min(order).alias("first"))
        dropped = write_table(named.join(first.select("first.row"), "row", "left_anti").select("row"), "dropped-rows")
    return rows.join(spark.read.parquet(dropped).withColumnRenamed("row", name), name, "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group with equal texts."""
    return _keep_one_row(docs, lambda rows: exact.mark_exact_copies(rows), "text_sha256")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group linked by similar sets of five-word shingles."""
    return _keep_one_row(docs, lambda rows: minhash.near_duplicates(rows), "component_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that stand in several places."""
    cut = repeats.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths up to 2,048 tokens."""
    return packing.pack_documents(docs, bpe.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base_dir``. What a stage wrote on the way is deleted once its result is."""
    docs, earlier = spark.read.parquet(f"{base_dir}/documents.parquet"), None
    for name, stage in STAGES:
        with intermediate_tables(spark):
            result = write_table(stage(spark, docs, base_dir), name.replace(" ", "-"))
        if earlier:
            delete_table(spark, earlier)
        docs, earlier = spark.read.parquet(result), result
    return docs
