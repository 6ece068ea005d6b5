"""Exact de-duplication by sorting contents.

Rows are dealt to tasks by ranges of their content, with splitters that Spark samples, and each task sorts
its range on disk if need be, so equal contents become neighbours and are told apart by comparing them in
full. Only a digest of each distinct content leaves the sort, to give every document its verdict.

A content that many documents share would fill one range. Contents that hold more than a thousandth of all
rows (there can be no more than a thousand) are therefore sorted in slices, whose results are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000
SLICES = 64
PREFIX = 24


def mark_exact_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      keep: str = "smallest", normalise=lambda text: text) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``normalise`` maps the text column to the content that is compared; ``keep`` (``smallest`` or
    ``largest``) says which identifier of a group of equals stays. Null texts count as empty. Rows that
    repeat the identifier that stays are the same document and stay with it; a null identifier stays only
    in a group that has no other. An empty table gives an empty result; further columns are ignored.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    content: Column = F.coalesce(normalise(F.col(text_column)), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), content.alias("content"))

    hashed = rows.select(F.xxhash64("content").alias("h"))
    share = F.greatest(F.lit(SLICES), F.lit(hashed.count() / HOT_SHARE))
    hot = hashed.groupBy("h").count().where(F.col("count") > share).select("h")
    sliced = (rows.withColumn("h", F.xxhash64("content"))
              .join(F.broadcast(hot.withColumn("hot", F.lit(True))), "h", "left")
              .withColumn("slice", F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).otherwise(0)))

    # Splitters are sampled from a content's first characters and its hash: the driver never sees whole texts.
    order = [F.left("content", F.lit(PREFIX)).alias("prefix"), "h", "slice"]
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id"))  # Spark aggregates structs in sorted order, row by row
    contents = (sliced.select(*order, "content", "doc_id").repartitionByRange("prefix", "h", "slice")
                .groupBy("prefix", "h", "slice", "content").agg(chosen(named).alias("keep"), F.count("*").alias("group_size"))
                .select(F.sha2(F.encode("content", "UTF-8"), 256).alias("text_sha256"), "keep.doc_id", "group_size")
                .withColumnRenamed("doc_id", "keep_id"))
    groups = contents.groupBy("text_sha256").agg(chosen("keep_id").alias("keep_id"),
                                                 F.sum("group_size").alias("group_size"))
    digests = rows.select("doc_id", F.sha2(F.encode("content", "UTF-8"), 256).alias("text_sha256"))
    return (digests.join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
