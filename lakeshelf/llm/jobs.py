"""Ready-made jobs over a folder with the tables ``documents``, ``labels``, ``pages`` and ``conversations``.

Each job takes ``(spark, base_dir)``, applies one operator to a whole table with production settings, and
returns a compact digest of the operator's result: identifiers, counts and checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm import bpe, brown, chat, exact, licenses, manifest, minhash, packing, prefixes, quality, repeats, warc, wrapper
from lakeshelf.session import work_dir


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays: the one with the largest identifier."""
    return exact.mark_exact_copies(read(spark, base_dir, "documents"), keep="largest")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that repeat anywhere."""
    return repeats.remove_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrapper.extract_main_text(read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by at least 80 percent; the first of each group stays."""
    return minhash.near_duplicates(read(spark, base_dir, "documents"), words=2)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model learnt from nine tenths of them."""
    return brown.score_texts(read(spark, base_dir, "documents"))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again: counts and checksums of both."""
    vocabulary = bpe.tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(read(spark, base_dir, "documents"), vocabulary)
    return bpe.decode_ids(encoded, vocabulary).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read them back: their turns, and the text that a model learns from."""
    formatted = chat.format_conversations(turns)
    read_back = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                 chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(lines, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the licence it names."""
    return licenses.find_licenses(read(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens: a row per piece, with a checksum of its ids."""
    packed = packing.pack_documents(read(spark, base_dir, "documents"), bpe.tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by rule statistics and an isolation forest fitted on the labelled ones."""
    docs = read(spark, base_dir, "documents")
    return quality.judge_quality(docs, quality.fit_forest(docs, read(spark, base_dir, "labels")))


def dataset_manifest(docs: DataFrame) -> DataFrame:
    """Publish a Merkle root for documents and check, against each one's proof, the text shown now: ``shown_text``."""
    def digest(text: str) -> Column:
        return manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))

    leaves = docs.select("doc_id", "source", digest("text").alias("leaf"), digest("shown_text").alias("shown_leaf"))
    proven = manifest.prove_rows(leaves, kept=("shown_leaf",))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        manifest.fold_proof(F.col("shown_leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def web_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page into web archives and read them back: length and digest of each body, and where it is stored."""
    path = work_dir(spark, "archives")
    warc.write_archives(read(spark, base_dir, "pages"), path)
    page = [F.split(name, ":")[2].try_cast("long") for name in ("record_id", "refers_to")]
    return warc.read_archives(spark, path).select(
        page[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page[1].alias("refers_to"))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix tree of all conversations, those without turns included."""
    return prefixes.prefix_tree(turns, conversations).withColumn("depth", F.col("depth").cast("long"))
