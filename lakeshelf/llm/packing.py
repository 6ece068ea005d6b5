"""Packing documents into training sequences by power-of-two pieces.

A document's tokens are cut into pieces as long as the binary digits of their number say: whole sequences of
the greatest length first, then one piece for each further power of two that the rest needs. Each piece is a
sequence of its own, so none crosses documents and none needs padding; batches are drawn from one ``bucket`` of
equally long sequences at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.bpe import Encoder, send_ranks
from lakeshelf.llm.text import small_batches


def binary_pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For documents of so many tokens: the document number, start and length of every piece, in order."""
    powers = longest >> np.arange(longest.bit_length())
    counts = np.column_stack([tokens // longest, *((tokens & p) // p for p in powers[1:])]).astype(np.int64)
    doc = np.repeat(np.arange(len(tokens)), counts.sum(axis=1))
    length = np.repeat(np.tile(powers, len(tokens)), counts.ravel())
    ends = np.cumsum(length)
    return doc, ends - length - (np.cumsum(tokens) - tokens)[doc], length


def pack_documents(docs: DataFrame, vocabulary: str, *, end_id: int = 1, longest: int = 2048,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, bucket, sequence_id, offset``.

    ``ids`` is binary (little-endian unsigned 32-bit ids) and ``end_id`` follows each document. ``longest`` must be a
    power of two. ``sequence_id`` is unique within the result and ``offset`` is 0, as each piece fills its sequence.
    Null and empty texts hold the end alone. Repeated rows and null identifiers are documents of their own; an
    empty table gives an empty result; further columns are ignored.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    ranks = send_ranks(docs, vocabulary)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in small_batches(batches, "text"):
            ids = [i + end for i in encoder.encode(pc.fill_null(batch["text"], "").to_pylist())]
            tokens = np.array([len(i) // 4 for i in ids], np.int64)
            doc, start, length = binary_pieces(tokens, longest)
            parts = [ids[d][4 * s:4 * e] for d, s, e in zip(doc.tolist(), start.tolist(), (start + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(parts, pa.binary()),
                 pa.array(tokens[doc])], names=names)

    schema = rows.select("doc_id").schema.add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long")
    return (rows.mapInArrow(pack, schema)
            .withColumns({"bucket": F.col("length"), "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))
