"""Byte-level BPE over Spark tables: encode texts to token ids and decode ids to bytes.

A text is cut into overlapping chunks. Each chunk is split into pre-tokens on its own, and neighbouring chunks
are stitched at the first place in their overlap where both begin a pre-token: the split pattern only looks
forward, so both go on alike from there. The pieces between the stitches are then encoded on their own, and
their ids follow each other. A pre-token that spans a whole overlap joins its two chunks into one piece.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.text import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 10
# White space so long that matching the pattern, which takes a step back for each character of it, could exhaust the stack.
LONG_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_IDS = np.dtype("<u4")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a ``.tiktoken`` rank file, or from the vocabulary of a byte-level ``.json`` tokenizer."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # Byte-level vocabularies write printable bytes as themselves and the others as code points from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(shown))}
        special = {token["id"] for token in content["added_tokens"]}
        return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int], chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._chunk, self._overlap = chunk, overlap

    def pieces(self, text: str) -> Iterator[str]:
        """Parts of a text that begin and end between pre-tokens, most of them a chunk long. None ends in white space,
        as the pattern splits that by what follows."""
        begin, cut = 0, self._chunk
        while cut + self._overlap < len(text):
            # The overlap as the chunk before sees it, from a true boundary, and as the next chunk sees it, from anywhere.
            ahead = {m.start() for m in self._pattern.finditer(text, cut, cut + self._overlap)} - {cut}
            stitch = next((m.start() for m in self._pattern.finditer(text, begin, cut + self._overlap)
                           if m.start() in ahead and not text[m.start() - 1].isspace()), None)
            if stitch is not None:
                yield text[begin:stitch]
                begin = stitch
            cut += self._chunk
        yield text[begin:]

    def _ids(self, text: str) -> Iterator[list[int]]:
        """The ids of a text's parts. Very long white space is one pre-token, but for its last character if a word follows."""
        begin = 0
        for space in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = space.end() - (space.end() < len(text))
            yield from map(self._encoding.encode_ordinary, self.pieces(text[begin:space.start()]))
            yield self._encoding._encode_single_piece(text[space.start():end])
            begin = end
        yield from map(self._encoding.encode_ordinary, self.pieces(text[begin:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return [b"".join(np.array(ids, _IDS).tobytes() for ids in self._ids(text)) for text in texts]


def send_ranks(df: DataFrame, path: str) -> Broadcast[dict[bytes, int]]:
    """A vocabulary, which has a fixed size, for all workers."""
    return df.sparkSession.sparkContext.broadcast(read_ranks(path))


def encode_texts(docs: DataFrame, vocabulary: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit token ids).

    No special tokens are added, and their strings in a text are ordinary text. Null and empty texts have no ids.
    Repeated rows and null identifiers get a row each; an empty table gives an empty result; further columns are
    ignored.
    """
    ranks = send_ranks(docs, vocabulary)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in small_batches(batches, "text"):
            ids = encoder.encode(pc.fill_null(batch["text"], "").to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return rows.mapInArrow(encode, rows.select("doc_id").schema.add("ids", "binary"))


def decode_ids(rows: DataFrame, vocabulary: str, *, ids_column: str = "ids") -> DataFrame:
    """The rows with ``decoded`` (binary): the bytes of their tokens one after another. Null ids decode to nothing."""
    ranks = send_ranks(rows, vocabulary)
    columns = [c for c in rows.columns if c != "decoded"]
    rows = rows.select(*columns)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.empty(max(ranks.value.values()) + 1, object)
        for token, i in ranks.value.items():
            tokens[i] = token
        for batch in small_batches(batches, ids_column):
            texts = [b"".join(tokens[np.frombuffer(ids or b"", _IDS)]) for ids in batch[ids_column].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*columns, "decoded"])

    return rows.mapInArrow(decode, rows.select("*").schema.add("decoded", "binary"))
