"""Removing long passages that repeat anywhere in a corpus, by run-length compressed Burrows-Wheeler transforms.

A byte is removed if it lies in a string of ``length`` bytes that starts at another place too. Strings that are equal
must meet, so they are dealt out by their *anchor*, the least hash of the 32-byte grams in them. Neighbouring strings
mostly share their anchor and travel together as one piece of text.

1. Only hashes of pieces are counted at first. A piece whose anchor occurs once repeats nowhere. A piece that occurs
   as a whole again is removed as a whole, in however many documents it stands.
2. What is left are the edges of repeated passages: different pieces with one anchor. Each task builds the
   Burrows-Wheeler transform of its pieces, compressed into runs of equal letters, and samples the common prefix with
   the neighbouring suffix at both ends of every run. Elsewhere it is one less than at the text position before, so one
   pass over the text gives all matching statistics, and with them the strings that occur twice.
3. An anchor with more different pieces than one task should hold has its strings counted by 128-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakeshelf.session import intermediate_tables, materialize, write_table
from lakeshelf.llm.text import LOWER_BYTE_VALUES, RangeHashes, mix, small_batches, text_bytes, unused_name

GRAM = 32
MOST_PIECES = 8192
INDEX_BYTES = 1 << 20


def find_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of successive strings with one anchor: text number, start in it, number of strings, anchor, digest of the
    piece, and whether its anchor occurs in it more than once, as in text that repeats itself within the piece."""
    wide = length - GRAM + 1
    last = np.repeat(offsets[1:], np.diff(offsets)) - length
    valid = np.flatnonzero(np.arange(len(data)) <= last)
    names = ("text", "start", "n", "anchor", "digest", "again")
    if not len(valid):
        return {name: np.zeros(0, np.int64) for name in names}
    hashes = RangeHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least, covered = grams, 1
    while 2 * covered <= wide:
        least, covered = np.minimum(least[:-covered], least[covered:]), 2 * covered
    if covered < wide:
        least = np.minimum(least[:len(least) - (wide - covered)], least[wide - covered:])
    anchor = least[valid]
    new = np.ones(len(valid), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1] + 1)
    begin = np.flatnonzero(new)
    n = np.diff(np.append(begin, len(valid)))
    start, anchor = valid[begin], anchor[begin]
    held = n + wide - 1
    first = np.cumsum(held) - held
    inside = np.repeat(start - first, held) + np.arange(held.sum())
    again = np.add.reduceat((grams[inside] == np.repeat(anchor, held)).astype(np.int32), first) > 1
    text = np.searchsorted(offsets, start, "right") - 1
    return {"text": text, "start": start - offsets[text], "n": n, "anchor": anchor.view(np.int64),
            "digest": hashes.of(start, start + n + length - 1).view(np.int64), "again": again}


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Text positions in the order of their suffixes."""
    n = len(data)
    words = np.ndarray(n, ">u8", np.concatenate([data, np.zeros(8, np.uint8)]).tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, bool)
    new[1:] = words[order][1:] != words[order][:-1]
    rank = np.zeros(2 * n + 1, np.int64)
    compared = 8
    while True:
        heads = np.flatnonzero(new)
        rank[order] = np.repeat(heads, np.diff(np.append(heads, n))) + 1  # 0 stands beyond the text's end
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            return order
        held = order[tied]
        keys = rank[held] * (n + 1) + rank[np.minimum(held + compared, n)]
        by = np.argsort(keys, kind="stable")
        order[tied], keys = held[by], keys[by]
        new[tied[1:]] = keys[1:] != keys[:-1]
        compared *= 2


def common_prefix(data: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many bytes from each position i on equal those from j on."""
    n = len(data)
    words = np.ndarray(n + 1, ">u8", np.concatenate([data, np.zeros(9, np.uint8)]).tobytes(), strides=(1,))
    length, active = np.zeros(len(i), np.int64), np.arange(len(i))
    while len(active):
        a, b = i[active] + length[active], j[active] + length[active]
        differ = words[np.minimum(a, n)].astype(np.uint64) ^ words[np.minimum(b, n)].astype(np.uint64)
        same = differ == 0
        ended = active[~same]
        # Leading zero bytes of the difference, from its binary exponent.
        length[ended] += 7 - (np.frexp(differ[~same].astype(np.float64))[1] - 1) // 8
        length[active[same]] += 8
        active = active[same & (np.maximum(a, b) + 8 <= n)]
    return np.minimum(length, n - np.maximum(i, j))


def matching_statistics(data: np.ndarray) -> np.ndarray:
    """For each position, the longest string from there on that starts elsewhere too, from samples at run ends."""
    order = suffix_order(data)
    letters = np.where(order == 0, 256, data[order - 1])  # the letter before each suffix; the whole text has one of its own
    change = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    best = np.zeros(len(data), np.int64)
    at = np.arange(len(data))
    for end, neighbour in ((np.append(0, change), -1), (np.append(change - 1, len(data) - 1), 1)):
        other = end + neighbour
        inside = (other >= 0) & (other < len(data))
        sample = np.zeros(len(end), np.int64)
        sample[inside] = common_prefix(data, order[end[inside]], order[other[inside]])
        known = np.full(len(data), -1)
        known[order[end]] = sample
        last = np.maximum.accumulate(np.where(known >= 0, at, 0))
        best = np.maximum(best, known[last] - (at - last))
    return best


def _repeated_strings(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece number, first and last start of each run of strings that occur twice among the pieces."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    # A byte that UTF-8 never uses ends each piece.
    joined = np.insert(data, offsets[1:], 255)
    piece = np.repeat(np.arange(len(size)), size + 1)
    begin = offsets[:-1] + np.arange(len(size))
    left = (begin + size)[piece] - np.arange(len(joined))
    found = np.flatnonzero((matching_statistics(joined) >= length) & (left >= length))
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1] + 1) | (piece[found[1:]] != piece[found[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1 if len(found) else first
    return piece[found[first]], (found - begin[piece[found]])[first], (found - begin[piece[found]])[last]


def _index(pieces: DataFrame, length: int) -> DataFrame:
    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        piece, first, last = _repeated_strings(table["piece"].combine_chunks(), length)
        key, start, is_open = (table[c].to_numpy() for c in ("key", "start", "open"))
        piece, first, last = (x[is_open[piece]] for x in (piece, first, last))
        return pa.RecordBatch.from_arrays([pa.array(key[piece]), pa.array(start[piece] + first), pa.array(start[piece] + last + length)],
                                          names=["key", "start", "end"])

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches, "piece", INDEX_BYTES):
            anchors = batch["anchor"].to_numpy()
            if size >= INDEX_BYTES:  # finish the last anchor first: its pieces must meet in one index
                cut = int(np.searchsorted(anchors, held[-1]["anchor"][-1].as_py(), "right"))
                if cut < len(anchors):
                    yield search([*held, batch.slice(0, cut)])
                    held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += batch["piece"].nbytes
        if held:
            yield search(held)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search_all, "key long, start long, end long")


def _count_strings(pieces: DataFrame, length: int) -> DataFrame:
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "piece", 1 << 16):
            data, offsets = text_bytes(batch["piece"])
            n = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(n)), n)
            start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = offsets[row] + start
            a, b = (RangeHashes(data, values).of(at, at + length).view(np.int64) for values in (mix(np.arange(256) + 999), LOWER_BYTE_VALUES[::-1] * np.uint64(3) + mix(np.arange(256))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), batch["key"].take(pa.array(row)), pa.array(batch["start"].to_numpy()[row] + start),
                 batch["open"].take(pa.array(row))], names=["a", "b", "key", "start", "open"])

    strings = pieces.select("key", "start", "open", "piece").mapInArrow(fingerprints, "a long, b long, key long, start long, open boolean")
    twice = strings.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    return strings.where("open").join(twice, ["a", "b"]).select("key", "start", (F.col("start") + length).alias("end"))


def _keyed(docs: DataFrame, id_column: str, text_column: str, key: str = "repeat_key") -> DataFrame:
    """Rows with a key of their own; rows that are equal in identifier and text share it, as they share their spans."""
    return docs.withColumn(key, F.xxhash64(id_column, F.coalesce(text_column, F.lit(""))))


def _covered(keyed: DataFrame, text_column: str, length: int, most_pieces: int) -> DataFrame:
    """``repeat_key`` and ``repeat_spans``: byte ranges, which may overlap, that strings with another start cover."""
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    keyed = keyed.select(F.col("repeat_key").alias("key"), F.coalesce(text_column, F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            found = find_pieces(*text_bytes(batch["text"]), length)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(found["text"])), *(pa.array(found[c].astype(np.int64)) for c in ("start", "n", "anchor", "digest", "again"))],
                names=["key", "start", "n", "anchor", "digest", "again"])

    pieces = materialize(keyed.mapInArrow(cut, "key long, start long, n long, anchor long, digest long, again long"), "pieces")
    variants = pieces.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "n")).alias("one"), F.max("again").alias("again"))
    whole = pieces.join(variants.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "key", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end"))

    met = variants.groupBy("anchor").agg(F.count("*").alias("variants"), F.max("again").alias("any_again")).where("variants > 1 or any_again > 0")
    unsure = (variants.join(met, "anchor").groupBy("one.key").agg(F.collect_list(F.struct(
        "anchor", "one.start", "one.n", (F.col("copies") == 1).alias("open"), (F.col("variants") > most_pieces).alias("many"))).alias("parts")))
    text = F.encode("text", "UTF-8")
    edges = materialize(keyed.join(unsure, "key").select("key", text.alias("bytes"), F.explode("parts").alias("part")).select(
        "key", "part.*", F.substring("bytes", (F.col("part.start") + 1).cast("int"), (F.col("part.n") + (length - 1)).cast("int")).alias("piece"))
        .drop("n"), "edges")
    partly = _index(edges.where("not many"), length).union(_count_strings(edges.where("many"), length))

    return (whole.union(partly).groupBy(F.col("key").alias("repeat_key"))
            .agg(F.collect_list(F.struct("start", "end")).alias("repeat_spans")))


def _cut_out(texts: pa.Array, spans: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of each text, and which of them lie in its spans."""
    data, offsets = text_bytes(texts)
    owner = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
    flat = spans.flatten()
    step = np.zeros(len(data) + 1, np.int32)
    np.add.at(step, offsets[owner] + flat.field("start").to_numpy(), 1)
    np.add.at(step, offsets[owner] + flat.field("end").to_numpy(), -1)
    gone = np.cumsum(step[:-1]) > 0
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield data[a:b], gone[a:b]


def remove_repeats(docs: DataFrame, *, length: int = 200, most_pieces: int = MOST_PIECES, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, spans, kept``.

    ``spans`` are the removed byte ranges (``start``, ``end``) of the UTF-8 text, as long as can be, and ``kept`` (binary) the
    other bytes. Repeats are judged on the texts as given, so no copy of a passage stays. Null texts count as empty and
    shorter texts lose nothing. Repeated rows repeat each other; null identifiers are documents of their own; an empty
    table gives an empty result; further columns are ignored.
    """
    keyed = _keyed(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), "doc_id", "text")
    rows = keyed.join(_covered(keyed, "text", length, most_pieces), "repeat_key", "left").select("doc_id", "text", "repeat_spans")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            out = []
            for data, gone in _cut_out(batch["text"], batch["repeat_spans"]):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                out.append((len(data), int(gone.sum()), [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()], data[~gone].tobytes()))
            n_bytes, n_removed, removed, kept = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    schema = rows.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long").add(
        "spans", ArrayType(StructType().add("start", "long").add("end", "long"))).add("kept", "binary")
    return rows.mapInArrow(apply, schema)


def without_repeats(docs: DataFrame, *, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows and columns of ``docs``, their texts without what :func:`remove_repeats` removes. Characters of which only
    some bytes stay are left out; texts that lose nothing stay as they are."""
    spark, name = docs.sparkSession, unused_name(docs.columns, "repeat")
    keyed = _keyed(docs, id_column, text_column, f"{name}_key")
    with intermediate_tables(spark):
        texts = keyed.select(F.col(f"{name}_key").alias("repeat_key"), F.col(text_column).alias("text"))
        spans = write_table(_covered(texts, "text", length, MOST_PIECES), "repeat-spans")
    spans = spark.read.parquet(spans).toDF(f"{name}_key", f"{name}_spans")
    rows = keyed.join(spans, f"{name}_key", "left").select(*docs.columns, f"{name}_spans")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            texts = [data[~gone].tobytes().decode("utf-8", "ignore") for data, gone in _cut_out(batch[text_column], batch[f"{name}_spans"])]
            at = batch.schema.get_field_index(text_column)
            cut = pa.array(texts, batch[text_column].type)
            yield batch.set_column(at, text_column, pc.if_else(pc.is_null(batch[text_column]), batch[text_column], cut)).drop_columns(f"{name}_spans")

    return rows.mapInArrow(apply, docs.schema)
