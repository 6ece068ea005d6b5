"""Quality rules: statistics of every text, and an isolation forest that finds documents with odd ones.

An isolation tree splits a small sample at random values of random statistics. A document whose statistics
lie apart from the sample's reaches a leaf after few splits. The forest grows on labelled documents of good
quality, and the labelled documents also set the path length below which a document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.text import RangeHashes, count_by_text, find_words, mix, small_batches, text_bytes

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def count_rules(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text; null and empty texts have none of anything.

    ``word_chars`` counts code points in words, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with
    a word that equal an earlier line, ``n_repeat_words`` words in three-word windows that the text holds at least
    twice, ``n_upper`` letters A-Z and ``n_marks`` other ASCII punctuation than full stops and commas.
    """
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    hashes = RangeHashes(data)
    n_words = np.diff(words.first)

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.start] += 1
    np.subtract.at(in_word, words.end, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
    counts = {"n_words": n_words, "word_chars": count_by_text(in_word & ((data & 0xC0) != 0x80), offsets)}
    table = np.zeros(256, bool)
    table[list(SYMBOLS)] = True
    counts["n_symbols"] = count_by_text(table[data], offsets)
    marks = np.zeros(256, bool)
    marks[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"]] = True
    counts["n_marks"] = count_by_text(marks[data], offsets)
    counts["n_upper"] = count_by_text((data >= 65) & (data <= 90), offsets)

    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text = np.searchsorted(offsets, start, "right") - 1
    # A line that begins at a text's end belongs to that text but is empty, so its number does not matter.
    end = np.minimum(np.append(start[1:], len(data)), len(data))
    end -= (end > start) & (data[np.maximum(end - 1, 0)] == 10) if len(data) else 0
    text = np.minimum(text, len(n_words) - 1)
    end = np.minimum(end, offsets[text + 1])
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[has_word], end[has_word], text[has_word]
    keys = mix(hashes.of(start, end) + mix(text))
    order = np.argsort(keys, kind="stable")
    again = keys[order][1:] == keys[order][:-1]
    counts["n_dup_lines"] = np.bincount(text[order][1:][again], minlength=len(n_words))

    repeats = np.zeros(len(words.start), bool)
    if len(words.start) > 2:
        h = hashes.of(words.start, words.end)
        keys = mix(mix(mix(h[:-2]) + h[1:-1]) + h[2:] + mix(words.text[:-2]))
        within = words.text[:-2] == words.text[2:]
        found = np.flatnonzero(within)[_repeated(keys[within])]
        for k in range(3):
            repeats[found + k] = True
    total = np.concatenate([[0], np.cumsum(repeats, dtype=np.int64)])
    counts["n_repeat_words"] = total[words.first[1:]] - total[words.first[:-1]]
    return {name: counts[name].astype(np.int64) for name in COUNTS}


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares, so that a text's length does not make it odd."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.column_stack([
        counts["word_chars"] / words, counts["n_symbols"] / words, counts["n_marks"] / words,
        counts["n_upper"] / chars, counts["n_dup_lines"] / words, counts["n_repeat_words"] / words])


class Forest(NamedTuple):
    """Complete binary trees as arrays of node by tree: column and value of each split, and path length where it ends."""

    column: np.ndarray
    value: np.ndarray
    length: np.ndarray
    depth: int
    shortest: float = 0.0

    def path_lengths(self, features: np.ndarray) -> np.ndarray:
        """The mean path length of each row over all trees."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for column, value, length in zip(self.column, self.value, self.length, strict=True):
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, column[node]] >= value[node])
            total += length[node]
        return total / len(self.column)


def _expected(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n values."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_forest(features: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 17) -> Forest:
    """Isolation trees over random splits. A split falls anywhere between the sample's extremes, widened by a tenth of
    their distance, so that values beyond the sample are cut off too. Where a sample has no spread, the value itself
    separates what is larger."""
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(max(2, min(sample, len(features))))))
    nodes = 2 ** (depth + 1) - 1
    column = np.zeros((trees, nodes), np.int64)
    value = np.full((trees, nodes), np.inf)
    length = np.zeros((trees, nodes))
    for tree in range(trees):
        held = {0: random.choice(features, min(sample, len(features)), replace=False)}
        ended: dict[int, float] = {}
        for node in range(nodes):
            level = int(np.log2(node + 1))
            parent = (node - 1) // 2
            if node and parent in ended:
                ended[node] = length[tree, node] = ended[parent]
                continue
            rows = held.pop(node)
            if level == depth or len(rows) <= 1:
                ended[node] = length[tree, node] = level + _expected(len(rows))
                continue
            k = int(random.integers(features.shape[1]))
            low, high = rows[:, k].min(), rows[:, k].max()
            margin = (high - low) / 10
            at = random.uniform(low - margin, high + margin) if high > low else np.nextafter(high, np.inf)
            column[tree, node], value[tree, node] = k, at
            right = rows[:, k] >= at
            held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]
    return Forest(column, value, length, depth)


def calibrate(forest: Forest, features: np.ndarray, good: np.ndarray) -> Forest:
    """Reject below the path length that best separates the labelled rows: most bad rows below it less the share of
    good ones, which counts ten times, as losing clean text costs more than keeping an odd document."""
    paths = forest.path_lengths(features)
    if good.all() or not good.any():
        return forest._replace(shortest=float(paths[good].min()) if good.any() else 0.0)
    steps = np.unique(paths)
    bad_below = np.searchsorted(np.sort(paths[~good]), steps) / (~good).sum()
    good_below = np.searchsorted(np.sort(paths[good]), steps) / good.sum()
    return forest._replace(shortest=float(steps[np.argmax(bad_below - 10 * good_below)]))


def _with_counts(docs: DataFrame, columns: list[str], text_column: str, forest: Forest | None) -> DataFrame:
    schema = docs.select(*columns).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    if forest:
        schema = schema.add("base_failed", "boolean").add("path_length", "double").add("kept", "boolean")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            counts = count_rules(batch["text"])
            out = [batch[name] for name in columns] + [pa.array(counts[name]) for name in COUNTS]
            if forest:
                failed, paths = base_failed(counts), forest.path_lengths(_features(counts))
                out += [pa.array(failed), pa.array(paths), pa.array(~failed & (paths >= forest.shortest))]
            yield pa.RecordBatch.from_arrays(out, names=[*columns, *COUNTS, *(("base_failed", "path_length", "kept") if forest else ())])

    return docs.select(*columns, F.col(text_column).alias("text")).mapInArrow(measure, schema)


def fit_forest(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
               sample: int = 4000) -> Forest:
    """Grow and calibrate a forest on at most ``sample`` labelled documents (``doc_id``, ``quality`` 1 or 0), picked by a
    hash of their identifier. Without any good one, the forest accepts all documents that pass the base rules."""
    picked = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = _with_counts(texts.join(F.broadcast(picked), "doc_id"), ["quality"], "text", None).toPandas()
    good = rows["quality"].to_numpy() == 1
    counts = {name: rows[name].to_numpy() for name in COUNTS}
    usable, features = ~base_failed(counts) if len(rows) else good, _features(counts)
    if not (good & usable).any():
        return Forest(np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.zeros((1, 1)), 0)
    order = np.lexsort(features.T)  # rows arrive in any order
    features, good, usable = features[order], good[order], usable[order]
    return calibrate(grow_forest(features[good & usable]), features[usable], good[usable])


def judge_quality(docs: DataFrame, forest: Forest, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the counts of ``COUNTS``, ``base_failed``, ``path_length`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or if more than half of its words lie in repeated
    three-word windows. It is kept if it passes them and its mean path length is not below the forest's limit.
    Null and empty texts have no words and fail; repeated rows and null identifiers get a row each; an empty
    table gives an empty result; further columns are ignored.
    """
    return _with_counts(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), ["doc_id"], "text", forest)


def keep_good(docs: DataFrame, forest: Forest, *, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_quality` keeps."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            counts = count_rules(batch[text_column])
            kept = ~base_failed(counts) & (forest.path_lengths(_features(counts)) >= forest.shortest)
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)
