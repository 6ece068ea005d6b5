"""Near-duplicate documents by MinHash: sets of word shingles that overlap by a given share are linked.

1. Every text becomes the set of its hashed shingles and 128 minima of universal hashes over that set. Documents
   with equal sets are one class, represented by the smallest identifier; only representatives go on.
2. Minima are cut into 32 bands of four. Sets of similarity 0.8 miss each other in all bands once in 20 million pairs.
3. In each bucket of a band, every member is paired with the smallest one. Pairs whose minima agree too seldom are
   dropped; the rest are confirmed on the full sets of shingles, and linked classes form components.
4. Members of one bucket share its smallest member. Where the followers of such a lead still belong to several
   components, those outside the largest one are compared with all followers, in blocks of bounded size that count
   shared shingles and return links only. So no link between components is lost, and no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.components import connected_components
from lakeshelf.llm.text import LOWER_BYTE_VALUES, RangeHashes, find_words, mix, small_batches, text_bytes
from lakeshelf.session import materialize

BANDS, ROWS = 32, 4
# Below this many equal minima of 128, a similarity of 0.8 is more than five standard deviations away.
LEAST_EQUAL = 78
BLOCK = 1024


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, text after text, and where each text's begin.

    A shingle is ``words`` successive words, A-Z in lower case; a text with fewer words is one shingle, and a text
    without words has none.
    """
    data, offsets = text_bytes(texts)
    found = find_words(data, offsets)
    h = RangeHashes(data, LOWER_BYTE_VALUES).of(found.start, found.end)
    n = np.diff(found.first)
    count = np.where(n == 0, 0, np.maximum(n - words + 1, 1))
    text = np.repeat(np.arange(len(n)), count)
    at = found.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    key = np.zeros(len(text), np.uint64)
    for k in range(words):
        inside = at + k < found.first[text + 1]
        key = np.where(inside, mix(key + h[np.minimum(at + k, len(h) - 1)]), key) if len(h) else key
    order = np.lexsort((key, text)) if len(key) else np.zeros(0, np.int64)
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    key, text = key[new], text[new]
    return key, np.searchsorted(text, np.arange(len(n) + 1))


def minima(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each non-empty set, the least value of each universal hash ``(a * key + b) mod 2^64``, its high 32 bits."""
    seeds = mix(np.arange(2 * BANDS * ROWS))
    full = first[:-1][np.diff(first) > 0]
    out = np.empty((len(full), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat(((keys * (seeds[2 * k] | np.uint64(1)) + seeds[2 * k + 1]) >> np.uint64(32)).astype(np.uint32), full)
    return out


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    schema = "doc_id long, n_shingles long, set_a long, set_b long, minima binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            keys, first = shingle_sets(batch["text"], words)
            n, full = np.diff(first), np.flatnonzero(np.diff(first))
            sums = np.zeros((2, len(n)), np.uint64)
            rows: list[bytes | None] = [None] * len(n)
            if len(full):
                sums[0, full] = np.add.reduceat(keys, first[full])
                sums[1, full] = np.add.reduceat(mix(keys), first[full])
                for i, row in zip(full.tolist(), minima(keys, first), strict=True):
                    rows[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.array(rows, pa.binary())], names=["doc_id", "n_shingles", "set_a", "set_b", "minima"])

    return texts.mapInArrow(sketch, schema)


def _agree(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of which enough minima are equal for the least similarity."""
    sides = classes.select("rep", "minima")
    both = (pairs.join(sides.toDF("u", "minima_u"), "u").join(sides.toDF("v", "minima_v"), "v"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "minima_u"):
            u, v = (text_bytes(batch[c])[0].view(np.uint8).reshape(-1, 4 * BANDS * ROWS).copy().view(np.uint32) for c in ("minima_u", "minima_v"))
            yield batch.select(["u", "v"]).filter(pa.array((u == v).sum(axis=1) >= LEAST_EQUAL))

    return both.mapInArrow(compare, "u long, v long")


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    both = (pairs.join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text_u"):
            (u, at_u), (v, at_v) = (shingle_sets(batch[c], words) for c in ("text_u", "text_v"))
            pair_u, pair_v = (np.repeat(np.arange(batch.num_rows), np.diff(at)) for at in (at_u, at_v))
            keys = np.sort(np.concatenate([mix(u + mix(pair_u)), mix(v + mix(pair_v))]))
            # The hashes no longer tell their pair, so shared ones are found first and then counted on one side.
            shared = keys[1:][keys[1:] == keys[:-1]]
            inter = np.bincount(pair_u[np.isin(mix(u + mix(pair_u)), shared)], minlength=batch.num_rows)
            union = np.diff(at_u) + np.diff(at_v) - inter
            yield batch.select(["u", "v"]).filter(pa.array((100 * inter >= percent * union) & (inter > 0)))

    return both.mapInArrow(compare, "u long, v long")


def _links_across(pairs: DataFrame, found: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different components among the followers of each lead; ``pairs`` has followers ``u`` of leads ``v``."""
    followers = (pairs.select(F.col("v").alias("lead"), F.col("u").alias("id")).union(pairs.select("v", "v").distinct())
                 .join(found, "id", "left").select("lead", "id", F.coalesce("component_id", "id").alias("c")))
    sizes = followers.groupBy("lead", "c").agg(F.count("*").alias("n"))
    open_leads = (sizes.groupBy("lead").agg(F.max(F.struct("n", "c")).alias("most"), F.sum("n").alias("n"))
                  .where("n > most.n").select("lead", F.col("most.c").alias("most"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
                                              F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("ask_blocks")))
    rows = followers.join(open_leads, "lead")
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    asking = rows.where("c <> most").select("lead", "id", "c", F.lit(True).alias("asks"), block("ask_blocks").alias("a"), every("blocks").alias("b"))
    asked = rows.select("lead", "id", "c", F.lit(False).alias("asks"), block("blocks").alias("b"), every("ask_blocks").alias("a"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        component, ids, asks = (table[c].to_numpy() for c in ("c", "id", "asks"))
        keys, first = shingle_sets(table["text"].combine_chunks(), words)
        size, owner = np.diff(first), np.repeat(np.arange(table.num_rows), np.diff(first))
        held = ~asks[owner]
        order = np.argsort(keys[held], kind="stable")
        known, holder = keys[held][order], owner[held][order]
        u, v = [], []
        for i in np.flatnonzero(asks):
            own = keys[first[i]:first[i + 1]]
            low, high = np.searchsorted(known, own), np.searchsorted(known, own, "right")
            at = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
            shared = np.bincount(holder[at], minlength=table.num_rows)
            linked = np.flatnonzero((100 * shared >= percent * (size + size[i] - shared)) & (component != component[i]) & (shared > 0))
            for j in linked[np.unique(component[linked], return_index=True)[1]]:  # one link to a component is enough
                u.append(ids[i])
                v.append(ids[j])
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return (asking.unionByName(asked).join(texts.withColumnRenamed("doc_id", "id"), "id")
            .groupBy("lead", "a", "b").applyInArrow(compare, "u long, v long"))


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``words``-word shingles overlap by ``percent`` (80 or more) of their union;
    ``component_id`` is the smallest identifier that links lead to, and only that document is kept. Null texts,
    texts without words and null identifiers link with nothing and are kept. Rows that repeat an identifier count as
    one document if their texts are equal, and otherwise link all that any of them resembles. An empty table gives
    an empty result; further columns are ignored.
    """
    if percent < 80:
        raise ValueError("the bands are chosen for a similarity of 80 percent and more")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = materialize(_sketches(texts, words), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    linkable = sketches.where("doc_id is not null and n_shingles > 0")
    classes = materialize(linkable.groupBy(*same_set).agg(F.min(F.struct("doc_id", "minima")).alias("least"))
                    .select(*same_set, F.col("least.doc_id").alias("rep"), "least.minima"), "classes")

    bucket = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("minima", k * 4 * ROWS + 1, F.lit(4 * ROWS)))))
    members = classes.select("rep", bucket.alias("bucket"))
    leads = members.groupBy("bucket").agg(F.min("rep").alias("v"), F.max("rep").alias("last")).where("v <> last")
    pairs = materialize(members.join(leads, "bucket").where("rep <> v").select(F.col("rep").alias("u"), "v").distinct(), "pairs")
    links = materialize(_confirm(_agree(pairs, classes), texts, words, percent), "links")
    found = connected_components(links)

    more = _links_across(pairs, found, texts, words, percent)
    components = connected_components(links.union(more))

    grouped = classes.join(components.withColumnRenamed("id", "rep"), "rep", "left").select(
        *same_set, F.coalesce("component_id", "rep").alias("component_id"))
    alone = sketches.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (linkable.join(grouped, same_set).select("doc_id", "n_shingles", "component_id").union(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
