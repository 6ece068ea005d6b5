"""The prefix tree of conversations: which ones begin alike, how far, and what a shared prefix saves.

A node stands for a sequence of turns with which conversations start. The tree is peeled from its deepest turns upwards: at
each depth the conversations that end there join the nodes that are left from below, equal ones are grouped and summed up,
and then all of them lose their last turn. So nodes are found and counted in the same pass, and no conversation is written
out once for each of its prefixes.

Texts stay where they are; a node is known by a digest of its turns. Subtrees of few different conversations are peeled
within tasks, many at a time. What is above them, the beginnings that very many conversations share, is peeled by grouping
the whole level, which adds up partial sums before anything is shuffled.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.session import materialize

WIDTH = 16
LIGHT = 2048
BATCH_TURNS = 1 << 15
LIST_BYTES = 1 << 20

PATH = "conv_id long, end binary, path binary, chars array<int>"
MEMBERS = "end binary, first_id long, conv_id long, n long, ids string, path binary, chars array<int>"
SEQUENCE = "end binary, path binary, chars array<int>, conv_id long, n_convs long, ends_sha256 string"
NODE = ("node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, path binary, chars array<int>")
NO_ENDS = hashlib.sha256().hexdigest()

_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


def _batches(rows: Iterator[tuple], ddl: str, size: int = 4096) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in ddl.split(", "))])
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its sorted turns: the digests of all its prefixes and the length of each text."""
    def found() -> Iterator[tuple]:
        current, path, chars, node = (), [], [], b""
        for conv_id, _, turn, n_chars in _rows(batches):
            if current != (conv_id,):
                if current:
                    yield *current, node, b"".join(path), chars
                current, path, chars, node = (conv_id,), [], [], b""
            if turn is not None:
                node = hashlib.blake2b(node + turn, digest_size=WIDTH).digest()
                path.append(node)
                chars.append(n_chars)
        if current:
            yield *current, node, b"".join(path), chars
    yield from _batches(found(), PATH)


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours with equal turns as lists of their identifiers, cut where a list grows long."""
    def found() -> Iterator[tuple]:
        head, ids, size = None, [], 0
        for conv_id, end, path, chars in _rows(batches):
            if head is None or head[1] != end or size > LIST_BYTES:
                if head:
                    yield _list(head, ids)
                head, ids, size = (conv_id, end, path, chars), [], 0
            ids.append(conv_id)
            size += 12
        if head:
            yield _list(head, ids)
    yield from _batches(found(), MEMBERS, 256)


def _list(head: tuple, ids: list[int | None]) -> tuple:
    first_id, end, path, chars = head
    return end, first_id, _least(ids), len(ids), ",".join("" if i is None else str(i) for i in ids), path, chars


def _least(ids) -> int | None:
    return min((i for i in ids if i is not None), default=None)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different sequence of turns, from its sorted lists."""
    def found() -> Iterator[tuple]:
        current = None
        for end, _, conv_id, n, ids, path, chars in _rows(batches):
            if current is None or current[0] != end:
                if current:
                    yield *current, digest.hexdigest()
                current, digest = [end, path, chars, conv_id, n], hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
                current[3:] = _least((current[3], conv_id)), current[4] + n
        if current:
            yield *current, digest.hexdigest()
    yield from _batches(found(), SEQUENCE)


class _Node:
    """A node while it is put together. ``path`` and ``chars`` are those of any conversation that passes through it."""

    __slots__ = ("path", "chars", "top", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")

    def __init__(self, path: bytes, chars: list[int], top: int) -> None:
        self.path, self.chars, self.top = path, chars, top
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved, self.ends = None, 0, 0, 0, 0, NO_ENDS

    def row(self, depth: int, parent: _Node | None) -> tuple:
        start = WIDTH * (depth - 1)
        is_top = depth == self.top
        return (self.path[max(start, 0):start + WIDTH], self.path[max(start - WIDTH, 0):start] if depth else None, depth, self.conv_id,
                parent.conv_id if parent else None, self.n_convs, self.n_children, self.n_leaves, self.saved, self.ends,
                self.path[:start + WIDTH] if is_top else None, self.chars[:depth] if is_top else None)


def peel(sequences: list[tuple]) -> Iterator[tuple]:
    """The nodes of whole subtrees, from rows ``(top, path, chars, conv_id, n_convs, ends_sha256)``, one for each different
    sequence of turns; ``top`` is the depth of the subtree's first node."""
    ending = defaultdict(list)
    for sequence in sequences:
        ending[len(sequence[2])].append(sequence)
    below: dict[bytes, _Node] = {}
    for depth in range(max(ending, default=-1), -1, -1):
        level: dict[bytes, _Node] = {}
        for top, path, chars, conv_id, n_convs, ends in ending[depth]:
            node = level[path[-WIDTH:]] = _Node(path, chars, top)
            node.conv_id, node.n_convs, node.ends = conv_id, n_convs, ends
        parents = []
        for child in below.values():
            if child.top > depth:  # the top of its subtree
                parents.append(None)
                continue
            key = child.path[max(WIDTH * (depth - 1), 0):WIDTH * depth]
            node = level.get(key) or level.setdefault(key, _Node(child.path, child.chars, child.top))
            node.conv_id = _least((node.conv_id, child.conv_id))
            node.n_convs += child.n_convs
            node.n_children += 1
            node.n_leaves += child.n_leaves
            node.saved += child.saved
            parents.append(node)
        for child, parent in zip(below.values(), parents):
            yield child.row(depth + 1, parent)
        for node in level.values():
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * (node.chars[depth - 1] if depth else 0)
        below = level
    for node in below.values():
        yield node.row(0, None)


def _peel_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel sorted subtrees, as many at a time as hold a fixed number of turns."""
    def found() -> Iterator[tuple]:
        held, turns, last = [], 0, None
        for subtree, *sequence in _rows(batches):
            if subtree != last and turns > BATCH_TURNS:
                yield from peel(held)
                held, turns = [], 0
            held.append(sequence)
            turns += len(sequence[2])
            last = subtree
        yield from peel(held)
    yield from _batches(found(), NODE)


def _node_at(depth: Column) -> Column:
    """The node that a path passes at a depth; the root is empty."""
    return F.when(depth > 0, F.substring("path", (depth - 1) * WIDTH + 1, F.lit(WIDTH))).otherwise(F.lit(b""))


def _peel_level(ended: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """The nodes of one depth, from the conversations that end there and the nodes one turn deeper."""
    zero = F.lit(0).cast("long")
    ends = ended.where(F.size("chars") == depth).select(
        F.col("end").alias("node"), "path", "chars", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"),
        zero.alias("saved_tokens"), "ends_sha256")
    rest = below.where(F.col("depth") == depth + 1).select(
        F.col("parent").alias("node"), F.substring("path", F.lit(1), F.lit(WIDTH * depth)).alias("path"), F.slice("chars", 1, depth).alias("chars"),
        "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    grouped = ends.unionByName(rest).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"),
        F.min(F.struct("path", "chars")).alias("way"))
    own = (F.col("n_convs") - 1) * (F.element_at("way.chars", -1) if depth else F.lit(0))
    return grouped.withColumn("path", F.col("way.path")).select(
        "node", (_node_at(F.lit(depth - 1)) if depth else F.lit(None).cast("binary")).alias("parent"), F.lit(depth).alias("depth"), "conv_id",
        F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_tokens") + own).alias("saved_tokens"), "ends_sha256", "path", F.col("way.chars").alias("chars"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has a row per turn: ``conv_id, turn, role, text``; ``conversations`` may name further ones by ``conv_id``, which
    count even if they have no turns. A node is named by the smallest identifier of the conversations that start with it.
    ``saved_tokens`` is what a cache of prefixes saves in the node's subtree: for each node the code points of its last text,
    once for each conversation but the first. ``ends_sha256`` is a digest of the identifiers, ascending and with commas
    between, of the conversations that end at the node.

    Null roles and texts count as empty and null turn numbers come first; turns with the same number are put in an order by
    their content, and repeated rows are turns of their own. Rows with a null ``conv_id`` form one conversation, named only
    where there is no other. Without any conversation the result is empty. Further columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    digests = turns.select("conv_id", "turn", F.substring(F.unhex(F.sha2(content, 256)), 1, WIDTH).alias("digest"), F.length(text).alias("chars"))
    if conversations is not None:
        digests = digests.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    paths = materialize(digests.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(_paths, PATH), "paths")

    # Very many conversations may be equal: their identifiers are listed in sorted ranges before the lists are put together.
    lists = paths.repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").select("conv_id", "end", "path", "chars")
    sequences = materialize(lists.mapInArrow(_lists, MEMBERS).repartition("end").sortWithinPartitions("end", "first_id")
                            .mapInArrow(_sequences, SEQUENCE), "sequences")

    # How deep each sequence runs through nodes that too many others share for one task; -1 if not even the root is such a node.
    passed = sequences.select("end", "path", F.explode(F.sequence(F.lit(0), F.size("chars"))).alias("depth")).select(
        "end", "depth", _node_at(F.col("depth")).alias("node"))
    crowded = materialize(passed.groupBy("node").agg(F.count("*").alias("n"), F.first("depth").alias("depth")).where(F.col("n") > LIGHT)
                          .select("node", "depth"), "crowded")
    deepest = crowded.agg(F.max("depth")).first()[0]
    shared = passed.join(crowded.select("node"), "node", "left_semi").groupBy("end").agg(F.max("depth").alias("shared"))
    split = sequences.join(shared, "end", "left").withColumn("top", F.coalesce("shared", F.lit(-1)) + 1)

    light = split.where(F.size("chars") >= F.col("top")).withColumn("subtree", _node_at(F.col("top")))
    nodes = materialize(light.repartition("subtree").sortWithinPartitions("subtree")
                        .select("subtree", "top", "path", "chars", "conv_id", "n_convs", "ends_sha256").mapInArrow(_peel_subtrees, NODE), "nodes")
    result = [c for c in NODE.replace(",", "").split()[::2] if c not in ("node", "parent", "path", "chars")]
    if deepest is None:
        return nodes.select("conv_id", "depth", *result[2:])

    ended = materialize(split.where(F.size("chars") < F.col("top")).drop("top", "shared"), "ended")
    tops, levels = nodes.where("path is not null"), []
    for depth in range(deepest, -1, -1):
        below = tops.unionByName(levels[-1]) if levels else tops
        levels.append(materialize(_peel_level(ended, below, depth), "level"))
    crowded_nodes = reduce(DataFrame.unionByName, levels)
    named = crowded_nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("name"))
    outer = tops.unionByName(crowded_nodes).join(named, "parent", "left").withColumn("parent_conv_id", F.col("name"))
    return nodes.where("path is null").select(result).unionByName(outer.select(result)).select("conv_id", "depth", *result[2:])
