"""A Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs to it.

Rows are leaves. Within a group (a source, say) they are ordered by identifier, and runs of three neighbours are hashed
into one node until a single node is left, the group's own root. The roots of all groups, in order, are hashed together
in the same way. Anyone who holds a row and its proof can recompute the published root without the other rows.

Proofs come from pointer jumping. Every node starts with a pointer to its parent and the siblings it is hashed with.
Joining the pointers with themselves doubles how far each one reaches and appends the siblings on the way, so trees of
any height need only a few joins. The leaves of a run share all that lies above them, so runs are joined, not leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.session import materialize

RUN = 3
TOP_TREE = -1
STEPS = "array<struct<left:binary,right:binary>>"


def row_digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a row's values, each written as its length in bytes, ``:`` and its text, or ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by a proof, or by a part of one that starts at the leaf."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(F.lower(F.hex(step["left"])), node, F.lower(F.hex(step["right"]))), 256))


def siblings(proof: Column) -> Column:
    """The hexadecimal digests of a proof in one text, from the leaf to the root and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.lower(F.hex(F.concat(step["left"], step["right"])))), "")


def _number(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in the order, from 0: the place in a sorted range and the sizes of earlier ranges."""
    ranged = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()), "sorted")
    ranged = ranged.withColumn("range", F.shiftrightunsigned("place", 33)).withColumn("place", F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    return (ranged.join(F.broadcast(starts), "range")  # a row for each partition
            .withColumn("position", F.col("start") + F.col("place")).drop("range", "start", "place"))


def _digests(members: Column) -> Column:
    return F.aggregate(members, F.lit(b""), lambda done, member: F.concat(done, member["digest"]))


def _step(members: Column, index: Column) -> Column:
    """What the member at an index (from 0) is hashed with: the digests to its left and to its right."""
    return F.struct(_digests(F.slice(members, F.lit(1), index)).alias("left"),
                    _digests(F.slice(members, index + 2, F.lit(RUN))).alias("right"))


def _grow(nodes: DataFrame, largest: int) -> tuple[DataFrame, list[DataFrame]]:
    """Hash all trees up to their tops: the top nodes, and the runs of each level with their members in order.

    ``nodes`` has ``tree, size, position, node, digest``, where ``size`` counts the tree's nodes at this level, and
    further columns that stay with the members; ``largest`` is the size of the largest tree.
    """
    tops, levels = nodes.where("size = 1").select("tree", "node", "digest"), []
    while largest > 1:
        member = F.struct("position", *[c for c in nodes.columns if c not in ("tree", "size", "position")])
        runs = (nodes.where("size > 1").groupBy("tree", F.expr(f"position div {RUN}").alias("position"))
                .agg(F.expr(f"(max(size) + {RUN - 1}) div {RUN}").alias("size"), F.sort_array(F.collect_list(member)).alias("members")))
        levels.append(materialize(runs.withColumns({
            "node": F.struct("tree", F.lit(len(levels) + 1).alias("level"), "position"),
            "digest": F.unhex(F.sha2(F.lower(F.hex(_digests(F.col("members")))), 256))}), "runs"))
        nodes = levels[-1].drop("members")
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "node", "digest"))
        largest = -(-largest // RUN)
    return tops, levels


def _pointers(runs: DataFrame, root_tree: int) -> DataFrame:
    """From each member of the runs to the run's own node, which is null at the root; ``proof`` holds the siblings."""
    is_root = (F.col("size") == 1) & (F.col("tree") == root_tree)
    return (runs.select(F.when(~is_root, F.col("node")).alias("ancestor"), "members", F.posexplode("members").alias("index", "member"))
            .select("member.node", "ancestor", F.array(_step(F.col("members"), F.col("index"))).alias("proof")))


def _jump(pointers: DataFrame, wanted: Column | None) -> DataFrame:
    """Pointers that reach twice as far; those at the root stay as they are."""
    further = pointers.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("proof").alias("more"))
    near = pointers if wanted is None else pointers.where(wanted)
    jumped = near.join(further, "ancestor").select("node", F.col("next").alias("ancestor"), F.concat("proof", "more").alias("proof"))
    return materialize(near.where("ancestor is null").unionByName(jumped), "pointers")


def prove_rows(rows: DataFrame, *, group: str = "source", id_column: str = "doc_id", leaf: str = "leaf", kept: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of the dataset: its identifier, ``leaf, subroot, root, proof`` and the columns named in ``kept``.

    ``leaf`` names the column with each row's digest (see :func:`row_digest`). ``proof`` lists, from the leaf to the root,
    the digests to the left and right of the path; :func:`fold_proof` turns it into the root again. Groups are ordered by
    their bytes and rows by identifier, null first; rows that share an identifier are ordered by digest, and repeated rows
    are leaves of their own. A group of one row has the row's digest as ``subroot``. An empty table gives an empty result.
    """
    leaves = materialize(rows.select(F.col(group).alias("group"), F.col(id_column).alias("id"), F.unhex(leaf).alias("digest"),
                                     F.struct(F.lit(0).alias("none"), *kept).alias("kept")), "leaves")
    numbered = _number(leaves, "group", "id", "digest")
    groups = _number(numbered.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size")), "first")
    groups = materialize(groups.withColumnRenamed("position", "tree"), "groups")
    largest, n_groups = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()

    placed = (numbered.alias("row").join(groups.alias("of"), F.col("row.group").eqNullSafe(F.col("of.group")))
              .select("tree", "size", (F.col("position") - F.col("first")).alias("position"), "digest", "id", "kept",
                      F.col("size").alias("group_size"))
              .withColumn("node", F.struct("tree", F.lit(0).alias("level"), "position")))
    subroots, levels = _grow(placed, largest)
    top = subroots.select(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(n_groups).alias("size"), F.col("tree").alias("position"), "node", "digest")
    roots, top_levels = _grow(top, n_groups)

    # Leaves stay in their runs; a leaf that is alone in its group is a unit of its own.
    alone = F.array(F.struct("digest", "id", "kept", "group_size", F.array().cast(STEPS).alias("own")))
    units = placed.where("size = 1").select("node", alone.alias("members"))
    if levels:
        members = F.transform("members", lambda m, i: F.struct(
            m["digest"], m["id"], m["kept"], m["group_size"], F.array(_step(F.col("members"), i)).alias("own")))
        units = units.unionByName(levels[0].select("node", members.alias("members")))

    root_tree = TOP_TREE if n_groups > 1 else 0
    steps = [_pointers(runs, root_tree) for runs in levels[1:] + top_levels]
    above = F.array().cast(STEPS)
    if steps:
        pointers, reach = materialize(reduce(DataFrame.unionByName, steps), "pointers"), 1
        while reach < len(steps):
            reach *= 2
            pointers = _jump(pointers, F.expr("node.level <= 1") if reach >= len(steps) else None)
        units, above = units.join(pointers, "node", "left"), F.coalesce("proof", above)

    height = sum((F.col("group_size") > RUN ** level).cast("int") for level in range(len(levels))) if levels else F.lit(0)
    root = F.lower(F.hex(F.lit(bytes(roots.first()["digest"])))) if n_groups else F.lit(None).cast("string")
    found = (units.select(above.alias("above"), F.inline("members"))
             .select("id", F.lower(F.hex("digest")).alias("leaf"), F.concat("own", "above").alias("proof"), height.alias("height"), "kept"))
    return found.select(F.col("id").alias(id_column), "leaf", fold_proof(F.col("leaf"), F.slice("proof", F.lit(1), F.col("height"))).alias("subroot"),
                        root.alias("root"), "proof", *[F.col("kept")[c].alias(c) for c in kept])
