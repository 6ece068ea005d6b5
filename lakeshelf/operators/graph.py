"""Reachability over small edge tables: copy lineage and nested group membership.

Both walk the graph one level per round for all start nodes at once (a join of
the frontier with the edges) and stop when a round finds nothing new, so chains
of any length and cycles are handled. Each round's result is checkpointed to
keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.session import materialize


def _release(frames: list[DataFrame]) -> None:
    for frame in frames:
        frame.unpersist()


def closure(edges: DataFrame, start: DataFrame | None = None, include_self: bool = False) -> DataFrame:
    """``node, reached, distance``: every node reachable through ``edges(src, dst)`` in one or more steps.

    ``start`` (column ``node``) limits the start nodes; by default every edge
    source starts. ``distance`` is the fewest steps. A node reaching itself
    through a cycle is dropped unless ``include_self``. Each round is one job
    that both materializes the new pairs and tells whether another round is needed.
    """
    width = edges.sparkSession.sparkContext.defaultParallelism
    e = edges.select("src", "dst").distinct().coalesce(width).persist()
    held = [e]
    if start is None:
        first = e.select(F.col("src").alias("node"), F.col("dst").alias("reached"))
    else:
        first = start.select("node").distinct().join(e, F.col("node") == F.col("src")).select(
            "node", F.col("dst").alias("reached"))
    frontier = first.distinct().withColumn("distance", F.lit(1)).coalesce(width).persist()
    held.append(frontier)
    reach = frontier
    distance = 1
    while frontier.count() > 0:
        distance += 1
        step = (frontier.join(e, F.col("reached") == F.col("src"))
                .select("node", F.col("dst").alias("reached")).distinct()
                .join(reach.select("node", "reached"), ["node", "reached"], "left_anti")
                .withColumn("distance", F.lit(distance))
                .coalesce(width).persist())
        held.append(step)
        reach = reach.unionByName(step).coalesce(width)
        frontier = step
    if not include_self:
        reach = reach.where(F.col("node") != F.col("reached"))
    reach = materialize(reach)
    _release(held)
    return reach


def follow_single_parent(links: DataFrame) -> DataFrame:
    """Walk ``links(node, parent, shallow)`` (one parent per node) to the root of each chain.

    Returns ``node, root, depth, shallow_only`` for every node with a parent:
    ``shallow_only`` is true when every link on the way has ``shallow`` set.
    Every round puts a node's target's own target in its place, so a chain of
    k links takes about log2(k) rounds.
    """
    found = materialize(links.select("node", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"),
                                     F.col("shallow").alias("shallow_only")))
    longest = found.count()
    while True:
        further = found.select(F.col("node").alias("root"), F.col("root").alias("next"),
                               F.col("depth").alias("more"), F.col("shallow_only").alias("also"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found.withColumn("depth", F.col("depth").cast("int"))
        found = materialize(found.join(further, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("shallow_only") & F.coalesce("also", F.lit(True))).alias("shallow_only")))
        if found.agg(F.max("depth")).first()[0] > longest:
            raise ValueError("copy links form a cycle")


def ancestors_by_doubling(edges: DataFrame) -> DataFrame:
    """``node, ancestor, distance`` (distance >= 1) over a forest given as ``edges(node, parent)``.

    Each round extends every known chain by the pairs found at exactly the
    current reach, doubling the reach: a chain of length k takes about
    log2(k) rounds, and each round only joins pairs of one distance with the
    closure so far, so the work grows with the size of the output.
    """
    width = edges.sparkSession.sparkContext.defaultParallelism
    closure = (edges.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance"))
               .coalesce(width).persist())
    held = [closure]
    reach, longest = 1, closure.count()
    if not longest:
        return closure
    while reach <= longest:
        at_reach = closure.where(F.col("distance") == reach).select("node", F.col("ancestor").alias("mid"))
        further = (at_reach.join(closure.select(F.col("node").alias("mid"), "ancestor",
                                                (F.col("distance") + reach).alias("distance")), "mid")
                   .select("node", "ancestor", "distance"))
        further = further.coalesce(width).persist()
        held.append(further)
        deepest = further.agg(F.max("distance")).first()[0]
        if deepest is not None:
            # Keep the closure's partition count flat as rounds add pieces.
            closure = closure.unionByName(further).coalesce(width)
        if deepest is None or deepest < 2 * reach:
            # No chain reaches twice the current reach, so a further round would find nothing.
            closure = materialize(closure)
            _release(held)
            return closure
        reach *= 2
    raise ValueError("parent links form a cycle")
