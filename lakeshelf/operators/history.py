"""Replay versioned customer tables from their commit log.

A versioned table is described by two logs:

* ``table_log`` -- one event per commit (``version`` set) or catalog change;
  version 0 either starts empty or, for a clone or CTAS copy, from the state of
  ``source_table_id`` at ``source_version``; a RESTORE commit makes the state of
  ``restore_version`` current again.
* ``customer_ops`` -- the row changes of each commit, applied in ``op_seq``
  order: insert and update set a key's whole row, delete removes the key.

The state of a table at a version is therefore a chain of *segments*: the
table's own commits after its last reset point (version 0 or a restore), then
the state the reset point starts from, and so on down to an empty table. The
chain is resolved on the small commit metadata; the row changes are then joined
to it once and reduced with a last-writer-wins ``max_by`` aggregate, which Spark
computes partially on the map side, so a hot key is collapsed before the
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.operators.graph import ancestors_by_doubling
from lakeshelf.session import materialize

KEY = "customer_id"
VALUE_COLUMNS = ("full_name", "email", "signup_date", "city", "country", "phone")
ROW_COLUMNS = (KEY,) + VALUE_COLUMNS


def commits(table_log: DataFrame) -> DataFrame:
    """One row per table version: the events that made a version."""
    return (table_log.where(F.col("version").isNotNull())
            .select("table_id", "version", "event_id", "event_ts", "principal", "action",
                    "source_table_id", "source_version", "restore_version"))


def _is_restore(c: Column | None = None) -> Column:
    return (F.upper(F.col("action")) == "RESTORE") & F.col("restore_version").isNotNull()


def _after(reset: Column) -> Column:
    """The version after which row changes apply. Those of version 0 itself count: a copy may hold its own rows."""
    return F.when(reset > 0, reset).otherwise(-1).cast("long")


def reset_points(commit_df: DataFrame) -> DataFrame:
    """Versions whose state does not follow from the previous one, with the state they start from."""
    is_restore = _is_restore() & (F.col("restore_version") < F.col("version"))
    return (commit_df.where((F.col("version") == 0) | is_restore)
            .select("table_id",
                    F.col("version").alias("reset_version"),
                    F.when(is_restore, F.col("table_id")).otherwise(F.col("source_table_id")).alias("base_table"),
                    F.when(is_restore, F.col("restore_version")).otherwise(F.col("source_version"))
                    .alias("base_version")))


def highest_versions(commit_df: DataFrame) -> DataFrame:
    return commit_df.groupBy("table_id").agg(F.max("version").alias("version"))


def reset_links(commit_df: DataFrame) -> DataFrame:
    """Each reset point with a base state, and the reset point that base state itself builds on.

    Returns ``table_id, reset_version, base_table, base_version, parent_reset``:
    the state at the reset point is the changes of ``base_table`` in
    ``(parent_reset, base_version]`` on top of the state at
    ``(base_table, parent_reset)``. ``parent_reset`` is NULL when the base
    table has no reset point at or before ``base_version``.
    """
    resets = reset_points(commit_df)
    candidates = resets.select(F.col("table_id").alias("p_table"), F.col("reset_version").alias("p_reset"))
    linked = resets.where(F.col("base_table").isNotNull())
    return (linked.join(candidates, (F.col("p_table") == F.col("base_table"))
                        & (F.col("p_reset") <= F.col("base_version")), "left")
            .groupBy("table_id", "reset_version", "base_table", "base_version")
            .agg(F.max("p_reset").alias("parent_reset")))


def reset_chains(commit_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between reset points, and the ancestors of each: what :func:`resolve_segments` needs for targets of any kind."""
    links = reset_links(commit_df).persist()
    node = F.struct(F.col("table_id").alias("t"), F.col("reset_version").alias("r"))
    return links, ancestors_by_doubling(links.where(F.col("parent_reset").isNotNull()).select(
        node.alias("node"), F.struct(F.col("base_table").alias("t"), F.col("parent_reset").alias("r")).alias("parent")))


def resolve_segments(targets: DataFrame, commit_df: DataFrame, tags: list[str], chains: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Chain of commit ranges that make up the state of each target.

    ``targets`` has the ``tags`` columns plus ``table_id`` and ``version``.
    Returns ``tags, rank, seg_table, seg_lo, seg_hi``: the state is the row
    changes of ``seg_table`` with ``seg_lo < version <= seg_hi``, where a lower
    ``rank`` overrides a higher one. A target's own table contributes the
    changes after its last reset point (rank 0); every reset point on the way
    down (a restore or a clone) contributes the range its base state covers.
    The ancestors of all reset points are found at once by pointer doubling on
    the small commit metadata, so a history with k nested restores needs about
    log2(k) rounds; the targets then join that closure. Callers with several kinds of
    targets find it once by :func:`reset_chains` and pass it as ``chains``.
    """
    resets = reset_points(commit_df).select(F.col("table_id").alias("r_table"), "reset_version")
    start = (targets.join(resets, (F.col("r_table") == F.col("table_id"))
                          & (F.col("reset_version") <= F.col("version")), "left")
             .groupBy(*tags, "table_id", "version").agg(F.max("reset_version").alias("r0")))
    own = start.select(*tags, F.lit(0).alias("rank"), F.col("table_id").alias("seg_table"),
                       _after(F.col("r0")).alias("seg_lo"),
                       F.col("version").cast("long").alias("seg_hi"))
    links, closure = chains or reset_chains(commit_df)
    node = F.struct(F.col("table_id").alias("t"), F.col("reset_version").alias("r"))
    first = start.where(F.col("r0").isNotNull()).select(
        *tags, F.struct(F.col("table_id").alias("t"), F.col("r0").alias("r")).alias("node"))
    chain = (first.select(*tags, F.col("node").alias("ancestor"), F.lit(0).alias("distance"))
             .unionByName(first.join(closure, "node").select(*tags, "ancestor", "distance")))
    segs = (chain.join(links.select(node.alias("ancestor"), "base_table", "base_version", "parent_reset"), "ancestor")
            .select(*tags, (F.col("distance") + 1).alias("rank"), F.col("base_table").alias("seg_table"),
                    _after(F.col("parent_reset")).alias("seg_lo"),
                    F.col("base_version").cast("long").alias("seg_hi")))
    # The segments are small metadata; materializing them keeps the plans that join row changes to
    # them short (less code to generate and compile) and computes the chain walk once.
    out = materialize(own.unionByName(segs).coalesce(targets.sparkSession.sparkContext.defaultParallelism))
    if not chains:
        links.unpersist()
    return out


def _ops(customer_ops: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    return customer_ops.select(
        F.col("table_id").alias("op_table"), F.col("version").alias("op_version"), "op_seq",
        F.lower("change_type").alias("change_type"), *ROW_COLUMNS, *more)


def _common_ranges(segments: DataFrame, tags: list[str], sides: tuple[str, ...]) -> DataFrame:
    """Segments of several states cut where any of them begins or ends, so that each row change meets one range for all states.

    ``segments`` has a column ``side`` that tells the states apart. Returns ``tags, seg_table, seg_lo, seg_hi`` and, for each
    side, its rank there: NULL where its state does not build on the range.
    """
    group = [*tags, "seg_table"]
    ends = segments.select(*group, F.explode(F.array("seg_lo", "seg_hi")).alias("low")).distinct()
    ranges = ends.withColumn("high", F.lead("low").over(Window.partitionBy(*group).orderBy("low")))
    return (ranges.join(segments, group).where("seg_lo <= low and high <= seg_hi")
            .groupBy(*group, F.col("low").alias("seg_lo"), F.col("high").alias("seg_hi"))
            .agg(*[F.min(F.when(F.col("side") == side, F.col("rank"))).alias(f"rank_{side}") for side in sides]))


def states_at(customer_ops: DataFrame, commit_df: DataFrame, targets: DataFrame, tags: list[str],
              more: tuple[str, ...] = (), sides: tuple[str, ...] = (), chains: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Rows of each target state: ``tags`` plus the customer row columns, and ``more`` columns of the change that set the row.

    With ``sides``, the values of the targets' column ``side``, the states that differ in it only come side by side: a row for
    each key that any of them has, and a column for each side with the key's values there, NULL if it is absent.
    """
    if sides:
        segments = resolve_segments(targets, commit_df, [*tags, "side"], chains)
        return _side_by_side(_ops(customer_ops, more), materialize(_common_ranges(segments, tags, sides), "ranges"), tags, more, sides)
    segments = resolve_segments(targets, commit_df, tags, chains)
    ops = _ops(customer_ops, more)
    joined = ops.join(segments, (ops.op_table == segments.seg_table)
                      & (ops.op_version > segments.seg_lo) & (ops.op_version <= segments.seg_hi))
    last = (joined.groupBy(*tags, KEY)
            .agg(F.max_by(F.struct("change_type", *VALUE_COLUMNS, *more),
                          F.struct((-F.col("rank")).alias("r"), F.col("op_version"), F.col("op_seq"))).alias("last")))
    return (last.where(F.col("last.change_type") != "delete")
            .select(*tags, KEY, *[F.col(f"last.{c}").alias(c) for c in (*VALUE_COLUMNS, *more)]))


def _side_by_side(ops: DataFrame, ranges: DataFrame, tags: list[str], more: tuple[str, ...], sides: tuple[str, ...]) -> DataFrame:
    """The states that build on :func:`_common_ranges`, from one pass over the row changes and one shuffle by key."""
    values = (*VALUE_COLUMNS, *more)

    def last(side: str) -> Column:
        rank = F.col(f"rank_{side}")
        order = F.when(rank.isNotNull(), F.struct((-rank).alias("r"), "op_version", "op_seq"))
        return F.max_by(F.struct("change_type", *values), order).alias(side)

    def present(side: str) -> Column:
        return F.when(F.col(f"{side}.change_type") != "delete", F.struct(*[F.col(f"{side}.{c}") for c in values])).alias(side)

    joined = ops.join(ranges, (ops.op_table == ranges.seg_table) & (ops.op_version > ranges.seg_lo) & (ops.op_version <= ranges.seg_hi))
    return (joined.groupBy(*tags, KEY).agg(*[last(side) for side in sides])
            .select(*tags, KEY, *[present(side) for side in sides]).where(F.coalesce(*sides).isNotNull()))


def last_changes(customer_ops: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The last change of each key at each version: ``table_id, version, change_type``, the row columns and ``more``.

    Most keys change once a version. Which ones change more often is found from the keys alone, and only their changes are
    shuffled as whole rows. Deletes are kept with them, so callers that treat those apart do not read all changes again.
    """
    changes = customer_ops.select("table_id", "version", "op_seq", F.lower("change_type").alias("change_type"), *ROW_COLUMNS, *more)
    repeated = materialize(changes.groupBy("table_id", "version", KEY).count().where("count > 1").select(
        F.col("table_id").alias("r_table"), F.col("version").alias("r_version"), F.col(KEY).alias("r_key")), "repeated-keys")
    same = (F.col("table_id") == F.col("r_table")) & (F.col("version") == F.col("r_version")) & F.col(KEY).eqNullSafe(F.col("r_key"))
    columns = ["change_type", *VALUE_COLUMNS, *more]
    last = (changes.join(repeated, same, "left").where("r_table is not null or change_type = 'delete'").groupBy("table_id", "version", KEY)
            .agg(F.max_by(F.struct(*columns), "op_seq").alias("last")).select("table_id", "version", KEY, "last.*"))
    return (changes.where("change_type != 'delete'").join(repeated, same, "left_anti").drop("op_seq")
            .unionByName(materialize(last, "last-changes")))


def current_states(customer_ops: DataFrame, table_log: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Every table's rows at its highest version: ``table_id, version`` plus the row columns and ``more``."""
    commit_df = commits(table_log)
    targets = highest_versions(commit_df)
    return states_at(customer_ops, commit_df, targets, ["table_id", "version"], more)


def check_versions_exist(commit_df: DataFrame, targets: DataFrame) -> None:
    """Fail on a requested version that the table never had: time travel never returns a guess.

    A table's versions run from 0 to its highest without gaps, so any version in that range exists,
    including one whose event is missing from the log but whose row changes are present.
    """
    highest = highest_versions(commit_df).withColumnRenamed("version", "highest")
    missing = (targets.join(highest, "table_id", "left")
               .where(F.col("highest").isNull() | (F.col("version") < 0) | (F.col("version") > F.col("highest"))))
    first = missing.limit(1).collect()
    if first:
        raise ValueError(f"table {first[0]['table_id']} has no version {first[0]['version']}")


def all_versions(customer_ops: DataFrame, commit_df: DataFrame) -> DataFrame:
    """Every version of every table: the logged ones and those known only from their row changes.

    Returns ``table_id, version, is_reset, segment`` where ``segment`` is the
    reset point (version 0 or the latest restore) the version builds on.
    """
    is_reset = (F.col("version") == 0) | _is_restore()
    logged = commit_df.select("table_id", "version", is_reset.alias("is_reset"))
    changed = (customer_ops.select("table_id", "version").distinct()
               .join(logged, ["table_id", "version"], "left_anti")
               .withColumn("is_reset", F.lit(False)))
    order = Window.partitionBy("table_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return (logged.unionByName(changed)
            .withColumn("segment", F.max(F.when(F.col("is_reset"), F.col("version"))).over(order)))


def rows_equal(left: str, right: str, columns=VALUE_COLUMNS) -> Column:
    """Null-safe equality of two row structs' values."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _restores(commit_df: DataFrame) -> DataFrame:
    """``table_id, restores``: each table's restores in order.

    Each has its ``version``, the one ``before`` it, the version ``to`` which it goes back, the number of restores ``seen``
    there, and the version of the last of these (``since``, -1 if none).
    """
    order = Window.partitionBy("table_id").orderBy("version")
    points = reset_points(commit_df).where(F.col("reset_version") > 0).groupBy("table_id", F.col("reset_version").alias("version")).agg(
        F.max("base_version").alias("to")).withColumn("before", F.coalesce(F.lag("version").over(order), F.lit(-1)))
    earlier = points.select("table_id", F.col("version").alias("reached"))
    seen = points.join(earlier, "table_id").where("reached <= to").groupBy("table_id", "version").agg(
        F.count("*").cast("int").alias("seen"), F.max("reached").alias("since"))
    each = points.join(seen, ["table_id", "version"], "left").fillna({"seen": 0, "since": -1})
    return each.groupBy("table_id").agg(F.array_sort(F.collect_list(F.struct("version", "before", "to", "seen", "since"))).alias("restores"))


def change_feed(customer_ops: DataFrame, table_log: DataFrame, include_version_zero: bool = False) -> DataFrame:
    """Row-level changes of every version against the previous one.

    Returns ``table_id, version, customer_id, change_type`` and the row values
    after the change (NULL for deletes). The changes of one key in one table are
    brought together once, at most one a version. Which of them made the key's
    row at a version follows from the version numbers: the latest one since the
    last restore or, if there is none, the one that made it at the version
    restored. So restores are compared without building the tables' states; only
    copies need one, that of their source, to start from.
    """
    commit_df = commits(table_log)
    resets = commit_df.where((F.col("version") == 0) | _is_restore()).select("table_id", "version").distinct()
    ops = (_ops(customer_ops).withColumnsRenamed({"op_table": "table_id", "op_version": "version"})
           .join(F.broadcast(resets), ["table_id", "version"], "left_anti"))
    copies = reset_points(commit_df).where((F.col("reset_version") == 0) & F.col("base_table").isNotNull()).select(
        "table_id", F.col("reset_version").alias("version"))
    copied = states_at(customer_ops, commit_df, copies, ["table_id"]).select(
        "*", F.lit(0).cast("long").alias("version"), F.lit(0).cast("long").alias("op_seq"), F.lit("insert").alias("change_type"))

    # One shuffle by table and key serves this, the next grouping and what callers group by table and key.
    per_version = (ops.unionByName(copied).repartition("table_id", KEY).groupBy("table_id", KEY, "version")
                   .agg(F.max_by(F.struct("change_type", *VALUE_COLUMNS), "op_seq").alias("row")))
    keys = (per_version.groupBy("table_id", KEY).agg(F.array_sort(F.collect_list(F.struct("version", "row"))).alias("changes"))
            .join(F.broadcast(_restores(commit_df)), "table_id", "left")
            .select("table_id", KEY, "changes", F.col("changes.version").alias("versions"),
                    F.coalesce("restores", F.filter(F.array(F.struct(*[F.lit(-1).cast(t).alias(c) for c, t in (
                        ("version", "long"), ("before", "long"), ("to", "long"), ("seen", "int"), ("since", "long"))])), lambda r: F.lit(False))).alias("restores")))

    def maker(version: Column, since: Column, seen: Column, restored: Column) -> Column:
        """Number of the change that made the row at a version, 0 for none. ``restored`` has those at the restores, of which
        ``seen`` are not later than the version, the last one at ``since``."""
        latest = F.size(F.filter("versions", lambda v: v <= version))
        return F.when(F.coalesce(F.get("versions", latest - 1) > since, F.lit(False)), latest).otherwise(
            F.coalesce(F.get(restored, seen - 1), F.lit(0)))

    keys = keys.withColumn("restored", F.aggregate("restores", F.array().cast("array<int>"), lambda made, r: F.array_append(
        made, maker(r["to"], r["since"], r["seen"], made))))

    def step(version: Column, old: Column, new: Column) -> Column:
        return F.struct(version.alias("version"), F.get("changes", old - 1)["row"].alias("old"), F.get("changes", new - 1)["row"].alias("new"))

    def written(version: Column, i: Column) -> Column:
        earlier = F.filter("restores", lambda r: r["version"] < version)
        since = F.coalesce(F.get(earlier, F.size(earlier) - 1)["version"], F.lit(-1))
        return step(version, maker(version - 1, since, F.size(earlier), F.col("restored")), i + 1)

    def restored(r: Column, i: Column) -> Column:
        return step(r["version"], maker(r["version"] - 1, r["before"], i, F.col("restored")), F.get("restored", i))

    steps = keys.select("table_id", KEY, F.inline(F.concat(F.transform("versions", written), F.transform("restores", restored))))
    old_present, new_present = [F.coalesce(F.col(f"{side}.change_type") != "delete", F.lit(False)) for side in ("old", "new")]
    changes = steps.select(
        "table_id", "version", KEY,
        F.when(~old_present & new_present, F.lit("insert"))
        .when(old_present & ~new_present, F.lit("delete"))
        .when(old_present & new_present & ~rows_equal("old", "new"), F.lit("update"))
        .alias("change_type"),
        *[F.when(new_present, F.col(f"new.{c}")).alias(c) for c in VALUE_COLUMNS])
    return changes.where(F.col("change_type").isNotNull() & (F.lit(include_version_zero) | (F.col("version") > 0)))
