"""Graph walks on made-up edge lists: long chains, forests and cycles."""

import pytest

from lakeshelf.operators.graph import ancestors_by_doubling, closure, follow_single_parent


@pytest.mark.parametrize("length", [1, 2, 7, 8, 37])
def test_doubling_finds_every_ancestor_of_a_chain(spark, length):
    edges = spark.createDataFrame([(i, i - 1) for i in range(1, length + 1)], "node long, parent long")
    got = sorted(tuple(r) for r in ancestors_by_doubling(edges).collect())
    expected = sorted((n, a, n - a) for n in range(1, length + 1) for a in range(0, n))
    assert got == expected


def test_doubling_on_a_forest(spark):
    # Two trees: 1 <- 2 <- 3, 1 <- 4, and 10 <- 11.
    edges = spark.createDataFrame([(2, 1), (3, 2), (4, 1), (11, 10)], "node long, parent long")
    got = sorted(tuple(r) for r in ancestors_by_doubling(edges).collect())
    assert got == [(2, 1, 1), (3, 1, 2), (3, 2, 1), (4, 1, 1), (11, 10, 1)]


def test_closure_stops_on_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
    got = {(r["node"], r["reached"]): r["distance"] for r in closure(edges).collect()}
    assert got[("d", "c")] == 3 and ("a", "a") not in got and len(got) == 9


def test_single_parent_walk_reports_root_depth_and_shallowness(spark):
    links = spark.createDataFrame([(3, 2, True), (2, 1, True), (4, 2, False)], "node long, parent long, shallow boolean")
    got = sorted(tuple(r) for r in follow_single_parent(links).collect())
    assert got == [(2, 1, 1, True), (3, 1, 2, True), (4, 1, 2, False)]


def test_long_chain_and_cycle_of_single_parents(spark):
    import pytest

    chain = spark.createDataFrame([(i, i - 1, i != 40) for i in range(1, 101)], "node long, parent long, shallow boolean")
    got = {r["node"]: (r["root"], r["depth"], r["shallow_only"]) for r in follow_single_parent(chain).collect()}
    assert got == {i: (0, i, i < 40) for i in range(1, 101)}
    with pytest.raises(ValueError, match="cycle"):
        follow_single_parent(spark.createDataFrame([(1, 2, True), (2, 1, True)], "node long, parent long, shallow boolean"))
