import hashlib
import random

import pytest
from pyspark.sql import functions as F
from rows import sentence

from lakeshelf.llm import jobs, manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root of a list of digests, and for each leaf the (left, right) siblings of every level."""
    paths, spans = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for i in run:
                for member in spans[i]:
                    paths[member].append(("".join(leaves[j] for j in run if j < i), "".join(leaves[j] for j in run if j > i)))
        spans = [[m for i in run for m in spans[i]] for run in runs]
        leaves = [sha("".join(leaves[i] for i in run)) for run in runs]
    return leaves[0], paths


def expected(rows):
    """Plain-Python manifest of rows (doc_id, source, lang, n_chars, text, shown_text), as sorted result rows."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row[:5]), leaf_of([*row[:4], row[5]])))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subtrees = [tree([leaf for *_, leaf, _ in sorted(groups[name])]) for name in names]
    root, tops = tree([subroot for subroot, _ in subtrees])
    out = []
    for name, (subroot, paths), top in zip(names, subtrees, tops):
        for (named, doc_id, leaf, shown), path in zip(sorted(groups[name]), paths):
            folded = shown
            for left, right in path + top:
                folded = sha(left + folded + right)
            out.append((doc_id if named else None, leaf, subroot, root, sha("".join(a + b for a, b in path + top)), folded, folded == root))
    return sorted(out, key=repr)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, shown_text string, leaf int, proof int"


def check(spark, rows):
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA)
    assert sorted(map(tuple, jobs.dataset_manifest(docs).collect()), key=repr) == (expected(rows) if rows else [])


@pytest.mark.parametrize("sizes", [[], [1], [2], [30], [1, 1], [1, 3, 4, 1, 100, 28, 9, 10]])
def test_roots_and_proofs_match_a_plain_tree(spark, sizes):
    random.seed(len(sizes))
    rows = [(random.randrange(10**6) - 500, None if g == 1 else f"sé{g}", "en", i, sentence(i, 3), sentence(i + i % 2, 3))
            for g, size in enumerate(sizes) for i in range(size)]
    check(spark, rows)


def test_nulls_repeated_rows_and_long_texts(spark):
    odd = [(None, None, None, None, None, None), (None, "", "", 0, "", ""), (5, "a", "x", 1, "t", "t"), (5, "a", "x", 1, "t", "t"),
           (5, "a", "y", 1, "t", None), (6, "a", "x", 1, "word\n" * 200_000, "word" * 200_000)]
    check(spark, odd)


def test_a_proof_holds_for_its_own_row_only(spark):
    leaves = spark.range(20).selectExpr("id doc_id", "'s' source").withColumn("leaf", manifest.row_digest(F.col("doc_id")))
    rows = {r.doc_id: r for r in manifest.prove_rows(leaves).collect()}

    def fold(leaf, proof):
        for step in proof:
            leaf = sha(bytes(step.left).hex() + leaf + bytes(step.right).hex())
        return leaf

    assert all(fold(r.leaf, r.proof) == r.root for r in rows.values())
    assert fold(rows[1].leaf, rows[2].proof) != rows[1].root
