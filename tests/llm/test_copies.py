import random

import numpy as np
import pytest
from rows import LOWER, WORD, documents, sentence

from lakeshelf.llm import exact, minhash, repeats
from lakeshelf.llm.components import connected_components


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_keep_one_of_each_group(spark, keep):
    texts = ["a", "b", "a", None, "", "a ", "b", "é" * 5000, "a"]
    got = {r.doc_id: r for r in exact.mark_exact_copies(documents(spark, texts), keep=keep).collect()}
    for i, text in enumerate(texts):
        group = [k for k, other in enumerate(texts) if (other or "") == (text or "")]
        stays = min(group) if keep == "smallest" else max(group)
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (stays, len(group), i == stays)


def test_exact_copies_of_a_very_frequent_text(spark):
    texts = ["same"] * 300 + [str(i) for i in range(100)]
    got = exact.mark_exact_copies(documents(spark, texts)).where("kept").collect()
    assert sorted(r.doc_id for r in got) == [0, *range(300, 400)]
    assert {r.group_size for r in got} == {300, 1}


def test_null_identifiers_and_empty_tables(spark):
    rows = documents(spark, ["a", "a", "b"], [None, 5, None])
    got = {(r.doc_id, r.text_sha256[:4]): (r.keep_id, r.kept) for r in exact.mark_exact_copies(rows).collect()}
    assert sorted(got.values(), key=str) == [(5, False), (5, True), (None, True)]
    none = rows.limit(0)
    assert exact.mark_exact_copies(none).count() == minhash.near_duplicates(none).count() == repeats.remove_repeats(none).count() == 0


def near_groups(texts, words, percent):
    """Components by comparing all pairs of full shingle sets."""
    sets = []
    for text in texts:
        found = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a & sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if k == old else k for k in label]
    return sets, label


def test_near_copies_match_all_pairs(spark):
    random.seed(3)
    base = sentence(1, 80).split()
    texts = [" ".join(base)]
    for _ in range(60):  # copies with some words changed: many lie below the limit to the first one, but not to each other
        copy = list(base)
        for k in random.sample(range(80), random.randint(1, 9)):
            copy[k] = f"w{random.randint(0, 3)}"
        texts.append(" ".join(copy))
    texts += [sentence(9), sentence(9).upper().replace("É", "é"), "one", "ONE ", "two words", None, "", " \n", texts[5]]
    sets, label = near_groups(texts, 2, 80)
    got = {r.doc_id: r for r in minhash.near_duplicates(documents(spark, texts), words=2).collect()}
    assert len(set(label[:61])) > 1
    for i in range(len(texts)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(sets[i]), label[i], label[i] == i)


def test_links_between_components_are_found_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 2)
    texts = [sentence(1, 40)] + [sentence(k, 4) + " " + sentence(1, 40) for k in (2, 2, 3, 3, 4)]
    rows = documents(spark, texts).select("doc_id", "text")
    leads = spark.createDataFrame([(i, 0) for i in range(1, 6)], "u long, v long")
    found = spark.createDataFrame([], "id long, component_id long")
    links = {frozenset(r) for r in minhash._links_across(leads, found, rows, 2, 80).collect()}
    sets, _ = near_groups(texts, 2, 80)
    every = {frozenset((i, j)) for i in range(6) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert links == every and links


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40 + i) for i in range(9)] + [(60, 60), (None, 3), (1, 2), (2, 1)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, **{i: 40 for i in [*range(40, 49), 50]}}


def brute_force_cut(texts, length):
    """Removed bytes by looking up every string of the length."""
    data = [(text or "").encode() for text in texts]
    places = {}
    for i, text in enumerate(data):
        for k in range(len(text) - length + 1):
            places.setdefault(text[k:k + length], []).append((i, k))
    gone = [np.zeros(len(text), bool) for text in data]
    for found in places.values():
        for i, k in found if len(found) > 1 else []:
            gone[i][k:k + length] = True
    return [(len(text), int(g.sum()), np.frombuffer(text, np.uint8)[~g].tobytes()) for text, g in zip(data, gone, strict=True)]


@pytest.mark.parametrize("most_pieces", [repeats.MOST_PIECES, 1])
def test_repeats_match_a_lookup_of_all_strings(spark, most_pieces):
    passage = sentence(77, 40)
    texts = [sentence(i, 30) + " " + passage[i:] + sentence(i + 100, 20) for i in range(12)]
    texts += [passage, passage, "ab" * 150, "Thor " * 60, "x" * 90, None, "", "short", sentence(5, 300), sentence(5, 300)[40:900]]
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), length=80, most_pieces=most_pieces).collect()}
    for i, (n, removed, kept) in enumerate(brute_force_cut(texts, 80)):
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (n, removed, kept), texts[i][:50]
        assert sum(s.end - s.start for s in got[i].spans) == removed


def test_matching_statistics_match_brute_force():
    random.seed(4)
    for _ in range(60):
        text = bytes(random.choice(b"ab") for _ in range(random.randint(1, 40)))
        want = []
        for i in range(len(text)):
            want.append(max([0, *(next((k for k in range(len(text) - max(i, j)) if text[i + k] != text[j + k]), len(text) - max(i, j))
                                  for j in range(len(text)) if j != i)]))
        assert repeats.matching_statistics(np.frombuffer(text, np.uint8)).tolist() == want
