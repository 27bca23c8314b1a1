"""The similarity join against a comparison of all pairs; texts are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fareflow.llm.overlap_join import linking_pairs, near_tree, overlapping_documents


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return frozenset(tuple(found[k:k + 3]) for k in range(max(1, len(found) - 2))) if found else frozenset()


def components(sets, percent=90):
    group = {i: i for i in sets}
    names = sorted(sets)
    for place, a in enumerate(names):
        for b in names[place + 1:]:
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = " ".join(word() for _ in range(40))
    made = [None, "", " \n", "one", "ONE", "two words", "two  Words", *["nine nine " * 4 + end for end in ("x", "y", "x z")]]
    for size in (30, 60, 60, 90, 90, 200):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(size)] = word()
            made.append(" ".join(copy) + (" " + passage if rng.random() < 0.3 else ""))
    return dict(enumerate(made))


@pytest.mark.parametrize("block", [2048, 20])
def test_join_matches_all_pairs(spark, texts, block):
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, root string").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in overlapping_documents(docs, block=block).collect()}
    assert got == components({i: shingles(text) for i, text in texts.items()})


def test_join_of_given_documents(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "documents.parquet")
    sets = {row["doc_id"]: shingles(row["text"]) for row in pq.read_table(path, columns=["doc_id", "text"]).to_pylist()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in overlapping_documents(spark.read.parquet(path)).collect()}
    assert got == components(sets)


def test_odd_tables(spark):
    rows = [(5, "a b c d"), (5, "e f g h"), (None, "e f g h"), (7, "E F  G H"), (None, "alone here today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, overlapping_documents(docs).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (7, 2, 5), (None, 1, None)], key=str)
    assert overlapping_documents(docs.limit(0)).collect() == []


def test_search_joins_what_links_connect():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 10**9, 100)
    sets = [np.unique(np.concatenate([base[rng.random(100) > 0.04], rng.integers(0, 10**9, 2)])) for _ in range(60)]
    want = components({i: frozenset(x.tolist()) for i, x in enumerate(sets)})
    group = {i: i for i in range(60)}
    for a, b in linking_pairs(sets, 90):
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    assert group == {i: g for i, (_, g) in want.items()}


def test_near_texts_are_joined_by_a_tree():
    parity = np.zeros((4, 16), np.uint64)
    parity[3] = ~parity[3]
    assert sorted(near_tree(parity, np.array([100, 100, 100, 100]), 90)) == [(0, 1), (0, 2)]
