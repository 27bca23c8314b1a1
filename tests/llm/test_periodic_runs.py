"""Periodic runs against a search of every period of every text; all texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fareflow.llm import periodic_runs


def plain_runs(words):
    """All runs, period by period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def stuck_text(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        letters = rng.choice(["ab", "abcdefghijklmnop"])
        words += rng.choices(letters, k=rng.randint(0, 90))
        phrase = rng.choices(letters, k=rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 31, 33, 64, 70]))
        turns = rng.randint(1, 8)
        words += (phrase * (turns + 1))[:turns * len(phrase) + rng.randint(0, len(phrase))]
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ([rng.choice([" ", "\n", " \t "]).join(stuck_text(rng)) for _ in range(400)]
            + [None, "", " \n", "a " * 23, "a " * 24, "a b " * 5000, "une été là " * 30 + "x"])


def test_all_runs_are_found_and_collapsed(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in got[i]["runs"]] == want, i
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert got[i]["text"] == " ".join(word for k, word in enumerate(words) if k not in gone), i


def test_rows_that_repeat_an_id_keep_their_own_runs(spark):
    rows = [(1, "a b " * 20, 0), (1, "c " * 30, 0), (1, "c " * 30, 1), (None, "d " * 40, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r["text"], r["runs"][0]["length"]) for r in periodic_runs.collapse_runs(docs).collect())
    assert got == [("a b", 40), ("c", 30), ("c", 30), ("d", 40)]
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


def test_the_strongest_run_has_the_most_turns(spark):
    runs = [(0, 30, 10), (5, 31, 10), (9, 62, 20)]
    table = spark.createDataFrame([(runs,), ([],)], f"runs {periodic_runs.RUNS}")
    got = [r[0] for r in table.select(periodic_runs.strongest_run(F.col("runs"))).collect()]
    assert tuple(got[0]) == runs[1] and got[1] is None
