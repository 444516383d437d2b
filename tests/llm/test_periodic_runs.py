"""Periodic runs against a brute-force search."""

import random

import numpy as np
from pyspark.sql import functions as F

from starhouse.llm.periodic_runs import find_runs, periodic_runs, run_digests


def brute_force(words, least_words=6, least_periods=4):
    """Every stretch with its smallest period, by trying all periods at all places."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least_words, least_periods * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_of_random_sequences():
    rng = random.Random(3)
    for trial in range(300):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 60))]
        if trial % 3 == 0:
            words += words[-rng.randrange(1, 9):] * rng.randrange(1, 9)
        for limits in ((6, 4), (2, 2)):
            got = find_runs(np.array([*words, 99]), *limits)
            assert [tuple(r) for r in got.tolist()] == brute_force(words, *limits)


def test_texts(spark):
    rng = random.Random(4)
    vocabulary = ["a", "b", "A", "é", "x y", "日本"]
    texts = [" ".join(rng.choice(vocabulary[:rng.randrange(1, 7)]) for _ in range(rng.randrange(80))) for _ in range(150)]
    texts += [None, "", " \n\t", "one", "go " * 5000, "\x0bstop\x0c and go" * 40, "a b c d e f g " * 9 + "end", texts[0]]
    docs = spark.createDataFrame([(i, t, "clash", [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, collapsed string, runs array<int>")
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
        runs = brute_force(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        dropped = {w for start, length, q in runs for w in range(start + q, start + length)}
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "x " * 12 + "end"), (2, "no run here"), (None, None)],
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in run_digests(periodic_runs(docs)).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 12, 2, 6000)
    assert tuple(rows[2])[1:6] == tuple(rows[None])[1:6] == (0, None, None, None, None)
    assert rows[2]["runs_sha256"] == rows[None]["collapsed_sha256"] == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
    assert periodic_runs(docs.limit(0)).count() == 0
