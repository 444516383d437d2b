"""Importance resampling against the same computation written plainly."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from starhouse.llm import importance_resampling as resampling


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, words + [" ".join(pair) for pair in zip(words, words[1:])]


def bucket_counts(texts):
    return Counter(crc32(f.encode()) % 10_000 for text in texts for f in features(text)[1])


def brute_force(docs, target):
    have, want = bucket_counts(t for _, t in docs), bucket_counts(target)
    total, wanted = sum(have.values()), sum(want.values())

    def gain(f):
        b = crc32(f.encode()) % 10_000
        return math.floor(1000 * math.log((want[b] + 1) * (total + 10_000) / ((have[b] + 1) * (wanted + 10_000))))

    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, score, None, len(words) >= 20])
    fit = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fit[:25 * len(fit) // 100], 1):
        row[4] = rank
    return Counter(tuple(row[:5]) for row in rows)


def test_sample(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    rng = random.Random(1)
    vocabulary = ["river", "Stone", "ÄPFEL", "don't", "x1", "日本", "a_b", "42", "–", "mountain" * 20]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = [(i - 20, t) for i, t in enumerate(texts)] + [(None, texts[1]), (None, None), (5, texts[3]), (5, texts[3]),
                                                         (7, ""), (2**62, texts[4]), (-2**62, texts[5])]
    target = [" ".join(rng.choice(vocabulary[:4]) for _ in range(30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(*d, "clash", "clash") for d in docs], "doc_id long, text string, rank string, position string")
    got = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(map(tuple, got.collect())) == brute_force(docs, target)
    nothing = resampling.resample(frame.limit(0), frame)
    assert nothing.columns == got.columns and nothing.count() == 0


def test_radix_order_is_a_stable_total_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 3001).alias("a"), (F.col("id") * 104_729 % 50).alias("b"))
    rows = rows.unionByName(spark.range(2000).select(F.lit(17).cast("long").alias("a"), F.lit(3).cast("long").alias("b")))
    got = resampling.radix_order(rows, [F.col("b"), F.col("a") * (1 << 40)], block_rows=700, digit_bits=5).collect()
    got = [tuple(r)[:2] for r in sorted(got, key=lambda r: r["position"])]
    assert got == sorted(map(tuple, rows.collect()), key=lambda r: (r[1], r[0]))
    assert resampling.radix_order(rows.limit(0), [F.col("a")]).count() == 0
