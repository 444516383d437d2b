"""Importance resampling towards a target distribution.

Texts are described by hashed counts of words and word pairs.  A bucket that is
commoner in the target texts than in the documents has a positive gain, and a
document weighs as much as its features gain on average.  Gumbel noise, drawn
from the document's id, turns the highest scores into a weighted sample
without replacement.

The order of all scores comes from a distributed radix sort: one stable
counting-sort pass for each digit of the composite key, least significant
first.  A pass counts the digits of each block of rows, turns the counts into
global offsets, and so knows every row's destination without comparing rows of
different blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.session import stored

BUCKETS = 10_000
LEAST_WORDS = 20
SHARE_PERCENT = 25
SEED = 7

DIGIT_BITS = 11
BLOCK_ROWS = 1 << 16
PIECE_BYTES = 1 << 20

# Words are runs of ASCII digits, letters and all characters beyond ASCII; other bytes part them.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    cut = b""
    for start in range(0, len(text), PIECE_BYTES):
        piece = cut + text[start:start + PIECE_BYTES].translate(_WORD_BYTES)
        end = len(piece) if start + PIECE_BYTES >= len(text) else piece.rfind(b" ") + 1
        cut = piece[end:]
        yield piece[:end].split()


def text_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text, its number of words and the buckets of its words and word pairs."""
    last: list[bytes] = []
    for words in _pieces(text):
        joined = last + words
        first = np.fromiter(map(crc32, joined), np.uint32, len(joined))
        spaced = map(crc32, repeat(b" "), first[:-1].tolist())
        pairs = np.fromiter(map(crc32, joined[1:], spaced), np.uint32, max(0, len(joined) - 1))
        yield len(words), np.concatenate((first[len(last):], pairs)) % buckets
        last = joined[-1:]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all values of ``text``; NULL texts count as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in text_buckets(text.as_py() or b"", buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    partial = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    size, total, wanted = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, of every text.

    A text without words has no features and weighs 0.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = features = gain = 0
                for n, found in text_buckets(text.as_py() or b"", len(gains)):
                    words, features, gain = words + n, features + len(found), gain + int(gains[found].sum())
                rows.append((words, features, gain // features if features else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(score, "doc_id long, n_words long, n_features long, weight long"))


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the id; a NULL id hashes like an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def radix_order(rows: DataFrame, keys: Sequence[Column], block_rows: int = BLOCK_ROWS,
                digit_bits: int = DIGIT_BITS) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in ascending order of ``keys``.

    ``keys`` are non-negative integers, the most significant first.  Rows with
    equal keys are ordered by their other columns; rows equal in all columns
    take any of their positions.  Digits that are the same in all rows cost
    nothing.  No task holds more than one block, whatever repeats.
    """
    names = rows.columns
    digits = [F.shiftrightunsigned(key, shift).bitwiseAND((1 << digit_bits) - 1)
              for key in reversed(keys) for shift in range(0, 64, digit_bits)]
    spread = rows.agg(F.count(F.lit(1)), *[F.min(d) != F.max(d) for d in digits]).first()
    size, varies = spread[0], spread[1:]
    current = (rows.withColumn("_block", F.pmod(F.xxhash64(*names), F.lit(size // block_rows + 1)))
               .withColumn("position", F.lit(0).cast("long")))
    order = ["position", *names]
    for digit in [d for d, used in zip(digits, varies) if used] or [F.lit(0)]:
        current = stored(_counting_pass(current, digit, order, block_rows), "radix")
        order = ["position"]
    return current.drop("_block")


def _counting_pass(rows: DataFrame, digit: Column, order: Sequence[str], block_rows: int) -> DataFrame:
    """Move every row to its place by one digit, keeping the former order within a digit."""
    rows = rows.withColumn("_digit", digit)
    counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.unboundedPreceding, -1)
    starts = (counts.groupBy("_digit").agg(F.sum("_n").alias("_total"))
              .select("_digit", F.coalesce(F.sum("_total").over(Window.orderBy("_digit").rowsBetween(*before)),
                                           F.lit(0)).alias("_start")))
    offsets = (counts.withColumn("_earlier", F.coalesce(
        F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block").rowsBetween(*before)), F.lit(0)))
        .join(starts, "_digit").select("_digit", "_block", (F.col("_start") + F.col("_earlier")).alias("_offset")))
    nth = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy(*order)) - 1
    return (rows.withColumn("_nth", nth).join(offsets, ["_block", "_digit"])
            .withColumn("position", F.col("_offset") + F.col("_nth"))
            .withColumn("_block", F.floor(F.col("position") / block_rows))
            .drop("_digit", "_nth", "_offset"))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw documents so that they resemble the ``target`` texts.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of
    ``docs`` (``doc_id``, ``text``; other columns are ignored).  ``rank`` counts the
    drawn rows from 1 by falling score, ties to the smaller id, and is NULL for
    the others.  Only texts of ``least_words`` words or more can be drawn, and
    ``share_percent`` of them are, rounded down.  NULL texts count as empty; rows
    without an id come last in a tie; repeated rows are drawn separately.  An
    empty table gives an empty one.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "weights")
    fit = F.col("n_words") >= least_words
    bounds = scored.where(fit).agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("top")).first()
    drawn = bounds["n"] * share_percent // 100
    doc_id = F.coalesce(F.col("doc_id"), F.lit(0))
    keys = [F.lit(bounds["top"]) - F.col("score"), F.col("doc_id").isNull().cast("long"), (doc_id >= 0).cast("long"),
            doc_id.bitwiseAND((1 << 63) - 1)]
    ranked = radix_order(scored.where(fit), keys) if drawn else scored.where(fit).withColumn("position", F.lit(0))
    rank = F.when(F.col("position") < drawn, F.col("position") + 1).cast("long")
    return (ranked.withColumn("rank", rank).drop("position")
            .unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def document_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                    spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
