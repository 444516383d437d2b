"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts, counted over the training texts.  A byte is
predicted from the longest context that the trie holds.  If it never followed
there, the model escapes to the context one byte shorter, in which the bytes
that were possible before are excluded.  The trie is trained first and then
fixed, so documents are scored independently of each other.

No task holds the whole trie.  It is cut into shards by the last bytes of the contexts,
which all contexts that one byte may escape to have in common.  What a byte costs
depends on it and its context only, so the common ones are priced once and travel
to every task, and the others are priced where their shard is.

A text is read as its lower-cased words with single spaces between them and one end.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.hashing import HashIndex
from starhouse.llm.text import in_fold, lower_ascii, words
from starhouse.session import stored

ORDER = 5
DISCOUNT = 0.5
END = "\n"  # not part of any word
# Byte sequences and words that make up at least this share of the corpus are common: every task holds
# them.  There can be at most 2^20 of each, however large the corpus is.  The others are joined.
LEAST_SHARE = 2.0 ** -20
# Contexts with the same last bytes, so many, are in one shard; sequences of no more bytes are in all.
SUFFIX = 3
SHARD_BYTES = 1 << 25
_TRAINING = 1 << 62
SLICE_BYTES = 1 << 22
READ_BYTES = 1 << 19  # of texts that a task scores at a time; each byte takes some 60 bytes of memory meanwhile
PACKED_ROWS = 1 << 12
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def split_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8, A-Z lower-cased; byte strings split at just the six characters between words."""
    return text.encode(errors="replace").translate(_LOWER).split()


def _sequences(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``order + 1`` bytes up to each byte of each text, as one integer, and each text's length.

    Every text is preceded by ends, so no context reaches into another text.
    """
    gap = END.encode() * order
    data = np.frombuffer(gap + gap.join(text + END.encode() for text in texts), np.uint8)
    codes = np.zeros(len(data) - order, dtype=np.int64)
    for back in range(order + 1):
        codes |= data[order - back:len(data) - back].astype(np.int64) << (8 * back)
    lengths = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(lengths + order) - order
    keep = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(keep, ends - lengths, 1)
    np.add.at(keep, ends, -1)
    return codes[np.cumsum(keep[:-1]) > 0], lengths


def _slices[T: (str, bytes)](coded: Iterator[T], size: int = SLICE_BYTES) -> Iterator[list[T]]:
    part, total = [], 0
    for text in coded:
        part.append(text)
        total += len(text)
        if total >= size:
            yield part
            part, total = [], 0
    if part:
        yield part


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, at = np.unique(codes, return_inverse=True)
    return different, np.bincount(at, counts, len(different)).astype(np.int64)


def count_sequences(docs: DataFrame, training: Column | None = None, order: int = ORDER) -> DataFrame:
    """``sequence``, its count in all texts (``n``) and in training texts (``c``) for all runs of ``order + 1`` bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            texts = list(zip(*(column.to_pylist() for column in batch.columns)))
            for mark in (0, _TRAINING):
                for part in _slices(b" ".join(split_words(text or "")) for text, learn in texts if bool(learn) == bool(mark)):
                    new, n = np.unique(_sequences(part, order)[0], return_counts=True)
                    codes, counts = _summed(np.r_[codes, new | mark], np.r_[counts, n])
                    if len(codes) > SLICE_BYTES:  # pass on what there is, to hold no more than that
                        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["marked", "n"])
                        codes, counts = codes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["marked", "n"])

    marked = docs.select("text", (F.lit(True) if training is None else training).alias("training"))
    learned = F.when(F.col("marked") >= _TRAINING, F.col("n")).otherwise(0)
    return (marked.mapInArrow(count, "marked bigint, n bigint")
            .groupBy(F.col("marked").bitwiseAND(_TRAINING - 1).alias("sequence"))
            .agg(F.sum("n").alias("n"), F.sum(learned).alias("c")))


class _Level(NamedTuple):
    """Contexts of one length, and the sequences of a context and the byte after it."""

    sequences: np.ndarray
    log_count: np.ndarray    # of each sequence
    first: np.ndarray        # its log probability in a context that was not escaped to
    contexts: np.ndarray
    escape: np.ndarray       # log probability of escaping from a context that was not escaped to
    next_total: np.ndarray   # in the next shorter context without this one's bytes: log of its total
    next_escape: np.ndarray  # and log probability of escaping from there as well


def short_sequences(sequences: DataFrame, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Training counts of all sequences of ``SUFFIX`` bytes; there are at most 2^24, however large the corpus is."""
    own = F.col("sequence").bitwiseAND((1 << 8 * min(SUFFIX, order + 1)) - 1)
    table = sequences.groupBy(own.alias("s")).agg(F.sum("c").alias("c")).where("c > 0").toArrow()
    return table["s"].to_numpy(), table["c"].to_numpy()


def learn_trie(codes: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray], order: int = ORDER) -> list[_Level]:
    """The levels from no context up to ``order`` bytes, of a whole trie or of a shard.

    ``codes`` are different sequences of ``order + 1`` bytes, those of the whole corpus or of
    a shard, and ``short`` the corpus's of ``SUFFIX`` bytes.  Shorter sequences are summed from longer ones.
    """
    codes, counts = codes[counts > 0], counts[counts > 0]
    counted = []
    for length in range(order + 1):
        own, n = short if length < SUFFIX else (codes, counts)
        own, n = _summed(own & ((1 << 8 * (length + 1)) - 1), n)
        counted.append((own, n.astype(float)))
    levels: list[_Level] = []
    below: tuple[np.ndarray, ...] | None = None
    for length, (codes, counts) in enumerate(counted):
        # The context is all but the last byte.
        contexts, at = np.unique(codes >> 8, return_inverse=True)
        # Every byte that followed gives half of one count to the escape.
        weights, escapes = counts - DISCOUNT, DISCOUNT * np.bincount(at, minlength=len(contexts))
        kept = np.bincount(at, weights, len(contexts))
        if length:
            shorter = contexts & ((1 << 8 * (length - 1)) - 1)
            where = np.searchsorted(below[0], shorter)
            twins = _look_up(*counted[length - 1], codes & ((1 << 8 * length) - 1)) - DISCOUNT
            excluded = np.bincount(at, twins, len(contexts))
            next_weight = np.maximum(0, below[2][where] - escapes)
            next_total = np.maximum(0, below[1][where] - excluded) + next_weight
        else:  # under the context without bytes lie all bytes not seen, alike
            next_total, next_weight = np.maximum(1, 256 - escapes / DISCOUNT), np.zeros(len(contexts))
        with np.errstate(divide="ignore"):
            sure = next_total <= 0  # nothing is left there: go on to the next
            next_total = np.where(sure, 1.0, next_total)
            levels.append(_Level(codes, np.log10(weights), np.log10(weights / (kept + escapes)[at]), contexts,
                                 np.log10(escapes / (kept + escapes)), np.log10(next_total),
                                 np.where(sure, 0.0, np.log10(next_weight / next_total))))
        below = (contexts, kept, escapes)
    return levels


def _look_up(codes: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return counts[np.searchsorted(codes, wanted)]


class PartialMatcher:
    """Scores texts under a trained trie."""

    def __init__(self, levels: list[_Level]):
        self._levels = levels
        self._sequences = [HashIndex(level.sequences) for level in levels]
        self._contexts = [HashIndex(level.contexts) for level in levels]
        self._order = len(levels) - 1

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text with its end."""
        codes, lengths = _sequences(texts, self._order)
        return np.add.reduceat(self.costs(codes), np.cumsum(lengths) - lengths)

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each sequence after the others."""
        out = np.zeros(len(codes))
        fresh, escaped = np.arange(len(codes)), np.zeros(0, dtype=np.int64)
        total = escape = np.zeros(0)
        for length in range(self._order, -1, -1):
            level, mask = self._levels[length], (1 << 8 * (length + 1)) - 1
            # Bytes that have not met a known context yet.
            own = codes[fresh] & mask
            found = self._sequences[length](own)
            hit = found >= 0
            out[fresh[hit]] += level.first[found[hit]]
            fresh, own = fresh[~hit], own[~hit]
            context = self._contexts[length](own >> 8)
            known = context >= 0
            leaving, left = fresh[known], context[known]
            out[leaving] += level.escape[left]
            fresh = fresh[~known]
            # Bytes that have escaped from the context above.
            own = codes[escaped] & mask
            found = self._sequences[length](own)
            hit = found >= 0
            out[escaped[hit]] += level.log_count[found[hit]] - total[hit]
            out[escaped[~hit]] += escape[~hit]
            again = self._contexts[length](own[~hit] >> 8)
            escaped, left = np.r_[leaving, escaped[~hit]], np.r_[left, again]
            total, escape = level.next_total[left], level.next_escape[left]
        out[escaped] -= total
        out[fresh] -= np.log10(256)
        return out


def _shard(sequence, shards: int):
    """The shard of a sequence, by the last bytes of its context; for arrays and columns."""
    if isinstance(sequence, Column):
        suffix = F.shiftright(sequence, 8).bitwiseAND((1 << 8 * SUFFIX) - 1)
        return F.shiftright(suffix * F.lit(0x9E3779B1), 16) % shards
    return (((sequence >> 8) & ((1 << 8 * SUFFIX) - 1)) * 0x9E3779B1 >> 16) % shards


def _by_shard(shards: int):
    """Pack the sequences that rows ask for, those of each shard together.

    A block of rows asks each shard for some ``PACKED_ROWS`` sequences, so packs grow in number with the
    texts only, however many shards there are.
    """
    def packs(rows: list[int], asked: list[np.ndarray]) -> pa.RecordBatch:
        owners, codes = np.repeat(rows, [len(own) for own in asked]), np.concatenate(asked)
        shard = _shard(codes, shards)
        order = np.argsort(shard, kind="stable")
        owners, codes, shard = owners[order], codes[order], shard[order]
        edges = np.r_[np.flatnonzero(np.diff(shard, prepend=-1)), len(shard)].tolist()
        packed = [zstandard.compress(np.r_[owners[a:b], codes[a:b]].tobytes(), 1) for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array([rows[0]] * len(packed), pa.int64()), pa.array(shard[edges[:-1]], pa.int64()),
                                           pa.array(packed, pa.binary())], names=["block", "shard", "packed"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, asked, total = [], [], 0
        for row, own in (pair for batch in batches for pair in zip(*(column.to_pylist() for column in batch.columns))):
            if own:
                rows.append(row)
                asked.append(np.frombuffer(own, np.int64))
                total += len(asked[-1])
            if total >= PACKED_ROWS * shards:
                yield packs(rows, asked)
                rows, asked, total = [], [], 0
        if rows:
            yield packs(rows, asked)

    return pack


def _add_up(packs: pd.DataFrame) -> pd.DataFrame:
    """What each row of a block costs in all shards."""
    owners, costs = np.concatenate([np.frombuffer(own, np.int64).reshape(2, -1) for own in packs["packed"]], axis=1)
    owners, owner = np.unique(owners, return_inverse=True)
    return pd.DataFrame({"_row": owners, "_cost": np.bincount(owner, costs.view(float), len(owners))})


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """``word``, its count in all texts (``n``) and in training texts (``c``); ends count as words."""
    every = docs.select(training.cast("long").alias("t"), F.explode(
        F.concat(words(lower_ascii(F.col("text"))), F.array(F.lit(END)))).alias("word"))
    return every.groupBy("word").agg(F.count("*").alias("n"), F.sum("t").alias("c"))


def score(docs: DataFrame, training: Column, order: int = ORDER, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` without ``text`` and with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` marks the rows to learn from.  ``base_score`` is the log10 probability under
    single words with one added to each count, ``score`` that under the trie.  NULL
    texts are empty: they have their end only.  Input columns named like a result are replaced.

    Common words and byte sequences meet their counts in tables that every task holds; rare ones, none
    of which has more than a small share of all rows, are joined.
    """
    spark = docs.sparkSession
    counts = stored(count_words(docs, training), "words")
    size = counts.agg(F.sum("n"), F.sum("c"), F.sum((F.col("c") > 0).cast("long"))).first()
    everything, tokens, different = (value or 0 for value in size)
    common = {row["word"]: row["c"] for row in
              counts.where(F.col("n") >= everything * least_share).select("word", "c").collect()}
    sequences = stored(count_sequences(docs, training, order), "sequences")
    size = sequences.agg(F.sum("n")).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    sharded = sequences.withColumn("shard", _shard(F.col("sequence"), shards))
    short = spark.sparkContext.broadcast(short_sequences(sequences, order))

    def matcher(rows: pd.DataFrame) -> PartialMatcher:
        return PartialMatcher(learn_trie(rows["sequence"].to_numpy(), rows["c"].to_numpy(), short.value, order))

    def price_common(rows: pd.DataFrame) -> pd.DataFrame:
        codes = rows["sequence"].to_numpy()[rows["n"].to_numpy() >= size * least_share]
        return pd.DataFrame({"sequence": codes, "cost": matcher(rows).costs(codes)})

    def price_rare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(asked):
            return pd.DataFrame({"block": [], "packed": []})
        # Every sequence asked for is among the shard's, so each is priced once, and the packs are read one by one.
        different = rows["sequence"].to_numpy()[rows["n"].to_numpy() < size * least_share]
        index, costs = HashIndex(different), matcher(rows).costs(different)
        out = []
        for packed in asked["packed"]:
            owners, codes = np.frombuffer(zstandard.decompress(packed), np.int64).reshape(2, -1)
            owners, owner = np.unique(owners, return_inverse=True)
            out.append(np.r_[owners, np.bincount(owner, costs[index(codes)], len(owners)).view(np.int64)].tobytes())
        return pd.DataFrame({"block": asked["block"], "packed": out})

    priced = sharded.groupBy("shard").applyInPandas(price_common, "sequence bigint, cost double").toArrow()
    shared = spark.sparkContext.broadcast((priced["sequence"].to_numpy(), priced["cost"].to_numpy(), common))

    @F.pandas_udf("n_tokens long, known long, logs double, score double, rare array<string>, asked binary")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known_codes, costs, common = shared.value
        index, costs = HashIndex(known_codes), np.append(costs, 0.0)  # the last is for those not found
        logs = {word.encode(): float(np.log10(c + 1)) for word, c in common.items()}
        for texts in (part for batch in batches for part in _slices((value or "" for value in batch), READ_BYTES)):
            rows, coded = [], []
            for value in texts:
                own = split_words(value)
                coded.append(b" ".join(own))
                own.append(END.encode())
                found = [logs[word] for word in own if word in logs]
                known = len(found) if 0.0 not in found else sum(x > 0 for x in found)
                rows.append((len(own), known, sum(found), [word.decode() for word in own if word not in logs]))
            codes, lengths = _sequences(coded, order)
            at, starts = index(codes), np.cumsum(lengths) - lengths
            ends = np.cumsum(np.add.reduceat((at < 0).astype(np.int64), starts))
            frame = pd.DataFrame(rows, columns=["n_tokens", "known", "logs", "rare"])
            frame.insert(3, "score", np.add.reduceat(costs[at], starts))
            frame["asked"] = [own.tobytes() for own in np.split(codes[at < 0], ends[:-1])]
            yield frame

    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    read_once = stored(docs.drop(*results).withColumns({"_row": F.monotonically_increasing_id(), "_read": read("text")})
                       .drop("text"), "read-documents")
    rare = (read_once.select("_row", F.explode("_read.rare").alias("word")).join(counts.select("word", "c"), "word")
            .groupBy("_row").agg(F.sum(F.log10(F.col("c") + 1)).alias("_logs"),
                                 F.sum((F.col("c") > 0).cast("long")).alias("_known")))
    asked = read_once.select("_row", "_read.asked").mapInArrow(_by_shard(shards), "block bigint, shard bigint, packed binary")
    costs = (sharded.groupBy("shard").cogroup(asked.groupBy("shard")).applyInPandas(price_rare, "block bigint, packed binary")
             .groupBy("block").applyInPandas(_add_up, "_row bigint, _cost double"))
    n = F.col("_read.n_tokens")
    # Ones are added for all different words and for one unknown.
    base = F.col("_read.logs") + F.coalesce("_logs", F.lit(0.0)) - n * F.log10(F.lit(float(tokens + different + 1)))
    return (read_once.join(rare, "_row", "left").join(costs, "_row", "left")
            .withColumns({"n_tokens": n, "n_known": F.col("_read.known") + F.coalesce("_known", F.lit(0)),
                          "train_tokens": F.lit(tokens).cast("long"), "base_score": base,
                          "score": F.col("_read.score") + F.coalesce("_cost", F.lit(0.0))})
            .drop("_row", "_read", "_logs", "_known", "_cost"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    return (score(docs.withColumn("held_out", held_out), ~held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
