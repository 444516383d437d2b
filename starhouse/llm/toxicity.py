"""Toxicity of whole texts, seen through disguised spelling.

Writers hide words by look-alike symbols, by spacing letters out and by repeating
them.  Each such stretch is a lattice: every symbol may stand for some letters or
for nothing, each gap between spaced letters may end a word or not, and each further copy of a
repeated letter may be noise.  A Viterbi search under a letter model of the corpus picks the likeliest reading.  Text without
any disguise has one reading only and is taken as it is.

The restored words are then weighed by terms, whole words and word beginnings, learned
from labelled documents.  Each adds its log odds, so several weak ones count like a strong one.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.text import in_fold
from starhouse.session import stored

# What a symbol may stand for besides nothing.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
# Log costs.  Leaving a look-alike out must cost more than the letter that it would add.
SUBSTITUTED, SKIPPED, REPEATED = math.log(0.3), math.log(1e-4), math.log(0.05)

SAMPLE_ROWS = 10_000
PREFIXES = (4, 5, 6)
LONG_WORD = 8
MIN_GAIN = 6.0
# Least log odds of words and of beginnings.  In many rows even words that say next to nothing depart from chance.
MIN_WORD_ODDS, MIN_BEGINNING_ODDS = 2.0, 3.0
SPECIFIC = 0.9
# Terms of one text mostly come together, so one alone says less than its log odds.
CAUTION = 2.0
REMEMBERED_WORDS = 500_000

_SPACED = re.compile(r"(?<!\S)\S(?:[^\S\n]{1,3}\S){2,}(?!\S)")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_DOUBLE = re.compile(r"(.)\1+")
_TAIL = re.compile(r"[!.,;:?*%&#'\")\]}]+$")
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")

# Letters are numbered from 1 and everything else is 0, the space between words.
LETTERS = 27
_FOLDED = np.zeros(0x250, dtype=np.int64)
for _point in range(0x250):
    _base = unicodedata.normalize("NFKD", chr(_point).lower())[:1]
    if "a" <= _base <= "z":
        _FOLDED[_point] = ord(_base) - 96


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LETTERS ** 3, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            points = np.frombuffer((text.as_py() or "").encode("utf-32-le", "replace"), np.uint32)
            codes = np.r_[0, 0, _FOLDED[np.minimum(points, 0x24F)], 0]
            total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["triple", "n"])


def learn_letters(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after each two, from all texts; its size does not depend on them."""
    counts = np.full(LETTERS ** 3, 0.1)
    for row in (docs.select("text").mapInArrow(_count_triples, "triple bigint, n bigint")
                .groupBy("triple").agg(F.sum("n").alias("n")).collect()):
        counts[row["triple"]] += row["n"]
    table = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    """Reads disguised words under a letter model."""

    def __init__(self, letters: np.ndarray):
        self._model = letters.tolist()

    def written(self, text: str) -> set[str]:
        """The different words of a text as written, and its runs of letters spaced out."""
        return {*text.split(), *(run.group() for run in _SPACED.finditer(text))}

    def restore(self, written: str) -> set[str]:
        """What a written word or spaced run may say: the plain word if it has one, and its reading if it is disguised."""
        bare = _EDGE.sub("", written)
        plain = {bare.lower()} if bare.isalpha() else set()
        if plain and not _TRIPLE.search(bare) and (bare == written or not any(c in LOOKALIKES for c in written)):
            return plain
        return plain | self.read(written) if any(map(str.isalpha, written)) else plain

    def read(self, written: str) -> set[str]:
        """The words of the likeliest reading, as folded letters."""
        # A reading is a chain of its last letter and what came before, so that long runs cost no more for each symbol.
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        last = ""
        for char in _TAIL.sub("", written.lower()):
            point = ord(char)
            letter = int(_FOLDED[point]) if point < 0x250 else 0
            if char.isspace():
                options = [(0, 0.0), (None, 0.0)]
            elif letter:
                options = [(letter, 0.0)] + [(None, REPEATED)] * (char == last)
            else:
                options = [(ord(to) - 96, SUBSTITUTED) for to in LOOKALIKES.get(char, "")]
                options.append((None, SKIPPED if options else 0.0))
            last = last if char.isspace() else char
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, out) in best.items():
                for to, cost in options:
                    state, new = ((a, b), score + cost) if to is None else ((b, to), score + cost + self._model[a][b][to])
                    if state not in after or after[state][0] < new:
                        after[state] = (new, out if to is None else (to, out))
            best = after
        out = max(((score + self._model[a][b][0], out) for (a, b), (score, out) in best.items()), key=lambda end: end[0])[1]
        letters = []
        while out:
            to, out = out
            letters.append(chr(96 + to) if to else " ")
        return set("".join(reversed(letters)).split())


def _fold(word: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))


def restored_words(spark: SparkSession, letters: np.ndarray, text: Column) -> Column:
    """The different restored words of a text; none for NULL."""
    shared = spark.sparkContext.broadcast(letters)

    @F.pandas_udf("array<string>")
    def restore(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(shared.value)
        for texts in batches:
            yield pd.Series([sorted(set().union(*map(restorer.restore, restorer.written(value or ""))))
                             for value in texts], dtype=object)

    return restore(text)


def _terms(word: Column) -> Column:
    """A word and its beginnings; these end in a star."""
    return F.concat(F.array(word), *[F.when(F.char_length(word) >= n, F.array(F.concat(F.substring(word, 1, n), F.lit("*"))))
                                     .otherwise(F.array().cast("array<string>")) for n in PREFIXES])


def learn_terms(docs: DataFrame, labels: DataFrame, letters: np.ndarray, sample_rows: int = SAMPLE_ROWS) -> dict[str, float]:
    """Terms that speak for a toxic document, with the log odds that each adds.

    ``labels`` holds ``doc_id`` and ``toxic``.  At most about ``sample_rows`` rows of each label
    are used, drawn by a hash of the id.  Near copies say the same thing many times, so
    documents are counted once for each different pair of their two least word hashes, which
    near copies mostly share.  A term counts if its documents would hardly be so toxic by chance.
    ``""`` holds the log odds of a document without any term; without toxic rows there are no terms.
    """
    spark = docs.sparkSession
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    rest = {"": math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))}
    if not sizes.get(1) or not sizes.get(0):
        return rest
    share = F.when(F.col("toxic") == 1, min(1.0, sample_rows / sizes[1])).otherwise(min(1.0, sample_rows / sizes[0]))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * float(1 << 30))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    words = stored(sample.select("doc_id", "toxic", restored_words(spark, letters, F.col("text")).alias("words")), "words")
    # Long words are rare ones; common words would make strangers look like copies.
    rare = F.transform(F.filter("words", lambda word: F.char_length(word) >= LONG_WORD), lambda word: F.xxhash64(word))
    every = words.select("toxic", "words", F.when(F.size(rare) > 0, F.xxhash64(F.slice(F.array_sort(rare), 1, 2)))
                         .otherwise(F.xxhash64("doc_id")).alias("kind"))
    kinds = {row["toxic"]: row["count"] for row in every.select("toxic", "kind").distinct().groupBy("toxic").count().collect()}
    if not kinds.get(1) or not kinds.get(0):
        return rest
    toxic = kinds[1] / (kinds[0] + kinds[1])
    terms = every.select("toxic", "kind", F.explode(F.array_distinct(F.flatten(F.transform("words", _terms)))).alias("term"))
    bad, held = F.col("toxic"), F.col("documents")
    # How much likelier the labels are if the term has a share of its own: the log of the likelihood ratio.
    gain = bad * F.log(bad / held / toxic) + F.when(held > bad, (held - bad) * F.log((1 - bad / held) / (1 - toxic))).otherwise(0)
    odds = F.log((bad + toxic) / (held - bad + 1 - toxic) * (1 - toxic) / toxic)
    least = F.when(F.col("term").endswith("*"), MIN_BEGINNING_ODDS).otherwise(MIN_WORD_ODDS)
    counted = (terms.distinct().groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("documents"))
               .where((bad > 0) & (gain >= MIN_GAIN)).select("term", "toxic", odds.alias("odds")).where(F.col("odds") >= least).collect())
    counts = {row["term"]: (row["toxic"], row["odds"]) for row in counted}
    # A beginning that one longer term explains says less than that term: leave "path" to "pathetic".
    vague = {f"{term[:n]}*" for term, (found, _) in counts.items() for n in PREFIXES if n < len(term.rstrip("*"))
             and found >= SPECIFIC * counts.get(f"{term[:n]}*", (math.inf, 0))[0]}
    return rest | {term: odds for term, (_, odds) in counts.items() if term not in vague}


class _Evidence(dict):
    """Telling words, with their log odds, that a word or spaced run as written may say; worked out when first asked for."""

    def __init__(self, restorer: Restorer, terms: dict[str, float]):
        super().__init__()
        self._restorer, self._terms = restorer, terms
        # Readings have no accents, and may have lost doubled letters; a term that lost both would say too little.
        folded = {_fold(term): odds for term, odds in terms.items()}
        self._single = set(map(_single, folded))
        self._folded = {_single(term): odds for term, odds in terms.items()} | folded

    def __missing__(self, written: str) -> tuple[tuple[str, float], ...]:
        plain = _EDGE.sub("", written).lower()
        words = self._restorer.restore(written)
        # Doubled letters are common, so only words that might be a known term are read again for them.
        if _single(plain) != plain and _single(_fold(plain)) in self._single:
            words = words | self._restorer.read(written)
        if len(written.split()) > 1:  # spaces between all letters hardly show where words end
            run = "".join(words)
            words = words | {term for term in self._folded if len(term) >= PREFIXES[0] and term in run}
        found = [(word, self._odds(self._terms if word == plain else self._folded, word)) for word in words]
        self[written] = known = tuple((word, odds) for word, odds in found if odds)
        return known

    @staticmethod
    def _odds(terms: dict[str, float], word: str) -> float:
        return max(terms.get(term, 0.0) for term in (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)))


def _single(word: str) -> str:
    return _DOUBLE.sub(r"\1", word)


def toxicity(spark: SparkSession, letters: np.ndarray, terms: dict[str, float], text: Column) -> Column:
    """Score of a text, 0 to 1, by the summed evidence of its different words.

    NULL and empty texts score as texts without any telling word.
    """
    shared = spark.sparkContext.broadcast((letters, terms))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        letters, terms = shared.value
        restorer = Restorer(letters)
        terms = dict(terms)
        rest = terms.pop("") - CAUTION
        evidence = _Evidence(restorer, terms)
        for texts in batches:
            out = []
            for value in texts:
                if len(evidence) > REMEMBERED_WORDS:
                    evidence.clear()
                words = dict(chain.from_iterable(map(evidence.__getitem__, restorer.written(value or ""))))
                out.append(1 / (1 + math.exp(-min(rest + sum(words.values()), 500.0))))
            yield pd.Series(out, dtype="float64")

    return score(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    letters = learn_letters(docs)
    terms = learn_terms(docs, labels.where(~in_fold(F.col("doc_id"), 3, 1)), letters)
    return (docs.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"),
                        toxicity(spark, letters, terms, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
