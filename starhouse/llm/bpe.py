"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut into pieces by the vocabulary's split pattern and every different
piece is encoded once, as is every different word with the space before it.  Pieces of similar length form the rows of a padded
matrix of token ids.  In each round every row merges its leftmost pair of the
lowest rank; rows without a pair that merges are done and leave the matrix.

Token ids travel packed as little-endian unsigned 32-bit integers, the usual
layout of token files (``numpy.frombuffer(ids, "<u4")`` reads them).
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.hashing import HashIndex

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Upper ends of the length buckets; a longer piece would make its row's merges
# quadratic in its length and is merged through a heap instead.
BUCKETS = (3, 4, 5, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64)
NO_RANK = np.iinfo(np.int32).max
# Texts are worked through in slices of about this many characters, and encoded
# words are remembered from slice to slice up to this many bytes; both bound a task's memory.
SLICE_CHARACTERS = 1 << 18
REMEMBERED_BYTES = 12 << 20
WORD_BYTES = 256  # what Python needs for a remembered word and its ids, beside their own length

_GAP = regex.compile(r"\s ")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token bytes from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PairRanks:
    """Rank of the token that two tokens merge into, by a hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.width = max(ranks.values()) + 2  # one id more, for padding
        found = {ranks[token[:i]] * self.width + ranks[token[i:]]: rank
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks}
        self._index = HashIndex(np.fromiter(found.keys(), np.int64, len(found)))
        self._ranks = np.array([*found.values(), NO_RANK], dtype=np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of many pairs; ``NO_RANK`` where a pair does not merge."""
        return self._ranks[self._index(left.astype(np.int64) * self.width + right)]


class BytePairCoder:
    """Encodes and decodes with one vocabulary, given as ranks by token bytes.

    All 256 single bytes must be tokens, so every text can be encoded.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self._ranks = ranks
        self._split = regex.compile(split)
        self._pairs = PairRanks(ranks)
        self._padding = self._pairs.width - 1
        self._of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._tokens = [b""] * self._pairs.width
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._lengths = np.array(list(map(len, self._tokens)))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(self._tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._words: dict[str, bytes] = {}
        self._word_bytes = 0

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        for part in _slices(texts):
            if self._word_bytes > REMEMBERED_BYTES:
                self._forget()
            # A piece never runs on from another character into a space, so a text may be cut
            # before each space, unless white space comes before it.
            cut = [[text] if _GAP.search(text) else text.split(" ") for text in part]
            firsts = self._encode_chunks([own[0] for own in cut])
            words = self._words
            new = list(set(chain.from_iterable(own[1:] for own in cut)).difference(words))
            ids = self._encode_chunks([f" {word}" for word in new])
            words.update(zip(new, ids))
            self._word_bytes += sum(map(len, new)) + sum(map(len, ids)) + WORD_BYTES * len(new)
            for first, own in zip(firsts, cut):
                yield first + b"".join(map(words.__getitem__, own[1:]))

    def decode(self, ids: bytes) -> bytes:
        ids = np.frombuffer(ids, "<u4")
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self._starts[ids] - ends + lengths, lengths)
        return self._bytes[shift + np.arange(len(shift))].tobytes()

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        pieces = list(map(self._split.findall, chunks))
        new = list(set(chain.from_iterable(pieces)))
        known = dict(zip(new, self._encode_pieces([piece.encode() for piece in new])))
        return [b"".join(map(known.__getitem__, own)) for own in pieces]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        open_ = []
        for at, piece in enumerate(pieces):
            rank = self._ranks.get(piece)  # a piece that is a token is never merged
            if rank is not None:
                out[at] = rank.to_bytes(4, "little")
            elif len(piece) > BUCKETS[-1]:
                out[at] = self._merge_long(piece)
            else:
                open_.append(at)
        lengths = np.array([len(pieces[at]) for at in open_], dtype=np.int64)
        bucket = np.searchsorted(BUCKETS, lengths)
        for b in np.unique(bucket):
            rows = np.flatnonzero(bucket == b)
            self._merge_rows([open_[row] for row in rows], lengths[rows], BUCKETS[b], pieces, out)
        return out

    def _merge_rows(self, at: list[int], lengths: np.ndarray, width: int, pieces: list[bytes], out: list[bytes]) -> None:
        filled = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in at), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self._of_byte[filled], self._padding)
        # ranks[:, j] is that of the pair at j and j + 1; the last column stays without a rank.
        ranks = np.full(ids.shape, NO_RANK, dtype=np.int32)
        ranks[:, :-1] = self._pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        at, lengths = np.array(at), lengths.copy()
        while len(ids):
            row = np.arange(len(ids))
            best = ranks.argmin(axis=1)  # the leftmost of the lowest
            merged = ranks[row, best]
            done = merged == NO_RANK
            if done.any():
                for i, own, n in zip(at[done].tolist(), ids[done].astype("<u4"), lengths[done].tolist()):
                    out[i] = own[:n].tobytes()
                keep = ~done
                at, lengths, ids, ranks, best, merged = (x[keep] for x in (at, lengths, ids, ranks, best, merged))
                row = np.arange(len(ids))
                if not len(ids):
                    return
            ids[row, best] = merged
            ids, ranks = _without(ids, best + 1), _without(ranks, best)
            lengths -= 1
            for column in (best - 1, best):  # only the pairs beside the new token change
                some = np.flatnonzero((column >= 0) & (column < ids.shape[1] - 1))
                column = column[some]
                ranks[some, column] = self._pairs(ids[some, column], ids[some, column + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece: a heap of pairs over a linked list of tokens."""
        ids = self._of_byte[np.frombuffer(piece, np.uint8)]
        first = self._pairs(ids[:-1], ids[1:]).tolist()
        ids = ids.tolist()
        heap = [(rank, at) for at, rank in enumerate(first) if rank != NO_RANK]
        heapq.heapify(heap)
        pair = [*first, NO_RANK]
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        tokens = self._tokens
        while heap:
            rank, at = heapq.heappop(heap)
            if pair[at] != rank:
                continue
            gone = after[at]
            ids[at], after[at], pair[gone], ids[gone] = rank, after[gone], NO_RANK, -1
            if after[gone] >= 0:
                before[after[gone]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    joined = tokens[ids[left]] + tokens[ids[right]] if right >= 0 else b""
                    pair[left] = self._ranks.get(joined, NO_RANK)
                    if pair[left] != NO_RANK:
                        heapq.heappush(heap, (pair[left], left))
        return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix without one entry of each row."""
    keep = np.ones(matrix.shape, dtype=bool)
    keep[np.arange(len(matrix)), column] = False
    return matrix[keep].reshape(len(matrix), -1)


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    part, total = [], 0
    for text in texts:
        part.append(text)
        total += len(text)
        if total >= SLICE_CHARACTERS:
            yield part
            part, total = [], 0
    if part:
        yield part


def _small(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """Texts in lists of bounded size, NULL as empty, so that no whole batch turns into Python objects."""
    for texts in batches:
        yield from _slices(text.as_py() or "" for text in texts)


def encode(spark: SparkSession, ranks: dict[bytes, int], text: Column) -> Column:
    """Packed token ids of a text, without special tokens; empty for NULL and empty texts."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = BytePairCoder(shared.value)
        for texts in _small(batches):
            yield pa.array(coder.encode(texts), pa.binary())

    return packed(text)


def round_trip(spark: SparkSession, ranks: dict[bytes, int], text: Column) -> Column:
    """Struct of a text's packed token ``ids`` and of the bytes ``decoded`` from them, with one coder for both."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("ids binary, decoded binary")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = BytePairCoder(shared.value)
        for texts in _small(batches):
            ids = list(coder.encode(texts))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.binary())],
                                             ["ids", "decoded"])

    return coded(text)


def decode(spark: SparkSession, ranks: dict[bytes, int], ids: Column) -> Column:
    """The bytes that packed token ids stand for; empty for NULL."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = BytePairCoder(shared.value)
        for packed in batches:
            yield pd.Series([coder.decode(value or b"") for value in packed], dtype=object)

    return joined(ids)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of what they decode to."""
    ranks = read_ranks(vocabulary_path())
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = docs.select("doc_id", round_trip(spark, ranks, F.col("text")).alias("_coded")).select("doc_id", "_coded.*")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
