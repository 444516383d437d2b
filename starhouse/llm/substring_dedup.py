"""Exact removal of passages that an earlier document already has.

Two documents share a passage where suffixes of their texts agree for ``length``
bytes.  A suffix array of the corpus would show that, but holds every
position of every text.  Instead each run of ``length`` bytes is assigned to the
one place inside it whose 16 bytes hash lowest.  Equal runs choose equal places, so the
corpus falls into shards that can be sorted on their own, and a place whose
16 bytes occur in one document only needs no sorting at all.  So hashes travel first, and
text follows only for the places that were met twice.

Suffixes of a shard are sorted deep-shallow: by multikey quicksort over their first
bytes, then, where a group still agrees there, by a blind trie, which looks
at the bytes that tell its members apart and at no others.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 16
SHALLOW_WORDS = 3  # of eight bytes each
BUCKET_BYTES = 1 << 23  # of texts that are read together
SHARD_BYTES = 1 << 23   # of texts whose shared places are sorted together
COUNTER_BYTES = 1 << 25  # of texts whose hashes are counted together
RUNS = 1 << 20  # sorted at a time


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, big end first, so that integers sort like bytes."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) - 8, ">u8", data, strides=(1,)).astype(np.uint64)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    x = (first ^ (second * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def places(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all runs of ``length`` bytes by the place each run is assigned to.

    Returns for each place its position, the first and last start that chose it, and its hash.
    """
    grams = length - GRAM + 1
    words = _words(data)
    hashes = _mixed(words[:len(data) - GRAM + 1], words[8:len(data) - GRAM + 9])
    # The position in the low bits makes the leftmost of equal hashes the least.
    keys = (hashes & ~np.uint64(0xFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= grams:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < grams:
        keys = np.minimum(keys[:len(keys) - grams + width], keys[grams - width:])
    chosen = (keys & np.uint64(0xFFFFFFF)).astype(np.int64)
    edges = np.flatnonzero(np.diff(chosen)) + 1
    first, last = np.r_[0, edges], np.r_[edges, len(chosen)] - 1
    return chosen[first], first, last, hashes[chosen[first]]


class BlindTrie:
    """Orders strings of one length by the bytes that tell them apart.

    An inner node holds the position of the first byte in which its strings
    differ.  A search looks at those positions only; comparing with the leaf it ends
    at then shows where the new string really branches off.
    """

    def __init__(self) -> None:
        self._root: list | bytes | None = None
        self.classes: dict[bytes, int] = {}

    def add(self, string: bytes) -> int:
        """The number of the string's class; equal strings share it."""
        node = self._root
        if node is None:
            self._root = string
            return self.classes.setdefault(string, 0)
        while isinstance(node, list):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node == string:
            return self.classes[string]
        differs = next(at for at, (a, b) in enumerate(zip(node, string)) if a != b)
        parent, node = None, self._root
        while isinstance(node, list) and node[0] < differs:
            parent, node = node, node[1][string[node[0]]]
        if isinstance(node, list) and node[0] == differs:
            node[1][string[differs]] = string
        else:
            sample = node
            while isinstance(sample, list):
                sample = next(iter(sample[1].values()))
            branch = [differs, {sample[differs]: node, string[differs]: string}]
            if parent is None:
                self._root = branch
            else:
                parent[1][string[parent[0]]] = branch
        return self.classes.setdefault(string, len(self.classes))


def equal_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows of a byte matrix that brings equal rows together, and where each group starts."""
    length = runs.shape[1]
    shallow = min(SHALLOW_WORDS, length // 8)
    keys = np.ascontiguousarray(runs[:, :8 * shallow]).view(">u8").astype(np.uint64)
    order = np.lexsort(keys.T[::-1])
    keys, sorted_runs = keys[order], runs[order]
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    group = np.cumsum(np.bincount(starts, minlength=len(runs))) - 1
    # Most groups hold copies of one string; only those that do not need a trie.
    differs = (sorted_runs != sorted_runs[starts[group]]).any(axis=1)
    deep = np.unique(group[differs])
    classes = np.zeros(len(runs), dtype=np.int64)
    ends = np.r_[starts[1:], len(runs)]
    for start, end in zip(starts[deep].tolist(), ends[deep].tolist()):
        trie, block = BlindTrie(), sorted_runs[start:end].tobytes()
        classes[start:end] = [trie.add(block[i:i + length]) for i in range(0, len(block), length)]
    again = np.lexsort([classes, group])
    group, classes = group[again], classes[again]
    return order[again], np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (classes[1:] != classes[:-1])])


def _pack(content: object) -> bytes:
    return zstandard.compress(pickle.dumps(content), 3)


def _unpack(packed: bytes) -> object:
    return pickle.loads(zstandard.decompress(packed))


def _pieces(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Where each stretch of equal numbers starts and ends."""
    edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
    return list(zip(edges, edges[1:])) if len(numbers) else []


class _Bucket:
    """Texts that are read together, in ascending order of their documents, and their places."""

    def __init__(self, rows: pd.DataFrame, length: int, counters: int):
        self.texts = sorted(zip(rows["doc_id"].tolist(), rows["text"]))
        found = [places(np.frombuffer(text, np.uint8), length) for _, text in self.texts]
        self.row = np.repeat(np.arange(len(found)), [len(own[0]) for own in found])
        self.doc = np.array([doc for doc, _ in self.texts], dtype=np.int64)[self.row]
        self.at, self.first, self.last, self.hashes = map(np.concatenate, zip(*found))
        # A mark has the number of its counter above 32 bits of the hash; marks that agree by chance only cost a look at the text.
        folded = (self.hashes ^ (self.hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        marks = (self.hashes % np.uint64(counters)) << np.uint64(32) | folded >> np.uint64(32)
        self.marks, self.mark = np.unique(marks.astype(np.int64), return_inverse=True)

    def shared_here(self) -> np.ndarray:
        """Whether two documents of this bucket have a mark."""
        least, most = np.full(len(self.marks), np.iinfo(np.int64).max), np.full(len(self.marks), np.iinfo(np.int64).min)
        most[self.mark] = self.doc  # the last one stays
        least[self.mark[::-1]] = self.doc[::-1]
        return least < most


def _announce(rows: pd.DataFrame, length: int, counters: int) -> pd.DataFrame:
    """The marks of a bucket, for each counter."""
    marks = _Bucket(rows, length, counters).marks
    pieces = _pieces(marks >> 32)
    return pd.DataFrame({"counter": [int(marks[a] >> 32) for a, _ in pieces], "bucket": rows["bucket"].iloc[0],
                         "marks": [marks[a:b].astype(np.uint32).tobytes() for a, b in pieces]})


def _met(rows: pd.DataFrame) -> pd.DataFrame:
    """One bit for each mark of each bucket: whether another bucket has it too."""
    own = [np.frombuffer(marks, np.uint32) for marks in rows["marks"]]
    _, at, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    met = np.split(counts[at] > 1, np.cumsum([len(marks) for marks in own])[:-1])
    return pd.DataFrame({"bucket": rows["bucket"], "counter": rows["counter"], "met": [np.packbits(bits).tobytes() for bits in met]})


def _send(rows: pd.DataFrame, met: pd.DataFrame, length: int, counters: int, shards: int) -> pd.DataFrame:
    """Pack the shared places of a bucket with their text, for each shard."""
    bucket = _Bucket(rows, length, counters)
    bits = [np.unpackbits(np.frombuffer(own, np.uint8), count=b - a)
            for (a, b), own in zip(_pieces(bucket.marks >> 32), met.sort_values("counter")["met"])]
    shared = np.flatnonzero((bucket.shared_here() | np.concatenate(bits).astype(bool))[bucket.mark])
    row, doc, at, first, last = (own[shared] for own in (bucket.row, bucket.doc, bucket.at, bucket.first, bucket.last))
    spans = [bucket.texts[i][1][a:b] for i, a, b in zip(row.tolist(), first.tolist(), (last + length).tolist())]
    # In ascending order the first document with a stretch is the least that has it.
    known: dict[bytes, int] = {}
    earlier = np.array([known.setdefault(span, own) for span, own in zip(spans, doc.tolist())], dtype=np.int64) < doc
    # What an earlier text of this bucket has whole is settled, and its text need not travel.
    sure = np.flatnonzero(earlier)
    joined = _pieces(np.cumsum(np.diff(shared[sure], prepend=-1) != 1) + row[sure])
    settled = np.array([(row[sure[a]], first[sure[a]], last[sure[b - 1]] + length) for a, b in joined], dtype=np.int32)
    out = [(int(rows["bucket"].iloc[0]) % shards, _pack(settled))] if joined else []
    left = np.flatnonzero(~earlier)
    shard = (bucket.hashes[shared[left]] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    left, shard = left[order], shard[order]
    for a, b in _pieces(shard):
        own = left[a:b]
        out.append((int(shard[a]), _pack((
            np.diff(doc[own], prepend=0), np.diff(row[own], prepend=0).astype(np.int32), first[own].astype(np.int32),
            (last - first)[own].astype(np.uint8), (at - first)[own].astype(np.uint8), b"".join([spans[i] for i in own.tolist()])))))
    frame = pd.DataFrame(out, columns=["shard", "packed"])
    frame.insert(1, "bucket", rows["bucket"].iloc[0])
    return frame


def _repeats(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Stretches of one shard that an earlier document has too, as packed rows of ``(row, start, end)`` for each bucket."""
    parts = [(bucket, _unpack(packed)) for bucket, packed in zip(rows["bucket"], rows["packed"])]
    out = [(bucket, part) for bucket, part in parts if isinstance(part, np.ndarray)]
    parts = [(bucket, part) for bucket, part in parts if not isinstance(part, np.ndarray)]
    if parts:
        buckets = np.repeat([bucket for bucket, _ in parts], [len(part[0]) for _, part in parts])
        docs, places_rows = (np.concatenate([np.cumsum(part[i]) for _, part in parts]) for i in range(2))
        starts, counts, offsets = (np.concatenate([part[i] for _, part in parts]).astype(np.int64) for i in range(2, 5))
        counts += 1
        data = np.frombuffer(b"".join(part[5] for _, part in parts), np.uint8)
        begins = np.cumsum(counts + length - 1) - (counts + length - 1)
        # Places whose first bytes occur in one document only share nothing.
        words = _words(data)
        at = begins + offsets
        gram = np.column_stack([words[at], words[at + 8]])
        order = np.lexsort([gram[:, 1], gram[:, 0]])
        edge = np.flatnonzero(np.r_[True, (gram[order][1:] != gram[order][:-1]).any(axis=1)])
        group = np.repeat(np.arange(len(edge)), np.diff(np.r_[edge, len(order)]))
        least = np.minimum.reduceat(docs[order], edge)
        met = np.maximum.reduceat(docs[order], edge)[group] > least[group]
        # Equal runs have equal places, so whole groups are sorted, some at a time.
        before = np.cumsum(counts[order]) - counts[order]
        batch = (before[edge] // RUNS)[group][met]
        found = []
        for a, b in _pieces(batch):
            shared = order[met][a:b]
            owner = np.repeat(shared, counts[shared])
            step = np.arange(len(owner)) - np.repeat(np.cumsum(counts[shared]) - counts[shared], counts[shared])
            runs = np.lib.stride_tricks.sliding_window_view(data, length)[begins[owner] + step]
            by_run, edge = equal_runs(runs)
            least = np.repeat(np.minimum.reduceat(docs[owner[by_run]], edge), np.diff(np.r_[edge, len(by_run)]))
            gone = np.zeros(len(by_run), dtype=bool)
            gone[by_run] = least < docs[owner[by_run]]
            # Neighbouring starts of one place make one stretch.
            gone = np.flatnonzero(gone)
            owner, start = owner[gone], starts[owner[gone]] + step[gone]
            new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(start) != 1)][:len(gone)])
            last = np.r_[new[1:], len(gone)][:len(new)] - 1
            found.append(np.column_stack([buckets[owner[new]], places_rows[owner[new]], start[new], start[last] + length]))
        if found:
            found = np.concatenate(found)
            found = found[np.argsort(found[:, 0], kind="stable")]
            out += [(int(found[a, 0]), found[a:b, 1:].astype(np.int32)) for a, b in _pieces(found[:, 0])]
    return pd.DataFrame([(bucket, _pack(part)) for bucket, part in out], columns=["bucket", "stretches"])


def _without(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The texts of a bucket without the stretches found in them."""
    texts = sorted(zip(rows["doc_id"].tolist(), rows["text"]))
    stretches = np.concatenate([np.zeros((0, 3), np.int32), *map(_unpack, found["stretches"])])
    stretches = stretches[np.argsort(stretches[:, 0], kind="stable")]
    cuts = np.searchsorted(stretches[:, 0], np.arange(len(texts) + 1)).tolist()
    out = []
    for (doc, text), a, b in zip(texts, cuts, cuts[1:]):
        if a == b:
            out.append((doc, len(text), 0, 0, text))
            continue
        size = len(text) + 1
        change = np.bincount(stretches[a:b, 1], minlength=size) - np.bincount(stretches[a:b, 2], minlength=size)
        gone = np.cumsum(change)[:-1] > 0
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
        out.append((doc, len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES,
                   bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) of every row of ``docs``.

    A byte goes if it lies in a run of ``length`` bytes that also starts in a document with a
    smaller id.  Runs are judged on the texts as given, so it does not matter in which order
    they go, and never cross from one text into another.  NULL texts are empty.  Rows that
    share an id do not count as earlier than each other; rows without an id stay whole.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters, shards = 1 + size // COUNTER_BYTES, 1 + size // shard_bytes
    can_share = F.col("doc_id").isNotNull() & (F.octet_length("text") >= length)
    # Texts are shuffled to their buckets once; Spark reuses that for all three readings.
    buckets = (texts.where(can_share).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // bucket_bytes)))
               .groupBy("bucket"))
    met = (buckets.applyInPandas(lambda rows: _announce(rows, length, counters), "counter bigint, bucket bigint, marks binary")
           .groupBy("counter").applyInPandas(_met, "bucket bigint, counter bigint, met binary"))
    sent = buckets.cogroup(met.groupBy("bucket")).applyInPandas(
        lambda rows, met: _send(rows, met, length, counters, shards), "shard bigint, bucket bigint, packed binary")
    found = sent.groupBy("shard").applyInPandas(lambda rows: _repeats(rows, length), "bucket bigint, stretches binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    left = buckets.cogroup(found.groupBy("bucket")).applyInPandas(
        _without, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    none = F.lit(0).cast("long")
    return left.union(texts.where(~can_share).select(
        "doc_id", F.octet_length("text").cast("long"), none, none, "text"))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
