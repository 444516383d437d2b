"""Stretches of text that repeat themselves, such as stuck generators and copied table rows.

A run is a stretch of consecutive words in which words one period apart are
the same.  Runs are found through an enhanced suffix array over words: suffix
order, its inverse and the longest common prefixes (LCP) of neighbours.  In an
LCP interval of depth d all suffixes share d words.  If suffixes i and i + d
lie in different children of it, a square of period d starts at i and cannot
move right.  Only the suffixes of the smaller children need that look, which
bounds all looks by n log n.  Moving each square left as far as it goes gives a
run.

A word that a text holds fewer than four times is in no run, so suffix arrays
cover only the stretches between such words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
SLICE_BYTES = 1 << 22

SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class SuffixArray:
    """Order, inverse and neighbours' common prefixes of all suffixes of ``symbols``.

    ``levels[k]`` numbers the stretches of 2^k symbols by their order.  The last
    level tells all suffixes apart.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.levels = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        while self.levels[-1].max() + 1 < n:
            ranks, width = self.levels[-1], 1 << (len(self.levels) - 1)
            following = np.zeros(n, np.int64)
            following[:n - width] = ranks[width:] + 1
            self.levels.append(np.unique(ranks * np.int64(n + 1) + following, return_inverse=True)[1].astype(np.int32))
        self.place = self.levels[-1].astype(np.int64)
        self.order = np.empty(n, np.int64)
        self.order[self.place] = np.arange(n)
        self.common = np.zeros(n + 1, np.int64)  # common[j] belongs to places j - 1 and j; both ends are 0
        self.common[1:n] = self.shared(self.order[:-1], self.order[1:])

    def shared(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols agree from ``a`` and ``b`` on, or before them with ``back``."""
        n, length = len(self.levels[0]), np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = (a - length - (1 << k), b - length - (1 << k)) if back else (a + length, b + length)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
            same = np.zeros(len(a), bool)
            same[inside] = self.levels[k][x[inside]] == self.levels[k][y[inside]]
            length[same] += 1 << k
        return length


def _lower_before(values: list[int]) -> np.ndarray:
    """For each place, the nearest earlier one with a smaller value (-1: none)."""
    found, waiting = [], [-1]
    for i, value in enumerate(values):
        while waiting[-1] >= 0 and values[waiting[-1]] >= value:
            waiting.pop()
        found.append(waiting[-1])
        waiting.append(i)
    return np.array(found, np.int64)


def _branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that cannot move right by one."""
    common = suffixes.common
    left = np.maximum(_lower_before(common.tolist()), 0)
    right = len(common) - 1 - _lower_before(common[::-1].tolist())[::-1] - 1
    splits = np.flatnonzero(common > 0)
    splits = splits[np.lexsort((splits, common[splits], left[splits]))]
    if not len(splits):
        return splits, splits
    # Splits of one interval now follow each other; each opens the child at its right, the first also the one at its left.
    depth, first, last = common[splits], left[splits], right[splits]
    opens = np.append(True, (first[1:] != first[:-1]) | (depth[1:] != depth[:-1]))
    interval = np.cumsum(opens) - 1
    child_end = np.where(np.append(opens[1:], True), last, np.append(splits[1:], 0) - 1)
    starts = np.concatenate((first[opens], splits))
    ends = np.concatenate((splits[opens] - 1, child_end))
    interval = np.concatenate((interval[opens], interval))
    sizes = ends - starts + 1
    by_size = np.lexsort((sizes, interval))
    smaller = by_size[np.append(interval[by_size][1:] == interval[by_size][:-1], False)]  # all but the largest child
    lengths = sizes[smaller]
    which = np.repeat(smaller, lengths)
    places = np.arange(len(which)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[which]
    period = depth[opens][interval[which]]
    low, high = first[opens][interval[which]], last[opens][interval[which]]
    suffix, found = suffixes.order[places], []
    for step in (period, -period):
        other = suffix + step
        inside = np.flatnonzero((other >= 0) & (other < len(suffixes.order)))
        at = suffixes.place[other[inside]]
        own = (at >= starts[which[inside]]) & (at <= ends[which[inside]])
        hit = inside[(at >= low[inside]) & (at <= high[inside]) & ~own]
        found.append((np.minimum(suffix[hit], other[hit]), period[hit]))
    return tuple(map(np.concatenate, zip(*found)))


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows of start, length and smallest period of every run, by start and period.

    ``symbols`` must not end within a run: the last one has to occur only once.
    ``least_periods`` is two or more.
    """
    suffixes = SuffixArray(symbols)
    start, period = _branching_squares(suffixes)
    end = start + 2 * period
    start = start - suffixes.shared(start, start + period, back=True)
    long = end - start >= np.maximum(least_words, least_periods * period)
    runs = np.stack((start, end - start, period), axis=1)[long]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period gives the same stretch again.
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]], least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray]:
    """The runs of many texts given as words, with the number of the text that each belongs to."""
    sizes = np.array([len(words) for words in texts])
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    ids = np.concatenate([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    ids += owner * len(numbers)  # texts share no symbols
    _, ids, times = np.unique(ids, return_inverse=True, return_counts=True)
    frequent = np.flatnonzero(times[ids] >= least_periods)
    cuts = np.flatnonzero((np.diff(frequent) != 1) | (np.diff(owner[frequent]) != 0)) + 1
    bounds = np.concatenate(([0], cuts, [len(frequent)]))
    keep = np.diff(bounds) >= least_words
    if not keep.any():
        return np.empty((0, 3), np.int64), np.empty(0, np.int64)
    lengths = np.diff(bounds)[keep]
    firsts = frequent[bounds[:-1][keep]]
    # Each stretch is followed by a symbol that occurs only there.
    places = np.arange((lengths + 1).sum()) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
    stretch = np.repeat(np.arange(len(lengths)), lengths + 1)
    closing = places == lengths[stretch]
    origin = firsts[stretch] + places
    symbols = np.where(closing, len(times) + stretch, ids[np.minimum(origin, len(ids) - 1)])
    runs = find_runs(symbols, least_words, least_periods)
    start = origin[runs[:, 0]]
    of = owner[start]
    runs[:, 0] = start - (np.cumsum(sizes) - sizes)[of]
    return runs, of


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words left when each run keeps its first period only."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` text of every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists start (word number from 0), length and smallest period, in
    words, of each stretch of at least ``least_words`` words and
    ``least_periods`` (two or more) periods that no neighbour extends, by start, then
    period.  ``collapsed`` holds the other words and the first period of each
    run, joined by single spaces.  NULL and empty texts have no words and no runs;
    repeated rows are treated one by one; other columns are ignored; an empty
    table gives an empty one.  Texts never share a run.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = size = 0
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            for i, more in enumerate(sizes):
                size += more
                if size >= SLICE_BYTES or i + 1 == len(sizes):
                    yield _search_slice(batch.slice(first, i + 1 - first), least_words, least_periods)
                    first, size = i + 1, 0

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(search, SCHEMA))


def _search_slice(batch: pa.RecordBatch, least_words: int, least_periods: int) -> pa.RecordBatch:
    texts = [(text or b"").split() for text in batch.column(1).to_pylist()]
    runs, of = runs_of_texts(texts, least_words, least_periods)
    bounds = np.searchsorted(of, np.arange(len(texts) + 1))
    collapsed = [_collapsed(words, runs[a:b]) if b > a else b" ".join(words)
                 for words, a, b in zip(texts, bounds, bounds[1:])]
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                     pa.StructArray.from_arrays(list(map(pa.array, runs.T)), fields=list(_RUNS.value_type)))
    return pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                      ["doc_id", "runs", "collapsed"])


def run_digests(found: DataFrame) -> DataFrame:
    """Per text: the number of runs, the longest one and digests of all runs and of the collapsed text.

    Ties for the longest go to the smallest start, then period; without any run
    its columns are NULL.
    """
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], F.sign(b["length"] - a["length"]))
                           .when(a["start"] != b["start"], F.sign(a["start"] - b["start"]))
                           .otherwise(F.sign(a["period"] - b["period"])).cast("int"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                     F.lit("\n")))
    return (found.withColumn("_top", F.get(longest, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
                    F.floor(1000 * F.col("_top.length") / F.col("_top.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
