"""Near-duplicate documents by SimHash and BK-trees.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles; near copies differ in few bits.

Finding all fingerprints within a few bits of each other uses BK-trees, in which
a node's children are keyed by their Hamming distance to it: a search within
radius r of a fingerprint at distance d of a node need only follow the edges
d-r to d+r.  One tree for all fingerprints would fit no machine, so they are cut
into shards.  The 64 bits are split in parts, more parts than bits may differ;
two near fingerprints then agree in some parts, and each choice of parts with
its values is a shard.  A shard's tree travels to the task that searches it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starhouse.llm.text import lower_ascii, words
from starhouse.operators.graph import link_components
from starhouse.session import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints that one tree holds; a shard with more is served by several trees.
TREE_SIZE = 4096
# Rows that one grouped call works through, many small shards at a time.
GROUP_ROWS = 50_000


def shingle_hashes(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """XXH64 (seed 42) of every run of ``length`` words, repeats included.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    def runs(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(own) - (length - 1)))
        return F.transform(starts, lambda at: F.xxhash64(F.array_join(F.slice(own, at, length), " ")))

    # Wrapping the words in an array binds them once, instead of splitting the text for every shingle.
    bound = F.transform(F.array(words(lower_ascii(text))), lambda own: F.when(F.size(own) > 0, runs(own)))
    return F.coalesce(bound[0], F.array().cast("array<bigint>"))


def majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each array of ``hashes`` by ``fingerprint``: the bits set in over half of them, zero for none."""
    for batch in batches:
        hashes = batch.column("hashes")
        values, ends = hashes.flatten().to_numpy(), np.cumsum(hashes.value_lengths().to_numpy())
        bits = pa.array([_majority(values[end - n:end]) for end, n in zip(ends, np.diff(ends, prepend=0))], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], names=["doc_id", "fingerprint"])


def _majority(hashes: np.ndarray, block: int = 1 << 14) -> int:
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), block):
        bits = np.unpackbits(hashes[start:start + block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


class BKTree:
    """Distinct 64-bit fingerprints, searchable by Hamming distance."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def add(self, fingerprint: int) -> None:
        node = self._root
        if node is None:
            self._root = (fingerprint, {})
            return
        while True:
            distance = (node[0] ^ fingerprint).bit_count()
            if not distance:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (fingerprint, {})
                return
            node = child

    def within(self, fingerprint: int, radius: int) -> Iterator[int]:
        open_ = [self._root] if self._root else []
        while open_:
            own, children = open_.pop()
            distance = (own ^ fingerprint).bit_count()
            if distance <= radius:
                yield own
            if children:
                open_ += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def _parts(fingerprints: int, distance: int) -> int:
    """Into how many parts to split the bits: enough for shards of a few dozen fingerprints."""
    parts = distance + 1
    while parts < 3 * distance and fingerprints >> (64 * (parts - distance) // parts) > 64:
        parts += 1
    return parts


def _shard_keys(fingerprint: Column, distance: int, parts: int) -> Column:
    """One hash for each choice of ``parts - distance`` parts of the bits, which near fingerprints share."""
    edges = [64 * i // parts for i in range(parts + 1)]
    part = [F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << (high - low)) - 1)
            for low, high in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), *[part[j] for j in chosen])
                     for i, chosen in enumerate(combinations(range(parts), parts - distance))])


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` holds distinct values in ``fingerprint``.  Links that would
    only join what a tree's other links already join are left out, so
    a crowd of close fingerprints gives no more links than members.
    """
    count = fingerprints.count()
    shards = stored(fingerprints.select("fingerprint", F.explode(
        _shard_keys(F.col("fingerprint"), distance, _parts(count, distance))).alias("shard")), "shards")
    sizes = shards.groupBy("shard").count().where("count > 1")
    trees = F.ceil(F.col("count") / tree_size).cast("int")
    # Each fingerprint stands in one tree of its shard and is looked up in that one and those after it.
    member = (F.pmod(F.xxhash64("fingerprint"), trees)).cast("int")
    placed = (shards.join(sizes, "shard").withColumn("member", member)
              .select("shard", "fingerprint", "member", F.explode(F.sequence("member", trees - 1)).alias("tree")))
    groups = max(1, 4 * count // GROUP_ROWS)
    group = F.pmod(F.xxhash64("shard", "tree"), F.lit(groups))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shard", "tree"], kind="stable")
        keys = rows[["shard", "tree"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
        values = rows["fingerprint"].to_numpy().view(np.uint64).tolist()
        inside = (rows["member"] == rows["tree"]).tolist()
        links = [link for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()) if end - start > 1
                 for link in _tree_links(values[start:end], inside[start:end], distance)]
        return pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (placed.groupBy(group.alias("group")).applyInPandas(search, "a bigint, b bigint").distinct())


def _tree_links(values: list[int], inside: list[bool], distance: int) -> Iterator[tuple[int, int]]:
    """Look up every value in the tree of those inside it; yield links that join something new."""
    tree, above = BKTree(), {value: value for value in values}

    def top(value: int) -> int:
        while above[value] != value:
            above[value] = value = above[above[value]]
        return value

    for value, member in zip(values, inside):
        if member:
            for near in tree.within(value, distance):
                if top(near) != top(value):
                    above[top(near)] = top(value)
                    yield value, near
            tree.add(value)
    for value, member in zip(values, inside):
        if not member:
            for near in tree.within(value, distance):
                if top(near) != top(value):
                    above[top(near)] = top(value)
                    yield value, near


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    a component is named by the smallest id reachable.  NULL, empty and blank
    texts all have the fingerprint zero and are linked like any other.  Rows that
    repeat an id are kept; rows without an id take part and get their component's id.
    """
    hashes = docs.select("doc_id", shingle_hashes(F.col("text"), length).alias("hashes"))
    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])
    marked = stored(hashes.mapInArrow(majority_bits, schema), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    reached = stored(link_components(near_links(distinct, distance)), "fingerprint-components")
    own = (distinct.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
           .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    named = own.groupBy("component").agg(F.min("first").alias("component_id"))
    names = stored(own.join(named, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
