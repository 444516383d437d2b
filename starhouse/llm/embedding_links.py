"""Near-duplicate embeddings by randomised-rotation binary codes.

A unit vector is rotated at random and only the signs of its components are
kept, as one bit each.  With the code goes a correction factor, the inner product
of the vector and its own code: dividing a query's inner product with the code by
it estimates the cosine without bias.  The estimate errs only by the query's
share outside the vector times the code's share outside the vector, which bounds
it on both sides.  A pair whose upper bound stays below the threshold is
settled by the codes; all others are computed exactly from the vectors.

Rows of a label are cut into blocks and every pair of blocks is one task's work,
so a label that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.graph import link_components
from starhouse.session import stored

MIN_COSINE = 0.93
BLOCK_ROWS = 2048


@cache
def _rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


class Codes:
    """Binary codes of unit vectors with their correction factors."""

    def __init__(self, unit: np.ndarray):
        self.rotated = unit @ _rotation(unit.shape[1])
        self.bits = np.packbits(self.rotated > 0, axis=1)
        self.factor = np.abs(self.rotated).sum(axis=1) / np.sqrt(unit.shape[1])

    def candidates(self, queries: Codes, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (own row, query row) whose cosine may reach ``least`` by the bound on the estimate."""
        width = self.rotated.shape[1]
        signs = np.unpackbits(self.bits, axis=1, count=width).astype(np.float32) * 2 - 1
        products = signs @ queries.rotated.astype(np.float32).T / np.float32(np.sqrt(width))
        # estimate = product / factor, and at cosine c it errs by at most sqrt(1 - c^2) sqrt(1 - factor^2) / factor.
        outside = np.sqrt(np.maximum(0, 1 - self.factor ** 2)) * np.sqrt(1 - least ** 2)
        return np.nonzero(products >= (least * self.factor - outside - 1e-4)[:, None].astype(np.float32))


def _block_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Link counts of the rows of one pair of blocks, and links that connect what the pair connects."""
    vectors = np.array(rows["embedding"].tolist(), dtype=np.float64)
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]
    ids, copies, second = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["second"].to_numpy()
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    a, b = Codes(unit[left]).candidates(Codes(unit[right]), least)
    a, b = left[a], right[b]
    if not second.any():
        a, b = a[a < b], b[a < b]
    near = np.concatenate([np.einsum("ij,ij->i", unit[a[i:i + 65536]], unit[b[i:i + 65536]]) >= least
                           for i in range(0, len(a), 65536)] or [np.zeros(0, dtype=bool)])
    a, b = a[near], b[near]
    counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    # Each row points at the first row of its component within the task.
    first = np.arange(len(ids))
    while True:
        lower = first.copy()
        np.minimum.at(lower, a, first[b])
        np.minimum.at(lower, b, first[a])
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    some = np.flatnonzero(counts)
    return pd.DataFrame({"node": ids[some], "links": counts[some].astype(np.int64), "other": ids[first[some]]})


def near_duplicates(vectors: DataFrame, least: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id, embedding, label``.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``least``.  Vectors that are NULL, empty or zero, that hold NULL,
    infinite or undefined components, or that have no label or id link with nothing.  Vectors of
    different lengths never link.  Equal vectors of a label are compared once and
    count as often as they occur; rows that repeat an id are one node of the links.
    """
    parts = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists(parts, lambda x: x != 0)
              & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", "label", parts.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    groups = stored(rows.where("usable").groupBy("label", "embedding")
                    .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    shape = F.struct("label", F.size("embedding").alias("width"))
    blocks = groups.groupBy(shape.alias("shape")).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("embedding"), F.col("blocks")).cast("int")
    # A row meets every block: as the first of a pair with later blocks, as the second with earlier ones.
    paired = (groups.withColumn("shape", shape).join(blocks, "shape").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("shape", "node", "copies", "embedding", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("second")))
    found = stored(paired.groupBy("shape", "low", "high").applyInPandas(
        lambda part: _block_links(part, least), "node bigint, links bigint, other bigint"), "vector-links")
    members = rows.where("usable").join(groups, ["label", "embedding"]).select("vec_id", "node", "copies")
    copies = members.select("node", F.col("vec_id").alias("other")).where("node <> other")
    components = link_components(found.select("node", "other").union(copies), "node", "other")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (members.join(counts, "node", "left")
              .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    every = linked.union(rows.where("not usable").select("vec_id", F.lit(0).cast("long")))
    component = F.coalesce("component", "vec_id")
    return (every.join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", "n_links", component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
