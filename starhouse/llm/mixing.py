"""Mixing sources to target weights.

Documents of a source are put in random order by a hash of their id, and
running sums of their sizes in that order say which of them fit the source's
budget.  A source whose budget exceeds its size is repeated in whole epochs
before the last, partial one is cut at the exact budget.

Running sums are built in two levels so that a source holding a large share of
all rows is never sorted in one task: hash keys fall in equal ranges, sizes are
summed by range first, and only the rows of one range are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.text import count_words

WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3.0
KEY_RANGES = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Sources take the weights in turn, by code point with NULL last, and share
    the sum of all sizes.  No target exceeds ``max_epochs`` times its source's
    size; what is over goes to the others by weight, until none is above.
    That end state is found directly: sources fill up in the order of limit
    per weight, so for each place in that order we know what the sources before
    it hold at most and which level the rest would share.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(turn) - 1) % len(weights) + 1)
    limit = F.col("source_size") * max_epochs
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("weight", weight)
            .withColumn("limit_per_weight", limit / F.col("weight"))
            .withColumn("level", level)
            # The first source that the level does not fill sets the level for all after it.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("limit_per_weight"),
                                              F.struct("limit_per_weight", "level"))).over(everything)["level"])
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
        max_epochs: float = MAX_EPOCHS, key_ranges: int = KEY_RANGES) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` defaults to the words of ``text``.  ``taken`` is what the mix takes of
    a document, repeats counted: the same number of epochs for all documents of
    a source, one more for those that come first by hash key, and a part of the
    one at the budget's end.  The order depends on nothing but ``doc_id`` (and
    ``size`` between rows that repeat an id), so reruns agree.  A NULL source is
    a source like any other; documents without words take nothing; an empty
    table gives an empty one.  Input columns named like a result are replaced.
    """
    key = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    docs = (docs.withColumn("size", count_words(F.col("text")) if size is None else size)
            .withColumn("_key", key)
            .withColumn("_range", F.shiftrightunsigned(key, 32) % key_ranges)
            .withColumn("_source", F.struct(F.col("source").isNull().alias("none"),
                                            F.coalesce("source", F.lit("")).alias("name"))))
    ranges = docs.groupBy("_source", "_range", "source").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, max_epochs)
    earlier = (Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = (ranges.withColumn("_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
              .select("_source", "_range", "_start", "source_size", "target"))
    inside = (Window.partitionBy("_source", "_range").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("_start") - F.col("_inside")
    return (docs.drop("source_size", "target", "taken")
            .join(starts, ["_source", "_range"])
            .withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .withColumn("taken", (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long"))
            .drop("_source", "_range", "_key", "_start", "_inside"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
