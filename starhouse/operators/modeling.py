"""Star-schema building blocks: lookups, rollups, bridges and allocation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.values import MONEY, safe_ratio


def lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str,
           columns: dict[str, str], spread_by: str | None = None) -> DataFrame:
    """Left many-to-one lookup: attach ``columns`` (dim name -> output name).

    The dimension must be unique on ``right_on`` (silver models are), so fact
    rows never multiply.  A NULL or unknown key gives NULLs.  Rows with a
    NULL key would all hash to one shuffle partition.  Where there may be many,
    name a column with many values as ``spread_by``: its hash then decides
    where such a row goes (``left_on`` must be a bigint).
    """
    d = dim.select(F.col(right_on).alias("__lk_key"), *[F.col(c).alias(o) for c, o in columns.items()])
    match = F.col(left_on) == F.col("__lk_key")
    if spread_by:
        match = ((F.coalesce(F.col(left_on), F.xxhash64(spread_by)) == F.col("__lk_key"))
                 & F.col(left_on).isNotNull())
    return df.join(d, match, "left").drop("__lk_key")


def flatten_geography(df: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame,
                      address_columns: dict[str, str], address_key: str = "address_id") -> DataFrame:
    """Three chained left lookups: address, then its city, then its country.

    A broken link gives NULLs from there on.  Adds the requested address
    columns plus ``city`` and ``country``.
    """
    out = lookup(df, address, address_key, "address_id", {**address_columns, "city_id": "__geo_city_id"})
    out = lookup(out, city, "__geo_city_id", "city_id", {"city": "city", "country_id": "__geo_country_id"})
    out = lookup(out, country, "__geo_country_id", "country_id", {"country": "country"})
    return out.drop("__geo_city_id", "__geo_country_id")


def bridge_weights(pairs: DataFrame, group: str, count_col: str = "member_count",
                   weight_col: str = "weight") -> DataFrame:
    """Members per group and an equal weight ``1 / count`` as decimal(38,9).

    Counted with a partially aggregated ``groupBy`` and joined back, rather
    than a window, so a group holding a large share of all pairs is never
    gathered into one task (adaptive execution splits the join instead).
    """
    counts = (pairs.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
              .withColumn(weight_col, safe_ratio(F.lit(1), F.col(count_col))))
    return pairs.join(counts, group, "inner")


def primary_member(entities: DataFrame, pairs: DataFrame, entity: str, member: str,
                   count_col: str | None = None) -> DataFrame:
    """Collapse a many-to-many link to the lowest member id per entity.

    Every entity keeps one row (member NULL when it has none); links to
    unknown entities are ignored.  The link table is aggregated before the
    join, so entity rows never multiply.
    """
    agg = [F.min(member).alias(member)]
    if count_col:
        agg.append(F.countDistinct(member).alias(count_col))
    rolled = pairs.groupBy(entity).agg(*agg)
    out = entities.select(entity).join(rolled, entity, "left")
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint"))
    return out


def rollup_children(children: DataFrame, key: str, count_col: str, sum_col: str, amount: str,
                    flag_col: str | None = None) -> DataFrame:
    """Per non-NULL parent key: a presence flag, a row count and a decimal sum.

    Partial aggregation runs before the shuffle, so a parent with very many
    children (a hot key) costs one row per map task on the network.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias(count_col), F.sum(amount).cast(MONEY).alias(sum_col)]
    out = children.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    if flag_col:
        out = out.withColumn(flag_col, F.lit(True))
    return out


def attach_rollup(parent: DataFrame, rollup: DataFrame, key: str, defaults: dict[str, object]) -> DataFrame:
    """Left join a pre-aggregated rollup and fill parents without children."""
    out = parent.join(rollup, key, "left")
    for c, v in defaults.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(dict(rollup.dtypes)[c])))
    return out


def allocate_measure(measures: DataFrame, bridge: DataFrame, on: str, measure: str, by: str,
                     weight: str = "weight") -> DataFrame:
    """Spread a per-entity measure over bridge members by weight.

    Measures are summed per ``on`` before the join so the bridge multiplies
    one row per entity, not every fact row.
    """
    per_entity = measures.where(F.col(on).isNotNull()).groupBy(on).agg(F.sum(measure).alias("__measure"))
    joined = per_entity.join(bridge.select(on, by, weight), on, "inner")
    return (joined.groupBy(by)
            .agg(F.sum(F.col("__measure").cast("double") * F.col(weight).cast("double")).alias("allocated"),
                 F.countDistinct(on).alias("entity_count")))


__all__ = ["lookup", "flatten_geography", "bridge_weights", "primary_member", "rollup_children",
           "attach_rollup", "allocate_measure"]
