"""Silver-layer cleaning: conform columns, drop NULL keys, keep the latest row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Keep only the listed columns as ``(source, target, type)``, renamed and
    cast; a ``None`` type keeps the source type.  This is what keeps secrets
    such as passwords and pictures from leaving bronze."""
    out = []
    for source, target, type_name in columns:
        c = F.col(source)
        if type_name is not None:
            c = c.cast(type_name)
        out.append(c.alias(target))
    return df.select(out)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key part is NULL."""
    cond = None
    for k in keys:
        part = F.col(k).isNotNull()
        cond = part if cond is None else cond & part
    return df.where(cond)


def latest_first(order_by: Sequence[str | Column]) -> list[Column]:
    """Descending order with NULL lowest, for every column given."""
    return [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order_by]


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                 tie_breakers: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by ``order_by``, then by ``tie_breakers``,
    each descending with NULL lowest.  Exact repeats collapse to one row.

    Written as ``row_number() == 1`` so Spark plans a ``WindowGroupLimit``
    before the shuffle as well as after it: each map task keeps only its own
    top row per key, so repeats never cross the network.  NULL keys form a
    group of their own; callers drop them afterwards.
    """
    w = Window.partitionBy(*keys).orderBy(*latest_first([*order_by, *tie_breakers]))
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
