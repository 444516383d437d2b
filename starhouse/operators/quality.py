"""Data-quality checks.  Each returns its violating rows; no rows is a pass.

Row-level checks on one table (not-null, accepted values, ranges) can also
be evaluated together with :func:`row_check_counts`, which scans the table
once and counts every condition in a single aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from starhouse.functions.dates import whole_days_between


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their row count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def check_unique_text(df: DataFrame, col: str) -> DataFrame:
    """As :func:`check_unique`, for long texts in a stored table that hardly ever repeat.

    Equal texts have equal hashes, so where no hash repeats no text does, and only
    eight bytes a row cross the network.  Else the texts themselves are counted.
    This looks at the table at once, not when the result is read.
    """
    hashed = df.where(F.col(col).isNotNull()).select(F.xxhash64(col).alias("hash"))
    if check_unique(hashed, "hash").isEmpty():
        return check_unique(df.limit(0), col)
    return check_unique(df, col)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tuples held by more than one row; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the list (exact comparison)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign keys with no parent, one row per value with its row count.

    Child rows are aggregated per value before the anti join, so the join
    sees distinct values only.
    """
    values = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull())
    return values.join(parents, F.col(fk) == F.col("__pk"), "left_anti")


def check_between(df: DataFrame, col: str, low=None, high=None, strict: bool = False) -> DataFrame:
    """Values outside ``[low, high]`` (or the open interval when ``strict``); NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((c <= F.lit(low)) if strict else (c < F.lit(low)))
    if high is not None:
        bad = bad | ((c >= F.lit(high)) if strict else (c > F.lit(high)))
    return df.where(c.isNotNull() & bad)


def check_freshness(df: DataFrame, col: str, warn_days: int, error_days: int, as_of: str) -> DataFrame:
    """One row: newest value, whole days from it to ``as_of``, and a status.

    No value at all counts as an error.
    """
    t = F.lit(as_of).cast(TimestampNTZType())
    newest = df.agg(F.max(col).alias("newest"))
    age = whole_days_between(F.col("newest"), t)
    status = (F.when(F.col("age_days").isNull(), "error").when(F.col("age_days") > error_days, "error")
              .when(F.col("age_days") > warn_days, "warn").otherwise("pass"))
    return newest.withColumn("age_days", age).withColumn("status", status)


def check_grain(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, with ``row_count``."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def check_rate_coverage(fact: DataFrame, rate_col: str = "amount_idr_rate") -> DataFrame:
    return fact.where(F.col(rate_col).isNull())


def check_one_current(dim: DataFrame, key: str, current: str = "is_current") -> DataFrame:
    """Keys with no current version or several."""
    return (dim.groupBy(key).agg(F.count(F.when(F.col(current), 1)).alias("current_versions"))
            .where(F.col("current_versions") != 1))


def check_no_overlap(dim: DataFrame, key: str, bounds: str = "half_open", start: str = "effective_start_date",
                     end: str = "effective_end_date") -> DataFrame:
    """Versions whose end reaches the next version's start.

    Under ``closed`` bounds a version overlaps when ``end >= next_start``;
    under ``half_open`` only when ``end > next_start``.
    """
    w = Window.partitionBy(key).orderBy(F.col(start).asc())
    nxt = dim.withColumn("next_start_date", F.lead(start).over(w))
    if bounds == "closed":
        bad = F.col(end) >= F.col("next_start_date")
    elif bounds == "half_open":
        bad = F.col(end) > F.col("next_start_date")
    else:
        raise ValueError("bounds must be 'closed' or 'half_open'")
    return nxt.where(F.col("next_start_date").isNotNull() & bad)


def row_check_counts(df: DataFrame, model: str, checks: dict[str, Column]) -> DataFrame:
    """Count rows violating each named condition in one pass over ``df``.

    Returns ``(model, check, failures)``, one row per check, zeros included.
    """
    names = list(checks)
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"c{i}") for i, cond in enumerate(checks.values())])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"c{i}").alias("failures"))
                                  for i, n in enumerate(names)]))
    return counts.select(stacked.alias("s")).select(F.lit(model).alias("model"), "s.check", "s.failures")


def count_rows(df: DataFrame, model: str, check: str) -> DataFrame:
    """``(model, check, failures)`` for a check that returns violating rows."""
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(check).alias("check"), "failures")


# Film ratings accepted by the catalogue.
FILM_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
