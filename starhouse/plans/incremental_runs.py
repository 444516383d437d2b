"""Incremental fact runs: an explicit date window, or from the table's own
high-water mark, merged by key into the date-partitioned fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.incremental import high_water_mark
from starhouse.operators.temporal import date_spine
from starhouse.plans.pipeline import fact_table, merge_fact
from starhouse.plans.warehouse import Warehouse


def run_window(spark: SparkSession, wh: Warehouse, name: str, path: str, start: str, end: str) -> DataFrame:
    """Build the fact batch for ``start <= date < end`` and merge it by key.

    Rerunning the same window changes nothing; a stopped run is repaired by
    running it again.
    """
    table = fact_table(spark, name, path)
    merge_fact(wh, name, table, window=(start, end))
    return table.read()


def run_from_high_water(spark: SparkSession, wh: Warehouse, name: str, path: str) -> DataFrame:
    """Build the batch from the target's latest date (redoing that day) and merge it."""
    table = fact_table(spark, name, path)
    merge_fact(wh, name, table, mark=high_water_mark(table))
    return table.read()


def month_windows(spark: SparkSession, first_month: str, last_month: str) -> list[tuple[str, str]]:
    """Consecutive ``[month start, next month start)`` windows (a short list of dates)."""
    months = date_spine(spark, first_month, last_month, "month", "m").select(
        F.col("m").cast("string"), F.add_months("m", 1).cast("string")).collect()
    return [(r[0], r[1]) for r in months]


def replay_monthly_windows(spark: SparkSession, wh: Warehouse, path: str, first_month: str,
                           last_month: str, name: str = "fact_payment") -> DataFrame:
    """Rebuild a fact from empty by replaying monthly windows in order.

    Replaying windows one after another leaves each key with the row of the
    latest window that produced it.  Every window here is built from the
    same silver rows, so each key falls in exactly one window (its current
    date), and contiguous windows select exactly the dates of their union.
    The ordered replay therefore equals one merge of the batch over the
    whole span, which is what runs: one set-based job instead of a
    driver-side loop of a few hundred merges.  Running a single window again
    afterwards is a no-op (see ``run_window``).
    """
    windows = month_windows(spark, first_month, last_month)
    if not windows:
        return fact_table(spark, name, path).read()
    for (_, end), (start, _) in zip(windows, windows[1:]):
        if end != start:
            raise ValueError("monthly windows must be contiguous")
    return run_window(spark, wh, name, path, windows[0][0], windows[-1][1])
