"""Bringing stored facts back in line with their sources.

A fact may depart from its sources after failed loads, late returns or corrected
rates.  Rebuilding it whole costs a full write, so each job here first finds the
days concerned and rewrites only those, in one switch of the table's version:
a stopped repair has changed nothing, and running it again does it all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.values import MONEY, convert_amount
from starhouse.operators.temporal import LAST_DATE, range_join
from starhouse.plans.warehouse import Warehouse
from starhouse.session import stored
from starhouse.tables import NO_VALUE, StoredTable

# Says when a row was built, not what it holds.
NOT_COMPARED = ("__created_timestamp",)


def row_digest(columns: Sequence[str]) -> Column:
    """A hash of all values but time stamps of the build; NULL differs from any value and equals NULL."""
    compared = [c for c in columns if c not in NOT_COMPARED]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in compared])
    return F.xxhash64(nulls, *compared)


def _day(column: str) -> Column:
    return F.coalesce(F.to_date(column).cast("string"), F.lit(NO_VALUE))


def differing_days(table: StoredTable, expected: DataFrame) -> list[str]:
    """Days (as partition values) on which the stored rows are not the expected ones, from one sum a day and side."""
    def digests(rows: DataFrame, side: str) -> DataFrame:
        total = F.sum(row_digest(rows.columns).cast("decimal(20,0)"))
        return rows.groupBy(_day(table.partition_by).alias("day")).agg(F.struct(F.count(F.lit(1)), total).alias(side))

    # Both sides name columns in the same order, so equal rows have equal digests.
    both = digests(table.read().select(expected.columns), "held").join(digests(expected, "wanted"), "day", "full_outer")
    return sorted(r["day"] for r in both.where(~F.col("held").eqNullSafe(F.col("wanted"))).select("day").collect())


def _reconcile(table: StoredTable, rows: DataFrame, complete: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Rewrite the days that differ; returns the stored and the expected rows of those days.

    ``rows`` are all expected ones.  They are built once; ``complete`` adds the columns that
    follow from others whenever they are read, so those are neither kept twice nor sent around.
    """
    rows = stored(rows, "expected")
    days = differing_days(table, complete(rows))
    before, rows = table.read(days), rows.where(_day(table.partition_by).isin(days))
    if days:
        table.put(complete(table.deal(rows)).select(before.columns), days, dealt=True)
    return before, complete(rows).select(before.columns)  # the earlier version stays readable


def repair_payment_fact(wh: Warehouse, table: StoredTable) -> DataFrame:
    """Make the stored payment fact equal to its sources and report what was wrong, day by day.

    ``missing_rows`` are payments of a day that it did not hold there, ``surplus_rows``
    those stored on a day they are not dated on, or more than once, and
    ``changed_rows`` those with other values.  Days that agree are neither reported nor rewritten.
    """
    before, expected = _reconcile(table, wh.fact_payment_rows(), wh.complete_fact_payment)
    digest, key = row_digest(expected.columns), ["day", "payment_id"]
    held = (before.select(F.col("payment_date").alias("day"), "payment_id", digest.alias("digest"))
            .groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.collect_set("digest").alias("digests")))
    wanted = expected.select(F.col("payment_date").alias("day"), "payment_id", digest.alias("digest"))
    h, w = held.alias("h"), wanted.alias("w")
    both = h.join(w, F.col("h.day").eqNullSafe(F.col("w.day")) & (F.col("h.payment_id") == F.col("w.payment_id")), "full_outer")
    is_held, is_wanted = F.col("h.rows").isNotNull(), F.col("w.digest").isNotNull()
    return (both.groupBy(F.when(is_wanted, F.col("w.day")).otherwise(F.col("h.day")).alias("day"))
            .agg(F.count_if(~is_held).alias("missing_rows"),
                 F.sum(F.when(is_held, F.col("h.rows") - is_wanted.cast("int")).otherwise(0)).alias("surplus_rows"),
                 F.count_if(is_held & is_wanted & ~F.array_contains("h.digests", F.col("w.digest"))).alias("changed_rows")))


def refresh_rental_fact(wh: Warehouse, table: StoredTable) -> DataFrame:
    """Bring the stored rental fact up to date with late returns, payments and corrections.

    Returns a row for each rental ``added``, ``removed`` or ``changed``, with its dates and payments before and after.
    """
    before, expected = _reconcile(table, wh.fact_rental_rows(), wh.complete_fact_rental)
    shown = ["rental_date", "return_date", "total_paid_usd"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("rental_id", row_digest(rows.columns).alias(f"{name}_digest"),
                           *[F.col(c).alias(f"{name}_{c}") for c in shown])

    both = side(before, "old").join(side(expected, "new"), "rental_id", "full_outer")
    change = (F.when(F.col("old_digest").isNull(), "added").when(F.col("new_digest").isNull(), "removed")
              .otherwise("changed"))
    return (both.where(~F.col("old_digest").eqNullSafe(F.col("new_digest")))
            .select("rental_id", change.alias("change"), *[f"{name}_{c}" for c in shown for name in ("old", "new")]))


def changed_rate_spans(former: DataFrame, present: DataFrame) -> DataFrame:
    """Date spans, both ends included, in which two sets of rate periods of one currency give different rates.

    A period set has at most one period a date, so its size is bounded by the calendar.
    """
    starts = former.select(F.col("effective_start_date").alias("start"), F.struct("rate_value").alias("old"),
                           F.lit(None).cast("struct<rate_value:decimal(38,9)>").alias("new"))
    starts = starts.unionByName(present.select(F.col("effective_start_date").alias("start"),
                                               F.lit(None).cast("struct<rate_value:decimal(38,9)>").alias("old"),
                                               F.struct("rate_value").alias("new")))
    order = Window.orderBy("start")
    spans = (starts.groupBy("start").agg(F.max("old").alias("old"), F.max("new").alias("new"))
             .select("start", F.coalesce(F.date_sub(F.lead("start").over(order), 1), F.lit(LAST_DATE).cast("date")).alias("end"),
                     *[F.last(c, ignorenulls=True).over(order)["rate_value"].alias(c) for c in ("old", "new")]))
    return spans.where(~F.col("old").eqNullSafe(F.col("new"))).select("start", "end")


def restate_payments(table: StoredTable, former: DataFrame, present: DataFrame) -> DataFrame:
    """Give stored payments the ``present`` rates where the ``former`` periods had others.

    Only days within the changed spans are read, and only those with payments to
    restate are written.  Returns a row for each payment restated.
    """
    spans = [(str(r["start"]), str(r["end"])) for r in changed_rate_spans(former, present).collect()]
    days = [d for d in table.partitions() if d != NO_VALUE and any(start <= d <= end for start, end in spans)]
    rows = table.read(days)
    rated = range_join(rows, present, "payment_date", {"rate_value": "new_rate"})
    rated = (rated.withColumn("new_rate", F.col("new_rate").cast(MONEY))
             .withColumn("new_amount_idr", convert_amount("amount_usd", "new_rate")))
    differs = ~F.col("new_rate").eqNullSafe(F.col("amount_idr_rate"))
    log = stored(rated.where(differs).select(
        "payment_id", "payment_date", F.col("amount_idr_rate").alias("old_rate"), "new_rate",
        F.col("amount_idr").alias("old_amount_idr"), "new_amount_idr"), "restated")
    touched = [str(r[0]) for r in log.select("payment_date").distinct().collect()]
    if touched:
        restated = rated.where(_day("payment_date").isin(touched)).withColumns(
            {"amount_idr_rate": F.col("new_rate"), "amount_idr": F.col("new_amount_idr"),
             "has_rate": F.col("new_rate").isNotNull()})
        table.replace(restated.select(rows.columns), touched)
    return log
