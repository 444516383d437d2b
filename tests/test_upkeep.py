"""Daily catch-up, repairs, restatements and refreshes, on a few months of a warehouse."""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from starhouse.plans import jobs
from starhouse.plans.pipeline import fact_table
from starhouse.plans.repairs import changed_rate_spans, refresh_rental_fact, repair_payment_fact, restate_payments


def between(column, start, end):
    return F.col(column).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))


def rows(df, drop=("__created_timestamp",)):
    return sorted(map(tuple, df.drop(*drop).collect()), key=str)


@pytest.fixture(scope="module")
def source(spark, data_dir):
    return jobs.bronze_source(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return jobs.warehouse(spark, f"{data_dir}/sf0.001")


def test_payment_fact_is_repaired(spark, wh, scratch):
    small = wh.with_silver(stg_payment=wh.silver("stg_payment").where(
        between("payment_date", "2022-06-01", "2022-08-01") | F.col("payment_date").isNull()))
    right = small.fact_payment()
    day = F.to_date("payment_date")
    table = fact_table(spark, "fact_payment", f"{scratch}/fact")
    # Made-up damage: a week is lost, June's last week has no film, one July week is there twice, the second time a day early.
    lost, early = day.between("2022-06-05", "2022-06-11"), right.where(day.between("2022-07-10", "2022-07-16"))
    damaged = right.where(day.isNull() | ~lost).withColumn("film_id", F.when(day.isNull() | ~day.between("2022-06-24", "2022-06-30"), F.col("film_id")))
    table.replace(reduce(lambda a, b: a.unionByName(b), [damaged, early.withColumn("payment_date", F.date_sub(day, 1)), early]))
    number = table.version()["number"]
    report = repair_payment_fact(small, table)
    kept = table.version()["runs"]
    assert len(kept) == 2 and table.version()["number"] == number + 1  # days that agree stay in their old files
    per_day = {str(r["payment_date"]): r["n"] for r in right.groupBy("payment_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    film = {str(r["payment_date"]): r["n"] for r in right.where("film_id is not null").groupBy("payment_date").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    want = {}
    for d, n in per_day.items():
        if "2022-06-05" <= d <= "2022-06-11":
            want[d] = [n, 0, 0]
        if "2022-06-24" <= d <= "2022-06-30" and d in film:
            want[d] = [0, 0, film[d]]
    for d in range(9, 17):
        surplus = per_day.get(f"2022-07-{d:02d}", 0) * (d > 9) + per_day.get(f"2022-07-{d + 1:02d}", 0) * (d < 16)
        if surplus:
            want[f"2022-07-{d:02d}"] = [0, surplus, 0]
    assert {str(r[0]): list(r[1:]) for r in report.collect()} == want
    assert rows(table.read()) == rows(right)
    assert repair_payment_fact(small, table).count() == 0


def test_rate_corrections_reach_the_payments_they_cover(spark, wh, scratch):
    periods = wh.conversion_periods().select("effective_start_date", "effective_end_date", "rate_value")
    start = F.col("effective_start_date")
    former = periods.withColumn("rate_value", F.when(start == "2022-06-01", F.lit(1)).when(start != "2022-08-01", F.col("rate_value"))
                                .cast("decimal(38,9)"))
    assert sorted((str(a), str(b)) for a, b in changed_rate_spans(former, periods).collect()) == [
        ("2022-06-01", "2022-06-30"), ("2022-08-01", "2022-09-30")]  # September has no quote of its own
    right = wh.with_silver(stg_payment=wh.silver("stg_payment").where(between("payment_date", "2022-05-20", "2022-08-10"))).fact_payment()
    june, august = (F.month("payment_date") == m for m in (6, 8))
    old = right.withColumn("amount_idr_rate", F.when(june, F.lit(1)).when(~august, F.col("amount_idr_rate")).cast("decimal(38,9)"))
    old = old.withColumns({"amount_idr": F.when(june, F.col("amount_usd")).when(~august, F.col("amount_idr")).cast("decimal(38,9)"),
                           "has_rate": ~august})
    table = fact_table(spark, "fact_payment", f"{scratch}/fact")
    table.replace(old)
    log = restate_payments(table, former, periods)
    assert rows(log.select("payment_id", "new_rate", "new_amount_idr")) == rows(
        right.where(june | august).select("payment_id", "amount_idr_rate", "amount_idr"))
    assert rows(table.read()) == rows(right)
    assert restate_payments(table, former, periods).count() == 0


def test_rentals_are_refreshed(spark, wh, scratch):
    rental = wh.silver("stg_rental").where(between("rental_date", "2022-06-01", "2022-07-01"))
    now = wh.with_silver(stg_rental=rental, stg_payment=wh.silver("stg_payment"))
    right = now.fact_rental()
    ids = [r[0] for r in right.select("rental_id").orderBy("rental_id").collect()]
    first, second, third = (F.col("rental_id") == i for i in ids[:3])
    table = fact_table(spark, "fact_rental", f"{scratch}/fact")
    table.replace(right.where(~first).withColumn("rental_id", F.when(second, F.lit(-5)).otherwise(F.col("rental_id")))
                  .withColumn("return_date", F.when(~third, F.col("return_date"))))
    changed = {r["rental_id"]: r for r in refresh_rental_fact(now, table).collect()}
    assert {i: r["change"] for i, r in changed.items()} == {ids[0]: "added", ids[1]: "added", -5: "removed", ids[2]: "changed"}
    assert changed[ids[2]]["old_return_date"] is None and changed[ids[2]]["new_return_date"] is not None
    assert rows(table.read()) == rows(right)
    assert refresh_rental_fact(now, table).count() == 0
