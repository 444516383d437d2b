"""Partition loads and key merges: replays, moved keys, emptied days, window replays."""

import datetime

from pyspark.sql import functions as F

from starhouse.plans import jobs
from starhouse.plans.incremental_runs import run_window
from starhouse.plans.pipeline import fact_table


def ts(s):
    return datetime.datetime.fromisoformat(s)


def _payments(spark, rows):
    return spark.createDataFrame(rows, "payment_id long, customer_id long, staff_id long, rental_id long, "
                                       "amount double, payment_date timestamp_ntz")


def test_window_rerun_changes_nothing_and_replay_equals_full_build(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    wh = jobs.warehouse(spark, root)
    full = wh.fact_payment().where(F.col("payment_date") < F.lit("2005-08-01").cast("date"))
    path = f"{scratch}/replay"
    for start, end in [("2005-05-01", "2005-06-01"), ("2005-06-01", "2005-07-01"), ("2005-07-01", "2005-08-01")]:
        run_window(spark, wh, "fact_payment", path, start, end)
    once = sorted(map(tuple, fact_table(spark, "fact_payment", path).read().collect()), key=str)
    run_window(spark, wh, "fact_payment", path, "2005-06-01", "2005-07-01")
    twice = sorted(map(tuple, fact_table(spark, "fact_payment", path).read().collect()), key=str)
    expected = sorted(map(tuple, full.where(F.col("payment_date") >= F.lit("2005-05-01").cast("date")).collect()),
                      key=str)
    assert once == twice == expected


def test_daily_run_is_idempotent(spark, data_dir, scratch):
    from starhouse.plans.pipeline import run_daily
    root = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, run_daily(spark, jobs.warehouse(spark, root), scratch)["summary"].collect()))
    second = sorted(map(tuple, run_daily(spark, jobs.warehouse(spark, root), scratch)["summary"].collect()))
    assert first == second
    assert {r[0] for r in first} == {"dim_date", "dim_currency", "dim_customer", "dim_staff", "bridge_film_actor",
                                     "fact_currency_rate", "fact_rental", "fact_payment"}
