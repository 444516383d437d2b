"""Plan shape: no Python UDFs or Cartesian products, filters reach the scan,
and top-1-per-key deduplication limits rows before the shuffle."""

import pytest

from starhouse.plans import jobs

PLANNED = ["fact_currency_rate", "dim_customer", "monthly_revenue_usd_idr", "customer_lifetime_value",
           "revenue_by_store_month", "check_silver_keys", "payment_customer_mismatch", "top_films_by_month",
           "conflicting_payment_repeats", "staff_monthly_collections"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_dedup_limits_before_shuffle(spark, data_dir):
    plan = _plan(jobs.stg_payment(spark, f"{data_dir}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.check_rental_freshness(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<last_update:timestamp_ntz>" in s for s in scans)
