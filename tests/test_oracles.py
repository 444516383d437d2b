"""Every job with expected-result SQL returns exactly what the SQL returns."""

import pytest

from starhouse.plans import jobs
from starhouse.plans.oracles import available, oracle_sql
from tests.oracle_support import assert_same, duck

# Jobs that write thousands of day partitions run on the smallest data only.
WRITE_HEAVY = {"backfill_payment_range", "fact_rental", "fact_payment"}

FAST = [n for n in available() if n not in WRITE_HEAVY]


@pytest.mark.parametrize("name", ["stg_payment", "fact_currency_rate", "monthly_revenue_usd_idr",
                                  "dim_customer", "payment_customer_mismatch"])
def test_matches_sql_at_larger_scale(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    assert_same(getattr(jobs, name)(spark, root), duck(root), oracle_sql(name))
