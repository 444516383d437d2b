"""Approximate reports stay within their stated error."""

import math

from pyspark.sql import functions as F

from starhouse.plans import jobs


def test_distinct_customer_estimates_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.month: r.customers for r in jobs.active_customers_by_month(spark, root).collect()}
    est = {r.month: r.customers_est for r in jobs.approx_customers_by_month(spark, root).collect()}
    months_with_customers = {m for m, c in exact.items() if c > 0}
    assert months_with_customers <= set(est)
    for m in months_with_customers:
        allowed = max(0.05 * exact[m], 3 if exact[m] < 100 else 0)
        assert abs(est[m] - exact[m]) <= allowed


def test_hour_quantiles_within_rank_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.store_id: r for r in jobs.approx_rental_hours_quantiles(spark, root).collect()}
    inv = jobs.stg_inventory(spark, root).select("inventory_id", "store_id")
    rental = (jobs.stg_rental(spark, root).join(inv, "inventory_id")
              .where(F.col("return_date") >= F.col("rental_date"))
              .select("store_id", (F.timestamp_diff("MICROSECOND", "rental_date", "return_date") / 3.6e9).alias("h")))
    by_store = {}
    for r in rental.collect():
        by_store.setdefault(r.store_id, []).append(r.h)
    assert set(got) == set(by_store)
    for store, values in by_store.items():
        values.sort()
        n = len(values)
        assert got[store].n == n
        for q, v in [(0.5, got[store].p50), (0.9, got[store].p90), (0.99, got[store].p99)]:
            lo = values[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo - 1e-9 <= v <= hi + 1e-9
