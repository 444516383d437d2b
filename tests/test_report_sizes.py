"""Reports over many payments: right results without holding or multiplying them."""

import datetime
from types import SimpleNamespace

from starhouse.plans.reports import conflicting_payment_repeats, cube_levels
from starhouse.plans.silver import silver_model
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.bronze import BRONZE_DDL


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_differing_repeats_are_compared_whole(spark):
    day, later = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 2)
    rows = [(1, 5, 1, 9, 2.0, day), (1, 5, 1, 9, 2.0, day),                                # an exact repeat
            (2, 5, 1, None, 2.0, day), (2, 5, None, 1, 2.0, day), (2, 5, 1, 9, 2.0, None),  # two share the greatest date
            (3, 5, 1, 9, 2.0, day), (3, 5, 1, 9, 2.0, later), (4, 5, 1, 9, 2.0, day),
            (5, 5, 1, 9, 2.0, None), (5, 6, 1, 9, 2.0, None), (None, 5, 1, 9, 2.0, day), (None, 6, 1, 9, 2.0, day)]
    payments = spark.createDataFrame(rows, BRONZE_DDL["payment"])
    found = conflicting_payment_repeats(SimpleNamespace(bronze=SimpleNamespace(table=lambda name: payments)))
    assert "Window" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [
        (2, 3, 1, day, True), (3, 2, 2, later, False), (5, 2, 0, None, False)]


def test_cube_counts_a_customer_once_for_each_combination(spark):
    rows = [(2024, "A", "x", "en", 1, 2, 5.0), (2024, "B", "x", "en", 1, 1, 1.0), (2024, "A", None, "en", None, 1, None)]
    sums = spark.createDataFrame(rows, "year long, store_country string, category_name string, language_name string, "
                                       "customer_id long, n long, usd double")
    cube = cube_levels(sums.withColumn("usd", sums.usd.cast("decimal(38,9)")))
    assert "Expand" not in plan(cube)  # which would send every sum over the network 16 times
    found = {tuple(r)[:5]: (r["payment_count"], r["customers"], float(r["revenue_usd"])) for r in cube.collect()}
    assert len({key[0] for key in found}) == 16
    assert found["", None, None, None, None] == found["year", 2024, None, None, None] == (4, 1, 6.0)
    assert found["category_name", None, None, None, None] == (1, 0, 0.0)
    assert found["year,store_country", 2024, "A", None, None] == (3, 1, 5.0)


def test_payments_find_their_copy_without_sorting_whole_rentals(spark):
    early, late = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 2)
    rows = [dict(rental_id=r, inventory_id=i, customer_id=c, rental_date=early, return_date=back, staff_id=1, last_update=at)
            for r, i, c, back, at in [(1, 7, 1, None, early), (1, 5, 9, late, late), (1, 6, 2, None, late),  # two are the latest
                                      (2, None, 9, late, late), (2, 4, 1, None, late), (3, 8, 1, None, None), (None, 9, 1, None, late)]]
    rentals = spark.createDataFrame(rows, BRONZE_DDL["rental"])
    wh = Warehouse(spark, SimpleNamespace(has=lambda name: True, table=lambda name: rentals))
    found = wh.silver_values("stg_rental", "rental_id", "inventory_id")
    assert not any("Window" in step and "return_date" in step for step in plan(found).splitlines())
    assert sorted(map(tuple, found.collect())) == [(1, 6), (2, 4), (3, 8)]
    whole = silver_model("stg_rental", rentals).select("rental_id", "inventory_id")
    assert sorted(map(tuple, whole.collect())) == [(1, 6), (2, 4), (3, 8)]
