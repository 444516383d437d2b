"""Declared checks on broken models, and the shape of the facts' plans.

The broken rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from starhouse.operators.quality import check_unique_text
from starhouse.plans import checks, jobs


@pytest.fixture()
def models(spark, data_dir):
    return jobs._models(spark, f"{data_dir}/sf0.001")


def _failures(report, *names):
    return {tuple(row[n] for n in names): row["failures"] for row in report.collect()}


def test_declared_tests_count_broken_rows(models):
    films = models["dim_film"]
    first = films.agg(F.min("film_id")).first()[0]
    broken = films.where(F.col("film_id") == first)
    models["dim_film"] = broken.unionByName(broken)
    rentals = models["fact_rental"].limit(1)
    models["fact_rental"] = (rentals.withColumn("film_id", F.lit(-5).cast("bigint"))
                             .unionByName(rentals.withColumn("film_id", F.lit(None).cast("bigint"))))
    found = _failures(checks.gold_declared_tests(models), "model", "column_name", "test")
    assert len(found) == 48
    assert found["dim_film", "film_id", "unique"] == 1
    assert found["fact_rental", "rental_id", "unique"] == 1
    assert found["fact_rental", "film_id", "not_null"] == 1
    assert found["fact_rental", "film_id", "relationships"] == 1
    assert found["bridge_film_actor", "film_sk", "relationships"] > 0
    assert found["dim_actor", "actor_sk", "unique"] == 0


def test_relationships_name_values_without_parent(models):
    before = {tuple(r) for r in checks.gold_relationships(models).collect()}
    payment = models["fact_payment"].limit(3)
    models["fact_payment"] = (payment.withColumn("customer_sk", F.lit("nobody"))
                              .withColumn("payment_date_id", F.lit(None).cast(payment.schema["payment_date_id"].dataType)))
    after = {tuple(r) for r in checks.gold_relationships(models).collect()}
    assert ("fact_payment.customer_sk", "nobody", 3) in after - before
    assert not any(name == "fact_payment.payment_date_id" for name, *_ in after)


@pytest.mark.parametrize("fact", ["fact_rental", "fact_payment"])
def test_facts_need_no_geography(models, fact):
    plan = models[fact]._jdf.queryExecution().executedPlan().toString()
    assert not any(f"{table}.parquet" in plan for table in ("address", "city", "country", "renter"))


def test_unique_texts_are_told_by_their_hashes(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,), (None,)], "key string")
    assert check_unique_text(rows, "key").count() == 0
    twice = check_unique_text(rows.union(rows), "key")
    assert sorted(map(tuple, twice.collect())) == [("a", 2), ("b", 2)]
