"""Small hand-computed cases for the warehouse's tricky rules."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starhouse.operators.cleaning import dedup_latest, drop_null_keys
from starhouse.operators.modeling import attach_rollup, bridge_weights, primary_member, rollup_children
from starhouse.operators.quality import check_freshness, check_no_overlap
from starhouse.operators.temporal import (
    apply_snapshot, backward_as_of, effective_intervals, point_in_time_join, range_join,
    replay_periodic_snapshots, validity_ranges, versions_from_updates,
)
from starhouse.sources.rates import flatten_rate_series, parse_rate_points, upsert_rates


def d(s):
    return datetime.date.fromisoformat(s)


def ts(s):
    return datetime.datetime.fromisoformat(s)


def test_dedup_keeps_latest_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [(1, ts("2005-01-01 00:00:00"), "a"), (1, ts("2005-01-02 00:00:00"), "b"),
         (2, None, "c"), (2, ts("2005-01-01 00:00:00"), "d"), (None, ts("2005-03-01 00:00:00"), "e"),
         (3, ts("2005-01-01 00:00:00"), "x"), (3, ts("2005-01-01 00:00:00"), "y")],
        "k long, t timestamp_ntz, v string")
    out = drop_null_keys(dedup_latest(df, ["k"], ["t"], ["v"]), ["k"])
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "b"), (2, "d"), (3, "y")]


def _rates(spark):
    return spark.createDataFrame([(d("2005-01-01"), "IDR", Decimal("9290")), (d("2005-02-01"), "IDR", Decimal("9235")),
                                  (d("2005-04-01"), "IDR", Decimal("9470"))],
                                 "rate_date date, currency string, rate decimal(38,9)")


def test_rate_periods_are_gapless(spark):
    out = validity_ranges(_rates(spark), ["currency"], "rate_date").orderBy("rate_date").collect()
    assert [(r.effective_start_date, r.effective_end_date, r.is_current) for r in out] == [
        (d("1900-01-01"), d("2005-01-31"), False), (d("2005-02-01"), d("2005-03-31"), False),
        (d("2005-04-01"), d("9999-12-31"), True)]


def test_conversion_uses_rate_in_force(spark):
    periods = validity_ranges(_rates(spark), ["currency"], "rate_date")
    pays = spark.createDataFrame(
        [(1, Decimal("4.99"), ts("2004-06-01 00:00:00")), (2, Decimal("2.99"), ts("2005-01-31 23:59:59")),
         (3, Decimal("2.99"), ts("2005-02-01 00:00:00")), (4, Decimal("1.00"), ts("2005-03-15 00:00:00")),
         (5, Decimal("0.99"), ts("2030-01-01 00:00:00")), (6, Decimal("1.00"), None)],
        "id long, amount decimal(38,9), at timestamp_ntz")
    out = range_join(pays, periods, "at", {"rate": "rate"})
    got = {r.id: (None if r.rate is None else r.amount * r.rate) for r in out.collect()}
    assert got == {1: Decimal("46357.10"), 2: Decimal("27777.10"), 3: Decimal("27612.65"), 4: Decimal("9235.00"),
                   5: Decimal("9375.30"), 6: None}


def test_no_rates_keeps_every_payment(spark):
    periods = validity_ranges(_rates(spark).where("false"), ["currency"], "rate_date")
    pays = spark.createDataFrame([(1, ts("2005-01-01 00:00:00"))], "id long, at timestamp_ntz")
    out = range_join(pays, periods, "at", {"rate": "rate"}).collect()
    assert [(r.id, r.rate) for r in out] == [(1, None)]


def test_snapshot_runs_open_and_close_versions(spark):
    schema = "k long, email string"
    runs = [("2005-01-01 00:00:00", [(1, "a")]), ("2005-02-01 00:00:00", [(1, "a")]),
            ("2005-03-01 00:00:00", [(1, None)]), ("2005-04-01 00:00:00", [])]
    history = None
    for at, rows in runs:
        history = apply_snapshot(history, spark.createDataFrame(rows, schema), ["k"], ["email"], at)
    got = sorted(((r.email, r.valid_from, r.valid_to) for r in history.collect()), key=str)
    assert got == sorted([("a", ts("2005-01-01 00:00:00"), ts("2005-03-01 00:00:00")),
                          (None, ts("2005-03-01 00:00:00"), None)], key=str)


def test_replayed_monthly_runs_equal_run_by_run(spark):
    rows = [(1, "a", ts("2005-01-10 00:00:00")), (1, "b", ts("2005-02-05 00:00:00")),
            (1, "b", ts("2005-02-20 00:00:00")), (1, "c", ts("2005-04-01 00:00:00")),
            (2, "x", ts("2005-03-01 00:00:00")), (2, "y", ts("2005-03-01 00:00:00"))]
    src = spark.createDataFrame(rows, "k long, email string, last_update timestamp_ntz")
    months = ["2005-02-01", "2005-03-01", "2005-04-01", "2005-05-01", "2005-06-01"]
    history = None
    for m in months:
        seen = src.where(F.col("last_update") < F.lit(m).cast("timestamp_ntz"))
        snap = dedup_latest(seen, ["k"], ["last_update"], ["email"])
        history = apply_snapshot(history, snap, ["k"], ["email"], m + " 00:00:00", extra=["last_update"])
    replay = replay_periodic_snapshots(src, ["k"], "last_update", ["email"], months[0], months[-1], ["email"])
    cols = ["k", "email", "last_update", "valid_from", "valid_to"]
    assert sorted(map(tuple, history.select(cols).collect()), key=str) == \
        sorted(map(tuple, replay.select(cols).collect()), key=str)


def test_version_boundary_half_open_and_closed(spark):
    src = spark.createDataFrame([(1, "a", ts("2005-01-01 00:00:00")), (1, "b", ts("2005-03-01 00:00:00"))],
                                "k long, email string, last_update timestamp_ntz")
    dim = effective_intervals(versions_from_updates(src, ["k"], "last_update", ["email"]), ["k"])
    facts = spark.createDataFrame([(10, 1, ts("2005-03-01 00:00:00")), (11, 1, ts("2004-01-01 00:00:00"))],
                                  "id long, k long, at timestamp_ntz")
    half = point_in_time_join(facts, dim, "k", "k", "at", {"email": "email"}).collect()
    assert sorted((r.id, r.email) for r in half) == [(10, "b"), (11, "a")]
    closed = point_in_time_join(facts, dim, "k", "k", "at", {"email": "email"}, bounds="closed").collect()
    assert sorted((r.id, r.email) for r in closed) == [(10, "a"), (10, "b"), (11, "a")]
    assert check_no_overlap(dim, "k", "half_open").count() == 0
    assert check_no_overlap(dim, "k", "closed").count() == 1


def test_rollup_and_defaults(spark):
    pays = spark.createDataFrame([(1, Decimal("2.99")), (1, Decimal("1.00")), (2, Decimal("0")), (None, Decimal("5"))],
                                 "rental_id long, amount decimal(38,9)")
    rentals = spark.createDataFrame([(1,), (2,), (3,)], "rental_id long")
    roll = rollup_children(pays, "rental_id", "payment_count", "total", "amount", flag_col="is_paid")
    out = attach_rollup(rentals, roll, "rental_id", {"is_paid": False, "payment_count": 0, "total": 0})
    assert sorted((r.rental_id, r.is_paid, r.payment_count, r.total) for r in out.collect()) == [
        (1, True, 2, Decimal("3.99")), (2, True, 1, Decimal("0")), (3, False, 0, Decimal("0"))]


def test_primary_category_and_weights(spark):
    films = spark.createDataFrame([(1,), (2,)], "film_id long")
    links = spark.createDataFrame([(1, 7), (1, 3), (9, 1)], "film_id long, category_id long")
    out = primary_member(films, links, "film_id", "category_id", count_col="n").collect()
    assert sorted((r.film_id, r.category_id, r.n) for r in out) == [(1, 3, 2), (2, None, 0)]
    pairs = spark.createDataFrame([(1, 10), (1, 11), (1, 12)], "film_id long, actor_id long")
    w = bridge_weights(pairs, "film_id").collect()
    assert {r.weight for r in w} == {Decimal("0.333333333")}


def test_month_sampling_takes_latest_earlier_quote(spark):
    quotes = spark.createDataFrame([("IDR", d("2005-04-29"), 1.0), ("IDR", d("2005-05-02"), 2.0)],
                                   "currency string, rate_date date, rate double")
    out = backward_as_of(quotes, ["currency"], "rate_date", "2005-04-01", "2005-06-01", "m", "actual")
    assert sorted((r.m, r.actual) for r in out.collect()) == [
        (d("2005-05-01"), d("2005-04-29")), (d("2005-06-01"), d("2005-05-02"))]


def test_freshness_levels(spark):
    as_of = "2026-08-15 00:00:00"
    for age, status in [(10, "pass"), (45, "warn"), (100, "error")]:
        newest = datetime.datetime(2026, 8, 15) - datetime.timedelta(days=age)
        df = spark.createDataFrame([(newest,)], "last_update timestamp_ntz")
        assert check_freshness(df, "last_update", 30, 90, as_of).first().status == status
    empty = spark.createDataFrame([], "last_update timestamp_ntz")
    assert check_freshness(empty, "last_update", 30, 90, as_of).first().status == "error"


def test_rate_upsert_keeps_load_time(spark):
    target = spark.createDataFrame([(d("2005-01-01"), "IDR", 9000.0, ts("2005-01-02 00:00:00"))],
                                   "rate_date date, currency string, rate double, loaded_at timestamp_ntz")
    batch = spark.createDataFrame([(d("2005-01-01"), "IDR", 9100.0), (d("2005-02-01"), "IDR", 9200.0),
                                   (None, "IDR", 1.0)], "rate_date date, currency string, rate double")
    out = upsert_rates(target, batch, "2026-09-01 00:00:00").collect()
    assert sorted((r.rate_date, float(r.rate), r.loaded_at) for r in out) == [
        (d("2005-01-01"), 9100.0, ts("2005-01-02 00:00:00")), (d("2005-02-01"), 9200.0, ts("2026-09-01 00:00:00"))]
    again = upsert_rates(spark.createDataFrame(out), batch, "2026-10-01 00:00:00").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_saved_responses_parse(spark):
    # Made-up service responses, including a malformed body.
    daily = spark.createDataFrame(
        [("2005-05-01", '{"date": "2005-04-29", "rates": {"IDR": 9000.5}}'), ("2005-06-01", '{"rates": {"IDR": 9100}}'),
         ("2005-07-01", '{"date": "2005-07-01", "rates": {}}'), ("2005-08-01", "not json")],
        "requested_date string, body string")
    out = parse_rate_points(daily, "IDR").collect()
    assert sorted((r.rate_date, r.actual_rate_date, r.rate) for r in out) == [
        (d("2005-05-01"), d("2005-04-29"), Decimal("9000.5000")), (d("2005-06-01"), d("2005-06-01"), Decimal("9100.0000"))]
    series = spark.createDataFrame([('{"rates": {"2005-01-01": {"IDR": 1.5, "USD": 1}, "2005-02-01": {"USD": 1}}}',),
                                    ('{"other": 1}',)], "body string")
    got = flatten_rate_series(series, "IDR").collect()
    assert [(r.rate_date, r.rate) for r in got] == [(d("2005-01-01"), Decimal("1.500000000"))]


def test_rate_csv_round_trip(spark, scratch):
    from starhouse.sources.rates import export_rates_csv, read_rates_csv
    rows = spark.createDataFrame([(d("2005-02-01"), d("2005-01-31"), "IDR", Decimal("9235.5000")),
                                  (d("2005-01-01"), d("2005-01-01"), "IDR", Decimal("9290.0000"))],
                                 "rate_date date, actual_rate_date date, currency string, rate decimal(12,4)")
    assert export_rates_csv(rows, f"{scratch}/rates.csv")
    back = read_rates_csv(spark, f"{scratch}/rates.csv").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, rows.collect()))
    assert not export_rates_csv(rows.where("false"), f"{scratch}/empty.csv")


def test_silver_key_checks_flag_broken_models(spark):
    from starhouse.plans.checks import silver_key_checks
    from starhouse.plans.silver import LANDED_MODELS, SILVER_SPECS
    models = {}
    for name in LANDED_MODELS:
        keys = list(SILVER_SPECS[name].keys)
        schema = ", ".join(f"{k} long" for k in keys)
        rows = [(1,) * len(keys), (1,) * len(keys), (None,) * len(keys)]
        models[name] = spark.createDataFrame(rows, schema)
    got = {(r.model, r.check, r.key_text) for r in silver_key_checks(models).collect()}
    assert ("stg_payment", "unique", "1") in got and ("stg_payment", "not_null", "NULL") in got
    assert ("stg_film_actor", "unique_combination", "1|1") in got
    assert ("stg_film_actor", "not_null", "NULL|NULL") in got


def test_rate_csv_pairs_layout(spark, scratch):
    from starhouse.sources.rates import export_rates_csv
    rows = spark.createDataFrame([(d("2005-01-01"), d("2005-01-01"), "IDR", Decimal("9290.0000"))],
                                 "rate_date date, actual_rate_date date, currency string, rate decimal(12,4)")
    assert export_rates_csv(rows, f"{scratch}/pairs.csv", layout="pairs")
    back = spark.read.option("header", True).csv(f"{scratch}/pairs.csv")
    assert back.columns == ["Date", "Currency From", "Currency To", "Exchange Rate"]
    assert [tuple(r) for r in back.collect()] == [("2005-01-01", "USD", "IDR", "9290.0000")]
