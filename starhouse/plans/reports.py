"""Analytics over the warehouse: revenue, utilisation, demand and data anomalies.

Reports that read a fact only through columns that come straight from
silver are computed from the same silver joins the fact uses, not from the
whole fact: a payment fact row is exactly one silver payment plus lookups,
so e.g. revenue per month needs the rate lookup but not the customer and
staff version joins.  Every aggregate runs with partial (map-side)
aggregation, so a hot customer or a busy day costs one row per task on the
shuffle, never one task holding the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from starhouse.functions.dates import (date_key, date_names, date_parts, days_between, hours_between, month_start,
                                       whole_days_between)
from starhouse.functions.values import MONEY, convert_amount
from starhouse.operators.modeling import allocate_measure, lookup
from starhouse.operators.temporal import effective_intervals, point_in_time_join, range_join
from starhouse.plans.warehouse import Warehouse
from starhouse.session import stored

# Instant at which open rentals are counted, by default.
OPEN_RENTALS_AT = "2026-06-30 00:00:00"


def converted_payments(wh: Warehouse) -> DataFrame:
    """Silver payments with the IDR rate in force on their date and the product."""
    pay = wh.silver("stg_payment")
    rated = range_join(pay, wh.conversion_periods(), "payment_date", {"rate_value": "rate"})
    return rated.withColumn("amount_idr", convert_amount("amount", "rate"))


def payments_with_copy(wh: Warehouse, payments: DataFrame | None = None) -> DataFrame:
    """Payments with ``film_id`` and ``store_id`` through rental and copy (left joins)."""
    return wh.payments_with_copy(payments if payments is not None else wh.silver("stg_payment"))


def known_rentals(wh: Warehouse) -> DataFrame:
    """Silver rentals of copies known to inventory, with film and store (the fact's rows)."""
    inv = wh.silver("stg_inventory").select("inventory_id", "film_id", "store_id")
    return wh.silver("stg_rental").join(inv, "inventory_id", "inner")


def monthly_revenue_usd_idr(wh: Warehouse) -> DataFrame:
    pay = converted_payments(wh).where(F.col("payment_date").isNotNull())
    return (pay.groupBy(month_start("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("revenue_usd"),
                 F.sum("amount_idr").cast(MONEY).alias("revenue_idr"),
                 F.count("rate").alias("converted_count")))


def customer_lifetime_value(wh: Warehouse) -> DataFrame:
    pay = converted_payments(wh).where(F.col("customer_id").isNotNull())
    return (pay.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("total_usd"),
                 F.coalesce(F.sum("amount_idr"), F.lit(0)).cast(MONEY).alias("total_idr"),
                 F.min("payment_date").alias("first_payment"), F.max("payment_date").alias("last_payment")))


def revenue_by_store_month(wh: Warehouse) -> DataFrame:
    pay = payments_with_copy(wh, converted_payments(wh))
    return (pay.groupBy("store_id", month_start("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("revenue_usd"),
                 F.coalesce(F.sum("amount_idr"), F.lit(0)).cast(MONEY).alias("revenue_idr"),
                 F.count(F.when(F.col("rate").isNull(), 1)).alias("unconverted_count")))


def revenue_by_category_month(wh: Warehouse) -> DataFrame:
    pay = payments_with_copy(wh)
    primary = wh.film_primary_category().select("film_id", F.col("category_id").alias("__category"))
    out = pay.join(primary, "film_id", "left")
    return (out.groupBy(F.col("__category").alias("category_id"), month_start("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("revenue_usd")))


def revenue_by_actor(wh: Warehouse) -> DataFrame:
    pay = payments_with_copy(wh)
    alloc = allocate_measure(pay, wh.bridge_film_actor(), "film_id", "amount", "actor_id")
    return alloc.select("actor_id", F.col("allocated").alias("allocated_usd"),
                        F.col("entity_count").cast("bigint").alias("film_count"))


def staff_monthly_collections(wh: Warehouse) -> DataFrame:
    pay = point_in_time_join(wh.silver("stg_payment"), wh.dim_staff(), "staff_id", "staff_id", "payment_date",
                             {"staff_sk": "staff_sk", "is_current": "__staff_current"})
    return (pay.groupBy("staff_id", month_start("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").cast(MONEY).alias("amount_usd"),
                 F.count("staff_sk").alias("versioned_count"),
                 F.count(F.when(F.col("__staff_current"), 1)).alias("current_version_count")))


def top_films_by_month(wh: Warehouse, top: int = 10) -> DataFrame:
    counts = (known_rentals(wh).groupBy(month_start("rental_date").alias("month"), "film_id")
              .agg(F.count(F.lit(1)).alias("rentals")))
    w = Window.partitionBy("month").orderBy(F.col("rentals").desc(), F.col("film_id").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("month", "rank", "film_id", "rentals"))


def inventory_utilization(wh: Warehouse) -> DataFrame:
    rentals = known_rentals(wh).select(
        "inventory_id", F.to_date("rental_date").alias("rental_day"),
        F.when(F.col("return_date").isNotNull(), days_between("return_date", "rental_date")).alias("days"))
    per_copy = (rentals.groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("rentals"), F.sum("days").alias("rented_days"),
                     F.min("rental_day").alias("first_rental"), F.max("rental_day").alias("last_rental")))
    copies = wh.silver("stg_inventory").select("inventory_id", "film_id", "store_id")
    out = copies.join(per_copy, "inventory_id", "left")
    return out.select("inventory_id", "film_id", "store_id",
                      F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                      F.coalesce("rented_days", F.lit(0)).cast("bigint").alias("rented_days"),
                      "first_rental", "last_rental")


def daily_rentals_by_store(wh: Warehouse) -> DataFrame:
    roll = wh.payment_rollup_by_rental().select("rental_id", "is_paid", "total_paid_usd")
    rentals = known_rentals(wh).join(roll, "rental_id", "left")
    return (rentals.groupBy(F.to_date("rental_date").alias("rental_date"), "store_id")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.count(F.when(F.col("return_date").isNotNull(), 1)).alias("returned"),
                 F.count(F.when(F.col("is_paid"), 1)).alias("paid"),
                 F.coalesce(F.sum("total_paid_usd"), F.lit(0)).cast(MONEY).alias("revenue_usd")))


def rentals_by_calendar_day(wh: Warehouse) -> DataFrame:
    """Every day from the first rental to the last, with its weekday and its rentals, 0 where there were none."""
    counts = (known_rentals(wh).where(F.col("rental_date").isNotNull())
              .groupBy(F.to_date("rental_date").alias("date")).agg(F.count(F.lit(1)).alias("rentals")))
    span = counts.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("date"))
    d = F.col("date")
    parts, names = date_parts(d), date_names(d)
    return (days.join(counts, "date", "left")
            .select(d, date_key(d).cast("bigint").alias("date_id"), names["day_name"].alias("day_name"),
                    names["month_name"].alias("month_name"), parts["day_of_week"].cast("bigint").alias("day_of_week"),
                    parts["is_weekend"].alias("is_weekend"), F.coalesce("rentals", F.lit(0)).alias("rentals")))


def active_customers_by_month(wh: Warehouse) -> DataFrame:
    r = wh.silver("stg_rental").where(F.col("rental_date").isNotNull())
    return (r.groupBy(month_start("rental_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rentals"), F.countDistinct("customer_id").alias("customers")))


def approx_customers_by_month(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per month: fixed-size sketches merge map-side, so
    the shuffle carries one sketch per month per task whatever the volume."""
    r = wh.silver("stg_rental").where(F.col("rental_date").isNotNull() & F.col("customer_id").isNotNull())
    return (r.groupBy(month_start("rental_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est")))


def approx_rental_hours_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna summaries per store (rank error about 1/accuracy)."""
    r = (known_rentals(wh)
         .where(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull()
                & (F.col("return_date") >= F.col("rental_date")))
         .withColumn("hours", hours_between("rental_date", "return_date")))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("store_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def open_rentals_by_store(wh: Warehouse, at: str = OPEN_RENTALS_AT) -> DataFrame:
    t = F.lit(at).cast(TimestampNTZType())
    r = wh.silver("stg_rental").where((F.col("rental_date") <= t)
                                      & (F.col("return_date").isNull() | (F.col("return_date") > t)))
    inv = wh.silver("stg_inventory").select(F.col("inventory_id").alias("__i_id"), "store_id")
    out = r.join(inv, F.col("inventory_id") == F.col("__i_id"), "left")
    return (out.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("open_rentals"), F.countDistinct("customer_id").alias("open_customers")))


def unpaid_rentals(wh: Warehouse) -> DataFrame:
    paid = wh.silver("stg_payment").where(F.col("rental_id").isNotNull()).select("rental_id")
    return (known_rentals(wh).join(paid, "rental_id", "left_anti")
            .select("rental_id", "customer_id", "rental_date", "return_date", "store_id"))


def overdue_returns(wh: Warehouse) -> DataFrame:
    films = (wh.silver("stg_film").where(F.col("allowed_rental_duration").isNotNull())
             .select(F.col("film_id").alias("__f_id"), "allowed_rental_duration"))
    r = (known_rentals(wh).where(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull())
         .join(films, F.col("film_id") == F.col("__f_id"), "inner")
         .withColumn("days", days_between("return_date", "rental_date")))
    return (r.where(F.col("days") > F.col("allowed_rental_duration"))
            .select("rental_id", "film_id", "days", "allowed_rental_duration",
                    (F.col("days") - F.col("allowed_rental_duration")).alias("days_over")))


def orphan_payments(wh: Warehouse) -> DataFrame:
    rentals = wh.silver("stg_rental").select("rental_id")
    return (wh.silver("stg_payment").where(F.col("rental_id").isNotNull())
            .join(rentals, "rental_id", "left_anti")
            .select("payment_id", "rental_id", "amount", "payment_date"))


def payment_customer_mismatch(wh: Warehouse) -> DataFrame:
    rentals = wh.silver("stg_rental").select("rental_id", F.col("customer_id").alias("rental_customer_id"))
    p = wh.silver("stg_payment").join(rentals, "rental_id", "inner")
    return (p.where(~F.col("customer_id").eqNullSafe(F.col("rental_customer_id")))
            .select("payment_id", "rental_id", F.col("customer_id").alias("payment_customer_id"),
                    "rental_customer_id"))


def conflicting_payment_repeats(wh: Warehouse) -> DataFrame:
    """Ids landed with differing content.

    A hash of each row tells which ids may have differing rows.  Only the rows of
    those few are compared whole; the others are never sorted or held.
    """
    raw = wh.bronze.table("payment").where(F.col("payment_id").isNotNull())
    digest = F.xxhash64(*[part for c in raw.columns for part in (F.col(c).isNull(), F.col(c))])
    ids = (raw.groupBy("payment_id").agg(F.min(digest).alias("least"), F.max(digest).alias("greatest"))
           .where("least != greatest").select("payment_id"))
    times = (raw.join(stored(ids, "repeated-payments"), "payment_id", "left_semi").distinct()
             .groupBy("payment_id", "payment_date").agg(F.count(F.lit(1)).alias("rows")))
    return times.groupBy("payment_id").agg(
        F.sum("rows").alias("distinct_rows"), F.countDistinct(F.to_date("payment_date")).alias("distinct_days"),
        F.max("payment_date").alias("kept_date"),
        F.coalesce(F.max_by("rows", "payment_date") >= 2, F.lit(False)).alias("tied")).where("distinct_rows >= 2")


def late_rental_corrections(wh: Warehouse, lag_days: int = 30) -> DataFrame:
    r = wh.silver("stg_rental").where(F.col("rental_date").isNotNull() & F.col("last_update").isNotNull())
    r = r.withColumn("closed", F.coalesce("return_date", "rental_date"))
    limit = F.col("closed") + F.expr(f"INTERVAL {int(lag_days)} DAYS")
    return (r.where(F.col("last_update") > limit)
            .select("rental_id", "rental_date", "closed", "last_update",
                    whole_days_between("closed", "last_update").alias("lag_days")))


def returns_before_rental(wh: Warehouse) -> DataFrame:
    r = wh.silver("stg_rental").where(F.col("return_date").isNotNull() & (F.col("return_date") < F.col("rental_date")))
    return r.select("rental_id", "rental_date", "return_date",
                    hours_between("return_date", "rental_date").alias("hours_early"))


def rate_gap_months(wh: Warehouse) -> DataFrame:
    """Months without a quote between the first and last quote month, with the
    quote carried into them: each quote covers the months strictly between
    its own month and the month of the next quote.

    Rate points are keyed by date alone, so the ``lead`` window has no
    partition key and runs in one task; the silver rate table holds one row
    per calendar date at most, which bounds that task by the calendar span,
    not by data volume."""
    pts = wh.silver("stg_exchange_rate").select("rate_date", "rate")
    w = Window.orderBy("rate_date")
    with_next = pts.withColumn("__next", F.lead("rate_date").over(w))
    first_gap = F.add_months(F.trunc("rate_date", "month"), 1)
    last_gap = F.add_months(F.trunc("__next", "month"), -1)
    seq = F.when(F.col("__next").isNotNull() & (first_gap <= last_gap),
                 F.sequence(first_gap, last_gap, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))
    return with_next.select(F.explode(seq).alias("month"), F.col("rate_date").alias("carried_from"), "rate")


def email_key(c) -> F.Column:
    """E-mail trimmed of surrounding white space (Unicode) and lower-cased."""
    trimmed = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.lower(trimmed)


def duplicate_customers_by_email(wh: Warehouse) -> DataFrame:
    c = wh.silver("stg_customer").select("customer_id", email_key("email").alias("email_key"))
    c = c.where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return (c.groupBy("email_key")
            .agg(F.countDistinct("customer_id").alias("customers"), F.min("customer_id").alias("first_customer_id"))
            .where(F.col("customers") >= 2))


def payment_rollup_by_rental(wh: Warehouse) -> DataFrame:
    return wh.payment_rollup_by_rental()


def payment_rate_lookup_by_day(wh: Warehouse) -> DataFrame:
    """The rupiah rate period of every date with payments; payments are counted by date before the join."""
    days = (wh.silver("stg_payment").where(F.col("payment_date").isNotNull())
            .groupBy(F.to_date("payment_date").alias("payment_date")).agg(F.count(F.lit(1)).alias("payment_count")))
    period = ["currency_rate_sk", "rate_date", "effective_start_date", "effective_end_date", "rate_value"]
    return range_join(days, wh.conversion_periods(), "payment_date", {c: c for c in period})


CUBE_LABELS = ["year", "store_country", "category_name", "language_name"]
CUBE_TASKS = 4


def revenue_cube(wh: Warehouse) -> DataFrame:
    """Payments, paying customers and revenue by year, store country, film category and language, with every subtotal.

    Payments are added up by film, store and customer, and then by label and
    customer, before the 16 levels are formed, so no payment is multiplied by 16.
    A customer's sums meet in one task, which counts the customer once for each
    combination; only the combinations cross the network after that.
    """
    paid = (payments_with_copy(wh).where(F.col("payment_date").isNotNull())
            .groupBy(F.year("payment_date").cast("bigint").alias("year"), "film_id", "store_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("usd")))
    stores = wh.silver("stg_store")
    for model, key, column in (("stg_address", "address_id", "city_id"), ("stg_city", "city_id", "country_id"),
                               ("stg_country", "country_id", "country")):
        stores = lookup(stores, wh.silver(model), key, key, {column: column})
    films = lookup(wh.silver("stg_film"), wh.silver("stg_language"), "language_id", "language_id",
                   {"language_name": "language_name"})
    films = lookup(films, wh.film_primary_category(), "film_id", "film_id", {"category_id": "category_id"})
    films = lookup(films, wh.silver("stg_category"), "category_id", "category_id", {"category_name": "category_name"})
    labelled = lookup(paid, stores, "store_id", "store_id", {"country": "store_country"})
    labelled = lookup(labelled, films, "film_id", "film_id", {c: c for c in ("category_name", "language_name")})
    by_customer = labelled.groupBy(*CUBE_LABELS, "customer_id").agg(F.sum("n").alias("n"), F.sum("usd").alias("usd"))
    return cube_levels(by_customer)


def cube_levels(by_customer: DataFrame) -> DataFrame:
    """Payments (``n``), customers and revenue (``usd``) for each subset of the cube's labels, from sums by label and customer."""
    # A row becomes 16, so more tasks than usual share them.
    tasks = CUBE_TASKS * int(by_customer.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_LABELS) - 1)))
    shown = {c: F.col("_level").bitwiseAND(F.lit(1 << i)) != 0 for i, c in enumerate(CUBE_LABELS)}
    rows = by_customer.repartition(tasks, "customer_id").withColumn("_level", levels).select(
        "_level", *[F.when(shown[c], F.col(c)).alias(c) for c in CUBE_LABELS], "customer_id", "n", "usd")
    once = rows.groupBy("_level", *CUBE_LABELS, "customer_id").agg(F.sum("n").alias("n"), F.sum("usd").alias("usd"))
    return (once.groupBy("_level", *CUBE_LABELS)
            .agg(F.sum("n").alias("payment_count"), F.count("customer_id").alias("customers"),
                 F.coalesce(F.sum("usd"), F.lit(0)).cast(MONEY).alias("revenue_usd"))
            .select(F.concat_ws(",", *[F.when(shown[c], F.lit(c)) for c in CUBE_LABELS]).alias("level"), *CUBE_LABELS,
                    "payment_count", "customers", "revenue_usd"))


def customer_retention_cohorts(wh: Warehouse) -> DataFrame:
    """Of the customers who first rented in a month, how many rent again in each later month."""
    months = (wh.silver("stg_rental").where("customer_id is not null and rental_date is not null")
              .select("customer_id", month_start("rental_date").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = (months.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def revenue_by_home_store_then_and_now(wh: Warehouse) -> DataFrame:
    """Monthly revenue by customers' home store when they paid, and restated to their present one.

    Each payment meets its customer's version once; both stores travel with it
    until payments are added up by both, and only those sums are counted twice.
    """
    present = F.last("store_id").over(Window.partitionBy("customer_id").orderBy("effective_start_date")
                                      .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    versions = effective_intervals(wh.customer_history(), ["customer_id"]).withColumn("_present", present)
    paid = point_in_time_join(wh.silver("stg_payment").where(F.col("payment_date").isNotNull()), versions, "customer_id",
                              "customer_id", "payment_date", {"store_id": "_then", "_present": "_now"})
    sums = (paid.groupBy(month_start("payment_date").alias("month"), "_then", "_now")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("usd")))
    way = F.explode(F.array(F.struct(F.col("_then").alias("home_store_id"), F.lit(True).alias("then")),
                            F.struct(F.col("_now").alias("home_store_id"), F.lit(False).alias("then"))))
    ways = sums.select("month", "n", "usd", way.alias("way")).select("month", "n", "usd", "way.*")
    return ways.groupBy("month", "home_store_id").agg(*[
        F.sum(F.when(F.col("then") == then, F.col(value)).otherwise(0)).cast(kind).alias(f"{name}_{when}{unit}")
        for when, then in (("then", True), ("now", False))
        for value, name, unit, kind in (("n", "payments", "", "bigint"), ("usd", "revenue", "_usd", MONEY))])
