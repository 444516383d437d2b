"""The rental warehouse's gold models, built from bronze through silver.

``Warehouse`` holds the bronze source and the run's clock (``as_of``) and
builds each model once per instance, lazily: nothing runs until a model is
written or collected, so Catalyst plans every model end to end, pruning
columns and pushing filters down to the bronze scans.

Dependency order: silver -> customer and staff histories -> dimensions,
bridge and rate periods -> rental and payment facts.  Neither fact reads the
other; both read silver payments and the two Type 2 dimensions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from starhouse.functions.dates import date_key, date_names, date_parts, days_between, month_start
from starhouse.functions.keys import date_key_text, surrogate_key, timestamp_key_text
from starhouse.functions.values import MONEY, audit_columns, convert_amount, full_name
from starhouse.operators.cleaning import conform
from starhouse.operators.incremental import date_window, since_high_water
from starhouse.operators.modeling import (
    attach_rollup, bridge_weights, flatten_geography, lookup, primary_member, rollup_children,
)
from starhouse.operators.temporal import (
    date_spine, effective_intervals, point_in_time_join, range_join, validity_ranges, versions_from_updates,
)
from starhouse.plans.silver import (
    SILVER_SPECS, actor_rows_from_links, build_silver, category_rows_from_links, language_rows_from_films,
    silver_columns, store_rows_from_staff,
)
from starhouse.session import stored
from starhouse.sources.bronze import BronzeSource

# Default run clock and calendar range.
DEFAULT_AS_OF = "2026-07-02 00:00:00"
CALENDAR_START = "2005-01-01"
CALENDAR_END = "2030-12-31"

# The two currencies of the warehouse: code and display name.
CURRENCIES = [("USD", "US Dollar"), ("IDR", "Indonesian Rupiah")]
REPORTING_CURRENCY = "USD"
CONVERSION_CURRENCY = "IDR"

CUSTOMER_TRACKED = ["store_id", "first_name", "last_name", "email", "address_id", "is_active", "create_date"]
STAFF_TRACKED = ["first_name", "last_name", "email", "address_id", "store_id", "username", "is_active"]


class Warehouse:
    """Builds silver and gold models from one bronze source and one clock."""

    def __init__(self, spark: SparkSession, bronze: BronzeSource, as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.bronze = bronze
        self.as_of = as_of
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def with_as_of(self, as_of: str) -> "Warehouse":
        """The same bronze and silver, with another run clock for gold stamps."""
        other = Warehouse(self.spark, self.bronze, as_of)
        other._memo = {k: v for k, v in self._memo.items() if k.startswith("stg_") or k.endswith(("_history", "_versions"))}
        return other

    def with_silver(self, **models: DataFrame) -> "Warehouse":
        """The same warehouse with some silver models given, such as the rows that one batch needs.

        Versions and rate periods are built here, if they are not yet, and shared.
        """
        for entity in ("customer", "staff"):
            self.versions(entity)
        other = self.with_as_of(self.as_of)
        if "stg_exchange_rate" not in models:
            other._memo["fact_currency_rate"] = self.fact_currency_rate()
        other._memo.update(models)
        return other

    # ---- silver ---------------------------------------------------------------

    def bronze_table(self, table: str) -> DataFrame:
        """A bronze table, or stand-in rows derived from others when not landed."""
        if self.bronze.has(table):
            return self.bronze.table(table)
        if table == "actor":
            return actor_rows_from_links(self.bronze.table("film_actor"))
        if table == "category":
            return category_rows_from_links(self.bronze.table("film_category"))
        if table == "language":
            return language_rows_from_films(self.bronze.table("film"))
        if table == "store":
            return store_rows_from_staff(self.silver("stg_staff"))
        raise FileNotFoundError(f"bronze table {table!r} is not landed")

    def silver(self, name: str) -> DataFrame:
        spec = SILVER_SPECS[name]
        return self._once(name, lambda: build_silver(spec, self.bronze_table(spec.source)))

    def silver_values(self, name: str, *columns: str) -> DataFrame:
        """Some columns of a silver model, which is not built whole for them if it is not there yet."""
        if name in self._memo:
            return self._memo[name].select(*columns)
        spec = SILVER_SPECS[name]
        return silver_columns(spec, self.bronze_table(spec.source), columns)

    # ---- history --------------------------------------------------------------

    def customer_history(self) -> DataFrame:
        """One row per customer version, opened when ``last_update`` advances."""
        def build():
            spec = SILVER_SPECS["stg_customer"]
            rows = conform(self.bronze.table("customer"), spec.columns)
            return versions_from_updates(rows, ["customer_id"], "last_update", CUSTOMER_TRACKED)
        return self._once("customer_history", build)

    def staff_history(self) -> DataFrame:
        """One row per staff version, without password or picture."""
        def build():
            spec = SILVER_SPECS["stg_staff"]
            rows = conform(self.bronze.table("staff"), spec.columns)
            return versions_from_updates(rows, ["staff_id"], "last_update", STAFF_TRACKED)
        return self._once("staff_history", build)

    def versions(self, entity: str) -> DataFrame:
        """Surrogate key and validity of every ``customer`` or ``staff`` version.

        This is all that facts need of the dimension.  It is stored once, and so
        is shuffled anew by each join: adaptive execution splits a hot
        customer's partition only when both sides of a join are fresh shuffles.
        """
        def build():
            key = f"{entity}_id"
            spans = effective_intervals(getattr(self, f"{entity}_history")(), [key])
            return stored(spans.select(
                surrogate_key(key, timestamp_key_text("effective_start_date")).alias(f"{entity}_sk"), key,
                "effective_start_date", "effective_end_date"), f"{entity}-versions")
        return self._once(f"{entity}_versions", build)

    # ---- dimensions -----------------------------------------------------------

    def dim_date(self, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
        d = F.col("date")
        parts, names = date_parts(d), date_names(d)
        return date_spine(self.spark, start, end, "day").select(
            date_key(d).alias("date_id"), d, parts["day"].alias("day"), parts["month"].alias("month"),
            parts["year"].alias("year"), names["day_name"].alias("day_name"),
            names["month_name"].alias("month_name"), parts["quarter"].alias("quarter"),
            parts["day_of_week"].alias("day_of_week"), parts["is_weekend"].alias("is_weekend"),
            F.lit(False).alias("is_holiday"), month_start(d).alias("month_start_date"))

    def dim_currency(self) -> DataFrame:
        rows = self.spark.createDataFrame(CURRENCIES, "currency_code string, currency_name string")
        return rows.select(surrogate_key("currency_code").alias("currency_sk"), "currency_code", "currency_name")

    def _geography(self, df: DataFrame, address_columns: dict[str, str]) -> DataFrame:
        return flatten_geography(df, self.silver("stg_address"), self.silver("stg_city"),
                                 self.silver("stg_country"), address_columns)

    def dim_customer(self) -> DataFrame:
        """Type 2 customers: backdated first start, open end at 9999, current geography."""
        def build():
            hist = effective_intervals(self.customer_history(), ["customer_id"])
            geo = self._geography(hist, {"address": "address", "phone": "phone", "district": "district",
                                         "postal_code": "postal_code"})
            return geo.select(
                surrogate_key("customer_id", timestamp_key_text("effective_start_date")).alias("customer_sk"),
                "customer_id", "store_id", "first_name", "last_name",
                full_name("first_name", "last_name").alias("full_name"), "email", "address", "phone",
                "district", "postal_code", "city", "country", "create_date", "is_active",
                "effective_start_date", "effective_end_date", "is_current", "last_update",
                *[c.alias(n) for n, c in audit_columns(self.as_of, updated=True).items()])
        return self._once("dim_customer", build)

    def dim_staff(self) -> DataFrame:
        """Type 2 staff, keyed like customers; secrets never reach it."""
        def build():
            hist = effective_intervals(self.staff_history(), ["staff_id"])
            geo = self._geography(hist, {"address": "address"})
            return geo.select(
                surrogate_key("staff_id", timestamp_key_text("effective_start_date")).alias("staff_sk"),
                "staff_id", "first_name", "last_name", full_name("first_name", "last_name").alias("full_name"),
                "email", "username", "store_id", "address", "city", "country", "is_active",
                "effective_start_date", "effective_end_date", "is_current", "last_update",
                *[c.alias(n) for n, c in audit_columns(self.as_of, updated=True).items()])
        return self._once("dim_staff", build)

    def dim_actor(self) -> DataFrame:
        a = self.silver("stg_actor")
        return a.select(surrogate_key("actor_id").alias("actor_sk"), "actor_id", "first_name", "last_name",
                        full_name("first_name", "last_name").alias("full_name"), "last_update")

    def film_primary_category(self) -> DataFrame:
        """One row per film: its lowest category id and how many it has."""
        return primary_member(self.silver("stg_film"), self.silver("stg_film_category"),
                              "film_id", "category_id", count_col="category_count")

    def dim_film(self) -> DataFrame:
        """One film with its language name and lowest-id category name."""
        film = self.silver("stg_film")
        primary = primary_member(film, self.silver("stg_film_category"), "film_id", "category_id")
        out = film.join(primary, "film_id", "left")
        out = lookup(out, self.silver("stg_language"), "language_id", "language_id",
                     {"language_name": "language_name"})
        out = lookup(out, self.silver("stg_category"), "category_id", "category_id",
                     {"category_name": "category_name"})
        return out.select(surrogate_key("film_id").alias("film_sk"), "film_id", "title", "description",
                          "release_year", "language_name", "category_name", "allowed_rental_duration",
                          "rental_rate", "length", "replacement_cost", "rating", "last_update",
                          "language_id", "category_id")

    def dim_store(self) -> DataFrame:
        """One store with its manager's current name and flattened address."""
        store = self.silver("stg_store")
        staff = self.silver("stg_staff").select(
            "staff_id", full_name("first_name", "last_name").alias("manager_name"))
        out = lookup(store, staff, "manager_staff_id", "staff_id", {"manager_name": "manager_name"})
        out = self._geography(out, {"address": "address", "district": "district",
                                    "postal_code": "postal_code", "phone": "phone"})
        return out.select(surrogate_key("store_id").alias("store_sk"), "store_id", "manager_staff_id",
                          "manager_name", "address", "district", "postal_code", "phone", "city", "country",
                          "last_update")

    def bridge_film_actor(self) -> DataFrame:
        """Weighted film-actor bridge: ``weight = 1 / actors of the film``."""
        pairs = self.silver("stg_film_actor").select("film_id", "actor_id")
        weighted = bridge_weights(pairs, "film_id", count_col="actor_count")
        return weighted.select(surrogate_key("film_id").alias("film_sk"), surrogate_key("actor_id").alias("actor_sk"),
                               "film_id", "actor_id", "actor_count", "weight")

    def fact_currency_rate(self) -> DataFrame:
        """Rate periods: gapless closed date ranges per currency."""
        def build():
            points = self.silver("stg_exchange_rate")
            ranged = validity_ranges(points, ["currency"], "rate_date")
            currency = F.broadcast(self.dim_currency().select("currency_sk", "currency_code"))
            out = ranged.join(currency, ranged["currency"].eqNullSafe(currency["currency_code"]), "left")
            return out.select(
                surrogate_key(ranged["currency"], date_key_text("effective_start_date")).alias("currency_rate_sk"),
                "currency_sk", ranged["currency"].alias("currency_code"), F.col("rate").alias("rate_value"),
                "rate_date", "effective_start_date", "effective_end_date", "is_current", "loaded_at")
        return self._once("fact_currency_rate", build)

    def conversion_periods(self, currency: str = CONVERSION_CURRENCY) -> DataFrame:
        return self.fact_currency_rate().where(F.col("currency_code") == currency)

    # ---- facts ----------------------------------------------------------------

    def payment_rollup_by_rental(self) -> DataFrame:
        """Per rental id: paid flag, payment count and total, from all payments."""
        roll = rollup_children(self.silver("stg_payment"), "rental_id", "payment_count", "total_paid_usd",
                               "amount", flag_col="is_paid")
        return roll.select("rental_id", "is_paid", "payment_count", "total_paid_usd")

    def _versions(self, fact: DataFrame, ts: str) -> DataFrame:
        """Add the start of the customer's and the staff member's version in force, from which its key follows."""
        for entity in ("customer", "staff"):
            fact = point_in_time_join(fact, self.versions(entity), f"{entity}_id", f"{entity}_id", ts,
                                      {"effective_start_date": f"__{entity}_from"})
        return fact

    @staticmethod
    def _version_key(entity: str) -> Column:
        start = F.col(f"__{entity}_from")
        return F.when(start.isNotNull(), surrogate_key(f"{entity}_id", timestamp_key_text(start))).alias(f"{entity}_sk")

    def payments_with_copy(self, payments: DataFrame) -> DataFrame:
        """Payments with the ``film_id`` and ``store_id`` of the rented copy, NULL where there is none."""
        out = lookup(payments, self.silver_values("stg_rental", "rental_id", "inventory_id"), "rental_id", "rental_id",
                     {"inventory_id": "__inventory_id"}, spread_by="payment_id")
        out = lookup(out, self.silver("stg_inventory"), "__inventory_id", "inventory_id",
                     {"film_id": "film_id", "store_id": "store_id"}, spread_by="payment_id")
        return out.drop("__inventory_id")

    def fact_rental(self, window: tuple[str, str] | None = None, mark=None,
                    deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Rental fact: rentals of known copies, with versions, dates and payments.

        ``window`` (start, end) or a high-water ``mark`` restricts the batch by
        rental date; the payment rollup always covers all payments.  ``deal``
        (a stored table's) arranges the rows before their hashed keys are added.
        """
        rows = self.fact_rental_rows(window, mark)
        return self.complete_fact_rental(deal(rows) if deal else rows)

    def fact_rental_rows(self, window: tuple[str, str] | None = None, mark=None) -> DataFrame:
        """The rental fact's own values, without the columns that follow from them."""
        rental = self.silver("stg_rental")
        if window is not None:
            rental = date_window(rental, "rental_date", *window)
        elif mark is not None:
            rental = since_high_water(rental, "rental_date", mark)
        inventory = self.silver("stg_inventory").select("inventory_id", "film_id", "store_id")
        # Clean rentals already lie by their id, so payments come first: rows then need not return to that order.
        # Only the day of the return is kept.
        paid = attach_rollup(rental.withColumn("return_date", F.to_date("return_date")), self.payment_rollup_by_rental(), "rental_id",
                             {"is_paid": False, "payment_count": 0, "total_paid_usd": 0})
        known = paid.join(inventory, "inventory_id", "inner")
        return self._versions(known, "rental_date").select(
            "rental_id", "customer_id", "__customer_from", "staff_id", "__staff_from", "film_id", "store_id", "inventory_id",
            F.to_date("rental_date").alias("rental_date"), "return_date", "is_paid",
            "payment_count", "total_paid_usd", "last_update")

    def complete_fact_rental(self, rows: DataFrame) -> DataFrame:
        """Add the keys, durations and audit columns to :meth:`fact_rental_rows`."""
        return rows.select(
            surrogate_key("rental_id").alias("rental_sk"), "rental_id", self._version_key("customer"), "customer_id",
            self._version_key("staff"),
            "staff_id", "film_id", "store_id", "inventory_id", date_key("rental_date").alias("rental_date_id"),
            date_key("return_date").alias("return_date_id"), "rental_date", "return_date",
            days_between("return_date", "rental_date").alias("actual_rental_duration"),
            F.col("return_date").isNotNull().alias("is_returned"), "is_paid", "payment_count", "total_paid_usd",
            "last_update", *[c.alias(n) for n, c in audit_columns(self.as_of).items()])

    def fact_payment(self, window: tuple[str, str] | None = None, mark=None,
                     payments: DataFrame | None = None,
                     deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Payment fact: film and store via the rental, versions, IDR conversion.

        ``payments`` (silver-shaped rows) replaces silver payments, e.g. the
        current rows of the keys a stream batch touched.  ``deal`` is as for rentals.
        """
        rows = self.fact_payment_rows(window, mark, payments)
        return self.complete_fact_payment(deal(rows) if deal else rows)

    def fact_payment_rows(self, window: tuple[str, str] | None = None, mark=None,
                          payments: DataFrame | None = None) -> DataFrame:
        """The payment fact's own values, without the columns that follow from them."""
        pay = self.silver("stg_payment") if payments is None else payments
        if window is not None:
            pay = date_window(pay, "payment_date", *window)
        elif mark is not None:
            pay = since_high_water(pay, "payment_date", mark)
        ctx = range_join(self.payments_with_copy(pay), self.conversion_periods(), "payment_date", {"rate_value": "amount_idr_rate"})
        return self._versions(ctx, "payment_date").select(
            "payment_id", "customer_id", "__customer_from", "staff_id", "__staff_from", "film_id", "store_id", "rental_id",
            F.to_date("payment_date").alias("payment_date"), "amount", "amount_idr_rate")

    def complete_fact_payment(self, rows: DataFrame) -> DataFrame:
        """Add the keys, rupiah amount and audit columns to :meth:`fact_payment_rows`."""
        usd_key = surrogate_key(F.lit(REPORTING_CURRENCY))
        return rows.select(
            surrogate_key("payment_id").alias("payment_sk"), "payment_id", self._version_key("customer"), "customer_id",
            self._version_key("staff"), "staff_id", "film_id", "store_id", "rental_id", usd_key.alias("currency_sk"),
            date_key("payment_date").alias("payment_date_id"), "payment_date",
            F.col("amount").alias("amount_usd"), F.col("amount_idr_rate").cast(MONEY).alias("amount_idr_rate"),
            convert_amount("amount", "amount_idr_rate").alias("amount_idr"),
            F.col("amount_idr_rate").isNotNull().alias("has_rate"),
            F.col("rental_id").isNotNull().alias("has_rental"),
            *[c.alias(n) for n, c in audit_columns(self.as_of).items()])


__all__ = ["Warehouse", "DEFAULT_AS_OF", "CURRENCIES"]
