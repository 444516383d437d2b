"""Silver models: one typed row per key from each bronze table.

Each model is ``conform -> dedup_latest -> drop_null_keys`` driven by a spec:
which bronze table, which key, which column decides the latest row, and how
columns are renamed and typed.  Ties on the ordering column go to the row
greatest in the remaining output columns, NULL lowest, so the choice never
depends on file order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.values import MONEY
from starhouse.operators.cleaning import conform, dedup_latest, drop_null_keys


@dataclass(frozen=True)
class SilverSpec:
    name: str
    source: str
    keys: tuple[str, ...]
    order_by: str
    columns: tuple[tuple[str, str, str | None], ...]
    tie_breakers: tuple[str, ...] = field(default=())

    @property
    def output_columns(self) -> list[str]:
        return [target for _, target, _ in self.columns]


MONEY_TYPE = MONEY.simpleString()

SILVER_SPECS: dict[str, SilverSpec] = {s.name: s for s in [
    SilverSpec("stg_actor", "actor", ("actor_id",), "last_update",
               (("actor_id", "actor_id", None), ("first_name", "first_name", None),
                ("last_name", "last_name", None), ("last_update", "last_update", None)),
               ("first_name", "last_name")),
    SilverSpec("stg_address", "address", ("address_id",), "last_update",
               (("address_id", "address_id", None), ("address", "address", None),
                ("address2", "address2", None), ("district", "district", None),
                ("city_id", "city_id", None), ("postal_code", "postal_code", None),
                ("phone", "phone", None), ("last_update", "last_update", None)),
               ("address", "address2", "district", "city_id", "postal_code", "phone")),
    SilverSpec("stg_category", "category", ("category_id",), "last_update",
               (("category_id", "category_id", None), ("name", "category_name", None),
                ("last_update", "last_update", None)),
               ("category_name",)),
    SilverSpec("stg_city", "city", ("city_id",), "last_update",
               (("city_id", "city_id", None), ("city", "city", None),
                ("country_id", "country_id", None), ("last_update", "last_update", None)),
               ("city", "country_id")),
    SilverSpec("stg_country", "country", ("country_id",), "last_update",
               (("country_id", "country_id", None), ("country", "country", None),
                ("last_update", "last_update", None)),
               ("country",)),
    SilverSpec("stg_customer", "customer", ("customer_id",), "last_update",
               (("customer_id", "customer_id", None), ("store_id", "store_id", None),
                ("first_name", "first_name", None), ("last_name", "last_name", None),
                ("email", "email", None), ("address_id", "address_id", None),
                ("activebool", "is_active", None), ("create_date", "create_date", None),
                ("last_update", "last_update", None)),
               ("store_id", "first_name", "last_name", "email", "address_id", "is_active", "create_date")),
    SilverSpec("stg_exchange_rate", "exchange_rate", ("rate_date",), "loaded_at",
               (("rate_date", "rate_date", None), ("currency", "currency", None),
                ("rate", "rate", MONEY_TYPE), ("loaded_at", "loaded_at", None)),
               ("currency", "rate")),
    SilverSpec("stg_film", "film", ("film_id",), "last_update",
               (("film_id", "film_id", None), ("title", "title", None),
                ("description", "description", None), ("release_year", "release_year", None),
                ("language_id", "language_id", None),
                ("rental_duration", "allowed_rental_duration", None),
                ("rental_rate", "rental_rate", MONEY_TYPE), ("length", "length", None),
                ("replacement_cost", "replacement_cost", MONEY_TYPE), ("rating", "rating", None),
                ("last_update", "last_update", None)),
               ("title", "description", "release_year", "language_id", "allowed_rental_duration",
                "rental_rate", "length", "replacement_cost", "rating")),
    SilverSpec("stg_film_actor", "film_actor", ("film_id", "actor_id"), "last_update",
               (("film_id", "film_id", None), ("actor_id", "actor_id", None),
                ("last_update", "last_update", None))),
    SilverSpec("stg_film_category", "film_category", ("film_id", "category_id"), "last_update",
               (("film_id", "film_id", None), ("category_id", "category_id", None),
                ("last_update", "last_update", None))),
    SilverSpec("stg_inventory", "inventory", ("inventory_id",), "last_update",
               (("inventory_id", "inventory_id", None), ("film_id", "film_id", None),
                ("store_id", "store_id", None), ("last_update", "last_update", None)),
               ("film_id", "store_id")),
    SilverSpec("stg_language", "language", ("language_id",), "last_update",
               (("language_id", "language_id", None), ("name", "language_name", None),
                ("last_update", "last_update", None)),
               ("language_name",)),
    SilverSpec("stg_payment", "payment", ("payment_id",), "payment_date",
               (("payment_id", "payment_id", None), ("customer_id", "customer_id", None),
                ("staff_id", "staff_id", None), ("rental_id", "rental_id", None),
                ("amount", "amount", MONEY_TYPE), ("payment_date", "payment_date", None)),
               ("customer_id", "staff_id", "rental_id", "amount")),
    SilverSpec("stg_rental", "rental", ("rental_id",), "last_update",
               (("rental_id", "rental_id", None), ("inventory_id", "inventory_id", None),
                ("customer_id", "customer_id", None), ("staff_id", "staff_id", None),
                ("rental_date", "rental_date", None), ("return_date", "return_date", None),
                ("last_update", "last_update", None)),
               ("inventory_id", "customer_id", "staff_id", "rental_date", "return_date")),
    SilverSpec("stg_staff", "staff", ("staff_id",), "last_update",
               (("staff_id", "staff_id", None), ("first_name", "first_name", None),
                ("last_name", "last_name", None), ("email", "email", None),
                ("address_id", "address_id", None), ("store_id", "store_id", None),
                ("username", "username", None), ("active", "is_active", None),
                ("last_update", "last_update", None)),
               ("first_name", "last_name", "email", "address_id", "store_id", "username", "is_active")),
    SilverSpec("stg_store", "store", ("store_id",), "last_update",
               (("store_id", "store_id", None), ("manager_staff_id", "manager_staff_id", None),
                ("address_id", "address_id", None), ("last_update", "last_update", None)),
               ("manager_staff_id", "address_id")),
]}

# The silver models whose bronze sources are landed by the daily extracts.
LANDED_MODELS = ["stg_payment", "stg_rental", "stg_customer", "stg_address", "stg_city", "stg_country",
                 "stg_staff", "stg_film", "stg_film_actor", "stg_film_category", "stg_inventory",
                 "stg_exchange_rate"]


def build_silver(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """Apply one silver spec to its bronze table."""
    typed = conform(bronze, spec.columns)
    latest = dedup_latest(typed, spec.keys, [spec.order_by], spec.tie_breakers)
    return drop_null_keys(latest, spec.keys)


def silver_columns(spec: SilverSpec, bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of a silver model, without sorting and shuffling what cannot change them.

    Rows of a key that tie up to the last tie-breaker wanted have the same values in all columns wanted.
    """
    ties = list(spec.tie_breakers)
    while ties and ties[-1] not in columns:
        ties.pop()
    needed = {*spec.keys, spec.order_by, *ties}
    narrow = replace(spec, columns=tuple(c for c in spec.columns if c[1] in needed), tie_breakers=tuple(ties))
    return build_silver(narrow, bronze).select(*columns)


def silver_model(name: str, bronze: DataFrame) -> DataFrame:
    return build_silver(SILVER_SPECS[name], bronze)


# Stand-in bronze rows for lookup tables a landing area may lack.  Each keeps
# the declared bronze columns, with names unknown (NULL) and the update time
# taken as the latest among the rows that mention the id.

def actor_rows_from_links(film_actor: DataFrame) -> DataFrame:
    """Actors known only through film-actor links."""
    return (film_actor.where(F.col("actor_id").isNotNull()).groupBy("actor_id")
            .agg(F.max("last_update").alias("last_update"))
            .select("actor_id", F.lit(None).cast("string").alias("first_name"),
                    F.lit(None).cast("string").alias("last_name"), "last_update"))


def category_rows_from_links(film_category: DataFrame) -> DataFrame:
    """Categories known only through film-category links."""
    return (film_category.where(F.col("category_id").isNotNull()).groupBy("category_id")
            .agg(F.max("last_update").alias("last_update"))
            .select("category_id", F.lit(None).cast("string").alias("name"), "last_update"))


def language_rows_from_films(film: DataFrame) -> DataFrame:
    """Languages known only through the films that use them."""
    return (film.where(F.col("language_id").isNotNull()).groupBy("language_id")
            .agg(F.max("last_update").alias("last_update"))
            .select("language_id", F.lit(None).cast("string").alias("name"), "last_update"))


def store_rows_from_staff(stg_staff: DataFrame) -> DataFrame:
    """Stores known only through their staff.

    The manager is the store's lowest active staff id (the lowest id at all
    when nobody is active), and the store's address is the manager's.
    """
    ranked = (stg_staff.where(F.col("store_id").isNotNull())
              .groupBy("store_id")
              .agg(F.min(F.when(F.col("is_active"), F.col("staff_id"))).alias("active_manager"),
                   F.min("staff_id").alias("any_manager"),
                   F.max("last_update").alias("last_update")))
    managers = ranked.select("store_id", F.coalesce("active_manager", "any_manager").alias("manager_staff_id"),
                             "last_update")
    addresses = stg_staff.select(F.col("staff_id").alias("manager_staff_id"), "address_id")
    return (managers.join(addresses, "manager_staff_id", "left")
            .select("store_id", "manager_staff_id", "address_id", "last_update"))
