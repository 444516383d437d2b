"""The warehouse's declared test suite, over silver and gold models.

Every function takes a mapping of model name to DataFrame, so the same
checks run over lazily built models or over the tables a run has written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.keys import key_text
from starhouse.operators.quality import (
    FILM_RATINGS, check_accepted_values, check_between, check_freshness, check_grain, check_no_overlap,
    check_one_current, check_rate_coverage, check_relationship, check_unique, check_unique_combination,
    check_unique_text, count_rows, row_check_counts,
)
from starhouse.plans.silver import LANDED_MODELS, SILVER_SPECS
from starhouse.session import stored

# Instant at which source freshness is evaluated, and its limits in days.
FRESHNESS_AS_OF = "2026-08-15 00:00:00"
FRESHNESS_WARN_DAYS = 30
FRESHNESS_ERROR_DAYS = 90

# Declared not-null columns of silver models beyond their keys.
SILVER_NOT_NULL = {
    "stg_rental": ["inventory_id", "customer_id"],
    "stg_payment": ["customer_id", "amount"],
    "stg_inventory": ["film_id", "store_id"],
    "stg_exchange_rate": ["rate"],
}

# Relationships between gold models: (child, column, parent, parent column).
GOLD_RELATIONSHIPS = [
    ("fact_currency_rate", "currency_sk", "dim_currency", "currency_sk"),
    ("fact_payment", "currency_sk", "dim_currency", "currency_sk"),
    ("fact_rental", "customer_sk", "dim_customer", "customer_sk"),
    ("fact_payment", "customer_sk", "dim_customer", "customer_sk"),
    ("fact_rental", "rental_date_id", "dim_date", "date_id"),
    ("fact_payment", "payment_date_id", "dim_date", "date_id"),
]

# Gold models with a row for each transaction.
FACTS = ("fact_rental", "fact_payment")

# Surrogate keys of gold models, each checked for NULLs and repeats.
GOLD_SURROGATE_KEYS = {
    "dim_date": "date_id", "dim_currency": "currency_sk", "dim_customer": "customer_sk",
    "dim_staff": "staff_sk", "fact_currency_rate": "currency_rate_sk", "fact_rental": "rental_sk",
    "fact_payment": "payment_sk",
}

# Declared tests that the quality report leaves out: columns that must hold a value,
GOLD_REQUIRED = {
    "dim_film": ["film_sk", "film_id"], "dim_store": ["store_sk", "store_id"], "dim_actor": ["actor_sk", "actor_id"],
    "dim_date": ["date"], "dim_currency": ["currency_code"],
    "dim_customer": ["customer_id", "effective_start_date", "effective_end_date"],
    "dim_staff": ["staff_id", "effective_start_date", "effective_end_date"],
    "fact_currency_rate": ["currency_sk", "rate_value", "effective_start_date", "effective_end_date"],
    "bridge_film_actor": ["film_sk", "actor_sk"],
    "fact_rental": ["rental_id", "customer_id", "film_id", "store_id", "rental_date_id", "is_paid", "is_returned"],
    "fact_payment": ["payment_id", "customer_id", "payment_date_id", "currency_sk", "amount_usd", "amount_idr"],
}
# columns whose values may not repeat,
GOLD_DISTINCT = {
    "dim_film": ["film_sk", "film_id"], "dim_store": ["store_sk", "store_id"], "dim_actor": ["actor_sk", "actor_id"],
    "dim_date": ["date"], "dim_currency": ["currency_code"], "fact_rental": ["rental_id"],
    "fact_payment": ["payment_id"],
}
# and columns whose values the named dimension must have in its column of that name.
GOLD_LINKS = [
    ("fact_rental", "film_id", "dim_film"), ("fact_rental", "store_id", "dim_store"),
    ("bridge_film_actor", "film_sk", "dim_film"), ("bridge_film_actor", "actor_sk", "dim_actor"),
]


def _key_text(keys: list[str]) -> F.Column:
    parts = [F.coalesce(key_text(k), F.lit("NULL")) for k in keys]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def silver_key_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Not-null and uniqueness of every landed silver model's key.

    One aggregation per model: keys are counted once and each group yields
    the checks it violates (a repeated pair holding a NULL violates both).
    """
    out = None
    for name in LANDED_MODELS:
        keys = list(SILVER_SPECS[name].keys)
        grouped = models[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        repeated = F.col("rows") > 1
        if len(keys) == 1:
            checks_hit = F.array(F.when(any_null, F.lit("not_null")), F.when(~any_null & repeated, F.lit("unique")))
        else:
            checks_hit = F.array(F.when(repeated, F.lit("unique_combination")), F.when(any_null, F.lit("not_null")))
        v = (grouped.where(any_null | repeated)
             .select(F.lit(name).alias("model"), F.explode(F.filter(checks_hit, lambda c: c.isNotNull())).alias("check"),
                     _key_text(keys).alias("key_text"), "rows"))
        out = v if out is None else out.unionByName(v)
    return out


def silver_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """Declared not-null columns: one row per (model, column, key) violated.

    Each model is scanned once: the violated column names of a row are
    gathered into an array and exploded.
    """
    out = None
    for name, cols in SILVER_NOT_NULL.items():
        key = SILVER_SPECS[name].keys[0]
        df = models[name]
        violated = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        rows = (df.select(key_text(key).alias("key"), violated.alias("__cols"))
                .where(F.size("__cols") > 0)
                .select(F.lit(name).alias("model"), F.explode("__cols").alias("column_name"), "key"))
        out = rows if out is None else out.unionByName(rows)
    return out


def film_rating_values(models: Mapping[str, DataFrame]) -> DataFrame:
    return check_accepted_values(models["stg_film"], "rating", FILM_RATINGS).select("film_id", "rating")


def gold_relationships(models: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign key values without a parent.  Every child and parent table is read once for all its relationships."""
    def keys(table: str, columns: dict[str, str]) -> DataFrame:
        pairs = [F.struct(F.lit(name).alias("relationship"), F.col(c).cast("string").alias("value"))
                 for name, c in columns.items()]
        return models[table].select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())

    children: dict[str, dict[str, str]] = {}
    parents: dict[str, dict[str, str]] = {}
    for child, col, parent, pk in GOLD_RELATIONSHIPS:
        children.setdefault(child, {})[f"{child}.{col}"] = col
        parents.setdefault(parent, {})[f"{child}.{col}"] = pk
    held = reduce(DataFrame.unionByName, [keys(*item) for item in children.items()])
    known = reduce(DataFrame.unionByName, [keys(*item) for item in parents.items()])
    return (held.groupBy("relationship", "value").agg(F.count(F.lit(1)).alias("rows"))
            .join(known, ["relationship", "value"], "left_anti"))


def gold_declared_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Declared gold tests beyond those of :func:`quality_report`, one row each, passed ones too.

    ``failures`` counts repeated values (unique), rows with NULL (not_null) or
    rows whose value has no parent (relationships).  Each fact is built once,
    with the tested columns only.
    """
    facts = {name: stored(models[name].select(*GOLD_REQUIRED[name]), f"{name}-tested")
             for name in ("fact_rental", "fact_payment")}

    def table(name: str) -> DataFrame:
        return facts[name] if name in facts else models[name]

    def named(counts: DataFrame, test: str) -> DataFrame:
        return counts.select("model", F.col("check").alias("column_name"), F.lit(test).alias("test"), "failures")

    parts = [named(row_check_counts(table(name), name, {c: F.col(c).isNull() for c in columns}), "not_null")
             for name, columns in GOLD_REQUIRED.items()]
    parts += [named(count_rows(check_unique(table(name), c), name, c), "unique")
              for name, columns in GOLD_DISTINCT.items() for c in columns]
    pairs = check_unique_combination(table("bridge_film_actor").dropna(subset=["film_id", "actor_id"]),
                                     ["film_id", "actor_id"])
    parts.append(named(count_rows(pairs, "bridge_film_actor", "film_id,actor_id"), "unique"))
    for child, column, parent in GOLD_LINKS:
        orphans = check_relationship(table(child), column, table(parent), column)
        parts.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")).select(
            F.lit(child).alias("model"), F.lit(column).alias("column_name"), F.lit("relationships").alias("test"),
            "failures"))
    return reduce(DataFrame.unionByName, parts)


def payment_amount_nonnegative(models: Mapping[str, DataFrame]) -> DataFrame:
    return check_between(models["fact_payment"], "amount_usd", low=0).select("payment_id", "amount_usd")


def payment_rate_coverage(models: Mapping[str, DataFrame]) -> DataFrame:
    return check_rate_coverage(models["fact_payment"]).select("payment_id", "payment_date", "amount_usd")


def fact_rental_grain(models: Mapping[str, DataFrame]) -> DataFrame:
    return check_grain(models["fact_rental"], "rental_id")


def one_current_customer_version(models: Mapping[str, DataFrame]) -> DataFrame:
    return check_one_current(models["dim_customer"], "customer_id")


def customer_version_overlap(models: Mapping[str, DataFrame], bounds=("closed", "half_open")) -> DataFrame:
    dim = models["dim_customer"].select("customer_id", "effective_start_date", "effective_end_date")
    out = None
    for b in bounds:
        v = check_no_overlap(dim, "customer_id", b).select(
            F.lit(b).alias("bounds"), "customer_id", "effective_start_date", "effective_end_date", "next_start_date")
        out = v if out is None else out.unionByName(v)
    return out


def rental_freshness(bronze_rental: DataFrame, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    return check_freshness(bronze_rental, "last_update", FRESHNESS_WARN_DAYS, FRESHNESS_ERROR_DAYS, as_of)


def quality_report(models: Mapping[str, DataFrame], bronze_rental: DataFrame,
                   freshness_as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Every declared check as ``(model, check, failures, severity)``.

    Row-level checks of one table share one aggregate pass; checks that
    group (uniqueness, relationships, grain, versions) each count the rows
    their own check returns.  Checks with zero failures are listed too.
    """
    parts: list[DataFrame] = []

    # Keys of silver models.
    for name in LANDED_MODELS:
        keys = list(SILVER_SPECS[name].keys)
        df = models[name].select(*keys)
        row_checks = {f"not_null:{k}": F.col(k).isNull() for k in keys}
        for col in SILVER_NOT_NULL.get(name, []):
            row_checks[f"not_null:{col}"] = F.col(col).isNull()
        if name == "stg_film":
            row_checks["accepted_values:rating"] = (F.col("rating").isNotNull()
                                                    & ~F.col("rating").isin(FILM_RATINGS))
        needed = sorted({*keys, *SILVER_NOT_NULL.get(name, []), *(["rating"] if name == "stg_film" else [])})
        parts.append(row_check_counts(models[name].select(*needed), name, row_checks))
        if len(keys) == 1:
            dup = df.where(F.col(keys[0]).isNotNull()).groupBy(*keys).count().where(F.col("count") > 1)
            parts.append(count_rows(dup, name, f"unique:{keys[0]}"))
        else:
            dup = df.groupBy(*keys).count().where(F.col("count") > 1)
            parts.append(count_rows(dup, name, "unique_combination:" + ",".join(keys)))

    # Gold row-level checks, one pass per table.
    fp = models["fact_payment"]
    parts.append(row_check_counts(fp, "fact_payment", {
        "not_null:payment_sk": F.col("payment_sk").isNull(),
        "accepted_range:amount_usd": F.col("amount_usd") < 0,
        "rate_coverage": F.col("amount_idr_rate").isNull(),
    }))
    parts.append(count_rows(check_grain(models["fact_rental"], "rental_id"), "fact_rental", "grain:rental_id"))
    bridge = models["bridge_film_actor"].select("film_sk", "actor_sk")
    parts.append(row_check_counts(bridge, "bridge_film_actor", {f"not_null:{c}": F.col(c).isNull() for c in bridge.columns}))
    parts.append(count_rows(check_unique_combination(bridge, bridge.columns), "bridge_film_actor",
                            "unique_combination:film_sk,actor_sk"))
    for model, key in GOLD_SURROGATE_KEYS.items():
        if model != "fact_payment":
            parts.append(row_check_counts(models[model].select(key), model, {f"not_null:{key}": F.col(key).isNull()}))
        parts.append(count_rows(check_unique_text(models[model], key) if model in FACTS else check_unique(models[model], key),
                                model, f"unique:{key}"))
    for child, col, parent, pk in GOLD_RELATIONSHIPS:
        v = check_relationship(models[child].select(col), col, models[parent], pk)
        parts.append(count_rows(v, child, f"relationships:{col}"))
    dim = models["dim_customer"]
    parts.append(count_rows(check_one_current(dim, "customer_id"), "dim_customer", "one_current_version"))
    parts.append(count_rows(check_no_overlap(dim, "customer_id", "half_open"), "dim_customer",
                            "no_overlap:half_open"))

    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.withColumn("severity", F.lit("error"))
    fresh = rental_freshness(bronze_rental, freshness_as_of).select(
        F.lit("rental").alias("model"), F.lit("freshness:last_update").alias("check"),
        F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint").alias("failures"),
        F.when(F.col("status") == "warn", "warn").otherwise("error").alias("severity"))
    return report.withColumn("failures", F.col("failures").cast("bigint")).unionByName(fresh)
