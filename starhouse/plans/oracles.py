"""Expected-result SQL for the warehouse's models and reports, for DuckDB.

Each ``sql/<name>.sql`` states what one model or report returns, written
over the bronze tables registered as views under their landing names
(``renter`` holds customers).  A query's SQL may name other models (for
example ``stg_payment`` or ``fact_currency_rate``); :func:`oracle_sql`
prepends those as common table expressions, in dependency order, so every
statement stands alone.  Tests compare each Spark job with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Models that other SQL may reference, in an order where each only uses earlier ones.
MODEL_ORDER = [
    "stg_payment", "stg_rental", "stg_customer", "stg_address", "stg_city", "stg_country", "stg_film",
    "stg_film_actor", "stg_film_category", "stg_inventory", "stg_staff", "stg_exchange_rate", "stg_store",
    "stg_category", "stg_language", "stg_actor",
    "fact_currency_rate", "snapshot_customer_history", "snapshot_staff_history", "dim_customer", "dim_staff",
    "payment_rollup_by_rental", "film_primary_category", "bridge_film_actor", "fact_rental", "fact_payment",
]


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _references(text: str) -> set[str]:
    return {m for m in MODEL_ORDER if re.search(rf"\b{m}\b", text)}


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def oracle_sql(name: str) -> str:
    """Self-contained SQL for ``name``, with the models it uses as CTEs."""
    body = _text(name)
    needed: set[str] = set()
    frontier = _references(body) - {name}
    while frontier:
        m = frontier.pop()
        if m in needed:
            continue
        needed.add(m)
        frontier |= _references(_text(m)) - needed - {m}
    ctes = [f"{m} AS (\n{_text(m)}\n)" for m in MODEL_ORDER if m in needed]
    if body.startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def all_oracles() -> dict[str, str]:
    return {name: oracle_sql(name) for name in available()}
