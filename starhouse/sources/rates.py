"""Exchange-rate sources: saved API responses, CSV exports and the rate table upsert.

Rate services answer either one day at a time (``{"date": D, "rates":
{ccy: rate}}``) or for a date range (``{"rates": {date: {ccy: rate}}}``).
Saved responses are parsed with ``from_json`` against a declared schema and
flattened with ``explode``, so malformed bodies become no rows instead of
failing the job, and every step runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from starhouse.tables import StoredTable

# Rates as stored in the source rate table.
SOURCE_RATE = DecimalType(12, 4)
SERIES_SCHEMA = "rates map<string, map<string, decimal(38,9)>>"
DAILY_SCHEMA = "date string, rates map<string, decimal(38,9)>"


def flatten_rate_series(responses: DataFrame, currency: str, body: str = "body") -> DataFrame:
    """Date-range responses -> ``(rate_date, currency, rate)``, one row per
    date whose member holds ``currency``; dates without it are skipped and a
    response without ``rates`` gives nothing."""
    parsed = responses.select(F.from_json(F.col(body), SERIES_SCHEMA).alias("p"))
    days = parsed.select(F.explode(F.col("p.rates")).alias("day", "quotes"))
    held = days.where(F.col("quotes").isNotNull() & F.map_contains_key("quotes", F.lit(currency)))
    return held.select(F.to_date("day").alias("rate_date"), F.lit(currency).alias("currency"),
                       F.element_at("quotes", F.lit(currency)).cast(DecimalType(38, 9)).alias("rate"))


def parse_rate_points(responses: DataFrame, currency: str, requested: str = "requested_date",
                      body: str = "body") -> DataFrame:
    """One-day responses -> ``(rate_date, actual_rate_date, currency, rate)``.

    ``rate_date`` is the date asked for; ``actual_rate_date`` is the date the
    service answered with, or the requested date when it gave none.
    Responses lacking the currency (or unparseable) give no row.
    """
    parsed = responses.select(F.col(requested).cast(DateType()).alias("rate_date"),
                              F.from_json(F.col(body), DAILY_SCHEMA).alias("p"))
    rate = F.try_element_at(F.col("p.rates"), F.lit(currency))
    return (parsed.where(rate.isNotNull())
            .select("rate_date", F.coalesce(F.to_date("p.date"), F.col("rate_date")).alias("actual_rate_date"),
                    F.lit(currency).alias("currency"), rate.cast(SOURCE_RATE).alias("rate")))


def order_rates(df: DataFrame) -> DataFrame:
    """Ascending date order, applied only at a sink."""
    return df.orderBy("rate_date")


def export_rates_csv(df: DataFrame, path: str, layout: str = "points", base: str = "USD") -> bool:
    """Write rates as CSV with a header; an empty input writes nothing.

    ``points`` keeps ``rate_date, actual_rate_date, currency, rate``;
    ``pairs`` writes ``Date, Currency From, Currency To, Exchange Rate``.
    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    if layout == "points":
        out = df.select("rate_date", "actual_rate_date", "currency", "rate")
    elif layout == "pairs":
        out = df.select(F.col("rate_date").alias("Date"), F.lit(base).alias("Currency From"),
                        F.col("currency").alias("Currency To"), F.col("rate").alias("Exchange Rate"))
    else:
        raise ValueError("layout must be 'points' or 'pairs'")
    ordered = order_rates(out) if layout == "points" else out.orderBy("Date")
    ordered.write.mode("overwrite").option("header", True).csv(path)
    return True


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(
        "rate_date date, actual_rate_date date, currency string, rate decimal(12,4)").csv(path)


def upsert_rates(target: DataFrame, batch: DataFrame, as_of: str, keys=("rate_date",)) -> DataFrame:
    """Merge a batch of rate quotes into the rate table.

    A key only in the batch is inserted with ``loaded_at = as_of``; a key in
    both takes the batch's currency and rate but keeps its original
    ``loaded_at``; other rows stay.  Rows with a NULL key are ignored and an
    empty batch changes nothing.  ``actual_rate_date`` is not stored.
    """
    keys = list(keys)
    stamp = F.lit(as_of).cast(TimestampNTZType())
    t = target.select(*keys, "currency", F.col("rate").cast(SOURCE_RATE).alias("rate"), "loaded_at")
    b = batch.select(*keys, "currency", F.col("rate").cast(SOURCE_RATE).alias("rate"))
    for k in keys:
        t = t.where(F.col(k).isNotNull())
        b = b.where(F.col(k).isNotNull())
    tt, bb = t.alias("t"), b.alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys]
    joined = tt.join(bb, cond, "full_outer")
    in_batch = F.col(f"b.{keys[0]}").isNotNull()
    in_target = F.col(f"t.{keys[0]}").isNotNull()
    return joined.select(
        *[F.coalesce(F.col(f"b.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        F.when(in_batch, F.col("b.currency")).otherwise(F.col("t.currency")).alias("currency"),
        F.when(in_batch, F.col("b.rate")).otherwise(F.col("t.rate")).alias("rate"),
        F.when(in_target, F.col("t.loaded_at")).otherwise(stamp).alias("loaded_at"))


def upsert_rate_table(table: StoredTable, batch: DataFrame, as_of: str) -> DataFrame:
    """Apply :func:`upsert_rates` to the stored rate table and return it; a stop leaves the old rates in force."""
    return table.replace(upsert_rates(table.read(), batch, as_of))
