"""Runnable jobs: each takes a session and the landing folder of bronze extracts
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that publish tables write them under a new folder in the shared
warehouse area (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.temporal import replay_periodic_snapshots
from starhouse.operators.cleaning import conform
from starhouse.plans import checks, pipeline, reports
from starhouse.plans.silver import SILVER_SPECS
from starhouse.plans.warehouse import CUSTOMER_TRACKED, DEFAULT_AS_OF, Warehouse
from starhouse.session import fresh_dir
from starhouse.sources.bronze import BronzeSource

# In the landing folder the customer master extract is called ``renter``.
LANDING_FILES = {"customer": "renter"}


def bronze_source(spark: SparkSession, root: str) -> BronzeSource:
    return BronzeSource(spark, root, LANDING_FILES)


def warehouse(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> Warehouse:
    return Warehouse(spark, bronze_source(spark, root), as_of)


# ---- silver ----------------------------------------------------------------------

def stg_payment(spark, root): return warehouse(spark, root).silver("stg_payment")
def stg_rental(spark, root): return warehouse(spark, root).silver("stg_rental")
def stg_customer(spark, root): return warehouse(spark, root).silver("stg_customer")
def stg_address(spark, root): return warehouse(spark, root).silver("stg_address")
def stg_city(spark, root): return warehouse(spark, root).silver("stg_city")
def stg_country(spark, root): return warehouse(spark, root).silver("stg_country")
def stg_film(spark, root): return warehouse(spark, root).silver("stg_film")
def stg_film_actor(spark, root): return warehouse(spark, root).silver("stg_film_actor")
def stg_film_category(spark, root): return warehouse(spark, root).silver("stg_film_category")
def stg_inventory(spark, root): return warehouse(spark, root).silver("stg_inventory")
def stg_staff(spark, root): return warehouse(spark, root).silver("stg_staff")
def stg_exchange_rate(spark, root): return warehouse(spark, root).silver("stg_exchange_rate")
def stg_actor(spark, root): return warehouse(spark, root).silver("stg_actor")
def stg_category(spark, root): return warehouse(spark, root).silver("stg_category")
def stg_language(spark, root): return warehouse(spark, root).silver("stg_language")
def stg_store(spark, root): return warehouse(spark, root).silver("stg_store")


def build_silver_layer(spark, root):
    return pipeline.build_silver_layer(spark, warehouse(spark, root), fresh_dir(spark, "silver"))


# ---- history -----------------------------------------------------------------------

def snapshot_customer_history(spark, root):
    """Customer history, stored as a table that later runs extend."""
    wh = warehouse(spark, root)
    return pipeline.extend_history(spark, fresh_dir(spark, "history-customer"), wh.customer_history(),
                                   "customer_id", CUSTOMER_TRACKED)


def snapshot_staff_history(spark, root):
    from starhouse.plans.warehouse import STAFF_TRACKED
    wh = warehouse(spark, root)
    return pipeline.extend_history(spark, fresh_dir(spark, "history-staff"), wh.staff_history(),
                                   "staff_id", STAFF_TRACKED)


# Monthly snapshot runs replayed by customer_snapshots_by_month.
SNAPSHOT_FIRST_RUN = "2005-06-01"
SNAPSHOT_LAST_RUN = "2026-08-01"


def customer_snapshots_by_month(spark, root):
    rows = conform(bronze_source(spark, root).table("customer"), SILVER_SPECS["stg_customer"].columns)
    return replay_periodic_snapshots(rows, ["customer_id"], "last_update", CUSTOMER_TRACKED,
                                     SNAPSHOT_FIRST_RUN, SNAPSHOT_LAST_RUN, CUSTOMER_TRACKED)


# ---- dimensions ----------------------------------------------------------------------

def dim_customer(spark, root): return warehouse(spark, root).dim_customer()
def dim_staff(spark, root): return warehouse(spark, root).dim_staff()
def dim_film(spark, root): return warehouse(spark, root).dim_film()
def dim_store(spark, root): return warehouse(spark, root).dim_store()
def dim_actor(spark, root): return warehouse(spark, root).dim_actor()
def film_primary_category(spark, root): return warehouse(spark, root).film_primary_category()
def bridge_film_actor(spark, root): return warehouse(spark, root).bridge_film_actor()
def fact_currency_rate(spark, root): return warehouse(spark, root).fact_currency_rate()


# ---- facts ---------------------------------------------------------------------------

def fact_rental(spark, root):
    """Full build, written partitioned by rental date and clustered by customer and film."""
    return pipeline.publish_fact(spark, warehouse(spark, root), "fact_rental", fresh_dir(spark, "fact_rental"))


def fact_payment(spark, root):
    """Full build, written partitioned by payment date and clustered by customer and film."""
    return pipeline.publish_fact(spark, warehouse(spark, root), "fact_payment", fresh_dir(spark, "fact_payment"))


def payment_rollup_by_rental(spark, root): return warehouse(spark, root).payment_rollup_by_rental()


# Monthly windows replayed by replay_windows_equal_full_build.
REPLAY_FIRST_MONTH = "2005-05-01"
REPLAY_LAST_MONTH = "2026-07-01"


def replay_windows_equal_full_build(spark, root):
    """Rebuild the payment fact from empty by merging monthly windows in order."""
    from starhouse.plans.incremental_runs import replay_monthly_windows
    return replay_monthly_windows(spark, warehouse(spark, root), fresh_dir(spark, "fact_payment_replay"),
                                  REPLAY_FIRST_MONTH, REPLAY_LAST_MONTH)


# ---- reports ---------------------------------------------------------------------------

def customer_lifetime_value(spark, root): return reports.customer_lifetime_value(warehouse(spark, root))
def unpaid_rentals(spark, root): return reports.unpaid_rentals(warehouse(spark, root))
def overdue_returns(spark, root): return reports.overdue_returns(warehouse(spark, root))
def open_rentals_by_store(spark, root): return reports.open_rentals_by_store(warehouse(spark, root))
def top_films_by_month(spark, root): return reports.top_films_by_month(warehouse(spark, root))
def inventory_utilization(spark, root): return reports.inventory_utilization(warehouse(spark, root))
def daily_rentals_by_store(spark, root): return reports.daily_rentals_by_store(warehouse(spark, root))
def rentals_by_calendar_day(spark, root): return reports.rentals_by_calendar_day(warehouse(spark, root))
def active_customers_by_month(spark, root): return reports.active_customers_by_month(warehouse(spark, root))
def staff_monthly_collections(spark, root): return reports.staff_monthly_collections(warehouse(spark, root))
def revenue_by_category_month(spark, root): return reports.revenue_by_category_month(warehouse(spark, root))
def approx_customers_by_month(spark, root): return reports.approx_customers_by_month(warehouse(spark, root))
def approx_rental_hours_quantiles(spark, root): return reports.approx_rental_hours_quantiles(warehouse(spark, root))
def orphan_payments(spark, root): return reports.orphan_payments(warehouse(spark, root))
def payment_customer_mismatch(spark, root): return reports.payment_customer_mismatch(warehouse(spark, root))
def conflicting_payment_repeats(spark, root): return reports.conflicting_payment_repeats(warehouse(spark, root))
def late_rental_corrections(spark, root): return reports.late_rental_corrections(warehouse(spark, root))
def returns_before_rental(spark, root): return reports.returns_before_rental(warehouse(spark, root))
def rate_gap_months(spark, root): return reports.rate_gap_months(warehouse(spark, root))
def duplicate_customers_by_email(spark, root): return reports.duplicate_customers_by_email(warehouse(spark, root))
def monthly_revenue_usd_idr(spark, root): return reports.monthly_revenue_usd_idr(warehouse(spark, root))
def revenue_by_actor(spark, root): return reports.revenue_by_actor(warehouse(spark, root))
def payment_rate_lookup_by_day(spark, root): return reports.payment_rate_lookup_by_day(warehouse(spark, root))
def revenue_cube(spark, root): return reports.revenue_cube(warehouse(spark, root))
def customer_retention_cohorts(spark, root): return reports.customer_retention_cohorts(warehouse(spark, root))
def revenue_by_home_store_then_and_now(spark, root): return reports.revenue_by_home_store_then_and_now(warehouse(spark, root))
def revenue_by_store_month(spark, root): return reports.revenue_by_store_month(warehouse(spark, root))


# ---- checks ----------------------------------------------------------------------------

class _LazyModels(dict):
    """Model name -> DataFrame, built from the warehouse on first use."""

    def __init__(self, wh: Warehouse):
        super().__init__()
        self.wh = wh

    def __missing__(self, name):
        wh = self.wh
        df = wh.silver(name) if name.startswith("stg_") else getattr(wh, name)()
        self[name] = df
        return df


def _models(spark, root) -> _LazyModels:
    return _LazyModels(warehouse(spark, root))


def check_silver_keys(spark, root): return checks.silver_key_checks(_models(spark, root))
def check_silver_not_null(spark, root): return checks.silver_not_null(_models(spark, root))
def check_film_rating_values(spark, root): return checks.film_rating_values(_models(spark, root))
def check_gold_relationships(spark, root): return checks.gold_relationships(_models(spark, root))
def check_gold_declared_tests(spark, root): return checks.gold_declared_tests(_models(spark, root))
def check_payment_amount_nonnegative(spark, root): return checks.payment_amount_nonnegative(_models(spark, root))
def check_payment_rate_coverage(spark, root): return checks.payment_rate_coverage(_models(spark, root))
def check_fact_rental_grain(spark, root): return checks.fact_rental_grain(_models(spark, root))
def check_one_current_customer_version(spark, root): return checks.one_current_customer_version(_models(spark, root))
def check_customer_version_overlap(spark, root): return checks.customer_version_overlap(_models(spark, root))


def check_rental_freshness(spark, root):
    return checks.rental_freshness(bronze_source(spark, root).table("rental"))


def warehouse_daily_run(spark, root):
    """First daily run over an empty warehouse; returns rows and failed checks per gold table."""
    return pipeline.run_daily(spark, warehouse(spark, root), fresh_dir(spark, "warehouse"))["summary"]


def quality_report(spark, root):
    """The whole declared suite over a freshly built warehouse."""
    return pipeline.run_daily(spark, warehouse(spark, root), fresh_dir(spark, "warehouse"))["report"]


# ---- ingestion ------------------------------------------------------------------------

# Window landed by ingest_rental_window and range reloaded by backfill_payment_range.
RENTAL_WINDOW = ("2005-06-01", "2005-07-01")
PAYMENT_BACKFILL = ("2005-05-20", "2026-07-02")

# Tables refreshed whole from the landing folder, by the name they are landed under.
DIMENSION_EXTRACTS = ["renter", "address", "city", "country", "staff", "film", "film_actor", "film_category",
                      "inventory", "exchange_rate"]


def _declared_name(landed: str) -> str:
    return {v: k for k, v in LANDING_FILES.items()}.get(landed, landed)


def ingest_rental_window(spark, root):
    """Land one month of rentals and load it into an empty day-partitioned bronze table."""
    from starhouse.sources import landing
    area = fresh_dir(spark, "ingest-rental")
    source = bronze_source(spark, root).raw("rental")
    landing.ingest_window(spark, source, "rental", f"{area}/landing", f"{area}/bronze/rental", *RENTAL_WINDOW)
    return landing.read_partitioned_bronze(spark, f"{area}/bronze/rental", "rental")


def backfill_payment_range(spark, root, table: str = "payment"):
    """Reload every day of the range into bronze and report rows and amount per day."""
    from starhouse.sources import landing
    area = fresh_dir(spark, "backfill")
    source = bronze_source(spark, root).raw(table)
    landing.backfill_range(spark, source, table, None, f"{area}/bronze/{table}", *PAYMENT_BACKFILL)
    loaded = landing.read_partitioned_bronze(spark, f"{area}/bronze/{table}", table)
    return landing.day_summary(loaded, "amount" if table == "payment" else None)


def load_dimension_tables(spark, root):
    """Fully refresh the non-transaction bronze tables and report row counts after loading."""
    from starhouse.sources import landing
    area = fresh_dir(spark, "dimensions")
    src = bronze_source(spark, root)
    sources = {name: spark.read.parquet(f"{src.root}/{name}.parquet") for name in DIMENSION_EXTRACTS}
    schemas = {name: _declared_name(name) for name in DIMENSION_EXTRACTS}
    return landing.load_dimensions(spark, sources, f"{area}/landing", f"{area}/bronze", schemas)


# Landed tables checked by validate_bronze_schema.
LANDED_TABLES = ["payment", "rental", "renter", "address", "city", "country", "staff", "film", "film_actor",
                 "film_category", "inventory", "exchange_rate"]


def validate_bronze_schema(spark, root):
    """Declared against found columns of every landed table."""
    from starhouse.sources import landing
    tables = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in LANDED_TABLES}
    return landing.validate_schema(spark, tables, {name: _declared_name(name) for name in LANDED_TABLES})


# Month starts sampled by sample_month_starts, both ends included.
SAMPLE_RANGE = ("2004-12-01", "2026-08-01")


def sample_month_starts(spark, root):
    """For each month start, the latest quote on or before it (backward as-of)."""
    from starhouse.operators.cleaning import dedup_latest
    from starhouse.operators.temporal import backward_as_of
    from starhouse.sources.rates import SOURCE_RATE
    raw = bronze_source(spark, root).table("exchange_rate")
    quotes = dedup_latest(raw.where(F.col("rate_date").isNotNull() & F.col("rate").isNotNull()),
                          ["currency", "rate_date"], ["loaded_at"], ["rate"])
    sampled = backward_as_of(quotes, ["currency"], "rate_date", *SAMPLE_RANGE, out_col="month_start",
                             matched_col="actual_rate_date")
    return sampled.select(F.col("month_start").alias("rate_date"), "actual_rate_date", "currency",
                          F.col("rate").cast(SOURCE_RATE).alias("rate"))


# ---- identity and prediction -------------------------------------------------------------

def customer_identity_clusters(spark, root):
    from starhouse.plans.identity import customer_identity_clusters as clusters
    return clusters(warehouse(spark, root))


def return_days_model(spark, root):
    """Predicted days out for rentals from the scoring period, learned from earlier ones."""
    from starhouse.plans.learning import predict_return_days
    return predict_return_days(warehouse(spark, root))


def film_recommendations(spark, root):
    """Ten films for every customer, learned from their and others' rentals before 2025."""
    from starhouse.plans.recommend import recommend_films
    return recommend_films(reports.known_rentals(warehouse(spark, root)), "2025-01-01")


def rental_demand_forecast(spark, root):
    from starhouse.plans.learning import rental_demand_forecast as forecast
    return forecast(warehouse(spark, root))
