"""The daily warehouse run: bronze -> silver -> history -> dimensions -> facts -> checks.

Tables are written under one warehouse folder:

* ``silver/<model>``: each silver model, rewritten whole (cheap; both facts
  read silver rental and payment, so they are computed once).
* ``history/<entity>``: Type 2 histories, extended on every run.
* ``gold/<model>``: dimensions, bridge and rate periods, rebuilt whole.
* ``gold/fact_rental``, ``gold/fact_payment``: partitioned by date,
  clustered by customer and film, merged by key from the high-water mark.
* ``quality/as_of=<ts>``: the check results of the run.

All but the last are versioned (see ``starhouse.tables``): a run that stops leaves
every table as it was before or after its step.

Re-running with the same clock changes nothing: silver, history and
dimensions are deterministic rewrites, and fact merges redo the last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.incremental import high_water_mark
from starhouse.operators.temporal import close_intervals
from starhouse.operators.cleaning import dedup_latest
from starhouse.plans.checks import quality_report
from starhouse.plans.silver import LANDED_MODELS
from starhouse.plans.warehouse import CUSTOMER_TRACKED, STAFF_TRACKED, Warehouse
from starhouse.tables import StoredTable

GOLD_TABLES = ["dim_date", "dim_currency", "dim_customer", "dim_staff", "bridge_film_actor",
               "fact_currency_rate", "fact_rental", "fact_payment"]
FACT_LAYOUT = {
    "fact_rental": ("rental_id", "rental_date"),
    "fact_payment": ("payment_id", "payment_date"),
}
CLUSTER_COLUMNS = ["customer_id", "film_id"]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Rewrite a whole table and return it read back from storage."""
    return StoredTable(df.sparkSession, path).replace(df)


def fact_table(spark: SparkSession, name: str, path: str) -> StoredTable:
    """The stored fact ``name``: a partition for each day, clustered by customer and film, merged by its id."""
    key, date_col = FACT_LAYOUT[name]
    return StoredTable(spark, path, date_col, CLUSTER_COLUMNS, [key])


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Expose a model by name: a lazy view (silver) or a rebuilt table (gold).

    A table is written whole to ``path`` and the view reads the stored copy,
    so later queries by name never recompute the model.
    """
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        df = publish(df, path)
    elif kind != "view":
        raise ValueError("kind must be 'view' or 'table'")
    df.createOrReplaceTempView(name)
    return df


def extend_history(spark: SparkSession, path: str, versions: DataFrame, key: str, tie_breakers) -> DataFrame:
    """Add new versions to a stored history and re-close its intervals.

    Stored and new versions are unioned, one row kept per (key, valid_from)
    by the same tie-break as the source, and ``valid_to`` recomputed, so a
    rerun with the same source is a no-op and a late version splits the
    interval it falls into.
    """
    table = StoredTable(spark, path)
    held = table.read()
    cols = [c for c in versions.columns if c not in ("valid_from", "valid_to")]
    rows = versions.select(cols)
    if held is not None:
        rows = held.select(cols).unionByName(rows)
    one = dedup_latest(rows, [key, "last_update"], [], tie_breakers)
    return table.replace(close_intervals(one, [key], "last_update"))


def merge_fact(wh: Warehouse, name: str, table: StoredTable, **batch) -> DataFrame:
    """Merge a batch (a ``window``, ``mark`` or ``payments``) of the fact ``name`` by its id."""
    return table.merge(getattr(wh, f"{name}_rows")(**batch), complete=getattr(wh, f"complete_{name}"))


def publish_fact(spark: SparkSession, wh: Warehouse, name: str, path: str) -> DataFrame:
    """First run: full build.  Later runs: merge the batch from the latest stored day, which is done again."""
    table = fact_table(spark, name, path)
    if table.version() is None:
        return table.replace(getattr(wh, name)(deal=table.deal), dealt=True)
    merge_fact(wh, name, table, mark=high_water_mark(table))
    return table.read()


def run_daily(spark: SparkSession, wh: Warehouse, root: str) -> dict:
    """Build every layer under ``root`` and run the checks.  Returns the
    read-back tables, the quality report and the per-table summary."""
    models: dict[str, DataFrame] = {}
    for name in LANDED_MODELS:
        models[name] = materialize(wh.silver(name), name, "table", f"{root}/silver/{name}")
        wh._memo[name] = models[name]
    wh._memo["customer_history"] = extend_history(spark, f"{root}/history/customer", wh.customer_history(),
                                                  "customer_id", CUSTOMER_TRACKED)
    wh._memo["staff_history"] = extend_history(spark, f"{root}/history/staff", wh.staff_history(),
                                               "staff_id", STAFF_TRACKED)
    for name in ["dim_date", "dim_currency", "dim_customer", "dim_staff", "bridge_film_actor",
                 "fact_currency_rate"]:
        models[name] = materialize(getattr(wh, name)(), name, "table", f"{root}/gold/{name}")
        wh._memo[name] = models[name]
    for name in ["fact_rental", "fact_payment"]:
        models[name] = materialize(publish_fact(spark, wh, name, f"{root}/gold/{name}"), name)
    report = quality_report(models, wh.bronze.table("rental"))
    stamped = report.withColumn("as_of", F.lit(wh.as_of))
    stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(
        f"{root}/quality")
    stored = (spark.read.parquet(f"{root}/quality").where(F.col("as_of").cast("string") == wh.as_of)
              .drop("as_of"))
    counts = None
    for name in GOLD_TABLES:
        c = models[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    failed = (stored.where(F.col("failures") > 0).groupBy(F.col("model").alias("table_name"))
              .agg(F.count(F.lit(1)).alias("failed_checks")))
    summary = (counts.join(failed, "table_name", "left")
               .select("table_name", "row_count",
                       F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks")))
    return {"models": models, "report": stored, "summary": summary}


def build_silver_layer(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    """Write every landed silver model, expose each as a view by its name, and
    report row counts (one job over all the written tables)."""
    counts = None
    for name in LANDED_MODELS:
        df = materialize(wh.silver(name), name, "table", f"{root}/silver/{name}")
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts
