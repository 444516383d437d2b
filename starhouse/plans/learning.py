"""Prediction jobs: rental length at checkout, and next month's demand per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starhouse.functions.dates import month_start
from starhouse.plans.warehouse import Warehouse

# Rentals before this date train the return-days model; later ones are scored.
TRAIN_BEFORE = "2025-01-01"
# A group's median counts as much as the global one when the group has this many rows.
BALANCED_ROWS = 200
MEDIAN_ACCURACY = 10000


def _rental_features(wh: Warehouse) -> DataFrame:
    """Facts known when a rental starts: its copy's film and store, the film's
    allowed duration, and the start time."""
    inv = wh.silver("stg_inventory").select("inventory_id", "film_id", "store_id")
    film = wh.silver("stg_film").select(F.col("film_id").alias("__fid"), "allowed_rental_duration")
    r = wh.silver("stg_rental").join(inv, "inventory_id", "left")
    return r.join(film, F.col("film_id") == F.col("__fid"), "left").drop("__fid")


def return_days_model(wh: Warehouse, train_before: str = TRAIN_BEFORE, group_by: tuple[str, ...] =
                      ("allowed_rental_duration",)) -> tuple[DataFrame, DataFrame]:
    """Learn a grouped median of rental length (days) for absolute error.

    The median is the constant that minimises mean absolute error, so each
    group (by default the film's allowed duration) predicts its own median,
    drawn towards the global one the more the fewer training rows it has.
    Medians come from Greenwald-Khanna summaries merged across tasks, so the
    model trains in one aggregation pass at any scale.  Returns the model
    table and the global median row.
    """
    rows = _rental_features(wh).where(F.col("return_date").isNotNull()
                                      & (F.col("return_date") >= F.col("rental_date")))
    label = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date")).cast("double") / 8.64e10
    train = rows.where(F.col("rental_date") < F.lit(train_before).cast("timestamp_ntz")).withColumn("label", label)
    overall = train.agg(F.percentile_approx("label", 0.5, MEDIAN_ACCURACY).alias("global_median"))
    groups = (train.groupBy(*group_by)
              .agg(F.percentile_approx("label", 0.5, MEDIAN_ACCURACY).alias("group_median"),
                   F.count(F.lit(1)).alias("rows")))
    return groups, overall


def predict_return_days(wh: Warehouse, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Score rentals starting on or after ``train_before`` that have a valid return."""
    group_by = ("allowed_rental_duration",)
    groups, overall = return_days_model(wh, train_before, group_by)
    median = overall.first()["global_median"]
    scored = (_rental_features(wh)
              .where((F.col("rental_date") >= F.lit(train_before).cast("timestamp_ntz"))
                     & F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
              .join(F.broadcast(groups.select(*group_by, "group_median", "rows")), list(group_by), "left"))
    overall_median = F.lit(median if median is not None else 0.0)
    share = F.col("rows") / (F.col("rows") + BALANCED_ROWS)
    blended = F.col("group_median") * share + overall_median * (1 - share)
    pred = F.greatest(F.coalesce(blended, overall_median), F.lit(0.0))
    return scored.select("rental_id", pred.cast("double").alias("predicted_days"))


def monthly_store_rentals(wh: Warehouse) -> DataFrame:
    """Rentals per store and month, with months without rentals filled with 0.

    Each store's months run from its first rental month to the latest month
    in the data, generated per store (no cross join)."""
    inv = wh.silver("stg_inventory").select("inventory_id", "store_id")
    r = (wh.silver("stg_rental").where(F.col("rental_date").isNotNull()).join(inv, "inventory_id", "inner")
         .groupBy("store_id", month_start("rental_date").alias("month")).agg(F.count(F.lit(1)).alias("rentals")))
    last = r.agg(F.max("month").alias("m")).first()["m"]
    if last is None:
        return r
    spans = r.groupBy("store_id").agg(F.min("month").alias("first"))
    spine = spans.select("store_id", F.explode(F.sequence("first", F.lit(str(last)).cast(DateType()),
                                                          F.expr("interval 1 month"))).alias("month"))
    return spine.join(r, ["store_id", "month"], "left").select(
        "store_id", "month", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"))


# Weights of the last three months in the demand forecast, most recent first.
FORECAST_WEIGHTS = (0.5, 0.3, 0.2)


def rental_demand_forecast(wh: Warehouse) -> DataFrame:
    """Next month's rentals per store.

    The forecast blends a weighted average of the last three months with the
    same month a year earlier scaled by the year-on-year change of the last
    three months.  Each store's history is back-tested with the same rule,
    and the blend weight is the one that would have erred least; the
    back-test error is reported with the forecast.
    """
    m = monthly_store_rentals(wh)
    w = Window.partitionBy("store_id").orderBy("month")

    def lag(k):
        return F.lag("rentals", k).over(w)

    wma = sum(wt * F.coalesce(lag(i + 1), F.lit(0)) for i, wt in enumerate(FORECAST_WEIGHTS))
    recent = F.coalesce(lag(1), F.lit(0)) + F.coalesce(lag(2), F.lit(0)) + F.coalesce(lag(3), F.lit(0))
    year_ago = F.coalesce(lag(13), F.lit(0)) + F.coalesce(lag(14), F.lit(0)) + F.coalesce(lag(15), F.lit(0))
    seasonal = F.when(year_ago > 0, F.coalesce(lag(12), F.lit(0)) * recent / year_ago)
    hist = (m.withColumn("wma", wma).withColumn("seasonal", seasonal)
            .withColumn("err_wma", F.abs(F.col("wma") - F.col("rentals")))
            .withColumn("err_seasonal", F.abs(F.coalesce("seasonal", "wma") - F.col("rentals"))))
    skill = (hist.groupBy("store_id")
             .agg(F.avg("err_wma").alias("mae_wma"), F.avg("err_seasonal").alias("mae_seasonal")))
    # Features for the month after each store's last month.
    nxt = (m.withColumn("rn", F.row_number().over(Window.partitionBy("store_id").orderBy(F.col("month").desc())))
           .where(F.col("rn") <= 15).groupBy("store_id")
           .agg(F.max("month").alias("last_month"),
                *[F.max(F.when(F.col("rn") == k, F.col("rentals"))).alias(f"l{k}") for k in range(1, 16)]))
    f_wma = sum(wt * F.coalesce(F.col(f"l{i + 1}"), F.lit(0)) for i, wt in enumerate(FORECAST_WEIGHTS))
    f_recent = sum(F.coalesce(F.col(f"l{k}"), F.lit(0)) for k in (1, 2, 3))
    f_year = sum(F.coalesce(F.col(f"l{k}"), F.lit(0)) for k in (13, 14, 15))
    f_seasonal = F.when(f_year > 0, F.coalesce(F.col("l12"), F.lit(0)) * f_recent / f_year)
    out = nxt.join(skill, "store_id", "left")
    use_seasonal = F.col("mae_seasonal") < F.col("mae_wma")
    forecast = F.when(use_seasonal & f_seasonal.isNotNull(), f_seasonal).otherwise(f_wma)
    return out.select("store_id", F.add_months("last_month", 1).alias("forecast_month"),
                      F.greatest(forecast, F.lit(0.0)).cast("double").alias("forecast_rentals"),
                      F.col("l1").cast("bigint").alias("last_month_rentals"),
                      F.when(use_seasonal & f_seasonal.isNotNull(), "seasonal").otherwise("weighted_average")
                      .alias("method"),
                      F.least("mae_wma", F.coalesce("mae_seasonal", "mae_wma")).alias("backtest_mae"))
