"""Time-aware operators: calendars, validity ranges, Type 2 history and
point-in-time / range / as-of joins.

Spark has no native as-of or interval join.  Every operator here is written
as windows over a key plus equi-joins, so each plans as a hash or sort-merge
join rather than a nested loop: the point-in-time join is an equi-join on the
entity key with a range residual, and the keyless date-range join gets a
month bucket as its equi-key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from starhouse.operators.cleaning import dedup_latest, latest_first

# Sentinels for open validity bounds: history reaches back to the first day
# of 1900 and forward to the last second (or day) of 9999.
BEGINNING_OF_TIME = "1900-01-01 00:00:00"
END_OF_TIME = "9999-12-31 23:59:59"
FIRST_DATE = "1900-01-01"
LAST_DATE = "9999-12-31"

# Largest expanded period table the range join will broadcast (rows).
BROADCAST_PERIOD_ROWS = 2_000_000


def date_spine(spark: SparkSession, start: str, end: str, step: str = "day",
               name: str = "date") -> DataFrame:
    """One row per day (or month start) from ``start`` to ``end``, both included.

    An empty range gives no rows (Spark's ``sequence`` would count down).
    """
    if step not in ("day", "month"):
        raise ValueError("step must be 'day' or 'month'")
    interval = "interval 1 day" if step == "day" else "interval 1 month"
    s, e = F.lit(start).cast(DateType()), F.lit(end).cast(DateType())
    if step == "month":
        s = F.trunc(s, "month")
    seq = F.when(s <= e, F.sequence(s, e, F.expr(interval))).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(seq).alias(name))


def validity_ranges(points: DataFrame, partition_by: Sequence[str], date_col: str,
                    start: str = "effective_start_date", end: str = "effective_end_date",
                    current: str = "is_current") -> DataFrame:
    """Points in time become gapless closed date ranges per partition.

    The first point's range starts on 1900-01-01, each range ends the day
    before the next point, and the last ends on 9999-12-31 (and is current).
    NULL partition values form a group of their own.  Each partition's
    points are ordered in one task, so partitions must hold a bounded series
    (rates: at most one point per date and currency).
    """
    order = Window.partitionBy(*partition_by).orderBy(F.col(date_col).asc())
    nxt = F.lead(date_col).over(order)
    first = F.row_number().over(order) == 1
    last_date = F.lit(LAST_DATE).cast(DateType())
    return (points
            .withColumn(start, F.when(first, F.lit(FIRST_DATE).cast(DateType())).otherwise(F.col(date_col)))
            .withColumn(end, F.coalesce(F.date_sub(nxt, 1), last_date))
            .withColumn(current, F.col(end) == last_date))


def versions_from_updates(rows: DataFrame, keys: Sequence[str], ts: str,
                          tie_breakers: Sequence[str] = (),
                          valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Type 2 history opened whenever the update time advances.

    One version per (key, update time) with both non-NULL; rows sharing both
    keep the greatest by ``tie_breakers`` (NULL lowest).  ``valid_from`` is the
    update time and ``valid_to`` the key's next greater update time, NULL for
    the latest, so intervals ``[valid_from, valid_to)`` tile the key's history.
    """
    cols = [c for c in rows.columns]
    clean = rows.where(F.col(ts).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    one = dedup_latest(clean, [*keys, ts], [], tie_breakers)
    return close_intervals(one.select(cols), keys, ts, valid_from, valid_to)


def close_intervals(versions: DataFrame, keys: Sequence[str], ts: str,
                    valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Set ``valid_from`` to the version time and ``valid_to`` to the next one."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).asc())
    return (versions.withColumn(valid_from, F.col(ts))
            .withColumn(valid_to, F.lead(ts).over(w)))


def apply_snapshot(history: DataFrame | None, snapshot: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], as_of: str, extra: Sequence[str] = (),
                   valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """One snapshot run comparing tracked columns (the ``check`` strategy).

    A key with no open version opens one at ``as_of``; a key whose tracked
    values differ (NULL equals NULL) from its open version closes it at
    ``as_of`` and opens a new one at the same instant; unchanged keys and keys
    absent from the snapshot are left as they are.  ``extra`` columns are
    carried from the snapshot into new versions but not compared.
    """
    stamp = F.lit(as_of).cast(TimestampNTZType())
    payload = [*keys, *tracked, *extra]
    snap = snapshot.select(payload)
    if history is None:
        return snap.withColumn(valid_from, stamp).withColumn(valid_to, F.lit(None).cast(TimestampNTZType()))
    hist_cols = [*payload, valid_from, valid_to]
    history = history.select(hist_cols)
    closed = history.where(F.col(valid_to).isNotNull())
    open_ = history.where(F.col(valid_to).isNull())
    o = open_.alias("o")
    s = snap.alias("s")
    cond = [F.col(f"o.{k}") == F.col(f"s.{k}") for k in keys]
    joined = o.join(s, cond, "full_outer")
    has_open = F.col(f"o.{keys[0]}").isNotNull() if len(keys) == 1 else F.coalesce(
        *[F.col(f"o.{k}").isNotNull() for k in keys])
    has_snap = F.col(f"s.{keys[0]}").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
    changed = has_open & has_snap & ~same
    # Open versions: kept as they are, or closed at as_of when changed.
    kept_open = (joined.where(has_open)
                 .select(*[F.col(f"o.{c}").alias(c) for c in payload],
                         F.col(f"o.{valid_from}").alias(valid_from),
                         F.when(changed, stamp).otherwise(F.lit(None).cast(TimestampNTZType())).alias(valid_to)))
    opened = (joined.where(has_snap & (~has_open | changed))
              .select(*[F.col(f"s.{c}").alias(c) for c in payload],
                      stamp.alias(valid_from), F.lit(None).cast(TimestampNTZType()).alias(valid_to)))
    return closed.unionByName(kept_open).unionByName(opened)


def replay_periodic_snapshots(rows: DataFrame, keys: Sequence[str], ts: str, tracked: Sequence[str],
                              first_run: str, last_run: str, tie_breakers: Sequence[str] = (),
                              valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The history that monthly ``apply_snapshot`` runs would build, in one pass.

    Runs happen at every month start M from ``first_run`` to ``last_run``; the
    snapshot at M is the latest source row per key with ``ts < M``.  A row
    therefore first shows at the month start after its own month (clamped to
    the first run).  Rows showing at the same run collapse to the latest, and
    because later-showing rows always have later times, that row *is* the
    snapshot at that run.  A version opens at a run when the key first
    appears or its tracked values differ (NULL-safe) from the previous run's,
    which equal the open version's.  This is exactly the result of applying
    the runs in time order, without a driver-side loop over runs.
    """
    first = F.lit(first_run).cast(DateType())
    last = F.lit(last_run).cast(DateType())
    shows = F.greatest(F.add_months(F.trunc(F.to_date(F.col(ts)), "month"), 1), first)
    candidates = rows.where(F.col(ts).isNotNull())
    for k in keys:
        candidates = candidates.where(F.col(k).isNotNull())
    candidates = candidates.withColumn("__run", shows).where(F.col("__run") <= last)
    per_run = dedup_latest(candidates, [*keys, "__run"], [ts], tie_breakers)
    w = Window.partitionBy(*keys).orderBy("__run")
    same = F.lit(True)
    for c in tracked:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    first_seen = F.lag("__run").over(w).isNull()
    opened = per_run.withColumn("__open", first_seen | ~same).where(F.col("__open"))
    w2 = Window.partitionBy(*keys).orderBy("__run")
    return (opened
            .withColumn(valid_from, F.col("__run").cast(TimestampNTZType()))
            .withColumn(valid_to, F.lead("__run").over(w2).cast(TimestampNTZType()))
            .drop("__run", "__open"))


def effective_intervals(history: DataFrame, keys: Sequence[str], valid_from: str = "valid_from",
                        valid_to: str = "valid_to", start: str = "effective_start_date",
                        end: str = "effective_end_date", current: str = "is_current") -> DataFrame:
    """Backdate the first version to 1900 and close open ones at 9999.

    The first version of each key starts at 1900-01-01 00:00:00, later ones at
    ``valid_from``; the end is ``valid_to`` or 9999-12-31 23:59:59 while open.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(valid_from).asc())
    first = F.row_number().over(w) == 1
    return (history
            .withColumn(start, F.when(first, F.lit(BEGINNING_OF_TIME).cast(TimestampNTZType()))
                        .otherwise(F.col(valid_from)))
            .withColumn(end, F.coalesce(F.col(valid_to), F.lit(END_OF_TIME).cast(TimestampNTZType())))
            .withColumn(current, F.col(valid_to).isNull()))


def point_in_time_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, ts: str,
                       columns: dict[str, str], start: str = "effective_start_date",
                       end: str = "effective_end_date", bounds: str = "half_open") -> DataFrame:
    """Attach the dimension version in force at ``ts`` (left join).

    ``half_open`` matches ``start <= ts < end``: versions that end where the
    next begins give exactly one match, the later version at a boundary.
    ``closed`` matches ``start <= ts <= end`` and so two versions at a
    boundary.  ``columns`` maps dimension columns to output names.  This is
    an equi-join on the key with a range residual: adaptive execution picks a
    broadcast for a small dimension and splits a hot key's partition.
    """
    if bounds not in ("half_open", "closed"):
        raise ValueError("bounds must be 'half_open' or 'closed'")
    d = dim.select(F.col(dim_key).alias("__pit_key"), F.col(start).alias("__pit_start"),
                   F.col(end).alias("__pit_end"),
                   *[F.col(c).alias(out) for c, out in columns.items()])
    upper = F.col(ts) < F.col("__pit_end") if bounds == "half_open" else F.col(ts) <= F.col("__pit_end")
    cond = (F.col(fact_key) == F.col("__pit_key")) & (F.col("__pit_start") <= F.col(ts)) & upper
    return fact.join(d, cond, "left").drop("__pit_key", "__pit_start", "__pit_end")


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def range_join(fact: DataFrame, periods: DataFrame, date_col: str, columns: dict[str, str],
               start: str = "effective_start_date", end: str = "effective_end_date") -> DataFrame:
    """Left join each fact row to the period whose closed range holds its date.

    There is no equi-key, so each period is expanded to the month buckets it
    touches and both sides join on bucket plus range.  Buckets are clamped to
    the periods' own month span, so sentinel bounds (1900, 9999) expand to one
    bucket each; clamping is monotone, so every date still meets its period.
    The expanded table has about one row per month spanned plus one per
    period; when that bound is small it is broadcast and the fact side is
    never shuffled, otherwise adaptive execution chooses the join.
    """
    p = periods.select(F.col(start).alias("__rj_start"), F.col(end).alias("__rj_end"),
                       *[F.col(c).alias(out) for c, out in columns.items()])
    stats = p.agg(F.min(_month_index(F.col("__rj_end"))).alias("lo"),
                  F.max(_month_index(F.col("__rj_start"))).alias("hi"),
                  F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        out = fact
        for out_name in columns.values():
            out = out.withColumn(out_name, F.lit(None).cast(dict(p.dtypes)[out_name]))
        return out
    lo, hi = stats["lo"], stats["hi"]
    if lo > hi:
        lo, hi = hi, lo
    span_bound = (hi - lo + 1) + stats["n"]

    def clamp(m: Column) -> Column:
        return F.least(F.greatest(m, F.lit(lo)), F.lit(hi))

    expanded = p.withColumn("__rj_bucket", F.explode(F.sequence(clamp(_month_index(F.col("__rj_start"))),
                                                               clamp(_month_index(F.col("__rj_end"))))))
    if span_bound <= BROADCAST_PERIOD_ROWS:
        expanded = F.broadcast(expanded)
    d = F.to_date(F.col(date_col))
    keyed = fact.withColumn("__rj_fact_bucket", clamp(_month_index(d)))
    cond = ((F.col("__rj_fact_bucket") == F.col("__rj_bucket"))
            & (F.col("__rj_start") <= d) & (d <= F.col("__rj_end")))
    return keyed.join(expanded, cond, "left").drop("__rj_fact_bucket", "__rj_bucket", "__rj_start", "__rj_end")


def backward_as_of(points: DataFrame, partition_by: Sequence[str], date_col: str,
                   start: str, end: str, out_col: str = "sample_date",
                   matched_col: str = "matched_date") -> DataFrame:
    """For every month start in ``[start, end]``, the latest point on or before it.

    Each point is valid from its date until the day before the next point of
    its partition; the month starts inside that range take it.  Months before
    the first point get no row.  The result has every point column, plus the
    sampled month start (``out_col``) and the point's own date (``matched_col``).
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(date_col).asc())
    s = F.trunc(F.lit(start).cast(DateType()), "month")
    s = F.when(s < F.lit(start).cast(DateType()), F.add_months(s, 1)).otherwise(s)
    e = F.lit(end).cast(DateType())
    nxt = F.lead(date_col).over(w)
    ranged = (points.withColumn("__from", F.greatest(F.col(date_col), s))
              .withColumn("__to", F.least(F.coalesce(F.date_sub(nxt, 1), e), e)))
    # First month start on or after __from.
    first_m = F.trunc(F.col("__from"), "month")
    first_m = F.when(first_m < F.col("__from"), F.add_months(first_m, 1)).otherwise(first_m)
    seq = F.when(first_m <= F.col("__to"),
                 F.sequence(first_m, F.col("__to"), F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>"))
    return (ranged.withColumn(out_col, F.explode(seq))
            .withColumn(matched_col, F.col(date_col))
            .drop("__from", "__to"))


__all__ = [
    "date_spine", "validity_ranges", "versions_from_updates", "close_intervals", "apply_snapshot",
    "replay_periodic_snapshots", "effective_intervals", "point_in_time_join",
    "range_join", "backward_as_of", "latest_first", "BEGINNING_OF_TIME", "END_OF_TIME",
]
