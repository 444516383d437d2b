"""Which rows an incremental load takes: a date window, or everything since the last loaded day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starhouse.tables import StoredTable

DEFAULT_MARK = "1900-01-01"


def date_window(df: DataFrame, ts: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= date(ts) < end``."""
    d = F.to_date(F.col(ts))
    return df.where((d >= F.lit(start).cast(DateType())) & (d < F.lit(end).cast(DateType())))


def high_water_mark(table: StoredTable, default: str = DEFAULT_MARK) -> Column:
    """The latest day that a day-partitioned table holds, or ``default`` for a missing or empty one.

    It is read off the table's version, without touching its data.
    """
    return F.lit(table.newest_partition() or default).cast(DateType())


def since_high_water(df: DataFrame, ts: str, mark: Column) -> DataFrame:
    """Rows on or after the mark's day, so the last loaded day is redone."""
    return df.where(F.to_date(F.col(ts)) >= mark)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A Parquet table, or ``None`` when nothing exists at ``path`` yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


__all__ = ["date_window", "high_water_mark", "since_high_water", "read_table"]
