"""Declared bronze schemas and typed reads of landed tables.

Bronze is a raw copy of the source database: every column nullable, keys may
repeat.  Two transaction tables (rental, payment) are landed by day; the rest
are full extracts.  A read never trusts the file's own types: columns are
selected by name and cast to the declared type, so an all-NULL column or a
file written with a drifted type still yields the declared schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

# Declared bronze schemas, in source column order.
BRONZE_DDL = {
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "address": ("address_id bigint, address string, address2 string, district string, city_id bigint, "
                "postal_code string, phone string, last_update timestamp_ntz"),
    "category": "category_id bigint, name string, last_update timestamp_ntz",
    "city": "city_id bigint, city string, country_id bigint, last_update timestamp_ntz",
    "country": "country_id bigint, country string, last_update timestamp_ntz",
    "customer": ("customer_id bigint, store_id bigint, first_name string, last_name string, email string, "
                 "address_id bigint, activebool boolean, create_date date, last_update timestamp_ntz, "
                 "active bigint"),
    "exchange_rate": "rate_date date, currency string, rate double, loaded_at timestamp_ntz",
    "film": ("film_id bigint, title string, description string, release_year bigint, language_id bigint, "
             "rental_duration bigint, rental_rate double, length bigint, replacement_cost double, "
             "rating string, last_update timestamp_ntz, special_features array<string>, fulltext string"),
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "film_category": "film_id bigint, category_id bigint, last_update timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
    "language": "language_id bigint, name string, last_update timestamp_ntz",
    "payment": ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount double, "
                "payment_date timestamp_ntz"),
    "rental": ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
               "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"),
    "staff": ("staff_id bigint, first_name string, last_name string, address_id bigint, email string, "
              "store_id bigint, active boolean, username string, password string, "
              "last_update timestamp_ntz, picture binary"),
    "store": "store_id bigint, manager_staff_id bigint, address_id bigint, last_update timestamp_ntz",
}

# The transaction tables, landed one partition per day, and their date column.
TRANSACTION_DATE_COLUMNS = {"rental": "rental_date", "payment": "payment_date"}

# Tables refreshed whole on every run (everything that is not a transaction table).
FULL_REFRESH_TABLES = [t for t in BRONZE_DDL if t not in TRANSACTION_DATE_COLUMNS]


def bronze_schema(table: str) -> StructType:
    return StructType.fromDDL(BRONZE_DDL[table])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Extra columns are dropped.  A missing column is an error that names all of
    them, and so is a fraction in a whole-number column: neither may pass as
    NULL or as another id.  Under ANSI mode an impossible cast (text in an id) fails.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"declared columns are missing: {', '.join(missing)}")
    return df.select([_whole(df, f).alias(f.name) for f in schema.fields])


def _whole(df: DataFrame, field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, IntegralType) and isinstance(df.schema[field.name].dataType, FractionalType):
        cut = value.cast(field.dataType)
        problem = F.concat(F.lit(f"{field.name} is not a whole number: "), value.cast("string"))
        return F.when(value.isNull() | (cut == value), cut).otherwise(F.raise_error(problem).cast(field.dataType))
    return value.cast(field.dataType)


class BronzeSource:
    """Landed bronze tables in one folder, ``<root>/<file>.parquet`` per table.

    ``files`` maps a bronze table name to its file name where they differ
    (a landing area may call the customer master something else).
    """

    def __init__(self, spark: SparkSession, root: str, files: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = dict(files or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{self.files.get(table, table)}.parquet"

    def raw(self, table: str) -> DataFrame:
        """The landed file as written, with its own schema."""
        return self.spark.read.parquet(self.path(table))

    def table(self, table: str) -> DataFrame:
        """The landed table under its declared bronze schema."""
        return conform_to_schema(self.raw(table), bronze_schema(table))

    def has(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
