"""Column functions: key text and hashes, calendar parts, exact money."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starhouse.functions import (
    convert_amount, date_key, days_between, full_name, hours_between, safe_ratio, surrogate_key,
    timestamp_key_text, whole_days_between,
)
from starhouse.functions.keys import date_key_text

# Known SHA-256/Base64 key vectors (text hashed -> key).
KEY_VECTORS = [
    ("1", "a4ayc/80/OGda4BO/1o/V0etpOqiLx1JwB5S3beHW0s="),
    ("USD", "omzfOm5wkSQ4XU1+ub/2uJeljtVZf7q3ebiYSdvoGyE="),
    ("IDR", "+LJveiBcXEkY2tuvh60g5TlhpWddSKxPj8QFDzv+slk="),
    ("__NULL__", "qVOKI5BPfUElvZMdunx2pUcF5qz+VtXGIIENGUHzyGE="),
]


def test_key_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in KEY_VECTORS], "t string")
    got = dict(df.select("t", surrogate_key("t").alias("k")).collect())
    assert got == dict(KEY_VECTORS)


def test_null_part_and_composite_keys(spark):
    df = spark.sql("SELECT CAST(NULL AS STRING) AS n, 'IDR' AS c, DATE'1900-01-01' AS d, 1L AS id, "
                   "TIMESTAMP_NTZ'1900-01-01 00:00:00' AS ts")
    row = df.select(surrogate_key("n").alias("null_key"),
                    surrogate_key("c", date_key_text("d")).alias("rate_key"),
                    surrogate_key("id", timestamp_key_text("ts")).alias("version_key")).first()
    assert row.null_key == "qVOKI5BPfUElvZMdunx2pUcF5qz+VtXGIIENGUHzyGE="
    assert row.rate_key == "Ty5WuCes6gQN2XRlBCUaK1euuVQcYHrUOCxZdExEPxA="
    assert row.version_key == "3UfHvmqE/Ix8M0B7paeglvnDZd1ooWgJbVu7H/iPHC8="


def test_timestamp_text_drops_trailing_zeros(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2020-01-02 03:04:05.120000' AS a, TIMESTAMP_NTZ'2020-01-02 03:04:05' AS b")
    row = df.select(timestamp_key_text("a").alias("a"), timestamp_key_text("b").alias("b")).first()
    assert row.a == "2020-01-02 03:04:05.12+00"
    assert row.b == "2020-01-02 03:04:05+00"


def test_calendar_functions(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2005-05-24 23:50:00' AS out_at, TIMESTAMP_NTZ'2005-05-25 00:10:00' AS back, "
                   "CAST(NULL AS TIMESTAMP_NTZ) AS never")
    row = df.select(date_key("out_at").alias("k"), days_between("back", "out_at").alias("d"),
                    days_between("never", "out_at").alias("n"), hours_between("out_at", "back").alias("h"),
                    whole_days_between("out_at", "back").alias("w"), date_key("never").alias("nk")).first()
    assert (row.k, row.d, row.n, row.w, row.nk) == (20050524, 1, None, 0, None)
    assert abs(row.h - 1 / 3) < 1e-12


def test_calendar_functions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:30:00' AS a, TIMESTAMP_NTZ'2024-03-10 03:30:00' AS b")
        row = df.select(hours_between("a", "b").alias("h"), date_key("a").alias("k")).first()
        assert row.h == 2.0 and row.k == 20240310
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_exact_conversion_keeps_nine_places(spark):
    df = spark.sql("SELECT CAST(1.123456789 AS DECIMAL(38,9)) AS a, CAST(1.1 AS DECIMAL(38,9)) AS r, "
                   "CAST(NULL AS DECIMAL(38,9)) AS missing")
    row = df.select(convert_amount("a", "r").alias("p"), convert_amount("a", "missing").alias("q")).first()
    assert row.p == Decimal("1.235802468")
    assert row.q is None


def test_weights_and_names(spark):
    df = spark.sql("SELECT 3L AS n, 0L AS z, 'Ann' AS f, CAST(NULL AS STRING) AS l")
    row = df.select(safe_ratio(F.lit(1), "n").alias("w"), safe_ratio(F.lit(1), "z").alias("zero"),
                    full_name("f", "l").alias("name")).first()
    assert row.w == Decimal("0.333333333")
    assert row.zero is None and row.name is None
