"""Bad extracts are refused; large amounts convert exactly."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.functions.values import convert_amount
from starhouse.sources.bronze import conform_to_schema


def test_missing_columns_and_fractional_ids_are_refused(spark):
    schema = StructType.fromDDL("id long, name string, at date")
    with pytest.raises(ValueError, match="name, at"):
        conform_to_schema(spark.createDataFrame([(1,)], "id long"), schema)
    frame = spark.createDataFrame([(3.0, None, None), (None, None, None)], "id double, name int, at date")
    assert [r["id"] for r in conform_to_schema(frame, schema).collect()] == [3, None]
    with pytest.raises(Exception, match="3.7"):
        conform_to_schema(spark.createDataFrame([(3.7, None, None)], "id double, name int, at date"), schema).collect()


def test_amounts_beyond_ten_billion_convert_exactly(spark):
    amounts = [2e10, -2.5e10, 1.99, 0.0, None, 9999999999.99]
    frame = spark.createDataFrame([(a,) for a in amounts], "amount double")
    got = [r[0] for r in frame.select(convert_amount("amount", F.lit("15750.123456789").cast("decimal(18,9)"))).collect()]
    expected = [None if a is None else (Decimal(repr(a)) * Decimal("15750.123456789")).quantize(Decimal("1e-9"), "ROUND_HALF_UP")
                for a in amounts]
    assert got == expected
