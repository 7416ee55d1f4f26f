"""Limits of text and decimal columns, and the UUID test."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.functions.expressions import assign_cast, is_uuid_v4


def assigned(spark, value, source, target):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("c", source)]))
    return df.select(assign_cast(F.col("c"), source, target, "c").alias("c")).first()[0]


def test_text_must_fit_a_limited_column(spark):
    assert assigned(spark, "abcde", T.StringType(), T.VarcharType(5)) == "abcde"
    assert assigned(spark, None, T.StringType(), T.VarcharType(5)) is None
    with pytest.raises(Exception, match="longer than varchar"):
        assigned(spark, "abcdef", T.StringType(), T.VarcharType(5))


def test_decimal_bounds_are_exact(spark):
    top = Decimal("9999999999999999.99")
    assert assigned(spark, top, T.DecimalType(20, 2), T.DecimalType(18, 2)) == top
    with pytest.raises(Exception, match="out of range"):
        assigned(spark, Decimal("9999999999999999.995"), T.DecimalType(20, 3), T.DecimalType(18, 2))


def test_a_line_break_after_a_uuid_is_no_part_of_it(spark):
    uuid = "0b1c2d3e-4f50-4a6b-8c7d-9e0f1a2b3c4d"
    df = spark.createDataFrame([(uuid,), (uuid + "\n",)], "c string")
    assert [r[0] for r in df.select(is_uuid_v4(F.col("c"))).collect()] == [True, False]
