"""Edge values of well coordinates, the filtered-positive rules and the warehouse current flag."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.functions import classifier
from assayflow.functions.wells import pad_message_well, pad_report_well, unpad_well, well_index
from assayflow.operators import warehouse


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def test_well_numbers(spark):
    df = one_column(spark, ["B7", "F03", "H11", "A00", "B15", "Q01", "A1", None])
    got = [r[0] for r in df.select(well_index(F.col("v"))).collect()]
    assert got == [19, 63, 95, None, None, None, 1, None]


def test_unpadding(spark):
    df = one_column(spark, ["A01", "A10", "B01010", "H12"])
    assert [r[0] for r in df.select(unpad_well(F.col("v"))).collect()] == ["A1", "A10", "B1010", "H12"]


def test_padding(spark):
    df = one_column(spark, ["A2", "A00", "A12", "H9", "I1", "A10"])
    assert [r[0] for r in df.select(pad_report_well(F.col("v"))).collect()] == ["A02", "A00", "A12", "H09", "I01", "A10"]
    assert [r[0] for r in df.select(pad_message_well(F.col("v"))).collect()] == ["A02", "A00", "A12", "H09", "I1", "A10"]


CQ = T.DecimalType(38, 34)
SAMPLE = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("root_sample_id", T.StringType()),
        T.StructField("ch1_cq", CQ),
        T.StructField("ch2_cq", CQ),
        T.StructField("ch3_cq", CQ),
    ]
)


@pytest.mark.parametrize(
    "row,v0,v1,v2,v3",
    [
        (("POSITIVE", "R1", None, None, None), True, True, True, True),
        ((" Positive", "R1", None, None, None), False, False, False, False),
        (("Positive", "R1", decimal.Decimal(31), decimal.Decimal(40), decimal.Decimal(35)), True, False, False, False),
        (("Positive", "R1", decimal.Decimal(31), decimal.Decimal("30"), None), True, True, True, True),
        (("Positive", "CBIQA_1", None, None, None), True, False, False, False),
        (("Positive", "ZZA9", None, None, None), True, True, True, False),
        (("Positive", "ZZA0001", None, None, None), True, True, False, False),
        (("Negative", "R1", None, None, None), False, False, False, False),
        ((None, "R1", None, None, None), False, False, False, False),
        (("Positive", None, None, None, None), True, True, True, True),
    ],
)
def test_rule_versions(spark, row, v0, v1, v2, v3):
    df = spark.createDataFrame([row], SAMPLE)
    got = df.select(*[classifier.sample_filtered_positive(v).alias(v) for v in ("v0", "v1", "v2", "v3")]).first()
    assert tuple(got) == (v0, v1, v2, v3)


def test_unknown_version_is_an_error():
    with pytest.raises(ValueError):
        classifier.sample_filtered_positive("v9")


def test_current_flag_is_last_row_per_rna(spark):
    t0 = dt.datetime(2020, 10, 1)
    rows = [("s1", "a", t0), ("s2", "b", t0 + dt.timedelta(1)), ("s3", "c", t0 + dt.timedelta(2)),
            ("s4", "b", t0 + dt.timedelta(3)), ("s5", " ", t0), ("s6", None, t0)]
    schema = T.StructType(
        [T.StructField("sample_id", T.StringType()), T.StructField("rna_id", T.StringType()), T.StructField("created_at", T.TimestampType())]
    )
    got = {r["sample_id"]: r["is_current"] for r in warehouse.flag_current(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"s1": True, "s2": False, "s3": True, "s4": True, "s5": False, "s6": False}
