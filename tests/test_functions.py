"""Scalar functions: key normalization, packing, time parsing and value text."""

import datetime as dt

import pytest
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ocelot.functions import columns as C


def test_normalize_key_exact_for_64_bit(spark):
    rows = [("1000017.0",), ("", ), (None,), ("9223372036854775807.0",), ("12",), (" 42.0 ",)]
    df = spark.createDataFrame(rows, "k string")
    got = [r[0] for r in df.select(C.normalize_key("k")).collect()]
    assert got == [1000017, None, None, 9223372036854775807, 12, 42]


def test_activity_label_null_part_makes_null(spark):
    df = spark.createDataFrame([("PO", "APPROVE"), ("PO", None), (None, "SUBMIT")], "a string, b string")
    got = [r[0] for r in df.select(C.activity_label(F.col("a"), F.col("b"))).collect()]
    assert got == ["PO APPROVE", None, None]


def test_try_parse_time_rules(spark):
    cases = {
        "2021-03-04": dt.datetime(2021, 3, 4),
        " 2021-03-04 ": dt.datetime(2021, 3, 4),
        "2021-03-04 10:11:12": dt.datetime(2021, 3, 4, 10, 11, 12),
        "2021-03-04T10:11:12.5": dt.datetime(2021, 3, 4, 10, 11, 12, 500000),
        "4712-12-31": dt.datetime(4712, 12, 31),
        "\t2021-03-04\n": dt.datetime(2021, 3, 4),
        "2021-02-30": None,
        "2021-3-4": None,
        "27-MAR-21": None,
        "TBD": None,
        "": None,
        "2021-03-04 10:11": None,
        "2021-03-04x": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r[0]: r[1] for r in df.select("t", C.try_parse_time("t")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_parse_time_is_strict(spark):
    df = spark.createDataFrame([("2021-03-04",), ("2021-03-04T10:11:12.000005",), (None,)], "t string")
    assert [r[0] for r in df.select(C.parse_time("t")).collect()] == [dt.datetime(2021, 3, 4), dt.datetime(2021, 3, 4, 10, 11, 12, 5), None]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        spark.createDataFrame([("TBD",)], "t string").select(C.parse_time("t")).collect()


def test_try_parse_dmy(spark):
    cases = {"27-MAR-21": dt.datetime(2021, 3, 27), "31-JAN-20": dt.datetime(2020, 1, 31),
             "31-FEB-21": None, "27-Mar-21": None, "7-MAR-21": None, "2021-03-27": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", C.try_parse_dmy("t")).collect()}
    assert got == cases


def test_deadline_time_does_not_truncate(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 10, 0),)], "t timestamp_ntz")
    assert df.select(C.deadline_time("t")).first()[0] == dt.datetime(2024, 1, 6, 9, 59)


def test_value_text(spark):
    schema = "i long, d decimal(38,10), t timestamp_ntz, s string"
    df = spark.createDataFrame([(7, decimal.Decimal("1250"), dt.datetime(2024, 1, 2, 3, 4, 5, 6), " a ")], schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    got = df.select(*[C.value_text(c, types[c]) for c in df.columns]).first()
    assert tuple(got) == ("7", "1250.0000000000", "2024-01-02 03:04:05.000006", " a ")


def test_pack_and_unpack(spark):
    df = spark.createDataFrame([(["A_1", "A_2"],), ([],)], "ids array<string>")
    packed = [r[0] for r in df.select(C.pack_objects("ids")).collect()]
    assert packed == ["A_1 AND A_2", None]
    back = spark.createDataFrame([("A_2 AND A_1 AND A_2",), ("",), (None,)], "t string")
    assert [r[0] for r in back.select(C.unpack_objects("t")).collect()] == [["A_1", "A_2"], [], []]


ids = st.lists(st.from_regex(r"[A-Z]{1,6}_[0-9]{1,12}", fullmatch=True), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(ids, min_size=1, max_size=5))
def test_pack_unpack_law(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], T.StructType([T.StructField("ids", T.ArrayType(T.StringType()))]))
    out = df.select(C.id_list("ids").alias("ids")).select("ids", C.unpack_objects(C.pack_objects("ids")).alias("back"))
    for r in out.collect():
        assert r["back"] == r["ids"]
