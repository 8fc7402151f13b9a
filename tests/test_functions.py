import datetime as dt

from pyspark.sql import functions as F

from rowcraft.functions import (
    after_last,
    before_first,
    field_or_last,
    parse_long_date,
    percent,
    recode_yes_no,
    safe_divide,
    whole_seconds,
)


def test_parse_long_date_accepts_only_the_full_form(spark):
    cases = {
        "March 7, 2015": dt.date(2015, 3, 7),
        "march 07, 2015": dt.date(2015, 3, 7),
        "MARCH 7, 2015": dt.date(2015, 3, 7),
        "December 31, 2019": dt.date(2019, 12, 31),
        "Mar 7, 2015": None,
        " March 7, 2015": None,
        "March 7, 2015 ": None,
        "2015-03-07": None,
        "February 30, 2015": None,
        "March 7, 15": None,
        "March 007, 2015": None,
        "March 7,2015": None,
        "": None,
        "unknown": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_long_date("s").alias("d")).collect()}
    assert got == cases


def test_splitting_keeps_spaces_and_short_inputs(spark):
    rows = [("a, b, c", "a", " b", " c"), ("a, b", "a", " b", " b"), ("a", "a", "a", "a"),
            ("a,b,c,d", "a", "b", "d"), ("a,", "a", "", ""), ("", "", "", ""), (None, None, None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "x string")
    got = df.select("x", before_first("x").alias("f"), field_or_last("x", 2).alias("s"),
                    after_last("x").alias("l")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)


def test_recode_only_single_letters_any_case(spark):
    values = ["Y", "y", "N", "n", " Y", "Yes ", "Yes", "No", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.r for r in df.select(recode_yes_no("v").alias("r")).collect()]
    assert got == ["Yes", "Yes", "No", "No", " Y", "Yes ", "Yes", "No", "x", None]
    twice = df.select(recode_yes_no(recode_yes_no("v")).alias("r")).collect()
    assert [r.r for r in twice] == got


def test_safe_divide_and_percent(spark):
    df = spark.createDataFrame([(1, 4), (5, 0), (None, 2), (3, None), (-2, 4)], "a bigint, b bigint")
    got = df.select(safe_divide("a", "b").alias("q"), percent("a", "b").alias("p")).collect()
    assert [(r.q, r.p) for r in got] == [(0.25, 25.0), (None, None), (None, None), (None, None),
                                         (-0.5, -50.0)]


def test_whole_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 678901),)], "t timestamp_ntz")
    assert df.select(whole_seconds("t").alias("s")).first().s == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert dict(df.select(whole_seconds(F.col("t")).alias("s")).dtypes)["s"] == "timestamp_ntz"
