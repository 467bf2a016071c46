"""Column functions on hand-made rows, including blanks, NULLs and odd spacing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    elapsed_hours, format_by_year, late_flag, normalize_mixed_date, parse_export_time, split_street,
    try_parse_export_time,
)

STREETS = [
    ("42 Elm Street", "Elm Street", "42"),
    ("12B High St", "High St", "12B"),
    ("Calle Sol 7a", "Calle Sol", "7a"),
    ("10 Route 66", "Route 66", "10"),
    ("5th Avenue", "5th Avenue", ""),
    ("123", "123", ""),
    ("   ", "", ""),
    (None, "", ""),
    ("  7  Long   Road  ", "Long   Road", "7"),
]


def test_split_street(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in STREETS], "s string")
    got = [tuple(r) for r in df.select(split_street(F.col("s")).alias("p")).select("p.*").collect()]
    assert got == [(n, h) for _, n, h in STREETS]


DATES = [
    (dt.datetime(2014, 3, 4, 10, 5), "04/03/2014 10:05"),
    (dt.datetime(2015, 3, 4, 10, 5), "03/04/2015 10:05"),
    (dt.datetime(2016, 3, 4, 10, 5), "03/04/16 10:05"),
    (dt.datetime(2017, 3, 4, 10, 5), "04/03/2017 10:05"),
    (dt.datetime(2018, 1, 31, 0, 0), "31/01/2018 00:00"),
]


def test_format_by_year_and_back(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t timestamp_ntz")
    out = df.select(format_by_year(F.col("t")).alias("s"))
    assert [r.s for r in out.collect()] == [s for _, s in DATES]
    back = out.select(normalize_mixed_date(F.col("s")).alias("d")).collect()
    assert [r.d for r in back] == [t.date() for t, _ in DATES]


def test_lenient_parse_rejects_invalid(spark):
    texts = ["4/5/2015 17:56", "13/5/2015 1:00", "2/30/2016 1:00", "4/5/2015 24:00", " 4/5/2015 1:00",
             "4/45/2015 1:00", "0/5/2015 1:00", "", None, "12/31/2017 9:07"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(try_parse_export_time(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2015, 4, 5, 17, 56), None, None, None, None, None, None, None, None,
                   dt.datetime(2017, 12, 31, 9, 7)]


def test_strict_parse_fails_on_bad_value(spark):
    df = spark.createDataFrame([("4/5/2015 17:56",), ("not a date",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_export_time(F.col("s"))).collect()


def test_elapsed_hours_truncates_toward_zero(spark):
    rows = [(dt.datetime(2020, 1, 1, 10, 59), dt.datetime(2020, 1, 1, 11, 1), 0),
            (dt.datetime(2020, 1, 1, 10, 0), dt.datetime(2020, 1, 1, 12, 30), 2),
            (dt.datetime(2020, 1, 1, 12, 30), dt.datetime(2020, 1, 1, 10, 0), -2),
            (dt.datetime(2020, 1, 1, 10, 0), None, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, h long")
    got = df.select(elapsed_hours(F.col("a"), F.col("b")).alias("x"), "h").collect()
    assert all(r.x == r.h for r in got)


def test_late_flag(spark):
    df = spark.createDataFrame([("Late delivery",), ("Shipping on time",), (None,)], "s string")
    assert [r.f for r in df.select(late_flag(F.col("s")).alias("f")).collect()] == [1, 0, None]
