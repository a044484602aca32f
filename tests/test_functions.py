"""Scalar behaviour of the column expressions."""

from decimal import Decimal

import datetime as dt

from orderstar.functions import (
    clean_id, full_name, normalize_text, number_or_zero, parse_date_lenient, squeeze_alnum, title_case,
)
from orderstar.functions.dates import month_period
from orderstar.operators.aggregates import group_mode


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {typ}")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_normalize_text(spark):
    got = one_col(spark, [" Café  Alpha ", "Straße", "O’Neil", "a?b", None, "Ærø\tBåd", "x  y", "ŁÓDŹ"],
                  normalize_text)
    assert got == ["cafe alpha", "strasse", "o'neil", "a?b", "", "aero bad", "x y", "lodz"]


def test_normalize_text_is_idempotent(spark):
    values = [" Café  Alpha ", "Œuvre  ", "ĲSSEL", "İstanbul", "m?ller", "Ñandú", "\t ß  "]
    once = one_col(spark, values, normalize_text)
    twice = one_col(spark, once, normalize_text)
    assert once == twice


def test_clean_id(spark):
    cases = {"27.0": "27", " 7 ": "7", "00501": "501", "12.9": "12", "-0.5": "0", "1e3": "1000", "12D": "12D",
             "inf": "inf", "9007199254740993": "9007199254740993", None: "", "-12.9": "-12", "+5": "5",
             "\t27 ": "27", "123456789012345678901234567890123456789": "123456789012345678901234567890123456789",
             "2.5E-1": "0", "1.5e1": "15", "": ""}
    got = one_col(spark, list(cases), clean_id)
    assert got == list(cases.values())


def test_full_name_keeps_null(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann Lee", None]


def test_parse_date_lenient(spark):
    got = one_col(spark, ["2020-02-06", "06/02/2020", "31/02/2020", "junk", "2024-03-05 14:00:00", "5/3/2024",
                          "2024-13-01", "00/00/0000", None], parse_date_lenient)
    d = dt.datetime
    assert got == [d(2020, 2, 6), d(2020, 2, 6), None, None, d(2024, 3, 5, 14), d(2024, 3, 5), None, None, None]


def test_number_or_zero(spark):
    got = one_col(spark, ["2.50", "x", "NaN", None, "", "free", " 3 ", "1.23455", "Infinity"], number_or_zero)
    assert got == [Decimal("2.5"), 0, 0, 0, 0, 0, Decimal("3"), Decimal("1.2346"), 0]


def test_title_case(spark):
    got = one_col(spark, ["mary smith-jones", "o'neil", "a1b x.y", "élan vital", None], title_case)
    assert got == ["Mary Smith-Jones", "O'Neil", "A1B X.Y", "Élan Vital", None]


def test_squeeze_and_month(spark):
    assert one_col(spark, ["s.a. b's"], squeeze_alnum) == ["sabs"]
    df = spark.createDataFrame([(dt.datetime(1996, 7, 4, 10),)], "d timestamp_ntz")
    assert df.select(month_period("d")).first()[0] == "1996-07"


def test_group_mode(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "sql"), (1, "access"), (2, None), (3, "sql"), (3, "sql"), (3, "access")],
                               "g int, s string")
    got = {r.g: r.m for r in df.groupBy("g").agg(group_mode("s").alias("m")).collect()}
    assert got == {1: "access", 2: "mixed", 3: "sql"}
    assert F is not None
