"""Edge cases of the column functions (ids, dates, rounding, titles)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pubmart.functions import chosen_title, clean_id, resolve_date, round_half_up_ratio, two_letter_country

P = "https://ids.example/"


@pytest.mark.parametrize(
    "raw, expected",
    [
        (P + "W1", "W1"),
        (P + "works/W1", "W1"),
        ("\tW1\t", "W1"),
        (" \n" + P + "W1　", "W1"),
        ("http://other.example/W1", "http://other.example/W1"),
        ("http://ids.example/W1", "http://ids.example/W1"),
        ("w1", "w1"),
        (None, None),
        ("", None),
        ("   ", None),
        (P + "W1/", None),
        (" ", None),
    ],
)
def test_clean_id(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "x string")
    assert df.select(clean_id(F.col("x")).alias("c")).first()["c"] == expected


@pytest.mark.parametrize(
    "text, year, expected",
    [
        ("2020-03-01T10:00", None, dt.date(2020, 3, 1)),
        ("2020-3-1", None, dt.date(2020, 3, 1)),
        ("2020-02-30", 2018, dt.date(2018, 1, 1)),
        ("2020-03", 2018, dt.date(2018, 1, 1)),
        ("2020", 2018, dt.date(2018, 1, 1)),
        ("n/a", 2018, dt.date(2018, 1, 1)),
        ("0000-01-01", 2018, dt.date(2018, 1, 1)),
        (" 2020-03-01", 2018, dt.date(2018, 1, 1)),
        ("2020-3-1T10:00", 2018, dt.date(2018, 1, 1)),
        (None, None, dt.date(1900, 1, 1)),
        (None, 0, dt.date(1900, 1, 1)),
        (None, -5, dt.date(1900, 1, 1)),
        (None, 10000, dt.date(1900, 1, 1)),
        (None, 9999, dt.date(9999, 1, 1)),
    ],
)
def test_resolve_date(spark, text, year, expected):
    df = spark.createDataFrame([(text, year)], "t string, y int")
    assert df.select(resolve_date(F.col("t"), F.col("y")).alias("d")).first()["d"] == expected


@pytest.mark.parametrize(
    "num, den, digits, expected",
    [(201, 200, 2, 1.01), (1, 3, 2, 0.33), (2, 3, 2, 0.67), (1, 8, 2, 0.13), (5, 1000, 2, 0.01),
     (-201, 200, 2, -1.01), (0, 7, 2, 0.0), (7, 0, 2, None), (None, 3, 2, None), (1, 20, 1, 0.1)],
)
def test_round_half_up_ratio(spark, num, den, digits, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(round_half_up_ratio(F.col("n"), F.col("d"), digits).alias("r")).first()["r"]
    assert got == expected


def test_titles_and_countries(spark):
    rows = [("", "Alt", "USA"), (None, None, ""), ("  ", "Alt", None), ("T", "Alt", "u")]
    df = spark.createDataFrame(rows, "t string, a string, c string")
    got = df.select(chosen_title(F.col("t"), F.col("a")).alias("x"), two_letter_country(F.col("c")).alias("y")).collect()
    assert [(r.x, r.y) for r in got] == [("Alt", "US"), (None, None), ("  ", None), ("T", "u")]
