"""Scalar expressions on hand-built rows, including the awkward ones."""

import datetime as dt
import math

from pyspark.sql import functions as F

from pitforge.functions.numeric import cap, div, exact_mean, half_even
from pitforge.functions.text import (clean_text, parse_accounting_amount, parse_roc_date, roc_period_quarter,
                                     roc_period_year)
from pitforge.operators.features import growth


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_half_even_rounds_decimal_ties(spark):
    df = spark.createDataFrame([(2.5, 0), (0.0125, 3), (2.675, 2), (3.5, 0), (-2.5, 0)], "x double, d int")
    got = [r[0] for r in df.select(
        F.when(F.col("d") == 0, half_even("x", 0)).when(F.col("d") == 2, half_even("x", 2))
         .otherwise(half_even("x", 3))).collect()]
    assert got == [2.0, 0.012, 2.68, 4.0, -2.0]


def test_half_even_keeps_infinity_and_null(spark):
    df = one_col(spark, [float("inf"), float("-inf"), None, float("nan")], "double")
    got = [r[0] for r in df.select(half_even("x", 3)).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] is None and got[3] is None


def test_div_is_ieee(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 2.0), (24.69, 20.0)], "a double, b double")
    got = [r[0] for r in df.select(div("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] is None and got[3] is None
    assert got[4] == 1.2345


def test_cap_clips_infinities_and_keeps_null(spark):
    df = one_col(spark, [float("inf"), -25.0, 3.0, None], "double")
    assert [r[0] for r in df.select(cap("x")).collect()] == [10.0, -10.0, 3.0, None]


def test_sentinels_then_trim(spark):
    # Made-up feed text: sentinels, padded values and look-alikes that must survive.
    df = one_col(spark, ["N/A", "-", " nan ", " a ", "Nan", "", " ", "　x　"], "string")
    got = [r[0] for r in df.select(clean_text("x")).collect()]
    assert got == [None, None, "nan", "a", "Nan", None, None, "x"]


def test_accounting_amounts(spark):
    df = one_col(spark, ["(1,234.5)", "-12", "1-2", "", "-", " 1,234 ", None, "(3.43)"], "string")
    got = [r[0] for r in df.select(parse_accounting_amount("x")).collect()]
    assert got == [-1234.5, -12.0, None, None, None, 1234.0, None, -3.43]


def test_roc_dates(spark):
    df = one_col(spark, ["114/01/31 09:00", "114/02/30", "113/11/14 10:12:33", "junk", None], "string")
    got = [r[0] for r in df.select(parse_roc_date("x")).collect()]
    assert got == [dt.date(2025, 1, 31), None, dt.date(2024, 11, 14), None, None]


def test_roc_periods_ignore_spacing(spark):
    df = one_col(spark, ["113 年 第二季", "113年第二季", "113　年　第四季", "113 年 第五季", "Q2"], "string")
    got = [(r[0], r[1]) for r in df.select(roc_period_year("x"), roc_period_quarter("x")).collect()]
    assert got == [(2024, 2), (2024, 2), (2024, 4), (None, None), (None, None)]


def test_growth_rules(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (None, 4.0), (-2.0, -4.0), (float("inf"), 2.0)],
                               "c double, p double")
    got = [r[0] for r in df.select(growth("c", "p")).collect()]
    assert got[:4] == [0.0, 0.0, None, 0.5] and got[4] == math.inf


def test_large_amounts_stay_in_means(spark):
    mean = lambda values: one_col(spark, values, "double").agg(exact_mean("x")).collect()[0][0]
    assert mean([3e16, 1.0]) == 1.5e16 and mean([4e22, 2.0, float("inf"), None]) == 2e22
    assert mean([0.1, 0.2, float("inf")]) == 0.15 and mean([float("inf")]) == math.inf and mean([None]) is None
