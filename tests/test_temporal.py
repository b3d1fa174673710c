"""Boundary days of the point-in-time joins."""

import datetime as dt

from pitforge.operators import features as feat
from pitforge.operators import temporal

D = dt.date


def test_first_trade_day_seven_matches_day_eight_does_not(spark):
    anchors = spark.createDataFrame([("a", D(2025, 1, 1), D(2025, 2, 1)), ("b", D(2025, 1, 1), D(2025, 2, 1))],
                                    "code string, bid_start date, listing_date date")
    bars = spark.createDataFrame([("a", D(2025, 2, 8), 10.0), ("b", D(2025, 2, 9), 11.0)],
                                 "code string, date date, close double")
    got = {r["code"]: r["bar_date"] for r in temporal.first_trade_after(anchors, bars, measures=("close",)).collect()}
    assert got == {"a": D(2025, 2, 8)}


def test_trailing_dates_skip_newest_keep_ten(spark):
    as_of = spark.createDataFrame([(D(2025, 3, 1),)], "as_of date")
    dates = spark.createDataFrame([(D(2025, 2, d),) for d in range(1, 13)], "date date")
    got = sorted(r["date"].day for r in temporal.trailing_dates(as_of, dates).collect())
    assert got == list(range(2, 12))


def test_reporting_months_publication_lag(spark):
    anchors = spark.createDataFrame([("a", D(2025, 3, 10), D(2025, 3, 10)), ("a", D(2025, 3, 11), D(2025, 3, 11))],
                                    "code string, bid_start date, as_of date")
    months = [D(2024, m, 1) for m in range(8, 13)] + [D(2025, m, 1) for m in (1, 2)]
    monthly = spark.createDataFrame([("a", m, 1.0, 1.0, 1.0, m) for m in months],
                                    "code string, month date, revenue double, yoy double, year_ago_revenue double, "
                                    "reported date")
    got = {}
    for r in temporal.reporting_months(anchors, monthly).collect():
        got.setdefault(r["bid_start"], []).append((r["pos"], r["month"]))
    assert [m for _, m in sorted(got[D(2025, 3, 10)])] == [D(2024, 9, 1), D(2024, 10, 1), D(2024, 11, 1),
                                                           D(2024, 12, 1), D(2025, 1, 1)]
    assert [m for _, m in sorted(got[D(2025, 3, 11)])][-1] == D(2025, 2, 1)


def test_filing_uploaded_on_as_of_is_not_used(spark):
    anchors = spark.createDataFrame([("a", D(2025, 5, 1), D(2025, 5, 1))], "code string, bid_start date, as_of date")
    filings = spark.createDataFrame([
        ("a", 2025, 1, "114 年 第一季", "IFRSs合併財報", D(2025, 5, 1)),
        ("a", 2025, 2, "113 年 第四季", "IFRSs合併財報", D(2025, 3, 1)),
        ("a", 2025, 3, "113 年 第四季", "IFRSs個別財報", D(2025, 4, 1)),
    ], "code string, index_year int, row_no int, period string, scope string, uploaded date")
    got = temporal.latest_filing(anchors, filings).collect()
    assert [(r["row_no"], r["uploaded"]) for r in got] == [(2, D(2025, 3, 1))]


def revenue(spark, values, yoy=10.0):
    rows = [("a", D(2025, 1, 1), i + 1, float(v), yoy) for i, v in enumerate(values)]
    window = spark.createDataFrame(rows, "code string, bid_start date, pos int, revenue double, yoy double")
    return feat.revenue_features(window).collect()[0]


def test_revenue_doubling(spark):
    r = revenue(spark, [100, 200, 400, 800, 1600])
    assert (r["rev_mom"], r["rev_cv"], r["rev_up_share"], r["rev_trend_r2"]) == (1.0, 0.88, 1.0, 1.0)


def test_revenue_zeros_and_a_jump(spark):
    r = revenue(spark, [0, 0, 0, 0, 0])
    assert (r["rev_mom"], r["rev_cv"], r["rev_up_share"], r["rev_trend_r2"]) == (None, 0.0, 0.0, 0.0)
    r = revenue(spark, [5, 5, 5, 0, 7])
    assert r["rev_mom"] == float("inf") and r["rev_up_share"] == 0.25 and r["rev_trend_r2"] == 0.0


def test_revenue_null_yoy_voids_row(spark):
    r = revenue(spark, [1, 2, 3, 4, 5], yoy=None)
    assert all(r[c] is None for c in ["rev_latest", "rev_yoy", "rev_mom", "rev_cv"])


def test_price_return_one_bar_and_zero_first_price(spark):
    rows = [("a", D(2025, 1, 1), 1, 0.0, 1.0, 1.0, 1.0, 1, 1),
            ("b", D(2025, 1, 1), 1, 12.0, 1.0, 1.0, 1.0, 1, 1), ("b", D(2025, 1, 1), 2, 0.0, 1.0, 1.0, 1.0, 1, 1)]
    w = spark.createDataFrame(rows, "code string, bid_start date, pos int, avg_price double, amount double, "
                                    "high double, low double, trades long, shares long")
    got = {r["code"]: r["price_return"] for r in feat.price_features(w).collect()}
    assert got == {"a": 0.0, "b": 0.0}


def test_outcome_labels(spark):
    auctions = spark.createDataFrame([("a", D(2025, 1, 1), D(2025, 2, 1), 50.0, 60.0, 65.0),
                                      ("b", D(2025, 1, 1), D(2025, 2, 1), 0.0, 60.0, 65.0)],
                                     "code string, bid_start date, listing_date date, floor_price double, "
                                     "min_win_price double, avg_win_price double")
    bars = spark.createDataFrame([(c, D(2025, 1, 1), 1, 1.0, 1.0, 1.0, 1.0, 80.0, 0.0, 1) for c in "ab"],
                                 "code string, bid_start date, volume long, amount double, open double, high double, "
                                 "low double, close double, spread double, trades long")
    got = {r["code"]: (r["profit_rate"], r["min_markup"], r["avg_markup"])
           for r in feat.outcome_labels(auctions, bars).collect()}
    assert got == {"a": (0.6, 0.2, 0.3), "b": (None, None, None)}


def test_auction_without_a_bar_has_no_labels(spark):
    key = [("1", D(2024, 1, 2)), ("2", D(2024, 1, 2))]
    auctions = spark.createDataFrame([(*k, D(2024, 2, 1), 10.0, 12.0, 13.0) for k in key],
                                     "code string, bid_start date, listing_date date, floor_price double, min_win_price double, avg_win_price double")
    bars = spark.createDataFrame([(*key[0], 1, 1.0, 1.0, 1.0, 1.0, 11.0, 1.0, 1)],
                                 "code string, bid_start date, volume long, amount double, open double, high double, low double, close double, spread double, trades long")
    got = {r["code"]: (r["profit_rate"], r["min_markup"], r["avg_markup"]) for r in feat.outcome_labels(auctions, bars).collect()}
    assert got == {"1": (0.1, 0.2, 0.3), "2": (None, None, None)}


def test_only_bars_of_looked_up_months_are_collapsed(spark):
    anchors = spark.sql("select 'a' code, date'2024-03-05' bid_start, date'2024-03-05' as_of")
    bars = spark.sql("""select code, cast(day as date) date, cast(price as double) avg_price, 1D amount, 1D high, 1D low, 1L trades, 1L shares,
        cast(fetched as timestamp_ntz) fetched_at from values
        ('a', '2024-01-31', 1, '2024-02-01'), ('a', '2024-02-01', 2, '2024-02-02'), ('a', '2024-02-01', 3, '2024-02-03'),
        ('a', '2024-03-04', 4, '2024-03-05'), ('a', '2024-03-05', 5, '2024-03-06'), ('a', '2024-04-01', 6, '2024-04-02'),
        ('b', '2024-03-04', 7, '2024-03-05') as t(code, day, price, fetched)""")
    kept = temporal.looked_up_bars(anchors, bars)
    assert sorted(r["avg_price"] for r in kept.collect()) == [3, 4, 5]
    window = temporal.trailing_price_window(anchors, kept).orderBy("pos").collect()
    assert [(r["pos"], r["avg_price"]) for r in window] == [(1, 4), (2, 3)]
