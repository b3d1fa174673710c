"""Joins that decide what is moved: tables with a row per auction are not broadcast, unknown cells are not shuffled."""

import datetime as dt

from pitforge import presets
from pitforge.operators import features, temporal
from pitforge.plans import process

KEYS = "code string, bid_start date"


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_tables_of_auctions_are_merged(spark):
    day = dt.date(2024, 5, 2)
    base = spark.createDataFrame([("a", day), ("b", day)], KEYS)
    part = spark.createDataFrame([("a", day, 1.0)], f"{KEYS}, eps double")
    labels = spark.createDataFrame([("b", day, 1.0, 2.0, None)], f"{KEYS}, " + ", ".join(f"{c} double" for c in presets.LABELS))
    wide = process.join_parts(base, [part], labels)
    assert "BroadcastHashJoin" not in plan(wide) and "SortMergeJoin" in plan(wide)
    assert sorted(map(tuple, wide.collect())) == [("a", day, 1.0, None, None, None), ("b", day, None, 1.0, 2.0, None)]


def test_auctions_are_merged_with_monthly_reports(spark):
    anchors = spark.createDataFrame([("a", dt.date(2024, 7, 20), dt.date(2024, 7, 20))], f"{KEYS}, as_of date")
    monthly = spark.createDataFrame([("a", dt.date(2024, m, 1), dt.date(2024, m + 1, 9), 100.0 * m, 1.0, 90.0) for m in range(1, 7)],
                                    "code string, month date, reported date, revenue double, yoy double, year_ago_revenue double")
    found = temporal.reporting_months(anchors, monthly)
    assert "BroadcastHashJoin" not in plan(found)
    assert [(r["pos"], r["revenue"]) for r in found.orderBy("pos").collect()] == [(i, 100.0 * (i + 1)) for i in range(1, 6)]


def test_unknown_cells_are_dropped_before_they_are_matched_with_statements(spark):
    scope = presets.SCOPE_CONSOLIDATED
    cells = spark.createDataFrame([("a", "112年第一季", scope, 1, "Assets", "1,000", "900"), ("a", "112年第一季", scope, 2, "Other", "5", "6"),
                                   ("b", "112年第一季", scope, 1, "Assets", "7", "8")],
                                  "code string, period string, scope string, row_no int, label string, current string, prior string")
    synonyms = spark.createDataFrame([("assets", "Assets", 1, 1.0)], "item string, label string, priority int, multiplier double")
    wanted = cells.where("code = 'a'").select("code", features.period_key("period").alias("period_key"), "scope")
    found = features.line_items(cells, synonyms, statements=wanted)
    tree = found._jdf.queryExecution().optimizedPlan().toString()
    assert tree.index("Join LeftSemi") < tree.index("Join Inner")
    assert [(r["code"], r["assets"], r["prior_assets"]) for r in found.collect()] == [("a", 1000.0, 900.0)]


def test_periods_of_cells_are_not_parsed_if_their_statements_are_dated(spark):
    scope = presets.SCOPE_CONSOLIDATED
    cells = spark.createDataFrame([("a", "112 年第一季", scope, 1, "Assets", "1,000", "900"), ("b", "112年第一季", scope, 1, "Assets", "7", "8")],
                                  "code string, period string, scope string, row_no int, label string, current string, prior string")
    synonyms = spark.createDataFrame([("assets", "Assets", 1, 1.0)], "item string, label string, priority int, multiplier double")
    wanted = spark.createDataFrame([("a", "112年第一季", scope, 2023, 1)] * 2, "code string, period_key string, scope string, year int, quarter int")
    found = features.line_items(cells, synonyms, statements=wanted)
    assert "第[一二三四]季" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r["code"], r["year"], r["quarter"], r["assets"], r["prior_assets"]) for r in found.collect()] == [("a", 2023, 1, 1000.0, 900.0)]
