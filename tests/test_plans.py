"""Plan shape and point-in-time properties of the feature jobs."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pitforge.operators import auctions as auc
from pitforge.operators import features as feat
from pitforge.operators import temporal
from pitforge.plans import crawl
from pitforge.sources.tables import Tables
from tests.helpers import data_dir

JOBS = [crawl.price_features, crawl.revenue_features, crawl.financial_features, crawl.listing_labels,
        crawl.daily_bar_current, crawl.trailing_price_window, crawl.latest_filing_lookup, crawl.line_item_resolve]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_join_or_python_in_feature_plans(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_anchor_scan_reads_only_key_columns(spark):
    df = crawl.price_features(spark, data_dir("sf0.01"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", formatted)
    auction_scan = [s for s in schemas if "issue_type" in s]
    assert auction_scan and all(len(s.split(",")) <= 5 for s in auction_scan)


def test_bar_facts_on_or_after_as_of_change_nothing(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    anchors = auc.anchors(auc.auction_keys(t.auctions), "2027-01-01")
    first = anchors.groupBy("code").agg(F.min("as_of").alias("cut"))
    bars = temporal.current_bars(t.daily_bars)
    # Every bar dated on or after a code's earliest as_of is replaced by a made-up value.
    tampered = (bars.join(first, on="code", how="left")
                    .withColumn("avg_price", F.when(F.col("date") >= F.col("cut"), F.lit(999.0))
                                .otherwise(F.col("avg_price"))).drop("cut"))
    earliest = anchors.join(first.withColumnRenamed("cut", "as_of"), on=["code", "as_of"], how="left_semi")

    def features(b):
        return {tuple(r[:2]): tuple(r[2:]) for r in
                feat.price_features(temporal.trailing_price_window(earliest, b)).collect()}

    assert features(bars) == features(tampered)


def test_results_do_not_depend_on_partition_count(spark):
    root = data_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(crawl.price_features(spark, root).collect())
        b = sorted(crawl.chronological_order(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert sorted(crawl.price_features(spark, root).collect()) == a
        assert sorted(crawl.chronological_order(spark, root).collect()) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_market_facts_on_or_after_as_of_change_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    as_of = dt.date(2024, 6, 14)
    days = spark.createDataFrame([(as_of,)], "as_of date")
    cut = F.lit(as_of)
    # Made-up values replace every market row dated on or after as_of.
    flows = t.investor_flows.withColumn("buy", F.when(F.col("date") >= cut, F.lit(1e15)).otherwise(F.col("buy")))
    margins = t.margin_balances.withColumn(
        "today_balance", F.when(F.col("date") >= cut, F.lit(-1e12)).otherwise(F.col("today_balance")))
    bars = t.index_bars.withColumn("close", F.when(F.col("date") >= cut, F.lit(1.0)).otherwise(F.col("close")))

    def all_features(f, m, b):
        parts = [feat.institutional_flow(days, f), feat.margin_change(days, m), feat.us_index_returns(days, b),
                 feat.local_index_stats(days, b)]
        return [tuple(p.collect()[0]) for p in parts]

    assert all_features(t.investor_flows, t.margin_balances, t.index_bars) == all_features(flows, margins, bars)
