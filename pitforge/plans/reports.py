"""Dashboard report jobs over the stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.operators import reports
from pitforge.plans import crawl, process, train

TODAY = crawl.TODAY


def company_fundamentals(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Per code, the latest auction's EPS, growth, ROE, book value per share and debt ratio."""
    base = crawl.bid_info(spark, root, today).select(*presets.KEY)
    fin = crawl.financial_features(spark, root, today)
    return reports.fundamentals(base.join(fin, on=presets.KEY, how="left"))


def scatter_points(spark: SparkSession, root: str, today=TODAY, x: str = "gap_pct", y: str = "profit_rate",
                   size: str = "mean_amount") -> DataFrame:
    return reports.scatter_points(process.wide_table(spark, root, today), x, y, size)


def pair_regression(spark: SparkSession, root: str, today=TODAY, x: str = "gap_pct", y: str = "profit_rate",
                    size: str = "mean_amount") -> DataFrame:
    return reports.pair_regression(process.wide_table(spark, root, today), x, y, size)


def period_rollup(spark: SparkSession, root: str, today=TODAY, column: str = "profit_rate", grain: str = "month",
                  how: str = "mean") -> DataFrame:
    """Label statistics per period of bid start over the labelled auctions."""
    labels = crawl.listing_labels(spark, root, today)
    return reports.period_rollup(labels, column, "bid_start", grain, how)


def top_feature_table(spark: SparkSession, root: str, today=TODAY, display: dict | None = None,
                      budget: train.Budget = train.FULL) -> DataFrame:
    return reports.top_features(train.selected(spark, root, today, budget), display=display)


def label_history(spark: SparkSession, root: str, store: str | None = None, today=TODAY, label: str = "avg_markup",
                  budget: train.Budget = train.FULL) -> DataFrame:
    """Actual and champion-predicted values of one label for completed auctions."""
    bt = train.backtest(spark, root, store, today, budget=budget)
    return reports.label_history(bt.select(*presets.KEY, F.col(f"actual_{label}").alias("actual"),
                                           F.col(f"pred_{label}").alias("predicted")))


def mean_error_series(spark: SparkSession, root: str, store: str | None = None, today=TODAY,
                      budget: train.Budget = train.FULL) -> DataFrame:
    """How far the champions' predictions of completed auctions are off over time."""
    return reports.mean_error_series(train.backtest(spark, root, store, today, budget=budget))


def implied_bid_prices(spark: SparkSession, root: str, store: str | None = None, today=TODAY,
                       budget: train.Budget = train.FULL) -> DataFrame:
    """Open auctions priced with the champions' predicted rates."""
    rates = train.pending_scores(spark, root, store, today, budget=budget).select(
        *presets.KEY, *[F.col(f"pred_{lab}").alias(lab) for lab in presets.LABELS])
    return reports.implied_prices(crawl.open_auction_list(spark, root, today), rates)
