"""Crawl stage: from landed tables to per-auction feature and label tables.

Order of the daily run: clean the auction feed, then compute trade, market, revenue and
financial features for every anchor (``as_of = least(today, bid_start)``), then label
listed auctions. Every step is one lazy plan; only the writers trigger work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.functions.text import parse_accounting_amount, roc_period_quarter, roc_period_year
from pitforge.operators import auctions as auc
from pitforge.operators import features as feat
from pitforge.operators import keyed, temporal
from pitforge.session import stored
from pitforge.sources import sinks
from pitforge.sources.tables import BID_INFO_SCHEMA, Tables

TODAY = "2027-01-01"
ANCHOR = presets.KEY


# ---------------------------------------------------------------- auction feed

def bid_info(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Cleaned auctions: one typed first-listing row per (code, bid_start) with status."""
    return auc.ingest_feed(Tables(spark, root).auctions, today=today)


def null_sentinel_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with sentinel text nulled and the rest trimmed."""
    df = auc.clean_sentinels(Tables(spark, root).auctions)
    return df.select(*presets.AUCTION_TEXT_COLUMNS, "bid_start", "fetched_at")


def first_listing_filter(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that are uncancelled first listings, with the issue type normalised."""
    df = auc.filter_first_listings(auc.clean_sentinels(Tables(spark, root).auctions))
    return df.select("code", "bid_start", "market", "issue_type", "fetched_at")


def auction_key_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery per auction key and the number of delivered copies."""
    return auc.key_dedupe(Tables(spark, root).auctions).select("code", "bid_start", "fetched_at", "copies",
                                                              "floor_price")


def anchors(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Point-in-time anchors from the narrow key path (only five feed columns are read)."""
    return auc.anchors(auc.auction_keys(Tables(spark, root).auctions), today)


def chronological_order(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Global 0-based position of every auction by (bid_start, code)."""
    from pitforge.operators.ordering import global_position

    keys = bid_info(spark, root, today).select(*ANCHOR)
    return global_position(keys, ["bid_start", "code"], "seq").select("code", "bid_start", "seq")


def run_bid_info(spark: SparkSession, root: str, table_root: str, today=TODAY) -> str:
    """Write the cleaned feed as a new bid_info snapshot laid out by bid month.
    Rerunning with the same feed writes an identical table."""
    df = bid_info(spark, root, today)
    return sinks.write_snapshot(sinks.conform(df, BID_INFO_SCHEMA), table_root)


# ---------------------------------------------------------------- trade history

def daily_bar_current(spark: SparkSession, root: str) -> DataFrame:
    """One current row per (code, date) with the number of distinct delivered versions."""
    return temporal.bar_versions(Tables(spark, root).daily_bars)


def trailing_price_window(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """The last ten bars strictly before each anchor's as_of (from the previous month on)."""
    a = anchors(spark, root, today)
    bars = temporal.looked_up_bars(a, Tables(spark, root).daily_bars)
    w = temporal.trailing_price_window(a, bars)
    return w.select(*ANCHOR, "date", F.col("pos").cast("int").alias("pos"), "avg_price", "shares", "trades")


def price_features(spark: SparkSession, root: str, today=TODAY, anchor_df: DataFrame | None = None) -> DataFrame:
    """history_price_info: eleven price features per anchor; anchors without bars get NULLs."""
    a = anchor_df if anchor_df is not None else anchors(spark, root, today)
    bars = temporal.looked_up_bars(a, Tables(spark, root).daily_bars)
    feats = feat.price_features(temporal.trailing_price_window(a, bars))
    return keyed.pad_missing_keys(a, feats).select(*ANCHOR, *presets.PRICE_FEATURES)


# ---------------------------------------------------------------- market context

def _days(spark, root, today):
    return feat.distinct_as_of(anchors(spark, root, today))


def trailing_market_dates(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """The ten investor-flow dates before each as_of, skipping the newest of the look-back."""
    return temporal.trailing_dates(_days(spark, root, today), Tables(spark, root).investor_flows.select("date"))


def institutional_flow_features(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return feat.institutional_flow(_days(spark, root, today), Tables(spark, root).investor_flows)


def margin_change_features(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return feat.margin_change(_days(spark, root, today), Tables(spark, root).margin_balances)


def us_index_returns(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return feat.us_index_returns(_days(spark, root, today), Tables(spark, root).index_bars)


def local_index_stats(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return feat.local_index_stats(_days(spark, root, today), Tables(spark, root).index_bars)


def market_features(spark: SparkSession, root: str, today=TODAY, anchor_df: DataFrame | None = None) -> DataFrame:
    """all_market_info: the 14 market features per anchor."""
    t = Tables(spark, root)
    a = anchor_df if anchor_df is not None else anchors(spark, root, today)
    return feat.market_features(a, t.investor_flows, t.margin_balances, t.index_bars)


# ---------------------------------------------------------------- monthly revenue

def reporting_month_window(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    w = temporal.reporting_months(anchors(spark, root, today), Tables(spark, root).monthly_revenue)
    return w.select(*ANCHOR, "pos", "month", "revenue", "yoy")


def revenue_features(spark: SparkSession, root: str, today=TODAY, anchor_df: DataFrame | None = None) -> DataFrame:
    """revenue_info: six revenue features per anchor (NULLs when the window is incomplete)."""
    a = anchor_df if anchor_df is not None else anchors(spark, root, today)
    window = temporal.reporting_months(a, Tables(spark, root).monthly_revenue)
    feats = feat.revenue_features(window)
    return keyed.pad_missing_keys(a, feats).select(*ANCHOR, *presets.REVENUE_FEATURES)


def padded_revenue_features(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Every auction key with its computed revenue features; keys whose features could not
    be computed (all six NULL) get a row of NULLs."""
    keys = bid_info(spark, root, today).select(*ANCHOR)
    computed = revenue_features(spark, root, today).filter(
        F.greatest(*[F.col(c).isNotNull().cast("int") for c in presets.REVENUE_FEATURES]) == 1)
    return keyed.pad_missing_keys(keys, computed).select(*ANCHOR, *presets.REVENUE_FEATURES)


# ---------------------------------------------------------------- financial statements

def accounting_amount_parse(spark: SparkSession, root: str) -> DataFrame:
    cells = Tables(spark, root).statement_cells
    return cells.select("code", "period", "scope", "row_no", "label",
                        parse_accounting_amount("current").alias("current_value"),
                        parse_accounting_amount("prior").alias("prior_value"))


def roc_period_parse(spark: SparkSession, root: str) -> DataFrame:
    f = Tables(spark, root).filings
    return f.select("code", "index_year", "row_no", "period", "scope",
                    roc_period_year("period").alias("year"), roc_period_quarter("period").alias("quarter"),
                    "uploaded")


def latest_filing_lookup(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return temporal.latest_filing(anchors(spark, root, today), Tables(spark, root).filings)


def line_item_resolve(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feat.line_items(t.statement_cells, t.synonyms)


def financial_features(spark: SparkSession, root: str, today=TODAY, anchor_df: DataFrame | None = None) -> DataFrame:
    """fin_stmts: line items of the latest filing before as_of and 15 ratios per anchor."""
    t = Tables(spark, root)
    a = anchor_df if anchor_df is not None else anchors(spark, root, today)
    # Stored, since it is read twice, and so that Spark has no reason to parse the period of every cell to find its year.
    filing = stored(temporal.latest_filing(a, t.filings).select(
        *ANCHOR, roc_period_year("period").alias("year"), roc_period_quarter("period").alias("quarter"),
        F.trim("scope").alias("scope"), feat.period_key("period").alias("period_key")))
    # Only the statements of the chosen filings are parsed.
    items = feat.line_items(t.statement_cells, t.synonyms, statements=filing)
    filing = filing.drop("period_key")
    # A filing without any item counts as none, so its auction gets NULL in every column.
    joined = filing.join(items, on=["code", "year", "quarter", "scope"])
    ratios = feat.financial_ratios(joined)
    return keyed.pad_missing_keys(a, ratios).select(*ANCHOR, *feat.FIN_STMTS_COLUMNS)


# ---------------------------------------------------------------- labels

def first_trade_lookup(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    bars = temporal.first_trade_after(bid_info(spark, root, today), Tables(spark, root).listed_bars)
    return bars.select(*ANCHOR, "listing_date", "bar_date",
                       F.datediff("bar_date", "listing_date").cast("int").alias("days_after"),
                       "open", "close", "volume")


def listing_labels(spark: SparkSession, root: str, today=TODAY, auctions_df: DataFrame | None = None) -> DataFrame:
    """target_variable: first-day bar and three outcome labels per completed auction."""
    a = auctions_df if auctions_df is not None else bid_info(spark, root, today)
    done = a.filter(F.col("status") == presets.ALL_COMPLETE)
    bars = temporal.first_trade_after(done, Tables(spark, root).listed_bars)
    return feat.outcome_labels(done, bars)


# ---------------------------------------------------------------- monitoring

def table_freshness(spark: SparkSession, root: str, tables=("auctions", "daily_bars", "feed_payloads"),
                    ts_col: str = "fetched_at") -> DataFrame:
    """Row count and newest landing time per landed table (NULL newest when empty)."""
    t = Tables(spark, root)
    parts = [getattr(t, name).agg(F.count(F.lit(1)).alias("row_count"), F.max(ts_col).alias("newest"))
             .select(F.lit(name).alias("table_name"), "row_count", "newest") for name in tables]
    return keyed.union_batches(parts)


def open_auction_list(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Auctions still open or awaiting listing, for the dashboard."""
    from pitforge.operators.reports import open_auctions

    return open_auctions(bid_info(spark, root, today))


def retrain_gate(spark: SparkSession, root: str, today=TODAY, last_count: int | None = 435,
                 threshold: int = presets.RETRAIN_THRESHOLD) -> DataFrame:
    """Whether enough auctions completed since the last training to retrain."""
    from pitforge.operators.models import retrain_due

    return retrain_due(bid_info(spark, root, today), last_count, threshold)

