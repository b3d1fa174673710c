"""Process stage: assemble the wide per-auction table and prepare it for training.

Order matters and is kept: join the stage tables, order chronologically, cap ratios,
forward-fill market context, flag missing groups, derive features, then drop incomplete
completed rows. Derived features see capped and filled inputs; dropped rows still feed
the fill.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from pitforge import presets
from pitforge.operators import ordering, preparation
from pitforge.operators.auctions import anchors as make_anchors
from pitforge.plans import crawl, stages
from pitforge.session import stored
from pitforge.sources import keyed_tables

TODAY = crawl.TODAY
ANCHOR = presets.KEY

IDENTITY = ["code", "bid_start", "name", "listing_date", "status"]

#: Feature tables of an auction, each with the job that builds it from the landed tables.
FEATURE_JOBS = {
    "fin_stmts": crawl.financial_features,
    "revenue_info": crawl.revenue_features,
    "history_price_info": crawl.price_features,
    "all_market_info": crawl.market_features,
}
LABEL_TABLE = "target_variable"


def stage(spark: SparkSession, root: str, name: str, today=TODAY, folder: str | None = None) -> DataFrame:
    """The stored table of the cleaned auctions (``bid_info``), of one feature job, or of the labels."""
    folder = folder or stages.folder(spark, root, today)
    if name == "bid_info":
        return stages.table(spark, folder, name, lambda: crawl.bid_info(spark, root, today))

    def build() -> DataFrame:
        base = stage(spark, root, "bid_info", today, folder)
        if name == LABEL_TABLE:
            return crawl.listing_labels(spark, root, today, base)
        return FEATURE_JOBS[name](spark, root, today, make_anchors(base, today))

    return stages.table(spark, folder, name, build)


def keep(rows: DataFrame, table: str) -> DataFrame:
    """Replaces the rows' keys in a lasting table and returns what it then holds for them."""
    keyed_tables.replace_rows(rows, table)
    return keyed_tables.current_table(rows.sparkSession, table, rows.schema).join(rows.select(*ANCHOR), ANCHOR, "left_semi").select(rows.columns)


def auction_table(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Stores the cleaned auctions by month and returns them."""
    return keep(stage(spark, root, "bid_info", today), f"{stages.tables(spark, root)}/bid_info")


def feature_table(spark: SparkSession, root: str, name: str, today=TODAY) -> DataFrame:
    return keep(stage(spark, root, name, today), f"{stages.tables(spark, root)}/{name}")


def price_table(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Replaces and returns the price features of every auction."""
    return feature_table(spark, root, "history_price_info", today)


def market_table(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Replaces and returns the market features of every auction."""
    return feature_table(spark, root, "all_market_info", today)


def revenue_table(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Replaces and returns the revenue features of every auction."""
    return feature_table(spark, root, "revenue_info", today)


def financial_table(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Replaces and returns the financial features of every auction."""
    return feature_table(spark, root, "fin_stmts", today)


def label_table(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Replaces and returns the labels of every completed auction; the stored auctions then count as completed."""
    labels = feature_table(spark, root, LABEL_TABLE, today)
    done = stage(spark, root, "bid_info", today).join(labels.select(*ANCHOR), ANCHOR, "left_semi")
    keyed_tables.replace_rows(done.withColumn("status", F.lit(presets.ALL_COMPLETE)), f"{stages.tables(spark, root)}/bid_info")
    return labels


def refresh_auctions(spark: SparkSession, root: str, store: str, today=TODAY) -> DataFrame:
    """Brings the auctions in ``store`` up to date and returns ``code, bid_start, status, recomputed``.

    Auctions that are completed there stay as they are, with their features and labels. All others in the feed are
    computed from the landed tables now, and stored rows that the feed no longer has go. An auction's status changes
    last, so a run that stops before computes it again.
    """
    feed = crawl.bid_info(spark, root, today)
    held = keyed_tables.current_table(spark, f"{store}/bid_info", feed.schema)
    completed = held.where(F.col("status") == presets.ALL_COMPLETE).select(*ANCHOR)
    work = stored(feed.join(completed, ANCHOR, "left_anti"))
    anchors = make_anchors(work, today)
    with ThreadPoolExecutor(max_workers=len(FEATURE_JOBS) + 1) as pool:
        # No table needs another one: their jobs share the cluster.
        parts = [pool.submit(lambda name, job: keyed_tables.replace_rows(job(spark, root, today, anchors), f"{store}/{name}"), *item)
                 for item in FEATURE_JOBS.items()]
        parts.append(pool.submit(lambda: keyed_tables.replace_rows(crawl.listing_labels(spark, root, today, work), f"{store}/{LABEL_TABLE}", keys=work)))
    for part in parts:
        part.result()
    open_before = held.join(completed, ANCHOR, "left_anti").select(*ANCHOR)
    keys = work.select(*ANCHOR, F.lit(True).alias("recomputed"))
    keyed_tables.replace_rows(work, f"{store}/bid_info", keys=stored(open_before))
    now = keyed_tables.current_table(spark, f"{store}/bid_info", feed.schema)
    return now.join(keys, ANCHOR, "left").select(*ANCHOR, "status", F.coalesce("recomputed", F.lit(False)).alias("recomputed"))


def refreshed_features(spark: SparkSession, root: str, store: str, today=TODAY) -> DataFrame:
    """:func:`refresh_auctions` with one column of each stored table, to see what the run has changed."""
    auctions = refresh_auctions(spark, root, store, today)
    shown = {"history_price_info": "last_price", "revenue_info": "rev_latest", "fin_stmts": "roe", "all_market_info": "main_pct", LABEL_TABLE: "profit_rate"}
    for name, column in shown.items():
        table = keyed_tables.current_table(spark, f"{store}/{name}", StructType([StructField("code", StringType()), StructField("bid_start", DateType()), StructField(column, DoubleType())]))
        auctions = auctions.join(table.select(*ANCHOR, column), ANCHOR, "left")
    return auctions


def kept_wide_features(spark: SparkSession, store: str) -> DataFrame:
    """:func:`wide_features` of the auctions, features and labels that ``store`` holds."""
    bid_info, labels, *parts = (keyed_tables.current_table(spark, f"{store}/{name}") for name in ("bid_info", LABEL_TABLE, *FEATURE_JOBS))
    return prepare_wide(join_parts(bid_info, parts, labels))


def assembled(spark: SparkSession, root: str, today=TODAY, folder: str | None = None,
              parts: Iterable[str] = (*FEATURE_JOBS, LABEL_TABLE)) -> DataFrame:
    """Left join of the cleaned auctions with the stage tables in ``parts``.

    Tables that are not stored yet are built side by side from a few driver threads, so their jobs share the cluster.
    """
    folder = folder or stages.folder(spark, root, today)
    base = stage(spark, root, "bid_info", today, folder)
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = dict(zip(parts, pool.map(lambda name: stage(spark, root, name, today, folder), parts), strict=True))
    labels = found.pop(LABEL_TABLE, None)
    return join_parts(base, list(found.values()), labels)


def join_parts(base: DataFrame, parts: list[DataFrame], labels: DataFrame | None = None) -> DataFrame:
    """Left-join the stage tables to the auctions on the key (labels without their copy
    of listing_date). All of them have a row per auction, so they are merged by key and none
    is broadcast through the driver."""
    df = base
    for p in parts:
        df = df.join(p.hint("merge"), on=ANCHOR, how="left")
    if labels is not None:
        df = df.join(labels.select(*ANCHOR, *presets.LABELS).hint("merge"), on=ANCHOR, how="left")
    return df


def prepare_wide(df: DataFrame) -> DataFrame:
    """Order, cap, fill, flag, derive and drop incomplete rows of an assembled table."""
    df = with_seq(df)
    df = preparation.cap_outliers(df)
    df = ordering.bounded_ffill(df, presets.MARKET_FEATURES)
    df = preparation.missing_flags(df)
    df = preparation.derived_features(df)
    df = preparation.drop_incomplete(df)
    return df.select(*IDENTITY, "seq", *presets.MODEL_FEATURES, *presets.LABELS)


def with_seq(df: DataFrame) -> DataFrame:
    return ordering.global_position(df, ["bid_start", "code"], "seq")


def wide_features(spark: SparkSession, root: str, today=TODAY, folder: str | None = None) -> DataFrame:
    """all_features: identity, status, seq, the 56 model features and the 3 labels, one row
    per auction (completed rows lacking required values dropped)."""
    return prepare_wide(assembled(spark, root, today, folder))


def wide_table(spark: SparkSession, root: str, today=TODAY, folder: str | None = None) -> DataFrame:
    """:func:`wide_features` as a stage table."""
    folder = folder or stages.folder(spark, root, today)
    return stages.table(spark, folder, "all_features", lambda: wide_features(spark, root, today, folder))


def split_table(spark: SparkSession, root: str, today=TODAY, folder: str | None = None) -> DataFrame:
    """The wide table with its ``split`` (train / test / predict), as a stage table."""
    folder = folder or stages.folder(spark, root, today)
    return stages.table(spark, folder, "split",
                        lambda: ordering.chronological_split(wide_table(spark, root, today, folder)))


def training_rows(spark: SparkSession, root: str, today=TODAY, folder: str | None = None) -> DataFrame:
    return split_table(spark, root, today, folder).filter(F.col("split") == "train")


# ---------------------------------------------------------------- single steps as queries

def cap_outliers(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    df = assembled(spark, root, today, parts=["fin_stmts", "revenue_info", "all_market_info"])
    return preparation.cap_outliers(df).select(*ANCHOR, *presets.CAPPED_FEATURES)


def filled_market(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    """Market features of every auction after capping, forward-filled along ``seq``."""
    df = with_seq(assembled(spark, root, today, parts=["all_market_info"]))
    df = preparation.cap_outliers(df)
    return ordering.bounded_ffill(df, presets.MARKET_FEATURES).select(*ANCHOR, "seq", *presets.MARKET_FEATURES)


def missing_group_flags(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    df = assembled(spark, root, today, parts=["fin_stmts", "revenue_info", "history_price_info"])
    return preparation.missing_flags(df).select(*ANCHOR, *presets.MISSING_GROUPS)


def derived_features(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    df = with_seq(assembled(spark, root, today, parts=["fin_stmts", "history_price_info", "all_market_info"]))
    df = ordering.bounded_ffill(preparation.cap_outliers(df), presets.MARKET_FEATURES)
    df = preparation.derived_features(df)
    return df.select(*ANCHOR, "is_ky", "is_q4", "days_to_listing", *presets.DERIVED_FEATURES)


def drop_incomplete_rows(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    base = stage(spark, root, "bid_info", today)
    market = filled_market(spark, root, today).drop("seq")
    labels = stage(spark, root, LABEL_TABLE, today).select(*ANCHOR, *presets.LABELS)
    df = base.join(market, on=ANCHOR, how="left").join(labels, on=ANCHOR, how="left")
    return preparation.drop_incomplete(df).select(*ANCHOR, "status")


def chronological_split(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return split_table(spark, root, today).select(*ANCHOR, "seq", "split")


def expanding_folds(spark: SparkSession, root: str, today=TODAY, k: int = presets.CV_FOLDS) -> DataFrame:
    folds = ordering.expanding_folds(training_rows(spark, root, today).select(*ANCHOR, "seq"), k)
    return folds.select("fold", *ANCHOR, "role")


def binary_columns(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return preparation.binary_columns(training_rows(spark, root, today), presets.MODEL_FEATURES).select(
        F.col("position").cast("int").alias("position"), "feature", "is_binary")


def non_binary_features(train: DataFrame) -> list[str]:
    """Model features that are not binary on the training rows (a tiny driver-side list)."""
    flags = preparation.binary_columns(train, presets.MODEL_FEATURES).collect()
    return [r["feature"] for r in flags if not r["is_binary"]]


def skewed_columns(spark: SparkSession, root: str, today=TODAY,
                   threshold: float = presets.SKEW_THRESHOLD) -> DataFrame:
    train = training_rows(spark, root, today)
    cols = non_binary_features(train) + presets.LABELS
    return preparation.skewness(train, cols, threshold)
