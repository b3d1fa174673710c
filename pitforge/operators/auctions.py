"""Auction feed cleaning: sentinels, first-listing filter, latest delivery per key, lifecycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.functions.text import clean_text, trim_all


def _date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def clean_sentinels(df: DataFrame, text_columns=presets.AUCTION_TEXT_COLUMNS) -> DataFrame:
    """Sentinel text becomes NULL, the rest is trimmed (ASCII and U+3000); other columns pass."""
    present = [c for c in text_columns if c in df.columns]
    return df.withColumns({c: clean_text(c) for c in present})


def clean_feed_rows(df: DataFrame) -> DataFrame:
    """Per delivered row: trimmed code, then the sentinel rule on every text column."""
    df = df.withColumn("code", trim_all("code"))
    return clean_sentinels(df)


SERIAL_HEADER = "序號"


def standardize_columns(df: DataFrame, mapping: dict[str, str] | None = None, now: Column | None = None,
                        drop: tuple[str, ...] = (SERIAL_HEADER,)) -> DataFrame:
    """Trim header names, rename them through ``mapping``, drop the serial number, and stamp
    ``update_time`` with the run time (Taipei wall clock) when the feed has none."""
    mapping = presets.FEED_HEADERS if mapping is None else mapping
    cols = []
    for c in df.columns:
        name = c.strip().strip("　")
        if name in drop:
            continue
        cols.append(F.col(f"`{c}`").alias(mapping.get(name, name)))
    out = df.select(*cols)
    if "update_time" not in out.columns:
        out = out.withColumn("update_time", now if now is not None else taipei_now())
    return out


def coerce_types(df: DataFrame, spec: dict[str, str], zero_for_bad: tuple[str, ...] = ()) -> DataFrame:
    """Cast by a column-to-type spec. Numbers lose thousands separators and padding and a bad
    value becomes NULL (0 for the columns in ``zero_for_bad``); dates accept ``yyyy-MM-dd``,
    ``yyyy/MM/dd``, ``yyyyMMdd`` and a leading date of a timestamp; strings are trimmed."""
    from pitforge.functions.text import parse_plain_number

    exprs = {}
    for c, kind in spec.items():
        if c not in df.columns:
            continue
        if kind in ("bigint", "int", "double"):
            exprs[c] = parse_plain_number(F.col(c).cast("string"), unparsable_as_zero=c in zero_for_bad).try_cast(kind)
        elif kind == "date":
            t = trim_all(F.col(c).cast("string"))
            exprs[c] = F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "yyyy/MM/dd"),
                                  F.try_to_date(t, "yyyyMMdd"),
                                  F.try_to_date(F.regexp_extract(t, r"^(\d{4}[-/]\d{1,2}[-/]\d{1,2})", 1), "yyyy-M-d"),
                                  F.try_to_date(F.regexp_extract(t, r"^(\d{4}[-/]\d{1,2}[-/]\d{1,2})", 1), "yyyy/M/d"))
        elif kind == "string":
            exprs[c] = trim_all(F.col(c).cast("string"))
        else:
            exprs[c] = F.col(c).try_cast(kind)
    return df.withColumns(exprs) if exprs else df


def filter_first_listings(df: DataFrame, types=presets.FIRST_LISTING_TYPES) -> DataFrame:
    """Drop cancelled rows (``'Y'``; NULL is kept), take the issue type from the market
    column when it names a first listing, and keep first listings only."""
    main, otc = types
    issue = (F.when(F.col("market").contains(main), F.lit(main))
             .when(F.col("market").contains(otc), F.lit(otc))
             .otherwise(F.col("issue_type")))
    keep = F.col("issue_type").contains(main) | F.col("issue_type").contains(otc)
    return (df.filter(~F.col("cancelled").eqNullSafe("Y"))
              .withColumn("issue_type", issue)
              .filter(F.coalesce(keep, F.lit(False))))


def latest_per_key(df: DataFrame, key=presets.KEY, order: str = "fetched_at",
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Implemented as ``max(struct(order, *rest))`` so the aggregate is partial (map-side
    combined): a key with millions of re-deliveries never lands in one task as raw rows.
    Remaining ties are broken by the other columns, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in key and c != order]
    aggs = [F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_best.{c}").alias(c) for c in [order] + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def lifecycle_status(today) -> Column:
    """``crawling`` until bidding starts, ``all_complete`` once listed, else ``features_complete``."""
    t = _date_lit(today)
    return (F.when(F.col("bid_start") > t, F.lit(presets.CRAWLING))
            .when(F.col("listing_date") <= t, F.lit(presets.ALL_COMPLETE))
            .otherwise(F.lit(presets.FEATURES_COMPLETE)))


def advance_status(df: DataFrame, today) -> DataFrame:
    """Lifecycle promotion of stored rows: ``crawling`` becomes ``features_complete`` once
    bidding has started, and ``features_complete`` becomes ``all_complete`` once listed
    (both steps can happen in one run). Other rows keep their status."""
    t = _date_lit(today)
    step1 = F.when((F.col("status") == presets.CRAWLING) & (F.col("bid_start") <= t),
                   F.lit(presets.FEATURES_COMPLETE)).otherwise(F.col("status"))
    step2 = F.when((step1 == presets.FEATURES_COMPLETE) & (F.col("listing_date") <= t),
                   F.lit(presets.ALL_COMPLETE)).otherwise(step1)
    return df.withColumn("status", step2)


def taipei_now() -> Column:
    """The run time as a zone-less Taipei wall-clock timestamp."""
    return F.from_utc_timestamp(F.current_timestamp(), "Asia/Taipei").cast("timestamp_ntz")


def ingest_feed(feed: DataFrame, today="2027-01-01", keep_fetched_at: bool = False) -> DataFrame:
    """Crawl stage for auctions: cleaned, first-listing, latest delivery per key, with status.

    ``update_time`` stays as delivered, NULL included, so a rerun returns the same rows.
    """
    cleaned = filter_first_listings(clean_feed_rows(feed))
    latest = latest_per_key(cleaned)
    out = latest.withColumn("status", lifecycle_status(today))
    cols = [c for c in BID_INFO_COLUMNS]
    if keep_fetched_at:
        cols.append("fetched_at")
    return out.select(*cols)


def ingest_responses(records: DataFrame, today="2027-01-01") -> DataFrame:
    """Records of raw auction responses to one first-listing auction per key, with its status.

    ``records`` also holds ``payload_id`` and ``record_no``: of equally fresh deliveries, the last record counts. Records
    without a code or a first day of bidding name no auction and are dropped.
    """
    kept = filter_first_listings(records.dropna(subset=presets.KEY))
    delivery = F.struct("fetched_at", "payload_id", "record_no")
    latest = latest_per_key(kept.withColumn("delivery", delivery).drop("fetched_at", "payload_id", "record_no"), order="delivery")
    return latest.withColumn("status", lifecycle_status(today)).select(*[c for c in BID_INFO_COLUMNS if c != "update_time"])


BID_INFO_COLUMNS = [
    "code", "bid_start", "name", "market", "issue_type", "auction_method", "underwriter", "cancelled",
    "open_date", "bid_end", "listing_date", "lots_offered", "min_lots", "max_lots", "deposit_pct", "bid_fee",
    "valid_bids", "valid_lots", "floor_price", "total_won", "win_fee_pct", "min_win_price", "max_win_price",
    "avg_win_price", "offer_price", "status", "update_time",
]


def key_dedupe(feed: DataFrame) -> DataFrame:
    """One feed row per (trimmed code, bid_start), the latest delivery, with the number of copies."""
    df = feed.withColumn("code", trim_all("code")).select("code", "bid_start", "fetched_at", "floor_price")
    return latest_per_key(df, count_as="copies")


def auction_keys(feed: DataFrame) -> DataFrame:
    """Keys of the cleaned auctions, read from the few columns that decide them (the
    latest surviving delivery of a key is kept, so its key set is the distinct keys of
    the surviving rows)."""
    narrow = feed.select("code", "bid_start", "market", "issue_type", "cancelled")
    return filter_first_listings(clean_feed_rows(narrow)).select("code", "bid_start").distinct()


def anchors(auctions: DataFrame, today="2027-01-01") -> DataFrame:
    """Point-in-time anchors: ``as_of = least(today, bid_start)``; look-backs use ``as_of``,
    outputs keep ``bid_start``."""
    return auctions.select("code", "bid_start", F.least(_date_lit(today), F.col("bid_start")).alias("as_of"))
