"""Declared schemas of the landed input tables and the stored stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, F, I, TS = (T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                     T.TimestampNTZType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


def _nullable(spec: str) -> T.StructType:
    types = {"string": S, "date": D, "bigint": L, "double": F, "int": I, "timestamp_ntz": TS}
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append((name, types[dtype], True))
    return _schema(*fields)


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "auctions": _nullable(
        "code string, name string, market string, issue_type string, auction_method string, underwriter string,"
        " cancelled string, open_date date, bid_start date, bid_end date, listing_date date, lots_offered bigint,"
        " min_lots bigint, max_lots bigint, deposit_pct bigint, bid_fee bigint, valid_bids bigint,"
        " valid_lots bigint, floor_price double, total_won double, win_fee_pct double, min_win_price double,"
        " max_win_price double, avg_win_price double, offer_price double, update_time timestamp_ntz,"
        " fetched_at timestamp_ntz"),
    "daily_bars": _nullable(
        "code string, date date, shares bigint, amount double, high double, low double, avg_price double,"
        " trades bigint, fetched_at timestamp_ntz"),
    "listed_bars": _nullable(
        "code string, date date, volume bigint, amount double, open double, high double, low double,"
        " close double, spread double, trades bigint"),
    "monthly_revenue": _nullable(
        "code string, month date, revenue double, year_ago_revenue double, yoy double, reported date"),
    "filings": _nullable(
        "code string, index_year int, row_no int, period string, scope string, uploaded date"),
    "statement_cells": _nullable(
        "code string, period string, scope string, row_no int, label string, current string, prior string"),
    "synonyms": _nullable("item string, label string, priority int, multiplier double"),
    "investor_flows": _nullable("date date, name string, buy double, sell double"),
    "margin_balances": _nullable("date date, name string, today_balance double, yesterday_balance double"),
    "index_bars": _nullable("ticker string, date date, close double, adj_close double, volume bigint"),
    "feed_payloads": _nullable(
        "payload_id bigint, source string, code string, body string, fetched_at timestamp_ntz"),
    "html_pages": _nullable("page_id bigint, kind string, code string, year int, period int, html string"),
    "statement_pages": _nullable("page_id bigint, code string, year int, quarter int, report string, html string"),
}

# Stored auction table. Required (non-NULL) columns are code, bid_start and open_date.
BID_INFO_SCHEMA = _schema(
    ("code", S, False), ("bid_start", D, False), ("name", S, True), ("market", S, True),
    ("issue_type", S, True), ("auction_method", S, True), ("underwriter", S, True), ("cancelled", S, True),
    ("open_date", D, False), ("bid_end", D, True), ("listing_date", D, True), ("lots_offered", L, True),
    ("min_lots", L, True), ("max_lots", L, True), ("deposit_pct", L, True), ("bid_fee", L, True),
    ("valid_bids", L, True), ("valid_lots", L, True), ("floor_price", F, True), ("total_won", F, True),
    ("win_fee_pct", F, True), ("min_win_price", F, True), ("max_win_price", F, True),
    ("avg_win_price", F, True), ("offer_price", F, True), ("status", S, True), ("update_time", TS, True),
)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Scan a landed table with its declared schema (columns in declared order).

    Declaring the schema avoids an inference pass and makes type drift fail loudly;
    column pruning and filter pushdown still reach the Parquet scan.
    """
    schema = schema or INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        # Exported CSVs carry a UTF-8 BOM and spell infinity as 'inf'.
        df = (reader.option("header", True).option("encoding", "UTF-8")
              .option("positiveInf", "inf").option("negativeInf", "-inf").csv(table_path(root, name, "csv")))
        # A UTF-8 byte-order mark sticks to the first header when no schema is declared.
        first = df.columns[0] if df.columns else ""
        return df.withColumnRenamed(first, first.lstrip("\ufeff")) if first.startswith("\ufeff") else df
    df = reader.parquet(table_path(root, name))
    if schema is not None:
        df = df.select([f.name for f in schema.fields])
    return df


class Tables:
    """Lazy accessor for the landed tables of one folder: ``Tables(spark, root).auctions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
