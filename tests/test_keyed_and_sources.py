"""Keyed maintenance, writers, payload and page extraction on hand-built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pitforge.operators import auctions, features, keyed
from pitforge.session import new_run_folder
from pitforge.sources import  sinks
from pitforge.sources.tables import BID_INFO_SCHEMA

D = dt.date


def table(spark):
    return spark.createDataFrame([("a", D(2025, 1, 1), "crawling"), ("b", D(2025, 1, 2), "all_complete"),
                                  ("c", D(2025, 1, 3), "features_complete")],
                                 "code string, bid_start date, status string")


def keys(spark, rows):
    return spark.createDataFrame(rows, "code string, bid_start date")


def test_delete_replace_and_idempotence(spark):
    t = table(spark)
    k = keys(spark, [("a", D(2025, 1, 1)), ("a", D(2025, 1, 1)), ("z", D(2025, 1, 9))])
    assert sorted(r["code"] for r in keyed.delete_by_keys(t, k).collect()) == ["b", "c"]
    assert keyed.delete_by_keys(t, keys(spark, [])).count() == 3
    fresh = spark.createDataFrame([("a", D(2025, 1, 1), "all_complete")], t.schema)
    once = keyed.replace_by_keys(t, k, fresh)
    twice = keyed.replace_by_keys(once, k, fresh)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_set_status_only_for_given_keys(spark):
    t = table(spark)
    k = keys(spark, [("c", D(2025, 1, 3)), ("c", D(2025, 1, 3)), ("q", D(2025, 1, 1))])
    got = {r["code"]: r["status"] for r in keyed.set_status_by_keys(t, k, "all_complete").collect()}
    assert got == {"a": "crawling", "b": "all_complete", "c": "all_complete"}


def test_pad_and_new_keys(spark):
    req = keys(spark, [("a", D(2025, 1, 1)), ("b", D(2025, 1, 2))])
    feats = spark.createDataFrame([("a", D(2025, 1, 1), 1.0), ("x", D(2025, 1, 1), 2.0)],
                                  "code string, bid_start date, v double")
    got = {r["code"]: r["v"] for r in keyed.pad_missing_keys(req, feats).collect()}
    assert got == {"a": 1.0, "b": None}
    feed = spark.createDataFrame([(" a　", dt.datetime(2025, 1, 1, 9)), ("n", dt.datetime(2025, 1, 5))],
                                 "code string, bid_start timestamp_ntz")
    assert [(r["code"], r["bid_start"]) for r in keyed.new_keys(feed, table(spark)).collect()] == [("n", D(2025, 1, 5))]


def test_refresh_keeps_completed_and_readmits_open(spark):
    stored = table(spark)
    feed = spark.createDataFrame([("a", D(2025, 1, 1), None), ("b", D(2025, 1, 2), None), ("d", D(2027, 5, 1), None)],
                                 "code string, bid_start date, status string").withColumn("listing_date", F.lit(None).cast("date"))
    stored = stored.withColumn("listing_date", F.lit(D(2025, 2, 1)))
    out = keyed.refresh_pending(stored, feed, today="2027-01-01")
    got = {r["code"]: r["status"] for r in out.collect()}
    assert got == {"b": "all_complete", "a": "features_complete", "d": "crawling"}
    again = keyed.refresh_pending(out, feed, today="2027-01-01")
    assert sorted(again.collect()) == sorted(out.collect())


def test_conform_write_round_trip_and_null_rejection(spark):
    rows = spark.createDataFrame([("a", D(2025, 1, 1), D(2025, 1, 9), "x")],
                                 "code string, bid_start date, open_date date, extra string")
    path = new_run_folder(spark, "test_write")
    sinks.write_table(rows, path, BID_INFO_SCHEMA, mode="overwrite")
    back = sinks.read_written(spark, path, BID_INFO_SCHEMA)
    assert back.columns == [f.name for f in BID_INFO_SCHEMA.fields] and back.count() == 1
    written = spark.read.parquet(path).drop(sinks.MONTH_COLUMN)
    assert written.columns == [f.name for f in BID_INFO_SCHEMA.fields]
    sinks.write_table(rows.limit(0), path, BID_INFO_SCHEMA, mode="overwrite")
    assert sinks.read_written(spark, path, BID_INFO_SCHEMA).count() == 0
    bad = spark.createDataFrame([("a", D(2025, 1, 1), None)], "code string, bid_start date, open_date date")
    with pytest.raises(Exception):
        sinks.write_table(bad, new_run_folder(spark, "test_write"), BID_INFO_SCHEMA, mode="overwrite")


def test_advance_status_both_steps_in_one_run(spark):
    from pitforge.operators.auctions import advance_status

    df = spark.createDataFrame([("a", D(2026, 12, 1), D(2026, 12, 20), "crawling"),
                                ("b", D(2026, 12, 1), None, "crawling"),
                                ("c", D(2027, 2, 1), None, "crawling"),
                                ("d", D(2026, 1, 1), D(2026, 2, 1), "all_complete")],
                               "code string, bid_start date, listing_date date, status string")
    got = {r["code"]: r["status"] for r in advance_status(df, "2027-01-01").collect()}
    assert got == {"a": "all_complete", "b": "features_complete", "c": "crawling", "d": "all_complete"}


def test_standardize_and_coerce_feed_columns(spark):
    from pitforge.operators.auctions import coerce_types, standardize_columns

    # Made-up feed rows with padded headers, a serial number and text-typed values.
    raw = spark.createDataFrame([("1", " 10000001 ", "2024/01/05", "17,000", "230.27", "x")],
                                "`序號` string, `證券代號 ` string, `投標開始日` string, `競拍股數` string, "
                                "`最低投標價格(元)` string, `發行市場` string")
    std = standardize_columns(raw, now=F.lit(None).cast("timestamp_ntz"))
    assert std.columns == ["code", "bid_start", "lots_offered", "floor_price", "market", "update_time"]
    typed = coerce_types(std, {"code": "string", "bid_start": "date", "lots_offered": "bigint",
                               "floor_price": "double", "market": "double"}).collect()[0]
    assert (typed["code"], typed["bid_start"], typed["lots_offered"], typed["floor_price"], typed["market"]) == \
        ("10000001", D(2024, 1, 5), 17000, 230.27, None)


def test_read_exported_csv_with_bom_and_infinity(spark, scratch):
    import os
    from pyspark.sql import types as T

    from pitforge.sources.tables import read_table

    folder = os.path.join(scratch, "csv_export")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "revenue_info.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write("code,bid_start,rev_mom\n10000001,2025-01-02,inf\n10000002,2025-01-03,\n10000003,2025-01-04,-inf\n")
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("bid_start", T.DateType()),
                           T.StructField("rev_mom", T.DoubleType())])
    typed = read_table(spark, folder, "revenue_info", schema=schema, fmt="csv").orderBy("code").collect()
    assert [r["rev_mom"] for r in typed] == [float("inf"), None, float("-inf")]
    inferred = read_table(spark, folder, "revenue_info", schema=None, fmt="csv")
    assert inferred.columns[0] == "code"
