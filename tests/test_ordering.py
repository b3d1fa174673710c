"""Global positions, time splits, folds and the bounded fill against brute force."""

import random

import pandas as pd
from pyspark.sql import functions as F

from pitforge.operators.ordering import bounded_ffill, chronological_split, expanding_folds, global_position


def test_global_position_is_gapless_and_partition_independent(spark):
    rng = random.Random(7)
    rows = [(f"{rng.randint(0, 99999):08d}", rng.randint(0, 30)) for _ in range(500)]
    rows = list({(c, d): None for c, d in rows})
    df = spark.createDataFrame(rows, "code string, day int")
    want = {k: i for i, k in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 3, 8):
        got = {(r["code"], r["day"]): r["seq"]
               for r in global_position(df, ["day", "code"], "seq", partitions=parts).collect()}
        assert got == want


def test_bounded_fill_one_value_then_twelve_nulls(spark):
    rows = [(0, 1.0)] + [(i, None) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "seq long, v double")
    got = {r["seq"]: r["v"] for r in bounded_ffill(df, ["v"], block=10).collect()}
    assert [got[i] for i in range(13)] == [1.0] * 11 + [None, None]


def test_bounded_fill_matches_pandas_across_blocks(spark):
    rng = random.Random(3)
    vals = [rng.choice([None, None, None, rng.random()]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "seq long, v double")
    got = [r["v"] for r in bounded_ffill(df, ["v"], block=16).orderBy("seq").collect()]
    want = pd.Series(vals, dtype="float64").ffill(limit=10)
    assert [None if pd.isna(x) else x for x in want] == got


def test_split_nine_completed_rows(spark):
    rows = [(f"c{i}", i, "all_complete") for i in range(9)] + [("open", 9, "crawling")]
    df = spark.createDataFrame(rows, "code string, seq long, status string")
    got = {r["code"]: r["split"] for r in chronological_split(df).collect()}
    assert sum(v == "train" for v in got.values()) == 7
    assert got["c7"] == got["c8"] == "test" and got["open"] == "predict"


def test_expanding_folds_twenty_rows(spark):
    df = spark.createDataFrame([(f"c{i:02d}", i) for i in range(20)], "code string, seq long")
    folds = expanding_folds(df, 5).collect()
    valid = {}
    for r in folds:
        if r["role"] == "valid":
            valid.setdefault(r["fold"], []).append(r["seq"])
    assert [sorted(valid[i]) for i in range(5)] == [[5, 6, 7], [8, 9, 10], [11, 12, 13], [14, 15, 16], [17, 18, 19]]
    fold0_train = sorted(r["seq"] for r in folds if r["fold"] == 0 and r["role"] == "train")
    assert fold0_train == [0, 1, 2, 3, 4]


def test_positions_of_many_rows_with_extra_columns(spark):
    rows = spark.range(120_000, numPartitions=3).selectExpr(
        "id * 7919 % 120000 as key", "repeat('x', int(id % 50)) as name", "id * 2.5 as price", "array(id, id) as more")
    out = global_position(rows, ["key"], "seq", total="n", partitions=7)
    assert out.where("seq = key and n = 120000").count() == 120_000
