"""Keyed table maintenance: delete, replace, set status, pad, and find new keys.

Plain Parquet has no MERGE, so every operator returns the new table; callers write it
as a new snapshot. All of them are joins on the key, never per-key loops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.functions.text import trim_all
from pitforge.operators.auctions import lifecycle_status


def delete_by_keys(df: DataFrame, keys: DataFrame, key=presets.KEY) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``; an empty or repeated key set is harmless."""
    return df.join(keys.select(*key), on=key, how="left_anti")


def replace_by_keys(df: DataFrame, keys: DataFrame, fresh: DataFrame, key=presets.KEY) -> DataFrame:
    """Idempotent recompute: delete the keys, then append their fresh rows."""
    return delete_by_keys(df, keys, key).unionByName(fresh.select(*df.columns))


def set_status_by_keys(df: DataFrame, keys: DataFrame, status: str, key=presets.KEY,
                       column: str = "status") -> DataFrame:
    """Overwrite ``status`` for the given keys only; absent keys add nothing."""
    hits = keys.select(*key).distinct().withColumn("_hit", F.lit(True))
    out = df.join(hits, on=key, how="left")
    return (out.withColumn(column, F.when(F.col("_hit"), F.lit(status)).otherwise(F.col(column)))
               .select(*df.columns))


def pad_missing_keys(keys: DataFrame, features: DataFrame, key=presets.KEY) -> DataFrame:
    """Every requested key gets a row; keys without computed features get NULLs.
    Computed rows for keys that were not requested are dropped."""
    return keys.select(*key).distinct().join(features, on=key, how="left")


def day_key(df: DataFrame) -> DataFrame:
    return df.select(trim_all("code").alias("code"), F.to_date("bid_start").alias("bid_start"))


def new_keys(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed keys (trimmed code, bid_start to the day) not yet stored, one row each."""
    return day_key(feed).distinct().join(day_key(stored), on=presets.KEY, how="left_anti")


def refresh_pending(stored: DataFrame, feed: DataFrame, today="2027-01-01") -> DataFrame:
    """Daily refresh: keep completed stored rows unchanged, drop the other statuses, and
    re-admit every feed row whose key is not kept, with its status recomputed."""
    kept = stored.filter(F.col("status") == presets.ALL_COMPLETE)
    fresh = (feed.join(kept.select(*presets.KEY), on=presets.KEY, how="left_anti")
                 .withColumn("status", lifecycle_status(today)))
    return kept.unionByName(fresh.select(*kept.columns))


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` values occur in ``keys``, applied before any aggregation
    of ``df`` so rows of other entities are never shuffled or deduplicated. Spark broadcasts
    the keys while they are small."""
    return df.join(keys.select(*on).distinct(), on=on, how="left_semi")


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Union-all by column name; a column absent from a frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
