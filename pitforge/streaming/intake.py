"""Streaming intake of landed bars and auction deliveries.

Both streams keep per-key state in a streaming aggregation (partial aggregates, so a key
with many re-deliveries never reaches one task as raw rows) and upsert the updated keys
of each micro-batch into a current table. Offsets and state live in a checkpoint folder,
so a restarted stream neither loses nor double-counts deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.operators import auctions as auc
from pitforge.session import new_run_folder
from pitforge.sources import sinks
from pitforge.sources.tables import INPUT_SCHEMAS, table_path
from pitforge.sources.keyed_tables import current_table, replace_rows

#: Files of one batch. Every batch writes the partitions that it touches anew, so a backlog is read in few large ones.
MAX_FILES = 1000
BAR_MEASURES = ["shares", "amount", "high", "low", "avg_price", "trades"]


def bar_state(stream: DataFrame) -> DataFrame:
    """Per (code, date): deliveries received and the latest delivered version."""
    agg = stream.groupBy("code", "date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.struct("fetched_at", *BAR_MEASURES)).alias("_best"))
    return agg.select("code", "date", *[F.col(f"_best.{m}").alias(m) for m in BAR_MEASURES],
                      F.col("_best.fetched_at").alias("fetched_at"), "deliveries")


def auction_state(stream: DataFrame) -> DataFrame:
    """Per (code, bid_start): the latest surviving cleaned delivery, with its status."""
    cleaned = auc.filter_first_listings(auc.clean_feed_rows(stream))
    agg = cleaned.groupBy("code", "bid_start").agg(
        F.max(F.struct("fetched_at", "name", "listing_date", "floor_price")).alias("_best"))
    return agg.select("code", "bid_start", F.col("_best.name").alias("name"),
                      F.col("_best.listing_date").alias("listing_date"),
                      F.col("_best.floor_price").alias("floor_price"),
                      F.col("_best.fetched_at").alias("fetched_at"))


def run_stream(state: DataFrame, key: list[str], table_root: str, checkpoint: str, finish=None) -> DataFrame:
    """Process everything available (``availableNow``), upsert each batch and return the current table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        replace_rows(out, table_root, key, batch_id=batch_id)

    query = (state.writeStream.outputMode("update").foreachBatch(handle)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_table(state.sparkSession, table_root, (finish(state) if finish else state).schema)


def _file_stream(spark: SparkSession, table: str, source: str, max_files: int) -> DataFrame:
    """Parquet file stream of a landed table; ``source`` is a folder or a single file."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
    path = source.rstrip("/")
    if not sinks.is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def ingest_bar_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                      max_files: int = MAX_FILES) -> DataFrame:
    """Stream daily-bar files from ``source`` into the current bar table and return it."""
    stream = _file_stream(spark, "daily_bars", source, max_files)
    return run_stream(bar_state(stream), ["code", "date"], table_root, checkpoint)


def ingest_auction_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                          today="2027-01-01", max_files: int = MAX_FILES) -> DataFrame:
    """Stream auction deliveries into the bid_info current table (status recomputed)."""
    stream = _file_stream(spark, "auctions", source, max_files)
    return run_stream(auction_state(stream), ["code", "bid_start"], table_root, checkpoint,
                      finish=lambda b: b.withColumn("status", auc.lifecycle_status(today)))


def daily_bar_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed daily bars of ``root`` streamed into a fresh current table."""
    run = new_run_folder(spark, "bar_stream")
    return ingest_bar_stream(spark, table_path(root, "daily_bars"), f"{run}/table", f"{run}/checkpoint")


def auction_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed auction deliveries of ``root`` streamed into a fresh bid_info table."""
    run = new_run_folder(spark, "auction_stream")
    out = ingest_auction_stream(spark, table_path(root, "auctions"), f"{run}/table", f"{run}/checkpoint")
    return out.select("code", "bid_start", "name", "listing_date", "floor_price", "fetched_at", "status")
