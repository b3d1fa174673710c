"""Global order without a single partition: positions, time splits, folds, bounded fill."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.session import stored


def global_position(df: DataFrame, order: list[str], out: str = "seq", total: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """0-based position of every row in ``order`` (gapless), without a one-partition window.

    Rows are range-partitioned on the order columns and sorted within partitions; each row's
    position is its partition's offset (a running sum over the per-partition counts, a
    table with one row per partition, broadcast) plus its index inside the partition.
    The rows are stored with their partition and index before they are counted: two range
    exchanges of the same rows may draw different borders. With a unique order the result
    does not depend on the partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
                    .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    tagged = stored(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(Window.partitionBy(F.lit(1))).alias("_total"))
    res = tagged.join(F.broadcast(offsets), on="_pid").withColumn(out, (F.col("_off") + F.col("_idx")).cast("long"))
    if total:
        res = res.withColumn(total, F.col("_total").cast("long"))
    return res.drop("_pid", "_idx", "_off", "_total")


def chronological_split(df: DataFrame, fraction: float = presets.TRAIN_FRACTION, seq: str = "seq",
                        status: str = "status") -> DataFrame:
    """``predict`` for rows that are not completed; of the ``n`` completed rows ordered by
    ``seq``, the first ``floor(fraction * n)`` are ``train`` and the rest ``test``."""
    done = df.filter(F.col(status) == presets.ALL_COMPLETE)
    ranked = global_position(done, [seq], "_p", total="_n")
    cut = F.floor(F.col("_n") * F.lit(fraction))
    done_split = ranked.withColumn("split", F.when(F.col("_p") < cut, F.lit("train")).otherwise(F.lit("test")))
    rest = df.filter(~F.col(status).eqNullSafe(presets.ALL_COMPLETE)).withColumn("split", F.lit("predict"))
    return done_split.drop("_p", "_n").unionByName(rest)


def expanding_folds(train: DataFrame, k: int = presets.CV_FOLDS, seq: str = "seq") -> DataFrame:
    """Time-ordered folds: with ``t = n // (k + 1)``, fold ``i`` validates positions
    ``[n - (k - i) t, n - (k - i - 1) t)`` and trains on every earlier position.
    Returns the input columns plus ``fold`` and ``role`` (one row per fold membership)."""
    ranked = global_position(train, [seq], "_p", total="_n")
    t = F.floor(F.col("_n") / (k + 1))
    exploded = (ranked.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
                      .withColumn("fold", F.col("fold").cast("int")))
    start = F.col("_n") - (k - F.col("fold")) * t
    end = F.col("_n") - (k - F.col("fold") - 1) * t
    return (exploded.filter(F.col("_p") < end)
                    .withColumn("role", F.when(F.col("_p") >= start, F.lit("valid")).otherwise(F.lit("train")))
                    .drop("_p", "_n"))


def fold_bits(train: DataFrame, k: int = presets.CV_FOLDS, seq: str = "seq") -> DataFrame:
    """The folds of :func:`expanding_folds` on one row each: adds ``position`` in time and two whole numbers, whose bit
    ``i`` tells whether the row ``trains`` or ``validates`` fold ``i``."""
    ranked = global_position(train, [seq], "position", total="_n")
    t = F.floor(F.col("_n") / (k + 1))
    starts = [F.col("_n") - (k - i) * t for i in range(k)]
    bits = lambda tests: reduce(lambda a, b: a + b, (F.when(x, 1 << i).otherwise(0) for i, x in enumerate(tests)))
    place = F.col("position")
    return ranked.withColumns({"trains": bits([place < s for s in starts]),
                               "validates": bits([(place >= s) & (place < s + t) for s in starts])}).drop("_n")


def bounded_ffill(df: DataFrame, cols: list[str], seq: str = "seq", limit: int = presets.FILL_LIMIT,
                  block: int = 100_000) -> DataFrame:
    """Fill NULLs from the nearest non-NULL original value at most ``limit`` positions back.

    Rows are blocked by ``seq // block``; the last ``limit`` rows of each block are copied
    into the next one, the window runs per block, and the copies are dropped. Exact because
    the look-back is bounded, and no window ever sees more than ``block + limit`` rows.
    """
    assert block >= limit
    blk = F.floor(F.col(seq) / block)
    own = df.withColumn("_blk", blk).withColumn("_ghost", F.lit(False))
    ghosts = (df.filter((F.col(seq) % block) >= block - limit)
                .withColumn("_blk", blk + 1).withColumn("_ghost", F.lit(True)))
    both = own.unionByName(ghosts)
    w = Window.partitionBy("_blk").orderBy(seq).rowsBetween(-limit, -1)
    filled = both.withColumns({c: F.coalesce(F.col(c), F.last(F.col(c), ignorenulls=True).over(w)) for c in cols})
    return filled.filter(~F.col("_ghost")).drop("_blk", "_ghost")
