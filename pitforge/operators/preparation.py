"""Wide-table preparation: caps, missing flags, derived features, completeness, and
column statistics (binary test, skewness) on training rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.functions.numeric import cap, div, exact, half_even, is_infinite, nan_to_null

ANCHOR = presets.KEY


def cap_outliers(df: DataFrame, cols=presets.CAPPED_FEATURES, limit: float = presets.OUTLIER_CAP) -> DataFrame:
    """Clip the listed columns to +/- ``limit`` (infinities included); others untouched."""
    return df.withColumns({c: cap(c, limit) for c in cols if c in df.columns})


def missing_flags(df: DataFrame, groups=presets.MISSING_GROUPS) -> DataFrame:
    """One 0/1 flag per group: 1 when any member is NULL (infinity is not missing)."""
    def any_null(cols):
        return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.withColumns({flag: any_null(cols).cast("int") for flag, cols in groups.items()})


def derived_features(df: DataFrame) -> DataFrame:
    """KY listing, fourth quarter, days to listing, margin and institutional ratios,
    market heat, ROE quality (all rounded to 3 places) and the unrounded price gap."""
    inst = F.col("foreign_net") + F.col("trust_net") + F.col("dealer_net")
    return df.withColumns({
        "is_ky": F.coalesce(F.upper(F.col("name")).endswith("-KY"), F.lit(False)).cast("int"),
        "is_q4": (F.quarter("bid_start") == 4).cast("int"),
        "days_to_listing": F.datediff("listing_date", "bid_start").cast("int"),
        "margin_ratio": half_even(div("margin_lots_chg", "main_volume"), 3),
        "inst_ratio": half_even(div(inst, "main_volume"), 3),
        "market_heat": half_even(div("last_amount", "mean_amount"), 3),
        "roe_quality": half_even(F.coalesce((exact("roe") * exact("roe_growth")).cast("double"),
                                            nan_to_null(F.col("roe") * F.col("roe_growth"))), 3),
        "gap_pct": div("last_price", "floor_price", exact_ties=False) - F.lit(1.0),
    })


def drop_incomplete(df: DataFrame, required=presets.REQUIRED_FOR_TRAINING, status: str = "status") -> DataFrame:
    """Among completed rows only, drop those with a NULL in a required column."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return df.filter(~(F.col(status).eqNullSafe(presets.ALL_COMPLETE) & any_null))


def finite(c) -> Column:
    """The value with infinities and NaN as NULL."""
    x = F.col(c).cast("double") if isinstance(c, str) else c.cast("double")
    return F.when(is_infinite(x), F.lit(None).cast("double")).otherwise(nan_to_null(x))


def long_values(df: DataFrame, cols: list[str], finite_only: bool = False) -> DataFrame:
    """Unpivot to ``(column, x)`` (one row per non-NULL value), so per-column statistics are
    one small grouped aggregate instead of one very wide one."""
    def value(c):
        return finite(c) if finite_only else F.col(c).cast("double")
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), value(c).alias("x"))
                                            for c in cols])).alias("s"))
    return stacked.select("s.column", "s.x").filter(F.col("x").isNotNull())


def binary_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(position, feature, is_binary)``: every non-NULL value is 0 or 1 (all-NULL qualifies)."""
    spark = df.sparkSession
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, feature string")
    other = (long_values(df, cols).groupBy("column")
             .agg(F.count_if(~F.col("x").isin(0.0, 1.0)).alias("_other"))
             .withColumnRenamed("column", "feature"))
    return (names.join(other, on="feature", how="left")
                 .select("position", "feature", (F.coalesce(F.col("_other"), F.lit(0)) == 0).alias("is_binary")))


def skewness(df: DataFrame, cols: list[str], threshold: float = presets.SKEW_THRESHOLD) -> DataFrame:
    """Bias-adjusted sample skewness ``G1 = g1 sqrt(n(n-1))/(n-2)`` per column (infinities
    as NULL): NULL under 3 values, 0 when constant; ``skewed`` when ``abs(G1) > threshold``.

    Spark's ``skewness`` is the population g1, so the small-sample factor is applied here.
    """
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "_i int, column string")
    stats = long_values(df, cols, finite_only=True).groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("x").alias("g1"), F.var_pop("x").alias("var"))
    n = F.col("n").cast("double")
    adj = (F.when(F.col("n").isNull() | (n < 3), F.lit(None).cast("double"))
           .when(F.col("var") == 0, F.lit(0.0))
           .otherwise(nan_to_null(F.col("g1")) * F.sqrt(n * (n - 1)) / (n - 2)))
    out = names.join(stats, on="column", how="left").select(
        "_i", "column", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), adj.alias("skewness"))
    return (out.withColumn("skewed", F.coalesce(F.abs("skewness") > threshold, F.lit(False)))
               .orderBy("_i").drop("_i"))
