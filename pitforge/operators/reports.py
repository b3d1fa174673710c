"""Report queries behind the dashboard, computed for all codes (callers filter)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.functions.numeric import half_even, is_infinite

ANCHOR = presets.KEY


def open_auctions(bid_info: DataFrame) -> DataFrame:
    """Auctions in ``crawling`` or ``features_complete``: name, floor price and key dates."""
    return (bid_info.filter(F.col("status").isin(presets.CRAWLING, presets.FEATURES_COMPLETE))
                    .select(*ANCHOR, "name", "floor_price", "bid_end", "open_date", "listing_date", "status"))


def implied_prices(open_rows: DataFrame, rates: DataFrame, labels=presets.LABELS,
                   names=("close_price", "min_win", "avg_win")) -> DataFrame:
    """``r(floor_price * (1 + rate), 2)`` per label; a NULL floor price or rate counts as 0.
    ``rates`` holds one predicted-rate column per label, keyed like the open rows."""
    df = open_rows.join(rates, on=ANCHOR, how="left")
    floor = F.coalesce(F.col("floor_price"), F.lit(0.0))
    out = [half_even(floor * (F.lit(1.0) + F.coalesce(F.col(lab), F.lit(0.0))), 2).alias(name)
           for lab, name in zip(labels, names)]
    return df.select(*ANCHOR, "name", *out)


def fundamentals(wide: DataFrame, cols=("eps", "eps_growth", "revenue_growth", "roe", "bvps", "debt_ratio")) -> DataFrame:
    """Per code, the fundamentals of its latest auction (greatest bid_start)."""
    best = wide.groupBy("code").agg(F.max_by(F.struct("bid_start", *cols), F.col("bid_start")).alias("_l"))
    return best.select("code", F.col("_l.bid_start").alias("bid_start"), *[F.col(f"_l.{c}").alias(c) for c in cols])


def top_features(selected: DataFrame, labels=presets.LABELS, k: int = 5, display: dict | None = None) -> DataFrame:
    """Ranks 1..k with one column per label holding the feature at that rank under its
    display name, or ``N/A`` when the label has fewer features."""
    display = display or {}
    spine = selected.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("rank"))
    names = F.create_map(*[x for kv in display.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) if display else None
    picked = selected.filter(F.col("rank") <= k)
    shown = F.coalesce(names[F.col("feature")], F.col("feature")) if names is not None else F.col("feature")
    pivot = picked.groupBy("rank").agg(*[F.max(F.when(F.col("label") == lab, shown)).alias(lab) for lab in labels])
    return (spine.join(pivot, on="rank", how="left")
                 .select("rank", *[F.coalesce(F.col(lab), F.lit("N/A")).alias(lab) for lab in labels]))


def mean_error_series(backtest: DataFrame, labels=presets.LABELS) -> DataFrame:
    """Per auction: mean of the present actual labels, mean of the predictions whose actual
    is present, their difference, and the largest absolute difference over all rows."""
    acts = [F.col(f"actual_{lab}") for lab in labels]
    preds = [F.when(F.col(f"actual_{lab}").isNotNull(), F.col(f"pred_{lab}")) for lab in labels]

    def mean_present(cols):
        n = reduce(lambda a, b: a + b, [c.isNotNull().cast("int") for c in cols])
        s = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])
        return F.when(n > 0, s / n)

    per = backtest.select(*ANCHOR, mean_present(acts).alias("actual_mean"), mean_present(preds).alias("pred_mean"))
    per = per.withColumn("diff", F.col("pred_mean") - F.col("actual_mean"))
    # The largest error is one scalar: computed first and attached as a literal.
    worst = per.agg(F.max(F.abs("diff")).alias("m")).collect()[0]["m"]
    return per.select(*ANCHOR, "actual_mean", "pred_mean", "diff",
                      F.lit(worst).cast("double").alias("max_abs_error"))


def label_history(results: DataFrame) -> DataFrame:
    """Actual and predicted values of one label by auction, with a chart position by
    (bid_start, code) from 1."""
    from pitforge.operators.ordering import global_position

    ranked = global_position(results, ["bid_start", "code"], "_p")
    return ranked.select(*ANCHOR, (F.col("_p") + 1).alias("position"), "actual", "predicted")


def scatter_points(df: DataFrame, x: str, y: str, size: str) -> DataFrame:
    """Complete, finite rows of three features; marker weight ``50 * max(size, 0) / max
    size`` when the largest size is positive, else 8."""
    def ok(c):
        return F.col(c).isNotNull() & ~is_infinite(F.col(c)) & ~F.isnan(F.col(c))
    pts = df.filter(ok(x) & ok(y) & ok(size)).select(
        *ANCHOR, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
        F.col(size).cast("double").alias("size"))
    # The largest size is one scalar: computed first and attached as a literal.
    biggest = pts.agg(F.max("size").alias("m")).collect()[0]["m"]
    if biggest is not None and biggest > 0:
        weight = F.lit(50.0) * F.greatest(F.col("size"), F.lit(0.0)) / F.lit(float(biggest))
    else:
        weight = F.lit(8.0)
    return pts.select(*ANCHOR, "x", "y", "size", weight.alias("weight"))


def period_rollup(df: DataFrame, value: str, date_col: str = "bid_start", grain: str = "month",
                  how: str = "mean") -> DataFrame:
    """Mean, sum or exact median of ``value`` per year, quarter or month; every period
    from the first to the last with a row appears (sum 0 and mean/median NULL when empty)."""
    unit = {"year": "year", "quarter": "quarter", "month": "month"}[grain]
    step = {"year": 12, "quarter": 3, "month": 1}[grain]
    start = F.date_trunc(unit, F.col(date_col)).cast("date")
    rows = df.select(start.alias("period_start"), F.col(value).cast("double").alias("v"))
    agg_fn = {"mean": F.avg("v"), "sum": F.sum("v"), "median": F.median("v")}[how]
    per = rows.groupBy("period_start").agg(F.count("v").alias("n"), agg_fn.alias("value"))
    bounds = rows.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    months = F.months_between("hi", "lo").cast("int")
    spine = bounds.select(F.explode(F.sequence(F.lit(0), months, F.lit(step))).alias("k"), "lo").select(
        F.add_months("lo", F.col("k")).alias("period_start"))
    out = spine.join(per, on="period_start", how="left")
    label = {"year": F.date_format("period_start", "yyyy"),
             "month": F.date_format("period_start", "yyyy-MM"),
             "quarter": F.concat(F.date_format("period_start", "yyyy"), F.lit("Q"),
                                 F.quarter("period_start").cast("string"))}[grain]
    value_col = F.coalesce(F.col("value"), F.lit(0.0)) if how == "sum" else F.col("value")
    return out.select(label.alias("period"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      value_col.alias("value"))


def pair_regression(df: DataFrame, x: str, y: str, size: str) -> DataFrame:
    """OLS of ``y`` on ``x`` over rows where all three columns are finite: slope,
    intercept, r, R², two-sided p-value of r, significance at 5%, and fitted end points.
    One row when at least 2 such rows exist, else none."""
    def ok(c):
        return F.col(c).isNotNull() & ~is_infinite(F.col(c)) & ~F.isnan(F.col(c))
    pts = df.filter(ok(x) & ok(y) & ok(size)).select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    stats = pts.agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
                    F.regr_intercept("y", "x").alias("intercept"), F.corr("x", "y").alias("r"),
                    F.min("x").alias("xmin"), F.max("x").alias("xmax"))
    from pitforge.functions.stats import correlation_p_value

    p = correlation_p_value(F.col("r"), F.col("n").cast("double"))
    fitted = [(F.col("intercept") + F.col("slope") * F.col(c)).alias(name)
              for c, name in (("xmin", "y_at_min"), ("xmax", "y_at_max"))]
    return stats.filter(F.col("n") >= 2).select(
        F.col("n").cast("long").alias("n"), "slope", "intercept", "r", (F.col("r") * F.col("r")).alias("r2"),
        p.alias("p_value"), (p < 0.05).alias("significant"), *fitted)


def merge_label_results(frames: dict[str, DataFrame]) -> DataFrame:
    """Full outer join of per-label ``(code, bid_start, actual, predicted)`` tables into one
    row per key present in any; a label's columns are NULL where its table lacks the key."""
    merged = None
    for lab, df in frames.items():
        part = df.select(*ANCHOR, F.col("actual").alias(f"actual_{lab}"), F.col("predicted").alias(f"pred_{lab}"))
        merged = part if merged is None else merged.join(part, on=ANCHOR, how="full")
    cols = [c for lab in frames for c in (f"actual_{lab}", f"pred_{lab}")]
    return merged.select(*ANCHOR, *cols)
