"""Point-in-time joins: as-of, range and publication-lag joins written as equi-joins.

Catalyst has no range-join strategy, so every look-back is expanded into the few
equality buckets it can touch (months, years or days) and joined on them; a join on
the entity alone would cost anchors x history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.operators.auctions import latest_per_key
from pitforge.operators.keyed import restrict_to_keys

ANCHOR = presets.KEY


def current_bars(bars: DataFrame, key=("code", "date"), order: str = "fetched_at") -> DataFrame:
    """One row per (code, date): the latest fetch. Partial aggregation collapses the copies
    of a heavily re-fetched code before the shuffle."""
    return latest_per_key(bars, key=list(key), order=order)


def bar_versions(bars: DataFrame, key=("code", "date"), order: str = "fetched_at") -> DataFrame:
    """Current bar per (code, date) plus ``versions``, the number of distinct delivered rows.

    Exact copies collapse in a first (map-side combined) aggregate over all columns; the
    second aggregate then sees each version once.
    """
    key = list(key)
    distinct_rows = bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("_copies")).drop("_copies")
    rest = [c for c in bars.columns if c not in key and c != order]
    out = distinct_rows.groupBy(*key).agg(
        F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best"),
        F.count(F.lit(1)).alias("versions"),
    )
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest + [order]], "versions")


def price_months(anchors: DataFrame) -> DataFrame:
    """The two calendar months (``month``, their first day) in which each anchor looks for bars."""
    before = F.trunc(F.add_months(F.col("as_of"), -1), "month")
    return anchors.select(*ANCHOR, "as_of", F.explode(F.array(before, F.trunc("as_of", "month"))).alias("month"))


def looked_up_bars(anchors: DataFrame, bars: DataFrame) -> DataFrame:
    """Current bars of the months in which an anchor of their code looks for them. The others, most of a long
    history, are left out before copies are collapsed."""
    wanted = restrict_to_keys(bars.withColumn("month", F.trunc("date", "month")), price_months(anchors), ["code", "month"])
    return current_bars(wanted.select(bars.columns))


def trailing_price_window(anchors: DataFrame, bars: DataFrame, n: int = 10,
                          measures=("avg_price", "amount", "high", "low", "trades", "shares")) -> DataFrame:
    """Last ``n`` bars of the anchor's code with ``first day of the previous month <= date < as_of``.

    The look-back touches at most two calendar months, so each anchor is expanded to those
    two (code, month) buckets and equi-joined; ``pos`` is 1 for the newest bar.
    """
    bars_m = bars.select("code", "date", *measures, F.trunc("date", "month").alias("month"))
    joined = (price_months(anchors).join(bars_m, on=["code", "month"])
                     .filter((F.col("date") >= F.trunc(F.add_months(F.col("as_of"), -1), "month"))
                             & (F.col("date") < F.col("as_of"))))
    w = Window.partitionBy(*ANCHOR).orderBy(F.col("date").desc())
    return (joined.withColumn("pos", F.row_number().over(w))
                  .filter(F.col("pos") <= n)
                  .select(*ANCHOR, "as_of", "date", "pos", *measures))


def trailing_dates(as_of: DataFrame, dates: DataFrame, lookback: int = 41, gap: int = 1,
                   skip: int = 1, n: int = 10) -> DataFrame:
    """Distinct series dates in ``[as_of - lookback, as_of - gap]``, ranked newest first;
    the ``skip`` newest are dropped and the next ``n`` kept (fewer is fine).

    ``as_of`` and ``dates`` are both bounded by the calendar, so the day expansion stays small.
    """
    days = as_of.select("as_of", F.explode(F.sequence(F.date_sub("as_of", lookback),
                                                      F.date_sub("as_of", gap))).alias("date"))
    hit = days.join(dates.select("date").distinct(), on="date")
    w = Window.partitionBy("as_of").orderBy(F.col("date").desc())
    return (hit.withColumn("rank", F.row_number().over(w))
               .filter((F.col("rank") > skip) & (F.col("rank") <= skip + n))
               .select("as_of", "date", F.col("rank").cast("int").alias("rank")))


def first_trade_after(anchors: DataFrame, bars: DataFrame, tolerance: int = 7,
                      measures=("volume", "amount", "open", "high", "low", "close", "spread", "trades")) -> DataFrame:
    """First bar with ``listing_date <= date <= listing_date + tolerance`` per anchor.

    Each anchor expands to its ``tolerance + 1`` candidate days, equi-joined on (code, date);
    the smallest date wins (identical copies count once; ties keep the smallest row).
    """
    days = (anchors.filter(F.col("listing_date").isNotNull())
                   .select(*ANCHOR, "listing_date",
                           F.explode(F.sequence("listing_date", F.date_add("listing_date", tolerance))).alias("date")))
    joined = days.join(bars.select("code", "date", *measures), on=["code", "date"])
    # Smallest date first; among differing rows of that date, one with a close wins.
    no_close = (F.col("close").isNull() if "close" in measures else F.lit(False)).alias("_no_close")
    best = joined.groupBy(*ANCHOR, "listing_date").agg(
        F.min(F.struct("date", no_close, *measures)).alias("_bar"))
    return best.select(*ANCHOR, "listing_date", F.col("_bar.date").alias("bar_date"),
                       *[F.col(f"_bar.{m}").alias(m) for m in measures])


def consolidated_preferred(filings: DataFrame, consolidated=presets.SCOPE_CONSOLIDATED,
                           standalone=presets.SCOPE_STANDALONE) -> DataFrame:
    """Rows of each index page (code, index_year) that may be used: consolidated filings
    when the page has any, else standalone ones; other scopes never. Decided per page."""
    page = Window.partitionBy("code", "index_year")
    has_cons = F.max(F.col("scope").contains(consolidated).cast("int")).over(page)
    usable = F.when(has_cons == 1, F.col("scope").contains(consolidated)).otherwise(F.col("scope").contains(standalone))
    return filings.withColumn("_usable", usable).filter(F.col("_usable")).drop("_usable")


def latest_filing(anchors: DataFrame, filings: DataFrame) -> DataFrame:
    """Backward as-of join: the newest usable filing uploaded strictly before ``as_of``,
    from the index pages of ``year(as_of)`` and the year before. Ties go to the newer page,
    then the first row."""
    usable = consolidated_preferred(filings)
    years = anchors.select(*ANCHOR, "as_of",
                           F.explode(F.array(F.year("as_of"), F.year("as_of") - 1)).alias("index_year"))
    # The filings already lie by page, so merging moves only the auctions, and nothing through the driver.
    cand = (years.hint("merge").join(usable, on=["code", "index_year"])
                 .filter(F.col("uploaded").isNotNull() & (F.col("uploaded") < F.col("as_of"))))
    best = cand.groupBy(*ANCHOR).agg(F.max(F.struct(
        F.col("uploaded"), F.col("index_year"), (-F.col("row_no")).alias("neg_row"),
        F.col("row_no"), F.col("period"), F.col("scope"))).alias("_f"))
    return best.select(*ANCHOR, F.col("_f.index_year").alias("index_year"), F.col("_f.row_no").alias("row_no"),
                       F.col("_f.period").alias("period"), F.col("_f.scope").alias("scope"),
                       F.col("_f.uploaded").alias("uploaded"))


def current_monthly(monthly: DataFrame) -> DataFrame:
    """One report per (code, month): the latest ``reported`` (identical copies count once)."""
    best = monthly.groupBy("code", "month").agg(
        F.max(F.struct("reported", "revenue", "yoy", "year_ago_revenue")).alias("_r"))
    return best.select("code", "month", F.col("_r.reported").alias("reported"),
                       F.col("_r.revenue").alias("revenue"), F.col("_r.yoy").alias("yoy"),
                       F.col("_r.year_ago_revenue").alias("year_ago_revenue"))


def newest_usable_month(as_of="as_of", cutoff_day: int = 10):
    """Publication lag: two months back when ``day(as_of) <= cutoff_day``, else one."""
    back = F.when(F.dayofmonth(as_of) <= cutoff_day, F.lit(-2)).otherwise(F.lit(-1))
    return F.add_months(F.trunc(as_of, "month"), back)


def reporting_months(anchors: DataFrame, monthly: DataFrame, n: int = 5, cutoff_day: int = 10) -> DataFrame:
    """The ``n`` consecutive months ending at the newest usable month, only when all exist
    (a report with NULL revenue is absent); ``pos`` 1 is the oldest."""
    newest = newest_usable_month("as_of", cutoff_day)
    months = anchors.select(*ANCHOR, "as_of", F.posexplode(F.sequence(F.lit(n - 1), F.lit(0), F.lit(-1))).alias("i", "back"))
    months = months.select(*ANCHOR, "as_of", (F.col("i") + 1).cast("int").alias("pos"),
                           F.add_months(newest, -F.col("back")).alias("month"))
    reports = current_monthly(monthly).filter(F.col("revenue").isNotNull())
    # The reports already lie by code and month, so merging moves only the auctions.
    joined = months.hint("merge").join(reports, on=["code", "month"])
    w = Window.partitionBy(*ANCHOR)
    return (joined.withColumn("_n", F.count(F.lit(1)).over(w))
                  .filter(F.col("_n") == n)
                  .select(*ANCHOR, "as_of", "pos", "month", "revenue", "yoy"))
