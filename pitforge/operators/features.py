"""Crawl-stage features: trade history, market context, monthly revenue, financial
statements and outcome labels. Each is one or two grouped aggregates over a
point-in-time join from :mod:`pitforge.operators.temporal`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitforge import presets
from pitforge.functions.numeric import div, exact_amount, exact_diff, exact_mean, half_even
from pitforge.functions.text import normalize_label, parse_accounting_amount, roc_period_quarter, roc_period_year
from pitforge.operators import temporal

ANCHOR = presets.KEY
def _null() -> Column:
    return F.lit(None).cast("double")


def pct_change(new, old, scale: float = 1.0) -> Column:
    """``scale * (new - old) / old`` with exact decimal arithmetic and IEEE division
    (the scale is applied before dividing so exact ties survive)."""
    diff = exact_diff(new, old)
    return div(diff * F.lit(scale) if scale != 1.0 else diff, old)


# ---------------------------------------------------------------- trade history

def price_features(window: DataFrame) -> DataFrame:
    """Eleven features over the trailing bar window (NULL measures count as 0)."""
    m = ["avg_price", "amount", "high", "low", "trades", "shares"]
    w = window.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in m})
    agg = w.groupBy(*ANCHOR).agg(
        F.min_by(F.struct(*m), F.col("pos")).alias("last"),
        F.max_by(F.col("avg_price"), F.col("pos")).alias("first_price"),
        exact_mean("avg_price").alias("mean_price"),
        exact_mean("amount").alias("mean_amount"),
        exact_mean("trades").alias("mean_trades"),
        exact_mean("shares").alias("mean_shares"),
    )
    ret = F.when(F.col("first_price") == 0, F.lit(0.0)).otherwise(pct_change("last.avg_price", "first_price"))
    return agg.select(
        *ANCHOR,
        F.col("last.avg_price").alias("last_price"),
        half_even("mean_price", 3).alias("mean_price"),
        half_even(ret, 3).alias("price_return"),
        F.col("last.amount").alias("last_amount"),
        half_even("mean_amount", 0).alias("mean_amount"),
        F.col("last.high").alias("last_high"),
        F.col("last.low").alias("last_low"),
        F.col("last.trades").alias("last_trades"),
        F.col("last.shares").alias("last_shares"),
        half_even("mean_trades", 0).alias("mean_trades"),
        half_even("mean_shares", 0).alias("mean_shares"),
    )


# ---------------------------------------------------------------- market context
# Every market table is keyed by distinct as_of, which is bounded by the number of
# calendar days the anchors span, so these frames stay small at any data scale.

def distinct_as_of(anchors: DataFrame) -> DataFrame:
    return anchors.select("as_of").distinct()


def institutional_flow(as_of: DataFrame, flows: DataFrame) -> DataFrame:
    """Mean net buying (sum of buy - sell per date and trimmed name) over the window dates,
    for foreign investors, trusts and dealers (hedging + own account, both required)."""
    window = temporal.trailing_dates(as_of, flows.select("date"))
    net_row = F.when(F.col("buy").isNull() | F.col("sell").isNull(), F.lit(0)).otherwise(exact_amount("buy") - exact_amount("sell"))
    named = flows.select("date", F.trim("name").alias("name"), net_row.alias("net"))
    per_date = named.groupBy("date").agg(
        F.sum(F.when(F.col("name") == presets.FLOW_FOREIGN, F.col("net"))).alias("foreign"),
        F.sum(F.when(F.col("name") == presets.FLOW_TRUST, F.col("net"))).alias("trust"),
        *[F.sum(F.when(F.col("name") == d, F.col("net"))).alias(f"dealer{i}")
          for i, d in enumerate(presets.FLOW_DEALER)],
    ).withColumn("dealer", F.col("dealer0") + F.col("dealer1"))
    per_as_of = window.join(per_date, on="date").groupBy("as_of").agg(
        F.avg("foreign").cast("double").alias("foreign_net"),
        F.avg("trust").cast("double").alias("trust_net"),
        F.avg("dealer").cast("double").alias("dealer_net"),
    )
    return as_of.join(per_as_of, on="as_of", how="left")


def margin_change(as_of: DataFrame, balances: DataFrame) -> DataFrame:
    """Mean daily balance change (today - yesterday, averaged per date and name) over the
    window dates, for margin lots, short lots and margin amount; rounded to 3 places."""
    window = temporal.trailing_dates(as_of, balances.select("date"))
    named = balances.select("date", F.trim("name").alias("name"),
                            (exact_amount("today_balance") - exact_amount("yesterday_balance")).alias("chg"))
    per_date = named.groupBy("date").agg(*[
        F.avg(F.when(F.col("name") == series, F.col("chg"))).alias(col)
        for col, series in presets.MARGIN_SERIES.items()])
    per_as_of = window.join(per_date, on="date").groupBy("as_of").agg(*[
        half_even(F.avg(col).cast("double"), 3).alias(col) for col in presets.MARGIN_SERIES])
    return as_of.join(per_as_of, on="as_of", how="left")


def us_index_returns(as_of: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Percent change of the US indices between the oldest and newest of the ten shared
    trading dates in ``[as_of - 41, as_of - 2]`` after dropping the newest."""
    us = index_bars.filter(F.col("ticker").isin(list(presets.US_INDICES.values())))
    window = temporal.trailing_dates(as_of, us.select("date"), lookback=41, gap=2)
    closes = us.groupBy("date").agg(*[
        F.max(F.when(F.col("ticker") == t, F.col("close"))).alias(col) for col, t in presets.US_INDICES.items()])
    cols = list(presets.US_INDICES)
    ends = window.join(closes, on="date").groupBy("as_of").agg(
        F.min_by(F.struct(*cols), F.col("rank")).alias("new"),
        F.max_by(F.struct(*cols), F.col("rank")).alias("old"),
    )
    out = ends.select("as_of", *[half_even(pct_change(f"new.{c}", f"old.{c}", 100.0), 3).alias(c) for c in cols])
    return as_of.join(out, on="as_of", how="left")


def local_index_stats(as_of: DataFrame, index_bars: DataFrame, lookback: int = 40, n: int = 10) -> DataFrame:
    """Per local index: percent change over the newest ``n`` bars in ``[as_of - 40, as_of)``
    (adjusted close if present) and their mean volume."""
    from pyspark.sql import Window

    local = index_bars.filter(F.col("ticker").isin(list(presets.LOCAL_INDICES.values()))).select(
        "ticker", "date", F.coalesce("adj_close", "close").alias("price"), "volume")
    days = as_of.select("as_of", F.explode(F.sequence(F.date_sub("as_of", lookback),
                                                      F.date_sub("as_of", 1))).alias("date"))
    joined = days.join(local, on="date")
    w = Window.partitionBy("as_of", "ticker").orderBy(F.col("date").desc())
    top = joined.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
    stats = top.groupBy("as_of").agg(*[
        e for prefix, ticker in presets.LOCAL_INDICES.items() for e in (
            F.min_by(F.when(F.col("ticker") == ticker, F.col("price")),
                     F.when(F.col("ticker") == ticker, F.col("pos"))).alias(f"{prefix}_new"),
            F.max_by(F.when(F.col("ticker") == ticker, F.col("price")),
                     F.when(F.col("ticker") == ticker, F.col("pos"))).alias(f"{prefix}_old"),
            exact_mean(F.when(F.col("ticker") == ticker, F.col("volume"))).alias(f"{prefix}_vol"),
        )])
    out = stats.select("as_of", *[
        e for prefix in presets.LOCAL_INDICES for e in (
            half_even(pct_change(f"{prefix}_new", f"{prefix}_old", 100.0), 3).alias(f"{prefix}_pct"),
            half_even(f"{prefix}_vol", 0).alias(f"{prefix}_volume"))])
    return as_of.join(out, on="as_of", how="left")


def market_features(anchors: DataFrame, flows: DataFrame, balances: DataFrame, index_bars: DataFrame) -> DataFrame:
    """The 14 market features per anchor, computed once per distinct ``as_of`` and
    broadcast back (one row per calendar day at most). A missing series only nulls its
    own columns."""
    from pitforge.session import shared_root

    shared_root(anchors.sparkSession)
    # The day table feeds four sub-plans; checkpointing it (and the small per-day result)
    # computes it once and keeps each plan small.
    days = distinct_as_of(anchors).checkpoint(eager=True)
    per_day = (institutional_flow(days, flows)
               .join(margin_change(days, balances), on="as_of", how="left")
               .join(us_index_returns(days, index_bars), on="as_of", how="left")
               .join(local_index_stats(days, index_bars), on="as_of", how="left")).checkpoint(eager=True)
    return (anchors.join(F.broadcast(per_day), on="as_of", how="left")
                   .select(*ANCHOR, *presets.MARKET_FEATURES))


# ---------------------------------------------------------------- monthly revenue

def revenue_features(window: DataFrame) -> DataFrame:
    """Six features over the five-month window (oldest first): latest revenue, reported
    YoY, MoM change, coefficient of variation, share of rising steps and trend R².

    Computed in stages (aggregate, raw statistics, rounding) so each projection stays small.
    """
    v = [F.max(F.when(F.col("pos") == i, F.col("revenue"))).alias(f"v{i}") for i in range(1, 6)]
    agg = window.groupBy(*ANCHOR).agg(
        *v, F.max(F.when(F.col("pos") == 5, F.col("yoy"))).alias("yoy5"),
        exact_mean("revenue").alias("mean"), F.stddev_pop("revenue").alias("std"))
    vs = [F.col(f"v{i}") for i in range(1, 6)]
    logs = agg.withColumns({f"l{i}": F.when(F.col(f"v{i}") > 0, F.log(f"v{i}")) for i in range(1, 6)})
    ls = [F.col(f"l{i}") for i in range(1, 6)]
    mean_log = sum(ls, F.lit(0.0)) / 5
    stats = logs.withColumn("mean_log", mean_log).withColumns({
        "sxy": sum(((i - 2) * lg for i, lg in enumerate(ls)), F.lit(0.0)),
        "syy": sum(((lg - F.col("mean_log")) * (lg - F.col("mean_log")) for lg in ls), F.lit(0.0)),
        "nonpositive": F.greatest(*[(x <= 0).cast("int") for x in vs]),
        "all_equal": F.least(*[(x == vs[0]).cast("int") for x in vs[1:]]),
        "ups": sum(((vs[i + 1] > vs[i]).cast("int") for i in range(4)), F.lit(0)),
        "mom": div(exact_diff("v5", "v4"), F.abs("v4")),
    })
    raw = stats.withColumns({
        "r2": (F.when(F.col("nonpositive") == 1, F.lit(0.0)).when(F.col("all_equal") == 1, _null())
               .otherwise(F.col("sxy") * F.col("sxy") / (F.lit(10.0) * F.col("syy")))),
        "cv": F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(F.col("std") / F.abs(F.col("mean"))),
        "yoy_ratio": div(F.col("yoy5"), F.lit(100.0)),
    })
    valid = F.col("yoy5").isNotNull()

    def guard(c):
        return F.when(valid, c).otherwise(_null())

    return raw.select(
        *ANCHOR,
        guard(F.col("v5")).alias("rev_latest"),
        guard(half_even("yoy_ratio", 3)).alias("rev_yoy"),
        guard(half_even("mom", 3)).alias("rev_mom"),
        guard(half_even("r2", 3)).alias("rev_trend_r2"),
        guard(half_even("cv", 3)).alias("rev_cv"),
        guard(half_even(F.col("ups") / F.lit(4.0), 3)).alias("rev_up_share"),
    )


# ---------------------------------------------------------------- financial statements

def period_key(c) -> Column:
    """Period text without any spacing: a cheap join key for statements."""
    return F.regexp_replace(c, r"[\s　]", "")


def line_items(cells: DataFrame, synonyms: DataFrame, items=presets.LINE_ITEMS,
               statements: DataFrame | None = None) -> DataFrame:
    """Seven line items, current and prior, per statement via the prioritised synonym table.

    The synonym table is a fixed lookup (a few dozen rows), so it is broadcast, and it is
    joined on the normalised label before any amount is parsed, so only matching cells
    pay for parsing. ``statements`` (``code, period_key, scope``) optionally restricts the
    work to the statements a caller needs; with their ``year`` and ``quarter``, no period of a cell is parsed. One aggregate per statement then picks, for
    each item, the cell with the smallest (priority, row_no) using ``min_by`` with an
    item-conditional ordering (NULL orderings are skipped): a single shuffle, no pivot pass.
    """
    syn = synonyms.select("item", "label", "priority", "multiplier").distinct()
    labelled = cells.select("code", "period", F.trim("scope").alias("scope"), "row_no",
                            normalize_label("label").alias("label"), "current", "prior")
    matched = labelled.join(F.broadcast(syn), on="label").drop("label")
    dated = {"year": roc_period_year("period"), "quarter": roc_period_quarter("period")}
    if statements is not None:
        # Only cells with a known label are shuffled to their statements.
        known = [c for c in dated if c in statements.columns]
        matched = (matched.withColumn("period_key", period_key("period"))
                          .join(statements.select("code", "period_key", "scope", *known).distinct(),
                                on=["code", "period_key", "scope"], how="inner" if known else "left_semi"))
    parsed = matched.withColumns({name: c for name, c in dated.items() if name not in matched.columns}).select(
        "code", "year", "quarter", "scope", "row_no", "item", "priority", "multiplier",
        parse_accounting_amount("current").alias("current_value"),
        parse_accounting_amount("prior").alias("prior_value")).filter(F.col("year").isNotNull())
    stmt = ["code", "year", "quarter", "scope"]
    value = F.struct((F.col("current_value") * F.col("multiplier")).alias("cur"),
                     (F.col("prior_value") * F.col("multiplier")).alias("pri"))
    aggs = [F.min_by(value, F.when(F.col("item") == it, F.struct("priority", "row_no"))).alias(it) for it in items]
    best = parsed.groupBy(*stmt).agg(*aggs)
    cols = [F.col(f"{it}.cur").alias(it) for it in items] + [F.col(f"{it}.pri").alias(f"prior_{it}") for it in items]
    out = best.select(*stmt, *cols)
    names = list(items) + [f"prior_{it}" for it in items]
    any_value = F.greatest(*[F.col(c).isNotNull().cast("int") for c in names]) == 1
    return out.filter(any_value)


def growth(cur, prior) -> Column:
    """``(cur - prior) / abs(prior)``, 0 when prior is 0 or NULL, rounded to 3 places."""
    c, p = F.col(cur), F.col(prior)
    return F.when(p.isNull() | (p == 0), F.lit(0.0)).otherwise(
        half_even(div(exact_diff(c, p), F.abs(p)), 3))


def financial_ratios(items: DataFrame) -> DataFrame:
    """Fifteen ratio columns for both periods plus growth of items and rounded ratios."""
    df = items
    for prefix in ["", "prior_"]:
        df = df.withColumns({
            f"{prefix}roe": half_even(div(f"{prefix}net_income", f"{prefix}equity"), 3),
            f"{prefix}roa": half_even(div(f"{prefix}net_income", f"{prefix}assets"), 3),
            f"{prefix}bvps": half_even(div(F.col(f"{prefix}equity") * 1000, f"{prefix}shares"), 3),
            f"{prefix}debt_ratio": half_even(div(f"{prefix}liabilities", f"{prefix}assets"), 3),
        })
    return df.withColumns({
        "revenue_growth": growth("revenue", "prior_revenue"),
        "net_income_growth": growth("net_income", "prior_net_income"),
        "eps_growth": growth("eps", "prior_eps"),
        "roe_growth": growth("roe", "prior_roe"),
        "roa_growth": growth("roa", "prior_roa"),
        "bvps_growth": growth("bvps", "prior_bvps"),
        "debt_ratio_growth": growth("debt_ratio", "prior_debt_ratio"),
    })


FIN_STMTS_COLUMNS = (
    presets.LINE_ITEMS + [f"prior_{i}" for i in presets.LINE_ITEMS]
    + ["roe", "prior_roe", "roe_growth", "roa", "prior_roa", "roa_growth", "bvps", "prior_bvps", "bvps_growth",
       "debt_ratio", "prior_debt_ratio", "debt_ratio_growth", "revenue_growth", "net_income_growth", "eps_growth"]
)


# ---------------------------------------------------------------- outcome labels

def outcome_labels(auctions: DataFrame, first_bar: DataFrame) -> DataFrame:
    """First-day bar (rounded to 3 places) and three labels ``r(p / floor_price - 1, 3)``
    for the first-day close, lowest and weighted winning bids; NULL unless floor > 0.
    An auction without a bar has no labels at all."""
    measures = ["volume", "amount", "open", "high", "low", "close", "spread", "trades"]
    df = auctions.select(*ANCHOR, "listing_date", "floor_price", "min_win_price", "avg_win_price").join(
        first_bar.select(*ANCHOR, *measures, F.lit(True).alias("_traded")), on=ANCHOR, how="left")
    floor_ok = (F.col("floor_price") > 0) & F.col("_traded")

    def markup(p):
        return F.when(floor_ok, half_even(pct_change(p, "floor_price"), 3)).otherwise(_null())

    return df.select(*ANCHOR, "listing_date",
                     *[half_even(F.col(m).cast("double"), 3).alias(m) for m in measures],
                     markup("close").alias("profit_rate"), markup("min_win_price").alias("min_markup"),
                     markup("avg_win_price").alias("avg_markup"))
