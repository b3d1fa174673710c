"""Auction preset: key, lifecycle values, column groups and thresholds.

Operators take these as arguments; this module is the one place where the IPO
share-auction defaults live.
"""

from __future__ import annotations

KEY = ["code", "bid_start"]

# Lifecycle statuses of an auction row.
CRAWLING = "crawling"
FEATURES_COMPLETE = "features_complete"
ALL_COMPLETE = "all_complete"

# Issue types that mark a first listing on the main board and the OTC board.
FIRST_LISTING_TYPES = ["初上市", "初上櫃"]

# Filing scopes: consolidated, standalone.
SCOPE_CONSOLIDATED = "IFRSs合併財報"
SCOPE_STANDALONE = "IFRSs個別財報"

# Marker of a throttled response from the exchange site ("too many queries").
THROTTLED_MARKER = "查詢過量"

# Marker of the currency row that shifts the rows of a revenue page by one.
REVENUE_CURRENCY_MARKER = "新台幣"

LABELS = ["profit_rate", "min_markup", "avg_markup"]

AUCTION_TEXT_COLUMNS = ["code", "name", "market", "issue_type", "auction_method", "underwriter", "cancelled"]

AUCTION_FEATURES = ["floor_price", "max_lots"]
FINANCIAL_FEATURES = [
    "revenue_growth", "net_income_growth", "eps_growth", "roe", "roe_growth", "roa", "roa_growth",
    "bvps", "bvps_growth", "debt_ratio", "debt_ratio_growth", "eps",
]
REVENUE_FEATURES = ["rev_latest", "rev_yoy", "rev_mom", "rev_trend_r2", "rev_cv", "rev_up_share"]
PRICE_FEATURES = [
    "last_price", "mean_price", "price_return", "last_amount", "mean_amount", "last_high", "last_low",
    "last_trades", "last_shares", "mean_trades", "mean_shares",
]
MARKET_FEATURES = [
    "foreign_net", "trust_net", "dealer_net", "margin_lots_chg", "short_lots_chg", "margin_amount_chg",
    "dji_pct", "spx_pct", "nasdaq_pct", "sox_pct", "main_pct", "main_volume", "otc_pct", "otc_volume",
]
FLAG_FEATURES = ["fin_stmts_missing", "revenue_info_missing", "history_price_info_missing",
                 "is_ky", "is_q4", "days_to_listing"]
DERIVED_FEATURES = ["margin_ratio", "inst_ratio", "market_heat", "roe_quality", "gap_pct"]

# The 56 model features in the order collinearity pruning depends on.
MODEL_FEATURES = (AUCTION_FEATURES + FINANCIAL_FEATURES + REVENUE_FEATURES + PRICE_FEATURES
                  + MARKET_FEATURES + FLAG_FEATURES + DERIVED_FEATURES)

# Groups whose missingness is flagged per auction.
MISSING_GROUPS = {
    "fin_stmts_missing": FINANCIAL_FEATURES,
    "revenue_info_missing": REVENUE_FEATURES,
    "history_price_info_missing": PRICE_FEATURES,
}

# Ratio and percent features clipped to +/- OUTLIER_CAP.
CAPPED_FEATURES = [
    "roe", "roa", "revenue_growth", "net_income_growth", "eps_growth", "roe_growth", "roa_growth",
    "bvps_growth", "debt_ratio_growth", "rev_yoy", "rev_mom", "rev_up_share", "dji_pct", "spx_pct",
    "nasdaq_pct", "sox_pct", "main_pct", "otc_pct",
]
OUTLIER_CAP = 10.0

# Columns a completed auction must have to be kept for training.
REQUIRED_FOR_TRAINING = ["name", "floor_price", "max_lots", "listing_date", "status"] + MARKET_FEATURES + LABELS

FILL_LIMIT = 10
TRAIN_FRACTION = 0.8
CV_FOLDS = 5
SKEW_THRESHOLD = 0.75
COLLINEAR_THRESHOLD = 0.9
TOP_FEATURES = 30
FORCED_FEATURE = "is_ky"
RETRAIN_THRESHOLD = 20
PROMOTION_MARGIN = 0.05

# Financial line items and their statement-period prefix.
LINE_ITEMS = ["revenue", "net_income", "eps", "equity", "shares", "liabilities", "assets"]

# Investor-flow series names.
FLOW_FOREIGN = "Foreign_Investor"
FLOW_TRUST = "Investment_Trust"
FLOW_DEALER = ["Dealer_Hedging", "Dealer_self"]

# Margin-balance series behind the three margin features.
MARGIN_SERIES = {"margin_lots_chg": "MarginPurchase", "short_lots_chg": "ShortSale",
                 "margin_amount_chg": "MarginPurchaseMoney"}

# US index tickers behind the four foreign index features.
US_INDICES = {"dji_pct": "^DJI", "spx_pct": "^GSPC", "nasdaq_pct": "^IXIC", "sox_pct": "^SOX"}

# Local board indices: main board and OTC board.
LOCAL_INDICES = {"main": "TAIEX", "otc": "TPEx"}

# Boosted-tree parameter presets searched per label (ranges are inclusive).
MODEL_PRESETS = {
    "lgbm": {"trees": 300, "depth": (3, 4), "step": (0.01, 0.05), "row_sample": (0.5, 0.8),
             "column_sample": (0.6, 0.8), "min_rows": (10, 30), "min_gain": (0.0, 0.0)},
    "xgb": {"trees": 300, "depth": (3, 5), "step": (0.01, 0.05), "row_sample": (0.5, 0.8),
            "column_sample": (0.6, 0.8), "min_rows": (1, 1), "min_gain": (0.0, 0.05)},
    "cat": {"trees": 500, "depth": (3, 5), "step": (0.01, 0.05), "row_sample": (1.0, 1.0),
            "column_sample": (0.6, 0.8), "min_rows": (1, 15), "min_gain": (0.0, 0.0)},
}

# Small model used inside permutation importance.
IMPORTANCE_MODEL = {"trees": 100, "depth": 3, "step": 0.05, "min_rows": 20}
IMPORTANCE_REPEATS = 10

# Auction feed headers (after trimming) and the column each becomes; both spellings the
# feed has used map to one column. The serial-number column is dropped.
FEED_HEADERS = {
    "證券名稱": "name", "證券代號": "code", "發行市場": "market", "發行性質": "issue_type", "競拍方式": "auction_method",
    "投標開始日": "bid_start", "投標結束日": "bid_end", "投標截止日": "bid_end", "開標日期": "open_date",
    "撥券日期(上市、上櫃日期)": "listing_date", "主辦券商": "underwriter", "競拍數量(張)": "lots_offered",
    "競拍股數": "lots_offered", "最低投標價格(元)": "floor_price", "最低每標單位(張)": "min_lots",
    "最低每標單投標數量(張)": "min_lots", "最高投(得)標數量(張)": "max_lots", "保證金成數(%)": "deposit_pct",
    "每一投標單投標處理費(元)": "bid_fee", "得標總金額(元)": "total_won", "得標手續費率(%)": "win_fee_pct",
    "合格投標數量(張)": "valid_lots", "最低得標價格(元)": "min_win_price", "最高得標價格(元)": "max_win_price",
    "得標加權平均價格(元)": "avg_win_price", "實際承銷價格(元)": "offer_price",
    "總合格件": "valid_bids", "取消競價拍賣(流標或取消)": "cancelled", "取消競價拍賣（流標或取消）": "cancelled",
}
