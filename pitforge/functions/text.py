"""Text expressions: sentinel cleaning, trimming, accounting amounts, ROC calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that the feed uses for "missing", matched exactly and case-sensitively
# before any trimming: nan none n/a <na> nat null NaN None N/A NULL -, one space, empty.
NULL_SENTINELS = ["nan", "none", "n/a", "<na>", "nat", "null", "NaN", "None", "N/A", "NULL", "-", " ", ""]

# Outer white space, ASCII or the ideographic space U+3000.
_OUTER_SPACE = r"^[\s　]+|[\s　]+$"

# Chinese quarter numerals used in filing periods.
QUARTER_NUMERALS = {"一": 1, "二": 2, "三": 3, "四": 4}

# Offset from the ROC (Minguo) year to the Gregorian year.
ROC_YEAR_OFFSET = 1911


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c) -> Column:
    """Trim outer ASCII white space and U+3000."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def clean_text(c) -> Column:
    """Sentinel values become NULL; anything else is trimmed afterwards, so ``' nan '``
    survives as ``'nan'``."""
    x = _col(c)
    return F.when(x.isin(NULL_SENTINELS), F.lit(None).cast("string")).otherwise(trim_all(x))


def normalize_label(c) -> Column:
    """U+3000 to space, runs of white space to one space, outer spaces removed."""
    return F.trim(F.regexp_replace(F.translate(_col(c), "　", " "), r"\s+", " "))


def parse_accounting_amount(c) -> Column:
    """Accounting text to double: outer parentheses negate; every character other than
    digits, ``.``, ``-`` and backslash is dropped; empty or unparsable gives NULL."""
    t = trim_all(_col(c))
    negative = t.rlike(r"^\(.*\)$")
    kept = F.regexp_replace(t, r"[^0-9.\-\\]", "")
    value = F.when(kept == "", F.lit(None).cast("double")).otherwise(kept.try_cast("double"))
    return F.when(negative, -value).otherwise(value)


def parse_plain_number(c, unparsable_as_zero: bool = False) -> Column:
    """Number text with thousands separators and padding; unparsable gives NULL (or 0).
    The texts for infinity and not-a-number are no numbers either."""
    kept = F.regexp_replace(_col(c), r"[,\s　]", "")
    value = F.when(kept != "", kept.try_cast("double"))
    value = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)
    if unparsable_as_zero:
        return F.coalesce(value, F.lit(0.0))
    return value


def parse_roc_date(c) -> Column:
    """``yyy/MM/dd[ time]`` in the ROC calendar to a date (year + 1911); invalid gives NULL."""
    m = F.regexp_extract(trim_all(_col(c)), r"^(\d{1,3})/(\d{1,2})/(\d{1,2})(?:\s.*)?$", 0)
    year = F.regexp_extract(m, r"^(\d{1,3})/", 1)
    rest = F.regexp_extract(m, r"^\d{1,3}/(\d{1,2}/\d{1,2})", 1)
    text = F.concat_ws("/", (year.try_cast("int") + F.lit(ROC_YEAR_OFFSET)).cast("string"), rest)
    return F.when(m == "", F.lit(None).cast("date")).otherwise(F.try_to_date(text, "yyyy/M/d"))


def roc_period(year, quarter) -> Column:
    """Period text such as ``113年第二季`` of a Gregorian year and a quarter; NULL if the quarter isn't 1 to 4."""
    numeral = F.element_at(F.create_map(*[F.lit(x) for text, number in QUARTER_NUMERALS.items() for x in (number, text)]), _col(quarter))
    return F.concat((_col(year) - F.lit(ROC_YEAR_OFFSET)).cast("string"), F.lit("年第"), numeral, F.lit("季"))


def _compact_period(c) -> Column:
    return F.regexp_replace(_col(c), r"[\s　]", "")


def roc_period_year(c) -> Column:
    """Gregorian year of period text such as ``113 年 第二季``; NULL if not of that form."""
    p = _compact_period(c)
    ok = p.rlike(r"^\d+年第[一二三四]季$")
    return F.when(ok, F.regexp_extract(p, r"^(\d+)年", 1).cast("int") + F.lit(ROC_YEAR_OFFSET))


def roc_period_quarter(c) -> Column:
    """Quarter 1-4 of period text such as ``113 年 第二季``; NULL if not of that form."""
    p = _compact_period(c)
    numeral = F.regexp_extract(p, r"^\d+年第([一二三四])季$", 1)
    expr = None
    for text, number in QUARTER_NUMERALS.items():
        expr = (F.when(numeral == text, F.lit(number)) if expr is None
                else expr.when(numeral == text, F.lit(number)))
    return expr
