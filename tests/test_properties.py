"""Generated inputs: Spark expressions against plain-Python statements of the same rules."""

import re
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitforge.functions.numeric import half_even
from pitforge.functions.text import NULL_SENTINELS, clean_text, parse_accounting_amount

SPACE = " \t\n\r\x0b\x0c　"
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def amount_rule(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    negative = t.startswith("(") and t.endswith(")") and len(t) >= 2
    kept = re.sub(r"[^0-9.\-\\]", "", t)
    if not kept or not re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", kept):
        return None
    value = float(kept)
    return -value if negative else value


def clean_rule(text):
    if text is None or text in NULL_SENTINELS:
        return None
    return text.strip(SPACE)


amount_text = st.text(alphabet="0123456789,.-()\\ 　ab", max_size=10)


@FAST
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_accounting_amounts_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_accounting_amount("x")).collect()]
    assert got == [amount_rule(t) for t in texts]


@FAST
@given(st.lists(st.one_of(st.sampled_from(NULL_SENTINELS + [" nan ", "Nan", "　x　"]),
                          st.text(alphabet="ab -　\t", max_size=6)), min_size=1, max_size=40))
def test_sentinels_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(clean_text("x")).collect()]
    assert got == [clean_rule(t) for t in texts]


@FAST
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=40),
       st.sampled_from([0, 1, 2, 3]))
def test_half_even_matches_decimal_rounding(spark, ints, digits):
    # Values with up to 4 decimals, so exact ties at 0-3 places occur often.
    values = [i / 10_000 for i in ints]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(half_even("x", digits)).collect()]
    q = Decimal(1).scaleb(-digits)
    want = [float(Decimal(repr(v)).quantize(q, rounding=ROUND_HALF_EVEN)) for v in values]
    assert got == want


def roc_date_rule(text):
    import datetime as dt

    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,3})/(\d{1,2})/(\d{1,2})(?:\s.*)?", text.strip(SPACE), flags=re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)) + 1911, int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


@FAST
@given(st.lists(st.tuples(st.integers(0, 130), st.integers(0, 14), st.integers(0, 33),
                          st.sampled_from(["", " 10:12:33", "x", " "])), min_size=1, max_size=40))
def test_roc_dates_follow_the_rule(spark, parts):
    from pitforge.functions.text import parse_roc_date

    texts = [f"{y}/{m:02d}/{d:02d}{tail}" for y, m, d, tail in parts]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_roc_date("x")).collect()]
    assert got == [roc_date_rule(t) for t in texts]


@FAST
@given(st.lists(st.tuples(st.integers(1, 130), st.sampled_from("一二三四五"), st.text(alphabet=" 　", max_size=3)),
                min_size=1, max_size=30))
def test_periods_ignore_spacing(spark, parts):
    from pitforge.functions.text import roc_period_quarter, roc_period_year

    texts = [f"{y}{sp}年{sp}第{q}季" for y, q, sp in parts]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [(r[0], r[1]) for r in df.select(roc_period_year("x"), roc_period_quarter("x")).collect()]
    quarters = {"一": 1, "二": 2, "三": 3, "四": 4}
    want = [((y + 1911, quarters[q]) if q in quarters else (None, None)) for y, q, _ in parts]
    assert got == want
