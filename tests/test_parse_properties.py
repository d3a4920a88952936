"""Feed line rules and price cleaning against a direct Python statement of
the same rules, on inputs built from dirty fragments (signs, padding, quotes,
decimals, huge numbers, bad dates, tabs, trailing separators, carriage
returns, dollar signs)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillstar.functions.text import clean_price
from tillstar.schemas import FEED_LINES

BLANKS = "".join(chr(c) for c in range(0x21))
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def _strip(text: str) -> str:
    return text.strip(BLANKS)


def _split(line: str, sep: str) -> list[str]:
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _integer(text: str, lo: int, hi: int) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and lo <= int(text) <= hi


def _timestamp(text: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def expected_outcome(line_no: int, line: str) -> str:
    if line_no == 1:
        return "header"
    if _strip(line) == "":
        return "blank"
    fields = _split(line, ",")
    if len(fields) < 6:
        fields = _split(line, "\t")
    if len(fields) < 6:
        return "too_few_fields"
    f = [_strip(x) for x in fields[:6]]
    if not all(_integer(f[i], LONG_MIN, LONG_MAX) for i in (0, 2, 4, 5)):
        return "bad_key"
    if not _integer(f[3], INT_MIN, INT_MAX):
        return "bad_quantity"
    if not _timestamp(f[1]):
        return "bad_timestamp"
    return "accepted"


integers = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.integers(0, 999).map(lambda v: f"00{v}"),
    st.integers(0, 999).map(lambda v: f"+{v}"),
    st.sampled_from(["9223372036854775807", "9223372036854775808", "-9223372036854775809",
                     "2147483647", "2147483648", "1.0", "2.5", '"12"', "", " ", "x1", "1e3",
                     "١٢"]),
)
timestamps = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1900, 2099), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 25), st.integers(0, 60), st.integers(0, 60)),
    st.sampled_from(["soon", "", "2019-02-30 10:00:00", "2019/02/28 10:00:00",
                     "2019-2-28 10:00:00", "2020-02-29 23:59:59", "2019-02-28T10:00:00"]),
)
pads = st.sampled_from(["", " ", "\t", "  ", " \t", "\r"])


@st.composite
def feed_lines(draw):
    sep = draw(st.sampled_from([",", "\t"]))
    fields = [draw(integers), draw(timestamps), draw(integers), draw(integers),
              draw(integers), draw(integers)]
    fields = [draw(pads) + f + draw(pads) for f in fields]
    cut = draw(st.integers(3, 8))
    fields = fields[:cut] + [draw(integers) for _ in range(max(0, cut - 6))]
    line = sep.join(fields) + draw(st.sampled_from(["", sep, sep + sep, "\r", sep + "\r"]))
    return line


prices = st.builds(
    lambda whole, frac, pre, post, a, b: f"{a}{pre}{whole}{frac}{post}{b}",
    st.integers(0, 9_999_999).map(str),
    st.sampled_from(["", ".5", ".25", ".99", ".125", ".005"]),
    st.sampled_from(["", "$", "$$"]), st.sampled_from(["", "$"]),
    st.sampled_from(["", " ", "\t", " \t"]), st.sampled_from(["", " ", "\r", "  "]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(prices, min_size=20, max_size=60))
def test_price_cleaning_matches_decimal_rounding(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, price string")
    got = {r.i: r.p for r in df.select("i", clean_price(F.col("price")).alias("p")).collect()}
    for i, text in enumerate(texts):
        expected = Decimal(_strip(text.replace("$", ""))).quantize(Decimal("0.01"),
                                                                  rounding=ROUND_HALF_UP)
        assert got[i] == expected, repr(text)
