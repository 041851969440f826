"""Property tests: the typing rules against a plain-Python statement of the same rules,
on generated text (each example is one batch of strings, typed in one Spark job)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.casting import parse_integer_text, parse_timestamp_text

WS = " \t\n\r\f\x0b"
INT_RE = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*")
TS_RE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def expected_integer(text):
    if text is None:
        return None
    m = INT_RE.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def expected_timestamp(text):
    if text is None:
        return None
    m = TS_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    base = base.replace(microsecond=micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


digits = st.text(alphabet="0123456789", min_size=1, max_size=21)
integer_text = st.one_of(
    st.none(),
    st.builds(lambda a, s, d, b: a + s + d + b, st.text(alphabet=WS, max_size=2), st.sampled_from(["", "+", "-"]), digits,
              st.text(alphabet=WS, max_size=2)),
    st.text(alphabet="0123456789+-. eE,xNa", max_size=12),
)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


timestamp_text = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
        st.integers(1970, 2099).map(str),
        two(0, 13),
        two(0, 32),
        st.sampled_from(["T", " ", "/", "  "]),
        two(0, 25),
        two(0, 60),
        two(0, 60),
        st.sampled_from(["", ".5", ".123", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+02:00", "-05:30", "+14:00", "z", "+0200"]),
    ),
    st.text(alphabet="0123456789-:T Z+.", max_size=25),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(integer_text, min_size=1, max_size=200))
def test_integer_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_integer_text(F.col("t")).alias("v")).collect()}
    assert got == {i: expected_integer(t) for i, t in enumerate(texts)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(timestamp_text, min_size=1, max_size=200))
def test_timestamp_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_timestamp_text(F.col("t")).alias("v")).collect()}
    assert got == {i: expected_timestamp(t) for i, t in enumerate(texts)}
