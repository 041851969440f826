"""Landing folders, erasure and repairs on small drops made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tidemark.functions.casting import parse_integer_text
from tidemark.plans import plays, repair, users

LINES = "snapshot_date string, file_name string, line_no int, line string"
D1, D2, D3 = "2026-03-01", "2026-03-02", "2026-03-03"


def _play(play_id, user_id="u1", ms="7", created="05:00:00", day=D1) -> str:
    return json.dumps({"play_id": play_id, "user_id": user_id, "content_id": "c", "played_at": f"{day}T04:00:00", "created_at": f"{day}T{created}", "ms_played": ms})


def _user(user_id, tier="free", email="made-up@example.org", updated=None) -> str:
    return json.dumps({"user_id": user_id, "email": email, "country": "NL", "plan_tier": tier, "created_at": "2026-01-01T00:00:00", "updated_at": updated})


def _lines(spark, drops: dict[str, list[str]]):
    return spark.createDataFrame([(day, "f.json", i, x) for day, rows in drops.items() for i, x in enumerate(rows, 1)], LINES)


@pytest.fixture()
def no_history(spark):
    return spark.createDataFrame([], users.DimensionStore(spark, "unused").schema).drop("opened_on")


NUMBERS = [
    "183000.0", "1.5e3", " 7.0\t", "+1e2", "-2.50E1", "-0.0", "0e999999999999", "1000e-3", "1001e-3", "1.5", "9223372036854775807.0", "9223372036854775808.0",
    "-9223372036854775808.0", "1e18", "1e19", "0.0000000000000000000000000001e28", "1e99999999999999999999", "1e-99999999999999999999", "NaN", "12,000", "", " ", ".5", "5.",
    "1e", "e5", "1.2.3", "--1", "0x10", "1" + "0" * 400 + "e-400", "٣", "12", None,
]


def test_whole_numbers_are_read_exactly(spark):
    def expected(text):
        parts = re.fullmatch(r"\s*([+-]?\d+(?:\.\d+)?)(?:[eE]([+-]?\d+))?\s*", text or "", re.ASCII)
        value, exponent = (Fraction(parts[1]), int(parts[2] or 0)) if parts else (None, 0)
        if not value or abs(exponent) > 1000:
            return None if value is None or value else 0
        value *= Fraction(10) ** exponent
        return int(value) if value.denominator == 1 and -(1 << 63) <= value < 1 << 63 else None

    df = spark.createDataFrame([(x,) for x in NUMBERS], "t string")
    got = {r.t: r.n for r in df.select("t", repair.whole_number(F.col("t")).alias("n")).collect()}
    assert got == {t: expected(t) for t in NUMBERS}
    plain = df.select("t", parse_integer_text(F.col("t")).alias("n")).where("n is not null").collect()
    assert all(got[r.t] == r.n for r in plain)


def test_closed_versions_with_one_start_follow_their_stored_ends(spark):
    from tidemark.operators import scd2

    at = lambda d: dt.datetime(2026, 1, d)
    rows = [("u", "a", at(1), at(5), False), ("u", "b", at(1), at(1), False), ("u", "c", at(5), None, True)]
    kind = "id string, v string, valid_from timestamp, valid_to timestamp, is_current boolean"
    snap = spark.createDataFrame([("w", "n", at(9))], "id string, v string, seen timestamp")
    for order in (rows, rows[::-1], [rows[1], rows[2], rows[0]]):
        got = scd2.apply_snapshot(spark.createDataFrame(order, kind), snap, "2026-01-09", key="id", tracked=["v"], attributes=["id", "v"], valid_from=F.col("seen"))
        assert {r.v: r.valid_to for r in got.where("id = 'u'").collect()} == {"b": at(1), "a": at(5), "c": None}
