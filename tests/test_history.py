"""The history jobs against a brute-force fold of the same drops.

The fold (``brute_force_history``) applies the type-2 rules key by key in plain Python
over snapshots built by DuckDB; every job whose result derives from the folded history
is compared with the same derivation done by hand.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

import brute_force_history as ref
import oracle
from tidemark.jobs import analytics, landing_sql, plays, streams, users

AS_OF = dt.datetime(2026, 3, 10)


@pytest.fixture(scope="module")
def folded(small):
    con = oracle.connect(small)
    return con, ref.fold_from_tables(con)


def _rows(df):
    return Counter(oracle.spark_rows(df))


def _as_dicts(rows):
    return [dict(zip(ref.COLUMNS, r)) for r in rows]


def test_history_build_equals_fold_medium(spark, medium):
    expected = ref.fold_from_tables(oracle.connect(medium))
    got = users.users_history_build(spark, medium)
    assert got.columns == list(ref.COLUMNS)
    assert _rows(got) == Counter(oracle._norm(r) for r in expected)


def test_history_build_equals_fold_odd_rows(spark, odd):
    expected = ref.fold_from_tables(oracle.connect(odd))
    assert _rows(users.users_history_build(spark, odd)) == Counter(oracle._norm(r) for r in expected)


@pytest.mark.parametrize(
    "job",
    [
        users.scd2_replay_older_day,
        users.history_rebuild_out_of_order,
        streams.users_stream_history,
    ],
    ids=["replay_older_day", "rebuild_out_of_order", "stream_history"],
)
def test_history_variants_equal_fold(spark, small, folded, job):
    _, expected = folded
    assert _rows(job(spark, small)) == Counter(oracle._norm(r) for r in expected)


def test_history_laws(folded):
    """One current version per key; each version ends where the next starts."""
    _, rows = folded
    by_key: dict[str, list[dict]] = {}
    for v in _as_dicts(rows):
        by_key.setdefault(v["user_id"], []).append(v)
    for versions in by_key.values():
        ordered = sorted(versions, key=ref.order_key)
        assert sum(v["is_current"] for v in ordered) == 1
        for a, b in zip(ordered, ordered[1:]):
            assert a["valid_to"] == b["valid_from"]
        assert ordered[-1]["valid_to"] is None


def test_current_view(spark, small, folded):
    _, rows = folded
    expected = Counter(
        (v["user_id"], v["email"], v["country"], v["plan_tier"], v["created_at"], v["updated_at"], v["valid_from"])
        for v in _as_dicts(rows)
        if v["is_current"]
    )
    assert _rows(users.user_current_view(spark, small)) == expected


def test_history_as_of(spark, small, folded):
    _, rows = folded
    expected = Counter(
        (v["user_id"], v["email"], v["country"], v["plan_tier"], v["valid_from"], v["valid_to"])
        for v in _as_dicts(rows)
        if v["valid_from"] <= AS_OF and (v["valid_to"] is None or AS_OF < v["valid_to"])
    )
    assert _rows(users.user_history_as_of(spark, small)) == expected


def _change_log(rows):
    by_key: dict[str, list[dict]] = {}
    for v in _as_dicts(rows):
        by_key.setdefault(v["user_id"], []).append(v)
    out = []
    for versions in by_key.values():
        ordered = sorted(versions, key=ref.order_key)
        for a, b in zip(ordered, ordered[1:]):
            out.append(
                (b["user_id"], b["valid_from"], b["opened_on"], a["plan_tier"], b["plan_tier"], a["country"], b["country"])
            )
    return out


def test_tracked_change_log(spark, small, folded):
    _, rows = folded
    assert _rows(users.tracked_change_log(spark, small)) == Counter(_change_log(rows))


def test_plan_tier_transitions(spark, small, folded):
    _, rows = folded
    expected = Counter(
        (changed.strftime("%Y-%m"), old, new)
        for _, changed, _, old, new, _, _ in _change_log(rows)
        if old != new
    )
    got = {(m, o, n): c for m, o, n, c in oracle.spark_rows(users.plan_tier_transitions(spark, small))}
    assert got == dict(expected)


def test_untracked_attribute_drift(spark, small, folded):
    con, rows = folded
    last = con.sql("SELECT max(snapshot_date) FROM user_lines").fetchall()[0][0]
    latest = dict(
        con.sql(
            "WITH " + landing_sql.USERS_SNAPSHOT_CTES
            + f" SELECT user_id, email FROM users_snapshot WHERE snapshot_date = '{last}'"
        ).fetchall()
    )
    expected = Counter(
        (v["user_id"], v["email"], latest[v["user_id"]])
        for v in _as_dicts(rows)
        if v["is_current"] and v["user_id"] in latest and latest[v["user_id"]] != v["email"]
    )
    assert _rows(analytics.untracked_attribute_drift(spark, small)) == expected


def _plays_with_versions(con, rows):
    by_key: dict[str, list[dict]] = {}
    for v in _as_dicts(rows):
        by_key.setdefault(v["user_id"], []).append(v)
    clean = con.sql(plays.CLEAN_PLAYS_SQL)
    out = []
    for r in clean.fetchall():
        p = dict(zip(clean.columns, r))
        match = None
        if p["played_at"] is not None:
            for v in by_key.get(p["user_id"], []):
                if v["valid_from"] <= p["played_at"] and (v["valid_to"] is None or p["played_at"] < v["valid_to"]):
                    match = v
        out.append(
            (
                p["snapshot_date"], p["play_id"], p["user_id"], p["content_id"], p["played_at"], p["ms_played"],
                p["event_date"],
                match and match["plan_tier"], match and match["country"], match and match["valid_from"],
            )
        )
    return out


def test_plays_with_user_version(spark, small, folded):
    con, rows = folded
    got = analytics.plays_with_user_version(spark, small)
    assert _rows(got) == Counter(_plays_with_versions(con, rows))


def test_daily_listening_by_plan_country(spark, small, folded):
    con, rows = folded
    groups: dict[tuple, list] = {}
    for r in _plays_with_versions(con, rows):
        if r[6] is None:
            continue
        g = groups.setdefault((r[6], r[7], r[8]), [0, 0, set()])
        g[0] += 1
        g[1] += r[5]
        g[2].add(r[2])
    expected = Counter((k[0], k[1], k[2], n, ms, len(u)) for k, (n, ms, u) in groups.items())
    assert _rows(analytics.daily_listening_by_plan_country(spark, small)) == expected


def test_a_stopped_rebuild_loses_nothing(spark, small, folded, tmp_path, monkeypatch):
    """A late drop's rebuild stops midway; readers keep the last complete history, and the
    next drop brings all days in."""
    from tidemark.jobs import user_dimension, user_lines
    from tidemark.plans import users as plan

    lines, base = user_lines(spark, small), user_dimension(spark, small)
    days = plan.drop_days(lines)
    t = plan.UserTables(spark, str(tmp_path))
    plan.seed_dimension(t, base)
    for day in [days[0], days[2]]:
        plan.deliver_day(t, lines, day, "/landing", base)
    before, apply = t.store.latest_path(), plan.apply_stored_day

    def stops(tables, stored, day):
        if day == days[1]:
            raise RuntimeError("stopped for the test")
        return apply(tables, stored, day)

    monkeypatch.setattr(plan, "apply_stored_day", stops)
    with pytest.raises(RuntimeError):
        plan.deliver_day(t, lines, days[1], "/landing", base)
    assert t.store.latest_path() == before
    monkeypatch.undo()
    for day in days[3:]:
        plan.deliver_day(t, lines, day, "/landing", base)
    con, expected = folded
    assert list(t.store.applied()) == days
    assert Counter(oracle._norm(r) for r in map(tuple, t.store.read().select(*ref.COLUMNS).collect())) == Counter(oracle._norm(r) for r in expected)
