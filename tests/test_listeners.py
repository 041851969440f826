"""Listener analytics against DuckDB statements of their results and, where there is none, against
plain Python. The small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import oracle
from tidemark.jobs import listeners
from tidemark.jobs.users import group_sizes_by_day
from tidemark.operators import scd2
from tidemark.operators.sessions import with_session_start

CASES = [
    (listeners.listening_sessions, listeners.LISTENING_SESSIONS_SQL),
    (listeners.rolling_active_listeners, listeners.ROLLING_LISTENERS_SQL),
    (listeners.weekly_retention, listeners.WEEKLY_RETENTION_SQL),
    (listeners.simultaneous_devices, listeners.SIMULTANEOUS_DEVICES_SQL),
]


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    oracle.assert_same(job(spark, tables_dir), oracle.connect(tables_dir), sql)


def test_sessions_run_on_over_stretches_and_pauses_are_exact(spark):
    start = dt.datetime(2026, 3, 1, 22, 59, 59, 500000)
    rng, rows, expected = random.Random(2), [], {}
    for user in ("a", "hot", None):
        at, first = start, start
        for i in range(300 if user == "hot" else 40):
            gap = rng.choice([0, 60, 1799, 1800, 1801, 9000]) if i else 0
            at += dt.timedelta(seconds=gap)
            first = at if gap > 1800 else first
            rows.append((user, at, len(rows)))
            expected[len(rows) - 1] = first
    events = spark.createDataFrame(rows, "user string, at timestamp, n int").repartition(3)
    got = with_session_start(events, "user", "at", 1800)
    assert got.columns == ["user", "at", "n", "session_start"]
    assert {r.n: r.session_start for r in got.collect()} == expected


def _snapshots(seed: int) -> list[tuple]:
    """Owners of a few devices per day; many start before the day, some have no start or owner."""
    rng, rows = random.Random(seed), []
    for day in range(1, 9):
        for device in range(12):
            if rng.random() < 0.7:
                start = None if rng.random() < 0.05 else dt.datetime(2026, 3, max(1, day - rng.choice([0, 0, 0, 1, 3])), rng.randrange(3))
                rows.append((f"2026-03-{day:02d}", f"d{device}", rng.choice(["u1", "u2", "u3", None]), rng.choice("xy"), start))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_of_snapshots_equals_applying_them_in_turn(spark, seed):
    snaps = spark.createDataFrame(_snapshots(seed), "snapshot_date string, device string, owner string, note string, seen timestamp").cache()
    how = dict(key="device", tracked=["owner"], attributes=["device", "owner", "note"])
    fold = spark.createDataFrame([], "device string, owner string, note string, valid_from timestamp, valid_to timestamp, is_current boolean")
    for day in range(1, 9):
        today = snaps.where(f"snapshot_date = '2026-03-{day:02d}'")
        applied = scd2.apply_snapshot(fold, today, f"2026-03-{day:02d}", valid_from=F.col("seen"), **how)
        fold = spark.createDataFrame(applied.collect(), applied.schema)
    once = scd2.history_of_snapshots(snaps, "device", ["owner"], "seen", attributes=["note"])
    assert once.columns == fold.columns
    assert sorted(map(str, once.collect())) == sorted(map(str, fold.collect())) and fold.count() > 20


def test_device_history_is_a_chain_per_device(spark, medium):
    versions = defaultdict(list)
    for r in listeners.device_owner_history(spark, medium).collect():
        versions[r.device_id].append(r)
    assert len(versions) > 100
    for chain in versions.values():
        chain.sort(key=lambda r: (r.valid_from, r.opened_on))
        assert [r.valid_to for r in chain] == [r.valid_from for r in chain[1:]] + [None]
        assert [r.is_current for r in chain] == [False] * (len(chain) - 1) + [True]
        assert all(a.user_id != b.user_id for a, b in zip(chain, chain[1:]))


def test_recommendations_are_new_tracks_and_follow_taste(spark):
    rng, played = random.Random(5), []
    for user in range(120):
        side = user % 2  # two groups of listeners with tracks of their own
        for track in rng.sample(range(30), 12):
            played.append((f"u{user}", f"{'ab'[side]}{track:02d}", 3))
    played += [("all", f"{s}{t:02d}", 1) for s in "ab" for t in range(30)] + [("most", f"{s}{t:02d}", 1) for s in "ab" for t in range(29)]
    got = defaultdict(list)
    for r in listeners.recommend(spark.createDataFrame(played, "user_id string, content_id string, plays long"), tastes=4, prior=50.0).collect():
        got[r.user_id].append((r["rank"], r.content_id, r.score))
    had = defaultdict(set)
    for user, track, _ in played:
        had[user].add(track)
    assert "all" not in got and sorted(t for _, t, _ in got["most"]) == ["a29", "b29"] and len(got) == 121
    right = 0
    for user, rows in got.items():
        rows.sort()
        assert [r for r, _, _ in rows] == list(range(1, len(rows) + 1)) and not had[user] & {t for _, t, _ in rows}
        assert [s for _, _, s in rows] == sorted((s for _, _, s in rows), reverse=True)
        right += sum(t[0] == "ab"[int(user[1:]) % 2] for _, t, _ in rows) if user != "most" else 0
    assert right > 0.9 * 10 * 120
    assert listeners.recommend(spark.createDataFrame([], "user_id string, content_id string, plays long")).count() == 0


def test_recommendations_send_no_plays_through_the_driver(spark):
    played = [(f"u{u}", f"t{(u + t) % 40}", 1) for u in range(30) for t in range(5)]
    best = listeners.recommend(spark.createDataFrame(played, "user_id string, content_id string, plays long"), tastes=2)
    assert "Broadcast" not in best._jdf.queryExecution().executedPlan().toString()


def test_recommendations_reach_the_listeners_later_tracks(spark, medium):
    recommended = listeners.track_recommendations(spark, medium)
    assert recommended.groupBy("user_id").count().where("count <> 10").count() == 0
    assert recommended.agg(F.count_distinct("content_id")).first()[0] > 10


def test_group_sizes_equal_counting_every_day(spark):
    rng, rows = random.Random(6), []
    for user in range(30):
        at = dt.datetime(2026, 1, rng.randint(1, 9), rng.choice([0, 7]))
        for _ in range(rng.randint(1, 6)):
            end = None if rng.random() < 0.2 else at + dt.timedelta(hours=rng.choice([0, 1, 17, 24, 60, 200]))
            rows.append((f"u{user}", rng.choice(["free", "family", None]), at, end))
            if end is None:
                break
            at = end
    days, expected = [dt.date(2026, 1, 1) + dt.timedelta(d) for d in range(25)], set()
    inside = {d: defaultdict(set) for d in [days[0] - dt.timedelta(1), *days]}
    for day in days:
        midnight = dt.datetime.combine(day + dt.timedelta(1), dt.time())
        for user, tier, start, end in rows:
            if start < midnight and (end is None or end >= midnight):
                inside[day][tier].add(user)
        yesterday = inside[day - dt.timedelta(1)]
        for tier in ("free", "family", None):
            now, then = inside[day][tier], yesterday[tier]
            if now or then:
                expected.add((day, tier, len(now), len(now - then), len(then - now)))
    dim = spark.createDataFrame(rows, "user_id string, plan_tier string, valid_from timestamp, valid_to timestamp")
    assert {tuple(r) for r in group_sizes_by_day(dim, ["plan_tier"], "2026-01-25").collect()} == expected


def test_devices_in_use_end_when_their_plays_do(spark):
    at = lambda seconds: dt.datetime(2026, 3, 1, 23, 59, 0) + dt.timedelta(seconds=seconds)
    rows = [
        ("a", "x", at(0), 10_000), ("a", "y", at(10), 5_000),  # one ends as the other begins
        ("b", "x", at(0), 7_300_500), ("b", "x", at(5), 1_000), ("b", "y", at(7200), 900_000), ("b", "z", at(7250), 1),
        ("c", "x", at(0), 1 << 62), ("c", "y", at(60), 2_000), ("c", "y", at(60), 2_000),
    ]
    heard = spark.createDataFrame(rows, "user_id string, device_id string, played_at timestamp, ms_played long")
    got = {tuple(r) for r in listeners.devices_at_once(heard).collect()}
    assert got == {("b", 3, at(7250), 100.5), ("c", 2, at(60), 2.0)}
    assert listeners.devices_at_once(heard.limit(0)).count() == 0


def test_payouts_divide_one_unit_per_listener_and_month(spark, medium):
    march, april = dt.date(2026, 3, 31), dt.date(2026, 4, 1)
    rows = [
        ("a", "t1", march, 3000, "premium"), ("a", "t1", march, 3000, "Premium"), ("a", "t2", march, 2000, "family"),
        ("a", "t2", april, 1, "premium"), ("a", "t3", march, 9000, " FREE\t"), ("b", "t2", march, 5, "student"), ("c", "t1", march, 5, None),
    ]
    heard = spark.createDataFrame(rows, "user_id string, content_id string, event_date date, ms_played long, plan_tier string")
    got = {tuple(r) for r in listeners.payouts(heard).collect()}
    assert got == {("2026-03", "t1", 2, 1, 0.75), ("2026-03", "t2", 2, 2, 1.25), ("2026-04", "t2", 1, 1, 1.0)}

    paid = listeners.listening_payouts(spark, medium).groupBy("month").agg(F.sum("payout").alias("paid"), F.sum("plays").alias("plays")).collect()
    assert paid and all(r.paid == pytest.approx(round(r.paid), abs=1e-6) and r.plays >= r.paid for r in paid)
