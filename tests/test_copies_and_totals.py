"""Copies without identities, compaction and track totals, on small drops made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import hmac
import json

import pytest
from pyspark.sql import functions as F

from tidemark.plans import compaction, plays, pseudonyms
from tidemark.plans import track_totals
from tidemark.plans.track_totals import TrackTotals, totals_per_track

D1, D2, D3 = "2026-03-01", "2026-03-02", "2026-03-03"
IDS = ["u1", "U1", " u1", "u1 ", "", "é", "é", "x" * 5000, None, "u1"]


@pytest.mark.parametrize("secret", ["made-up secret", "é" * 50])
def test_keys_are_hmacs_of_the_exact_text(spark, secret):
    df = spark.createDataFrame([(x,) for x in IDS], "id string")
    got = [tuple(r) for r in df.select("id", pseudonyms.keyed_hash(F.col("id"), secret)).collect()]
    assert got == [(x, None if x is None else hmac.new(secret.encode(), x.encode(), hashlib.sha256).hexdigest()) for x in IDS]


def test_a_copy_joins_and_names_nobody(spark, tmp_path):
    clean = spark.createDataFrame([("p1", "made-up-user", "c", "made-up-device", D1)] * 2 + [(None, None, "c", None, D2)], "play_id string, user_id string, content_id string, device_id string, snapshot_date string")
    history = spark.createDataFrame([("made-up-user", "made-up@example.org", "free"), (None, None, "free")], "user_id string, email string, plan_tier string")
    copied, users = pseudonyms.copy_pseudonymised(clean, history, str(tmp_path / "copy"), "made-up secret")
    assert copied.columns == ["play_id", "user_key", "content_id", "device_key", "snapshot_date"] and users.columns == ["user_key", "plan_tier"]
    assert copied.count() == 3 and users.count() == 2 and copied.join(users, "user_key").count() == 2
    for path in glob.glob(f"{tmp_path}/copy/**/*.parquet", recursive=True):
        assert "made-up" not in str(spark.read.parquet(path).collect())
    with pytest.raises(ValueError):
        pseudonyms.keyed_hash(F.col("user_id"), "")


@pytest.fixture()
def small_files(spark, tmp_path):
    """A table of three days: one in five files with repeated rows and NULLs, one in two, one compact."""
    name, root = f"small_files_{abs(hash(tmp_path))}", str(tmp_path / "it's here")
    kind = "a string, b string, snapshot_date string"
    loads = [[("x", None, D1), ("x", None, D1), (str(i), "y", D1)] for i in range(5)]
    loads[0] += [("z", "z", D2), ("z", "z", D3)]
    loads[1] += [(None, "z", D2)]
    for rows in loads:
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").partitionBy("snapshot_date").parquet(root)
    compaction.name_table(spark, name, root, spark.createDataFrame([], kind).schema)
    yield name
    spark.sql(f"DROP TABLE {name}")


def _where(spark, name):
    return {(r[0], r[1]) for r in spark.table(name).select("snapshot_date", "_metadata.file_path").collect()}


def test_compaction_keeps_rows_readers_and_compact_days(spark, small_files, tmp_path):
    bag = lambda: sorted(map(str, spark.table(small_files).collect()))
    rows, files, early = bag(), _where(spark, small_files), spark.table(small_files)
    early_plan = early.groupBy("snapshot_date").count()
    early_plan._jdf.queryExecution().executedPlan()
    got = lambda: sorted(map(tuple, compaction.compact(spark, small_files, str(tmp_path / "new")).collect()))
    assert got() == [(D1, 15, 5, 1), (D2, 2, 2, 1), (D3, 1, 1, 1)]
    after = _where(spark, small_files)
    assert bag() == rows and {f for f in files if f[0] == D3} <= after and len(after) == 3
    assert {tuple(r) for r in early_plan.collect()} == {(D1, 15), (D2, 2), (D3, 1)}
    assert got() == [(D1, 15, 1, 1), (D2, 2, 1, 1), (D3, 1, 1, 1)] and _where(spark, small_files) == after


def test_large_days_are_written_in_parts(spark, small_files, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "ONE_FILE", 1000)
    monkeypatch.setattr(compaction, "LEAST_MEAN", 900)
    rows = sorted(map(str, spark.table(small_files).collect()))
    for day in compaction.compact(spark, small_files, str(tmp_path / "new")).collect():
        assert day.files_after <= day.files_before
    assert sorted(map(str, spark.table(small_files).collect())) == rows


def test_rows_that_differ_are_never_shown(spark, small_files, tmp_path, monkeypatch):
    write, before = compaction._write, _where(spark, small_files)
    monkeypatch.setattr(compaction, "_write", lambda rows, sizes, folder: write(rows.fillna("lost"), sizes, folder))
    with pytest.raises(RuntimeError, match=D1):
        compaction.compact(spark, small_files, str(tmp_path / "new"))
    assert _where(spark, small_files) == before


def _lines(spark, day, *heard):
    rows = [(day, "f", i, json.dumps({"play_id": str(i), "user_id": u, "content_id": c, "played_at": f"{at}T04:00:00", "created_at": f"{day}T05:00:00", "ms_played": ms})) for i, (u, c, at, ms) in enumerate(heard)]
    return spark.createDataFrame(rows, "snapshot_date string, file_name string, line_no int, line string")


def test_totals_follow_each_delivery_and_survive_a_stop(spark, tmp_path, monkeypatch):
    t = TrackTotals(spark, str(tmp_path))
    first = _lines(spark, D1, ("u", "a", D1, "1"), ("u", "b", D1, "2"), ("v", "b", D1, "3")).unionByName(_lines(spark, D2, ("u", "a", D2, "5")))
    t.start(plays.clean_plays(first))
    totals = lambda: {tuple(map(str, r)) for r in t.read().collect()}
    anew = lambda: {tuple(map(str, r)) for r in totals_per_track(plays.read_clean(spark, t.clean_root)).collect()}
    days = lambda d: glob.glob(f"{tmp_path}/track_totals/event_date={d}/*.parquet")
    # a late play counts on the day it was played, and that of the same listener not as another one
    untouched = days(D2)
    t.deliver(_lines(spark, D3, ("u", "a", D1, "7"), ("w", None, D1, "7")), D3)
    assert totals() == anew() == {(D1, "a", "2", "1", "8"), (D1, "b", "2", "2", "5"), (D2, "a", "1", "1", "5")} and days(D2) == untouched
    # a day that loses its only play has no totals left
    stored = _lines(spark, D2, (None, "a", D2, "5"))
    with monkeypatch.context() as stop:
        stop.setattr(TrackTotals, "_refresh", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            t.deliver(stored, D2)
    t.deliver(stored, D2)
    assert totals() == anew() == {(D1, "a", "2", "1", "8"), (D1, "b", "2", "2", "5")}
    # only tracks that a delivery changes are computed again
    seen = []
    monkeypatch.setattr(track_totals, "totals_per_track", lambda clean: seen.extend(clean.select("content_id").distinct().collect()) or totals_per_track(clean))
    t.deliver(_lines(spark, D1, ("u", "a", D1, "1"), ("u", "b", D1, "2")), D1)
    assert [r[0] for r in seen] == ["b"] and totals() == anew()
    files = days(D1)
    t.deliver(_lines(spark, D1, ("u", "a", D1, "1"), ("u", "b", D1, "2")), D1)
    assert days(D1) == files
