"""Loads from landing folders, type-2 history of other tables, and upserts out of day order.
All rows and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import storage
from tidemark.operators import merge, scd2
from tidemark.plans import plays, users
from tidemark.sources.lines import read_landing

DAY = "2026-03-01"


def _drop(root, feed: str, day: str, name: str, rows: list[dict | str]) -> None:
    folder = root / feed / day
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(r if isinstance(r, str) else json.dumps(r) for r in rows) + "\n")


def _play(play_id: str) -> dict:
    at = f"{DAY}T05:00:00Z"
    return {"play_id": play_id, "user_id": "u", "content_id": "c", "device_id": "d", "played_at": at, "created_at": at, "ms_played": 7}


def test_plays_load_reads_a_landing_folder(spark, tmp_path):
    _drop(tmp_path, "plays", DAY, "part-0.json", [_play("a"), "", "{broken"])
    _drop(tmp_path, "plays", DAY, "part-1.json", [_play("b"), _play("b")])
    _drop(tmp_path, "plays", "2026-03-02", "part-0.json", [_play("c")])
    roots = [str(tmp_path / name) for name in ("raw", "clean", "rejects")]
    clean = plays.load_day(read_landing(spark, str(tmp_path), "plays", DAY), DAY, "unused", *roots)
    assert sorted(r.play_id for r in clean.collect()) == ["a", "b"]
    assert [r._corrupted for r in plays.read_rejects(spark, roots[2]).collect()] == ["{broken"]
    files = {r.play_id: r.source_file for r in plays.read_raw(spark, roots[0]).collect()}
    assert files["a"].endswith(f"/plays/{DAY}/part-0.json") and files["b"].endswith(f"/plays/{DAY}/part-1.json")
    every = plays.load_days(read_landing(spark, str(tmp_path), "plays"), "unused", *roots)
    assert sorted((r.snapshot_date, r.play_id) for r in every.collect()) == [(DAY, "a"), (DAY, "b"), ("2026-03-02", "c")]


def test_users_load_reads_a_landing_folder(spark, tmp_path):
    user = {"user_id": "u1", "email": "made-up", "country": "NL", "plan_tier": "free", "created_at": f"{DAY}T00:00:00Z"}
    _drop(tmp_path, "users", DAY, "part-0.json", [user])
    t = users.UserTables(spark, str(tmp_path / "tables"))
    got = users.load_day(t, read_landing(spark, str(tmp_path), "users", DAY), DAY, "unused").collect()
    assert [(r.user_id, r.plan_tier, r.is_current) for r in got] == [("u1", "free", True)]
    assert t.read_raw().first().source_file.endswith(f"/users/{DAY}/part-0.json")


@pytest.fixture()
def shops(spark):
    """A dimension with another key, and a snapshot that changes one shop and adds one."""
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 5)
    dim = spark.createDataFrame(
        [(1, "north", "x", t0, None, True), (2, None, "y", t0, None, True)],
        "shop long, region string, label string, valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    snap = spark.createDataFrame([(1, "south", "x", t1), (2, None, "z", t1), (3, "east", "w", t1)], "shop long, region string, label string, seen timestamp")
    return dim, snap, dict(key="shop", tracked=["region"], attributes=["shop", "region", "label"], valid_from=F.col("seen"))


def test_history_of_another_table(spark, shops):
    dim, snap, how = shops
    once = scd2.apply_snapshot(dim, snap, "2026-01-05", **how)
    got = {(r.shop, r.region, r.label, r.is_current) for r in once.collect()}
    assert got == {(1, "north", "x", False), (1, "south", "x", True), (2, None, "y", True), (3, "east", "w", True)}
    assert sorted(map(str, scd2.apply_snapshot(once, snap, "2026-01-05", **how).collect())) == sorted(map(str, once.collect()))


def test_history_shuffles_the_dimension_once(spark, shops, tmp_path):
    dim, snap, how = shops
    dim.write.parquet(str(tmp_path / "dim"))
    applied = scd2.apply_snapshot(spark.read.parquet(str(tmp_path / "dim")), snap, "2026-01-05", **how)
    plan = applied._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1


def test_upsert_of_an_older_day_only_lowers_the_first_day(spark):
    kind = "id string, v int, snapshot_date string"
    empty = spark.createDataFrame([], f"{kind}, first_day string")
    one = merge.upsert_latest(empty, spark.createDataFrame([("a", 2, "2026-03-02"), ("a", 3, "2026-03-03")], kind), "id")
    late = merge.upsert_latest(one, spark.createDataFrame([("a", 1, "2026-03-01"), ("b", 1, "2026-03-01")], kind), "id")
    assert sorted(map(tuple, late.collect())) == [("a", 3, "2026-03-03", "2026-03-01"), ("b", 1, "2026-03-01", "2026-03-01")]
    again = merge.upsert_latest(late, spark.createDataFrame([("a", 4, "2026-03-03")], kind), "id")
    assert {r.id: r.v for r in again.collect()} == {"a": 4, "b": 1}


def test_null_keys_are_spread_and_all_inserted(spark):
    source = spark.createDataFrame([(None, i) for i in range(500)] + [("a", 1), ("b", 2)], "k string, v int")
    target = spark.createDataFrame([(None,), ("a",)], "k string")
    kept = merge.rows_to_insert_keyed(source, target, ["k"])
    assert kept.columns == ["k", "v"] and kept.count() == 501 and kept.where("k = 'b'").count() == 1
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "__spread" in plan[plan.index("Join") : plan.index("\n", plan.index("Join"))]


def test_export_writes_a_folder_per_day_and_keeps_what_is_there(spark, tmp_path):
    rows = spark.createDataFrame([(DAY, "a", 1), ("2026-03-02", None, 2)], "snapshot_date string, name string, n int")
    storage.export_days(rows, str(tmp_path), "t")
    text = {d.name: "".join(f.read_text() for f in d.glob("*.json")) for d in (tmp_path / "t").iterdir()}
    assert text == {DAY: '{"name":"a","n":"1"}\n', "2026-03-02": '{"name":null,"n":"2"}\n'}
    with pytest.raises(FileExistsError):
        storage.export_days(rows, str(tmp_path), "t")


def test_multiplied_drops_move_given_rows_only_and_are_compressed(spark, tmp_path):
    # rows made up for the test, one of them broken
    rows = spark.createDataFrame([(DAY, "p", "u", None), (DAY, None, "all", None), ("2026-03-02", None, None, "{bad")], "snapshot_date string, play_id string, user_id string, _corrupted string")
    many = storage.multiplied_lines(rows, 3, ["all"])
    assert many.count() == 3
    storage.write_drops(many, str(tmp_path), "plays")
    assert all(f.name.endswith(".gz") for f in (tmp_path / "plays").glob("*/[!._]*"))
    got = sorted((r.snapshot_date, r.line) for r in read_landing(spark, str(tmp_path), "plays").collect())
    line = '{{"play_id":{},"user_id":"{}"}}'.format
    plays_of = [line(f'"p{n}"', f"u{n}") for n in ("", "-1", "-2")] + [line("null", "all")] * 3
    assert got == sorted([(DAY, text) for text in plays_of] + [("2026-03-02", "{bad")] * 3)
