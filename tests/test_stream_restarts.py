"""Streams over several input files that stop and start again. Each file arrives on its own, a drop may
be spread over two, and the stream is stopped between them. All rows are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidemark import workspace
from tidemark.jobs import streams
from tidemark.jobs.storage import landing_batch
from tidemark.plans import plays, users
from tidemark.sources import declared
from tidemark.streaming import plays as play_streams
from tidemark.streaming import users as user_streams

D1, D2 = "2026-03-01", "2026-03-02"


def _play(play_id: str, day: str, ms: str = "5", at: str = "05") -> str:
    return json.dumps({"play_id": play_id, "user_id": "u", "played_at": f"{D1}T04:00:00", "created_at": f"{day}T{at}:00:00", "ms_played": ms})


def _user(user_id: str, day: str, tier: str) -> str:
    return json.dumps({"user_id": user_id, "email": "made-up@example.org", "country": "NL", "plan_tier": tier, "created_at": "2026-01-01T00:00:00", "updated_at": f"{day}T01:00:00"})


PLAYS = [(D1, [_play("1", D1), "{broken"]), (D2, [_play("2", D2)]), (D1, [_play("1", D1, "9", "06"), _play("3", D1)]), (D2, [_play("4", D2, "x")])]
USERS = [(D1, [_user("a", D1, "free"), _user("b", D1, "free")]), (D2, [_user("a", D2, "family")]), (D2, [_user("b", D2, "student"), _user("c", D2, "free")])]


class Drops:
    """Files of landing lines that arrive in a folder one by one."""

    def __init__(self, spark, folder, files):
        self.spark, self.folder, self.files, self.arrived = spark, str(folder), files, 0

    def arrive(self, n: int = 1):
        for _ in range(n):
            day, lines = self.files[self.arrived]
            rows = [(day, f"f{self.arrived}.json", i, line) for i, line in enumerate(lines, 1)]
            self.spark.createDataFrame(rows, play_streams.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)
            self.arrived += 1

    def stream(self):
        return play_streams.read_lines_stream(self.spark, self.folder, files_per_batch=1)

    def all_lines(self):
        return self.spark.read.schema(play_streams.LINES_SCHEMA).parquet(self.folder)


def _rows(df) -> list[str]:
    return sorted(map(str, df.drop("ingested_at").collect()))


@pytest.fixture()
def drops(spark, tmp_path):
    return Drops(spark, tmp_path / "in", PLAYS)


def test_raw_ingest_loads_each_file_once(spark, tmp_path, drops):
    for n in (2, 1, 1):
        drops.arrive(n)
        for _ in range(2):  # started again with nothing new
            play_streams.ingest_raw(drops.stream(), "in", f"{tmp_path}/raw", f"{tmp_path}/saved")
    assert _rows(play_streams.read_ingested(spark, f"{tmp_path}/raw")) == _rows(plays.raw_rows(drops.all_lines(), "in").drop("_corrupted"))


@pytest.mark.parametrize("job", ["plays_stream_ingest", "plays_stream_clean", "plays_stream_daily_counts", "bronze_stream_merge"])
def test_files_that_wait_are_one_batch(spark, tmp_path, monkeypatch, job):
    drops = Drops(spark, tmp_path / "play_lines.parquet", PLAYS)
    drops.arrive(4)
    declared_rows = landing_batch(drops.all_lines())
    declared_rows.limit(0).write.parquet(f"{tmp_path}/play_bronze.parquet")
    run = f"{tmp_path}/{job}-{abs(hash(str(tmp_path)))}"
    monkeypatch.setattr(workspace, "run_folder", lambda *_: run)
    expected = {
        "plays_stream_ingest": lambda: plays.raw_rows(drops.all_lines(), "/landing/raw").drop("_corrupted"),
        "plays_stream_clean": lambda: plays.clean_plays(drops.all_lines()),
        "plays_stream_daily_counts": lambda: plays.clean_plays(drops.all_lines()).groupBy("event_date").agg(F.count("*").alias("plays"), F.sum("ms_played").alias("ms_played_total")),
        "bronze_stream_merge": lambda: declared_rows,
    }
    assert _rows(getattr(streams, job)(spark, str(tmp_path))) == _rows(expected[job]())
    assert [f.name for f in Path(run, "_checkpoint", "commits").iterdir() if f.name.isdigit()] == ["0"]


def test_users_ingest_loads_each_file_once(spark, tmp_path):
    drops, t = Drops(spark, tmp_path / "in", USERS), users.UserTables(spark, f"{tmp_path}/t")
    for n in (1, 2):
        drops.arrive(n)
        for _ in range(2):
            play_streams.ingest_raw(drops.stream(), "in", t.raw_root, f"{tmp_path}/saved", users.raw_rows)
    assert _rows(t.read_raw()) == _rows(users.raw_rows(drops.all_lines(), "in").drop("_corrupted")) and t.read_raw().count() == 5


def test_clean_plays_and_counts_follow_every_file(spark, tmp_path, drops):
    t = play_streams.CleanStreamTables(f"{tmp_path}/t")
    for n in (1, 2, 1):
        drops.arrive(n)
        play_streams.maintain_clean(drops.stream(), "in", t, f"{tmp_path}/saved")
        assert _rows(plays.read_clean(spark, t.clean_root)) == _rows(plays.clean_plays(drops.all_lines()))
        assert _rows(plays.read_rejects(spark, t.reject_root)) == _rows(plays.quarantine(drops.all_lines()))
    assert [tuple(r)[1:] for r in play_streams.daily_counts(spark, t).collect()] == [(3, 19)]


def test_clean_stream_reads_each_arriving_line_once(spark, tmp_path, drops):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    drops.arrive(4)
    t = play_streams.CleanStreamTables(f"{tmp_path}/t")
    play_streams.maintain_clean(drops.stream().withColumn("line", counted("line")), "in", t, f"{tmp_path}/saved")
    assert read.value == drops.all_lines().count() == 6
    assert _rows(plays.read_clean(spark, t.clean_root)) == _rows(plays.clean_plays(drops.all_lines()))


def test_declared_merge_inserts_each_row_once(spark, tmp_path, drops):
    name = declared.declare_raw_plays(spark, "raw", f"restart_{abs(hash(str(tmp_path)))}", f"{tmp_path}/t")
    for saved in ("saved", "lost"):  # without its progress, the stream reads all files again
        for _ in range(2 if saved == "saved" else 1):
            drops.arrive(2 if saved == "saved" else 0)
            play_streams.merge_into_declared(drops.stream(), landing_batch, name, f"{tmp_path}/staged-{saved}", f"{tmp_path}/{saved}")
    assert _rows(declared.read(spark, name)) == _rows(landing_batch(drops.all_lines()))


def test_user_history_makes_good_a_stop_between_storing_and_applying(spark, tmp_path, monkeypatch):
    drops, t = Drops(spark, tmp_path / "in", USERS), users.UserTables(spark, f"{tmp_path}/t")
    base = spark.createDataFrame([], t.store.schema)
    users.seed_dimension(t, base)
    run = lambda: user_streams.maintain_history(drops.stream(), "in", t, base, f"{tmp_path}/saved")
    drops.arrive(2)
    run()
    drops.arrive()  # more rows of a day that was applied
    with monkeypatch.context() as stopped:
        stopped.setattr(users, "catch_up", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert t.store.read().where("user_id = 'c'").count() == 0
    run()
    batch = users.UserTables(spark, f"{tmp_path}/batch")
    users.seed_dimension(batch, base)
    expected = _rows(users.build_history(batch, drops.all_lines(), "in"))
    assert _rows(t.store.read()) == expected and len(expected) == 5
    versions = t.store.versions()
    run()
    assert t.store.versions() == versions
