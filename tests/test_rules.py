"""Edge semantics of the building blocks, on small rows built here.

All rows below are made up for the tests: ids, times and line texts are invented to hit
one rule each (broken JSON, odd number text, ties, NULL keys, replays).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemark import feeds
from tidemark.functions.casting import parse_integer_text, parse_timestamp_text, safe_cast
from tidemark.operators import merge, scd2
from tidemark.operators.asof import point_in_time_join
from tidemark.operators.dedup import dedup_latest
from tidemark.operators.split import split_valid_invalid
from tidemark.sources import declared, tables
from tidemark.sources.dimension_store import DimensionStore, read_or_empty
from tidemark.sources.lines import parse_lines
from tidemark import workspace

LINES = "snapshot_date string, file_name string, line_no int, line string"


def test_timestamp_text_rule(spark):
    cases = {
        "2026-03-01T05:00:00": dt.datetime(2026, 3, 1, 5),
        "2026-03-01 05:00:00": dt.datetime(2026, 3, 1, 5),
        "2026-03-01T05:00:00.250": dt.datetime(2026, 3, 1, 5, 0, 0, 250000),
        "2026-03-01T05:00:00Z": dt.datetime(2026, 3, 1, 5),
        "2026-03-02T01:30:00+02:00": dt.datetime(2026, 3, 1, 23, 30),
        "2026/03/01 05:00:00": None,
        "2026-03": None,
        "2026-03-01T24:00:00": None,
        "2026-02-30T05:00:00": None,
        "": None,
        " 2026-03-01T05:00:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", parse_timestamp_text(F.col("t")).alias("v")).collect())
    assert got == cases


def test_integer_text_rule(spark):
    cases = {
        "120000": 120000,
        " 120000 ": 120000,
        "+7": 7,
        "-500": -500,
        "0": 0,
        "NaN": None,
        "1.5e3": None,
        "183000.0": None,
        "1,000": None,
        "": None,
        "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", parse_integer_text(F.col("t")).alias("v")).collect())
    assert got == cases


def test_safe_cast_projects_declared_columns(spark):
    df = spark.createDataFrame([("1", "x", "NaN")], "play_id string, extra string, ms_played string")
    schema = feeds.PLAYS_SCHEMA
    with pytest.raises(AnalysisException):
        safe_cast(df, schema).collect()
    small = spark.createDataFrame([("1", "NaN", "x")], "play_id string, ms_played string, extra string")
    two = type(schema)([schema["play_id"], schema["ms_played"]])
    out = safe_cast(small, two)
    assert out.columns == ["play_id", "ms_played"]
    assert out.collect()[0] == ("1", None)


def test_parse_lines_rules(spark):
    lines = [
        ("d", "f", 1, '{"play_id":"1","ms_played":120}'),
        ("d", "f", 2, ""),
        ("d", "f", 3, "   "),
        ("d", "f", 4, '[{"play_id":"2"},{"play_id":"3"}]'),
        ("d", "f", 5, "[]"),
        ("d", "f", 6, '{"play_id":"4", "ms_pla'),
        ("d", "f", 7, "<!-- export interrupted -->"),
        ("d", "f", 8, '{"Play_ID":"5"}'),
        ("d", "f", 9, "{'play_id':'6'}"),
        ("d", "f", 10, '{"play_id":"7"} trailing'),
        ("d", "f", 11, '[{"play_id":"8"}, null]'),
        ("d", "f", 12, '{"play_id":"a\\u00e9 ","ms_played":null,"extra":1}'),
        ("d", "f", 13, "42"),
    ]
    df = spark.createDataFrame(lines, LINES)
    rows = parse_lines(df, ["play_id", "ms_played"], position=True).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_no, []).append((r.play_id, r.ms_played, r._corrupted))
    assert by_line[1] == [("1", "120", None)]
    assert 2 not in by_line and 5 not in by_line
    assert by_line[3] == [(None, None, "   ")]  # white space is a line like any other
    assert by_line[4] == [("2", None, None), ("3", None, None)]
    for broken in (6, 7, 9, 10, 11, 13):
        assert by_line[broken] == [(None, None, lines[broken - 1][3])]
    assert by_line[8] == [(None, None, None)]
    assert by_line[12] == [("aé ", None, None)]


def test_dedup_latest_ties_and_null_keys(spark):
    rows = [
        ("d", "1", 10, "a"),
        ("d", "1", 10, "b"),
        ("d", "1", None, "z"),
        ("d", None, 1, "p"),
        ("d", None, 2, "q"),
        ("d", "2", 5, "x"),
        ("d", "2", 5, "x"),
    ]
    df = spark.createDataFrame(rows, "day string, id string, ord int, v string")
    got = sorted(dedup_latest(df, ["day", "id"], ["ord"], ties=["v"]).collect(), key=lambda r: str(r.id))
    assert [(r.id, r.ord, r.v) for r in got] == [("1", 10, "b"), ("2", 5, "x"), (None, 2, "q")]


def test_split_counts_unknown_as_invalid(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "v int")
    valid, invalid = split_valid_invalid(df, F.col("v") >= 0)
    assert [r.v for r in valid.collect()] == [1]
    assert sorted(invalid.collect(), key=lambda r: str(r.v)) == [(-1,), (None,)]


def test_replace_days_empties_named_days(spark):
    root = workspace.run_folder(spark, "test_replace_days") + "/t"
    first = spark.createDataFrame([("a", "2026-03-01"), ("b", "2026-03-02")], "v string, snapshot_date string")
    tables.replace_days(first, root)
    schema = "v string, snapshot_date string"
    second = spark.createDataFrame([("c", "2026-03-03")], schema)
    tables.replace_days(second, root, ["2026-03-02", "2026-03-03"])
    got = sorted(tuple(r) for r in tables.read_table(spark, root, second.schema).collect())
    assert got == [("a", "2026-03-01"), ("c", "2026-03-03")]
    day = tables.read_day(spark, root, second.schema, "2026-03-01")
    assert "PartitionFilters: [isnotnull(snapshot_date" in day._jdf.queryExecution().executedPlan().toString()


def test_read_or_empty_on_missing_location(spark):
    missing = workspace.run_folder(spark, "test_missing") + "/never_written"
    df = read_or_empty(spark, missing, feeds.DIMENSION_SCHEMA)
    assert df.count() == 0 and df.schema == feeds.DIMENSION_SCHEMA
    store = DimensionStore(spark, missing)
    assert store.read().count() == 0


def test_declared_table_refuses_null_provenance(spark):
    run = workspace.run_folder(spark, "test_declared")
    name = declared.declare_raw_plays(spark, "raw", "plays_test_refuse", f"{run}/t")
    assert declared.declare_raw_plays(spark, "raw", "plays_test_refuse", f"{run}/t") == name
    row = tuple(["1"] * 8) + (None, dt.date(2026, 3, 1), None, dt.datetime(2026, 3, 2))
    batch = spark.createDataFrame([row], feeds.PLAYS_DECLARED_SCHEMA)
    with pytest.raises(ValueError, match="source_file"):
        declared.insert(spark, name, batch)
    assert declared.read(spark, name).count() == 0


def test_nullsafe_merge_keeps_distinct_null_positions(spark):
    target = spark.createDataFrame([("a", None)], "k1 string, k2 string")
    source = spark.createDataFrame([("a", None), (None, "a"), (None, "a"), ("b", "c")], "k1 string, k2 string")
    got = sorted(merge.rows_to_insert_nullsafe(source, target, ["k1", "k2"]).collect(), key=str)
    assert got == sorted([(None, "a"), ("b", "c")], key=str)
    keyed = merge.rows_to_insert_keyed(source, target, ["k1", "k2"]).count()
    assert keyed == 4


def _dim_rows(spark, rows):
    return spark.createDataFrame(rows, feeds.DIMENSION_STORED_SCHEMA)


def _snap(spark, rows):
    return spark.createDataFrame(
        rows, "user_id string, email string, country string, plan_tier string, created_at timestamp, "
        "updated_at timestamp, effective_at timestamp"
    )


T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2, 9)


def test_scd2_close_open_and_replay(spark):
    dim = _dim_rows(spark, [("3", "e", "NL", "free", T0, None, T0, None, True, None)])
    snap = _snap(spark, [("3", "e", "NL", "premium", T0, T1, T1)])
    once = scd2.apply_snapshot(dim, snap, "2026-01-02")
    rows = sorted(once.collect(), key=lambda r: r.valid_from)
    assert [(r.plan_tier, r.valid_to, r.is_current) for r in rows] == [("free", T1, False), ("premium", None, True)]
    twice = scd2.apply_snapshot(once, snap, "2026-01-02")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    older = _snap(spark, [("3", "e", "NL", "free", T0, None, T0)])
    replayed = scd2.apply_snapshot(once, older, "2026-01-01")
    assert replayed.count() == 2


def test_scd2_null_tracked_value_compares_equal(spark):
    dim = _dim_rows(spark, [("4", "e", None, "free", T0, None, T0, None, True, None)])
    same = _snap(spark, [("4", "new-mail", None, "free", T0, T1, T1)])
    out = scd2.apply_snapshot(dim, same, "2026-01-02").collect()
    assert len(out) == 1 and out[0].email == "e" and out[0].is_current


def test_scd2_absent_keys_keep_versions(spark):
    dim = _dim_rows(
        spark,
        [
            ("5", "e", "NL", "free", T0, None, T0, None, True, None),
            ("6", "f", "DE", "free", T0, None, T0, None, True, None),
        ],
    )
    snap = _snap(spark, [("6", "f", "FR", "free", T0, T1, T1)])
    out = {(r.user_id, r.country): r.is_current for r in scd2.apply_snapshot(dim, snap, "2026-01-02").collect()}
    assert out == {("5", "NL"): True, ("6", "DE"): False, ("6", "FR"): True}


def test_scd2_same_start_ties_on_opening_day(spark):
    dim = _dim_rows(spark, [("7", "e", "NL", "free", T0, None, T0, None, True, None)])
    snap = _snap(spark, [("7", "e", "NL", "student", T0, None, T0)])
    rows = sorted(scd2.apply_snapshot(dim, snap, "2026-01-05").collect(), key=lambda r: (r.opened_on is not None, r.opened_on))
    assert [(r.plan_tier, r.valid_to, r.is_current) for r in rows] == [("free", T0, False), ("student", None, True)]


def test_point_in_time_join(spark):
    versions = spark.createDataFrame(
        [
            ("hot", "free", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 5)),
            ("hot", "premium", dt.datetime(2026, 1, 5), None),
            ("cold", "free", dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 3)),
            ("cold", "family", dt.datetime(2026, 1, 3), None),
        ],
        "user_id string, plan_tier string, valid_from timestamp, valid_to timestamp",
    )
    events = [("hot", dt.datetime(2026, 1, d)) for d in range(1, 9)] * 20
    events += [("cold", dt.datetime(2026, 1, 2)), ("cold", dt.datetime(2026, 1, 3)), (None, dt.datetime(2026, 1, 3))]
    events += [(" hot", dt.datetime(2026, 1, 6)), ("hot", None)]
    ev = spark.createDataFrame(events, "user_id string, played_at timestamp")
    plain = point_in_time_join(ev, versions, "user_id", "played_at", ["plan_tier"])
    assert plain.count() == ev.count()
    got = {(r.user_id, r.played_at): r.plan_tier for r in plain.collect()}
    assert got[("hot", dt.datetime(2026, 1, 4))] == "free"
    assert got[("hot", dt.datetime(2026, 1, 5))] == "premium"
    assert got[("cold", dt.datetime(2026, 1, 2))] is None
    assert got[("cold", dt.datetime(2026, 1, 3))] == "family"
    assert got[(" hot", dt.datetime(2026, 1, 6))] is None


def test_results_do_not_depend_on_session_time_zone(spark, small):
    from tidemark.jobs import plays, users

    def rows():
        return (
            sorted(map(str, users.scd2_apply(spark, small).collect())),
            sorted(map(str, plays.event_date(spark, small).collect())),
            sorted(map(str, users.scd2_current_history(spark, small).collect())),
        )

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == utc


def test_no_part_of_a_line_is_lost(spark):
    """Line texts made up for the test; each broken one must come back whole."""
    broken = [
        '{"play_id":"a"}{"play_id":"b"}', '{"play_id":"a"} junk}', '[{"play_id":"a"}][{"play_id":"b"}]', '{"play_id":"a"},{"play_id":"b"}',
        '{"play_id":"a"},"~"],[', "   ", "7", '"text"', '{"ms_played":007}', "{'play_id':'a'}", '{"play_id":"a"', '{"play_id":"a"}]',
    ]
    good = {
        '{"ms_played":1.50}': "1.50", '{"ms_played":1e3}': "1e3", '{"ms_played":-0}': "-0", ' {"ms_played": 12 } ': "12",
        '{"ms_played":"a 7, \\" 8"}': 'a 7, " 8', '{"ms_played":true}': "true", '{"other":[1,{"x":2.0}],"ms_played":3}': "3", '{"ms_played":null}': None,
    }
    lines = [("2026-03-01", "f", i, x) for i, x in enumerate([*broken, *good, "", "[]"])]
    rows = parse_lines(spark.createDataFrame(lines, LINES), ["play_id", "ms_played"], position=True).collect()
    by_line = {r.line_no: r for r in rows}
    assert [by_line[i]._corrupted for i in range(len(broken))] == broken
    assert all(by_line[i].play_id is None and by_line[i].ms_played is None for i in range(len(broken)))
    assert [by_line[len(broken) + i].ms_played for i in range(len(good))] == list(good.values())
    assert all(by_line[len(broken) + i]._corrupted is None for i in range(len(good)))
    assert len(rows) == len(broken) + len(good)


def test_days_of_far_times_and_repeated_hours(spark):
    from tidemark.functions.time import as_instant, utc_date
    from pyspark.sql.types import TimestampNTZType, TimestampType

    times = ["2330-01-01T23:59:59.999999Z", "9999-12-31T23:59:59.999999Z", "1969-12-31T23:59:59.999999Z", "1970-01-01T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(utc_date(F.col("t").cast("timestamp")).cast("string")).collect()]
    assert got == [t[:10] for t in times]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:  # 06:30 UTC is 01:30 local for the first time that night, 07:30 for the second
        wall = spark.sql("select timestamp_ntz'2026-11-01 06:30:00' a, timestamp_ntz'2026-11-01 07:30:00' b")
        seconds = [F.unix_seconds(as_instant(F.col(c), TimestampNTZType(), TimestampType())) for c in "ab"]
        assert [x % 86400 for x in wall.select(*seconds).first()] == [23400, 27000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_days_are_written_in_few_files(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id", "concat('2026-03-0', id % 4 + 1) as snapshot_date").repartition(40)
    assert len(tables.replace_days(rows, str(tmp_path / "t"))) == 4
    assert len(list((tmp_path / "t").rglob("*.parquet"))) <= 8
