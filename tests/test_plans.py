"""Physical plans: no Python in any job, partial top-1 before the dedup shuffle, and a
one-day read that touches only that day's folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import analytics, play_lines, plays, reports, storage, streams, users
from tidemark.plans.plays import landing_days

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [
    plays.json_corrupt_capture, plays.safe_cast, plays.valid_invalid_split, plays.event_rules,
    plays.dedup_latest, plays.late_arrivals, plays.raw_string_projection, plays.provenance_stamp,
    users.effective_time, users.dimension_rules, users.scd2_apply, users.scd2_close,
    reports.drop_quality_report, reports.schema_drift_report, reports.cast_failure_profile,
    reports.hot_key_report, reports.play_id_conflicts, reports.rejects_with_reasons,
    reports.reject_review_sample, analytics.user_play_totals, analytics.top_content_per_day,
    analytics.approx_daily_listeners, analytics.approx_ms_played_quantiles, analytics.approx_top_content,
    analytics.event_day_restatement, analytics.plays_latest_across_days, analytics.users_absent_from_drop,
    analytics.dimension_integrity_check, storage.redrop_diff,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_dedup_keeps_top_one_before_shuffle(spark, small):
    plan = _plan(plays.dedup_latest(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [reports.drop_quality_report, reports.hot_key_report, reports.drop_volume_anomaly])
def test_reports_count_stored_rows_and_parse_no_line_again(spark, small, job):
    assert "from_json" in _plan(plays.json_scan_permissive(spark, small))
    assert "from_json" not in _plan(job(spark, small))


def test_one_day_read_prunes_partitions(spark, small):
    plan = _plan(plays.partition_scan(spark, small))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "= 2026-03-14" in plan


def test_streams_and_history_have_no_python(spark, small):
    for df in (streams.plays_stream_daily_counts(spark, small), users.users_history_build(spark, small)):
        assert not any(node in _plan(df) for node in PYTHON_NODES)


def test_a_line_is_parsed_once(spark, small):
    """One call reads the fields; the two others are for lines that aren't plainly one object."""
    plan = _plan(plays.json_corrupt_capture(spark, small))
    assert plan.count("from_json(") == 3


def test_a_day_of_the_cumulative_table_writes_only_its_own_rows(spark, small, tmp_path):
    lines, root = play_lines(spark, small), str(tmp_path / "plays")
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "plays").rglob("*.parquet")}
    days = landing_days(lines)
    analytics.merge_days(lines.where(F.col("snapshot_date") != days[3]), root)
    before = files()
    analytics.merge_days(lines.where(F.col("snapshot_date") == days[3]), root)
    assert before.items() <= files().items() and len(files()) > len(before)
    late = sorted(map(str, analytics.cumulative_plays(spark, root).collect()))
    assert late == sorted(map(str, analytics.clean_plays_upsert(spark, small).collect()))
