"""Every job with a DuckDB statement of its result is compared with it, as a bag of rows
with the same columns, on a mid-size folder and on the folder of odd rows."""

from __future__ import annotations

import pytest

import oracle
from tidemark.jobs import analytics, plays, reports, storage, users

CASES = [
    ("json_scan_permissive", plays.json_scan_permissive, plays.JSON_SCAN_PERMISSIVE_SQL),
    ("json_corrupt_capture", plays.json_corrupt_capture, plays.JSON_CORRUPT_CAPTURE_SQL),
    ("safe_cast", plays.safe_cast, plays.TYPED_PLAYS_SQL),
    ("valid_invalid_split", plays.valid_invalid_split, plays.VALID_INVALID_SPLIT_SQL),
    ("event_rules", plays.event_rules, plays.EVENT_RULE_COUNTS_SQL),
    ("dedup_latest", plays.dedup_latest, plays.LATEST_PER_DAY_SQL),
    ("plays_backfill", plays.plays_backfill, plays.CLEAN_PLAYS_SQL),
    ("plays_day_load", plays.plays_day_load, plays.FIRST_DAY_CLEAN_PLAYS_SQL),
    ("event_date", plays.event_date, plays.EVENT_DATES_SQL),
    ("late_arrivals", plays.late_arrivals, plays.LATE_PLAYS_SQL),
    ("late_plays_by_lag", plays.late_plays_by_lag, plays.LATE_PLAYS_BY_LAG_SQL),
    ("plays_quarantine", plays.plays_quarantine, plays.PLAYS_REJECTS_SQL),
    ("raw_string_projection", plays.raw_string_projection, plays.CLEAN_PLAYS_TEXT_SQL),
    ("partition_scan", plays.partition_scan, plays.RAW_DAY_SQL),
    ("effective_time", users.effective_time, users.EFFECTIVE_TIMES_SQL),
    ("dimension_rules", users.dimension_rules, users.DIMENSION_RULE_COUNTS_SQL),
    ("users_quarantine", users.users_quarantine, users.USERS_REJECTS_SQL),
    ("read_or_empty", users.read_or_empty, users.STORED_DIMENSION_SQL),
    ("scd2_current_history", users.scd2_current_history, users.DIMENSION_SIDES_SQL),
    ("scd2_change_detect", users.scd2_change_detect, users.SNAPSHOT_LABELS_SQL),
    ("scd2_open", users.scd2_open, users.OPENED_VERSIONS_SQL),
    ("scd2_unchanged", users.scd2_unchanged, users.UNCHANGED_VERSIONS_SQL),
    ("scd2_union", users.scd2_union, users.UNIONED_VERSIONS_SQL),
    ("scd2_rechain", users.scd2_rechain, users.RECHAINED_VERSIONS_SQL),
    ("scd2_apply", users.scd2_apply, users.APPLIED_SNAPSHOT_SQL),
    ("scd2_close", users.scd2_close, users.CLOSED_VERSIONS_SQL),
    ("users_day_load", users.users_day_load, users.FIRST_DROP_APPLIED_SQL),
    ("dimension_overwrite", users.dimension_overwrite, users.FIRST_DROP_APPLIED_SQL),
    ("corrupt_line_report", reports.corrupt_line_report, reports.BROKEN_LINES_SQL),
    ("drop_quality_report", reports.drop_quality_report, reports.DROP_QUALITY_SQL),
    ("schema_drift_report", reports.schema_drift_report, reports.FIELD_NAMES_SQL),
    ("cast_failure_profile", reports.cast_failure_profile, reports.CAST_FAILURES_SQL),
    ("hot_key_report", reports.hot_key_report, reports.HOT_KEYS_SQL),
    ("play_id_conflicts", reports.play_id_conflicts, reports.PLAY_ID_CONFLICTS_SQL),
    ("rejects_with_reasons", reports.rejects_with_reasons, reports.REJECT_REASONS_SQL),
    ("plays_rejects_by_reason_trend", reports.plays_rejects_by_reason_trend, reports.REJECTS_TREND_SQL),
    ("user_play_totals", analytics.user_play_totals, analytics.USER_PLAY_TOTALS_SQL),
    ("top_content_per_day", analytics.top_content_per_day, analytics.TOP_TEN_CONTENT_SQL),
    ("event_day_restatement", analytics.event_day_restatement, analytics.RESTATEMENTS_SQL),
    ("plays_latest_across_days", analytics.plays_latest_across_days, analytics.LATEST_PLAYS_SQL),
    ("dimension_integrity_check", analytics.dimension_integrity_check, analytics.DIMENSION_DEFECTS_SQL),
    ("users_absent_from_drop", analytics.users_absent_from_drop, analytics.ABSENT_USERS_SQL),
    ("redrop_diff", storage.redrop_diff, storage.REDROP_IDENTITY_DIFF_SQL),
    ("landing_json_export", storage.landing_json_export, storage.EXPORTED_PLAYS_SQL),
    ("clustered_write", storage.clustered_write, storage.STORED_RAW_PLAYS_SQL),
    ("declared_table_load", storage.declared_table_load, storage.STORED_RAW_PLAYS_SQL),
    ("clean_partition_overwrite", storage.clean_partition_overwrite, storage.REPLACED_CLEAN_DAYS_SQL),
    ("clean_plays_upsert", analytics.clean_plays_upsert, analytics.CUMULATIVE_PLAYS_SQL),
    ("track_totals_refresh", storage.track_totals_refresh, storage.TRACK_TOTALS_SQL),
    ("scaled_seed_drops", storage.scaled_seed_drops, storage.TENFOLD_DROPS_SQL),
]


@pytest.fixture(scope="module")
def duck_medium(medium):
    return oracle.connect(medium)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return oracle.connect(odd)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_medium(spark, medium, duck_medium, name, job, sql):
    oracle.assert_same(job(spark, medium), duck_medium, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_rows(spark, odd, duck_odd, name, job, sql):
    oracle.assert_same(job(spark, odd), duck_odd, sql)
