"""Streaming jobs: the landing lines table is read as a file stream (each new Parquet
file of lines is new input) and processed to the end of the available input.

All files that have arrived since the last run are one batch. A day's rows may be spread over many
files; so each day is brought up to date once a run, and the work grows with the rows, not with
rows times files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import workspace
from tidemark.jobs import LANDING_ROOT, landing_sql, play_bronze, user_dimension
from tidemark.jobs.storage import landing_batch
from tidemark.plans import plays, users
from tidemark.sources import declared
from tidemark.streaming import plays as splays
from tidemark.streaming import users as susers


def _source(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}*.parquet"


def plays_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landing plays lines into the raw table with provenance; returns the raw
    table read back through the sink's commit log."""
    run = workspace.run_folder(spark, "plays_stream_ingest")
    lines = splays.read_lines_stream(spark, _source(tables_dir, "play_lines"))
    splays.ingest_raw(lines, LANDING_ROOT, f"{run}/raw_plays", f"{run}/_checkpoint")
    return splays.read_ingested(spark, f"{run}/raw_plays")


def users_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream users extracts into the raw users table with provenance; returns the table."""
    t = users.UserTables(spark, workspace.run_folder(spark, "users_stream_ingest"))
    lines = splays.read_lines_stream(spark, _source(tables_dir, "user_lines"))
    splays.ingest_raw(lines, LANDING_ROOT, t.raw_root, f"{t.raw_root}_checkpoint", users.raw_rows)
    return t.read_raw()


def _clean_stream(spark: SparkSession, tables_dir: str, name: str) -> splays.CleanStreamTables:
    run = workspace.run_folder(spark, name)
    t = splays.CleanStreamTables(run)
    lines = splays.read_lines_stream(spark, _source(tables_dir, "play_lines"))
    splays.maintain_clean(lines, LANDING_ROOT, t, f"{run}/_checkpoint")
    return t


def plays_stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean plays maintained by the stream; returns the clean table."""
    t = _clean_stream(spark, tables_dir, "plays_stream_clean")
    return plays.read_clean(spark, t.clean_root)


def plays_stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day clean play counts and durations maintained by the stream."""
    t = _clean_stream(spark, tables_dir, "plays_stream_daily_counts")
    return splays.daily_counts(spark, t)


def users_stream_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users dimension maintained from the users lines stream."""
    run = workspace.run_folder(spark, "users_stream_history")
    t = users.UserTables(spark, run)
    base = user_dimension(spark, tables_dir)
    users.seed_dimension(t, base)
    lines = splays.read_lines_stream(spark, _source(tables_dir, "user_lines"))
    susers.maintain_history(lines, LANDING_ROOT, t, base, f"{run}/_checkpoint")
    return t.store.read()


def bronze_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landing plays into the declared raw table with the null-safe
    insert-only merge; returns the table."""
    run = workspace.run_folder(spark, "bronze_stream_merge")
    name = declared.declare_raw_plays(spark, "raw", "plays_" + run.rsplit("-", 1)[-1], f"{run}/raw_plays_declared")
    declared.insert(spark, name, play_bronze(spark, tables_dir))
    lines = splays.read_lines_stream(spark, _source(tables_dir, "play_lines"))
    splays.merge_into_declared(lines, landing_batch, name, f"{run}/staged", f"{run}/_checkpoint")
    return declared.read(spark, name)


# DuckDB statement of the per-event-day totals the counting stream ends with.
EVENT_DAY_TOTALS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT event_date, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played_total
FROM clean_plays WHERE event_date IS NOT NULL GROUP BY event_date"""
