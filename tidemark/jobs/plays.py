"""Jobs of the plays feed: parsing, typing, validation, loads and their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import feeds, workspace
from tidemark.functions.text import raw_string_projection as to_text_form
from tidemark.jobs import LANDING_ROOT, landing_sql, play_lines
from tidemark.operators.split import label_valid
from tidemark.functions.rules import event_rule
from tidemark.plans import plays
from tidemark.sources import tables
from tidemark.sources.lines import landing_path

DAY = "snapshot_date"


def json_scan_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing plays line parsed against the all-text schema; never fails."""
    return plays.parse_plays(play_lines(spark, tables_dir), corrupt=False)


def json_corrupt_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the permissive scan, plus the whole text of each broken line."""
    return plays.parse_plays(play_lines(spark, tables_dir))


def safe_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed plays typed to the declared schema; bad text becomes NULL."""
    return plays.type_plays(plays.parse_plays(play_lines(spark, tables_dir)), keep=(DAY,))


def typed_with_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.type_plays(plays.parse_plays(play_lines(spark, tables_dir)))


def valid_invalid_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed row once, with ``is_valid`` from the event rule (NULL is false)."""
    typed = typed_with_corrupt(spark, tables_dir).select(*feeds.PLAYS_FIELDS, "_corrupted", DAY)
    return label_valid(typed, event_rule())


def event_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop day: rows passing and failing the event rule, failures by cause."""
    typed = typed_with_corrupt(spark, tables_dir)
    ok = F.coalesce(event_rule(), F.lit(False))
    return typed.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("invalid_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("ms_played").isNull()).alias("null_ms_played"),
        F.count_if(F.col("ms_played") < 0).alias("negative_ms_played"),
    )


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed plays, one per (day, play_id): latest created_at, fixed tie-break."""
    typed = plays.type_plays(plays.parse_plays(play_lines(spark, tables_dir)), keep=(DAY,))
    return plays.dedup_plays(plays.valid_plays(typed)).select(*feeds.PLAYS_FIELDS, DAY)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean plays of every drop, computed without writing."""
    return plays.clean_plays(play_lines(spark, tables_dir))


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean play with the UTC day it was played."""
    return clean(spark, tables_dir).select(DAY, "play_id", "played_at", "event_date")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean plays recorded on a later day than they were played."""
    late = plays.late_plays(clean(spark, tables_dir))
    return late.select(DAY, "play_id", "user_id", "played_at", "created_at", "event_date", "days_late")


def late_plays_by_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late clean plays counted per arrival day and days of lateness."""
    late = plays.late_plays(clean(spark, tables_dir))
    return late.groupBy(DAY, "days_late").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("ms_played").cast("bigint").alias("ms_played_total")
    )


def raw_string_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean plays in all-text form: same names and order, every value as text."""
    return to_text_form(clean(spark, tables_dir))


def provenance_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows of every drop with load time, source file and drop day."""
    parsed = plays.parse_plays(play_lines(spark, tables_dir), corrupt=False)
    stamped = plays.stamp_provenance(
        parsed, source_file=landing_path(LANDING_ROOT, "plays", F.col(DAY), F.col("file_name"))
    )
    return stamped.select(*feeds.PLAYS_FIELDS, "ingested_at", "source_file", DAY)


def _roots(spark: SparkSession, name: str) -> dict[str, str]:
    run = workspace.run_folder(spark, name)
    return {
        "raw_root": f"{run}/raw_plays",
        "clean_root": f"{run}/clean_plays",
        "reject_root": f"{run}/plays_rejects",
    }


def plays_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every drop in one job per table; returns the clean table read back."""
    roots = _roots(spark, "plays_backfill")
    return plays.load_days(play_lines(spark, tables_dir), LANDING_ROOT, **roots)


def plays_day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job for the first landing day; returns that day's clean rows."""
    lines = play_lines(spark, tables_dir)
    day = lines.agg(F.min(DAY)).first()[0]
    roots = _roots(spark, "plays_day_load")
    return plays.load_day(lines, day, LANDING_ROOT, **roots)


def plays_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject table after loading every drop, read back."""
    roots = _roots(spark, "plays_quarantine")
    plays.load_days(play_lines(spark, tables_dir), LANDING_ROOT, **roots)
    return plays.read_rejects(spark, roots["reject_root"])


def plays_raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-form raw table after landing every drop, read back."""
    lines = play_lines(spark, tables_dir)
    root = workspace.run_folder(spark, "plays_raw_landing") + "/raw_plays"
    tables.replace_days(plays.raw_rows(lines, LANDING_ROOT), root, plays.landing_days(lines))
    return plays.read_raw(spark, root)


def partition_scan(spark: SparkSession, tables_dir: str, day: str = "2026-03-14") -> DataFrame:
    """One drop day read back from the raw table, pruned to that day's folder."""
    raw = plays_raw_landing(spark, tables_dir)
    return raw.where(F.col(DAY) == F.lit(day)).select(*feeds.PLAYS_FIELDS, DAY)


# DuckDB statements of what the jobs above return, over the same tables.
_F = ", ".join(feeds.PLAYS_FIELDS)

JSON_SCAN_PERMISSIVE_SQL = f"""WITH {landing_sql.PARSED_PLAYS_CTE}
SELECT snapshot_date, file_name, {_F} FROM parsed_plays"""

JSON_CORRUPT_CAPTURE_SQL = f"""WITH {landing_sql.PARSED_PLAYS_CTE}
SELECT snapshot_date, file_name, {_F}, _corrupted FROM parsed_plays"""

TYPED_PLAYS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT {_F}, snapshot_date FROM typed_plays"""

VALID_INVALID_SPLIT_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT {_F}, _corrupted, snapshot_date, valid AS is_valid FROM typed_plays_checked"""

EVENT_RULE_COUNTS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT snapshot_date,
       count(*) AS total_rows,
       count(*) FILTER (WHERE valid) AS valid_rows,
       count(*) FILTER (WHERE NOT valid) AS invalid_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE ms_played IS NULL) AS null_ms_played,
       count(*) FILTER (WHERE ms_played < 0) AS negative_ms_played
FROM typed_plays_checked GROUP BY snapshot_date"""

LATEST_PER_DAY_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT {_F}, snapshot_date FROM clean_plays"""

CLEAN_PLAYS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT {_F}, event_date, snapshot_date FROM clean_plays"""

FIRST_DAY_CLEAN_PLAYS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT {_F}, event_date, snapshot_date FROM clean_plays
WHERE snapshot_date = (SELECT min(snapshot_date) FROM play_lines)"""

EVENT_DATES_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT snapshot_date, play_id, played_at, event_date FROM clean_plays"""

_LATE_CTE = """,
late_plays AS (
  SELECT *, CAST(date_diff('day', event_date, CAST(created_at AS DATE)) AS INTEGER) AS days_late
  FROM clean_plays
  WHERE played_at IS NOT NULL AND created_at IS NOT NULL AND event_date < CAST(created_at AS DATE)
)"""

LATE_PLAYS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}{_LATE_CTE}
SELECT snapshot_date, play_id, user_id, played_at, created_at, event_date, days_late FROM late_plays"""

LATE_PLAYS_BY_LAG_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}{_LATE_CTE}
SELECT snapshot_date, days_late, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played_total
FROM late_plays GROUP BY snapshot_date, days_late"""

PLAYS_REJECTS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT {_F}, _corrupted, snapshot_date FROM typed_plays_checked WHERE NOT valid"""


def _ts_text(c: str) -> str:
    frac = f"((epoch_us({c}) % 1000000) + 1000000) % 1000000"
    return (
        f"CASE WHEN {c} IS NOT NULL THEN strftime({c}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN {frac} = 0 THEN '' ELSE '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') END END"
    )


CLEAN_PLAYS_TEXT_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT play_id, user_id, content_id, device_id,
       {_ts_text('played_at')} AS played_at,
       {_ts_text('created_at')} AS created_at,
       {_ts_text('updated_at')} AS updated_at,
       CAST(ms_played AS VARCHAR) AS ms_played,
       strftime(event_date, '%Y-%m-%d') AS event_date,
       snapshot_date
FROM clean_plays"""

RAW_DAY_SQL = f"""WITH {landing_sql.PARSED_PLAYS_CTE}
SELECT {_F}, snapshot_date FROM parsed_plays WHERE snapshot_date = '2026-03-14'"""
