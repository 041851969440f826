"""The plays (event) feed: parse, land, type, validate, quarantine, deduplicate.

Every transform accepts any number of drop days at once, so a backfill of the whole
landing is one Spark job per table, and deduplication never crosses days because the
drop day is part of the key.

Data flow of a load::

    lines --parse--> raw rows --stamp--> raw table (per day, replaced)
    raw table day(s) --safe cast--> typed --rule--> valid --dedup--> clean (+event_date)
                                           `------> invalid ----------> rejects

The raw table stores the text of broken lines in ``_corrupted``, so the reject table
can show it after the raw table is read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from tidemark import feeds
from tidemark.functions.casting import safe_cast
from tidemark.functions.rules import event_failures, event_rule
from tidemark.functions.time import days_late, event_date, utc_date
from tidemark.operators.dedup import dedup_latest
from tidemark.operators.split import is_true, split_valid_invalid
from tidemark.sources import tables
from tidemark.sources.lines import parse_lines, with_source_file

DAY = "snapshot_date"
KEY = ("snapshot_date", "play_id")
TIES = feeds.PLAYS_FIELDS  # tie-break columns, in schema order

# Raw table as stored: source text, broken-line text, provenance (day is the partition).
RAW_STORED_SCHEMA = StructType(
    feeds.PLAYS_RAW_SCHEMA.fields
    + [
        StructField("_corrupted", StringType()),
        StructField("ingested_at", feeds.PLAYS_RAW_TABLE_SCHEMA["ingested_at"].dataType),
        StructField("source_file", StringType()),
        StructField(DAY, StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in feeds.PLAYS_RAW_TABLE_SCHEMA.fields]


def parse_plays(lines: DataFrame, corrupt: bool = True, position: bool = False) -> DataFrame:
    """Landing lines as rows of the eight source fields (text), with the drop day and
    file name, plus ``_corrupted`` for broken lines."""
    return parse_lines(lines, feeds.PLAYS_FIELDS, corrupt=corrupt, position=position)


def stamp_provenance(
    rows: DataFrame,
    source_file: Column | None = None,
    ingested_at: Column | None = None,
    day: Column | str | None = None,
) -> DataFrame:
    """Add ``ingested_at`` (one value per load), ``source_file`` and ``snapshot_date``.

    ``source_file`` defaults to the path of the file Spark read the row from; callers
    that build rows from a lines table pass the landing path instead."""
    src = source_file if source_file is not None else F.col("_metadata.file_path")
    when = ingested_at if ingested_at is not None else F.current_timestamp()
    if day is None:
        d = F.col(DAY)
    elif isinstance(day, str):
        d = F.lit(day)
    else:
        d = day
    return rows.withColumns({"ingested_at": when, "source_file": src, DAY: d})


def raw_rows(lines: DataFrame, landing_root: str) -> DataFrame:
    """Parsed drop rows with provenance, in the stored raw-table layout."""
    lines = with_source_file(lines, landing_root, "plays")
    parsed = parse_lines(lines, feeds.PLAYS_FIELDS, keep=(DAY, "source_file"))
    stamped = stamp_provenance(parsed, source_file=F.col("source_file"))
    return stamped.select(*[f.name for f in RAW_STORED_SCHEMA.fields])


def type_plays(rows: DataFrame, keep: Sequence[str] = (DAY, "_corrupted")) -> DataFrame:
    """Safe-cast raw plays to the declared schema in its order, keeping ``keep``."""
    return safe_cast(rows, feeds.PLAYS_SCHEMA, keep=tuple(c for c in keep if c in rows.columns))


def valid_plays(typed: DataFrame) -> DataFrame:
    return typed.where(is_true(event_rule()))


def dedup_plays(valid: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Latest ``created_at`` per key; ties to the row greater on the source fields in
    schema order (descending, NULLs last)."""
    ties = [c for c in TIES if c not in keys]
    return dedup_latest(valid, list(keys), ["created_at"], ties=ties)


def clean_from_typed(typed: DataFrame) -> DataFrame:
    """Clean plays: valid rows, one per (day, play_id), with ``event_date``."""
    valid = valid_plays(typed).select(*feeds.PLAYS_FIELDS, DAY)
    kept = dedup_plays(valid)
    return kept.select(*feeds.PLAYS_FIELDS, event_date().alias("event_date"), DAY)


def rejects_from_typed(typed: DataFrame) -> DataFrame:
    """Every invalid row, as typed, with its broken-line text and day; no dedup."""
    _, invalid = split_valid_invalid(typed, event_rule())
    return invalid.select(*feeds.PLAYS_FIELDS, "_corrupted", DAY)


def clean_plays(lines: DataFrame) -> DataFrame:
    """Clean plays straight from landing lines (no writes): parse, type, validate,
    deduplicate per day and play, add the event day."""
    return clean_from_typed(type_plays(parse_plays(lines)))


def quarantine(lines: DataFrame) -> DataFrame:
    return rejects_from_typed(type_plays(parse_plays(lines)))


def with_reasons(rejects: DataFrame, raw_ms_played: str = "ms_played_text") -> DataFrame:
    """Rejected rows with the sorted names of the rules each one failed."""
    return rejects.withColumn("reasons", event_failures())


def is_late() -> Column:
    """Whether a clean play was played on an earlier UTC day than the source recorded it."""
    known = F.col("played_at").isNotNull() & F.col("created_at").isNotNull()
    return known & (F.col("event_date") < utc_date(F.col("created_at")))


def late_plays(clean: DataFrame) -> DataFrame:
    """Clean plays played on an earlier UTC day than the source recorded them, with
    the number of days between."""
    lag = days_late(F.col("event_date"), F.col("created_at"))
    return clean.where(is_late()).withColumn("days_late", lag.cast("int"))


def landing_days(lines: DataFrame) -> list[str]:
    """Drop days present in a lines table (one small aggregate; a few hundred values)."""
    return sorted(r[0] for r in lines.select(DAY).distinct().collect())


def load_days(
    lines: DataFrame,
    landing_root: str,
    raw_root: str,
    clean_root: str,
    reject_root: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Load every drop day in ``lines`` in one job per table.

    Each named day is replaced as a whole in the raw, clean and reject tables (also
    when it comes out empty); other stored days are kept. Returns the clean rows of
    those days read back from storage.
    """
    spark = lines.sparkSession
    days = list(days) if days is not None else landing_days(lines)
    lines = lines.where(F.col(DAY).isin(days))
    tables.replace_days(raw_rows(lines, landing_root), raw_root, days)
    stored = tables.read_table(spark, raw_root, RAW_STORED_SCHEMA).where(F.col(DAY).isin(days))
    typed = type_plays(stored)
    tables.replace_days(clean_from_typed(typed), clean_root, days)
    tables.replace_days(rejects_from_typed(typed), reject_root, days)
    return read_clean(spark, clean_root).where(F.col(DAY).isin(days))


def load_day(
    lines: DataFrame,
    day: str,
    landing_root: str,
    raw_root: str,
    clean_root: str,
    reject_root: str,
) -> DataFrame:
    """The daily job for one drop day: land, read the day back, type, validate,
    quarantine, deduplicate. Day ``day`` is replaced in all three tables, even when it
    becomes empty; no path is overwritten while it is read."""
    spark = lines.sparkSession
    todays = lines.where(F.col(DAY) == F.lit(day))
    tables.replace_day(raw_rows(todays, landing_root), raw_root, day)
    stored = tables.read_day(spark, raw_root, RAW_STORED_SCHEMA, day)
    typed = type_plays(stored)
    tables.replace_day(clean_from_typed(typed), clean_root, day)
    tables.replace_day(rejects_from_typed(typed), reject_root, day)
    return read_clean(spark, clean_root).where(F.col(DAY) == F.lit(day))


def read_raw(spark, raw_root: str) -> DataFrame:
    return tables.read_table(spark, raw_root, RAW_STORED_SCHEMA).select(*RAW_COLUMNS)


def read_clean(spark, clean_root: str) -> DataFrame:
    return tables.read_table(spark, clean_root, feeds.CLEAN_PLAYS_SCHEMA)


def read_rejects(spark, reject_root: str) -> DataFrame:
    return tables.read_table(spark, reject_root, feeds.PLAYS_REJECT_SCHEMA)
