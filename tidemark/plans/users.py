"""The users (snapshot) feed and its type-2 history.

A users drop is a full extract of the user table. A load lands the extract, types it,
quarantines rows missing a required field, keeps one row per user (the latest
effective time) and applies that snapshot to the stored dimension, writing the result
as a new dimension version.

Folding several drops is inherently sequential (each apply reads the previous
result), so the fold loops over drop days on the driver; each step is a distributed
job and its result is written as a complete version, which also cuts the lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import feeds
from tidemark.functions.casting import safe_cast
from tidemark.functions.rules import dimension_rule
from tidemark.functions.time import effective_time
from tidemark.operators import scd2
from tidemark.operators.dedup import dedup_latest
from tidemark.operators.split import split_valid_invalid
from tidemark.sources import fs, tables
from tidemark.sources.dimension_store import DimensionStore
from tidemark.sources.lines import parse_lines, with_source_file

DAY = "snapshot_date"

RAW_STORED_SCHEMA = StructType(
    feeds.USERS_RAW_SCHEMA.fields
    + [
        StructField("_corrupted", StringType()),
        StructField("ingested_at", feeds.USERS_RAW_TABLE_SCHEMA["ingested_at"].dataType),
        StructField("source_file", StringType()),
        StructField(DAY, StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in feeds.USERS_RAW_TABLE_SCHEMA.fields]
SNAPSHOT_COLUMNS = list(feeds.USERS_FIELDS) + ["effective_at", DAY]


def parse_users(lines: DataFrame, corrupt: bool = True) -> DataFrame:
    return parse_lines(lines, feeds.USERS_FIELDS, corrupt=corrupt)


def raw_rows(lines: DataFrame, landing_root: str) -> DataFrame:
    lines = with_source_file(lines, landing_root, "users")
    parsed = parse_lines(lines, feeds.USERS_FIELDS, keep=(DAY, "source_file"))
    return parsed.withColumn("ingested_at", F.current_timestamp()).select(*[f.name for f in RAW_STORED_SCHEMA.fields])


def type_users(rows: DataFrame, keep: Sequence[str] = (DAY, "_corrupted")) -> DataFrame:
    return safe_cast(rows, feeds.USERS_SCHEMA, keep=tuple(c for c in keep if c in rows.columns))


def with_effective_time(typed: DataFrame) -> DataFrame:
    return typed.withColumn("effective_at", effective_time())


def snapshot_from_typed(typed: DataFrame) -> DataFrame:
    """Valid rows, one per (day, user): the latest effective time, ties to the row
    greater on the remaining fields in schema order (descending, NULLs last)."""
    valid, _ = split_valid_invalid(typed, dimension_rule())
    valid = with_effective_time(valid).select(*SNAPSHOT_COLUMNS)
    ties = [c for c in feeds.USERS_FIELDS if c != "user_id"]
    return dedup_latest(valid, [DAY, "user_id"], ["effective_at"], ties=ties)


def rejects_from_typed(typed: DataFrame) -> DataFrame:
    _, invalid = split_valid_invalid(typed, dimension_rule())
    return invalid.select(*feeds.USERS_FIELDS, "_corrupted", DAY)


def typed_users(lines: DataFrame) -> DataFrame:
    return type_users(parse_users(lines))


def snapshots(lines: DataFrame) -> DataFrame:
    """Deduplicated valid snapshot rows of every drop in ``lines``."""
    return snapshot_from_typed(typed_users(lines))


def drop_days(lines: DataFrame) -> list[str]:
    return sorted(r[0] for r in lines.select(DAY).distinct().collect())


class UserTables:
    """Locations of the users raw table, reject table and dimension store."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark = spark
        self.raw_root = f"{root}/raw_users"
        self.reject_root = f"{root}/users_rejects"
        self.store = DimensionStore(spark, f"{root}/user_dimension")

    def read_raw(self) -> DataFrame:
        return tables.read_table(self.spark, self.raw_root, RAW_STORED_SCHEMA).select(*RAW_COLUMNS)

    def read_rejects(self) -> DataFrame:
        return tables.read_table(self.spark, self.reject_root, feeds.USERS_REJECT_SCHEMA)

    def landed(self) -> dict[str, str]:
        """The drop days in the raw table, in order, each with the state of its files."""
        days = [d.removeprefix(f"{DAY}=") for d in fs.list_dirs(self.spark, self.raw_root) if d.startswith(f"{DAY}=")]
        return {d: fs.fingerprint(self.spark, f"{self.raw_root}/{DAY}={d}") for d in sorted(days)}

    def store_applied(self, dimension: DataFrame, day: str) -> None:
        """Store the dimension after applying the landed drop of ``day``."""
        state = fs.fingerprint(self.spark, f"{self.raw_root}/{DAY}={day}")
        self.store.write(dimension, tag=day, days=self.store.applied() | {day: state})


def land_day(t: UserTables, lines: DataFrame, day: str, landing_root: str) -> DataFrame:
    """Replace the raw users day and return it read back (pruned to that day)."""
    todays = lines.where(F.col(DAY) == F.lit(day))
    tables.replace_day(raw_rows(todays, landing_root), t.raw_root, day)
    return tables.read_day(t.spark, t.raw_root, RAW_STORED_SCHEMA, day)


def apply_stored_day(t: UserTables, stored_day: DataFrame, day: str) -> DataFrame:
    """Type a landed day, replace its rejects, apply its snapshot to the latest stored
    dimension and store the result as a new version (never over the one read)."""
    typed = type_users(stored_day)
    tables.replace_day(rejects_from_typed(typed), t.reject_root, day)
    snap = snapshot_from_typed(typed)
    current = t.store.read()
    t.store_applied(scd2.apply_snapshot(current, snap, day), day)
    return t.store.read()


def load_day(t: UserTables, lines: DataFrame, day: str, landing_root: str) -> DataFrame:
    """The daily users job: land, type, validate, quarantine, deduplicate and apply
    type-2 history. Returns the whole dimension after the run."""
    return apply_stored_day(t, land_day(t, lines, day, landing_root), day)


def seed_dimension(t: UserTables, dimension: DataFrame) -> None:
    """Store an existing dimension as the first version."""
    t.store.write(scd2.conform(dimension), tag="base")


def land_days(t: UserTables, lines: DataFrame, days: Sequence[str], landing_root: str) -> None:
    """Replace the raw and reject users tables for ``days`` in one job each (every
    named day is replaced, also when it comes out empty)."""
    todays = lines.where(F.col(DAY).isin(list(days)))
    tables.replace_days(raw_rows(todays, landing_root), t.raw_root, days)
    stored = tables.read_table(t.spark, t.raw_root, RAW_STORED_SCHEMA).where(F.col(DAY).isin(list(days)))
    tables.replace_days(rejects_from_typed(type_users(stored)), t.reject_root, days)


def apply_landed_day(t: UserTables, day: str) -> None:
    """Apply the snapshot of a landed raw day to the latest stored dimension and store
    the result as a new version (never over the one read)."""
    stored_day = tables.read_day(t.spark, t.raw_root, RAW_STORED_SCHEMA, day)
    snap = snapshot_from_typed(type_users(stored_day))
    t.store_applied(scd2.apply_snapshot(t.store.read(), snap, day), day)


def build_history(
    t: UserTables,
    lines: DataFrame,
    landing_root: str,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Fold every drop of ``lines`` (or ``days``), in ascending day order, into the
    stored dimension.

    The raw and reject tables get every drop day in one job each; the fold itself is
    sequential (each drop applies to the previous result), so the dimension is
    replaced once per drop, each version read back from storage, which also keeps the
    lineage of every step short."""
    ordered = sorted(days if days is not None else drop_days(lines))
    land_days(t, lines, ordered, landing_root)
    for day in ordered:
        apply_landed_day(t, day)
    return t.store.read()


def deliver_day(
    t: UserTables,
    lines: DataFrame,
    day: str,
    landing_root: str,
    base_dimension: DataFrame,
) -> DataFrame:
    """Deliver one drop that may arrive out of day order.

    The raw day is always stored first; then the dimension catches up with the raw table."""
    land_day(t, lines, day, landing_root)
    catch_up(t, base_dimension)
    return t.store.read()


def catch_up(t: UserTables, base_dimension: DataFrame) -> None:
    """Bring the dimension up to the raw table: apply the landed drops that it lacks, and those whose
    files changed since they were applied.

    Drops newer than every applied one are folded in directly, in order. Any other change
    rebuilds the history from ``base_dimension`` in a folder of its own, and only the finished
    dimension is published. Nothing is remembered between calls but what is stored, so a
    call after a stop at any point makes good what was left out."""
    stored = tables.read_table(t.spark, t.raw_root, RAW_STORED_SCHEMA)
    landed, applied = t.landed(), t.store.applied()
    pending = [d for d in landed if applied.get(d) != landed[d]]
    if not pending:
        return
    if not applied or pending[0] > max(applied):
        for day in pending:
            apply_stored_day(t, stored.where(F.col(DAY) == F.lit(day)), day)
        return
    staged = UserTables(t.spark, f"{t.store.root}-rebuild-{uuid.uuid4().hex[:12]}")
    staged.raw_root, staged.reject_root = t.raw_root, t.reject_root
    seed_dimension(staged, base_dimension)
    for day in landed:
        apply_stored_day(staged, stored.where(F.col(DAY) == F.lit(day)), day)
    t.store.write(staged.store.read(), tag=max(landed), days=landed)
    staged.store.clear()
