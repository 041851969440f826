"""Feed declarations: field names, typed schemas and derived raw schemas.

A feed arrives as JSON lines whose values are all text. Each feed has a typed schema
(the clean layer) and an all-text twin (the raw layer) with the same names in the
same order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source fields of the plays event feed, in declared order.
PLAYS_FIELDS = (
    "play_id",
    "user_id",
    "content_id",
    "device_id",
    "played_at",
    "created_at",
    "updated_at",
    "ms_played",
)

# Source fields of the users snapshot feed, in declared order.
USERS_FIELDS = ("user_id", "email", "country", "plan_tier", "created_at", "updated_at")

PLAYS_SCHEMA = StructType(
    [
        StructField("play_id", StringType()),
        StructField("user_id", StringType()),
        StructField("content_id", StringType()),
        StructField("device_id", StringType()),
        StructField("played_at", TimestampType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("ms_played", LongType()),
    ]
)

USERS_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("email", StringType()),
        StructField("country", StringType()),
        StructField("plan_tier", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

# Attributes whose change opens a new version of a user.
USERS_TRACKED = ("plan_tier", "country")

# Version bookkeeping columns of a type-2 dimension.
VERSION_FIELDS = StructType(
    [
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        StructField("is_current", BooleanType()),
    ]
)

# The stored dimension as declared: source attributes plus validity interval.
DIMENSION_SCHEMA = StructType(USERS_SCHEMA.fields + VERSION_FIELDS.fields)

# The dimension as this library stores it: plus the drop day that opened each version,
# which breaks ties between versions that start at the same instant.
DIMENSION_STORED_SCHEMA = StructType(
    DIMENSION_SCHEMA.fields + [StructField("opened_on", DateType())]
)

DIMENSION_COLUMNS = tuple(f.name for f in DIMENSION_STORED_SCHEMA.fields)

# Provenance added when a drop is landed.
PROVENANCE_FIELDS = ("ingested_at", "source_file", "snapshot_date")


def raw_schema(typed: StructType) -> StructType:
    """The all-text twin of a typed schema: same names and order, every column text."""
    return StructType([StructField(f.name, StringType(), True) for f in typed.fields])


PLAYS_RAW_SCHEMA = raw_schema(PLAYS_SCHEMA)
USERS_RAW_SCHEMA = raw_schema(USERS_SCHEMA)

# File-form raw table: source text, then provenance; snapshot_date is the partition.
PLAYS_RAW_TABLE_SCHEMA = StructType(
    PLAYS_RAW_SCHEMA.fields
    + [
        StructField("ingested_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("snapshot_date", StringType()),
    ]
)
USERS_RAW_TABLE_SCHEMA = StructType(
    USERS_RAW_SCHEMA.fields
    + [
        StructField("ingested_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("snapshot_date", StringType()),
    ]
)

# Declared (append-only) raw plays table: source text, broken-line text, provenance.
PLAYS_DECLARED_SCHEMA = StructType(
    PLAYS_RAW_SCHEMA.fields
    + [
        StructField("_corrupted", StringType()),
        StructField("snapshot_date", DateType()),
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

# Merge key of the declared raw table: the drop day plus every source column.
PLAYS_DECLARED_KEY = ("snapshot_date",) + PLAYS_FIELDS + ("_corrupted",)

# Clean plays: typed fields, the event's calendar day and the drop day.
CLEAN_PLAYS_SCHEMA = StructType(
    PLAYS_SCHEMA.fields
    + [StructField("event_date", DateType()), StructField("snapshot_date", StringType())]
)

PLAYS_REJECT_SCHEMA = StructType(
    PLAYS_SCHEMA.fields
    + [StructField("_corrupted", StringType()), StructField("snapshot_date", StringType())]
)

USERS_REJECT_SCHEMA = StructType(
    USERS_SCHEMA.fields
    + [StructField("_corrupted", StringType()), StructField("snapshot_date", StringType())]
)
