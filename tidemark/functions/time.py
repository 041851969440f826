"""Time helpers. Dates are UTC calendar days, computed from epoch seconds so that the
result does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """UTC calendar day of an instant; NULL for NULL."""
    micros, day = F.unix_micros(ts), F.lit(SECONDS_PER_DAY * 1_000_000)
    # the part of the day is taken off first, so that the division is exact
    return F.date_from_unix_date(F.round((micros - F.pmod(micros, day)) / day).cast("int"))


def event_date(played_at: Column | None = None) -> Column:
    """The day a play happened: the UTC date of ``played_at``."""
    return utc_date(played_at if played_at is not None else F.col("played_at"))


def effective_time(updated_at: Column | None = None, created_at: Column | None = None) -> Column:
    """When a users row last changed: ``updated_at``, else ``created_at``.

    Applied after typing, so an unparseable ``updated_at`` also falls back.
    """
    upd = updated_at if updated_at is not None else F.col("updated_at")
    cre = created_at if created_at is not None else F.col("created_at")
    return F.coalesce(upd, cre)


def days_late(event_day: Column, created_at: Column) -> Column:
    """Calendar days from the event day to the UTC day the source recorded it."""
    return F.datediff(utc_date(created_at), event_day)


def as_instant(col: Column, source: DataType, target: DataType) -> Column:
    """Cast ``col`` from ``source`` to ``target``; a wall-clock timestamp
    (``timestamp_ntz``) becoming an instant is read as UTC, whatever the session time
    zone."""
    if isinstance(source, TimestampNTZType) and isinstance(target, TimestampType):
        # not by way of local time, in which an hour repeats when clocks are set back
        return F.concat(col.cast("string"), F.lit("Z")).cast(TimestampType())
    return col.cast(target)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` projected to ``schema`` by name and cast to its types, wall-clock
    timestamps read as UTC."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[as_instant(F.col(f.name), types[f.name], f.dataType).alias(f.name) for f in schema.fields]
    )
