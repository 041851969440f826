"""The declared, append-only raw plays table in the session catalog.

Declaring is re-runnable: the layer schema and the table are created only when
missing, so declaring again is no error and changes nothing. Loads append; a batch
whose provenance is incomplete is refused as a whole before anything is written,
because Parquet tables accept but do not enforce ``NOT NULL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import feeds
from tidemark.functions.time import conform

# Column comments of the declared raw plays table, in declared order.
COLUMN_COMMENTS = {
    "play_id": "Play identifier as delivered",
    "user_id": "Listening user as delivered",
    "content_id": "Played track as delivered",
    "device_id": "Playing device as delivered",
    "played_at": "When the play happened, as delivered text",
    "created_at": "When the source recorded the play, as delivered text",
    "updated_at": "Last source change, as delivered text",
    "ms_played": "Milliseconds played, as delivered text",
    "_corrupted": "Whole text of a line that is not valid JSON",
    "snapshot_date": "Drop day the line was delivered in",
    "source_file": "Path of the landing file the line was read from",
    "ingested_at": "When the line was loaded",
}
PROVENANCE = ("snapshot_date", "source_file", "ingested_at")
_SQL_TYPES = {"string": "STRING", "date": "DATE", "timestamp": "TIMESTAMP"}


def _esc(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def declare_raw_plays(spark: SparkSession, database: str, table: str, location: str) -> str:
    """Create the raw-layer database and the commented raw plays table if missing.

    The table is partitioned by drop day so loads and reads of one day touch only that
    day's folder. Returns the qualified table name."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} "
        "COMMENT 'Raw layer: drops as delivered, every value as text, with provenance'"
    )
    cols = ",\n  ".join(
        f"{f.name} {_SQL_TYPES[f.dataType.simpleString()]} COMMENT '{_esc(COLUMN_COMMENTS[f.name])}'"
        for f in feeds.PLAYS_DECLARED_SCHEMA.fields
    )
    name = f"{database}.{table}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (\n  {cols}\n) USING PARQUET "
        f"PARTITIONED BY (snapshot_date) LOCATION '{_esc(location)}' "
        "COMMENT 'Plays landing lines as delivered; append-only, one row per distinct line per day'"
    )
    return name


def check_provenance(batch: DataFrame) -> None:
    """Refuse a batch in which any provenance column is NULL (one aggregate job)."""
    nulls = batch.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in PROVENANCE]
    ).first()
    bad = [c for c in PROVENANCE if nulls[c]]
    if bad:
        raise ValueError(f"batch refused: NULL provenance in {', '.join(bad)}")


def insert(spark: SparkSession, name: str, batch: DataFrame) -> None:
    """Append ``batch`` to the declared table after checking its provenance."""
    check_provenance(batch)
    order = spark.table(name).columns
    declared_order = StructType([feeds.PLAYS_DECLARED_SCHEMA[c] for c in order])
    conform(batch, declared_order).write.insertInto(name)


def read(spark: SparkSession, name: str) -> DataFrame:
    """The table by name, columns in declared order."""
    return spark.table(name).select(*[f.name for f in feeds.PLAYS_DECLARED_SCHEMA.fields])
