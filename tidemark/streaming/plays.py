"""Streaming loads of the plays feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemark import feeds
from tidemark.operators import merge
from tidemark.plans import plays
from tidemark.sources import declared, tables

DAY = "snapshot_date"

LINES_SCHEMA = StructType(
    [
        StructField("snapshot_date", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)


def read_lines_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landing lines from Parquet files appearing under ``source`` (a
    folder or glob)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_raw(lines: DataFrame, landing_root: str, raw_root: str, checkpoint: str, raw_rows=plays.raw_rows) -> None:
    """Append each batch's parsed rows with provenance to the raw table, partitioned by
    day; ``raw_rows`` is the feed's parser. The file sink commits through its own log, so every file is loaded exactly
    once even across restarts."""
    rows = raw_rows(lines, landing_root)
    q = (
        rows.writeStream.format("parquet")
        .partitionBy(DAY)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(raw_root)
    )
    run_to_end(q)


def read_ingested(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.read.schema(plays.RAW_STORED_SCHEMA).parquet(raw_root).select(*plays.RAW_COLUMNS)


def write_batch_days(batch_rows: DataFrame, root: str, batch_id: int) -> None:
    """Store a micro-batch under ``<root>/snapshot_date=<day>/batch=<id>/``; replaying
    the batch overwrites exactly its own folders."""
    (
        batch_rows.withColumn("batch", F.lit(batch_id))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(DAY, "batch")
        .parquet(root)
    )


class CleanStreamTables:
    def __init__(self, root: str):
        root = root.rstrip("/")
        self.raw_root = f"{root}/raw_plays"
        self.clean_root = f"{root}/clean_plays"
        self.reject_root = f"{root}/plays_rejects"
        self.counts_root = f"{root}/event_day_counts_by_drop"


def maintain_clean(lines: DataFrame, landing_root: str, t: CleanStreamTables, checkpoint: str) -> None:
    """Keep the clean and reject tables (and per-drop event-day counts) current as
    lines arrive.

    Each micro-batch stores its raw rows, then recomputes every day it touched from all
    raw rows of that day, so a later row of a day with a later ``created_at`` replaces
    the earlier kept row, and deduplication never crosses days. Per-drop counts per
    event day are replaced with the day, so running totals per event day are a small
    sum over drops and late plays update their event day whenever they arrive."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation("days_arrived")  # during the write, so that the lines are read once
        arrived = batch.observe(seen, F.collect_set(DAY).alias("days"))
        write_batch_days(plays.raw_rows(arrived, landing_root), t.raw_root, batch_id)
        days = sorted(seen.get.get("days") or [])
        if not days:
            return
        stored = tables.read_table(spark, t.raw_root, plays.RAW_STORED_SCHEMA).where(F.col(DAY).isin(days))
        typed = plays.type_plays(stored)
        tables.replace_days(plays.clean_from_typed(typed), t.clean_root, days)
        tables.replace_days(plays.rejects_from_typed(typed), t.reject_root, days)
        clean_days = plays.read_clean(spark, t.clean_root).where(F.col(DAY).isin(days))
        counts = clean_days.where(F.col("event_date").isNotNull()).groupBy(DAY, "event_date").agg(
            F.count(F.lit(1)).alias("plays"), F.sum("ms_played").cast("bigint").alias("ms_played_total")
        )
        tables.replace_days(counts, t.counts_root, days)

    q = (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


COUNTS_SCHEMA = StructType(
    [
        StructField("event_date", feeds.CLEAN_PLAYS_SCHEMA["event_date"].dataType),
        StructField("plays", feeds.PLAYS_SCHEMA["ms_played"].dataType),
        StructField("ms_played_total", feeds.PLAYS_SCHEMA["ms_played"].dataType),
        StructField(DAY, StringType()),
    ]
)


def daily_counts(spark: SparkSession, t: CleanStreamTables) -> DataFrame:
    """Per event day: clean plays and total duration, summed over the drops."""
    per_drop = tables.read_table(spark, t.counts_root, COUNTS_SCHEMA)
    return per_drop.groupBy("event_date").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("ms_played_total").cast("bigint").alias("ms_played_total"),
    )


def merge_into_declared(lines: DataFrame, batch_rows, table_name: str, staging_root: str, checkpoint: str) -> None:
    """Insert each micro-batch into the declared raw table with the null-safe
    insert-only merge. A replayed batch finds its rows already stored and inserts
    nothing, so the result is independent of batch boundaries."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        source, days = batch_rows(batch), plays.landing_days(batch)
        if not days:
            return
        target = declared.read(spark, table_name).where(F.col(DAY).isin(days))
        staged = f"{staging_root}/batch={batch_id}"
        merge.rows_to_insert_nullsafe(source, target, list(feeds.PLAYS_DECLARED_KEY)).write.mode("overwrite").parquet(staged)
        declared.insert(spark, table_name, spark.read.parquet(staged))

    q = (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
