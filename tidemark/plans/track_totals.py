"""Daily totals per track, kept right as drops are delivered again and plays arrive late."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import plays
from tidemark.sources import fs, tables

DAY = "snapshot_date"
TRACK = ["event_date", "content_id"]
COUNTED = [*TRACK, "user_id", "ms_played"]  # all that the totals depend on
TOTALS = "event_date date, content_id string, plays bigint, listeners bigint, ms_played_total bigint"


def totals_per_track(clean: DataFrame) -> DataFrame:
    """Plays, distinct listeners and listening time of each track on each day it was played."""
    return clean.dropna(subset=TRACK).groupBy(*TRACK).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.sum("ms_played").cast("bigint").alias("ms_played_total"),
    )


def changed_tracks(old: DataFrame, new: DataFrame) -> DataFrame:
    """The tracks and days whose totals differ between two deliveries of the same drop."""
    signed = lambda rows, sign: rows.select(*COUNTED, F.lit(sign).alias("n"))
    both = signed(old, -1).unionByName(signed(new, 1)).dropna(subset=TRACK)
    return both.groupBy(*COUNTED).agg(F.sum("n").alias("n")).where("n <> 0").select(*TRACK).distinct()


class TrackTotals:
    """Clean plays by drop day and the totals made from them, stored together under one root.

    What a delivery changes is noted before the clean plays are replaced, and the note is emptied
    once the totals are right. So after a stop at any point the next delivery, or the same
    one again, also makes good what was left out."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.clean_root, self.totals_root, self.noted_root = (f"{self.root}/{x}" for x in ("clean_plays", "track_totals", "changed_tracks"))
        self.schema = spark.createDataFrame([], TOTALS).schema

    def read(self) -> DataFrame:
        return tables.read_table(self.spark, self.totals_root, self.schema).select(*self.schema.names)

    def start(self, clean: DataFrame) -> None:
        """Store clean plays of any number of drops, and their totals."""
        tables.replace_days(clean, self.clean_root)
        tables.replace_days(totals_per_track(plays.read_clean(self.spark, self.clean_root)), self.totals_root, by="event_date")

    def deliver(self, lines: DataFrame, day: str) -> None:
        """Replace the clean plays of one drop day with those in ``lines``, and follow with the totals."""
        new = plays.clean_plays(lines.where(F.col(DAY) == F.lit(day)))
        old = plays.read_clean(self.spark, self.clean_root).where(F.col(DAY) == F.lit(day))
        changed_tracks(old, new).write.mode("append").parquet(self.noted_root)
        tables.replace_day(new, self.clean_root, day)
        self._refresh()

    def _refresh(self) -> None:
        """Compute the noted tracks' totals anew. Other totals on the same days are carried over,
        and other days stay as stored."""
        noted = tables.read_table(self.spark, self.noted_root, self.schema).select(*TRACK).distinct()
        days = [r[0] for r in noted.select(F.col("event_date").cast("string")).distinct().collect()]
        if not days:
            return
        on_days = F.col("event_date").isin(*[F.to_date(F.lit(d)) for d in days])
        clean = plays.read_clean(self.spark, self.clean_root).where(on_days)
        anew = totals_per_track(clean.join(noted, TRACK, "left_semi"))
        staged = f"{self.root}/staged-{uuid.uuid4().hex[:12]}"
        self.read().where(on_days).join(noted, TRACK, "left_anti").unionByName(anew).write.parquet(staged)
        tables.replace_days(self.spark.read.schema(self.schema).parquet(staged), self.totals_root, days, by="event_date")
        noted.limit(0).write.mode("overwrite").parquet(self.noted_root)
        fs.remove_own(self.spark, staged)
