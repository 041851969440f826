"""Repair quarantined plays whose duration was only written unusually."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import feeds
from tidemark.functions.casting import OUTER_SPACE
from tidemark.functions.rules import event_rule
from tidemark.operators.split import is_true
from tidemark.plans import plays
from tidemark.sources import fs, tables

DAY = "snapshot_date"
DECIMAL_TEXT = r"^([+-]?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z"


def whole_number(text: Column) -> Column:
    """The exact value of decimal text (sign, fraction and exponent are optional) if it is whole and
    fits in 64 bits, else NULL: ``183000.0`` is 183000, ``1.5e3`` is 1500, ``1.5`` is NULL.

    The digits are moved, never rounded, so no precision is lost at any length or exponent."""
    text = F.regexp_replace(text, OUTER_SPACE, "")
    part = lambda i: F.regexp_extract(text, DECIMAL_TEXT, i)
    digits = F.regexp_replace(F.concat(part(2), part(3)), "^0+", "")
    significant = F.regexp_replace(digits, "0+$", "")
    exponent = F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("long"))
    zeros = exponent.try_cast("decimal(38,0)") - F.length(part(3)) + F.length(digits) - F.length(significant)
    fits = (zeros >= 0) & (zeros + F.length(significant) <= 19)
    moved = F.concat(part(1), significant, F.repeat(F.lit("0"), F.when(fits, zeros).cast("int"))).try_cast("long")
    return F.when(text.rlike(DECIMAL_TEXT), F.when(significant == "", F.lit(0).cast("long")).otherwise(moved))


def type_repaired(raw: DataFrame) -> DataFrame:
    """Raw plays typed as in the daily load, but with every duration that ``whole_number`` reads;
    ``repaired`` marks the valid rows that are so only through it."""
    typed = plays.type_plays(raw.withColumn("__text", F.col("ms_played")), keep=(DAY, "_corrupted", "__text"))
    was_null = F.col("ms_played").isNull()
    typed = typed.withColumns({"__read": was_null, "ms_played": F.coalesce("ms_played", whole_number(F.col("__text")))})
    return typed.withColumn("repaired", F.col("__read") & is_true(event_rule())).drop("__text", "__read")


def replay_quarantine(spark: SparkSession, raw_root: str, clean_root: str, reject_root: str) -> DataFrame:
    """Take repaired plays out of quarantine and merge them into the clean table.

    On each day with rejects that can be repaired, the clean table becomes what the daily load
    keeps of valid and repaired rows together, so a repaired row replaces another of its play only if
    it ranks higher; all other rejects stay. The original texts come from the raw table. Returns
    the clean rows that are new, with ``change``, 'added' or 'replaced'. Replaying again changes
    nothing, and a stopped replay is finished by the next one."""
    typed = type_repaired(tables.read_table(spark, raw_root, plays.RAW_STORED_SCHEMA))
    left = typed.groupBy(DAY).agg(F.count_if("repaired").alias("repaired"), F.count_if(~is_true(event_rule())).alias("rejected"))
    stored = plays.read_rejects(spark, reject_root).groupBy(DAY).agg(F.count(F.lit(1)).alias("stored"))
    days = [r[DAY] for r in left.join(stored, DAY).where("repaired > 0 and stored > rejected").collect()]
    typed, old = typed.where(F.col(DAY).isin(days)), plays.read_clean(spark, clean_root).where(F.col(DAY).isin(days))
    staged = f"{clean_root}-replay-{uuid.uuid4().hex[:12]}"
    new = _stored(plays.clean_from_typed(typed), f"{staged}/clean")
    same_play = F.expr(f"n.{DAY} = o.{DAY} and n.play_id <=> o.play_id")
    values = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in feeds.CLEAN_PLAYS_SCHEMA.names])
    pairs = new.alias("n").join(old.alias("o"), same_play, "left").where(~values("n").eqNullSafe(values("o")))
    change = F.when(F.col(f"o.{DAY}").isNull(), "added").otherwise("replaced")
    changes = _stored(pairs.select("n.*", change.alias("change")), f"{staged}/changes")
    if days:
        tables.replace_days(new, clean_root, days)
        tables.replace_days(plays.rejects_from_typed(typed), reject_root, days)
    fs.remove_own(spark, f"{staged}/clean")
    return changes


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
