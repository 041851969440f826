"""Erase people from the stored tables of both feeds, as a privacy request demands."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import feeds
from tidemark.functions.casting import OUTER_SPACE
from tidemark.plans import plays, users
from tidemark.plans.landing import LandingTables
from tidemark.sources import fs, tables

DAY = "snapshot_date"


def person(user_id: Column) -> Column:
    """The user that an id names, whatever white space stands around it."""
    return F.regexp_replace(user_id, OUTER_SPACE, "")


def erase_users(spark: SparkSession, t: LandingTables, user_ids: DataFrame) -> DataFrame:
    """Remove every row of the users in ``user_ids`` (column ``user_id``) from the raw, clean and
    reject tables and the dimension, and report what was removed.

    Rejects that hold the text of a broken line go too, as it may name anyone; for the same reason
    the raw tables lose these texts, but not their rows. Days without such rows aren't written.
    The dimension gets a new version, and all its earlier ones are emptied. Returns ``table_name``,
    ``snapshot_date`` (null for the dimension), ``rows_before`` and ``rows_erased``. A stopped
    erasure is finished by the next one; erasing again removes nothing."""
    gone = user_ids.select(person(F.col("user_id")).alias("__person")).where("__person is not null").distinct()
    stored = [
        ("plays_raw", t.plays["raw_root"], plays.RAW_STORED_SCHEMA),
        ("plays_clean", t.plays["clean_root"], feeds.CLEAN_PLAYS_SCHEMA),
        ("plays_rejects", t.plays["reject_root"], feeds.PLAYS_REJECT_SCHEMA),
        ("users_raw", t.users.raw_root, users.RAW_STORED_SCHEMA),
        ("users_rejects", t.users.reject_root, feeds.USERS_REJECT_SCHEMA),
    ]
    landed, applied = t.users.landed(), t.users.store.applied()
    reports = [_erase_days(spark, name, root, schema, gone) for name, root, schema in stored]
    # drops that the dimension held before count as applied in their new state
    now = t.users.landed()
    days = {d: now.get(d, state) if landed.get(d) == state else state for d, state in applied.items()}
    dimension = t.users.store.read()
    marked = _marked(dimension, gone, broken=False)
    before, erased = marked.agg(F.count(F.lit(1)), F.count_if("__gone")).first()
    if erased or days != applied:
        t.users.store.write(marked.where("not __gone").select(dimension.columns), tag="erased", days=days)
    t.users.store.clear(keep=t.users.store.latest_path())
    reports.append([("users_history", None, before, erased)] if before else [])
    return spark.createDataFrame(sum(reports, []), f"table_name string, {DAY} string, rows_before long, rows_erased long")


def _marked(rows: DataFrame, gone: DataFrame, broken: bool) -> DataFrame:
    """``rows`` with ``__gone``: whether they name an erased user, or, with ``broken``, hold the
    text of a broken line."""
    found = rows.withColumn("__person", person(F.col("user_id"))).join(gone.withColumn("__named", F.lit(True)), "__person", "left")
    named = F.col("__named").isNotNull()
    return found.withColumn("__gone", named | F.col("_corrupted").isNotNull() if broken else named)


def _erase_days(spark: SparkSession, name: str, root: str, schema: StructType, gone: DataFrame) -> list[tuple]:
    """Rewrite the days of one table that hold rows to erase; a report row per stored day."""
    rejects, has_text = name.endswith("_rejects"), "_corrupted" in schema.names
    marked = _marked(tables.read_table(spark, root, schema), gone, broken=rejects)
    texts = F.count("_corrupted") if has_text else F.lit(0)
    per_day = marked.groupBy(DAY).agg(F.count(F.lit(1)).alias("before"), F.count_if("__gone").alias("erased"), texts.alias("texts")).collect()
    days = [r[DAY] for r in per_day if r.erased or r.texts]
    if days:
        kept = marked.where(F.col(DAY).isin(days) & ~F.col("__gone"))
        if has_text:
            kept = kept.withColumn("_corrupted", F.lit(None).cast("string"))
        # a day can't be replaced while it is read
        staged = f"{root}-erasure-{uuid.uuid4().hex[:12]}"
        kept.select(schema.names).write.parquet(staged)
        tables.replace_days(spark.read.schema(schema).parquet(staged), root, days)
        fs.remove_own(spark, staged)
    return [(name, r[DAY], r.before, r.erased) for r in per_day]
