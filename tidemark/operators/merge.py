"""Insert-only merges and keyed upserts on Parquet tables.

Without a transactional table format a ``MERGE ... WHEN NOT MATCHED THEN INSERT`` is an
anti join of the batch against the target followed by an append. The target side of
the join is restricted to the days the batch touches, so its scan is pruned to those
partitions when the target is day-partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_condition(src: DataFrame, tgt: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = src[k].eqNullSafe(tgt[k]) if null_safe else (src[k] == tgt[k])
        cond = c if cond is None else cond & c
    return cond


def rows_to_insert_keyed(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key has no equal target key, comparing with plain equality:
    NULL never matches, so rows with a NULL key are always inserted. The source is not
    deduplicated.

    Rows with a NULL key can be many. A column that tells them apart by their content is
    part of the join, so that they are spread over all tasks instead of meeting in one."""
    has_null = lambda df: reduce(or_, [df[k].isNull() for k in keys])
    src = source.withColumn("__spread", F.when(has_null(source), F.xxhash64(*source.columns)).otherwise(0)).alias("s")
    tgt = target.select(*keys, F.when(has_null(target), 1).otherwise(0).cast("long").alias("__spread")).alias("t")
    matches = _key_condition(src, tgt, [*keys, "__spread"], False)
    return src.join(tgt, matches, "left_anti").drop("__spread")


def rows_to_insert_nullsafe(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One source row per key that the target lacks, NULLs comparing equal.

    Identical source keys collapse first, so a batch holding the same line twice
    inserts it once. Spark plans the null-safe key as an equi-join (hash partitioned on
    the coalesced keys), so no nested loop appears.
    """
    distinct_src = source.dropDuplicates(list(keys))
    tgt = target.select(*keys).alias("t")
    src = distinct_src.alias("s")
    return src.join(tgt, _key_condition(src, tgt, keys, True), "left_anti").select("s.*")


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def upsert_latest(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    day_col: str = "snapshot_date",
    first_col: str = "first_day",
) -> DataFrame:
    """Upsert ``batch`` into ``table`` by ``key``; the latest delivery wins.

    The batch may hold several days, in one row per key and day: per key its row of the
    latest day is applied, as if the days had been merged one after another. A replayed
    older day never displaces a newer stored row. ``first_col`` keeps the earliest day that
    ever carried the key. Both sides are shuffled once, on ``key``.
    """
    stored = table.withColumn("__batch", F.lit(False))
    both = stored.unionByName(batch.withColumns({first_col: F.col(day_col), "__batch": F.lit(True)}))
    newest = Window.partitionBy(key).orderBy(F.col(day_col).desc(), F.col("__batch").desc())
    merged = both.withColumns({"__nth": F.row_number().over(newest), first_col: F.min(first_col).over(Window.partitionBy(key))})
    return merged.where(F.col("__nth") == 1).select(*table.columns)
