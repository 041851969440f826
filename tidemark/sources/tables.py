"""Day-partitioned Parquet tables.

Tables are folders partitioned by ``snapshot_date`` (``<root>/snapshot_date=<day>/``).
A load replaces whole days: the days it names are cleared and rewritten, every other
day stays as stored. Writes use per-write options only; session settings are never
changed. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import fs

DAY = "snapshot_date"


def read_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with an explicit schema, so the partition column keeps
    its declared type. A location that does not exist reads as an empty table."""
    if not fs.exists(spark, root):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_day(spark: SparkSession, root: str, schema: StructType, day: str) -> DataFrame:
    """One day of a partitioned table. The filter is on the bare partition column, so
    Spark prunes to that day's folder."""
    return read_table(spark, root, schema).where(F.col(DAY) == F.lit(day))


def _clear_day(spark: SparkSession, df_schema: StructType, root: str, day: str, by: str) -> None:
    empty = spark.createDataFrame([], StructType([f for f in df_schema.fields if f.name != by]))
    empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{by}={day}")


def replace_days(df: DataFrame, root: str, days: Iterable[str] | None = None, by: str = DAY) -> list[str]:
    """Write ``df`` partitioned by day, replacing exactly the days it holds plus the
    named ``days``: a named day without rows ends empty, not with its old rows.
    ``by`` is the column that holds the day.

    One write job handles every day (dynamic partition overwrite). The days that
    received rows are observed during that same job, so finding the named days that
    came out empty costs no extra scan. Returns the days written.
    """
    spark = df.sparkSession
    seen = Observation("days_written")
    # each day's rows meet in a few tasks, whatever the number of tasks that made them
    observed = df.hint("rebalance", by).observe(seen, F.collect_set(F.col(by).cast("string")).alias("days"))
    (
        observed.write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(by)
        .parquet(root)
    )
    written = set(seen.get.get("days") or [])
    for day in sorted(set(days or ()) - written):
        _clear_day(spark, df.schema, root, day, by)
    return sorted(written | set(days or ()))


def replace_day(df: DataFrame, root: str, day: str) -> None:
    """Replace one day of a partitioned table; an empty frame empties the day."""
    body = df.drop(DAY) if DAY in df.columns else df
    body.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{DAY}={day}")


def write_clustered(df: DataFrame, root: str, key: str = DAY) -> None:
    """Store rows so that each value of ``key`` sits in its own folder and files,
    balanced across tasks without a full sort."""
    (
        df.hint("rebalance", key)
        .write.mode("overwrite")
        .partitionBy(key)
        .parquet(root)
    )
