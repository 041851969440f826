"""Merge the small files of a day-partitioned table without disturbing its readers.

The table is read by its catalog name, and the catalog says where each day's files are. Days are
rewritten to a new folder, compared with what they were, and only then does the catalog
point to the new files, a day at a time. So a reader finds each day either as it was or as it
is now. The old files stay for those who began before; remove them once nobody reads them.
A stop leaves at most files that no table names. One writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAY = "snapshot_date"
ONE_FILE = 128 << 20  # bytes up to which a day is a single file
LEAST_MEAN = 64 << 20  # bytes that the files of a larger day have on average


def name_table(spark: SparkSession, name: str, root: str, schema: StructType) -> None:
    """Give the day-partitioned Parquet table in the folder ``root`` a name in the catalog."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING PARQUET PARTITIONED BY ({DAY}) LOCATION {_quoted(root)}")
    spark.catalog.recoverPartitions(name)


def compact(spark: SparkSession, name: str, new_files: str) -> DataFrame:
    """Rewrite the days of the table ``name`` that have too many files, into a new folder in ``new_files``.

    Days that are compact already aren't touched. Returns for each day its rows, as the table
    has them afterwards, and its data files before and after."""
    table = spark.table(name)
    before = _files(table)
    sizes = {day: r.size for day, r in before.items() if not _is_compact(r)}
    old, source = _contents(table, sizes), table
    while sizes:
        folder = f"{new_files}/compacted-{uuid.uuid4().hex[:12]}"
        _write(source.where(F.col(DAY).isin(list(sizes))), sizes, folder)
        source = spark.read.schema(table.schema).parquet(folder)
        now, new = _files(source), _contents(source, sizes)
        wrong = sorted(day for day in sizes if new.get(day) != old[day])
        if wrong:
            raise RuntimeError(f"{name} stays as it was: rewritten rows differ on {', '.join(wrong)}")
        for day in [d for d in sizes if _is_compact(now[d])]:
            spark.sql(f"ALTER TABLE {name} PARTITION ({DAY} = {_quoted(day)}) SET LOCATION {_quoted(f'{folder}/{DAY}={day}')}")
        # small files overstate a day's size; what is left has its true size now
        sizes = {day: now[day].size for day in sizes if not _is_compact(now[day])}
    spark.catalog.refreshTable(name)
    earlier = spark.createDataFrame([(day, r.files) for day, r in before.items()], f"{DAY} string, files_before bigint")
    return _file_counts(spark.table(name)).join(earlier, DAY).select(DAY, "row_count", "files_before", F.col("files").alias("files_after"))


def _file_counts(table: DataFrame) -> DataFrame:
    """Rows, data files and their bytes for each day, from the files' footers alone."""
    rows = table.select(DAY, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    files = rows.groupBy(DAY, "path", "size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(DAY).agg(F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("size"))


def _files(table: DataFrame) -> dict[str, Row]:
    return {r[DAY]: r for r in _file_counts(table).collect()}


def _is_compact(day: Row) -> bool:
    return day.files == 1 or (day.size > ONE_FILE and day.size >= day.files * LEAST_MEAN)


def _contents(table: DataFrame, days: dict[str, int]) -> dict[str, tuple]:
    """For each day a count and a sum of row hashes, which agree if the days hold the same rows equally often."""
    # the hash passes over NULLs, so where they stand is hashed too
    row = F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns]).cast("decimal(38,0)")
    sums = table.where(F.col(DAY).isin(list(days))).groupBy(DAY).agg(F.count(F.lit(1)), F.sum(row))
    return {r[0]: tuple(r[1:]) for r in sums.collect()}


def _write(rows: DataFrame, sizes: dict[str, int], folder: str) -> None:
    """Write each day as one file, or in parts of about ``ONE_FILE`` bytes if it is larger."""
    parts = {day: size // ONE_FILE for day, size in sizes.items() if size >= 2 * ONE_FILE}
    part = F.lit(0)
    if parts:
        most = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col(DAY))
        place = F.xxhash64("_metadata.file_path", F.col("_metadata.row_index"))
        part = F.coalesce(F.pmod(place, most), F.lit(0))
    spread = rows.withColumn("__part", part).repartition(DAY, "__part").drop("__part")
    spread.write.option("maxRecordsPerFile", 0).partitionBy(DAY).parquet(folder)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
