"""Jobs that exercise the storage behaviours: declared table, merges, clustered and
partition-replacing writes, JSON export and re-drop comparison."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import feeds, workspace
from tidemark.jobs import LANDING_ROOT, landing_sql, play_bronze, play_lines, user_lines
from tidemark.operators import merge
from tidemark.plans import plays, users
from tidemark.plans.track_totals import TrackTotals
from tidemark.sources import declared, fs, tables
from tidemark.functions.time import conform
from tidemark.sources.lines import landing_path, read_landing

DAY = "snapshot_date"
REDROP_DAYS = ("2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04", "2026-03-05")
KEY = list(feeds.PLAYS_DECLARED_KEY)
ROWS_PER_FILE = 50_000
DECLARED_COLUMNS = [f.name for f in feeds.PLAYS_DECLARED_SCHEMA.fields]


def landing_batch(lines: DataFrame) -> DataFrame:
    """Landing rows in the declared raw layout: parsed fields, broken-line text, the
    drop day as a date, the landing file path and this load's time."""
    parsed = plays.parse_plays(lines)
    return parsed.select(
        *feeds.PLAYS_FIELDS,
        "_corrupted",
        F.to_date(F.col(DAY)).alias(DAY),
        landing_path(LANDING_ROOT, "plays", F.col(DAY), F.col("file_name")).alias("source_file"),
        F.current_timestamp().alias("ingested_at"),
    )


def _declared_target(spark: SparkSession, name: str, tables_dir: str) -> tuple[str, str]:
    run = workspace.run_folder(spark, name)
    db = "raw"
    table = "plays_" + re.sub(r"[^0-9a-zA-Z]", "_", run.rsplit("-", 1)[-1])
    qualified = declared.declare_raw_plays(spark, db, table, f"{run}/raw_plays_declared")
    declared.insert(spark, qualified, play_bronze(spark, tables_dir))
    return qualified, run


def declared_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the raw layer and table (re-runnably), load the stored raw plays after a
    provenance check, and read the table back by name."""
    run = workspace.run_folder(spark, "declared_table_load")
    name = declared.declare_raw_plays(spark, "raw", "plays_" + run.rsplit("-", 1)[-1], f"{run}/t")
    declared.declare_raw_plays(spark, "raw", "plays_" + run.rsplit("-", 1)[-1], f"{run}/t")
    declared.insert(spark, name, play_bronze(spark, tables_dir))
    return declared.read(spark, name)


def merge_insert_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only merge of every landing row keyed on play_id and day with plain
    equality; returns the table afterwards."""
    name, _ = _declared_target(spark, "merge_insert_keyed", tables_dir)
    lines = play_lines(spark, tables_dir)
    source, days = landing_batch(lines), plays.landing_days(lines)
    target = declared.read(spark, name).where(F.col(DAY).isin(days))
    run = workspace.run_folder(spark, "merge_insert_keyed_batch")
    merge.rows_to_insert_keyed(source, target, ["play_id", DAY]).write.parquet(run)
    declared.insert(spark, name, spark.read.parquet(run))
    return declared.read(spark, name)


def load_declared(spark: SparkSession, name: str, lines: DataFrame, staging: str) -> DataFrame:
    """Null-safe insert-only load of landing lines: one row per new key (day + every source
    column). The inserted rows are staged first, so they can be returned after the append."""
    target = declared.read(spark, name).where(F.col(DAY).isin(plays.landing_days(lines)))
    merge.rows_to_insert_nullsafe(landing_batch(lines), target, KEY).write.parquet(staging)
    inserted = spark.read.parquet(staging)
    declared.insert(spark, name, inserted)
    return inserted.select(*DECLARED_COLUMNS)


def merge_insert_nullsafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the re-dropped days into the stored raw table; returns the inserted rows."""
    name, run = _declared_target(spark, "merge_insert_nullsafe", tables_dir)
    lines = play_lines(spark, tables_dir).where(F.col(DAY).isin(*REDROP_DAYS))
    return load_declared(spark, name, lines, f"{run}/inserted")


def plays_declared_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landing drop into the declared raw table; returns the whole table."""
    name, run = _declared_target(spark, "plays_declared_load", tables_dir)
    load_declared(spark, name, play_lines(spark, tables_dir), f"{run}/inserted")
    return declared.read(spark, name)


def clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw plays with each day's rows in their own folder and read back."""
    root = workspace.run_folder(spark, "clustered_write") + "/raw_plays"
    tables.write_clustered(conform(play_bronze(spark, tables_dir), feeds.PLAYS_DECLARED_SCHEMA), root)
    return spark.read.schema(feeds.PLAYS_DECLARED_SCHEMA).parquet(root).select(*DECLARED_COLUMNS)


def export_days(rows: DataFrame, root: str, table: str) -> None:
    """Write the rows as all-text JSON lines, those of each day under ``<root>/<table>/<day>/``.

    One job writes all days, NULLs explicitly; then each day's folder gets its plain name.
    Days exported there before are an error."""
    body = [F.col(c).cast("string").alias(c) for c in rows.columns if c != DAY]
    staged = f"{root}/_{table}-{uuid.uuid4().hex[:12]}"
    rows.select(DAY, *body).hint("rebalance", DAY).write.partitionBy(DAY).json(staged, ignoreNullFields=False)
    name_days(rows.sparkSession, staged, f"{root}/{table}")


def write_drops(lines: DataFrame, root: str, feed: str) -> None:
    """Write the column ``line`` as compressed text files, those of each day in ``<root>/<feed>/<day>/``.

    A compressed file is read by one task, so none gets more than ``ROWS_PER_FILE`` rows. Rows that
    come sorted by day are written as they come."""
    staged = f"{root}/_{feed}-{uuid.uuid4().hex[:12]}"
    writer = lines.select(DAY, "line").write.partitionBy(DAY).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.text(staged, compression="gzip")
    name_days(lines.sparkSession, staged, f"{root}/{feed}")


def name_days(spark: SparkSession, staged: str, folder: str) -> None:
    """Move the day folders of a partitioned write into ``folder``, under their plain names."""
    for day in fs.list_dirs(spark, staged):
        fs.rename(spark, f"{staged}/{day}", f"{folder}/{day.removeprefix(DAY + '=')}")


def read_export(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """Every exported day folder read back with the all-text schema plus its day."""
    df = spark.read.schema(schema).json(f"{root}/{table}/*")
    day = F.regexp_extract(F.col("_metadata.file_path"), rf"/{table}/([^/]+)/[^/]*$", 1)
    return df.select(day.alias(DAY), *[f.name for f in schema.fields])


def landing_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the parsed (valid JSON) plays rows as JSON-lines drops and read back."""
    parsed = plays.parse_plays(play_lines(spark, tables_dir))
    rows = parsed.where(F.col("_corrupted").isNull()).select(DAY, *feeds.PLAYS_FIELDS)
    root = workspace.run_folder(spark, "landing_json_export")
    export_days(rows, root, "plays")
    return read_export(spark, root, "plays", feeds.PLAYS_RAW_SCHEMA)


def multiplied_lines(rows: DataFrame, copies: int, heavy: Sequence[str]) -> DataFrame:
    """Parsed rows of a feed as JSON lines, each ``copies`` times; the copies of a row are one text of
    as many lines.

    All copies but the first get ``-1``, ``-2`` and so on after their play and user ids, so they are
    plays of users of their own; ``heavy`` users keep their id, and with it their share of
    the rows. Broken lines are repeated as they are.

    Rows are brought together by day before they are multiplied, so only the given ones are moved."""
    fields = [c for c in rows.columns if c not in (DAY, "file_name", "_corrupted")]

    def copy(n: Column) -> Column:
        renamed = lambda c: F.when(n == 0, F.col(c)).otherwise(F.concat(c, F.lit("-"), n))
        ids = {c: renamed(c) for c in ("play_id", "user_id") if c in fields}
        ids["user_id"] = F.when(F.col("user_id").isin(*heavy), F.col("user_id")).otherwise(ids["user_id"])
        line = F.to_json(F.struct(*[ids.get(c, F.col(c)).alias(c) for c in fields]), {"ignoreNullFields": "false"})
        return F.coalesce("_corrupted", line)

    by_day = rows.hint("rebalance", DAY).sortWithinPartitions(DAY)
    return by_day.select(DAY, F.array_join(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), copy), "\n").alias("line"))


def scaled_seed_drops(spark: SparkSession, tables_dir: str, copies: int = 10, heavy: Sequence[str] = ("9999999",)) -> DataFrame:
    """Write landing drops of ``copies`` times the size for load tests, with the dirt, late plays and
    skew of the given ones; returns what each drop holds when it is read back."""
    root, held = workspace.run_folder(spark, "scaled_seed_drops"), []
    for feed, lines, parse in (("plays", play_lines, plays.parse_plays), ("users", user_lines, users.parse_users)):
        write_drops(multiplied_lines(parse(lines(spark, tables_dir)), copies, heavy), root, feed)
        held.append(parse(read_landing(spark, root, feed)).groupBy(F.lit(feed).alias("feed"), DAY).agg(
            F.count(F.lit(1)).alias("rows"), F.count("_corrupted").alias("broken_rows"), F.count_distinct("user_id").alias("distinct_users"),
        ))
    return held[0].unionByName(held[1])


def track_totals_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per track and day of the stored first deliveries, brought up to date after each landing
    drop in day order."""
    totals = TrackTotals(spark, workspace.run_folder(spark, "track_totals_refresh"))
    totals.start(plays.clean_from_typed(plays.type_plays(_bronze_as_raw(spark, tables_dir))))
    lines = play_lines(spark, tables_dir)
    for day in plays.landing_days(lines):
        totals.deliver(lines, day)
    return totals.read()


def _bronze_as_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = play_bronze(spark, tables_dir)
    return b.select(
        *feeds.PLAYS_FIELDS,
        "_corrupted",
        F.current_timestamp().alias("ingested_at"),
        "source_file",
        F.date_format(F.col(DAY), "yyyy-MM-dd").alias(DAY),
    )


def raw_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the stored first deliveries, then the landing re-drops of 03-01..03-05;
    only the re-landed days are replaced."""
    root = workspace.run_folder(spark, "raw_partition_overwrite") + "/raw_plays"
    first = _bronze_as_raw(spark, tables_dir)
    tables.replace_days(first, root)
    lines = play_lines(spark, tables_dir).where(F.col(DAY).isin(*REDROP_DAYS))
    tables.replace_days(plays.raw_rows(lines, LANDING_ROOT), root, list(REDROP_DAYS))
    return plays.read_raw(spark, root)


def clean_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of every stored day, then the five re-dropped days replaced (named
    days end empty when the new delivery has no clean rows)."""
    root = workspace.run_folder(spark, "clean_partition_overwrite") + "/clean_plays"
    first = plays.clean_from_typed(plays.type_plays(_bronze_as_raw(spark, tables_dir)))
    tables.replace_days(first, root)
    lines = play_lines(spark, tables_dir).where(F.col(DAY).isin(*REDROP_DAYS))
    tables.replace_days(plays.clean_plays(lines), root, list(REDROP_DAYS))
    return plays.read_clean(spark, root)


def redrop_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw identities the re-drops add, and those the first delivery had that the
    re-drops lack. One aggregation, NULLs in the identity comparing equal."""
    new = landing_batch(play_lines(spark, tables_dir).where(F.col(DAY).isin(*REDROP_DAYS)))
    old = play_bronze(spark, tables_dir).where(F.col(DAY).isin(*[F.to_date(F.lit(d)) for d in REDROP_DAYS]))
    both = new.select(*KEY, F.lit(1).alias("__new"), F.lit(0).alias("__old")).unionByName(
        old.select(*KEY, F.lit(0).alias("__new"), F.lit(1).alias("__old"))
    )
    sides = both.groupBy(*KEY).agg(F.max("__new").alias("__new"), F.max("__old").alias("__old"))
    return sides.where(F.col("__new") != F.col("__old")).select(
        *KEY, F.when(F.col("__new") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("status")
    )


# DuckDB statements of what the jobs above return, over the same tables.
_F = ", ".join(feeds.PLAYS_FIELDS)
_REDROP = "BETWEEN '2026-03-01' AND '2026-03-05'"

STORED_RAW_PLAYS_SQL = "SELECT " + ", ".join(DECLARED_COLUMNS) + " FROM play_bronze"

REDROP_IDENTITY_DIFF_SQL = f"""WITH {landing_sql.PARSED_PLAYS_CTE},
new AS (
  SELECT DISTINCT CAST(snapshot_date AS DATE) AS snapshot_date, {_F}, _corrupted
  FROM parsed_plays WHERE snapshot_date {_REDROP}
),
old AS (
  SELECT DISTINCT snapshot_date, {_F}, _corrupted
  FROM play_bronze WHERE snapshot_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-05'
)
SELECT *, 'added' AS status FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT *, 'removed' AS status FROM (SELECT * FROM old EXCEPT SELECT * FROM new)"""

EXPORTED_PLAYS_SQL = f"""WITH {landing_sql.PARSED_PLAYS_CTE}
SELECT snapshot_date, {_F} FROM parsed_plays WHERE _corrupted IS NULL"""

REPLACED_CLEAN_DAYS_SQL = (
    f"""WITH {landing_sql.PARSED_PLAYS_CTE},
both_parsed AS (
  SELECT strftime(snapshot_date, '%Y-%m-%d') AS snapshot_date, {_F}, _corrupted
  FROM play_bronze WHERE snapshot_date NOT BETWEEN DATE '2026-03-01' AND DATE '2026-03-05'
  UNION ALL
  SELECT snapshot_date, {_F}, _corrupted FROM parsed_plays WHERE snapshot_date {_REDROP}
),
"""
    + landing_sql.typed_plays_cte("both_parsed", "typed_both")
    + ",\n"
    + landing_sql.clean_plays_cte("typed_both_checked", "clean_both")
    + f"""
SELECT {_F}, event_date, snapshot_date FROM clean_both"""
)

_COPIES = """SELECT '{feed}' AS feed, snapshot_date, count(*) AS rows, count(_corrupted) AS broken_rows,
       count(DISTINCT CASE WHEN copy = 0 OR user_id = '9999999' THEN user_id ELSE user_id || '-' || copy END) AS distinct_users
FROM parsed_{feed}, range(10) AS copies(copy) GROUP BY snapshot_date"""

TENFOLD_DROPS_SQL = f"""WITH {landing_sql.PARSED_PLAYS_CTE},
{landing_sql.PARSED_USERS_CTE}
{_COPIES.format(feed='plays')}
UNION ALL
{_COPIES.format(feed='users')}"""

TRACK_TOTALS_SQL = (
    f"""WITH {landing_sql.PARSED_PLAYS_CTE},
latest AS (
  SELECT strftime(snapshot_date, '%Y-%m-%d') AS snapshot_date, {_F}, _corrupted
  FROM play_bronze WHERE strftime(snapshot_date, '%Y-%m-%d') NOT IN (SELECT snapshot_date FROM play_lines)
  UNION ALL
  SELECT snapshot_date, {_F}, _corrupted FROM parsed_plays
),
"""
    + landing_sql.typed_plays_cte("latest", "typed_latest")
    + ",\n"
    + landing_sql.clean_plays_cte("typed_latest_checked", "clean_latest")
    + """
SELECT event_date, content_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, CAST(sum(ms_played) AS BIGINT) AS ms_played_total
FROM clean_latest WHERE event_date IS NOT NULL AND content_id IS NOT NULL GROUP BY event_date, content_id"""
)
