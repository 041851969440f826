"""Listening analytics and history audits built on the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import feeds, workspace
from tidemark.jobs import landing_sql, play_lines, user_dimension, user_lines
from tidemark.jobs.users import history
from tidemark.operators import merge, scd2
from tidemark.operators.asof import point_in_time_join
from tidemark.operators.dedup import dedup_latest
from tidemark.operators.sketches import approx_distinct, approx_quantiles
from tidemark.functions.time import event_date
from tidemark.plans import plays, users
from tidemark.sources import tables

DAY = "snapshot_date"


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.clean_plays(play_lines(spark, tables_dir))


def user_play_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening totals per user over all clean plays. Distinct counts are planned as
    a two-level aggregation (first by user and value), so the account holding a tenth
    of the rows is spread over many tasks before its final merge."""
    c = _clean(spark, tables_dir)
    return c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("ms_played").cast("bigint").alias("ms_played_total"),
        F.count_distinct("content_id").alias("tracks"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
        F.count_distinct("event_date").alias("active_days"),
    )


def top_content_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of each event day (ties by content_id)."""
    c = _clean(spark, tables_dir).where(F.col("event_date").isNotNull() & F.col("content_id").isNotNull())
    per = c.groupBy("event_date", "content_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    w = Window.partitionBy("event_date").orderBy(F.col("plays").desc(), F.col("content_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("event_date", F.col("rank").cast("int"), "content_id", "plays", "listeners")


def approx_daily_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listeners per event day from mergeable HLL sketches."""
    c = _clean(spark, tables_dir).where(F.col("event_date").isNotNull())
    return c.groupBy("event_date").agg(approx_distinct("user_id").alias("listeners_estimate"))


def approx_ms_played_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per event day."""
    c = _clean(spark, tables_dir).where(F.col("event_date").isNotNull())
    q = c.groupBy("event_date").agg(approx_quantiles("ms_played", (0.5, 0.9, 0.99)).alias("q"))
    return q.select("event_date", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_content(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``share`` of an event day's plays. Counts are combined
    inside each task before the shuffle; day totals are a one-row-per-day aggregate
    joined back (AQE broadcasts it when its measured size is small)."""
    c = _clean(spark, tables_dir).where(F.col("event_date").isNotNull() & F.col("content_id").isNotNull())
    counts = c.groupBy("event_date", "content_id").agg(F.count(F.lit(1)).alias("plays"))
    totals = c.groupBy("event_date").agg(F.count(F.lit(1)).alias("day_plays"))
    j = counts.join(totals, "event_date")
    return j.where(F.col("plays") >= F.lit(share) * F.col("day_plays")).select(
        "event_date", "content_id", F.col("plays").cast("double").alias("plays_estimate")
    )


def event_day_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day and drop: plays arriving in that drop and the running total
    known by then."""
    c = _clean(spark, tables_dir).where(F.col("event_date").isNotNull())
    pairs = c.groupBy("event_date", DAY).agg(F.count(F.lit(1)).alias("plays_arrived"))
    w = Window.partitionBy("event_date").orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    return pairs.withColumn("plays_known", F.sum("plays_arrived").over(w).cast("bigint"))


def plays_latest_across_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per play across all drops: the latest recorded valid version."""
    typed = plays.type_plays(plays.parse_plays(play_lines(spark, tables_dir)), keep=(DAY,))
    valid = plays.valid_plays(typed).where(F.col("play_id").isNotNull())
    ties = [c for c in feeds.PLAYS_FIELDS if c != "play_id"]
    kept = dedup_latest(valid, ["play_id"], ["created_at", DAY], ties=ties)
    return kept.select(*feeds.PLAYS_FIELDS, event_date().alias("event_date"), DAY)


UPSERT_SCHEMA = StructType(feeds.CLEAN_PLAYS_SCHEMA.fields + [StructField("first_day", StringType())])


def clean_plays_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A cumulative plays table keyed by play_id: the latest delivery of each play, and the
    first day that carried it."""
    root = workspace.run_folder(spark, "clean_plays_upsert")
    merge_days(play_lines(spark, tables_dir), root)
    return cumulative_plays(spark, root)


def merge_days(lines: DataFrame, root: str) -> None:
    """Merge the clean rows of the drops in ``lines`` into the cumulative plays table in ``root``.

    The table keeps each day's changes in a folder of their own and merges them when it is read.
    So a day writes only its own rows, however large the table is, and merging it again, or
    after later ones, leaves the table as if all days had come once and in order."""
    clean = plays.clean_plays(lines).where(F.col("play_id").isNotNull())
    tables.replace_days(clean, root, plays.landing_days(lines))


def cumulative_plays(spark: SparkSession, root: str) -> DataFrame:
    """The cumulative plays table in ``root``, one row per play."""
    changes = tables.read_table(spark, root, feeds.CLEAN_PLAYS_SCHEMA)
    return merge.upsert_latest(spark.createDataFrame([], UPSERT_SCHEMA), changes, "play_id")


def _history_versions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return history(spark, tables_dir, name)


def plays_with_user_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean play with the user version valid when it was played."""
    return _plays_with_version(spark, tables_dir, "plays_with_user_version")


def _plays_with_version(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    clean = _clean(spark, tables_dir).select(
        DAY, "play_id", "user_id", "content_id", "played_at", "ms_played", "event_date"
    )
    dim = _history_versions(spark, tables_dir, name)
    return point_in_time_join(clean, dim, "user_id", "played_at", ["plan_tier", "country"])


def daily_listening_by_plan_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily plays, duration and listeners per plan tier and country as they were
    when each play happened."""
    j = _plays_with_version(spark, tables_dir, "daily_listening_by_plan_country")
    return j.where(F.col("event_date").isNotNull()).groupBy("event_date", "plan_tier", "country").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("ms_played").cast("bigint").alias("ms_played_total"),
        F.count_distinct("user_id").alias("listeners"),
    )


def untracked_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose email in the latest extract differs from the stored current one."""
    lines = user_lines(spark, tables_dir)
    last = lines.agg(F.max(DAY)).first()[0]
    latest = users.snapshots(lines.where(F.col(DAY) == F.lit(last))).select(
        "user_id", F.col("email").alias("latest_email")
    )
    cur = _history_versions(spark, tables_dir, "untracked_attribute_drift").where(F.col("is_current"))
    j = cur.select("user_id", F.col("email").alias("stored_email")).join(latest, "user_id")
    return j.where(~F.col("stored_email").eqNullSafe(F.col("latest_email")))


def dimension_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the stored dimension without exactly one current version, or with
    gaps, overlaps, inverted or empty intervals, or flags that contradict the end."""
    d = user_dimension(spark, tables_dir)
    w = Window.partitionBy("user_id").orderBy(
        F.col("valid_from").asc_nulls_first(), F.col("is_current").asc_nulls_first(), F.col("valid_to").asc_nulls_last()
    )
    nxt = F.lead("valid_from").over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    marked = d.withColumns({"__next": nxt, "__last": is_last})
    broken = F.when(F.col("__last"), F.col("valid_to").isNotNull()).otherwise(
        ~F.col("valid_to").eqNullSafe(F.col("__next"))
    )
    agg = marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("current_versions"),
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("inverted"),
        F.count_if(F.col("valid_to") == F.col("valid_from")).alias("empty"),
        F.count_if(broken).alias("broken_links"),
        F.count_if(~F.col("is_current").eqNullSafe(F.col("valid_to").isNull())).alias("flag_mismatch"),
    )
    return agg.where(
        (F.col("current_versions") != 1)
        | (F.col("inverted") > 0)
        | (F.col("empty") > 0)
        | (F.col("broken_links") > 0)
        | (F.col("flag_mismatch") > 0)
    )


def users_absent_from_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per users drop after the first, the known users missing from its valid
    snapshot, with the last drop that held them and whether the drop quarantined them.

    Absences are generated from the gaps between a user's consecutive appearances, so
    the work is proportional to the answer, not to users times drops."""
    lines = user_lines(spark, tables_dir)
    typed = users.typed_users(lines)
    snaps = users.snapshot_from_typed(typed).select(DAY, "user_id")
    drops = lines.select(DAY).distinct()
    drops = drops.withColumn("idx", F.row_number().over(Window.orderBy(DAY)))
    n_drops = drops.agg(F.max("idx")).scalar()
    seen = snaps.join(drops, DAY).select("user_id", "idx")
    stored = user_dimension(spark, tables_dir).select("user_id").distinct().withColumn("idx", F.lit(0))
    marks = seen.unionByName(stored)
    w = Window.partitionBy("user_id").orderBy("idx")
    gaps = marks.withColumn("__next", F.coalesce(F.lead("idx").over(w), n_drops + 1))
    lo = F.greatest(F.col("idx") + 1, F.lit(2))
    hi = F.col("__next") - 1
    absent = gaps.where(lo <= hi).select(
        "user_id",
        F.col("idx").alias("__seen_idx"),
        F.explode(F.sequence(lo, hi)).alias("__idx"),
    )
    named = absent.join(drops.select(F.col("idx").alias("__idx"), DAY), "__idx").join(
        drops.select(F.col("idx").alias("__seen_idx"), F.col(DAY).alias("last_seen")),
        "__seen_idx",
        "left",
    )
    quarantined = users.rejects_from_typed(typed).where(F.col("user_id").isNotNull()).select(
        DAY, "user_id", F.lit(True).alias("quarantined")
    ).distinct()
    out = named.join(quarantined, [DAY, "user_id"], "left")
    return out.select(DAY, "user_id", "last_seen", F.coalesce("quarantined", F.lit(False)).alias("quarantined"))


# DuckDB statements of what the jobs above return, over the same tables.
_F = ", ".join(feeds.PLAYS_FIELDS)

USER_PLAY_TOTALS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT user_id, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played_total,
       count(DISTINCT content_id) AS tracks, min(played_at) AS first_played,
       max(played_at) AS last_played, count(DISTINCT event_date) AS active_days
FROM clean_plays GROUP BY user_id"""

TOP_TEN_CONTENT_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES},
per AS (
  SELECT event_date, content_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM clean_plays WHERE event_date IS NOT NULL AND content_id IS NOT NULL GROUP BY 1, 2
)
SELECT event_date, CAST(rank AS INTEGER) AS rank, content_id, plays, listeners FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY plays DESC, content_id ASC) AS rank FROM per
) WHERE rank <= 10"""

RESTATEMENTS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES},
pairs AS (
  SELECT event_date, snapshot_date, count(*) AS plays_arrived
  FROM clean_plays WHERE event_date IS NOT NULL GROUP BY 1, 2
)
SELECT event_date, snapshot_date, plays_arrived,
       CAST(sum(plays_arrived) OVER (PARTITION BY event_date ORDER BY snapshot_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS plays_known
FROM pairs"""

LATEST_PLAYS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT {_F}, CAST(played_at AS DATE) AS event_date, snapshot_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY play_id
    ORDER BY created_at DESC NULLS LAST, snapshot_date DESC,
             {", ".join(f"{c} DESC NULLS LAST" for c in feeds.PLAYS_FIELDS if c != "play_id")}) AS pick
  FROM typed_plays_checked WHERE valid AND play_id IS NOT NULL
) WHERE pick = 1"""

DIMENSION_DEFECTS_SQL = """WITH marked AS (
  SELECT *, lead(valid_from) OVER w AS next_from, lead(1) OVER w IS NULL AS is_last
  FROM user_dimension
  WINDOW w AS (PARTITION BY user_id ORDER BY valid_from ASC NULLS FIRST, is_current ASC NULLS FIRST,
               valid_to ASC NULLS LAST)
), counted AS (
  SELECT user_id, count(*) AS versions,
         count(*) FILTER (WHERE is_current) AS current_versions,
         count(*) FILTER (WHERE valid_to < valid_from) AS inverted,
         count(*) FILTER (WHERE valid_to = valid_from) AS empty,
         count(*) FILTER (WHERE CASE WHEN is_last THEN valid_to IS NOT NULL
                                     ELSE valid_to IS DISTINCT FROM next_from END) AS broken_links,
         count(*) FILTER (WHERE is_current IS DISTINCT FROM (valid_to IS NULL)) AS flag_mismatch
  FROM marked GROUP BY user_id
)
SELECT * FROM counted
WHERE current_versions <> 1 OR inverted > 0 OR empty > 0 OR broken_links > 0 OR flag_mismatch > 0"""

ABSENT_USERS_SQL = f"""WITH {landing_sql.USERS_SNAPSHOT_CTES},
drops AS (SELECT DISTINCT snapshot_date FROM user_lines),
snap AS (SELECT DISTINCT snapshot_date, user_id FROM users_snapshot),
sightings AS (
  SELECT user_id, snapshot_date AS seen_day FROM snap
  UNION ALL SELECT DISTINCT user_id, CAST(NULL AS VARCHAR) FROM user_dimension
),
known AS (
  SELECT d.snapshot_date, s.user_id, max(s.seen_day) AS last_seen
  FROM drops d JOIN sightings s ON s.seen_day IS NULL OR s.seen_day < d.snapshot_date
  WHERE d.snapshot_date > (SELECT min(snapshot_date) FROM drops)
  GROUP BY 1, 2
)
SELECT k.snapshot_date, k.user_id, k.last_seen,
       EXISTS (SELECT 1 FROM typed_users_checked r WHERE NOT r.valid
               AND r.snapshot_date = k.snapshot_date AND r.user_id = k.user_id) AS quarantined
FROM known k
WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.snapshot_date = k.snapshot_date AND s.user_id = k.user_id)"""

CUMULATIVE_PLAYS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT {_F}, event_date, snapshot_date, first_day FROM (
  SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY snapshot_date DESC) AS pick,
         min(snapshot_date) OVER (PARTITION BY play_id) AS first_day
  FROM clean_plays WHERE play_id IS NOT NULL
) WHERE pick = 1"""
