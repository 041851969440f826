"""What listeners do over time: sessions, activity, retention, devices and what to play next."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import feeds, workspace
from tidemark.jobs import landing_sql, play_lines
from tidemark.jobs.analytics import LATEST_PLAYS_SQL, plays_latest_across_days
from tidemark.jobs.users import history
from tidemark.operators import scd2
from tidemark.operators.asof import point_in_time_join
from tidemark.operators.dedup import dedup_latest
from tidemark.operators.running import with_running_total
from tidemark.operators.sessions import with_session_start
from tidemark.plans import plays

DAY = "snapshot_date"
PAUSE_SECONDS = 30 * 60
WINDOW_DAYS = (1, 7, 28)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays.clean_plays(play_lines(spark, tables_dir))


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's plays grouped into sessions, split where they pause for more than 30 minutes."""
    heard = plays_latest_across_days(spark, tables_dir).where("played_at is not null")
    heard = with_session_start(heard.select("user_id", "played_at", "content_id", "ms_played"), "user_id", "played_at", PAUSE_SECONDS)
    return heard.groupBy("user_id", "session_start").agg(
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("content_id").alias("tracks"),
        F.sum("ms_played").alias("ms_played_total"),
    )


def rolling_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners of the 1, 7 and 28 days that end with each event day, counted exactly.

    A day on which a user plays counts for the windows that end up to ``n - 1`` days later, or up
    to the user's next day if that is sooner. So each user is counted in at the first day of such a
    stretch and out after its last, and the sums of these changes over time are the listeners."""
    days = _clean(spark, tables_dir).where("event_date is not null").select("user_id", "event_date").distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    days = days.withColumn("next_day", following)
    leaves = [F.struct(F.least("next_day", F.date_add("event_date", n)).alias("day"), *[F.lit(-int(m == n)).alias(f"d{m}") for m in WINDOW_DAYS]) for n in WINDOW_DAYS]
    enters = F.struct(F.col("event_date").alias("day"), *[F.lit(1).alias(f"d{m}") for m in WINDOW_DAYS])
    changes = days.select(F.inline(F.array(enters, *leaves)), F.col("event_date").alias("from_day"))
    per_day = changes.groupBy("day").agg(*[F.sum(f"d{n}").alias(f"d{n}") for n in WINDOW_DAYS], F.max(F.col("day") == F.col("from_day")).alias("present"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # a row per calendar day
    counts = per_day.select("day", "present", *[F.sum(f"d{n}").over(so_far).alias(f"listeners_{n}d") for n in WINDOW_DAYS])
    return counts.where("present").select(F.col("day").alias("event_date"), *[f"listeners_{n}d" for n in WINDOW_DAYS])


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listeners of each starting week come back in the weeks after. Each user's active
    weeks are gathered as one small set."""
    heard = _clean(spark, tables_dir).where("event_date is not null")
    week = F.date_sub("event_date", F.weekday("event_date"))
    active = heard.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    cohort = F.array_min("weeks")
    later = F.explode(F.transform("weeks", lambda w: F.floor(F.datediff(w, F.array_min("weeks")) / 7).cast("int")))
    counts = active.select(cohort.alias("cohort_week"), later.alias("weeks_later")).groupBy("cohort_week", "weeks_later").agg(F.count(F.lit(1)).alias("active_users"))
    whole = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    counts = counts.withColumn("cohort_users", whole)
    return counts.select("cohort_week", "weeks_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def device_owner_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of devices: which account each belonged to, and when."""
    seen = _clean(spark, tables_dir).where("device_id is not null and created_at is not null")
    ties = [c for c in feeds.PLAYS_FIELDS if c not in ("device_id", "created_at")]
    last = dedup_latest(seen.select(*feeds.PLAYS_FIELDS, DAY), [DAY, "device_id"], ["created_at"], ties=ties)
    return scd2.history_of_snapshots(last, "device_id", ["user_id"], "created_at")


def simultaneous_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that played on several devices at the same moment, a sign of shared logins."""
    heard = plays_latest_across_days(spark, tables_dir)
    return devices_at_once(heard.where("played_at is not null and device_id is not null and ms_played > 0"))


def devices_at_once(heard: DataFrame) -> DataFrame:
    """Users with two or more devices in use at some instant: the most at once, when that was first
    so, and the seconds with two or more.

    A play runs from ``played_at`` for ``ms_played`` milliseconds; plays that overlap on one
    device count once. Starts and ends are summed up over time, first for each device, then,
    where a device comes into use or falls silent, for each user."""
    start, longest = F.unix_micros("played_at"), (1 << 63) - 1
    end = F.coalesce(F.try_add(start, F.try_multiply(F.col("ms_played"), F.lit(1000))), F.lit(longest))
    edges = F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))))
    plays_on = heard.select("user_id", "device_id", edges.alias("edge")).select("user_id", "device_id", "edge.*")
    plays_on = plays_on.groupBy("user_id", "device_id", "at").agg(F.sum("change").alias("change"))
    plays_on = with_running_total(plays_on, ["user_id", "device_id"], "at", "change")

    def crossing(least: int) -> Column:
        """1 where the total reaches ``least``, -1 where it falls below."""
        return (F.col("total") >= least).cast("int") - (F.col("total") - F.col("change") >= least).cast("int")

    devices_on = plays_on.withColumn("change", crossing(1)).where("change <> 0").groupBy("user_id", "at").agg(F.sum("change").alias("change"))
    devices_on = with_running_total(devices_on, ["user_id"], "at", "change")
    shared = F.sum(-crossing(2) * F.col("at").cast("decimal(20,0)"))
    users = devices_on.groupBy("user_id").agg(F.max(F.struct("total", (-F.col("at")).alias("sooner"))).alias("peak"), shared.alias("shared"))
    return users.where("peak.total >= 2").select(
        "user_id",
        F.col("peak.total").alias("peak_devices"),
        F.timestamp_micros(-F.col("peak.sooner")).alias("peak_at"),
        (F.col("shared").cast("double") / 1e6).alias("shared_seconds"),
    )


def listening_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paying listener's monthly fee, shared among the tracks they played."""
    heard = plays_latest_across_days(spark, tables_dir).where("event_date is not null and content_id is not null and ms_played > 0")
    heard = heard.select("user_id", "content_id", "played_at", "event_date", "ms_played")
    return payouts(point_in_time_join(heard, history(spark, tables_dir, "listening_payouts"), "user_id", "played_at", ["plan_tier"]))


def payouts(heard: DataFrame) -> DataFrame:
    """One unit for each user and month with plays on a paid tier, divided among the user's tracks by
    listening time. Plays without a tier, or on the free one, don't count."""
    paid = heard.where(F.lower(F.btrim("plan_tier", F.lit(" \t\n\r\f\v"))) != "free")
    month = F.date_format("event_date", "yyyy-MM").alias("month")
    tracks = paid.groupBy(month, "user_id", "content_id").agg(F.count(F.lit(1)).alias("plays"), F.sum(F.col("ms_played").cast("decimal(20,0)")).cast("double").alias("heard"))
    part = F.col("heard") / F.sum("heard").over(Window.partitionBy("month", "user_id"))
    return tracks.withColumn("part", part).groupBy("month", "content_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("part").alias("payout")
    )


def track_recommendations(spark: SparkSession, tables_dir: str, until: str = "2026-03-22", most: int = 10) -> DataFrame:
    """Ten tracks for every listener that they have not played yet, from all drops before ``until``."""
    history = _clean(spark, tables_dir).where((F.col(DAY) < until) & F.col("content_id").isNotNull())
    counts = history.groupBy("user_id", "content_id").agg(F.count(F.lit(1)).alias("plays"))
    return recommend(workspace.stored(counts, "track_recommendations"), most)


def recommend(counts: DataFrame, most: int = 10, tastes: int = 12, prior: float = 2000.0, buckets: int = 1 << 10, seed: int = 7) -> DataFrame:
    """The ``most`` best tracks for each user among those not played. ``counts`` has ``user_id``,
    ``content_id`` and ``plays``.

    Users are grouped by taste (k-means over hashed sets of tracks). A track's score for a taste is
    its share of that group's plays, drawn towards its share of all plays as if ``prior`` more plays
    had followed the latter; so small groups follow the general taste. A user who has played n
    tracks finds ten new ones among the first n + 10 of the group's list, so only these are looked
    up: the work grows with the plays, not with users times tracks.

    The joins are told how to run: Spark judges exploded rows by the little that they are made
    from, and would send all of them through the driver."""
    sets = counts.groupBy("user_id").agg(F.collect_set("content_id").alias("tracks"))
    hashed = Normalizer(inputCol="raw", outputCol="features").transform(HashingTF(numFeatures=buckets, binary=True, inputCol="tracks", outputCol="raw").transform(sets))
    if sets.isEmpty():
        return counts.sparkSession.createDataFrame([], "user_id string, rank int, content_id string, score double")
    model = KMeans(k=tastes, maxIter=8, seed=seed).fit(hashed)
    users = model.transform(hashed).select("user_id", F.col("prediction").alias("taste"), F.size("tracks").alias("n"))
    users = workspace.stored(users, "listener_tastes")

    overall = counts.groupBy("content_id").agg(F.sum("plays").alias("plays"))
    total = overall.agg(F.sum("plays")).first()[0]
    groups = counts.join(users.hint("merge"), "user_id").groupBy("taste", "content_id").agg(F.sum("plays").alias("own"))
    sizes = groups.groupBy("taste").agg(F.sum("own").alias("size"))
    # each track once for each of the few tastes
    every = overall.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(tastes - 1)))).join(F.broadcast(sizes), "taste")
    score = (F.coalesce("own", F.lit(0)) + prior * F.col("plays") / total) / (F.col("size") + prior)
    best = Window.partitionBy("taste").orderBy(F.desc("score"), "content_id")
    lists = every.join(groups, ["taste", "content_id"], "left").withColumn("score", score)
    lists = workspace.stored(lists.select("taste", "content_id", "score", F.row_number().over(best).alias("place")), "taste_lists")

    looked_up = users.select("user_id", "taste", F.explode(F.sequence(F.lit(1), F.col("n") + most)).alias("place"))
    played = counts.select("user_id", "content_id").hint("merge")
    fresh = looked_up.hint("merge").join(lists, ["taste", "place"]).join(played, ["user_id", "content_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= most).select("user_id", "rank", "content_id", "score")


# DuckDB statements of what the jobs above return, over the same tables.
LISTENING_SESSIONS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY created_at DESC NULLS LAST, snapshot_date DESC,
      user_id DESC NULLS LAST, content_id DESC NULLS LAST, device_id DESC NULLS LAST, played_at DESC NULLS LAST,
      updated_at DESC NULLS LAST, ms_played DESC NULLS LAST) AS pick
    FROM typed_plays_checked WHERE valid AND play_id IS NOT NULL
  ) WHERE pick = 1 AND played_at IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN played_at - lag(played_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM latest WINDOW w AS (PARTITION BY user_id ORDER BY played_at, play_id)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY played_at, play_id) AS nth FROM marked)
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
       count(DISTINCT content_id) AS tracks, CAST(sum(ms_played) AS BIGINT) AS ms_played_total
FROM numbered GROUP BY user_id, nth"""

ROLLING_LISTENERS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES},
heard AS (SELECT DISTINCT user_id, event_date FROM clean_plays WHERE event_date IS NOT NULL),
days AS (SELECT DISTINCT event_date FROM heard)
SELECT d.event_date,
       count(DISTINCT h.user_id) FILTER (WHERE h.event_date = d.event_date) AS listeners_1d,
       count(DISTINCT h.user_id) FILTER (WHERE h.event_date > d.event_date - 7) AS listeners_7d,
       count(DISTINCT h.user_id) AS listeners_28d
FROM days d JOIN heard h ON h.event_date <= d.event_date AND h.event_date > d.event_date - 28
GROUP BY d.event_date"""

WEEKLY_RETENTION_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES},
weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM clean_plays WHERE event_date IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week"""

SIMULTANEOUS_DEVICES_SQL = f"""WITH heard AS (
  SELECT user_id, device_id, epoch_us(played_at) AS starts, epoch_us(played_at) + ms_played * 1000 AS ends
  FROM ({LATEST_PLAYS_SQL}) WHERE played_at IS NOT NULL AND device_id IS NOT NULL AND ms_played > 0
),
edges AS (SELECT user_id, starts AS moment FROM heard UNION SELECT user_id, ends FROM heard),
spans AS (SELECT user_id, moment, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS next_moment FROM edges),
in_use AS (
  SELECT s.user_id, s.moment, s.next_moment - s.moment AS lasts, count(DISTINCT h.device_id) AS devices
  FROM spans s JOIN heard h ON h.user_id = s.user_id AND h.starts <= s.moment AND h.ends > s.moment GROUP BY ALL
)
SELECT user_id, max(devices) AS peak_devices, make_timestamp(CAST(arg_min(moment, (-devices, moment)) AS BIGINT)) AS peak_at,
       CAST(sum(lasts) FILTER (WHERE devices >= 2) AS DOUBLE) / 1e6 AS shared_seconds
FROM in_use GROUP BY user_id HAVING max(devices) >= 2"""
