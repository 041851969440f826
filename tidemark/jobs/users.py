"""Jobs of the users feed: typing, validation, snapshots and type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import feeds, workspace
from tidemark.functions.rules import USERS_REQUIRED, dimension_rule
from tidemark.functions.time import conform as time_conform
from tidemark.functions.time import utc_date
from tidemark.jobs import LANDING_ROOT, landing_sql, user_dimension, user_lines
from tidemark.operators import scd2
from tidemark.plans import users
from tidemark.sources import tables
from tidemark.sources.dimension_store import DimensionStore, read_or_empty as read_dim_or_empty

DAY = "snapshot_date"
FIRST_DAY = "2026-03-01"
SNAPSHOT_DAY = "2026-03-02"
REPLAY_DAY = "2026-03-03"


def _tables(spark: SparkSession, name: str) -> users.UserTables:
    return users.UserTables(spark, workspace.run_folder(spark, name))


def effective_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed users row with its effective change time."""
    typed = users.typed_users(user_lines(spark, tables_dir))
    return users.with_effective_time(typed).select(*feeds.USERS_FIELDS, DAY, "effective_at")


def dimension_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per users drop: rows passing the required-field rule, and NULLs per field."""
    typed = users.typed_users(user_lines(spark, tables_dir))
    ok = F.coalesce(dimension_rule(), F.lit(False))
    return typed.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(ok).alias("valid_rows"),
        F.count_if(~ok).alias("invalid_rows"),
        *[F.count_if(F.col(c).isNull()).alias("null_" + c) for c in USERS_REQUIRED],
    )


def users_raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-form raw users table after landing every extract, read back."""
    lines = user_lines(spark, tables_dir)
    t = _tables(spark, "users_raw_landing")
    tables.replace_days(users.raw_rows(lines, LANDING_ROOT), t.raw_root, users.drop_days(lines))
    return t.read_raw()


def users_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users reject table after loading every extract, read back."""
    lines = user_lines(spark, tables_dir)
    t = _tables(spark, "users_quarantine")
    days = users.drop_days(lines)
    tables.replace_days(users.raw_rows(lines, LANDING_ROOT), t.raw_root, days)
    stored = tables.read_table(spark, t.raw_root, users.RAW_STORED_SCHEMA)
    tables.replace_days(users.rejects_from_typed(users.type_users(stored)), t.reject_root, days)
    return t.read_rejects()


def read_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimension read back with its declared columns; a location never
    written reads as an empty dimension with the same schema."""
    root = workspace.run_folder(spark, "read_or_empty")
    store = DimensionStore(spark, root, feeds.DIMENSION_SCHEMA)
    store.write(user_dimension(spark, tables_dir), tag="base")
    return read_dim_or_empty(spark, store.latest_path(), feeds.DIMENSION_SCHEMA)


def _stored_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.conform(user_dimension(spark, tables_dir))


def _snapshot(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    lines = user_lines(spark, tables_dir).where(F.col(DAY) == F.lit(day))
    return users.snapshots(lines)


def scd2_current_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version once, labelled 'current' or 'history'."""
    return scd2.label_sides(time_conform(user_dimension(spark, tables_dir), feeds.DIMENSION_SCHEMA))


def scd2_change_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot users of 2026-03-02 labelled new, changed or unchanged."""
    labeled = scd2.change_detect(_snapshot(spark, tables_dir, SNAPSHOT_DAY), _stored_dimension(spark, tables_dir))
    return labeled.select(
        "user_id", "label", "plan_tier", "country", "current_plan_tier", "current_country"
    )


def scd2_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions opened by the 2026-03-02 snapshot for new and changed users."""
    labeled = scd2.change_detect(_snapshot(spark, tables_dir, SNAPSHOT_DAY), _stored_dimension(spark, tables_dir))
    return scd2.open_versions(labeled, SNAPSHOT_DAY)


def scd2_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored current versions, as stored, of users whose tracked values held."""
    dim = _stored_dimension(spark, tables_dir)
    labeled = scd2.change_detect(_snapshot(spark, tables_dir, SNAPSHOT_DAY), dim)
    return scd2.unchanged_versions(labeled, dim).select(*[f.name for f in feeds.DIMENSION_SCHEMA.fields])


def scd2_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored versions plus the opened ones, before end times are recomputed."""
    dim = _stored_dimension(spark, tables_dir)
    return scd2.union_versions(dim, scd2_open(spark, tables_dir))


def scd2_rechain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End times and flags of the union recomputed from the version order."""
    return scd2.rechain(scd2_union(spark, tables_dir))


def scd2_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dimension after applying the 2026-03-02 snapshot."""
    return scd2.apply_snapshot(
        _stored_dimension(spark, tables_dir), _snapshot(spark, tables_dir, SNAPSHOT_DAY), SNAPSHOT_DAY
    )


def scd2_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored current versions that the 2026-03-02 snapshot closes."""
    return scd2.closed_by_snapshot(
        _stored_dimension(spark, tables_dir), _snapshot(spark, tables_dir, SNAPSHOT_DAY), SNAPSHOT_DAY
    )


def users_day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily users job for the first extract over the stored dimension."""
    t = _tables(spark, "users_day_load")
    users.seed_dimension(t, user_dimension(spark, tables_dir))
    return users.load_day(t, user_lines(spark, tables_dir), FIRST_DAY, LANDING_ROOT)


def dimension_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dimension, then replace it with the first day's load computed from it;
    the new version goes to a new location, never over the one being read."""
    return users_day_load(spark, tables_dir)


def history(spark: SparkSession, tables_dir: str, name: str = "users_history") -> DataFrame:
    """The stored dimension with every users extract folded in, in day order."""
    t = _tables(spark, name)
    users.seed_dimension(t, user_dimension(spark, tables_dir))
    return users.build_history(t, user_lines(spark, tables_dir), LANDING_ROOT)


def users_history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir, "users_history_build")


def scd2_replay_older_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full history with the 2026-03-03 extract applied once more."""
    t = _tables(spark, "scd2_replay_older_day")
    lines = user_lines(spark, tables_dir)
    users.seed_dimension(t, user_dimension(spark, tables_dir))
    users.build_history(t, lines, LANDING_ROOT)
    snap = users.snapshots(lines.where(F.col(DAY) == F.lit(REPLAY_DAY)))
    t.store.write(scd2.apply_snapshot(t.store.read(), snap, REPLAY_DAY), tag="replay")
    return t.store.read()


def history_rebuild_out_of_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver 03-01, 03-03, 03-02, then the rest; the late 03-02 forces a rebuild
    from the base dimension and every landed raw day."""
    t = _tables(spark, "history_rebuild_out_of_order")
    lines = user_lines(spark, tables_dir)
    base = user_dimension(spark, tables_dir)
    users.seed_dimension(t, base)
    days = users.drop_days(lines)
    head = [d for d in ("2026-03-01", "2026-03-03", "2026-03-02") if d in days]
    order = head + [d for d in days if d not in head]
    for day in order:
        users.deliver_day(t, lines, day, LANDING_ROOT, base)
    return t.store.read()


def user_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current attributes of every known user after all extracts."""
    h = history(spark, tables_dir, "user_current_view")
    return h.where(F.col("is_current")).select(*feeds.USERS_FIELDS, "valid_from")


def user_history_as_of(spark: SparkSession, tables_dir: str, instant: str = "2026-03-10T00:00:00Z") -> DataFrame:
    """The version of each user valid at ``instant``; empty intervals never match."""
    h = history(spark, tables_dir, "user_history_as_of")
    t = F.lit(instant).cast("timestamp")
    return h.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    ).select("user_id", "email", "country", "plan_tier", "valid_from", "valid_to")


def tracked_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that has a predecessor: what it changed, from what, to what."""
    return scd2_change_log(history(spark, tables_dir, "tracked_change_log"))


def scd2_change_log(dim: DataFrame) -> DataFrame:
    w = scd2.version_window()
    prev = {c: F.lag(c).over(w) for c in ("plan_tier", "country")}
    return (
        dim.withColumn("__n", F.row_number().over(w))
        .withColumn("old_plan_tier", prev["plan_tier"])
        .withColumn("old_country", prev["country"])
        .where(F.col("__n") > 1)
        .select(
            "user_id",
            F.col("valid_from").alias("changed_at"),
            "opened_on",
            "old_plan_tier",
            F.col("plan_tier").alias("new_plan_tier"),
            "old_country",
            F.col("country").alias("new_country"),
        )
    )


def plan_tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of tier transitions over all user history."""
    log = tracked_change_log(spark, tables_dir)
    moved = log.where(~F.col("old_plan_tier").eqNullSafe(F.col("new_plan_tier")))
    return moved.groupBy(
        F.date_format(utc_date(F.col("changed_at")), "yyyy-MM").alias("month"), "old_plan_tier", "new_plan_tier"
    ).agg(F.count(F.lit(1)).alias("transitions"))


def user_base_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each plan tier and country on every day up to the last extract, with those who
    joined and left the group."""
    last = user_lines(spark, tables_dir).agg(F.max(DAY)).first()[0]
    return group_sizes_by_day(history(spark, tables_dir, "user_base_by_day"), ["plan_tier", "country"], last)


def group_sizes_by_day(dim: DataFrame, group: list[str], last_day: str) -> DataFrame:
    """Per day and ``group``: ``users`` whose version at the day's end has these values, and how many
    of them ``users_joined`` since the day before or ``users_left``.

    Each version is turned into the first day it counts and the day after its last. Only these
    changes are added up, and each sum then holds until the group's next change."""
    end = F.to_date(F.lit(last_day))
    first, after = utc_date(F.col("valid_from")), F.coalesce(utc_date(F.col("valid_to")), F.date_add(end, 1))
    spans = dim.select("user_id", *group, first.alias("first"), F.least(after, F.date_add(end, 1)).alias("after")).where("first < after")
    w = Window.partitionBy("user_id", *group).orderBy("first")
    # a user whose next version has the same values neither leaves nor joins
    joins = (~F.lag("after").over(w).eqNullSafe(F.col("first"))).cast("int")
    leaves = (~F.lead("first").over(w).eqNullSafe(F.col("after"))).cast("int")
    spans = spans.withColumns({"joins": joins, "leaves": leaves})
    change = lambda day, joined, left: F.struct(F.col(day).alias("day"), joined.alias("joined"), left.alias("left"))
    changes = spans.select(*group, F.inline(F.array(change("first", F.col("joins"), F.lit(0)), change("after", F.lit(0), F.col("leaves")))))
    sums = changes.groupBy("day", *group).agg(F.sum("joined").alias("joined"), F.sum("left").alias("left"))
    along = Window.partitionBy(*group).orderBy("day")
    users_then = F.sum(F.col("joined") - F.col("left")).over(along.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.date_sub(F.lead("day").over(along), 1), end)
    held = sums.withColumns({"users": users_then, "until": until}).where(F.col("day") <= end)
    days = held.select("*", F.explode(F.sequence("day", "until")).alias("on"))
    only_then = lambda c: F.when(F.col("on") == F.col("day"), F.col(c)).otherwise(F.lit(0)).cast("long")
    out = days.select(F.col("on"), *group, "users", only_then("joined").alias("users_joined"), only_then("left").alias("users_left"))
    return out.withColumnRenamed("on", "day").where("users > 0 or users_joined > 0 or users_left > 0")


# DuckDB statements of what the jobs above return, over the same tables.
_U = "user_id, email, country, plan_tier, created_at, updated_at"
_DIM = _U + ", valid_from, valid_to, is_current"

EFFECTIVE_TIMES_SQL = f"""WITH {landing_sql.USERS_SNAPSHOT_CTES}
SELECT {_U}, snapshot_date, coalesce(updated_at, created_at) AS effective_at FROM typed_users"""

DIMENSION_RULE_COUNTS_SQL = f"""WITH {landing_sql.USERS_SNAPSHOT_CTES}
SELECT snapshot_date,
       count(*) AS total_rows,
       count(*) FILTER (WHERE valid) AS valid_rows,
       count(*) FILTER (WHERE NOT valid) AS invalid_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE country IS NULL) AS null_country,
       count(*) FILTER (WHERE plan_tier IS NULL) AS null_plan_tier,
       count(*) FILTER (WHERE created_at IS NULL) AS null_created_at
FROM typed_users_checked GROUP BY snapshot_date"""

USERS_REJECTS_SQL = f"""WITH {landing_sql.USERS_SNAPSHOT_CTES}
SELECT {_U}, _corrupted, snapshot_date FROM typed_users_checked WHERE NOT valid"""

STORED_DIMENSION_SQL = f"SELECT {_DIM} FROM user_dimension"

DIMENSION_SIDES_SQL = f"""SELECT {_DIM},
       CASE WHEN is_current THEN 'current' ELSE 'history' END AS side
FROM user_dimension"""

_APPLY_0302 = "WITH " + landing_sql.USERS_SNAPSHOT_CTES + landing_sql.scd2_apply_ctes(SNAPSHOT_DAY)

SNAPSHOT_LABELS_SQL = _APPLY_0302 + """
SELECT user_id, label, plan_tier, country, current_plan_tier, current_country FROM labeled"""

OPENED_VERSIONS_SQL = _APPLY_0302 + f"""
SELECT {_DIM}, opened_on FROM opened"""

UNCHANGED_VERSIONS_SQL = _APPLY_0302 + f"""
SELECT {", ".join("c." + c for c in _DIM.split(", "))}
FROM labeled l JOIN current_versions c ON l.user_id = c.user_id
WHERE l.label = 'unchanged'"""

UNIONED_VERSIONS_SQL = _APPLY_0302 + f"""
SELECT {_DIM}, opened_on FROM stored
UNION ALL
SELECT {_DIM}, opened_on FROM opened"""

RECHAINED_VERSIONS_SQL = _APPLY_0302 + f""",
unioned AS (
  SELECT {_DIM}, opened_on FROM stored UNION ALL SELECT {_DIM}, opened_on FROM opened
)
SELECT {_U}, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, opened_on
FROM unioned
WINDOW w AS (PARTITION BY user_id
             ORDER BY valid_from ASC NULLS FIRST, opened_on ASC NULLS FIRST, is_current ASC NULLS FIRST,
                      valid_to ASC NULLS LAST,
                      {landing_sql.VERSION_TIES_ASC})"""

APPLIED_SNAPSHOT_SQL = landing_sql.scd2_applied_sql(SNAPSHOT_DAY)

CLOSED_VERSIONS_SQL = _APPLY_0302 + f"""
SELECT {_DIM}, opened_on FROM applied WHERE NOT opened AND was_current AND NOT is_current"""

FIRST_DROP_APPLIED_SQL = landing_sql.scd2_applied_sql(FIRST_DAY)
