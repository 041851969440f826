"""Data-quality reports over the landing feeds.

All reports are aggregations with map-side partial aggregation, so a hot key (one
account with a tenth of the plays, one day with most rejects) is combined inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import feeds, workspace
from tidemark.functions.casting import parse_integer_text, parse_timestamp_text
from tidemark.functions.rules import REJECT_REASONS, dimension_rule, event_failures, event_rule
from tidemark.jobs import landing_sql, play_lines, user_lines
from tidemark.operators.split import is_true
from tidemark.plans import plays, users
from tidemark.sources.lines import is_blank, parsed_objects

DAY = "snapshot_date"
FEEDS = {"plays": feeds.PLAYS_FIELDS, "users": feeds.USERS_FIELDS}


def _lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return play_lines(spark, tables_dir) if feed == "plays" else user_lines(spark, tables_dir)


def line_status(lines: DataFrame, fields) -> DataFrame:
    """Each line with flags ``blank`` and ``broken`` (non-blank, not a JSON object or
    array of objects)."""
    blank = is_blank(F.col("line"))
    return lines.withColumns(
        {"blank": blank, "broken": ~blank & parsed_objects(F.col("line"), fields).isNull()}
    )


def corrupt_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken landing line of both feeds, located by drop, file and line."""
    out = None
    for feed, fields in FEEDS.items():
        st = line_status(_lines(spark, tables_dir, feed), fields).where(F.col("broken"))
        part = st.select(
            F.lit(feed).alias("feed"),
            DAY,
            "file_name",
            "line_no",
            "line",
            F.char_length("line").cast("int").alias("chars"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def drop_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and drop day: lines received, empty and broken lines, rows parsed,
    rejected, kept and dropped as duplicates, and (plays) late rows. Each feed is parsed
    once; its typed rows are stored and every count but that of the lines comes from them."""
    parts = []
    for feed in FEEDS:
        lines = _lines(spark, tables_dir, feed)
        received = lines.groupBy(DAY).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(is_blank(F.col("line"))).alias("empty_lines")
        )
        if feed == "plays":
            typed = workspace.stored(plays.type_plays(plays.parse_plays(lines)), "typed_plays")
            rule, kept = is_true(event_rule()), plays.clean_from_typed(typed)
            late = F.count_if(plays.is_late())
        else:
            typed = workspace.stored(users.type_users(users.parse_users(lines)), "typed_users")
            rule, kept = is_true(dimension_rule()), users.snapshot_from_typed(typed)
            late = F.lit(None).cast("bigint")
        parsed = typed.groupBy(DAY).agg(
            F.count(F.lit(1)).alias("parsed_rows"),
            F.count_if(~rule).alias("rejected_rows"),
            F.count_if(F.col("_corrupted").isNotNull()).alias("broken_lines"),
        )
        kept = kept.groupBy(DAY).agg(F.count(F.lit(1)).alias("kept_rows"), late.alias("late_rows"))
        counted = ["broken_lines", "parsed_rows", "rejected_rows", "kept_rows"] + ["late_rows"] * (feed == "plays")
        rep = received.join(parsed, DAY, "left").join(kept, DAY, "left").fillna(0, counted)
        parts.append(
            rep.withColumns(
                {"feed": F.lit(feed), "duplicates_dropped": F.col("parsed_rows") - F.col("rejected_rows") - F.col("kept_rows")}
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        "feed", DAY, "lines", "empty_lines", "broken_lines", "parsed_rows", "rejected_rows",
        "kept_rows", "duplicates_dropped", "late_rows",
    )


def _object_keys(lines: DataFrame, fields) -> DataFrame:
    """One row per JSON object of every non-broken line with its distinct top-level
    names; each element of an array line counts as one object."""
    ok = lines.where(~is_blank(F.col("line")) & parsed_objects(F.col("line"), fields).isNotNull())
    is_array = F.ltrim(F.col("line")).startswith("[")
    elems = F.when(is_array, F.from_json(F.col("line"), "array<string>")).otherwise(F.array(F.col("line")))
    objs = ok.select(DAY, F.explode(elems).alias("obj"))
    return objs.select(DAY, F.array_distinct(F.json_object_keys("obj")).alias("names"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and drop: every field name seen and every declared one, with how many
    objects carry it, whether it is declared, and case clashes with declared names."""
    parts = []
    for feed, fields in FEEDS.items():
        objs = _object_keys(_lines(spark, tables_dir, feed), fields)
        totals = objs.groupBy(DAY).agg(F.count(F.lit(1)).alias("objects_total"))
        seen = objs.select(DAY, F.explode("names").alias("field_name")).groupBy(DAY, "field_name").agg(
            F.count(F.lit(1)).alias("objects_with_field")
        )
        declared_names = F.array(*[F.lit(f) for f in fields])
        expected = totals.select(DAY, F.explode(declared_names).alias("field_name"), F.lit(0).cast("bigint").alias("objects_with_field"))
        names = seen.unionByName(expected).groupBy(DAY, "field_name").agg(
            F.max("objects_with_field").alias("objects_with_field")
        )
        lower_declared = F.array(*[F.lit(f.lower()) for f in fields])
        declared = F.array_contains(declared_names, F.col("field_name"))
        rep = names.join(totals, DAY, "inner").select(
            F.lit(feed).alias("feed"),
            DAY,
            "field_name",
            "objects_with_field",
            "objects_total",
            declared.alias("declared"),
            (~declared & F.array_contains(lower_declared, F.lower("field_name"))).alias("case_clash"),
        )
        parts.append(rep)
    return parts[0].unionByName(parts[1])


def _profile(parsed: DataFrame, feed: str, columns: dict[str, Column]) -> DataFrame:
    stacked = parsed.select(
        DAY,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text"), typed.isNull().alias("bad"))
                    for name, typed in columns.items()
                ]
            )
        ).alias("c"),
    )
    return stacked.groupBy(DAY, F.col("c.column_name").alias("column_name")).agg(
        F.count_if(F.col("c.text").isNotNull()).alias("present"),
        F.count_if(F.col("c.text").isNotNull() & F.col("c.bad")).alias("failed"),
    ).select(F.lit(feed).alias("feed"), DAY, "column_name", "present", "failed")


def cast_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, drop and typed column: present text values and how many failed to
    parse to the declared type."""
    p = plays.parse_plays(play_lines(spark, tables_dir), corrupt=False)
    u = users.parse_users(user_lines(spark, tables_dir), corrupt=False)
    ts = ("played_at", "created_at", "updated_at")
    pp = _profile(
        p,
        "plays",
        {**{c: parse_timestamp_text(F.col(c)) for c in ts}, "ms_played": parse_integer_text(F.col("ms_played"))},
    )
    uu = _profile(u, "users", {c: parse_timestamp_text(F.col(c)) for c in ("created_at", "updated_at")})
    return pp.unionByName(uu)


def hot_key_report(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Values of user_id, content_id and device_id holding at least ``share`` of all
    parsed plays rows. Rows are parsed and counted once, with partial aggregation; the
    total is the sum of one column's stored counts, so no group is collected into one task."""
    parsed = plays.parse_plays(play_lines(spark, tables_dir), corrupt=False)
    cols = ("user_id", "content_id", "device_id")
    stacked = parsed.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = workspace.stored(stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")), "key_counts")
    total = counts.where(F.col("column_name") == cols[0]).agg(F.sum("rows")).scalar()
    return counts.where(F.col("value").isNotNull() & (F.col("rows") >= F.lit(share) * total)).select(
        "column_name", "value", "rows", (F.col("rows") / total).cast("double").alias("share")
    )


def play_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """play_ids delivered more than once among valid typed plays, with the number of
    distinct versions and drop days carrying them."""
    typed = plays.type_plays(plays.parse_plays(play_lines(spark, tables_dir)), keep=(DAY,))
    valid = plays.valid_plays(typed).where(F.col("play_id").isNotNull())
    others = [c for c in feeds.PLAYS_FIELDS if c != "play_id"]
    agg = valid.groupBy("play_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*others)).alias("versions"),
        F.count_distinct(DAY).alias("days"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )
    return agg.where(F.col("rows") > 1)


def rejects_with_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected plays with every rule they failed and the duration text as read."""
    return _rejects_with_reasons(play_lines(spark, tables_dir), position=False)


def plays_rejects_by_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop and rule: plays rejected by it, and the change against the previous drop. Rules that
    no row failed show 0."""
    lines = play_lines(spark, tables_dir)
    failed = _rejects_with_reasons(lines, position=False).select(DAY, F.explode("reasons").alias("reason"))
    counts = failed.groupBy(DAY, "reason").agg(F.count(F.lit(1)).alias("n"))
    every = lines.select(DAY).distinct().withColumn("reason", F.explode(F.array(*map(F.lit, REJECT_REASONS))))
    rows = every.join(counts, [DAY, "reason"], "left").withColumn("rejected_rows", F.coalesce("n", F.lit(0)))
    before = F.lag("rejected_rows").over(Window.partitionBy("reason").orderBy(DAY))
    rows = rows.select(DAY, "reason", "rejected_rows", before.alias("previous_rows"))
    return rows.withColumn("change", F.col("rejected_rows") - F.col("previous_rows"))


def _rejects_with_reasons(lines: DataFrame, position: bool) -> DataFrame:
    parsed = plays.parse_plays(lines, position=position).withColumn("ms_played_text", F.col("ms_played"))
    keep = (DAY, "_corrupted", "ms_played_text") + (("file_name", "line_no", "element") if position else ())
    typed = plays.type_plays(parsed, keep=keep)
    rejected = typed.where(~is_true(event_rule()))
    cols = [DAY, "play_id", "user_id", "ms_played", "ms_played_text", "_corrupted"]
    if position:
        cols += ["file_name", "line_no", "element"]
    return rejected.select(*cols, event_failures().alias("reasons"))


def reject_review_sample(
    spark: SparkSession, tables_dir: str, per_group: int = 20, seed: int = 17
) -> DataFrame:
    """Up to ``per_group`` rejected plays per drop day and first reason, chosen
    uniformly at random; the same seed gives the same rows.

    Each row's draw is a hash of the seed and its position (file, line, element), so the
    choice does not depend on partitioning, and ``row_number() <= n`` lets Spark keep only
    the best ``n`` rows per group inside each task before the shuffle."""
    rej = _rejects_with_reasons(play_lines(spark, tables_dir), position=True)
    rej = rej.withColumn("reason", F.col("reasons")[0])
    draw = F.xxhash64(F.lit(seed), DAY, "file_name", "line_no", "element")
    w = Window.partitionBy(DAY, "reason").orderBy(draw, "file_name", "line_no", "element")
    picked = rej.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= per_group)
    return picked.select(DAY, "reason", "play_id", "user_id", "ms_played_text", "_corrupted")


def drop_volume_anomaly(
    spark: SparkSession, tables_dir: str, lookback: int = 7, threshold: float = 3.0, min_history: int = 3
) -> DataFrame:
    """Flag drops whose line count or reject share departs from the previous
    ``lookback`` drops of the same feed by more than ``threshold`` standard deviations
    (a robust floor keeps a perfectly steady history from flagging noise)."""
    q = drop_quality_report(spark, tables_dir).withColumn(
        "reject_share",
        F.when(F.col("parsed_rows") > 0, F.col("rejected_rows") / F.col("parsed_rows")).otherwise(F.lit(0.0)),
    )
    w = Window.partitionBy("feed").orderBy(DAY).rowsBetween(-lookback, -1)
    stats = q.withColumns(
        {
            "history_drops": F.count(F.lit(1)).over(w),
            "expected_lines": F.avg("lines").over(w),
            "sd_lines": F.stddev_samp("lines").over(w),
            "expected_reject_share": F.avg("reject_share").over(w),
            "sd_reject_share": F.stddev_samp("reject_share").over(w),
        }
    )
    sd_l = F.greatest(F.coalesce("sd_lines", F.lit(0.0)), F.col("expected_lines") * 0.02, F.lit(1.0))
    sd_r = F.greatest(F.coalesce("sd_reject_share", F.lit(0.0)), F.lit(0.005))
    scored = stats.withColumns(
        {
            "volume_z": (F.col("lines") - F.col("expected_lines")) / sd_l,
            "reject_z": (F.col("reject_share") - F.col("expected_reject_share")) / sd_r,
        }
    )
    enough = F.col("history_drops") >= min_history
    flag = enough & ((F.abs("volume_z") > threshold) | (F.abs("reject_z") > threshold))
    return scored.select(
        "feed",
        DAY,
        "lines",
        "parsed_rows",
        "rejected_rows",
        "reject_share",
        "history_drops",
        "expected_lines",
        "expected_reject_share",
        F.when(enough, F.col("volume_z")).alias("volume_z"),
        F.when(enough, F.col("reject_z")).alias("reject_z"),
        F.coalesce(flag, F.lit(False)).alias("is_anomaly"),
    )


# DuckDB statements of what the reports above return, over the same tables.
_F = ", ".join(feeds.PLAYS_FIELDS)
_PLAYS_AND_USERS = "WITH " + landing_sql.CLEAN_PLAYS_CTES + ",\n" + landing_sql.USERS_SNAPSHOT_CTES

BROKEN_LINES_SQL = _PLAYS_AND_USERS + """
SELECT 'plays' AS feed, snapshot_date, file_name, line_no, line, CAST(length(line) AS INTEGER) AS chars
FROM plays_kinds WHERE broken
UNION ALL
SELECT 'users' AS feed, snapshot_date, file_name, line_no, line, CAST(length(line) AS INTEGER) AS chars
FROM users_kinds WHERE broken"""


def _drop_quality(feed: str, lines: str, typed: str, kept: str, late: str | None) -> str:
    late_join = (
        f"LEFT JOIN (SELECT snapshot_date, count(*) AS late_rows FROM {late} GROUP BY 1) lt USING (snapshot_date)"
        if late
        else ""
    )
    late_col = "coalesce(lt.late_rows, 0)" if late else "CAST(NULL AS BIGINT)"
    return f"""SELECT '{feed}' AS feed, l.snapshot_date, l.lines, l.empty_lines,
       coalesce(b.broken_lines, 0) AS broken_lines,
       coalesce(p.parsed_rows, 0) AS parsed_rows,
       coalesce(p.rejected_rows, 0) AS rejected_rows,
       coalesce(k.kept_rows, 0) AS kept_rows,
       coalesce(p.parsed_rows, 0) - coalesce(p.rejected_rows, 0) - coalesce(k.kept_rows, 0) AS duplicates_dropped,
       {late_col} AS late_rows
FROM (SELECT snapshot_date, count(*) AS lines,
             count(*) FILTER (WHERE regexp_full_match(line, '\\s*')) AS empty_lines
      FROM {lines} GROUP BY 1) l
LEFT JOIN (SELECT snapshot_date, count(*) AS broken_lines FROM {feed}_kinds WHERE broken GROUP BY 1) b
  USING (snapshot_date)
LEFT JOIN (SELECT snapshot_date, count(*) AS parsed_rows, count(*) FILTER (WHERE NOT valid) AS rejected_rows
           FROM {typed} GROUP BY 1) p USING (snapshot_date)
LEFT JOIN (SELECT snapshot_date, count(*) AS kept_rows FROM {kept} GROUP BY 1) k USING (snapshot_date)
{late_join}"""


DROP_QUALITY_SQL = (
    _PLAYS_AND_USERS
    + """,
late_plays AS (
  SELECT * FROM clean_plays
  WHERE played_at IS NOT NULL AND created_at IS NOT NULL AND event_date < CAST(created_at AS DATE)
)
"""
    + _drop_quality("plays", "play_lines", "typed_plays_checked", "clean_plays", "late_plays")
    + "\nUNION ALL\n"
    + _drop_quality("users", "user_lines", "typed_users_checked", "users_snapshot", None)
)


def _field_names(feed: str, fields) -> str:
    declared = ", ".join(f"'{f}'" for f in fields)
    lowered = ", ".join(f"'{f.lower()}'" for f in fields)
    values = ", ".join(f"('{f}')" for f in fields)
    return f"""SELECT '{feed}' AS feed, t.snapshot_date, n.field_name,
       coalesce(c.objects_with_field, 0) AS objects_with_field, t.objects_total,
       n.field_name IN ({declared}) AS declared,
       n.field_name NOT IN ({declared}) AND lower(n.field_name) IN ({lowered}) AS case_clash
FROM (SELECT snapshot_date, count(*) AS objects_total FROM {feed}_objects WHERE obj IS NOT NULL GROUP BY 1) t
JOIN (
  SELECT DISTINCT snapshot_date, unnest(list_distinct(json_keys(obj))) AS field_name
  FROM {feed}_objects WHERE obj IS NOT NULL
  UNION
  SELECT DISTINCT o.snapshot_date, d.field_name
  FROM {feed}_objects o, (VALUES {values}) d(field_name) WHERE o.obj IS NOT NULL
) n USING (snapshot_date)
LEFT JOIN (
  SELECT snapshot_date, field_name, count(*) AS objects_with_field FROM (
    SELECT snapshot_date, unnest(list_distinct(json_keys(obj))) AS field_name
    FROM {feed}_objects WHERE obj IS NOT NULL)
  GROUP BY 1, 2
) c USING (snapshot_date, field_name)"""


FIELD_NAMES_SQL = (
    _PLAYS_AND_USERS
    + "\n"
    + _field_names("plays", feeds.PLAYS_FIELDS)
    + "\nUNION ALL\n"
    + _field_names("users", feeds.USERS_FIELDS)
)


def _cast_failures(feed: str, columns: dict[str, str]) -> str:
    parts = "\n  UNION ALL\n  ".join(
        f"SELECT snapshot_date, '{c}' AS column_name, {c} AS text, ({typed}) IS NULL AS bad FROM parsed_{feed}"
        for c, typed in columns.items()
    )
    return f"""SELECT '{feed}' AS feed, snapshot_date, column_name,
       count(text) AS present, count(*) FILTER (WHERE text IS NOT NULL AND bad) AS failed
FROM (
  {parts}
) GROUP BY snapshot_date, column_name"""


CAST_FAILURES_SQL = (
    _PLAYS_AND_USERS
    + "\n"
    + _cast_failures(
        "plays",
        {
            **{c: landing_sql.timestamp_of(c) for c in ("played_at", "created_at", "updated_at")},
            "ms_played": landing_sql.bigint_of("ms_played"),
        },
    )
    + "\nUNION ALL\n"
    + _cast_failures("users", {c: landing_sql.timestamp_of(c) for c in ("created_at", "updated_at")})
)

HOT_KEYS_SQL = f"""WITH {landing_sql.PARSED_PLAYS_CTE},
total AS (SELECT count(*) AS n FROM parsed_plays),
kv AS (
  SELECT 'user_id' AS column_name, user_id AS value FROM parsed_plays
  UNION ALL SELECT 'content_id', content_id FROM parsed_plays
  UNION ALL SELECT 'device_id', device_id FROM parsed_plays
)
SELECT column_name, value, count(*) AS rows, count(*) / any_value(n) AS share
FROM kv, total WHERE value IS NOT NULL
GROUP BY column_name, value HAVING count(*) >= 0.01 * any_value(n)"""

PLAY_ID_CONFLICTS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT play_id, count(*) AS rows,
       count(DISTINCT (user_id, content_id, device_id, played_at, created_at, updated_at, ms_played)) AS versions,
       count(DISTINCT snapshot_date) AS days, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day
FROM typed_plays_checked WHERE valid AND play_id IS NOT NULL
GROUP BY play_id HAVING count(*) > 1"""

REJECTS_TREND_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES},
reasons AS (SELECT unnest(['corrupt_line', 'user_id_null', 'ms_played_null', 'ms_played_negative']) AS reason),
counts AS (
  SELECT d.snapshot_date, reason,
         count(*) FILTER (WHERE NOT valid AND CASE reason
           WHEN 'corrupt_line' THEN _corrupted IS NOT NULL
           WHEN 'user_id_null' THEN _corrupted IS NULL AND user_id IS NULL
           WHEN 'ms_played_null' THEN _corrupted IS NULL AND ms_played IS NULL
           ELSE _corrupted IS NULL AND ms_played < 0 END) AS rejected_rows
  FROM (SELECT DISTINCT snapshot_date FROM play_lines) d CROSS JOIN reasons
  LEFT JOIN typed_plays_checked t ON t.snapshot_date = d.snapshot_date
  GROUP BY d.snapshot_date, reason
)
SELECT *, lag(rejected_rows) OVER w AS previous_rows, rejected_rows - lag(rejected_rows) OVER w AS change
FROM counts WINDOW w AS (PARTITION BY reason ORDER BY snapshot_date)"""

REJECT_REASONS_SQL = f"""WITH {landing_sql.CLEAN_PLAYS_CTES}
SELECT snapshot_date, play_id, user_id, ms_played, ms_played_text, _corrupted,
       CASE WHEN _corrupted IS NOT NULL THEN ['corrupt_line']
            ELSE list_sort(list_filter([
              CASE WHEN ms_played IS NULL THEN 'ms_played_null' END,
              CASE WHEN ms_played < 0 THEN 'ms_played_negative' END,
              CASE WHEN user_id IS NULL THEN 'user_id_null' END], lambda x: x IS NOT NULL)) END AS reasons
FROM typed_plays_checked WHERE NOT valid"""
