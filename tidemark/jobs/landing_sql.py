"""The landing rules restated as DuckDB SQL over the lines tables.

The Spark jobs are checked against these statements: the same parse, typing, validation,
deduplication and type-2 rules, written independently in plain SQL and run by another
engine over the same tables (registered as views under their table names). The pieces
below are common table expressions; each query's statement sits beside its job and
starts with ``WITH`` plus the pieces it needs.

Rules restated here:

* a blank line gives no row; a line that is a JSON object gives one row, an array of
  objects one row per object; any other line one all-NULL row with its text in
  ``_corrupted``;
* a field's text is a JSON string's decoded value or a literal's text; NULL, absent or a
  name in other case is NULL;
* times match ``YYYY-MM-DD[T ]HH:MM:SS[.f][Z|+HH:MM]`` (no zone is UTC), else NULL;
* ``ms_played`` is optional white space, optional sign and digits within 64 bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from tidemark import feeds

TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
CONTAINER_PATTERN = r"(?s)\s*[\[{].*[}\]]\s*"
PLAYS_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in feeds.PLAYS_FIELDS)
USERS_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in feeds.USERS_FIELDS if c != "user_id")
# Versions that agree on start, opening day and flag are ordered by their attributes.
VERSION_TIE_COLUMNS = ("plan_tier", "country", "email", "created_at", "updated_at")
VERSION_TIES_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in VERSION_TIE_COLUMNS)
VERSION_TIES_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_TIE_COLUMNS)


def field_text(field: str, obj: str = "obj") -> str:
    """Text of one JSON field: a string's value, a literal's text, else NULL."""
    path = f"'$.\"{field}\"'"
    return (
        f"CASE json_type({obj}, {path}) WHEN 'VARCHAR' THEN json_extract_string({obj}, {path}) "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({obj}, {path}) AS VARCHAR) END"
    )


def timestamp_of(text: str) -> str:
    """Text in the declared time format as a UTC timestamp, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '{TIMESTAMP_PATTERN}') THEN "
        f"CASE WHEN regexp_matches({text}, '{ZONE_PATTERN}') "
        f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST({text} AS TIMESTAMP) END END"
    )


def bigint_of(text: str) -> str:
    """Whole-number text (white space and sign allowed) as a bigint, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '{INTEGER_PATTERN}') "
        f"THEN TRY_CAST(regexp_replace({text}, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"
    )


def parsed_cte(feed: str, lines_table: str, fields: Sequence[str]) -> str:
    """``<feed>_kinds``, ``<feed>_objects`` and ``parsed_<feed>``: one row per object
    (or broken line) with every field as text, ``_corrupted``, the day and file."""
    not_all_objects = (
        "coalesce(list_bool_or(list_transform(json_extract(doc, '$[*]'), "
        "lambda x: json_type(x) <> 'OBJECT')), false)"
    )
    cols = ",\n    ".join(f"{field_text(f)} AS {f}" for f in fields)
    return f"""{feed}_docs AS (
  SELECT snapshot_date, file_name, line_no, line,
         CASE WHEN regexp_full_match(line, '{CONTAINER_PATTERN}') AND json_valid(line)
              THEN CAST(line AS JSON) END AS doc
  FROM {lines_table}
  WHERE NOT regexp_full_match(line, '\\s*')
),
{feed}_kinds AS (
  SELECT *, json_type(doc) AS kind, {not_all_objects} AS mixed,
         doc IS NULL OR json_type(doc) NOT IN ('OBJECT', 'ARRAY')
           OR (json_type(doc) = 'ARRAY' AND {not_all_objects}) AS broken
  FROM {feed}_docs
),
{feed}_objects AS (
  SELECT snapshot_date, file_name, line_no, doc AS obj, CAST(NULL AS VARCHAR) AS _corrupted
  FROM {feed}_kinds WHERE kind = 'OBJECT'
  UNION ALL
  SELECT snapshot_date, file_name, line_no, unnest(json_extract(doc, '$[*]')) AS obj,
         CAST(NULL AS VARCHAR) AS _corrupted
  FROM {feed}_kinds WHERE kind = 'ARRAY' AND NOT mixed
  UNION ALL
  SELECT snapshot_date, file_name, line_no, CAST(NULL AS JSON) AS obj, line AS _corrupted
  FROM {feed}_kinds WHERE broken
),
parsed_{feed} AS (
  SELECT snapshot_date, file_name, line_no,
    {cols},
    _corrupted
  FROM {feed}_objects
)"""


def typed_plays_cte(source: str = "parsed_plays", name: str = "typed_plays") -> str:
    """Plays typed by the declared rules, with ``valid`` (the event rule, NULL false)."""
    return f"""{name} AS (
  SELECT play_id, user_id, content_id, device_id,
         {timestamp_of('played_at')} AS played_at,
         {timestamp_of('created_at')} AS created_at,
         {timestamp_of('updated_at')} AS updated_at,
         {bigint_of('ms_played')} AS ms_played,
         _corrupted, snapshot_date, ms_played AS ms_played_text
  FROM {source}
),
{name}_checked AS (
  SELECT *, coalesce(user_id IS NOT NULL AND ms_played IS NOT NULL AND ms_played >= 0, false) AS valid
  FROM {name}
)"""


def clean_plays_cte(source: str = "typed_plays_checked", name: str = "clean_plays") -> str:
    """Valid plays, one per (snapshot_date, play_id), latest created_at, fixed ties."""
    return f"""{name} AS (
  SELECT play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played,
         CAST(played_at AS DATE) AS event_date, snapshot_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY snapshot_date, play_id
      ORDER BY created_at DESC NULLS LAST, {PLAYS_TIES}) AS pick
    FROM {source} WHERE valid
  ) WHERE pick = 1
)"""


PARSED_PLAYS_CTE = parsed_cte("plays", "play_lines", feeds.PLAYS_FIELDS)
PARSED_USERS_CTE = parsed_cte("users", "user_lines", feeds.USERS_FIELDS)

# Plays from landing lines to clean rows: parsed_plays, typed_plays(_checked), clean_plays.
CLEAN_PLAYS_CTES = ",\n".join([PARSED_PLAYS_CTE, typed_plays_cte(), clean_plays_cte()])

# Users from landing lines to deduplicated valid snapshot rows of every drop.
USERS_SNAPSHOT_CTES = PARSED_USERS_CTE + f""",
typed_users AS (
  SELECT user_id, email, country, plan_tier,
         {timestamp_of('created_at')} AS created_at,
         {timestamp_of('updated_at')} AS updated_at,
         _corrupted, snapshot_date
  FROM parsed_users
),
typed_users_checked AS (
  SELECT *, coalesce(user_id IS NOT NULL AND email IS NOT NULL AND country IS NOT NULL
                     AND plan_tier IS NOT NULL AND created_at IS NOT NULL, false) AS valid
  FROM typed_users
),
users_snapshot AS (
  SELECT user_id, email, country, plan_tier, created_at, updated_at, effective_at, snapshot_date
  FROM (
    SELECT *, coalesce(updated_at, created_at) AS effective_at,
           row_number() OVER (
             PARTITION BY snapshot_date, user_id
             ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, {USERS_TIES}) AS pick
    FROM typed_users_checked WHERE valid
  ) WHERE pick = 1
)"""


def scd2_apply_ctes(day: str) -> str:
    """The stored dimension (``user_dimension``, opened_on NULL) with the snapshot of
    ``day`` applied: ``stored``, ``current_versions``, ``labeled``, ``opened``,
    ``applied``. Needs ``USERS_SNAPSHOT_CTES`` before it."""
    return f""",
stored AS (
  SELECT user_id, email, country, plan_tier, created_at, updated_at, valid_from, valid_to,
         is_current, CAST(NULL AS DATE) AS opened_on, false AS opened,
         coalesce(is_current, false) AS was_current
  FROM user_dimension
),
current_versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id
      ORDER BY valid_from DESC NULLS LAST, opened_on DESC NULLS LAST, is_current DESC NULLS LAST,
               valid_to DESC NULLS FIRST,
               {VERSION_TIES_DESC}) AS pos
    FROM stored
  ) WHERE pos = 1
),
labeled AS (
  SELECT s.*, c.plan_tier AS current_plan_tier, c.country AS current_country,
         CASE WHEN c.user_id IS NULL THEN 'new'
              WHEN s.plan_tier IS DISTINCT FROM c.plan_tier
                OR s.country IS DISTINCT FROM c.country THEN 'changed'
              ELSE 'unchanged' END AS label
  FROM (SELECT * FROM users_snapshot WHERE snapshot_date = '{day}') s
  LEFT JOIN current_versions c ON s.user_id = c.user_id
),
opened AS (
  SELECT user_id, email, country, plan_tier, created_at, updated_at,
         effective_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current,
         DATE '{day}' AS opened_on, true AS opened, false AS was_current
  FROM labeled WHERE label IN ('new', 'changed')
),
candidates AS (
  SELECT * FROM stored s
  WHERE NOT EXISTS (SELECT 1 FROM opened o WHERE o.user_id = s.user_id
                    AND o.valid_from = s.valid_from AND o.opened_on = s.opened_on)
  UNION ALL SELECT * FROM opened
),
kept AS (
  SELECT * FROM (
    SELECT *,
      lag(plan_tier) OVER w AS prev_plan_tier,
      lag(country) OVER w AS prev_country,
      row_number() OVER w AS pos
    FROM candidates
    WINDOW w AS (PARTITION BY user_id
                 ORDER BY valid_from ASC NULLS FIRST, opened_on ASC NULLS FIRST, is_current ASC NULLS FIRST,
                 valid_to ASC NULLS LAST,
                 {VERSION_TIES_ASC})
  )
  WHERE NOT (opened AND pos > 1 AND plan_tier IS NOT DISTINCT FROM prev_plan_tier
             AND country IS NOT DISTINCT FROM prev_country)
),
applied AS (
  SELECT user_id, email, country, plan_tier, created_at, updated_at, valid_from,
         lead(valid_from) OVER w AS valid_to,
         lead(valid_from) OVER w IS NULL AS is_current,
         opened_on, opened, was_current
  FROM kept
  WINDOW w AS (PARTITION BY user_id
               ORDER BY valid_from ASC NULLS FIRST, opened_on ASC NULLS FIRST, is_current ASC NULLS FIRST,
                 valid_to ASC NULLS LAST,
                 {VERSION_TIES_ASC})
)"""


def scd2_applied_sql(day: str) -> str:
    """The whole dimension after applying the users snapshot of ``day``."""
    return (
        "WITH "
        + USERS_SNAPSHOT_CTES
        + scd2_apply_ctes(day)
        + """
SELECT user_id, email, country, plan_tier, created_at, updated_at, valid_from, valid_to,
       is_current, opened_on
FROM applied"""
    )
