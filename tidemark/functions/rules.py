"""Validation rules of the two feeds, as predicates and as named failures.

A rule is a boolean ``Column``. Rows where it is NULL count as invalid (see
``operators.split``). Failure names let quarantine be triaged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields a users row must carry after typing.
USERS_REQUIRED = ("user_id", "email", "country", "plan_tier", "created_at")

# Names of the ways a play can fail.
REJECT_REASONS = ("corrupt_line", "user_id_null", "ms_played_null", "ms_played_negative")


def event_rule() -> Column:
    """A play is valid when it names a user and has a known, non-negative duration.

    Zero passes; empty or white-space user ids pass; NULL play_id or played_at pass.
    """
    return (
        F.col("user_id").isNotNull()
        & F.col("ms_played").isNotNull()
        & (F.col("ms_played") >= 0)
    )


def dimension_rule() -> Column:
    """A users row is valid when every required field is present after typing."""
    rule = F.lit(True)
    for name in USERS_REQUIRED:
        rule = rule & F.col(name).isNotNull()
    return rule


def event_failures(corrupt_col: str = "_corrupted") -> Column:
    """Sorted names of the event rules a row breaks; a broken line gives only
    ``corrupt_line``."""
    names = F.array_compact(
        F.array(
            F.when(F.col("ms_played").isNull(), F.lit("ms_played_null")),
            F.when(F.col("ms_played") < 0, F.lit("ms_played_negative")),
            F.when(F.col("user_id").isNull(), F.lit("user_id_null")),
        )
    )
    return F.when(
        F.col(corrupt_col).isNotNull(), F.array(F.lit("corrupt_line"))
    ).otherwise(F.array_sort(names))
