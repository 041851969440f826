"""Split each user's events into sessions wherever they pause.

A user's events are first split within short stretches of time, which are worked on apart from
each other, so that an account with a large share of all events is spread over many tasks. Then
only the first and last event of each piece meet, one row per piece, to join pieces that a
stretch's end has cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 3600


def with_session_start(events: DataFrame, user: str, at: str, pause_seconds: int, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``events`` (with a time ``at``) with ``session_start``, the time of the first event of the session.

    An event more than ``pause_seconds`` after the user's previous one begins a session. Events
    without a user form the sessions of one user."""
    pause = pause_seconds * 1_000_000
    stretch = F.floor(F.unix_micros(at) / (stretch_seconds * 1_000_000))
    breaks = lambda now, before: F.coalesce(F.unix_micros(now) - F.unix_micros(before) > pause, F.lit(True)).cast("int")
    inside = Window.partitionBy(user, "__stretch").orderBy(at)
    events = events.withColumn("__stretch", stretch)
    events = events.withColumn("__break", breaks(F.col(at), F.lag(at).over(inside))).withColumn("__piece", F.sum("__break").over(inside)).drop("__break")
    pieces = events.groupBy(user, "__stretch", "__piece").agg(F.min(at).alias("__first"), F.max(at).alias("__last"))
    along = Window.partitionBy(user).orderBy("__first")
    starts = F.when(breaks(F.col("__first"), F.lag("__last").over(along)) == 1, F.col("__first"))
    pieces = pieces.withColumn("session_start", F.last(starts, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = pieces.select(F.col(user).alias("__user"), "__stretch", "__piece", "session_start")
    same: Column = F.col(user).eqNullSafe(F.col("__user"))
    joined = events.alias("e").join(pieces.alias("p"), same & F.expr("e.__stretch = p.__stretch and e.__piece = p.__piece"))
    return joined.select(*[F.col(f"e.{c}") for c in events.columns if not c.startswith("__")], "session_start")
