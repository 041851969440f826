"""Keep the latest row per key.

``row_number() == 1`` over a window lets Spark plan a ``WindowGroupLimit`` on both
sides of the shuffle: each map task keeps only its best row per key before
exchanging, so a hot key (for example the NULL-id group of a day) shrinks to one row
per task before it reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__dedup_rank"


def latest_order(order: Sequence[Column | str], ties: Sequence[str]) -> list[Column]:
    """Sort keys: order values descending (NULL lowest), then tie columns descending
    with NULLs last."""
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return [c.desc_nulls_last() for c in cols] + [F.col(t).desc_nulls_last() for t in ties]


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the highest ``order`` values.

    NULL order values rank lowest; NULL keys form one group. Ties go to the row that is
    greater on ``ties`` (default: every other column, in frame order), each descending
    with NULLs last, so exact duplicates collapse and the choice is deterministic.
    """
    if ties is None:
        names = [o for o in order if isinstance(o, str)]
        ties = [c for c in df.columns if c not in keys and c not in names]
    # led by a number, the sort seldom compares texts; those of days and ids often begin alike
    number = [F.xxhash64(*keys)] if keys else []
    w = Window.partitionBy(*number, *[F.col(k) for k in keys]).orderBy(*latest_order(order, ties))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
