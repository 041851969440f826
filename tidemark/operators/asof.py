"""Point-in-time join: attach to each event the version valid at its time.

A version of key ``k`` is valid for instants in ``[valid_from, valid_to)``; an open
version (``valid_to`` NULL) has no end and empty intervals match nothing. Events keep
every row (left join); versions are assumed not to overlap, so at most one matches.

The join is an equi-join on the key plus a range condition, which Spark plans as a
shuffle (sort-merge) join on the key. A key that holds a large share of the events makes a
large partition, which adaptive execution (``spark.sql.adaptive.skewJoin.enabled``, on by
default) splits over several tasks; the few versions of its users are read by each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    ts: str,
    carry: Sequence[str],
    start: str = "valid_from",
    end: str = "valid_to",
) -> DataFrame:
    """``events`` with the ``carry`` columns (and ``start``) of the matching version.

    ``carry`` columns come back as named; ``start`` as ``version_<start>``."""
    ver = versions.where(F.col(end).isNull() | (F.col(start) < F.col(end))).select(
        F.col(key).alias("__v_key"), F.col(start), F.col(end), *[F.col(c) for c in carry]
    )
    out_cols = [F.col(c) for c in events.columns] + [F.col(c) for c in carry] + [
        F.col(start).alias("version_" + start)
    ]
    cond = (events[key] == ver["__v_key"]) & (ver[start] <= events[ts]) & (
        ver[end].isNull() | (events[ts] < ver[end])
    )
    return events.join(ver, cond, "left").select(*out_cols)
