"""Running totals over time, where one key may hold a large share of all rows.

Totals run within short stretches of time first, which are worked on apart from each other. Then
each stretch's whole change, one row per stretch, gives the total that the next one starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_MICROS = 3_600_000_000


def with_running_total(changes: DataFrame, keys: list[str], at: str, change: str, stretch: int = STRETCH_MICROS) -> DataFrame:
    """``changes`` with ``total``, the sum of ``change`` up to and with each row of its key.

    ``at`` is a whole number, such as microseconds, and occurs once for each key; ``keys`` hold
    no nulls."""
    changes = changes.withColumn("__stretch", F.floor(F.col(at) / stretch))
    inside = Window.partitionBy(*keys, "__stretch").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = changes.groupBy(*keys, "__stretch").agg(F.sum(change).alias("__change"))
    starts = starts.select(*keys, "__stretch", F.coalesce(F.sum("__change").over(before), F.lit(0)).alias("__before"))
    totals = changes.withColumn("total", F.sum(change).over(inside)).join(starts, [*keys, "__stretch"])
    return totals.withColumn("total", F.col("total") + F.col("__before")).drop("__stretch", "__before")
