"""Route every row to exactly one side of a predicate; an unknown (NULL) result counts
as invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_true(predicate: Column) -> Column:
    """``predicate`` with NULL read as false."""
    return predicate.eqNullSafe(F.lit(True))


def split_valid_invalid(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)``: the rows where ``predicate`` is true, and all others."""
    ok = is_true(predicate)
    return df.where(ok), df.where(~ok)


def label_valid(df: DataFrame, predicate: Column, name: str = "is_valid") -> DataFrame:
    """Every row once, with a boolean column telling its side."""
    return df.withColumn(name, is_true(predicate))
