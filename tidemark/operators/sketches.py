"""Mergeable approximate aggregates: each task builds a small sketch per group and the
sketches are merged after the shuffle, so cost does not grow with group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error. Small sets are
# held as exact coupon lists, so counts below a few thousand come back (after rounding)
# as the exact number.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))).cast("double")


def approx_quantiles(col: Column | str, qs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """An array of values of ``col``, one per quantile in ``qs``; each is an actual
    value whose rank is within ``n / accuracy`` of the exact quantile rank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(qs), accuracy)
