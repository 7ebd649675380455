"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Error of the first estimate, as a share of the group, and how far around the middle to look: beyond three such errors.
_ACCURACY = 1_000
_AROUND = 3 / _ACCURACY


def exact_medians(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The median of `value` for each group: `keys` and median. That of an even
    count is the mean of the middle two. No value is null or NaN.

    A small sketch per group, built map-side, gives two values that are sure to
    enclose the median. Only the values between them are put in order; those
    below are counted. So of a large group under one hundredth is sorted by
    one task, and equal values are one row.
    """
    keys = list(keys)
    bounds = values.groupBy(*keys).agg(
        F.count(value).alias("_n"), F.percentile_approx(value, [0.5 - _AROUND, 0.5 + _AROUND], _ACCURACY).alias("_bounds")
    )
    near = F.when(F.col(value) >= F.col("_bounds")[0], F.col(value))  # null: below
    counts = values.join(bounds, keys).where(F.col(value) <= F.col("_bounds")[1]).groupBy(*keys, "_n", near.alias("_value")).agg(F.count(F.lit(1)).alias("_times"))
    ordered = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_last", F.sum("_times").over(ordered)).where("_value is not null")

    def at(rank):
        return F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_times") < rank), F.col("_value")))

    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*keys).agg(((at(lower) + at(upper)) / 2).alias("median"))
