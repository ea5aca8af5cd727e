"""Distribution summaries: exact percentiles, box-plot statistics, kernel density.

Stays are small integers (0 to 120), so every summary first compacts the
rows into ``(group, value, count)``.  That aggregate has a partial stage on
every map task, so a group holding a third of all rows still sends only one
row per distinct value and task.  Percentiles then use Spark's exact
``percentile`` with the counts as frequencies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group: list[str], value: str, count_name: str = "_n") -> DataFrame:
    """``(group..., value, count)`` for non-null values."""
    return df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias(count_name))


def exact_percentiles(compact: DataFrame, group: list[str], value: str, percents: list[float],
                      names: list[str], count_name: str = "_n") -> DataFrame:
    """Exact percentiles with linear interpolation (position p x (n - 1)), from value counts.

    ``percents`` are fractions (0.25 for the 25th percentile).
    """
    arr = F.percentile(F.col(value), F.array(*[F.lit(p) for p in percents]), F.col(count_name))
    out = compact.groupBy(*group).agg(F.sum(count_name).cast("bigint").alias("n"), arr.alias("_p"))
    return out.select(*group, "n", *[F.col("_p")[i].alias(nm) for i, nm in enumerate(names)])


def box_stats(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count.

    Columns: group..., n, q1, median, q3, lower_whisker, upper_whisker, outliers.
    """
    compact = value_counts(df, group, value)
    quart = exact_percentiles(compact, group, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    bounded = quart.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    v = F.col(value).cast("double")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    whiskers = compact.join(bounded.select(*group, "_lo", "_hi"), group).groupBy(*group).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_n")).otherwise(0)).cast("bigint").alias("outliers"),
    )
    return quart.join(whiskers, group).select(
        *group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def gaussian_kde(df: DataFrame, group: list[str], value: str, grid_points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on an even grid.

    Bandwidth follows Scott's rule, ``h = s x n^(-1/5)`` with the sample
    standard deviation ``s``; the grid runs from ``min - 2h`` to ``max + 2h``.
    Groups with fewer than two values or no spread have no bandwidth and are
    left out.  Columns: group..., grid_index, x, density, bandwidth.

    The sums over integer values are exact in bigint arithmetic, so a group
    of equal values has variance exactly 0.
    """
    compact = value_counts(df, group, value).withColumn("_v", F.col(value).cast("bigint"))
    n, s1, s2 = F.sum("_n"), F.sum(F.col("_n") * F.col("_v")), F.sum(F.col("_n") * F.col("_v") * F.col("_v"))
    moments = compact.groupBy(*group).agg(
        n.alias("_count"), s1.alias("_s1"), s2.alias("_s2"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    var = (F.col("_count") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double") / (
        F.col("_count").cast("double") * (F.col("_count") - 1).cast("double"))
    bw = (moments.where(F.col("_count") >= 2).withColumn("_var", var).where(F.col("_var") > 0)
          .withColumn("bandwidth", F.sqrt("_var") * F.pow(F.col("_count").cast("double"), F.lit(-0.2))))
    lo = F.col("_min") - 2 * F.col("bandwidth")
    hi = F.col("_max") + 2 * F.col("bandwidth")
    grid = (bw.withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))))
            .withColumn("x", lo + F.col("grid_index") * (hi - lo) / F.lit(grid_points - 1)))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    z = (F.col("x") - F.col("_v")) / F.col("bandwidth")
    kernel = F.col("_n") * F.exp(-z * z / 2)
    return (
        grid.join(compact.select(*group, "_v", "_n"), group)
        .groupBy(*group, "grid_index", "x", "bandwidth", "_count")
        .agg(F.sum(kernel).alias("_k"))
        .select(*group, F.col("grid_index").cast("int").alias("grid_index"), "x",
                (F.col("_k") * norm / (F.col("_count") * F.col("bandwidth"))).alias("density"), "bandwidth")
    )


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.try_divide(F.sum(v * w).cast("double"), F.sum(F.when(v.isNotNull(), w)).cast("double"))
