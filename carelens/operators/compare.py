"""Comparing two tables row by row, as bags: the order of rows is free, their number is not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row; equal rows agree in both, and null differs from every value."""
    quoted = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in quoted))
    return [F.xxhash64(nulls, *quoted).alias("_print"), F.xxhash64(*reversed(quoted), nulls, F.lit(1)).alias("_print2")]


def count_differences(expected: DataFrame, actual: DataFrame, by: list[str]) -> DataFrame:
    """Per group ``by``, how many rows are missing, extra or changed in ``actual``, as ``differences``.

    Only hashes of the rows are shuffled, and equal rows are counted before that.  A
    changed row counts once.  Both tables have the columns of ``expected``.
    """
    columns = expected.columns
    sides = [df.select(*by, *row_fingerprint(columns), F.lit(sign).alias("_sign")) for df, sign in ((expected, 1), (actual, -1))]
    left = sides[0].unionByName(sides[1]).groupBy(*by, "_print", "_print2").agg(F.sum("_sign").alias("_left"))
    missing, extra = (F.sum(F.greatest(side, F.lit(0))) for side in (F.col("_left"), -F.col("_left")))
    return left.groupBy(*by).agg(F.greatest(missing, extra).alias("differences"))
