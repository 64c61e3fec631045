"""Running sums and row numbers inside groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, group: str, bucket: str, order: list[str], amount: Column,
                name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``bucket`` cuts a group into slices that follow the order (all rows of a
    lower bucket come first), so a group holding a third of all rows is spread
    over many tasks: slices are summed, the sums are added up along the group,
    and rows are only ordered within their slice. ``group`` and ``bucket`` must
    not be null. The input is read twice; pass a written table. Rows equal in
    every column of ``order`` are numbered in arbitrary order.
    """
    slices = df.groupBy(group, bucket).agg(F.sum(amount).alias("_slice"))
    along = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(group, bucket,
                           F.coalesce(F.sum("_slice").over(along), F.lit(0)).alias("_start"))
    within = (Window.partitionBy(group, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(starts, [group, bucket])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("_start"))
