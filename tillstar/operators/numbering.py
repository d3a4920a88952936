"""Dense numbering of rows in a global order, without a single-task window.

A global ``row_number()`` with no partition moves every row into one task.
Here rows are cut into fixed-width ranges of the ordering value; each range is
numbered by its own window and shifted by the sizes of the ranges before it.
The only global step runs over one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir

DEFAULT_RANGE_WIDTH = 1 << 16


def number_in_order(df: DataFrame, order_col: str, out_col: str,
                    range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... in ascending order of ``order_col``.

    ``order_col`` must be an integral, non-NULL column with distinct values,
    so each range holds at most ``range_width`` rows and the numbering does
    not depend on how the input is partitioned.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / range_width))
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (local.join(offsets, "_range")
            .withColumn(out_col, (F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_range", "_pos", "_offset"))


def number_in_groups(df: DataFrame, groups: list[str], order: list[str], out_col: str) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... within rows equal in ``groups``, in ascending
    order of ``order``. Rows equal in both are numbered in any order.

    Rows are cut into sorted ranges, so that a large group is spread over many tasks.
    Each range numbers its part of a group; few groups lie in several ranges, and only
    those are shifted by the sizes of their parts before. The ranges are checkpointed,
    since they are drawn from a sample and must be the same for all steps.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*groups, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn(
        out_col, F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order)))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_size"))
              .select(*groups, "_range", F.sum("_size").over(before).alias("_shift"))
              .where("_shift > 0"))
    return (local.join(shifts, [*groups, "_range"], "left")
            .withColumn(out_col, (F.col(out_col) + F.coalesce("_shift", F.lit(0))).cast("int"))
            .select(*df.columns, out_col))
