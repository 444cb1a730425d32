"""Places and trailing sums in an order within groups, spread over tasks however large a group is.

A plain window sends each group to one task. Here the rows are cut into runs of the global
order first; only one row per run and group is needed to tell where a run begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.joins import null_safe_join, prefixed
from wardline.session import checkpoint_root

#: Rows of a group that one task sums at a time.
BLOCK_ROWS = 100_000


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: how many rows of the same group come earlier in ``order``, from 0.

    Null is a group value. Rows of a group that are equal in ``order`` take their places in any order.
    """
    checkpoint_root(rows.sparkSession)
    runs = rows.repartitionByRange(*group, *order).withColumn("_run", F.spark_partition_id()).checkpoint()
    keys = ["_run", *group]
    sizes = runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(*group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = prefixed(sizes.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0))), "_of_")
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    placed = null_safe_join(runs.withColumn("_inside", inside), starts, [(k, f"_of_{k}") for k in keys], "inner")
    return placed.select(*rows.columns, (F.col("_of_start") + F.col("_inside")).alias(name))


def trailing_sum(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, size: int, name: str, block: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a row and the ``size - 1`` before it in its group; null where there are fewer.

    Each group is summed in blocks of ``block`` rows, which borrow the last rows of the block before.
    """
    block = max(block, size)
    own = F.floor(F.col("_place") / block)
    lent = F.col("_place") % block > block - size
    blocks = F.explode(F.when(lent, F.array(own, own + 1)).otherwise(F.array(own)))
    last = Window.partitionBy(*group, "_block").orderBy("_place").rowsBetween(1 - size, 0)
    return (
        numbered(rows.withColumn("_value", value), group, order, "_place")
        .withColumn("_block", blocks)
        .withColumn(name, F.when(F.col("_place") >= size - 1, F.sum("_value").over(last)))
        .where(F.col("_block") == own)
        .drop("_value", "_place", "_block")
    )
