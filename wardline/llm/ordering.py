"""Running totals in a global order, spread over all tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import checkpoint_root, fresh_folder


def settled(rows: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder: computed once, safe to reread."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared folder: Spark knows its size, and deals it out anew for each join.

    So a join sends a small table to the large one, and splits frequent keys over several tasks.
    """
    folder = fresh_folder(rows.sparkSession, "stored")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def running_total(rows: DataFrame, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come earlier in ``order``.

    The rows are range-partitioned by ``order`` and written once, so each partition is one
    run of the global order. Totals are taken inside the runs and shifted by the sums of
    the runs before them; only one row per run meets in a single task. A frequent value
    is split over several runs by the later columns of ``order``, which must tell apart
    all rows but equal ones.
    """
    runs = settled(rows.repartitionByRange(*order).withColumn("_run", F.spark_partition_id()))
    sums = runs.groupBy("_run").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_run", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(F.broadcast(starts), "_run")  # one row per shuffle partition
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_run", "_start", "_inside")
    )


def bounds_passed(value: Column, bounds: Column) -> Column:
    """How many elements of the ascending array ``bounds`` are at or below ``value``, by binary search."""
    halves = F.lit([2**i for i in reversed(range(31))])
    return F.aggregate(halves, F.lit(0), lambda at, n: F.when(F.get(bounds, at + n - 1) <= value, at + n).otherwise(at))
