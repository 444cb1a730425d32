"""Writing results: whole-table replacement, per-run partitions and per-division worklists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite one result table as a whole."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_division_fanout(worklist: DataFrame, path: str, order: Sequence[Column]) -> None:
    """One output folder per division, without the division column, rows in ``order``.

    Rows are range-partitioned on (division, order), so a large division spreads over
    several tasks and files instead of one; files of a division are written in range
    order, each sorted within itself, so reading a division's files in name order gives
    the worklist in ``order``.
    """
    ordered = worklist.repartitionByRange(F.col("division"), *order)  # as many tasks as the rows need
    ordered.sortWithinPartitions(F.col("division"), *order).write.mode("overwrite").partitionBy(
        "division"
    ).parquet(path)


def read_division_fanout(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A fanned-out worklist read back with its division column.

    Pass the worklist's schema to keep division names as text whatever they look like.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
