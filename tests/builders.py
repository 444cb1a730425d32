"""Small hand-built report tables written as a folder of Parquet tables, like landed data.

Rows are given as dicts of the columns a test cares about; every other column of the
report's schema is null. ``file_name`` and ``row_no`` default to one file numbered in
the order given, and ``exported_at`` to a fixed export time.
"""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import SparkSession

from conftest import data_folder

EXPORTED = datetime.datetime(2026, 11, 30, 6, 0, 0)


def report_schema(spark: SparkSession, table: str):
    return spark.read.parquet(os.path.join(data_folder("odd"), f"{table}.parquet")).schema


def write_tables(spark: SparkSession, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write each table's rows to ``<folder>/<table>.parquet``; returns the folder."""
    folder = folder or tempfile.mkdtemp(prefix="wardline-built-")
    for table, rows in tables.items():
        schema = report_schema(spark, table)
        full = []
        for i, row in enumerate(rows, start=1):
            record = {f.name: None for f in schema.fields}
            if "file_name" in record:
                record.update({"file_name": f"{table}/f1.xlsx", "row_no": i, "exported_at": EXPORTED})
            record.update(row)
            full.append(tuple(record[f.name] for f in schema.fields))
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet")
        )
    return folder


def empty_tables(spark: SparkSession, names, folder: str) -> None:
    write_tables(spark, {name: [] for name in names}, folder)
