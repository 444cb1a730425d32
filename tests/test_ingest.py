"""Clean ingest: reruns give the same tables, and quarantine counts agree with the quarantine."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import data_folder, rows_of
from wardline.plans import ingest
from wardline.sources.tables import Tables


def test_rerun_gives_the_same_tables_and_counts(spark):
    root = tempfile.mkdtemp(prefix="wardline-ingest-")
    bookings = Tables(spark, data_folder("odd")).bookings
    first_path = ingest.land(spark, ingest.clean_bookings(bookings), "bookings", root)
    first = rows_of(spark.read.parquet(first_path))
    second_path = ingest.land(spark, ingest.clean_bookings(bookings), "bookings", root)
    assert rows_of(spark.read.parquet(second_path)) == first

    quarantine = spark.read.parquet(f"{root}/ingest/bookings_quarantine")
    per_file = spark.read.parquet(f"{root}/ingest/bookings_quarantine_per_file")
    assert per_file.agg(F.sum("quarantined")).first()[0] == quarantine.count() > 0
    assert quarantine.where(F.col("is_summary") | F.col("person").isNotNull()).count() == 0
    clean = spark.read.parquet(first_path)
    distinct = bookings.select("file_name", "row_no").distinct().count()
    assert clean.count() + quarantine.count() == distinct
