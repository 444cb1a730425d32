"""Landed report tables.

Every report table starts with ``file_name`` (the export file), ``row_no`` (1-based row in
that file) and ``exported_at`` (naive time the export was taken). File order is
``(exported_at, file_name, row_no)``; it decides which of several rows counts as "first".
Whole files are sometimes landed twice, so rows equal in ``(file_name, row_no)`` are
copies and must count once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

FILE_KEY = ("file_name", "row_no")
FILE_ORDER = ("exported_at", "file_name", "row_no")

REPORT_TABLES = (
    "bookings",
    "prescriptions",
    "checkups",
    "tele_closures",
    "doctor_slots",
    "doctor_schedule",
    "ambulance_calls",
    "followup_cards",
    "certificates",
    "palliative_register",
    "visits",
)

DIMENSION_TABLES = ("division_plan",)


def table_path(folder: str, name: str) -> str:
    """Location of one landed table in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy readers for the landed tables in one folder (one Parquet dataset per table)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @cached_property
    def bookings(self) -> DataFrame:
        return self.read("bookings")

    @cached_property
    def prescriptions(self) -> DataFrame:
        return self.read("prescriptions")

    @cached_property
    def checkups(self) -> DataFrame:
        return self.read("checkups")

    @cached_property
    def tele_closures(self) -> DataFrame:
        return self.read("tele_closures")

    @cached_property
    def doctor_slots(self) -> DataFrame:
        return self.read("doctor_slots")

    @cached_property
    def doctor_schedule(self) -> DataFrame:
        return self.read("doctor_schedule")

    @cached_property
    def ambulance_calls(self) -> DataFrame:
        return self.read("ambulance_calls")

    @cached_property
    def followup_cards(self) -> DataFrame:
        return self.read("followup_cards")

    @cached_property
    def certificates(self) -> DataFrame:
        return self.read("certificates")

    @cached_property
    def palliative_register(self) -> DataFrame:
        return self.read("palliative_register")

    @cached_property
    def visits(self) -> DataFrame:
        return self.read("visits")

    @cached_property
    def division_plan(self) -> DataFrame:
        return self.read("division_plan")
