"""Clean ingest: landed exports -> typed, de-duplicated tables plus quarantine tables.

Each report gets one ``clean_*`` function returning ``Landing(clean, quarantine)``; the
quarantine holds rows the KPIs cannot use (unparseable dates, unkeyable people) so
nothing is silently lost. ``land`` writes both with overwrite semantics, so rerunning
over the same files gives the same tables.

Copies are dropped after the projection, so the dedupe shuffle carries only the columns
the clean table keeps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.constants import ANSWER_YES, PASSED_REASON, PRESCRIPTION_FOOTER_PREFIX
from wardline.functions.dates import (
    parse_day_first_date,
    parse_iso_date,
    parse_report_date,
    parse_report_ts,
    parse_strict_day_first_date,
)
from wardline.functions.divisions import division_by_prefix, division_of
from wardline.functions.names import is_summary_row, normalize_person_name, person_key, surname
from wardline.operators.dedupe import drop_copies, flag_first_per_key
from wardline.operators.distinct_rows import distinct_row_counts
from wardline.plans.kpi53 import in_cohort
from wardline.session import output_root, source_tag
from wardline.sources.tables import Tables


@dataclass
class Landing:
    """A clean table and the quarantined rows that did not make it."""

    clean: DataFrame
    quarantine: DataFrame


def _split(rows: DataFrame, rejected: Column, columns) -> Landing:
    flagged = rows.withColumn("_rejected", F.coalesce(rejected, F.lit(False)))
    clean = flagged.where(~F.col("_rejected")).select(*columns)
    quarantine = flagged.where(F.col("_rejected")).drop("_rejected")
    return Landing(clean, quarantine)


def clean_bookings(bookings: DataFrame) -> Landing:
    """Bookings with person key, slot day and summary flag; unkeyable non-summary rows quarantined."""
    rows = drop_copies(bookings).select(
        "file_name", "row_no", "exported_at", "division", "office", "person_raw",
        normalize_person_name(F.col("person_raw")).alias("person"),
        "slot_at", F.to_date("slot_at").alias("slot_day"), "status",
        is_summary_row(F.col("division")).alias("is_summary"),
    )
    columns = rows.columns
    return _split(rows, ~F.col("is_summary") & F.col("person").isNull(), columns)


def clean_prescriptions(prescriptions: DataFrame) -> Landing:
    """Prescriptions without footers, with issue date, person key and division."""
    footer = F.coalesce(F.col("serial_no").startswith(PRESCRIPTION_FOOTER_PREFIX), F.lit(False))
    rows = drop_copies(prescriptions.where(~footer)).select(
        "file_name", "row_no", "exported_at", "unit",
        division_of(F.col("unit")).alias("division"),
        "serial_no",
        parse_day_first_date(F.col("issued_on")).alias("issued"),
        "person",
        person_key(F.col("person")).alias("person_key"),
        "doctor", "insurance_no", "drug", "quantity",
        F.col("issued_on").alias("issued_on_text"),
    )
    columns = [c for c in rows.columns if c != "issued_on_text"]
    return _split(rows, F.col("person").isNull() | F.col("issued").isNull(), columns)


def clean_checkups(checkups: DataFrame) -> Landing:
    """Check-ups with closing date, birth date, prefix division and passed flag."""
    rows = drop_copies(checkups).select(
        "file_name", "row_no", "exported_at", "org_id", "unit",
        division_by_prefix(F.col("unit")).alias("division"),
        "person", "record_no", "doctor", "close_reason",
        F.coalesce(F.col("close_reason") == PASSED_REASON, F.lit(False)).alias("passed"),
        "exam_type",
        parse_report_date(F.col("closed_at")).alias("closed_on"),
        parse_strict_day_first_date(F.col("birth_date")).alias("birth_date"),
        "closed_at",
    )
    columns = [c for c in rows.columns if c != "closed_at"]
    return _split(rows, F.col("closed_on").isNull(), columns)


def clean_tele_closures(tele_closures: DataFrame) -> Landing:
    """Teleconsultation closures with closing date and surname key."""
    rows = drop_copies(tele_closures).select(
        "file_name", "row_no", "exported_at", "org_id", "person",
        surname(F.col("person")).alias("surname"),
        parse_report_date(F.col("closed_at")).alias("closed_on"),
        "closed_at",
    )
    columns = [c for c in rows.columns if c != "closed_at"]
    return _split(rows, F.col("closed_on").isNull(), columns)


def clean_ambulance_calls(calls: DataFrame) -> Landing:
    """Ambulance calls with call time, diagnosis-match flag and working-age cohort flag."""
    called_ts = parse_report_ts(F.col("called_at"))
    rows = drop_copies(calls).select(
        "file_name", "row_no", "exported_at", "org_id", "surname", "age", "sex",
        called_ts.alias("called_ts"), called_ts.cast("date").alias("called_on"),
        "smp_diagnosis",
        F.coalesce(F.col("diagnosis_match") == ANSWER_YES, F.lit(False)).alias("diagnosis_matched"),
        "enrolled_on",
        in_cohort(F.col("sex"), F.col("age")).alias("in_cohort"),
        "called_at",
    )
    columns = [c for c in rows.columns if c != "called_at"]
    return _split(rows, F.col("called_ts").isNull(), columns)


def clean_certificates(certificates: DataFrame) -> Landing:
    """Certificates with diagnosis date, division, required and missing flags."""
    rows = drop_copies(certificates).select(
        "file_name", "row_no", "exported_at", "org_id", "unit",
        division_of(F.col("unit")).alias("division"),
        "surname", "birth_date",
        parse_report_date(F.col("diagnosed_at")).alias("diagnosed_on"),
        "doctor", "certificate_no",
        F.coalesce(F.col("required") == 1, F.lit(False)).alias("is_required"),
        F.col("certificate_no").isNull().alias("missing"),
        "correct",
        "diagnosed_at",
    )
    columns = [c for c in rows.columns if c != "diagnosed_at"]
    return _split(rows, F.col("diagnosed_on").isNull(), columns)


def clean_visits(visits: DataFrame) -> Landing:
    """Visit log with visit date and a first-in-file flag per name key.

    Rows with unreadable dates stay (their date is null); the quarantine lists them so
    their number can be reported.
    """
    rows = drop_copies(visits).select(
        "file_name", "row_no", "exported_at", "last_name", "first_name", "middle_name",
        "birth_year", "mkab_number", parse_iso_date(F.col("tap_date")).alias("tap"), "tap_date",
    )
    flagged = flag_first_per_key(
        rows, ["last_name", "first_name", "middle_name", "birth_year"], "first_for_person"
    )
    columns = [c for c in rows.columns if c != "tap_date"] + ["first_for_person"]
    clean = flagged.select(*columns)
    unreadable = rows.where(F.col("tap_date").isNotNull() & F.col("tap").isNull())
    return Landing(clean, unreadable)


CLEANERS = {
    "bookings": clean_bookings,
    "prescriptions": clean_prescriptions,
    "checkups": clean_checkups,
    "tele_closures": clean_tele_closures,
    "ambulance_calls": clean_ambulance_calls,
    "certificates": clean_certificates,
    "visits": clean_visits,
}


def land(spark: SparkSession, landing: Landing, name: str, root: str | None = None) -> str:
    """Write the clean and quarantine tables of one report, replacing earlier runs.

    Also writes a per-file count of quarantined rows. Returns the clean table path.
    """
    root = (root or output_root(spark)).rstrip("/") + "/ingest"
    clean_path = f"{root}/{name}"
    quarantine = landing.quarantine.persist()
    try:
        landing.clean.write.mode("overwrite").parquet(clean_path)
        quarantine.write.mode("overwrite").parquet(f"{root}/{name}_quarantine")
        counts = quarantine.groupBy("file_name").agg(F.count(F.lit(1)).alias("quarantined"))
        counts.write.mode("overwrite").parquet(f"{root}/{name}_quarantine_per_file")
    finally:
        quarantine.unpersist()
    return clean_path


def ingest_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Land one report table and return its clean table as written."""
    landing = CLEANERS[name](Tables(spark, folder).read(name))
    root = output_root(spark).rstrip("/") + f"/{source_tag(folder)}"
    return spark.read.parquet(land(spark, landing, name, root))


def bookings_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated bookings with person key; unkeyable rows quarantined."""
    return ingest_table(spark, folder, "bookings")


def prescriptions_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated prescriptions without footers; unparseable rows quarantined."""
    return ingest_table(spark, folder, "prescriptions")


def checkups_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated check-ups; rows with unparseable closing time quarantined."""
    return ingest_table(spark, folder, "checkups")


def tele_closures_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated teleconsultation closures; unparseable rows quarantined."""
    return ingest_table(spark, folder, "tele_closures")


def ambulance_calls_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated ambulance calls with cohort flag; unparseable rows quarantined."""
    return ingest_table(spark, folder, "ambulance_calls")


def certificates_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated certificate rows; unparseable rows quarantined."""
    return ingest_table(spark, folder, "certificates")


def visits_clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated visit log with first-in-file flags; unreadable dates counted."""
    return ingest_table(spark, folder, "visits")


# Report columns with a declared text date format, and the parser of each format.
DATE_COLUMNS = (
    ("checkups", "closed_at", parse_report_ts),
    ("checkups", "card_created_at", parse_report_ts),
    ("tele_closures", "closed_at", parse_report_ts),
    ("ambulance_calls", "called_at", parse_report_ts),
    ("certificates", "diagnosed_at", parse_report_ts),
    ("palliative_register", "last_visit_at", parse_report_ts),
    ("prescriptions", "issued_on", parse_day_first_date),
    ("doctor_slots", "slot_day", parse_strict_day_first_date),
    ("visits", "tap_date", parse_iso_date),
)


def parse_checks(tables: Tables) -> DataFrame:
    """One row per non-null date text: table, column, file row, raw value, rejected (copies kept)."""
    parts = []
    for table, column, parser in DATE_COLUMNS:
        raw = F.col(column)
        rows = tables.read(table).where(raw.isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            "file_name", "row_no", raw.cast("string").alias("raw_value"),
            parser(raw).isNull().alias("rejected"),
        )
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts)


def parse_rejects_frame(checks: DataFrame) -> DataFrame:
    """Checked and rejected values per column over distinct rows, counted with bitmaps."""
    counts = distinct_row_counts(checks, ["table_name", "column_name"], flags={"rejected": F.col("rejected")})
    return counts.select("table_name", "column_name", F.col("distinct_rows").alias("checked"), "rejected")


def ingest_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per date column: checked and rejected values; rejected rows go to a quarantine table.

    Only rejected rows, a small share, are de-duplicated row by row for the quarantine.
    """
    checks = parse_checks(Tables(spark, folder))
    quarantine = checks.where(F.col("rejected")).drop("rejected").dropDuplicates(
        ["table_name", "column_name", "file_name", "row_no"]
    )
    root = output_root(spark).rstrip("/") + f"/{source_tag(folder)}"
    quarantine.write.mode("overwrite").parquet(root + "/ingest/date_rejects")
    return parse_rejects_frame(checks)
