"""The column rules of ``wardline.functions`` written as DuckDB SQL expressions.

The DuckDB statements that state job results are composed from these fragments, so each
rule is written once for SQL as it is once for Spark.
"""

from __future__ import annotations

HOME_ORG = "1997700012345"
EXAM_TYPES = "('404н Диспансеризация', '404н Профилактические медицинские осмотры')"
FILE_ORDER = "exported_at, file_name, row_no"


def division_of(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'Не указано' "
        rf"WHEN regexp_matches({c}, 'ОСП №?\d') THEN regexp_extract({c}, 'ОСП №?\d', 0) "
        f"WHEN contains({c}, 'ЦАОП') THEN 'ЦАОП' "
        f"WHEN contains({c}, 'Ленинградская') THEN 'Ленинградская 9' ELSE {c} END"
    )


def division_by_prefix(c: str) -> str:
    return (
        rf"CASE WHEN regexp_matches({c}, '^ОСП \d') THEN 'ОСП ' || regexp_extract({c}, '^ОСП (\d)', 1) "
        "ELSE 'Ленинградская 9' END"
    )


def report_ts(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\d{{1,2}}\.\d{{1,2}}\.\d{{4}} \d{{1,2}}:\d{{2}}:\d{{2}}') "
        f"THEN try_strptime({c}, '%d.%m.%Y %H:%M:%S') END"
    )


def report_date(c: str) -> str:
    return f"CAST({report_ts(c)} AS DATE)"


def day_first_date(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\d{{2}}\.\d{{2}}\.\d{{4}}( \d{{2}}:\d{{2}}:\d{{2}})?') "
        f"THEN CAST(try_strptime({c}, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y']) AS DATE) END"
    )


def strict_day_first_date(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\d{{2}}\.\d{{2}}\.\d{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
    )


def iso_date(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def person_norm(c: str) -> str:
    t = f"string_split({c}, ' ')"
    return (
        f"CASE WHEN len({t}) >= 4 THEN upper({t}[2] || ' ' || {t}[3] || ' ' || replace({t}[4], ',', '')) END"
    )


def surname(c: str) -> str:
    return f"split_part({c}, ' ', 1)"


def is_summary(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '(?i)Максимум|Итог|Среднее|Количество'), false)"


def strip(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def monday(c: str) -> str:
    return f"CAST(date_trunc('week', {c}) AS DATE)"


def pct_divided_first(part: str, whole: str) -> str:
    return f"CAST(round_even(CAST({part} AS DOUBLE) / nullif({whole}, 0) * 100.0, 0) AS INTEGER)"


def pct_scaled_first(part: str, whole: str) -> str:
    return f"CAST(round_even(100.0 * CAST({part} AS DOUBLE) / nullif({whole}, 0), 0) AS INTEGER)"


def pct_complement(missing: str, required: str) -> str:
    return (
        f"CAST(round_even(100.0 * (1.0 - CAST({missing} AS DOUBLE) / nullif({required}, 0)), 0) AS INTEGER)"
    )


def band(days: str) -> str:
    return f"CASE WHEN {days} >= 30 THEN 'red' WHEN {days} >= 20 THEN 'yellow' ELSE '' END"


def distinct_rows(table: str, where: str = "TRUE") -> str:
    """Rows of a table with copies once (equal file_name, row_no)."""
    return (
        f"(SELECT * FROM {table} WHERE {where} "
        "QUALIFY row_number() OVER (PARTITION BY file_name, row_no ORDER BY exported_at) = 1)"
    )
