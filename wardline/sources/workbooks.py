"""Reading workbook (.xlsx) exports into typed rows.

Exports are workbooks with title rows above a header row, data rows, and sometimes
footer rows. Spark has no workbook source, so files are loaded with the ``binaryFile``
source and decoded on executors by ``mapInArrow``: each task unzips its files and reads
the first sheet's XML, which is enough for the cell kinds exports use (shared and inline
strings, numbers, booleans, missing cells). A workbook is a zip archive and cannot be
split, so parallelism is one file per task slot; each decoded row carries its file name,
1-based data row number and the file's modification time as the export time.

Columns are bound by header text (compared with outer and doubled spaces removed), then
cast to their declared types in Spark.
"""

from __future__ import annotations

import gc
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import batched
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import ship_to_executors
from wardline.sources.visit_log import relative_name

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"

# Plain cells and row starts of a sheet, and plain shared strings; the last group catches everything else.
_CELLS = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?: t="(s|n|b|str|e)")?(?:><v>([^<&\r]*)</v></c>|/>|></c>)'
    r'|<row r="([0-9]+)"[^<>/]*>|</row>|(.)', re.DOTALL)
_STRINGS = re.compile(r'<si><t(?: xml:space="preserve")?>([^<&\r]*)</t></si>|<si>(.*?)</si>|</sst>\s*\Z|(.)', re.DOTALL)
# Bytes of a sheet that are taken apart at once, and rows that are passed on at once.
_PIECE = 1 << 20
_BATCH = 10_000


@dataclass(frozen=True)
class ReportLayout:
    """Where the data sits in a workbook and how its columns are bound.

    ``columns`` holds ``(source, column name, Spark type)``. By default ``source`` is the
    header text and the header row follows ``title_rows`` banner rows. With
    ``by_letter`` the sheet has no usable header: ``source`` is a column letter such as
    ``"C"``, and data starts right after ``title_rows`` rows; if ``header_row`` is given,
    every such column needs some text there. Rows count by the numbers the
    sheet gives them, so blank rows that it leaves out change nothing.

    A header that the sheet lacks is an error unless its column is in ``optional``. Date
    cells may hold text or the sheet's serial day numbers: columns of type ``date`` take
    both, and text columns in ``day_texts`` or ``time_texts`` get a number as
    ``dd.MM.yyyy`` or ``dd.MM.yyyy HH:mm:ss``.
    """

    columns: tuple[tuple[str, str, str], ...]
    title_rows: int = 1
    footer_rows: int = 0
    by_letter: bool = False
    header_row: int | None = None
    optional: frozenset[str] = frozenset()
    day_texts: frozenset[str] = frozenset()
    time_texts: frozenset[str] = frozenset()


def _header_key(text: str | None) -> str:
    return re.sub(r"\s+", " ", text or "").strip()


@cache
def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(archive: zipfile.ZipFile) -> str:
    names = set(archive.namelist())
    try:
        book = ET.fromstring(archive.read("xl/workbook.xml"))
        sheet = book.find("m:sheets/m:sheet", _NS)
        rel_id = sheet.get(_REL_NS)
        rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(_PKG_REL):
            if rel.get("Id") == rel_id:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    except (KeyError, AttributeError, ET.ParseError):
        pass
    return "xl/worksheets/sheet1.xml" if "xl/worksheets/sheet1.xml" in names else sorted(
        n for n in names if n.startswith("xl/worksheets/")
    )[0]


def _plain_strings(part: bytes) -> list[str] | None:
    """The shared strings of a part in the plain form that programs write, None for any other form."""
    head, _, items = part.decode("utf-8", "replace").partition("<si>")
    if not _is_plain(head) or "\ufffd" in items:
        return None
    shared = []
    for text, item, other in _STRINGS.findall("<si>" + items):
        if other:
            return None
        try:
            shared.append(_text_of(ET.fromstring(f'<si xmlns="{_NS["m"]}">{item}</si>')) if item else text)
        except ET.ParseError:
            return None
    return shared


def _is_plain(head: str) -> bool:
    """Whether a part begins as UTF-8 with the sheet elements in the default namespace."""
    encoding = re.search(r"<\?xml[^>]*encoding=[\"']([^\"']*)", head)
    return f'xmlns="{_NS["m"]}"' in head and "<!" not in head and (not encoding or encoding[1].lower() == "utf-8")


def _plain_rows(sheet: IO[bytes], shared: list[str]) -> list[tuple[int, list[str | None]]] | None:
    """The rows of a sheet in the plain form that programs write, None for any other form.

    The sheet is read a piece at a time, each ending with a row. Every character has to belong to a
    known row or cell, so what this reads is what an XML parser would read, in a fraction of the time.
    """
    head, found, rest = sheet.read(_PIECE).partition(b"<sheetData>")
    if not found or not _is_plain(head.decode("utf-8", "replace")):
        return None
    rows: list[tuple[int, list[str | None]]] = []
    cells: list[str | None] = []
    more = True
    while more:
        end = rest.rfind(b"</row>") + len(b"</row>") if b"</row>" in rest else 0
        try:
            piece = rest[:end].decode("utf-8")
        except UnicodeDecodeError:
            return None
        for letters, kind, value, number, other in _CELLS.findall(piece):
            if letters:
                index = _column_index(letters)
                if index != len(cells):
                    if index < len(cells):
                        return None
                    cells.extend([None] * (index - len(cells)))
                if kind == "s" and value:
                    value = shared[int(value)]
                elif kind == "b" and value:
                    value = "true" if value == "1" else "false"
                elif not value:
                    value = None
                cells.append(value)
            elif number:
                cells = []
                rows.append((int(number), cells))
            elif other:
                return None
        following = sheet.read(_PIECE)
        more, rest = bool(following), rest[end:] + following
    return rows if rest.lstrip().startswith(b"</sheetData>") else None


def decode_workbook(content: bytes) -> list[tuple[int, list[str | None]]]:
    """``(sheet_row, cells)`` of the first sheet; cells as text, missing cells None."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in archive.namelist():
            part = archive.read("xl/sharedStrings.xml")
            shared = _plain_strings(part)
            if shared is None:
                shared = [_text_of(si) for si in ET.fromstring(part).iterfind("m:si", _NS)]
        name = _first_sheet(archive)
        with archive.open(name) as sheet:
            rows = _plain_rows(sheet, shared)
        return _parsed_rows(archive.read(name), shared) if rows is None else rows


def _parsed_rows(part: bytes, shared: list[str]) -> list[tuple[int, list[str | None]]]:
    """The rows of a sheet in any form."""
    rows = []
    for position, row in enumerate(ET.fromstring(part).iterfind("m:sheetData/m:row", _NS), start=1):
        number = int(row.get("r", position))
        cells: dict[int, str | None] = {}
        for col_position, cell in enumerate(row.iterfind("m:c", _NS)):
            ref = cell.get("r")
            index = _column_index(ref.rstrip("0123456789")) if ref else col_position
            kind = cell.get("t", "n")
            value = cell.find("m:v", _NS)
            if kind == "inlineStr":
                inline = cell.find("m:is", _NS)
                text = _text_of(inline) if inline is not None else None
            elif value is None:
                text = None
            elif kind == "s":
                text = shared[int(value.text)]
            elif kind == "b":
                text = "true" if value.text == "1" else "false"
            else:
                text = value.text
            cells[index] = text
        width = max(cells) + 1 if cells else 0
        rows.append((number, [cells.get(i) for i in range(width)]))
    return rows


def _data_rows(rows, layout: ReportLayout) -> Iterator[tuple[int, list[str | None]]]:
    cells_at = dict(rows)
    last = max(cells_at, default=0) - layout.footer_rows
    first = layout.title_rows + 1
    if layout.by_letter:
        positions = [_column_index(letter) for letter, _name, _type in layout.columns]
        titles = cells_at.get(layout.header_row, []) if layout.header_row else None
        missing = [letter for (letter, _name, _type), p in zip(layout.columns, positions)
                   if titles is not None and not any(titles[p : p + 1])]
        if missing:
            raise ValueError(f"the sheet has no header in column {', '.join(missing)}")
    elif last < first:
        return
    else:
        header = [_header_key(h) for h in cells_at.get(first, [])]
        missing = [text for text, name, _type in layout.columns
                   if _header_key(text) not in header and name not in layout.optional]
        if missing:
            raise ValueError(f"the sheet has no column {', '.join(missing)}")
        keys = [_header_key(text) for text, _name, _type in layout.columns]
        positions = [header.index(key) if key in header else None for key in keys]
        first += 1
    for row_no, sheet_row in enumerate(range(first, last + 1), start=1):
        cells = cells_at.get(sheet_row, [])
        bound = [cells[p] or None if p is not None and p < len(cells) else None for p in positions]
        if any(bound):
            yield row_no, bound


def _decoder(layout_of: Callable[[str], ReportLayout], kept: list[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # sheets give millions of small lists, none of them in a cycle
        try:
            for files in batches:
                for at, (path, content) in enumerate(zip(files["path"], files["content"])):
                    try:
                        rows = list(_data_rows(decode_workbook(content.as_py()), layout_of(path.as_py())))
                    except ValueError as fault:
                        raise ValueError(f"{path}: {fault}") from fault
                    for some in batched(rows, _BATCH):
                        numbers, cells = zip(*some)
                        yield pa.RecordBatch.from_arrays(
                            [*[pa.repeat(files[name][at], len(some)) for name in kept], pa.array(numbers, pa.int64()), pa.array(cells, pa.list_(pa.string()))],
                            [*kept, "row_no", "cells"],
                        )
        finally:
            gc.enable()

    return decode


def _typed(cell: Column, name: str, kind: str, layout: ReportLayout) -> Column:
    """A cell's text as its column's type, serial day numbers as dates."""
    serial = F.when(cell.rlike(r"^\d+(\.\d+)?\z"), cell.cast("double"))
    seconds = F.round(serial * 86400).cast("long")
    moment = F.lit("1899-12-30").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    if kind == "timestamp_ntz":
        return F.coalesce(moment, cell.try_cast(kind))
    if kind == "date":
        return F.coalesce(moment.cast("date"), cell.try_cast("date"))
    if name in layout.day_texts:
        return F.coalesce(F.date_format(moment, "dd.MM.yyyy"), cell)
    if name in layout.time_texts:
        return F.coalesce(F.date_format(moment, "dd.MM.yyyy HH:mm:ss"), cell)
    return cell.try_cast(kind)


def decoded_workbooks(
    spark: SparkSession, root: str, layout_of: Callable[[str], ReportLayout], about: Mapping[str, Column], pattern: str = "*.xlsx"
) -> DataFrame:
    """``row_no`` and ``cells`` (texts in the layout's order) of all workbooks, each read by its own layout.

    Before them stand ``exported_at`` and the text columns ``about`` each file, taken once from its ``path``.
    """
    ship_to_executors(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(root)
    known = files.select("path", "content", F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"), *[c.alias(n) for n, c in about.items()])
    texts = "".join(f"{name} string, " for name in about)
    return known.mapInArrow(_decoder(layout_of, ["exported_at", *about]), f"exported_at timestamp_ntz, {texts}row_no long, cells array<string>")


def typed_cells(layout: ReportLayout) -> list[Column]:
    """The layout's columns in their declared types, from ``cells``."""
    return [_typed(F.get(F.col("cells"), i), name, kind, layout).alias(name) for i, (_header, name, kind) in enumerate(layout.columns)]


def scan_workbooks(spark: SparkSession, root: str, layout: ReportLayout, pattern: str = "*.xlsx") -> DataFrame:
    """Typed rows of every workbook export under ``root``. Empty text is null; rows without any value are left out."""
    about = {"file_name": relative_name(F.col("path"), root, encoded=False)}
    return decoded_workbooks(spark, root, lambda _path: layout, about, pattern).select("file_name", "row_no", "exported_at", *typed_cells(layout))


# Prescription export: columns by sheet letter; 12 banner rows above the data, 18 footer rows.
PRESCRIPTIONS_LAYOUT = ReportLayout(
    columns=(
        ("C", "serial_no", "string"),
        ("D", "issued_on", "string"),
        ("E", "doctor", "string"),
        ("I", "insurance_no", "string"),
        ("L", "person", "string"),
        ("N", "category_code", "string"),
        ("P", "address", "string"),
        ("S", "drug", "string"),
        ("X", "quantity", "double"),
    ),
    title_rows=12,
    footer_rows=18,
    by_letter=True,
    header_row=1,
    day_texts=frozenset({"issued_on"}),
)

# Booking export: columns by sheet letter; header and 2 banner rows above the data, 4 footer rows.
BOOKINGS_LAYOUT = ReportLayout(
    columns=(
        ("A", "division", "string"),
        ("C", "office", "string"),
        ("H", "person_raw", "string"),
        ("K", "slot_at", "timestamp_ntz"),
        ("O", "status", "string"),
    ),
    title_rows=3,
    footer_rows=4,
    by_letter=True,
    header_row=1,
)

# Exports with one title row and a header row: header texts of the source system and the columns they bind to.
CHECKUPS_LAYOUT = ReportLayout(
    columns=(
        ("ОГРН", "org_id", "bigint"),
        ("Структурное подразделение", "unit", "string"),
        ("ФИО пациента", "person", "string"),
        ("Номер МКАБ", "record_no", "string"),
        ("Врач подписывающий заключение диспансеризации", "doctor", "string"),
        ("Причина закрытия", "close_reason", "string"),
        ("Вид обследования", "exam_type", "string"),
        ("Дата закрытия карты диспансеризации", "closed_at", "string"),
        ("Дата создания карты диспансеризации", "card_created_at", "string"),
        ("Дата рождения", "birth_date", "string"),
        ("Статус актуальный", "status_text", "string"),
        ("Текст сообщения", "message", "string"),
    ),
    day_texts=frozenset({"birth_date"}),
    time_texts=frozenset({"closed_at", "card_created_at"}),
)
TELE_CLOSURES_LAYOUT = ReportLayout(
    columns=(
        ("ОГРН медицинской организации", "org_id", "bigint"),
        ("Наименование медицинской организации", "org_name", "string"),
        ("ФИО пациента", "person", "string"),
        ("Закрытие диспансеризации через телемедицинские консультации", "closed_at", "string"),
    ),
    time_texts=frozenset({"closed_at"}),
)
DOCTOR_SLOTS_LAYOUT = ReportLayout(
    columns=(
        ("ОГРН", "org_id", "bigint"),
        ("Врач", "doctor", "string"),
        ("Дата", "slot_day", "string"),
        ("Всего", "slots_total", "int"),
        ("Занято", "booked", "int"),
    ),
    day_texts=frozenset({"slot_day"}),
)
DOCTOR_SCHEDULE_LAYOUT = ReportLayout(
    columns=(
        ("ОГРН", "org_id", "bigint"),
        ("ФИО врача", "doctor", "string"),
        ("Подразделение", "division", "string"),
        ("Должность", "job_title", "string"),
    ),
)
AMBULANCE_CALLS_LAYOUT = ReportLayout(
    columns=(
        ("ОГРН", "org_id", "bigint"),
        ("Фамилия", "surname", "string"),
        ("Возраст", "age", "int"),
        ("Пол", "sex", "string"),
        ("Дата и время приема вызова", "called_at", "string"),
        ("Диагноз, поставленный СМП", "smp_diagnosis", "string"),
        ("Сопоставление диагноза СМП и и диагноза ДН", "diagnosis_match", "string"),
        ("Дата постановки на д-учет", "enrolled_on", "date"),
    ),
    time_texts=frozenset({"called_at"}),
)
FOLLOWUP_CARDS_LAYOUT = ReportLayout(
    columns=(
        ("ОГРН", "org_id", "bigint"),
        ("Фамилия И.О. Больного (И.О. кратко)", "short_name", "string"),
        ("Возраст", "age", "int"),
        ("Дата открытия карты ДН", "opened_on", "date"),
        ("Шифр д-за по МКБ-Х", "diagnosis", "string"),
        ("mkabid", "mkab_id", "string"),
    ),
)
PALLIATIVE_REGISTER_LAYOUT = ReportLayout(
    columns=(
        ("ОГРН", "org_id", "bigint"),
        ("Подразделение", "unit", "string"),
        ("Фамилия пациента", "last_name", "string"),
        ("Имя пациента", "first_name", "string"),
        ("Отчество пациента", "middle_name", "string"),
        ("Год рождения пациента", "birth_year", "int"),
        ("Возраст пациента", "age", "int"),
        ("Дата последнего ТАПа", "last_visit_at", "string"),
    ),
    time_texts=frozenset({"last_visit_at"}),
)

CERTIFICATES_LAYOUT = ReportLayout(
    columns=(
        ("ОГРН", "org_id", "bigint"),
        ("Подразделение", "unit", "string"),
        ("Фамилия", "surname", "string"),
        ("Дата рождения", "birth_date", "date"),
        ("Дата постановки диагноза", "diagnosed_at", "string"),
        ("Врач", "doctor", "string"),
        ("Номер справки", "certificate_no", "string"),
        ('Признак "необходимо сформировать справку по форме 095/у" для ТАП', "required", "int"),
        ('Признак "справка сформирована корректно"', "correct", "int"),
    ),
    time_texts=frozenset({"diagnosed_at"}),
)
