"""Workbook decoding on workbooks built by the test: inline and shared strings, gaps, banners.

Names and numbers in the sheets are made up for the test.
"""

from __future__ import annotations

import datetime
import io
import os
import tempfile
import tracemalloc
import zipfile

import pytest

from wardline.sources.visit_log import visit_log_scan
from wardline.sources.workbooks import ReportLayout, decode_workbook, scan_workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _letter(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        out = chr(65 + rem) + out
    return out


def _sheet(rows) -> bytes:
    """Inline strings for text, numbers as numbers, None as a missing cell."""
    xml_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{_letter(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("xl/worksheets/sheet1.xml", sheet)
    return buffer.getvalue()


def test_decode_keeps_gaps_and_types():
    rows = decode_workbook(_sheet([["Отчёт"], ["a", None, "c"], [1, 2.5, None]]))
    assert rows == [(1, ["Отчёт"]), (2, ["a", None, "c"]), (3, ["1", "2.5"])]


def _shared_sheet(rows: str, strings: str, prefix: str = "") -> bytes:
    """A workbook of the given row and string elements, with texts in the shared strings."""
    p, ns = (f"{prefix}:", f":{prefix}") if prefix else ("", "")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("xl/worksheets/sheet1.xml", f'<{p}worksheet xmlns{ns}="{_MAIN}"><{p}sheetData>{rows}</{p}sheetData><{p}pageMargins left="1"/></{p}worksheet>')
        archive.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{strings}</sst>')
    return buffer.getvalue()


def test_every_way_to_write_a_sheet_reads_alike():
    strings = '<si><t>a</t></si><si><t xml:space="preserve"> b &amp;&#13;\r\nc</t></si><si><r><t>d</t></r><r><t>e</t></r></si>'
    cells = '<c r="A2" t="s"><v>1</v></c><c r="B2" s="3"/><c r="D2" t="s"><v>2</v></c><c r="AA2" t="b"><v>1</v></c>'
    line = [" b &\r\nc", None, None, "de", *[None] * 22, "true"]
    plain = f'<row r="2" spans="1:27">{cells}</row><row r="5"></row><row r="7"><c r="A7"><v>1.5</v></c></row>'
    expected = [(2, line), (5, []), (7, ["1.5"])]
    assert decode_workbook(_shared_sheet(plain, strings)) == expected
    for other in (
        plain.replace('<row r="5"></row>', '<row r="5"/>'),
        plain.replace("<v>1.5</v>", "<f>3/2</f><v>1.5</v>"),
        plain.replace("<v>1.5</v>", "<v>1&#46;5</v>"),
        plain.replace('r="A2" t="s"', 't="s" r="A2"'),
        plain.replace("</row>", "</row><!-- <row r='9'></row> -->", 1),
    ):
        assert decode_workbook(_shared_sheet(other, strings)) == expected, other
    prefixed = plain.replace("</", "</x:").replace("<row", "<x:row").replace("<c ", "<x:c ").replace("<v>", "<x:v>")
    assert decode_workbook(_shared_sheet(prefixed, strings, "x")) == expected


def test_long_sheets_are_read_without_a_tree_of_their_cells():
    cells = "".join(f'<c r="{c}{{0}}" t="s"><v>0</v></c>' for c in "ABCDEFGH")
    content = _shared_sheet("".join(f'<row r="{r}">{cells.format(r)}</row>' for r in range(1, 40_001)), "<si><t>a</t></si>")
    tracemalloc.start()
    try:
        rows = decode_workbook(content)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(rows) == 40_000 and rows[-1] == (40_000, ["a"] * 8)
    assert peak < 40e6, peak


def test_scan_by_header_and_by_letter(spark):
    root = tempfile.mkdtemp(prefix="wardline-books-")
    os.makedirs(os.path.join(root, "day1"))
    with open(os.path.join(root, "day1", "a.xlsx"), "wb") as handle:
        handle.write(_sheet([["Отчёт за период"], ["Фамилия", "  Номер   справки ", "Возраст"],
                             ["Тестов", "N1", 40], ["Пробов", None, 51], ["Итого: 2"]]))
    with open(os.path.join(root, "b.xlsx"), "wb") as handle:
        handle.write(_sheet([["баннер"], ["баннер 2"], [None, None, "S-1", "01.11.2026"],
                             [None, None, "S-2", None], ["подвал"]]))
    by_header = ReportLayout(
        columns=(("Фамилия", "surname", "string"), ("Номер справки", "certificate_no", "string"),
                 ("Возраст", "age", "int"), ("Нет такого", "absent", "string")),
        title_rows=1, footer_rows=1, optional=frozenset({"absent"}),
    )
    got = scan_workbooks(spark, root, by_header, pattern="a.xlsx")
    assert [tuple(r) for r in got.select("file_name", "row_no", "surname", "certificate_no", "age", "absent")
            .orderBy("row_no").collect()] == [
        ("day1/a.xlsx", 1, "Тестов", "N1", 40, None),
        ("day1/a.xlsx", 2, "Пробов", None, 51, None),
    ]
    by_letter = ReportLayout(columns=(("C", "serial_no", "string"), ("D", "issued_on", "string")),
                             title_rows=2, footer_rows=1, by_letter=True)
    got = scan_workbooks(spark, root, by_letter, pattern="b.xlsx")
    assert [tuple(r) for r in got.select("file_name", "row_no", "serial_no", "issued_on")
            .orderBy("row_no").collect()] == [("b.xlsx", 1, "S-1", "01.11.2026"), ("b.xlsx", 2, "S-2", None)]


def test_rows_left_out_of_the_sheet_move_nothing(spark):
    root = tempfile.mkdtemp(prefix="wardline-books-")
    sheet = _sheet([[None], ["b", "a"], [1, "x"], [None], [2, "y"]])
    archive = zipfile.ZipFile(io.BytesIO(sheet))
    xml = archive.read("xl/worksheets/sheet1.xml").decode().replace('<row r="1"></row>', "").replace('<row r="4"></row>', "")
    with zipfile.ZipFile(os.path.join(root, "a.xlsx"), "w") as out:
        out.writestr("xl/worksheets/sheet1.xml", xml)
    layout = ReportLayout(columns=(("a", "a", "string"), ("b", "b", "int")), title_rows=1)
    got = scan_workbooks(spark, root, layout).select("row_no", "a", "b").orderBy("row_no").collect()
    assert [tuple(r) for r in got] == [(1, "x", 1), (3, "y", 2)]


def test_missing_header_is_named(spark):
    root = tempfile.mkdtemp(prefix="wardline-books-")
    with open(os.path.join(root, "a.xlsx"), "wb") as handle:
        handle.write(_sheet([["Отчёт"], ["a"], ["x"]]))
    layout = ReportLayout(columns=(("a", "a", "string"), ("Врач", "doctor", "string")))
    with pytest.raises(Exception, match="Врач"):
        scan_workbooks(spark, root, layout).collect()


def test_serial_numbers_become_dates(spark):
    root = tempfile.mkdtemp(prefix="wardline-books-")
    with open(os.path.join(root, "a.xlsx"), "wb") as handle:
        handle.write(_sheet([["day", "text", "time"], [46272, 46272, 46272.5], ["2026-09-07", "07.09.2026", "7.9.2026 1:02:03"]]))
    layout = ReportLayout(
        columns=(("day", "day", "date"), ("text", "text", "string"), ("time", "time", "string")),
        title_rows=0, day_texts=frozenset({"text"}), time_texts=frozenset({"time"}),
    )
    got = scan_workbooks(spark, root, layout).select("day", "text", "time").orderBy("row_no").collect()
    day = datetime.date(2026, 9, 7)
    assert [tuple(r) for r in got] == [(day, "07.09.2026", "07.09.2026 12:00:00"), (day, "07.09.2026", "7.9.2026 1:02:03")]


def test_doubled_quotes_stay_in_their_cell(spark):
    root = tempfile.mkdtemp(prefix="wardline-csv-")
    with open(os.path.join(root, "a.csv"), "w", encoding="utf-8") as handle:
        handle.write('last_name,first_name,middle_name,birth_year,mkab_number,tap_date\n"A ""B"", C",D,,1950,7,2026-09-07\n')
    row = visit_log_scan(spark, root).first()
    assert (row.last_name, row.first_name, row.birth_year) == ('A "B", C', "D", 1950)


HEADER = "last_name,first_name,middle_name,birth_year,mkab_number,tap_date"


def test_records_are_exact_wherever_files_are_cut(spark):
    rows = [(f"N{i}", "line\nbreak" * (i % 3), 'a "b", c' if i % 5 == 0 else "", 1900 + i, "x" * (i % 7), "2026-09-07") for i in range(300)]
    rows[40] = ('"\n\n"', "\r\n", ",", 1, "é", "\n" * 50)

    def cell(v) -> str:
        return '"' + str(v).replace('"', '""') + '"' if set(str(v)) & set('",\n\r') else str(v)

    root = tempfile.mkdtemp(prefix="wardline-csv-")
    for name, end in (("a+b %20.csv", "\n"), ("c.csv", "\r\n")):
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(end.join([HEADER, *[",".join(map(cell, r)) for r in rows[:100]], "", ",,,,,", *[",".join(map(cell, r)) for r in rows[100:]], ""]))
    expected = {(name, i + 1 + 2 * (i >= 100), *[v or None for v in row]) for name in ("a+b %20.csv", "c.csv") for i, row in enumerate(rows)}
    for size in ("97", "1009", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = [tuple(r) for r in visit_log_scan(spark, root).drop("exported_at").collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(got) == len(expected) and set(got) == expected, size


def test_missing_csv_column_is_named(spark):
    root = tempfile.mkdtemp(prefix="wardline-csv-")
    with open(os.path.join(root, "a.csv"), "w", encoding="utf-8") as handle:
        handle.write("last_name,first_name,birth_year\nA,B,1\n")
    with pytest.raises(Exception, match="a.csv has no column middle_name"):
        visit_log_scan(spark, root).collect()
