"""Helpers that build xlsx test files, and a simple reference reader for validating the library's reader."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
EXCEL_EPOCH = date(1899, 12, 30)
STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    shared_strings: str = "",
    styles: str = STYLES,
    properties: str = "",
) -> bytes:
    """Build an xlsx file. Each sheet is either rows of text, numbers, dates and None, or the raw XML of its rows.

    Worksheet files are numbered in reverse tab order to simulate a workbook whose tabs have been reordered.
    """
    parts = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    relationships = [("worksheet", part) for part in parts]
    relationships += [
        ("styles", "styles.xml"),
        ("sharedStrings", "/xl/sharedStrings.xml"),
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", _relations([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr("xl/_rels/workbook.xml.rels", _relations(relationships))
        archive.writestr(
            "xl/workbook.xml",
            _document_xml("workbook", f"{properties}<sheets>{sheets_xml}</sheets>"),
        )
        archive.writestr("xl/styles.xml", _document_xml("styleSheet", styles))
        archive.writestr("xl/sharedStrings.xml", _document_xml("sst", shared_strings))
        for part, rows in zip(parts, sheets.values()):
            xml = (
                rows
                if isinstance(rows, str)
                else "".join(map(_row_xml, range(1, len(rows) + 1), rows))
            )
            archive.writestr(
                f"xl/{part}",
                _document_xml("worksheet", f"<sheetData>{xml}</sheetData>"),
            )
    return buffer.getvalue()


def make_workbook_file(
    path: str,
    feed_kind: str,
    content: bytes | Sequence[Sequence],
    *scope: str | None,
    changed: bool = True,
) -> dict:
    """Build a `workbook_files` row. `content` is the file's bytes, or the data rows (without header) of its only sheet."""
    if not isinstance(content, bytes):
        content = workbook({"Groups": [["header"], *content]})
    load_marks = ["2024-01-01"] if changed else ["2024-02-01", "2024-01-01"]
    metadata = {
        "file_path": path,
        "feed_kind": feed_kind,
        "modified_at": "2024-02-01",
        "load_marks": load_marks,
    }
    return {
        **metadata,
        **dict(zip(("scope_owner", "scope_channel", "scope_division"), scope)),
        "file_bytes": content,
    }


def read_tabs(content: bytes) -> list[tuple[str, dict[int, dict[int, str]]]] | None:
    """Return each sheet's name and its non-empty cells by row and column, or None if the file is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_inner_text(element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    def get_cell_text(cell) -> str:
        cell_type = cell.getAttribute("t")
        value = get_inner_text(cell, "v")
        if cell_type or not value:
            return (
                shared_strings[int(value)]
                if cell_type == "s"
                else {"inlineStr": get_inner_text(cell, "t"), "str": value}.get(
                    cell_type, ""
                )
            )
        if cell.getAttribute("s") == "1":
            return str(EXCEL_EPOCH + timedelta(days=int(float(value))))
        return f"{Decimal(value).normalize():f}"

    shared_strings = [
        get_inner_text(item, "t")
        for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = []
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows: dict[int, dict[int, str]] = {}
        for cell in find_elements("xl/" + parts_by_id[sheet.getAttribute("r:id")], "c"):
            column_letter, row_number = re.fullmatch(
                r"([A-Z])(\d+)", cell.getAttribute("r")
            ).groups()
            if get_cell_text(cell):
                rows.setdefault(int(row_number), {})[ord(column_letter) - 64] = (
                    get_cell_text(cell)
                )
        sheets.append((sheet.getAttribute("name"), rows))
    return sheets


def _document_xml(root: str, body: str) -> str:
    return f'<{root} xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">{body}</{root}>'


def _relations(relationships: Sequence[tuple[str, str]]) -> str:
    entries = (
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def _row_xml(number: int, values: Sequence) -> str:
    cells = (
        _cell_xml(f"{chr(65 + index)}{number}", value)
        for index, value in enumerate(values)
        if value is not None
    )
    return f'<row r="{number}">{"".join(cells)}</row>'


def _cell_xml(address: str, value) -> str:
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - EXCEL_EPOCH).days}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'
