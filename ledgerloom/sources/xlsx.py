"""Read the cell values of an xlsx file as text. Runs on executors and needs only the standard library."""

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that the zip, XML and number parsers can raise on a corrupt or invalid workbook.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in date number formats (ECMA-376, part 1, 18.8.30).
BUILT_IN_DATE_FORMATS = {
    *range(14, 18),
    22,
    *range(27, 32),
    *range(34, 37),
    *range(50, 59),
}

# Sheets up to this size are parsed whole, which is faster. Larger ones are streamed by row to limit memory use.
SMALL_SHEET_BYTES = 256 * 1024


class Workbook:
    """An open xlsx file: its sheets in order, plus the shared strings and styles needed to read cells."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._relations("").values())["officeDocument"]
        relations = self._relations(workbook_part)
        parts = dict(relations.values())
        root = self._xml(workbook_part)
        self._ns = root.tag[: root.tag.find("}") + 1]
        self.tabs = [
            (sheet.attrib["name"], relations[_local_attributes(sheet)["id"]][1])
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        ]
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )
        shared_strings = (
            self._xml(parts["sharedStrings"]).iterfind("{*}si")
            if "sharedStrings" in parts
            else ()
        )
        self._shared = dict(enumerate(map(self._rich_text, shared_strings)))
        self._date_styles = (
            _date_styles(self._xml(parts["styles"])) if "styles" in parts else set()
        )

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cell values of each non-empty row. Missing, empty and error cells are None."""
        row_number = 0
        row_tag = self._ns + "row"
        cell_tag = self._ns + "c"
        column_number = cache(_column_number)
        with self._archive.open(part) as sheet:
            if self._archive.getinfo(part).file_size <= SMALL_SHEET_BYTES:
                rows = ElementTree.fromstring(sheet.read()).iter(row_tag)
            else:
                rows = (
                    element
                    for _, element in ElementTree.iterparse(sheet)
                    if element.tag == row_tag
                )
            for row in rows:
                row_number, column, cell_values = (
                    int(row.get("r", row_number + 1)),
                    0,
                    {},
                )
                if not 0 < row_number < 2**31:
                    raise ValueError(f"impossible row number {row_number}")
                for cell in row.findall(cell_tag):
                    column = (
                        column_number(cell.get("r", "").rstrip("0123456789"))
                        or column + 1
                    )
                    if text := self._cell_text(cell):
                        cell_values[column] = text
                row.clear()
                if cell_values:
                    yield row_number, list(
                        map(cell_values.get, range(1, max(cell_values) + 1))
                    )

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            string_item = cell.find(self._ns + "is")
            return None if string_item is None else self._rich_text(string_item)
        value = cell.findtext(self._ns + "v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self._date_styles
            return (
                is_date and _format_serial_date(float(value), self._from_1904)
            ) or _format_number(value)
        if cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        return value.partition("T")[0] if cell_type == "d" else _unescape(value)

    def _rich_text(self, string_item: Element) -> str:
        """Concatenate the plain text and the rich text runs, ignoring phonetic guides."""
        text = string_item.findtext(self._ns + "t", "")
        for run in string_item.findall(self._ns + "r"):
            text += run.findtext(self._ns + "t", "")
        return _unescape(text)

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of `part` to the relationship's type and target path."""
        directory, filename = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._xml(posixpath.join(directory, "_rels", f"{filename}.rels"))
        }

    def _xml(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))


def _local_attributes(element: Element) -> dict[str, str]:
    return {name.rpartition("}")[2]: value for name, value in element.items()}


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    is_date = dict.fromkeys(map(str, BUILT_IN_DATE_FORMATS), True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = set(
            re.sub(
                r'"[^"]*"|\[(?![hms]+\])[^]]*\]|[\\_*].',
                "",
                num_fmt.get("formatCode", "").lower(),
            )
        )
        is_date[num_fmt.get("numFmtId")] = bool(tokens & {"d", "y"}) or tokens & {
            "h",
            "m",
            "s",
        } == {"m"}
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if is_date.get(style.get("numFmtId"))
    }


def _column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for `A`, 27 for `AA`, and 0 if the cell has no reference."""
    if not re.fullmatch("[A-Za-z]{0,3}", letters):
        raise ValueError(f"impossible column {letters}")
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number


def _format_serial_date(serial: float, is_1904_system: bool) -> str | None:
    """Convert an Excel serial date to an ISO date string, or return None if it is out of range."""
    # The 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        date(1904, 1, 1)
        if is_1904_system
        else date(1899, 12, 31 if serial < 60 else 30)
    )
    return (
        str(epoch + timedelta(days=int(serial)))
        if 0 <= serial < (date.max - epoch).days + 1
        else None
    )


def _format_number(value: str) -> str:
    """Format a number as a plain decimal, with no exponent or trailing fractional zeros."""
    if len(value) < 20 and value.isdecimal() and value[0] != "0":
        return value
    if not math.isfinite(float(value)):
        raise ValueError(f"impossible number {value}")
    text = format(Decimal(value), "f") if float(value) else "0"
    return text.rstrip("0").rstrip(".") if "." in text else text


def _unescape(text: str) -> str:
    """Decode escapes such as `_x000D_`, which xlsx uses for characters that XML cannot represent."""
    if "_x" not in text:
        return text
    return re.sub(
        r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_",
        lambda match: chr(int(match[1], 16)),
        text,
    )
