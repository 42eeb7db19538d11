"""Row-by-row reference implementation of the workbook loads in plain Python."""

import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from tests.spreadsheets import read_tabs
from tests.support import read_input

EPOCH = datetime(1970, 1, 1)
TABLES = {"targets": "sales_targets", "customers": "customer_master"}


def parse_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def parse_money(text: str | None) -> Decimal | None:
    if text and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def parse_row(kind: str, cells: dict[int, str]) -> tuple:
    if kind == "targets":
        parsers = {2: parse_date, 5: parse_money}
        return tuple(
            parsers.get(column, lambda text: text)(cells.get(column))
            for column in range(1, 21)
        )
    columns = [*range(1, 7), *range(8, 23), 7] if kind == "customers" else range(1, 8)
    return tuple(cells.get(column) for column in columns)


class WorkbookShare:
    """The workbook files in an input directory, with their expected load results."""

    def __init__(self, input_dir):
        self.folder = input_dir
        self.files = read_input(input_dir, "workbook_files")
        files_by_feed = defaultdict(list)
        for file in self.files:
            tabs = file["tabs"] = read_tabs(file["file_bytes"]) or []
            is_materials = file["feed_kind"] == "materials"
            file["sheet"] = (
                dict(tabs).get("Groups") if is_materials or not tabs else tabs[-1][1]
            )
            file["mark"] = max(filter(None, [EPOCH, *(file["load_marks"] or [])]))
            file["changed"] = file["modified_at"] > file["mark"]
            scope = (
                ()
                if is_materials
                else (
                    file["scope_owner"],
                    file["scope_channel"],
                    file["scope_division"],
                )
            )
            files_by_feed[file["feed_kind"], scope].append(file)
        for files in files_by_feed.values():
            load_status = (
                "failed" if any(file["sheet"] is None for file in files) else "loaded"
            )
            for file in files:
                file["status"] = (
                    load_status if any(file["changed"] for file in files) else "skipped"
                )

    def of(self, *kinds: str, **filters) -> list[dict]:
        return [
            file
            for file in self.files
            if file["feed_kind"] in kinds and filters.items() <= file.items()
        ]

    def rows(self, *kinds: str, **filters) -> list[tuple[dict, int, dict[int, str]]]:
        """Return the file, row number and cells of each data row."""
        return [
            (file, *row)
            for file in self.of(*kinds, **filters)
            for row in filter_data_rows(file["sheet"] or {})
        ]

    def typed(self, kind: str, **filters) -> list[tuple]:
        return [parse_row(kind, cells) for _, _, cells in self.rows(kind, **filters)]

    def stored(self, kind: str) -> list[tuple]:
        return (
            [tuple(row.values()) for row in read_input(self.folder, TABLES[kind])]
            if kind in TABLES
            else []
        )

    def of_every_feed(self, kind: str) -> list[tuple]:
        """Return the parsed rows of feeds with no corrupt file, plus the stored rows of the failed feeds."""
        get_scope = itemgetter("scope_owner", "scope_channel", "scope_division")
        corrupt_files = self.of(kind, sheet=None)
        retained_rows = [
            row
            for row in self.stored(kind)
            if not all(failed_test(file, row) for file in corrupt_files)
        ]
        failed_scopes = set(map(get_scope, corrupt_files))
        return retained_rows + [
            parse_row(kind, cells)
            for file, _, cells in self.rows(kind)
            if get_scope(file) not in failed_scopes
        ]

    def after_load(self, kind: str) -> list[tuple]:
        loaded_files = self.of(kind, status="loaded")
        retained_rows = [
            row
            for row in self.stored(kind)
            if all(failed_test(file, row) for file in loaded_files)
        ]
        return retained_rows + self.typed(kind, status="loaded")


def filter_data_rows(
    sheet: dict[int, dict[int, str]],
) -> list[tuple[int, dict[int, str]]]:
    return [
        (row_number, cells)
        for row_number, cells in sheet.items()
        if row_number > 1 and 1 in cells
    ]


def failed_test(file: dict, row: tuple) -> tuple[str, int] | None:
    """Return the name and column of the first scope check a parsed row fails, or None if it is in the file's scope."""
    owner, period, division, channel = row[:4]
    if owner is None or owner != file["scope_owner"]:
        return "owner", 1
    if file["scope_channel"] not in (None, channel):
        return "channel", 4
    if file["scope_division"] not in (None, division):
        return "division", 3
    if file["feed_kind"] == "targets" and (
        period is None or period.year not in (2023, 2024)
    ):
        return "period", 2
    return None
