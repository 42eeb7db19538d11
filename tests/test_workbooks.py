"""Test workbook parsing and feed loading. The corrupt files are synthetic test data."""

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from ledgerloom import schemas
from ledgerloom.masterdata.layouts import MATERIALS
from ledgerloom.sources import workbooks, xlsx
from tests.spreadsheets import make_workbook_file, workbook
from tests.support import make_df


def decode(spark, content: bytes, tab: str = workbooks.LAST_TAB):
    files_df = make_df(
        spark, schemas.WORKBOOK_FILES, {"file_path": "f", "file_bytes": content}
    )
    return workbooks.read_sheets(
        files_df.select("file_path", "file_bytes", lit(tab).alias("tab"))
    ).collect()


def test_parses_all_cell_types_as_strings(spark):
    expected_by_cell_xml = {
        '<c t="s"><v>0</v></c>': " 01 ",
        '<c t="s"><v>1</v></c>': "two runs",
        '<c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>_x005F_x0041_</t></r></is></c>': "a\r_x0041_",
        '<c t="str"><f>A1</f><v>cached</v></c>': "cached",
        '<c t="e"><v>#N/A</v></c>': None,
        '<c t="inlineStr"><is><t/></is></c>': None,
        '<c s="1"/>': None,
        '<c t="b"><v>1</v></c>': "TRUE",
        "<c><v>2.00002628E8</v></c>": "200002628",
        "<c><v>1.50E-7</v></c>": "0.00000015",
        "<c><f>1*1</f><v>1200.00</v></c>": "1200",
        "<c><v>-0.0</v></c>": "0",
        '<c s="1"><v>45292.75</v></c>': "2024-01-01",
        '<c s="1"><v>59</v></c>': "1900-02-28",
        '<c s="1"><v>1E9</v></c>': "1000000000",
        '<c s="2"><v>61</v></c>': "1900-03-01",
        '<c s="3"><v>61</v></c>': "61",
        '<c t="d"><v>2024-05-06T00:00:00</v></c>': "2024-05-06",
    }
    shared_strings_xml = (
        '<si><t xml:space="preserve"> 01 </t></si>'
        "<si><r><t>two </t></r><r><t>runs</t></r><rPh><t>no</t></rPh></si>"
    )
    styles_xml = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    (row,) = decode(
        spark,
        workbook(
            {"Data": f"<row>{''.join(expected_by_cell_xml)}</row>"},
            shared_strings_xml,
            styles_xml,
        ),
    )
    assert (row.sheet_row, row.cells) == (1, list(expected_by_cell_xml.values()))


def test_parses_small_and_large_sheets_consistently():
    def round_trip_rows(row_count: int) -> list:
        book = xlsx.Workbook(
            workbook({"Data": [[f"row {i}", None, i] for i in range(row_count)]})
        )
        return list(book.rows(book.tabs[0][1]))

    for row_count in (3, xlsx.SMALL_SHEET_BYTES // 20):
        assert round_trip_rows(row_count) == [
            (i + 1, [f"row {i}", None, str(i)]) for i in range(row_count)
        ]


def test_preserves_sparse_cell_positions_and_supports_1904_date_system(spark):
    rows_xml = '<row r="3"><c r="AB3" s="1"><v>1</v></c></row><row r="9"/>'
    (row,) = decode(
        spark, workbook({"Data": rows_xml}, properties='<workbookPr date1904="1"/>')
    )
    assert (row.sheet_row, row.cells) == (3, [None] * 27 + ["1904-01-02"])


@pytest.mark.parametrize(
    "tab, expected",
    [
        (workbooks.FIRST_TAB, "a"),
        (workbooks.LAST_TAB, "c"),
        ("B", "b"),
        (workbooks.EVERY_TAB, "abc"),
    ],
)
def test_selects_tabs_by_position_or_name(spark, tab, expected):
    content = workbook({"A": [["a"]], "B": [["b"]], "C": [["c"]]})
    assert "".join(row.cells[0] for row in decode(spark, content, tab)) == expected


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"material,name\n",
        workbook({"Groups": [["a"]]})[:-20],
        workbook({"Other": [["a"]]}),
        workbook({"Groups": "<row><c><v>1</v></c></row><row><c>"}),
        workbook(
            {"Groups": '<row><c><v>1</v></c></row><row><c t="s"><v>7</v></c></row>'}
        ),
        workbook({"Groups": "<row><c><v>1E999999999</v></c></row>"}),
        workbook(
            {"Groups": '<row><c t="s"><v>-1</v></c></row>'}, "<si><t>last</t></si>"
        ),
    ],
    ids=[
        "empty",
        "no zip",
        "cut off",
        "tab missing",
        "unclosed tag",
        "unknown string",
        "endless number",
        "string -1",
    ],
)
def test_corrupt_file_returns_error_and_no_data_rows(spark, content):
    (row,) = decode(spark, content, "Groups")
    assert row.damage and row.cells is None


def target(channel: str, amount: int, year: int = 2024) -> list:
    return ["1000", date(year, 1, 1), "01", channel, amount]


@pytest.fixture
def three_feeds(warehouse_of):
    """Channel 01 has changed and has an out-of-scope row for 09, 02 has a corrupt file, and 03 is unchanged."""
    existing_rows = [
        target("01", 1),
        target("01", 2, year=2022),
        target("02", 3),
        target("03", 4),
        target(None, 5),
    ]
    return warehouse_of(
        sales_targets=[
            dict(zip(schemas.SALES_TARGETS.names, row)) for row in existing_rows
        ],
        workbook_files=[
            make_workbook_file(
                "/a/plan.xlsx",
                "targets",
                [target("01", 10), [None, "sum"], target("09", 11)],
                "1000",
                "01",
            ),
            make_workbook_file(
                "/a/old.xlsx",
                "targets",
                [target("01", 12)],
                "1000",
                "01",
                changed=False,
            ),
            make_workbook_file(
                "/b/plan.xlsx", "targets", [target("02", 20)], "1000", "02"
            ),
            make_workbook_file(
                "/b/bad.xlsx", "targets", b"damaged", "1000", "02", changed=False
            ),
            make_workbook_file(
                "/c/bad.xlsx", "targets", b"damaged", "1000", "03", changed=False
            ),
        ],
    )


EXPECTED_AFTER_LOAD = Counter([2, 3, 4, 5, 10, 11, 12])
