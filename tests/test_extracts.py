"""Tests for requesting, parsing and reloading extracts. The malformed payloads are synthetic."""

import json
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from ledgerloom import Settings, schemas
from ledgerloom.extracts import quality
from ledgerloom.plans import extraction
from ledgerloom.sinks.table import Table
from ledgerloom.sources import payloads
from ledgerloom.sources.extraction import (
    LiveSource,
    build_daily_requests,
    split_requests_by_bounds,
)
from ledgerloom.sources.paging import cut_into_pages
from ledgerloom.sources.payloads import BILLING, GL
from tests.support import (
    to_multiset,
    configured,
    day,
    make_df,
    parse_timestamp,
    make_page,
)

THREE_DAY_SETTINGS = Settings(
    day("2024-02-10"), billing_start=day("2024-02-08"), lookback_days=2
)


def billing_pages(spark, *contents):
    pages = (
        make_page(page_id, "billing", "2024-01-01", content)
        for page_id, content in enumerate(contents)
    )
    return payloads.filter_feed_pages(
        make_df(spark, schemas.ERP_PAGES, *pages), BILLING
    )


def make_posting(posting_date: str | None, line_text: str) -> dict:
    return {"POSTING_DATE": posting_date, "LINE_TEXT": line_text}


def test_record_count_is_null_for_malformed_pages(spark):
    expected_counts = {
        '{"DATA":[]}': 0,
        ' {"OTHER":1,"DATA":[{},{"A":[1]}]}\n': 2,
        '{"DATA":[{},null,5,[{}]]}': 1,
        '{"DATA":[],"DATA":[{"X":1,"X":2}]}': 1,
        **dict.fromkeys(["", "null", "[]", '[{"DATA":[]}]']),
        **dict.fromkeys(
            ['{"DATA":null}', '{"DATA":{}}', '{"DATA":"[]"}', '{"data":[]}']
        ),
        **dict.fromkeys(
            [
                '{"DATA":[{}]',
                '{"DATA":[]}x',
                '{"DATA":[]}]',
                '{"DATA":[]},{"DATA":[]}',
                "{'DATA':[]}",
            ]
        ),
        **dict.fromkeys(
            [
                '{"DATA":[{"A":NaN}]}',
                '{"DATA":[{"A":01}]}',
                '{"DATA":[{},]}',
                '{"ERP_DATA":{"DATA":[]}}',
            ]
        ),
    }
    with configured(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        rows = (
            payloads.count_records(billing_pages(spark, *expected_counts), BILLING)
            .orderBy("page_id")
            .collect()
        )
    assert (
        dict(zip(expected_counts, (row.record_count for row in rows)))
        == expected_counts
    )


def test_count_records_reports_misdated_records_with_positions(spark):
    on_time = {"BILLING_DATE": "20240101"}
    late = {"BILLING_DATE": "2024-01-02", "VAT": 5}
    undated = {"VAT": 6}
    pages_df = billing_pages(
        spark,
        [on_time, None, late, 7, undated],
        [on_time, {"BILLING_DATE": 20240101}],
        [],
        "{",
    )
    mixed_page, *other_pages = (
        payloads.count_records(pages_df, BILLING).orderBy("page_id").collect()
    )
    assert [
        (position, json.loads(content)) for position, content in mixed_page.misdated
    ] == [(3, late), (5, undated)]
    assert not any(row.misdated for row in other_pages)


def test_json_numbers_keep_precision_and_quoted_exponents_are_rejected(spark):
    cases = {
        "987654321098765432.105": "987654321098765432.11",
        "1.25E3": "1250",
        '"-1250.5"': "-1250.5",
        "1e-9": "0",
    }
    cases |= {"1.2345678901234567891e17": "123456789012345678.91", '1,"TOTAL":2': "2"}
    invalid_values = ['"1.25E3"', '"1.250,00"', "1e30", "true", "[1]", "null"]
    pages_df = billing_pages(
        spark,
        *(
            f'{{"DATA":[{{"TOTAL":{raw},"COMPANY":1000}}]}}'
            for raw in [*cases, *invalid_values]
        ),
    )
    rows = (
        payloads.extract_typed_records(pages_df, BILLING, ["page_id"])
        .orderBy("page_id")
        .collect()
    )
    assert [row.total for row in rows] == [
        *map(Decimal, cases.values()),
        *[None] * len(invalid_values),
    ]
    assert {row.company for row in rows} == {"1000"}


def test_field_rejects_preserve_raw_text(spark):
    record = (
        '{"WEIGHT": 1000000000000.500,"TOTAL":1E+30,"VAT":"n/a","DISCOUNT":"",'
        '"DUE_DATE":20230230,"ORDER_DATE":"00000000"}'
    )
    rejects_df = quality.field_rejects(
        billing_pages(spark, f'{{"DATA":[{{"WEIGHT":1}},{record}]}}'), BILLING
    )
    assert to_multiset(
        rejects_df, "record_number", "field_name", "raw_text", "reject_reason"
    ) == Counter(
        [
            (2, "WEIGHT", "1000000000000.500", "bad_number"),
            (2, "TOTAL", "1E+30", "bad_number"),
            (2, "VAT", "n/a", "bad_number"),
            (2, "DUE_DATE", "20230230", "bad_date"),
        ]
    )


@pytest.fixture
def eventful(warehouse_of):
    """Return a warehouse with four stored days.

    One is corrected, one has an empty response, one has only misdated records, and one was never extracted.
    """
    return warehouse_of(
        gl_lines=[
            {"posting_date": f"2024-02-0{number}", "line_text": f"stored {number}"}
            for number in (1, 2, 3, 4)
        ],
        erp_pages=[
            make_page(
                1,
                "gl",
                "2024-02-01",
                [make_posting("2024-02-01", "superseded")],
                "2024-02-05",
            ),
            make_page(
                2,
                "gl",
                "2024-02-01",
                [make_posting("20240201", "corrected"), make_posting(None, "undated")],
                "2024-02-06",
            ),
            make_page(
                3,
                "gl",
                "2024-02-01",
                [make_posting("2024-02-01", "in a broken pull")],
                "2024-02-07",
            ),
            make_page(4, "gl", "2024-02-01", "<html>timeout</html>", "2024-02-07"),
            make_page(5, "gl", "2024-02-02", []),
            make_page(6, "gl", "2024-02-03", [make_posting("2024-02-04", "misdated")]),
        ],
    )


def test_request_windows_cover_date_range_exactly(spark):
    requests_df = build_daily_requests(
        spark, BILLING, day("2024-01-01"), day("2024-01-10"), days=7
    )
    assert to_multiset(requests_df, "date_from", "date_to") == Counter(
        [(day("2024-01-01"), day("2024-01-07")), (day("2024-01-08"), day("2024-01-10"))]
    )


def test_connection_reset_fails_only_the_affected_day(warehouse_of):
    def transport(request, headers):
        yield json.dumps({"DATA": [{}], "ERP_DATA": {"DATA": [{}]}})
        if request["date_from"].day == 9:
            raise ConnectionResetError

    outcomes_df = extraction.extract_days(
        warehouse_of(),
        THREE_DAY_SETTINGS,
        LiveSource(transport, parse_timestamp("2024-02-10")),
    )
    assert to_multiset(outcomes_df, "outcome") == {"usable": 4, "broken": 2}


@pytest.mark.parametrize("tail", [' ],"MORE":1}}', "]}} x", ",]}}", ',{"A":', "]}"])
def test_splitting_large_response_into_pages_preserves_json_validity(tail):
    records = [f'{{"N":{number}.50,"TEXT":"],\\"DATA\\":["}}' for number in range(200)]
    response = (
        '{"DATA":[1],"ERP_DATA":{"INFO":{"DATA":[2]},"DATA":[ '
        + " ,\n".join(records)
        + tail
    )
    *pages, last_page = cut_into_pages(
        (response[offset : offset + 37] for offset in range(0, len(response), 37)),
        GL.envelope,
        300,
    )
    assert len(pages) > 10 and max(map(len, [*pages, last_page])) < 500
    try:
        expected = json.loads(response, parse_float=str)["ERP_DATA"]["DATA"]
    except ValueError:
        pytest.raises(ValueError, json.loads, last_page)
    else:
        assert (
            sum(
                (
                    json.loads(page, parse_float=str)["ERP_DATA"]["DATA"]
                    for page in [*pages, last_page]
                ),
                [],
            )
            == expected
        )
    assert list(cut_into_pages([response], GL.envelope)) == [response]


def test_rejects_overlapping_bounds(spark):
    with pytest.raises(ValueError, match="account bounds overlap"):
        split_requests_by_bounds(spark.range(1), [(0, 5), (6, 9)], [(0, 5), (5, 9)])
