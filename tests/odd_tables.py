"""Generate small synthetic input tables with many nulls, blanks, duplicates, ties and boundary dates.

Values are drawn from small pools, so keys collide often. Some payloads and files are deliberately corrupted.
"""

import json
from datetime import date
from functools import partial
from random import Random

from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from ledgerloom import schemas
from ledgerloom.ledger.statement import LABEL_TO_COLUMN
from tests.spreadsheets import make_workbook_file, workbook
from tests.support import make_page

ACCOUNTS = [
    "1311",
    "1311",
    "1312",
    "3311",
    "5111",
    "5111",
    "5111",
    "6321",
    "6421",
    "7111",
    "1111",
    "131",
    " 5111",
    "",
]
COMPANIES = ["1000", "1000", "1000", "1100", "1100", "4000", "9999", ""]
PARTIES = [
    "A",
    "A",
    "A",
    "a",
    "B",
    "C ",
    "7é",
    "\U0001d11e",
    "\uff21",
    "1000",
    "1100",
    "",
]
DOCUMENTS = [f"D{number}" for number in range(17)] + [
    "",
    "7",
    "0100",
    "0103",
    "1100",
    "1101",
    "1105",
    "1200",
    "1110 ",
]
DAYS = [
    "2021-12-31",
    "2022-01-01",
    "2022-02-28",
    "2022-12-31",
    "2023-01-01",
    "2023-02-28",
    "2023-07-01",
    "2023-07-08",
    "2023-07-09",
    "2023-07-31",
    "2023-11-02",
    "2023-12-11",
    "2023-12-12",
    "2024-01-01",
    "2024-01-02",
    "2024-01-31",
    "2024-02-10",
    "2024-02-11",
    "2024-02-29",
    "2024-03-01",
    "2024-04-01",
]
PULLED_DAYS = [
    "2022-12-31",
    "2023-07-01",
    "2023-12-11",
    "2023-12-12",
    "2024-01-01",
    "2024-01-02",
    "2024-02-10",
    "2024-02-11",
]
STORED_MONTHS = [
    "2021-11-01",
    *["2021-12-01", "2024-01-01"] * 2,
    "2023-12-01",
    "2024-02-01",
    "2024-04-01",
]
AMOUNTS = [
    "100.00",
    "100.00",
    "-100.00",
    "-100.00",
    "0.00",
    "0.01",
    "-0.05",
    "250.75",
    "-37.10",
    "1500.00",
]
HUGE_AMOUNT = "98765432109876543.21"

VALUES_BY_COLUMN = {
    "company": COMPANIES,
    "customer": PARTIES,
    "vendor": ["V", "V", "W", "1000", "1100", ""],
    "gl_account": ACCOUNTS,
    "parent_account": [*ACCOUNTS, "unlisted"],
    "document_number": DOCUMENTS,
    "accounting_doc": DOCUMENTS,
    "billing_doc": DOCUMENTS,
    "reversed_with": [None] * 300 + DOCUMENTS + [""] * 4,
    "cancelled": [None] * 10 + ["X", ""],
    "channel": ["01", "02", "02", ""],
    "division": ["01", "02", "02", "2"],
    "bu": ["BU1", "BU1", "BU2"],
    "material": ["200", "200", "300", "0300", ""],
    "profit_center": ["0071", "71", "000", ""],
    "sales_office": ["MN", "mn", "it's \\ ${odd}"],
    "region": ["MB", "MN", "mb"],
    "order_type": ["ZOR"] * 8 + ["ZRE1", "ZKO", "zre", ""],
    "currency": ["USD", "usd", "VND"],
    "uom": ["M", "m", "KG"],
    "credit_limit": ["0", "50", "0150", "50\n", "-5", "1e2", "1" * 19, "\u0665"],
    "tax_id": [None] * 150 + ["", "", "x", "y", "z"],
    "group_code": [None] * 15 + ["", "x", "y"],
    "cost_center": ["C1", "C1", "C2", "C3", "c1", ""],
    "commitment": ["10", "101", "20"],
    "line_text": ["a\tb", "two\r\nlines\n", "\\N", "\\\\n", '"', " ", "e\u0301", ""],
    "heads": [0, 0, 1, 3],
}
VALUES_BY_TYPE = {StringType: ["x", "y", ""], DateType: DAYS, DecimalType: AMOUNTS}
MALFORMED_VALUES = {
    StringType: [17, "007"],
    DateType: ["20240102", "2023-02-30", "0000-00-00", "2024-1-2", 20231212],
    DecimalType: [1.005, -3, "n/a", "1,5", "1e3", "9" * 19, ""],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    books = ("trial", "receivable")
    accounts = _rows(rng, schemas.GL_ACCOUNTS, 16)
    return {
        "gl_lines": [
            *_rows(
                rng,
                schemas.GL_LINES,
                900,
                amount=[*AMOUNTS * 4, HUGE_AMOUNT, f"-{HUGE_AMOUNT}"],
            ),
            *_rows(rng, schemas.GL_LINES, 80, gl_account=["3311"], amount=["-100.00"]),
        ],
        "billing_lines": _rows(rng, schemas.BILLING_LINES, 500),
        "erp_pages": _pages(rng),
        "workbook_files": _files(rng),
        "stored_balances": [
            dict(
                row,
                balance_id=balance_id,
                book=rng.choice(books),
                month_start=rng.choice(STORED_MONTHS),
            )
            for balance_id, row in enumerate(
                _rows(rng, schemas.STORED_BALANCES, 400), start=-5
            )
        ],
        "customer_master": _rows(
            rng, schemas.CUSTOMER_MASTER, 50, customer=[*PARTIES[:7], ""]
        ),
        "materials": _rows(rng, schemas.MATERIALS, 5),
        "sales_targets": _rows(rng, schemas.SALES_TARGETS, 120),
        "staff_lines": [
            {**row, "line_kind": rng.choice(["plan", "heads", "heads", "other"])}
            for row in _rows(
                rng,
                schemas.STAFF_LINES,
                50,
                month_start=["2023-07-01", "2023-07-15", "2024-01-01"],
            )
        ],
        "cost_accounts": _rows(rng, schemas.COST_ACCOUNTS, 80),
        "gl_accounts": [
            {**row, "entry_id": entry_id} for entry_id, row in enumerate(accounts)
        ],
        "billing_rules": _random_rules(rng),
    }


def _random_row(rng: Random, schema: StructType, **pools) -> dict:
    def random_value(field: StructField):
        pool = (
            pools.get(field.name)
            or VALUES_BY_COLUMN.get(field.name)
            or VALUES_BY_TYPE.get(type(field.dataType), [None])
        )
        return None if rng.random() < 0.06 else rng.choice(pool)

    return {field.name: random_value(field) for field in schema}


def _rows(rng: Random, schema: StructType, count: int, **pools) -> list[dict]:
    rows = [_random_row(rng, schema, **pools) for _ in range(count)]
    return [*rows, *rng.choices(rows, k=count // 5), {}]


def _random_rules(rng: Random) -> list[dict]:
    def value_or_null(value):
        return value if rng.random() < 0.22 else None

    def random_list_or_null(column: str):
        return value_or_null(
            rng.choices(
                [*VALUES_BY_COLUMN[column], None], k=rng.choice([0, 2, 3, 4, 4])
            )
        )

    return [
        {
            "rule_id": rule_id,
            "rule_set": "unit" if position < 14 else "segment",
            "companies": random_list_or_null("company"),
            "channels": random_list_or_null("channel"),
            "divisions": random_list_or_null("division"),
            "customers": random_list_or_null("customer") or rng.choices(PARTIES, k=5),
            "profit_centers": random_list_or_null("profit_center"),
            "sales_offices": random_list_or_null("sales_office"),
            "except_company": value_or_null(rng.choice(COMPANIES)),
            "customer_prefix": value_or_null(rng.choice(["7", "A", ""])),
            "material_prefix": value_or_null("2"),
            "customer_region": value_or_null(rng.choice(VALUES_BY_COLUMN["region"])),
            "bu": rng.choice([*VALUES_BY_COLUMN["bu"] * 2, None]),
            "rule_label": rng.choice(["left", "o'clock", "", None]),
            "new_company": rng.choice(["=", "=", "=", "1100", None]),
            "new_channel": rng.choice(["=", "=", "01", None]),
            "new_division": rng.choice(["=", "=", "02", None]),
            "reject_reason": rng.choice([None, None, "unknown", ""]),
        }
        for position, rule_id in enumerate(rng.sample(range(-10, 90), 20))
    ]


def _pages(rng: Random) -> list[dict]:
    def random_record(schema: StructType, **date_overrides: str) -> dict:
        row = {
            **_random_row(rng, schema),
            **(date_overrides if rng.random() < 0.8 else {}),
            "extra": 1,
        }
        for field in schema:
            if rng.random() < 0.08:
                row[field.name] = rng.choice(MALFORMED_VALUES[type(field.dataType)])
        return {
            name.upper(): value for name, value in row.items() if rng.random() < 0.97
        }

    def random_statement_line() -> dict:
        label = rng.choice(
            [
                *list(LABEL_TO_COLUMN)[6:10],
                "other_financial_expense",
                "Deductions",
                "",
                None,
            ]
        )
        return {"LABEL": label, "VALUE": rng.choice([*AMOUNTS, 12.5, "", "n/a", None])}

    requests = [
        *(
            (
                "gl",
                request_date,
                {},
                partial(random_record, schemas.GL_LINES, posting_date=request_date),
            )
            for request_date in PULLED_DAYS
        ),
        *(
            (
                "billing",
                request_date,
                {},
                partial(
                    random_record, schemas.BILLING_LINES, billing_date=request_date
                ),
            )
            for request_date in PULLED_DAYS
        ),
        *(
            (
                "billing_range",
                "2023-12-12",
                {"date_to": end_date},
                partial(random_record, schemas.BILLING_LINES),
            )
            for end_date in ("2024-02-09", "2024-02-10")
        ),
        *(
            ("pnl", month, {"company": company}, random_statement_line)
            for company in ("1000", "1100", "9999", None)
            for month in ("2023-12-01", "2024-01-01", "2024-01-15", "2024-02-01")
        ),
    ]
    malformed_payloads = [
        "",
        "null",
        '{"DATA":{}}',
        '{"data":[]}',
        '{"DATA":[{"LABEL":"x"}]',
        json.dumps({"DATA": []}) + "}",
    ]
    page_ids = iter(rng.sample(range(10_000), 1_000))
    pages = []
    for feed, request_date, overrides, make_record in requests:
        for microsecond in range(3):
            for _ in range(rng.randint(0, 3)):
                records = [make_record() for _ in range(rng.choice([0, 0, 4, 8]))] + [
                    {}
                ] * (rng.random() < 0.1)
                content = (
                    rng.choice(malformed_payloads) if rng.random() < 0.15 else records
                )
                fetched_at = f"2024-02-10 05:00:00.00000{microsecond}"
                request = {"company": rng.choice(COMPANIES), **overrides}
                pages.append(
                    make_page(
                        next(page_ids),
                        feed,
                        request_date,
                        content,
                        fetched_at,
                        **request,
                    )
                )
    return pages


def _files(rng: Random) -> list[dict]:
    def random_sheet_rows(*leading_pools: list) -> list[list]:
        trailing_pools = [["A", "B", 200, " ", ""]] * 20
        return [
            [
                rng.choice([*pool * 3, None])
                for pool in [*leading_pools, *trailing_pools]
            ]
            for _ in range(rng.randint(0, 6))
        ]

    periods = [
        date(2023, 1, 1),
        date(2024, 12, 31),
        date(2022, 12, 31),
        "20240301",
        "soon",
    ]
    sheet_factories = {
        "targets": lambda: random_sheet_rows(
            ["1000", 1100],
            periods,
            ["01", "02", 2],
            ["01", "02"],
            [12.345, "7", "many"],
        ),
        "customers": lambda: random_sheet_rows(
            VALUES_BY_COLUMN["bu"],
            COMPANIES,
            VALUES_BY_COLUMN["division"],
            VALUES_BY_COLUMN["channel"],
        ),
        "materials": lambda: random_sheet_rows(VALUES_BY_COLUMN["material"]),
        "minutes": lambda: random_sheet_rows(["note"]),
    }
    scopes_by_kind = {
        "targets": [
            ("1000", "01", "01"),
            ("1000", "02"),
            ("1000", None, "02"),
            ("1100",),
            (None, "01"),
        ],
        "customers": [("BU1", "01", "02"), ("BU1", "02"), ("BU2",), ()],
        "materials": [(), ("1000",)],
        "minutes": [()],
    }
    files = []
    for kind, scopes in scopes_by_kind.items():
        for scope in scopes * 2:
            content = workbook(
                {
                    "Old": sheet_factories[kind](),
                    "Groups": sheet_factories[kind](),
                    "New": sheet_factories[kind](),
                }
            )
            if kind != "materials" and rng.random() < 0.12:
                content = content[:-30]
            path = f"/{kind}/{len(files)}/plan.xlsx"
            files.append(
                make_workbook_file(
                    path, kind, content, *scope, changed=len(files) % 3 == 0
                )
            )
    return files
