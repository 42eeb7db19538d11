"""Schemas of the input tables and of the tables that the jobs publish.

Codes are always strings: leading zeros, case and spaces are significant, and an empty string is not null.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
CODES = ArrayType(TEXT)
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(20, 2)
TOTAL = DecimalType(38, 2)
MEASURE = DecimalType(18, 6)

BALANCE_MEASURES = (
    "opening_debit",
    "opening_credit",
    "debit",
    "credit",
    "closing_debit",
    "closing_credit",
)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable column per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# Inputs

GL_LINES = columns(
    document_date=DATE,
    posting_date=DATE,
    document_number=TEXT,
    user_name=TEXT,
    material=TEXT,
    customer=TEXT,
    credit_control_area=TEXT,
    posting_key=TEXT,
    amount=MONEY,
    line_text=TEXT,
    profit_center=TEXT,
    gl_account=TEXT,
    reversed_with=TEXT,
    debit_or_credit=TEXT,
    cost_center=TEXT,
    plant=TEXT,
    company=TEXT,
    fiscal_period=TEXT,
    clearing_date=DATE,
    vendor=TEXT,
)

BILLING_LINES = columns(
    company=TEXT,
    channel=TEXT,
    division=TEXT,
    created_by=TEXT,
    created_on=DATE,
    billing_date=DATE,
    billing_doc=TEXT,
    delivery_doc=TEXT,
    accounting_doc=TEXT,
    profit_center=TEXT,
    customer_group=TEXT,
    sales_office=TEXT,
    sales_group=TEXT,
    sales_district=TEXT,
    gl_account=TEXT,
    customer=TEXT,
    sales_order=TEXT,
    material=TEXT,
    material_group=TEXT,
    product_hierarchy=TEXT,
    uom=TEXT,
    storage_location=TEXT,
    plant=TEXT,
    quantity=MEASURE,
    base_unit=TEXT,
    amount_payable=MONEY,
    discount=MONEY,
    vat=MONEY,
    total=MONEY,
    delivery_address=TEXT,
    currency=TEXT,
    credit_limit=TEXT,
    tax_id=TEXT,
    invoice_series=TEXT,
    invoice_number=TEXT,
    invoice_date=DATE,
    payment_term=TEXT,
    due_date=DATE,
    billing_type=TEXT,
    cancelled=TEXT,
    order_date=DATE,
    delivery_date=DATE,
    amount_before_discount=MONEY,
    weight=MEASURE,
    order_type=TEXT,
    exchange_rate=MEASURE,
    unit_price=MEASURE,
)

STATEMENT_RECORDS = columns(label=TEXT, value=MONEY)

ERP_PAGES = columns(
    page_id=LONG,
    feed=TEXT,
    company=TEXT,
    date_from=DATE,
    date_to=DATE,
    fetched_at=TIME,
    payload=TEXT,
)

WORKBOOK_FILES = columns(
    file_path=TEXT,
    feed_kind=TEXT,
    scope_owner=TEXT,
    scope_channel=TEXT,
    scope_division=TEXT,
    modified_at=TIME,
    load_marks=ArrayType(TIME),
    file_bytes=BinaryType(),
)

STORED_BALANCES = columns(
    balance_id=LONG,
    book=TEXT,
    company=TEXT,
    customer=TEXT,
    gl_account=TEXT,
    account_name=TEXT,
    month_start=DATE,
    **dict.fromkeys(BALANCE_MEASURES, MONEY),
)

CUSTOMER_MASTER = columns(
    bu=TEXT,
    company=TEXT,
    division=TEXT,
    channel=TEXT,
    customer=TEXT,
    customer_name=TEXT,
    province=TEXT,
    district=TEXT,
    address=TEXT,
    sales_district=TEXT,
    sales_group=TEXT,
    sales_office=TEXT,
    sales_director=TEXT,
    sales_dept_code=TEXT,
    sales_manager=TEXT,
    region=TEXT,
    region_head=TEXT,
    area=TEXT,
    area_manager=TEXT,
    dealer_group=TEXT,
    group_code=TEXT,
    long_name=TEXT,
)

MATERIALS = columns(material=TEXT, material_description=TEXT)

SALES_TARGETS = columns(
    company=TEXT,
    period_date=DATE,
    division=TEXT,
    channel=TEXT,
    target_amount=MONEY,
    customer=TEXT,
    customer_name=TEXT,
    province=TEXT,
    sales_district=TEXT,
    sales_group=TEXT,
    sales_office=TEXT,
    sales_director=TEXT,
    sales_manager=TEXT,
    region=TEXT,
    region_head=TEXT,
    area=TEXT,
    area_manager=TEXT,
    material_group=TEXT,
    plan_version=TEXT,
    remark=TEXT,
)

STAFF_LINES = columns(
    line_kind=TEXT,
    entity=TEXT,
    org_block=TEXT,
    cost_center=TEXT,
    department=TEXT,
    month_start=DATE,
    planned_cost=MONEY,
    heads=LONG,
)

COST_ACCOUNTS = columns(
    company=TEXT, cost_center=TEXT, gl_account=TEXT, commitment=TEXT
)

STOCK_LINES = columns(
    stock_id=LONG,
    company=TEXT,
    material=TEXT,
    stock_date=DATE,
    vendor=TEXT,
    quantity=MEASURE,
    stock_value=MONEY,
)

GL_ACCOUNTS = columns(
    entry_id=LONG, gl_account=TEXT, account_name=TEXT, parent_account=TEXT
)

BILLING_RULES = columns(
    rule_id=LONG,
    rule_set=TEXT,
    companies=CODES,
    channels=CODES,
    divisions=CODES,
    customers=CODES,
    profit_centers=CODES,
    sales_offices=CODES,
    except_company=TEXT,
    customer_prefix=TEXT,
    material_prefix=TEXT,
    customer_region=TEXT,
    bu=TEXT,
    rule_label=TEXT,
    new_company=TEXT,
    new_channel=TEXT,
    new_division=TEXT,
    reject_reason=TEXT,
)

# Extraction outputs

LANDED_PAGES = columns(ERP_PAGES, run=TEXT, failed=FLAG)

REQUEST_BOUNDS = columns(
    company_from=LONG, company_to=LONG, account_from=LONG, account_to=LONG
)

# The payload is retained only for malformed pages, which have a null record count.
PAGE_STATUS = columns(
    ERP_PAGES,
    run=TEXT,
    pull=TEXT,
    record_count=INT,
    misdated=ArrayType(columns(record_number=INT, content=TEXT)),
)

# Ledger outputs

TRIAL_BALANCE = columns(
    gl_account=TEXT,
    account_name=TEXT,
    **dict.fromkeys(BALANCE_MEASURES, TOTAL),
    company=TEXT,
    month_start=DATE,
)

RECEIVABLE_BALANCES = columns(
    company=TEXT,
    customer=TEXT,
    gl_account=TEXT,
    **dict.fromkeys(BALANCE_MEASURES, TOTAL),
    month_start=DATE,
)

# Progress across runs: the first month merged into the trial balance and the last month of computed receivables.
LEDGER_PROGRESS = columns(merged_from=DATE, computed_through=DATE)

STATEMENT_AMOUNTS = columns(
    gross_revenue=MONEY,
    deductions=MONEY,
    net_revenue=MONEY,
    cost_of_sales=MONEY,
    gross_profit=MONEY,
    financial_income=MONEY,
    financial_expense=MONEY,
    interest_expense=MONEY,
    other_financial_expense=MONEY,
    selling_expense=MONEY,
    admin_expense=MONEY,
    operating_profit=MONEY,
    other_income=MONEY,
    other_expense=MONEY,
    other_profit=MONEY,
    profit_before_tax=MONEY,
    current_tax=MONEY,
    deferred_tax=MONEY,
    profit_after_tax=MONEY,
)

PNL_STATEMENT = columns(STATEMENT_AMOUNTS, month_start=DATE, company=TEXT)

PERSONNEL_COST = columns(
    entity=TEXT,
    org_block=TEXT,
    cost_center=TEXT,
    department=TEXT,
    month_start=DATE,
    planned_cost=TOTAL,
    heads=LONG,
    actual_cost=DecimalType(38, 8),
    cost_per_head=DoubleType(),
)

# Billing outputs

BILLING_STAGING = columns(
    BILLING_LINES,
    bu=TEXT,
    bu_detail=TEXT,
    new_company=TEXT,
    new_channel=TEXT,
    new_division=TEXT,
)

REJECT_CASE = columns(
    customer=TEXT, company=TEXT, channel=TEXT, division=TEXT, reject_reason=TEXT
)

BILLING_REJECTS = columns(
    REJECT_CASE,
    billing_doc=TEXT,
    billing_date=DATE,
    material=TEXT,
    amount_payable=MONEY,
)

BILLING_MART = columns(
    company=TEXT,
    channel=TEXT,
    division=TEXT,
    billing_date=DATE,
    billing_doc=TEXT,
    profit_center=TEXT,
    customer_group=TEXT,
    sales_office=TEXT,
    sales_group=TEXT,
    sales_district=TEXT,
    gl_account=TEXT,
    customer=TEXT,
    material=TEXT,
    material_group=TEXT,
    uom=TEXT,
    storage_location=TEXT,
    plant=TEXT,
    quantity=MEASURE,
    unit_price=DecimalType(37, 12),
    amount_before_discount=TOTAL,
    discount=MONEY,
    vat=MONEY,
    amount_payable=MONEY,
    credit_limit=TEXT,
    tax_id=TEXT,
    payment_term=TEXT,
    bu=TEXT,
    customer_district=TEXT,
    sales_order=TEXT,
    region=TEXT,
    area=TEXT,
    sales_director=TEXT,
    sales_manager=TEXT,
    region_head=TEXT,
    group_code=TEXT,
    area_manager=TEXT,
    billing_type=TEXT,
    order_type=TEXT,
    exchange_rate=MEASURE,
    material_description=TEXT,
    customer_name=TEXT,
    segment=TEXT,
)

# Master data outputs

MATERIAL_GROUPS = columns(
    material=TEXT,
    material_name=TEXT,
    level3=TEXT,
    level2=TEXT,
    level1=TEXT,
    division=TEXT,
    hierarchy_code=TEXT,
)

LOAD_STATE = columns(file_path=TEXT, mark=TIME)

# Quarantine and reject tables

EXTRACT_QUARANTINE = columns(
    feed=TEXT,
    date_from=DATE,
    fetched_at=TIME,
    page_id=LONG,
    record_number=LONG,
    reason=TEXT,
    content=TEXT,
)

FIELD_REJECTS = columns(
    page_id=LONG,
    record_number=LONG,
    field_name=TEXT,
    feed=TEXT,
    raw_text=TEXT,
    reject_reason=TEXT,
)

UNREADABLE_FILES = columns(file_path=TEXT, feed_kind=TEXT, reason=TEXT)

SCOPE_VIOLATIONS = columns(
    file_path=TEXT, sheet_row=INT, feed_kind=TEXT, failed_test=TEXT, found_text=TEXT
)

# Streaming outputs

ACCOUNT_MOVEMENTS = columns(
    company=TEXT,
    gl_account=TEXT,
    month_start=DATE,
    debit=TOTAL,
    credit=TOTAL,
    line_count=LONG,
)

RECEIVABLE_POSITIONS = columns(
    company=TEXT,
    customer=TEXT,
    gl_account=TEXT,
    balance=TOTAL,
    line_count=LONG,
    last_debit_date=DATE,
    last_credit_date=DATE,
)

REJECT_ALERTS = columns(
    REJECT_CASE, line_count=LONG, first_billed=DATE, last_billed=DATE
)

ROLLING_BILLING = columns(
    company=TEXT, last_day=DATE, line_count=LONG, amount_payable=TOTAL
)

SEEN_DOCUMENTS = columns(company=TEXT, document_number=TEXT, billing_doc=TEXT, day=DATE)

INVOICE_MATCHES = columns(
    company=TEXT,
    billing_doc=TEXT,
    billing_date=DATE,
    document_number=TEXT,
    posting_date=DATE,
    lag_days=INT,
)

LANDED_TARGETS = columns(
    file_path=TEXT,
    sheet_row=INT,
    company=TEXT,
    period_date=DATE,
    division=TEXT,
    channel=TEXT,
    target_amount=MONEY,
)
