"""Data quality checks on source extracts, such as unparseable values and schema drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField

from ledgerloom import schemas
from ledgerloom.functions.amounts import debit_amount, total
from ledgerloom.functions.codes import sql_in, sql_literal
from ledgerloom.functions.parsing import NUMBER_MARKER, ZERO_DATES
from ledgerloom.operators.aggregates import compare_multisets
from ledgerloom.operators.conform import union_batches
from ledgerloom.operators.execution import spread
from ledgerloom.sources import payloads
from ledgerloom.sources.payloads import Feed

# Matches JSON numbers that may overflow a column: those with at least twelve integer digits or an exponent.
LARGE_NUMBER_PATTERN = r":\s*+(-?(?:\d{12}|[\d.]++[eE])[\d.eE+-]*+)"


def field_rejects(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per non-blank date or decimal value that fails to parse, skipping malformed pages."""
    typed_fields = [
        field for field in feed.schema if not isinstance(field.dataType, StringType)
    ]
    # Parsing normalises JSON numbers, so first capture the raw text of the few that may be rejected.
    pages = spread(payloads.filter_feed_pages(pages, feed), "page_id")
    pages = pages.withColumn(
        "large_numbers",
        array_distinct(regexp_extract_all("payload", lit(LARGE_NUMBER_PATTERN))),
    )
    raw_number_sql = (
        "get(filter(large_numbers, number -> string(try_parse_json(number)) = text), 0)"
    )
    strip_marker_sql = f"trim(LEADING {sql_literal(NUMBER_MARKER)} FROM text)"
    parse_errors = inline(
        array(*(_field_parse_error(feed, field) for field in typed_fields))
    )
    return (
        payloads.extract_raw_records(pages, feed, typed_fields)
        .select("page_id", "record_number", "feed", "large_numbers", parse_errors)
        .filter("field_name IS NOT NULL")
        .withColumn(
            "raw_text",
            expr(f"IF(quoted, {strip_marker_sql}, coalesce({raw_number_sql}, text))"),
        )
        .select(*schemas.FIELD_REJECTS.names)
    )


def _field_parse_error(feed: Feed, field: StructField) -> Column:
    """Return a struct describing the field's parse error, or null if the value is blank or valid."""
    name = field.name.upper()
    text_sql = f"CAST(record.{name} AS STRING)"
    if isinstance(field.dataType, DateType):
        blank_values = ("", *ZERO_DATES)
        reason = "bad_date"
        is_quoted_sql = "true"
    else:
        blank_values = ("",)
        reason = "bad_number"
        is_quoted_sql = f"schema_of_variant(record.{name}) = 'STRING'"
    return when(
        expr(f"NOT {sql_in(text_sql, blank_values)}")
        & payloads.get_typed_value(feed, field).isNull(),
        expr(
            f"struct('{name}' AS field_name, {text_sql} AS text, {is_quoted_sql} AS quoted, '{reason}' AS reject_reason)"
        ),
    )


def detect_schema_drift(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Profile each field observed in each feed.

    Reports whether the field is in the declared schema, its present, blank and absent counts, and the first
    and last request dates on which it was populated.
    """
    records = payloads.explode_records(
        spread(payloads.filter_feed_pages(pages, *feeds), "page_id"),
        feeds,
        "map<string,string>",
    )
    is_declared_cases = " ".join(
        f"WHEN {sql_literal(feed.name)} THEN {sql_in('field_name', map(str.upper, feed.schema.names))}"
        for feed in feeds
    )
    # Count each record once, at its first field, to get the feed's record count without a second parse.
    return (
        records.selectExpr(
            "feed",
            "date_from",
            "posexplode_outer(record) AS (position, field_name, text)",
        )
        .groupBy("feed", "field_name")
        .agg(
            expr("count(*) AS present_count"),
            expr("count_if(coalesce(text, '') = '') AS blank_count"),
            expr("count_if(coalesce(position, 0) = 0) AS records_begun"),
            expr("min(date_from) FILTER (WHERE text != '') AS first_day"),
            expr("max(date_from) FILTER (WHERE text != '') AS last_day"),
        )
        .selectExpr(
            "feed",
            "field_name",
            f"CASE feed {is_declared_cases} END AS is_declared",
            "present_count",
            "blank_count",
            "sum(records_begun) OVER (PARTITION BY feed) - present_count AS absent_count",
            "first_day",
            "last_day",
        )
        .filter("field_name IS NOT NULL")
    )


def audit_pulls(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each pull's state and counts, with `in_force` marking the pull that a load would use.

    A load uses the latest `usable` pull for each request. Statements can legitimately be empty, so they use
    the latest pull that is not `broken`.
    """

    def get_page_stats(feed: Feed) -> DataFrame:
        page_counts = payloads.count_records(
            spread(payloads.filter_feed_pages(pages, feed), "page_id"), feed
        )
        misdated_count_sql = (
            "array_size(misdated) AS misdated" if feed.date_column else "0 AS misdated"
        )
        may_be_empty_sql = f"{feed.date_column is None} AS may_be_empty"
        pull_key = "feed", *feed.request, "fetched_at"
        return page_counts.selectExpr(
            *pull_key, "record_count AS records", misdated_count_sql, may_be_empty_sql
        )

    request_key = ["feed", "company", "date_from", "date_to"]
    broken_count_sql = "count_if(records IS NULL)"
    eligible_fetched_at_sql = "IF(pull_state = 'usable' OR (pull_state = 'empty' AND may_be_empty), fetched_at, NULL)"
    return (
        union_batches(*map(get_page_stats, feeds))
        .groupBy(*request_key, "fetched_at", "may_be_empty")
        .agg(
            expr(
                f"IF({broken_count_sql} > 0, 'broken', IF(sum(records) = 0, 'empty', 'usable')) AS pull_state"
            ),
            expr("count(*) AS page_count"),
            expr(f"{broken_count_sql} AS broken_count"),
            expr(f"IF({broken_count_sql} > 0, 0, sum(records)) AS record_count"),
            expr(
                f"IF({broken_count_sql} > 0, 0, coalesce(sum(misdated), 0)) AS misdated_count"
            ),
        )
        .withColumn(
            "in_force",
            expr(
                f"fetched_at <=> max({eligible_fetched_at_sql}) OVER (PARTITION BY {', '.join(request_key)})"
            ),
        )
        .drop("may_be_empty")
    )


def diff_reloaded_lines(
    stored: DataFrame, reloaded: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Summarise the differences between stored and reloaded ledger lines for each date in `days`."""
    line_counts = compare_multisets(
        stored.filter(col("posting_date").isin(list(days))), reloaded
    )
    date_spine = stored.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(days)).cast("array<date>")).alias("posting_date")
    )
    count_delta = expr("copies_after - copies_before")
    return (
        union_batches(
            line_counts.select(
                "posting_date", "amount", "copies_before", "copies_after"
            ),
            date_spine,
        )
        .fillna(0, ["copies_before", "copies_after"])
        .groupBy("posting_date")
        .agg(
            F.sum("copies_before").alias("stored_count"),
            F.sum("copies_after").alias("fresh_count"),
            F.sum(greatest(count_delta, lit(0))).alias("added_count"),
            F.sum(greatest(-count_delta, lit(0))).alias("removed_count"),
            total(debit_amount("amount") * count_delta).alias("amount_change"),
        )
    )
