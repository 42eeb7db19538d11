"""Parse the JSON response pages returned by the source system.

A *pull* is the response to one request and may span several pages. A page is *broken* unless its entire
payload is valid JSON containing the feed's record array. A pull is broken if any of its pages is, *empty*
if it has no records, and *usable* otherwise.

Pages are parsed as variants to preserve numeric precision. `from_json` would round-trip an amount through
a double when reading it as a string, and would accept `1.250,00` when reading it as a decimal.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    expr,
    format_string,
    lit,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from ledgerloom import schemas
from ledgerloom.functions.codes import (
    sql_constant,
    sql_in,
    sql_literal,
    strip_leading_zeros,
)
from ledgerloom.functions.parsing import (
    NUMBER_MARKER,
    parse_as_type,
    parse_date,
    parse_json_decimal,
)

# A page is at most about 1 MB, so each task parses at most about 1 GB.
PAGES_PER_TASK = 1_000

# Above roughly this size, valid JSON may exceed the variant size limit.
LARGE_PAGE_BYTES = 16 << 20

NUMBER_WITH_EXPONENT = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d{1,3}(?!\d)"


@dataclass(frozen=True)
class Feed:
    """A feed definition: its record schema, the JSON path to its records and the key columns of a request."""

    name: str
    schema: StructType
    envelope: str = "DATA"
    request: tuple[str, ...] = ("date_from",)
    date_column: str | None = None
    padded_codes: tuple[str, ...] = ()


GL = Feed(
    "gl",
    schemas.GL_LINES,
    envelope="ERP_DATA.DATA",
    date_column="posting_date",
    padded_codes=("customer", "profit_center"),
)
GL_SLICE = replace(
    GL, name="gl_slice", request=("date_from", *schemas.REQUEST_BOUNDS.names)
)
BILLING = Feed("billing", schemas.BILLING_LINES, date_column="billing_date")
BILLING_RANGE = Feed(
    "billing_range",
    schemas.BILLING_LINES,
    request=("date_from", "date_to"),
    date_column="billing_date",
)
STATEMENT = Feed("pnl", schemas.STATEMENT_RECORDS, request=("company", "date_from"))


class Pull(NamedTuple):
    """Metadata for one response. `name` is its pages' `pull` key; `run` is the extraction that landed it, if any."""

    name: str
    day: date
    fetched_at: datetime
    run: str | None
    page_count: int


def filter_feed_pages(pages: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter pages to `feeds` and add a `pull` key that is shared by all pages of the same pull.

    The key includes `run` when present, so a response landed by two runs counts as two pulls.
    """
    if "run" not in pages.columns:
        pages = pages.withColumn("run", lit(None).cast("string"))
    common_keys = ["feed", "fetched_at", "run"]
    when_clauses = " ".join(
        f"WHEN {sql_literal(feed.name)} THEN concat_ws('|', {', '.join([*common_keys, *feed.request])})"
        for feed in feeds
    )
    feed_pages = pages.filter(sql_in("feed", (feed.name for feed in feeds)))
    return feed_pages.withColumn("pull", expr(f"CASE feed {when_clauses} END"))


def select_pull_pages(pages: DataFrame, pulls: Iterable[Pull]) -> DataFrame:
    """Select the pages of `pulls` and repartition them, in day order, into roughly equal partitions.

    A run's pulls are concentrated in a few files, so without the shuffle a few tasks would do all the parsing.
    A large day is split across many tasks, and each task holds only a few days, which suits writes partitioned by day.
    """
    pulls = sorted(pulls, key=lambda pull: pull.day)
    if not pulls:
        return pages.limit(0)
    # Unlike the pull key, the day and run filters are pushed down to Parquet, which skips the files of other pulls.
    date_literals = ", ".join(
        f"DATE '{day}'" for day in sorted({pull.day for pull in pulls})
    )
    selected_pages = pages.filter(
        f"date_from IN ({date_literals}) AND {sql_in('pull', (pull.name for pull in pulls))}"
    )
    if runs := sorted({pull.run for pull in pulls} - {None}):
        selected_pages = selected_pages.filter(f"run IS NULL OR {sql_in('run', runs)}")

    *offsets, total_pages = accumulate((pull.page_count for pull in pulls), initial=0)
    spans = {
        pull.name: {"start": offset, "pages": pull.page_count}
        for pull, offset in zip(pulls, offsets)
    }
    span = f"{sql_constant(spans, 'map<string, struct<start: bigint, pages: bigint>>')}[pull]"
    num_partitions = max(
        pages.sparkSession.sparkContext.defaultParallelism,
        total_pages // PAGES_PER_TASK,
    )
    partition_id = expr(
        f"int(({span}.start + pmod(hash(page_id), {span}.pages)) * {num_partitions} DIV {total_pages})"
    )
    return selected_pages.repartitionById(num_partitions, partition_id)


def is_in_requested_range(record_date: Column, feed: Feed) -> Column:
    """Check whether a record's date is within its page's requested date range. Never evaluates to null."""
    if "date_to" not in feed.request:
        return record_date.eqNullSafe(col("date_from"))
    return record_date.between(col("date_from"), col("date_to")).eqNullSafe(True)


def _parse_payloads(pages: DataFrame) -> DataFrame:
    """Parse each payload into `_json`, which is null for invalid JSON. A valid but oversized payload fails the job."""
    # JSON allows duplicate keys, with the last value taking precedence. Spark only supports this via a session config.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first complete value. Reaching a sentinel appended to the payload confirms
    # that there is no trailing content.
    wrapped = """concat('[', payload, ',"end of page"]')"""
    too_large = f"octet_length(payload) > {LARGE_PAGE_BYTES} AND json_array_length({wrapped}) = 2"
    size_error = "raise_error(concat('page ', page_id, ' is too large to parse: land it through cut_into_pages'))"
    return pages.withColumn(
        "_json",
        expr(
            f"coalesce(try_parse_json({wrapped}), IF({too_large}, {size_error}, NULL))"
        ),
    )


def _with_exact_exponents(pages: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Quote and mark decimal field values in scientific notation, which would otherwise be parsed as doubles."""
    field_pattern = "|".join(
        field.name.upper()
        for field in fields
        if isinstance(field.dataType, DecimalType)
    )
    replacement = json.dumps(f"{NUMBER_MARKER}$2").replace("\\", "\\\\")
    payload = regexp_replace(
        "payload",
        rf'("(?:{field_pattern})"\s*+:\s*+)({NUMBER_WITH_EXPONENT})',
        f"$1{replacement}",
    )
    return pages.withColumn("payload", payload) if field_pattern else pages


def _record_array(feeds: Sequence[Feed], record_type: str) -> Column:
    """Extract a parsed page's record array, or null if the page is broken. Non-object elements become null."""
    when_clauses = " ".join(
        f"WHEN {sql_literal(feed.name)} THEN try_variant_get(_json, '$[0].{feed.envelope}', 'array<{record_type}>')"
        for feed in feeds
    )
    is_fully_parsed = "try_variant_get(_json, '$[1]', 'string') = 'end of page'"
    return expr(f"IF({is_fully_parsed}, CASE feed {when_clauses} END, NULL)")


def count_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Add `record_count`, which is null for broken pages. Only broken pages keep their payload.

    For feeds with a date column, the same pass also adds a `misdated` array with the `record_number` and
    JSON `content` of each record outside the requested date range.
    """
    date_field = f"{feed.date_column.upper()}:string" if feed.date_column else ""
    parsed_df = _parse_payloads(pages).withColumn(
        "_dates", _record_array([feed], f"struct<{date_field}>")
    )
    output_columns = {
        "record_count": array_size(array_compact("_dates")),
        "payload": expr("IF(_dates IS NULL, payload, NULL)"),
    }
    if feed.date_column:
        output_columns["misdated"] = _find_misdated_records(feed)
    return parsed_df.withColumns(output_columns).drop("_json", "_dates")


def _find_misdated_records(feed: Feed) -> Column:
    """Find records outside the requested range. Records are scanned only if one of the few distinct dates fails."""
    out_of_range_dates = F.filter(
        array_distinct(array_compact("_dates")[feed.date_column.upper()]),
        lambda raw_date: ~is_in_requested_range(parse_date(raw_date), feed),
    )

    def to_misdated_entry(record: Column, index: Column) -> Column:
        path = format_string(f"$[0].{feed.envelope}[%d]", index)
        content = to_json(try_variant_get("_json", path, "variant"))
        is_misdated = record.isNotNull() & ~is_in_requested_range(
            parse_date(record[feed.date_column.upper()]), feed
        )
        return when(
            is_misdated,
            struct((index + 1).alias("record_number"), content.alias("content")),
        )

    return when(
        array_size(out_of_range_dates) > 0,
        array_compact(transform("_dates", to_misdated_entry)),
    )


def get_pull_outcomes(
    counted_pages: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return each pull's `outcome` (`broken`, `empty` or `usable`), `page_count` and usable `record_count`."""
    is_broken = "count(record_count) < count(*)"
    outcome = f"CASE WHEN {is_broken} THEN 'broken' WHEN sum(record_count) = 0 THEN 'empty' ELSE 'usable' END"
    return counted_pages.groupBy("pull", *request_keys, "fetched_at").agg(
        expr(f"{outcome} AS outcome"),
        expr("count(*) AS page_count"),
        expr(f"IF({is_broken}, 0, sum(record_count)) AS record_count"),
    )


def get_latest_pulls(
    pulls: DataFrame, request_keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return the most recently fetched `pull` for each request, with its `fetched_at` and any `extra_columns`."""
    latest = F.max(struct("fetched_at", "pull", *extra_columns)).alias("last")
    return pulls.groupBy(*request_keys).agg(latest).select(*request_keys, "last.*")


def explode_records(
    pages: DataFrame, feeds: Sequence[Feed], record_type: str
) -> DataFrame:
    """Explode unbroken pages into one row per record, replacing `payload` with `record_number` and `record`."""
    records = posexplode(_record_array(feeds, record_type)).alias(
        "record_number", "record"
    )
    exploded_df = (
        _parse_payloads(pages)
        .select("*", records)
        .drop("_json", "payload")
        .filter("record IS NOT NULL")
    )
    return exploded_df.withColumn("record_number", expr("record_number + 1L"))


def with_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Add `records`, the page's records as an array of variants, or null if the page is broken."""
    parsed_df = _parse_payloads(_with_exact_exponents(pages, feed.schema))
    return parsed_df.withColumn("records", _record_array([feed], "variant")).drop(
        "_json"
    )


def extract_raw_records(
    pages: DataFrame, feed: Feed, fields: Sequence[StructField] | None = None
) -> DataFrame:
    """Apply `explode_records` with the feed's declared fields left raw: decimals as variants, the rest as strings."""
    fields = fields or feed.schema
    record_type = ",".join(
        f"{field.name.upper()}:{'variant' if isinstance(field.dataType, DecimalType) else 'string'}"
        for field in fields
    )
    return explode_records(
        _with_exact_exponents(pages, fields), [feed], f"struct<{record_type}>"
    )


def get_raw_value(field: StructField) -> Column:
    """Return a field's raw value from the output of `extract_raw_records`."""
    return col(f"record.{field.name.upper()}")


def get_typed_value(feed: Feed, field: StructField) -> Column:
    """Parse a field from `extract_raw_records` as its declared type; null if missing, empty or unparseable."""
    if isinstance(field.dataType, DecimalType):
        return parse_json_decimal(get_raw_value(field), field.dataType)
    if field.name in feed.padded_codes:
        return strip_leading_zeros(get_raw_value(field))
    return parse_as_type(get_raw_value(field), field.dataType)


def extract_typed_records(
    pages: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract records in the feed's schema, preceded by any page columns or `record_number` listed in `keep`."""
    typed_columns = (
        get_typed_value(feed, field).alias(field.name) for field in feed.schema
    )
    return extract_raw_records(pages, feed).select(*keep, *typed_columns)
