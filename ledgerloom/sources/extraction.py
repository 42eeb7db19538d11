"""Extract data from the source system and land the responses.

Requests are DataFrame rows (`feed`, `company`, `date_from`, `date_to` and optional bounds), so they run in parallel.
A *source* turns requests into response pages. The caller supplies the source and any request headers.
"""

import codecs
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    explode,
    expr,
    inline,
    last_day,
    least,
    lit,
    struct,
    to_json,
    try_variant_get,
    when,
)

from ledgerloom import schemas
from ledgerloom.functions.dates import day_spine, month_spine
from ledgerloom.operators.conform import align_to_schema
from ledgerloom.operators.execution import materialize, spread
from ledgerloom.sinks.table import Table
from ledgerloom.sources import paging, payloads
from ledgerloom.sources.payloads import Feed

cloudpickle.register_pickle_by_value(paging)

REQUEST_SCHEMA = schemas.ERP_PAGES[1:5]

Headers = Mapping[str, str]
Transport = Callable[[Mapping[str, object], Headers], Iterable[str | Iterable[str]]]
Bounds = Sequence[tuple[int, int]]


def build_daily_requests(
    spark: SparkSession, feed: Feed, start_date: date, end_date: date, days: int = 1
) -> DataFrame:
    """Build requests that cover the inclusive date range in intervals of `days` days."""
    starts_df = spark.range(1, numPartitions=1).select(
        explode(day_spine(start_date, end_date, days)).alias("date_from")
    )
    date_to = least(date_add("date_from", days - 1), lit(end_date))
    return align_to_schema(
        starts_df.withColumns({"feed": lit(feed.name), "date_to": date_to}),
        REQUEST_SCHEMA,
    )


def build_monthly_requests(
    spark: SparkSession,
    feed: Feed,
    companies: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Build one request per company and month in the inclusive date range."""
    grid_df = (
        spark.range(1, numPartitions=1)
        .select(explode(month_spine(start_date, end_date)).alias("date_from"))
        .withColumn("company", explode(lit(list(companies)).cast("array<string>")))
    )
    return align_to_schema(
        grid_df.withColumns({"feed": lit(feed.name), "date_to": last_day("date_from")}),
        REQUEST_SCHEMA,
    )


def split_requests_by_bounds(
    requests: DataFrame, company_bounds: Bounds, account_bounds: Bounds
) -> DataFrame:
    """Split each request by company range and account range, so that a large day yields many small responses."""
    for name, bounds in (
        ("company", sorted(company_bounds)),
        ("account", sorted(account_bounds)),
    ):
        if any(
            current[0] <= previous[1] for previous, current in zip(bounds, bounds[1:])
        ):
            raise ValueError(
                f"the {name} bounds overlap, so records would be sent twice"
            )
        ranges = ", ".join(
            f"struct({low}L AS {name}_from, {high}L AS {name}_to)"
            for low, high in bounds
        )
        requests = requests.selectExpr("*", f"inline(array({ranges}))")
    return requests


class Source(Protocol):
    def answer(self, feed: Feed, requests: DataFrame, headers: Headers) -> DataFrame:
        """Return the response pages for `requests`. A request with no response produces no pages."""


@dataclass(frozen=True)
class ArchiveSource:
    """Replays previously landed pages, returning the latest pull for each request.

    With `skip_broken`, broken pulls are ignored and the latest unbroken pull is returned.
    """

    pages: DataFrame
    skip_broken: bool = False

    def answer(self, feed: Feed, requests: DataFrame, headers: Headers) -> DataFrame:
        pages = payloads.filter_feed_pages(self.pages, feed)
        if self.skip_broken:
            requested_pages = spread(pages, "page_id").join(
                requests, list(feed.request), "semi"
            )
            outcomes = payloads.get_pull_outcomes(
                payloads.count_records(requested_pages, feed), feed.request
            )
            pulls = outcomes.where("outcome != 'broken'")
        else:
            pulls = pages.join(requests, list(feed.request), "semi")
        latest_pulls = materialize(payloads.get_latest_pulls(pulls, feed.request))
        return pages.join(latest_pulls, "pull", "semi").drop("pull")


@dataclass(frozen=True)
class SlicingSource:
    """Serves bounded requests by filtering a `source` that only provides the `whole` feed, such as an archive.

    A slice contains the records whose company and account, cast to integers, are within its bounds. Codes with
    non-digit characters match no slice. A broken page is included in every slice of its day.
    """

    source: Source
    whole: Feed

    def answer(self, feed: Feed, requests: DataFrame, headers: Headers) -> DataFrame:
        def is_in_bounds(record: Column, field: str, prefix: str) -> Column:
            code = try_variant_get(record, f"$.{field}", "string")
            number = when(code.rlike(r"\A[0-9]+\z"), code.try_cast("bigint"))
            return number.between(col(f"{prefix}_from"), col(f"{prefix}_to"))

        slices = collect_list(struct(*schemas.REQUEST_BOUNDS.names)).alias("slices")
        days_df = materialize(
            requests.withColumn("feed", lit(self.whole.name))
            .groupBy(*REQUEST_SCHEMA.names)
            .agg(slices)
        )
        pages = self.source.answer(self.whole, days_df.drop("slices"), headers)
        sliced_df = (
            payloads.with_records(pages, self.whole)
            .join(days_df.select("date_from", "slices"), "date_from")
            .select("*", inline("slices"))
        )
        company_records = F.filter(
            "records", lambda record: is_in_bounds(record, "COMPANY", "company")
        )
        body = F.filter(
            company_records,
            lambda record: is_in_bounds(record, "GL_ACCOUNT", "account"),
        )
        for name in reversed(feed.envelope.split(".")):
            body = struct(body.alias(name))
        payload = when(col("records").isNull(), col("payload")).otherwise(to_json(body))
        return sliced_df.withColumns({"feed": lit(feed.name), "payload": payload}).drop(
            "records", "slices"
        )


@dataclass(frozen=True)
class LiveSource:
    """Calls `transport(request, headers)` on the executors. The transport returns each page as a string or chunks.

    At most `concurrency` requests are in flight at once, and pages longer than `page_size` are split.
    Spark retries failed tasks, so the transport must be idempotent. Land the responses before using them,
    or every action will send the requests again.

    On a timeout, connection error or server error, a request that has not yet yielded a page is retried after
    each delay in `retry_seconds`. An unrecovered error is emitted as a final, broken page marked `failed`.
    This keeps loads from treating a partial response as complete, and lets the other requests continue.
    """

    transport: Transport
    fetched_at: datetime
    concurrency: int = 8
    retry_seconds: Sequence[float] = (1, 5, 25)
    page_size: int = paging.PAGE_SIZE_CHARS

    def answer(self, feed: Feed, requests: DataFrame, headers: Headers) -> DataFrame:
        transport, headers, envelope = self.transport, dict(headers), feed.envelope
        retry_seconds = self.retry_seconds
        page_size = self.page_size

        def is_retryable(error: Exception) -> bool:
            status = getattr(error, "code", 0)
            cause = getattr(error, "reason", error)
            return (
                status == 429
                or status >= 500
                or isinstance(cause, (TimeoutError, ConnectionError, HTTPException))
            )

        def fetch_pages(request: Mapping[str, object]) -> Iterator[dict]:
            retry_delays = list(retry_seconds)
            while True:
                try:
                    for response in transport(request, headers):
                        chunks = [response] if isinstance(response, str) else response
                        for payload in paging.cut_into_pages(
                            chunks, envelope, page_size
                        ):
                            retry_delays.clear()
                            yield {"payload": payload, "failed": False}
                    return
                except (OSError, HTTPException, UnicodeError) as error:
                    if not retry_delays or not is_retryable(error):
                        yield {
                            "payload": f"request failed: {type(error).__name__}: {error}",
                            "failed": True,
                        }
                        return
                time.sleep(retry_delays.pop(0))

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for request in batch.to_dict("records"):
                    for page_number, page in enumerate(fetch_pages(request)):
                        yield pd.DataFrame(
                            [{**request, "page_number": page_number, **page}]
                        )

        page_schema = schemas.columns(
            requests.schema,
            page_number=schemas.LONG,
            payload=schemas.TEXT,
            failed=schemas.FLAG,
        )
        # The high bits of a page ID identify the pull, and the low bits preserve page order within it.
        page_id = f"shiftleft(xxhash64({', '.join(requests.columns)}, fetched_at), 20) + page_number"
        return (
            requests.repartition(self.concurrency)
            .mapInPandas(fetch_partition, page_schema)
            .withColumn("fetched_at", expr(f"TIMESTAMP_NTZ '{self.fetched_at}'"))
            .withColumn("page_id", expr(page_id))
            .drop("page_number")
        )


def url_transport(template: str, timeout: float = 300) -> Transport:
    """Create a transport that streams responses from a URL such as `https://erp.example/gl?day={date_from:%Y%m%d}`."""

    def stream_chunks(http_request: urllib.request.Request) -> Iterator[str]:
        with urllib.request.urlopen(http_request, timeout=timeout) as response:
            charset = codecs.lookup(response.headers.get_content_charset("utf-8")).name
            byte_chunks = iter(lambda: response.read(paging.PAGE_SIZE_CHARS), b"")
            yield from codecs.iterdecode(
                byte_chunks, "utf-8-sig" if charset == "utf-8" else charset
            )

    return lambda request, headers: [
        stream_chunks(
            urllib.request.Request(template.format(**request), headers=dict(headers))
        )
    ]


def land(
    source: Source,
    feed: Feed,
    requests: DataFrame,
    landing_table: Table,
    run_id: str,
    headers: Headers | None = None,
) -> DataFrame:
    """Store the responses and return the latest for each request, skipping requests that `run_id` already landed.

    A request marked `failed` remains pending. Each restart is a separate attempt, named `<run_id>#<number>`,
    so that its response is not grouped into the same pull as the pages of the failed attempt.
    """
    partitions, in_run, keys = (
        landing_table.partitions_of(requests),
        col("run").startswith(f"{run_id}#"),
        list(feed.request),
    )

    def read_attempts() -> DataFrame:
        failed = expr("bool_or(failed <=> true) AS failed")
        return (
            landing_table.read_partitions(partitions)
            .where(in_run)
            .groupBy(*keys, "run")
            .agg(failed)
        )

    previous_attempts = read_attempts()
    attempt_count = previous_attempts.select("run").distinct().count()
    pending = requests.join(previous_attempts.where("NOT failed"), keys, "anti")
    landing_table.append(
        source.answer(feed, pending, headers or {}).withColumn(
            "run", lit(f"{run_id}#{attempt_count + 1:05d}")
        )
    )
    landed_pages = landing_table.read_partitions(partitions).where(in_run)
    if not attempt_count:
        return landed_pages
    return landed_pages.join(
        read_attempts().groupBy(*keys).agg(F.max("run").alias("run")),
        [*keys, "run"],
        "semi",
    )


def get_request_outcomes(
    requests: DataFrame, pages: DataFrame, feed: Feed
) -> DataFrame:
    """Return each request's outcome (`missing`, `broken`, `empty` or `usable`) with its page and record counts."""
    counted_pages = payloads.count_records(
        payloads.filter_feed_pages(pages, feed), feed
    )
    return (
        requests.join(
            payloads.get_pull_outcomes(counted_pages, feed.request),
            list(feed.request),
            "left",
        )
        .select(*requests.columns, "outcome", "page_count", "record_count")
        .fillna({"outcome": "missing", "page_count": 0, "record_count": 0})
    )
