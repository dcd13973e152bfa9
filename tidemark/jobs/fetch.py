"""Fetch all feeds' pages from the source in parallel and write every response to landing."""

import time
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.functions.time import format_cursor
from tidemark.jobs.refresh import plan_run
from tidemark.plans.fingerprint import sold_date_code
from tidemark.plans.settings import configured_feeds
from tidemark.session import checkpoint, register_pickle_by_value, stage
from tidemark.sources.landing import land_responses, get_last_landed_ids
from tidemark.sources.pages import open_envelopes
from tidemark.sources.pulls import PULL_KEY, select_response_per_page, find_pull_ends
from tidemark.sources.tables import DataDir, open_tables
from tidemark.sources.transport import HttpResponse, RetryPolicy, Transport
from tidemark.storage.warehouse import Warehouse

_REQUEST_KEY = ("account_id", "resource", "page_number")
_ATTEMPT_SCHEMA = pa.schema(
    {
        "account_id": pa.int64(),
        "resource": pa.string(),
        "page_number": pa.int32(),
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": pa.string(),
    }
)


def build_feed_requests(plan: DataFrame) -> DataFrame:
    """Build the query `parameters`, excluding the page number, for each runnable planned feed."""
    status_codes = F.col("status_codes").cast("array<string>")
    # Keys are the source API's query parameter names.
    parameters = {
        "lesseeCodes": F.array_join("scope", ","),
        "lastChangeDate": format_cursor("pull_start"),
        "statusCodes": F.nullif(F.array_join(status_codes, ","), F.lit("")),
        "soldDateCode": sold_date_code("status_codes").cast("string"),
        "pageSize": F.col("page_size").cast("string"),
    }
    all_parameters = F.map_from_arrays(
        F.lit(list(parameters)), F.array(*parameters.values())
    )
    non_null_parameters = F.map_filter(
        all_parameters, lambda _, value: value.isNotNull()
    )
    runnable_feeds = plan.where(~F.col("refused"))
    return runnable_feeds.select(
        "account_id", "resource", non_null_parameters.alias("parameters")
    )


def fetch_pulls(
    plan: DataFrame,
    transport: Transport,
    landing_folder: str,
    retry: RetryPolicy | None = None,
    connections: int | None = None,
) -> None:
    """Fetch one pull per planned feed and land every attempt, including failures.

    Pages are fetched in rounds: page 1 of every feed first, then the remaining pages reported by
    the responses, until every pull has ended. This distributes a large feed across all
    `connections` (default: one per cluster core). Each round at most doubles in size, so a failed
    page or an incorrect page count wastes fewer requests than have already succeeded.

    Pull and response IDs continue from those already in the landing folder.
    """
    register_pickle_by_value()
    fetch_partition = partial(
        _send_requests, transport=transport, retry=retry or RetryPolicy()
    )
    connections = connections or plan.sparkSession.sparkContext.defaultParallelism
    requests = stage(build_feed_requests(plan))
    last_pull_id, last_response_id = get_last_landed_ids(
        plan.sparkSession, landing_folder
    )
    pending_requests = requests.withColumn("page_number", F.lit(1))
    pages = None
    while not pending_requests.isEmpty():
        # Range partitioning leaves most landed files with one resource, which enables data skipping.
        partitioned_requests = pending_requests.repartitionByRange(
            connections, "resource", "account_id", "page_number"
        )
        # Keep an account's requests consecutive within a task so they can reuse an auth token.
        sorted_requests = partitioned_requests.sortWithinPartitions(*_REQUEST_KEY)
        id_columns = {
            "pull_id": F.lit(last_pull_id + 1).cast("bigint"),
            "response_id": last_response_id + 1 + F.monotonically_increasing_id(),
        }
        attempts = sorted_requests.mapInArrow(
            fetch_partition, from_arrow_schema(_ATTEMPT_SCHEMA)
        )
        responses = checkpoint(attempts.withColumns(id_columns))
        land_responses(responses, landing_folder)
        last_response_id = responses.agg(F.max("response_id")).first()[0]

        parsed_pages = stage(
            open_envelopes(select_response_per_page(responses)).drop("body", "document")
        )
        pages = parsed_pages if pages is None else pages.unionByName(parsed_pages)
        pending_requests = stage(
            _get_remaining_pages(pages).join(requests, ["account_id", "resource"])
        )


def request_plan(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the request each feed would send to the source, as one row per query parameter."""
    tables = open_tables(spark, data_dir)
    feeds = configured_feeds(tables.accounts, tables.resource_configs)
    requests = build_feed_requests(plan_run(feeds, Warehouse.on_top_of(tables)))
    parameter = F.explode("parameters").alias("parameter", "value")
    return requests.select("account_id", "resource", parameter)


def _get_remaining_pages(pages: DataFrame) -> DataFrame:
    page_totals = pages.groupBy(*PULL_KEY).agg(
        F.max_by("total_pages", "page_number").alias("total")
    )
    incomplete_pulls = find_pull_ends(pages).where(
        F.col("end_reason") == "missing_page"
    )
    last_page = F.least("total", 2 * F.col("end_page").cast("bigint") - 1).cast("int")
    page_number = F.explode(F.sequence("end_page", last_page)).alias("page_number")
    return incomplete_pulls.join(page_totals, list(PULL_KEY)).select(
        "account_id", "resource", page_number
    )


def _send_requests(
    batches: Iterator[pa.RecordBatch], transport: Transport, retry: RetryPolicy
) -> Iterator[pa.RecordBatch]:
    """Send a partition's requests in order, skipping a feed's remaining pages once one fails."""
    requests = (request for batch in batches for request in batch.to_pylist())
    for _, feed_requests in groupby(requests, itemgetter("account_id", "resource")):
        for request in feed_requests:
            attempts = list(_request_with_retries(request, transport, retry))
            yield pa.RecordBatch.from_pylist(attempts, _ATTEMPT_SCHEMA)
            if not HttpResponse(attempts[-1]["http_status"]).is_success:
                break


def _request_with_retries(
    request: dict, transport: Transport, retry: RetryPolicy
) -> Iterator[dict]:
    parameters = dict(request["parameters"], pageNumber=str(request["page_number"]))
    for attempt in count(1):
        response = transport(request["account_id"], request["resource"], parameters)
        yield dict(
            request,
            attempt=attempt,
            http_status=response.status,
            fetched_at=datetime.now(UTC),
            body=response.body,
        )
        retry_delay = retry.wait_after(response, attempt)
        if retry_delay is None:
            return
        time.sleep(retry_delay)
