"""Group landed responses into pulls and determine which pulls are complete enough to use.

A pull runs from page 1 to its first terminal page. That page is found with aggregations keyed by
page, so the work is distributed across the cluster however long the pull is.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.records import Resources
from tidemark.functions.rules import first_matching_rule
from tidemark.operators.latest import get_min_row_per_key
from tidemark.schema import Resource
from tidemark.session import stage
from tidemark.sources.pages import (
    decode_pages,
    is_valid_page,
    is_success,
    explode_page_records,
)
from tidemark.sources.tables import filter_by_resources

PULL_KEY = ("account_id", "resource", "pull_id")
PAGE_KEY = (*PULL_KEY, "page_number")
ACCEPTED_END_REASONS = ("empty_page", "no_page_info", "last_page")


@dataclass(frozen=True)
class Pulls:
    """Deduplicated, decoded `pages`, with each pull's `find_pull_ends` result in `ends`."""

    pages: DataFrame
    ends: DataFrame

    def rejected(self) -> DataFrame:
        """Return the rejected pulls with the failing page and the reason."""
        return self.ends.filter(~F.col("accepted")).drop("accepted")

    def walked_pages(self) -> DataFrame:
        """Return the pages of accepted pulls, from page 1 through the end page."""
        accepted = self.ends.filter("accepted").select(*PULL_KEY, "end_page")
        pages = self.pages.join(accepted, list(PULL_KEY))
        return pages.filter(F.col("page_number").between(1, F.col("end_page")))

    def records(self, resource: Resource) -> DataFrame:
        """Return a resource's accepted, typed records with account, pull, page and item index."""
        return explode_page_records(
            self.walked_pages(), resource, "account_id", "pull_id", "page_number"
        )


def read_pulls(responses: DataFrame, *resources: Resource) -> Pulls:
    """Decode the given resources' pulls and find their end pages, parsing each page once.

    Pages are staged as Parquet partitioned by resource, so `find_pull_ends` reads no items and
    each resource's records can be read without scanning the others.
    """
    pages = stage(
        chosen_pages(responses, *resources), by="resource" if resources[1:] else None
    )
    return Pulls(pages, stage(find_pull_ends(pages)))


def filter_by_pulls(responses: DataFrame, pulls: DataFrame) -> DataFrame:
    """Filter responses to the materialised `pulls`, skipping files with only earlier pulls."""
    min_id = pulls.agg(F.min("pull_id")).first()[0]
    return responses.filter(F.col("pull_id") >= min_id).join(
        pulls, list(PULL_KEY), "left_semi"
    )


def filter_latest_pulls(
    responses: DataFrame,
    resources: Resources,
    feeds: DataFrame | None = None,
    materialise: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Filter responses to the latest pull per account and resource, optionally limited to `feeds`.

    Pull ids come from a scan that skips the bodies and are passed through `materialise`, so the
    bodies of other pulls can be filtered out at read time.
    """
    filtered = filter_by_resources(responses, resources)
    feed_key = ["account_id", "resource"]
    latest_pulls = filtered.groupBy(*feed_key).agg(F.max("pull_id").alias("pull_id"))
    if feeds is not None:
        latest_pulls = latest_pulls.join(feeds, feed_key, "left_semi")
    return filter_by_pulls(filtered, materialise(latest_pulls))


def filter_unapplied_pulls(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each planned feed's responses from pulls after the one its prior run applied."""
    applied = plan.select("account_id", "resource", "prior_pull_id")
    is_newer = F.isnull("prior_pull_id") | (F.col("pull_id") > F.col("prior_pull_id"))
    return (
        responses.join(applied, ["account_id", "resource"])
        .filter(is_newer)
        .drop("prior_pull_id")
    )


def response_priority_order() -> list[Column | str]:
    """Return the sort keys for a page's responses: 2xx before failures, then earliest first."""
    return [~is_success(F.col("http_status")), "response_id"]


def select_response_per_page(responses: DataFrame) -> DataFrame:
    """Select each requested page's first 2xx response, falling back to its first failure."""
    return get_min_row_per_key(responses, PAGE_KEY, response_priority_order())


def chosen_pages(responses: DataFrame, *resources: Resource) -> DataFrame:
    """Decode the output of `select_response_per_page` for the given resources.

    Deduplicating first shuffles the compressed bodies once, which is far cheaper than parsing them.
    It avoids parsing retries and duplicates, and balances parsing regardless of input file layout.
    """
    # Spark skips this repartition unless an earlier join left whole pulls in single partitions.
    selected = select_response_per_page(
        filter_by_resources(responses, resources)
    ).repartition(*PAGE_KEY)
    return decode_pages(selected, *resources).drop("body", "document")


def find_pull_ends(pages: DataFrame) -> DataFrame:
    """Compute each pull's `end_page`, `end_reason` and `accepted` from deduplicated, decoded pages.

    Each page generates three candidate end pages: page 1, itself and the next page. A candidate
    that exists takes that page's end reason, if any; one with no row is `missing_page`. The pull
    ends at the lowest candidate with an end reason.
    """
    page_number = F.col("page_number").cast("bigint")
    page_reason = F.when(~is_valid_page(), F.col("verdict")).otherwise(
        first_matching_rule(
            {
                "empty_page": F.col("item_count") == 0,
                "no_page_info": F.col("total_pages").isNull(),
                "last_page": page_number >= F.col("total_pages"),
            }
        )
    )
    is_same_page = F.col("candidate") == page_number
    reason = F.when(
        F.bool_or(is_same_page), F.max(F.when(is_same_page, page_reason))
    ).otherwise("missing_page")
    candidates = (
        pages.withColumn(
            "candidate", F.explode(F.array(F.lit(1), page_number, page_number + 1))
        )
        .filter(F.col("candidate") >= 1)
        .groupBy(*PULL_KEY, "candidate")
        .agg(reason.alias("end_reason"))
        .filter(F.col("end_reason").isNotNull())
    )
    return get_min_row_per_key(candidates, PULL_KEY, ["candidate"]).select(
        *PULL_KEY,
        F.col("end_reason").isin(*ACCEPTED_END_REASONS).alias("accepted"),
        F.col("candidate").cast("int").alias("end_page"),
        "end_reason",
    )
