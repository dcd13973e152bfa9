"""Load typed records directly from landed pages, without using stored state."""

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.layout import compact
from tidemark.operators.dedup import deduplicate_records
from tidemark.operators.ordering import with_position
from tidemark.plans.filters import filter_records_by_scope
from tidemark.plans.settings import valid_accounts
from tidemark.reporting import log_all_findings
from tidemark.resources import CONTACTS, PO_LINES, get_resource
from tidemark.session import configure_session
from tidemark.sources.landing import read_landing
from tidemark.sources.pulls import (
    Pulls,
    chosen_pages,
    filter_latest_pulls,
    read_pulls,
    find_pull_ends,
)
from tidemark.sources.tables import DataDir, open_tables

logger = logging.getLogger(__name__)

_ACCOUNT_PULL_KEY = ("account_id", "pull_id")


@dataclass(frozen=True)
class LoadResult:
    """The typed `records`, and the `rejected` pulls with their failing page and reason."""

    records: DataFrame
    rejected: DataFrame
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Unpersist the DataFrames cached by the load. Call this after consuming the records."""
        for df in self.cached:
            df.unpersist()


def load_latest(
    responses: DataFrame, resource_name: str, accounts: DataFrame
) -> LoadResult:
    """Load the distinct in-scope records from each account's latest pull, with their `account_id`.

    `accounts` must have `account_id` and `scope`. No cursor, floor or window is applied and no
    files are written; decoded pages are cached instead, until released or reloaded. Every rejected
    pull is logged.
    """
    resource = get_resource(resource_name)
    configure_session(responses.sparkSession)
    feeds = accounts.select(
        "account_id", F.lit(resource.name).alias("resource"), "scope"
    )
    cached_lookups = []

    def cache_and_track(df: DataFrame) -> DataFrame:
        cached_lookups.append(_cache_lookup(df))
        return cached_lookups[-1]

    scopes = cache_and_track(feeds)
    pages = _recache(
        chosen_pages(
            filter_latest_pulls(responses, [resource], scopes, cache_and_track),
            resource,
        )
    )
    pulls = Pulls(pages, cache_and_track(find_pull_ends(pages)))
    records = filter_records_by_scope(pulls.records(resource), resource, scopes)
    distinct_records = records.drop("pull_id", "page_number", "item_index").distinct()
    return _build_load_result(distinct_records, pulls, pages, *cached_lookups)


def load_landing_folder(
    spark: SparkSession, folder: str, resource_name: str
) -> LoadResult:
    """Load a resource's accepted pulls, keeping duplicates and adding a per-pull `position`."""
    resource = get_resource(resource_name)
    pulls = read_pulls(read_landing(spark, folder), resource)
    numbered_records = with_position(
        pulls.records(resource), _ACCOUNT_PULL_KEY, ["page_number", "item_index"]
    )
    metadata_columns = (*_ACCOUNT_PULL_KEY, "page_number", "item_index", "position")
    return _build_load_result(
        numbered_records.select(*metadata_columns, *resource.columns), pulls
    )


def one_shot_load(
    spark: SparkSession, data_dir: DataDir, resource: str = PO_LINES.name
) -> DataFrame:
    """Return a resource's typed, deduplicated records from each valid account's latest pull."""
    tables = open_tables(spark, data_dir)
    accounts = valid_accounts(tables.accounts, tables.resource_configs)
    records = load_latest(tables.responses, resource, accounts).records
    return compact(records, get_resource(resource), "account_id")


def contacts_dedup_in_order(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate each contact pull, numbering rows by first occurrence and counting `copies`."""
    records = read_pulls(open_tables(spark, data_dir).responses, CONTACTS).records(
        CONTACTS
    )
    numbered_records = with_position(
        deduplicate_records(records, CONTACTS, _ACCOUNT_PULL_KEY),
        _ACCOUNT_PULL_KEY,
        ["first_seen"],
    )
    return compact(numbered_records, CONTACTS, *_ACCOUNT_PULL_KEY, "position", "copies")


def _build_load_result(
    records: DataFrame, pulls: Pulls, *cached_dfs: DataFrame
) -> LoadResult:
    log_all_findings(logger, "Pull rejected", pulls.rejected())
    return LoadResult(records, pulls.rejected(), cached_dfs)


def _recache(df: DataFrame) -> DataFrame:
    """Re-cache `df`, or Spark would reuse an identical plan's stale cache and miss new files."""
    return df.unpersist().persist(StorageLevel.MEMORY_AND_DISK)


def _cache_lookup(df: DataFrame) -> DataFrame:
    """Materialize like `stage`, but in cache: joins see the real size and no known partitioning."""
    cached_df = _recache(df.hint("rebalance"))
    cached_df.count()
    return cached_df
