"""Tidemark uses Spark to sync fleet tables for multiple accounts from a paginated source."""

from tidemark.errors import (
    ConcurrentRunError,
    ConfigurationError,
    EmptyTableError,
    MissingTableError,
    SchemaMismatchError,
    TidemarkError,
)
from tidemark.jobs.convert import export_state
from tidemark.jobs.fetch import fetch_pulls
from tidemark.jobs.load import load_landing_folder, load_latest
from tidemark.jobs.refresh import plan_run, refresh_all
from tidemark.operators.merge import replace_window
from tidemark.plans.settings import configured_feeds, valid_accounts
from tidemark.resources import CONTACTS, ENGINE_HOURS, ODOMETER, PO_LINES, VEHICLES
from tidemark.sources.landing import read_landing, stream_landing
from tidemark.sources.tables import Tables
from tidemark.sources.transport import HttpTransport, RetryPolicy
from tidemark.storage.current import CurrentTables
from tidemark.storage.warehouse import Warehouse
from tidemark.streaming.refresh import StreamingRefresh
from tidemark.streaming.runner import StreamJob
from tidemark.version import __version__

__all__ = [
    "CONTACTS",
    "ENGINE_HOURS",
    "ODOMETER",
    "PO_LINES",
    "VEHICLES",
    "ConcurrentRunError",
    "ConfigurationError",
    "CurrentTables",
    "EmptyTableError",
    "HttpTransport",
    "MissingTableError",
    "RetryPolicy",
    "SchemaMismatchError",
    "StreamJob",
    "StreamingRefresh",
    "Tables",
    "TidemarkError",
    "Warehouse",
    "__version__",
    "configured_feeds",
    "export_state",
    "fetch_pulls",
    "load_landing_folder",
    "load_latest",
    "plan_run",
    "read_landing",
    "refresh_all",
    "replace_window",
    "stream_landing",
    "valid_accounts",
]
