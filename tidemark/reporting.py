"""Logging helpers for findings, which may run to millions of rows."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from tidemark.session import new_scratch_path

MAX_LOGGED_EXAMPLES = 10


def log_findings(
    logger: logging.Logger,
    title: str,
    findings: DataFrame,
    report_location: str | None = None,
) -> None:
    """Log the first few `findings` as warnings, plus the full report's location if there are more.

    If `report_location` is not given, the full report is written to the shared directory.
    """
    examples = findings.take(MAX_LOGGED_EXAMPLES + 1)
    _log_row_warnings(logger, title, examples[:MAX_LOGGED_EXAMPLES])
    if len(examples) > MAX_LOGGED_EXAMPLES:
        if report_location is None:
            report_location = new_scratch_path(findings.sparkSession, "findings")
            findings.write.parquet(report_location)
        logger.warning(
            "%s: there are more; all are listed in %s", title, report_location
        )


def log_all_findings(logger: logging.Logger, title: str, findings: DataFrame) -> None:
    """Log a warning per row, one partition at a time, for jobs that must not write a report."""
    _log_row_warnings(logger, title, findings.toLocalIterator(prefetchPartitions=True))


def _log_row_warnings(logger: logging.Logger, title: str, rows: Iterable[Row]) -> None:
    for row in rows:
        fields = (
            f"{name}={value}"
            for name, value in row.asDict().items()
            if value is not None
        )
        logger.warning("%s: %s", title, ", ".join(fields))
