"""Exceptions that abort a job. Failures of a single feed are recorded in the run report instead."""


class TidemarkError(Exception):
    """Base class for all Tidemark exceptions."""


class ConfigurationError(TidemarkError, ValueError):
    """Raised when an argument, declaration or session setting is invalid."""


class SchemaMismatchError(TidemarkError, ValueError):
    """Raised when the columns of two tables must match but differ."""


class EmptyTableError(TidemarkError):
    """Raised when attempting to publish an empty table."""


class MissingTableError(TidemarkError, FileNotFoundError):
    """Raised when reading a table that has no published version."""


class ConcurrentRunError(TidemarkError):
    """Raised when another run committed to the same folder while this one was in progress."""
