"""Custom exceptions raised by the package."""


class WellbookError(Exception):
    """Base class for all wellbook exceptions."""


class NoDataError(WellbookError):
    """No source could be read, or no source has any rows in scope."""


class UnreadableSourceError(WellbookError):
    """A source is missing, incomplete or corrupt."""


class CorruptEditionError(WellbookError):
    """Published files no longer match their manifest."""


class RecordTooLargeError(WellbookError):
    """A valid CSV record exceeds Spark's size limit for a single value."""


class MissingColumnsError(WellbookError):
    """A table requires columns that no source provided."""


class TooManyRowsError(WellbookError):
    """A table that is expected to be small, such as a rule table, exceeds its row limit."""


def summarize_error(error: Exception) -> str:
    """Return a one-line summary of an error for reports and manifests."""
    lines = str(error).strip().splitlines()
    return lines[0] if lines else type(error).__name__
