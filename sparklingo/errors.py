"""Job-level exceptions and per-cell error codes for untranslated cells."""

BACKEND_ERROR = "backend_error"
ECHO_NOT_FOUND = "echo_not_found"
EMPTY_CELL = "empty_cell"
OVER_BUDGET = "over_budget"
TRUNCATED = "truncated"


class ColumnChoiceError(ValueError):
    """The columns selected for translation are invalid for the table's schema."""


class MissingSplitError(LookupError):
    """The requested split does not exist in the dataset."""


class IncompleteResultError(RuntimeError):
    """Some chunks are missing, and the caller did not allow a partial result."""
