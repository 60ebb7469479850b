"""Exceptions that fail a job. Invalid feed responses are quarantined instead of raising."""


class WirelakeError(Exception):
    """Base class for all errors raised by this library."""


class SchemaError(WirelakeError):
    """An input is missing a required column, or a batch changes an existing column's type."""


class TableStateError(WirelakeError):
    """A table is missing, half-written, or a folder that the lake did not create."""


class VerificationError(WirelakeError):
    """A job's output failed a reconciliation check."""


class IncompleteExtractionError(WirelakeError):
    """The feed did not return every page. Retrying the batch requests the missing pages."""


class RunInterruptedError(WirelakeError):
    """A run stopped before its final stage. Rerun it with the same input to resume."""
