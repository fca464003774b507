"""Exceptions for failures that an operator can act on, as opposed to bugs."""


class SparekeepError(Exception):
    """Base class for errors with a user-facing message."""


class SourceError(SparekeepError):
    """An input is missing or lacks a required column."""


class LoadValidationError(SparekeepError):
    """A load was aborted before any write because its input violates a warehouse constraint."""


class CommitConflictError(SparekeepError):
    """Another writer committed to the same table first."""


class ExportError(SparekeepError):
    """A table failed to export. Earlier tables were exported; later ones were not attempted."""
