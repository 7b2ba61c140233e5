"""Errors the loader raises, each with a stable ``kind`` for reports."""

from __future__ import annotations


class LoadError(Exception):
    """Base class; ``kind`` names the failure in run reports."""

    kind = "load_error"


class BadSourcePath(LoadError):
    """The source folder is missing or holds no entries."""

    kind = "bad_source_path"


class SourceEqualsTarget(LoadError):
    """An external location equals, or is nested with, the source path."""

    kind = "source_equals_target"


class DatabaseMissing(LoadError):
    """The target database does not exist; it is never created implicitly."""

    kind = "database_missing"


class ConfigMissing(LoadError):
    """The job config file does not exist."""

    kind = "config_missing"


class ConfigInvalid(LoadError):
    """The job config is not strict JSON or lacks a required key."""

    kind = "config_invalid"


class SchemaDrift(LoadError):
    """Base class of the three drift errors; carries the drift report rows."""

    kind = "schema_drift"

    def __init__(self, message: str, findings: list | None = None):
        super().__init__(message)
        self.findings = findings or []


class ColumnAdded(SchemaDrift):
    kind = "column_added"


class ColumnDropped(SchemaDrift):
    kind = "column_dropped"


class ColumnChanged(SchemaDrift):
    kind = "column_changed"


class CountDifference(LoadError):
    """Rows read and rows landed differ."""

    kind = "count_difference"

    def __init__(self, difference: int, pre: int | None = None, post: int | None = None):
        super().__init__(
            f"count difference of {difference} (read {pre}, landed {post})"
        )
        self.difference = difference
        self.pre = pre
        self.post = post


class TableExists(LoadError):
    """Save mode error/errorifexists and the target existed before the run."""

    kind = "table_exists"


class BadSaveMode(LoadError):
    kind = "bad_mode"


class FormatUnavailable(LoadError):
    """No reader is installed for the configured source format."""

    kind = "format_unavailable"
