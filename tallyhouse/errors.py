"""Exceptions raised when a job cannot proceed."""

from __future__ import annotations

from collections.abc import Sequence


class JobError(Exception):
    """Base class for errors that abort a job because of invalid input or configuration."""


class MissingColumnsError(JobError):
    """Required columns are missing. ``columns`` lists all of them."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        super().__init__(f"missing columns: {', '.join(self.columns)}")


class PositionMapError(JobError):
    """A position map cannot be parsed, or contains positions that are out of range for its files."""


class MissingPeriodError(JobError):
    """Input rows come from files with no period in their path.

    ``files`` lists the first few files. The Parquet table at ``report`` contains the full list.
    """

    def __init__(self, files: Sequence[str], n_files: int, report_path: str):
        self.files, self.report = list(files), report_path
        suffix = (
            f" and {n_files - len(self.files)} more"
            if n_files > len(self.files)
            else ""
        )
        super().__init__(
            f"no period in the path of {', '.join(self.files)}{suffix}; see {report_path}"
        )


class InvalidKeyError(JobError):
    """Key columns violate a not-null or uniqueness constraint."""


class TextTooWideError(JobError):
    """A string exceeds its database column width and would be truncated."""


class MismatchError(JobError):
    """Reconciliation failed between two data stores that should contain the same rows."""


class UnfinishedRewriteError(JobError):
    """A dataset may be missing rows because a partition rewrite was interrupted."""


class ControlTableTooLargeError(JobError):
    """A job's control table exceeds the size limit."""


class ConfigurationError(JobError):
    """A setting is missing, unsupported or unsafe."""
