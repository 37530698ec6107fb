"""Exceptions that abort a job."""


class MissingInput(FileNotFoundError):
    """A required file, table or snapshot is missing. Raised before anything is written."""


class CheckFailed(RuntimeError):
    """A data quality check failed. Previously published data is still served."""
