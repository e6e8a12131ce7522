"""Exceptions and warnings raised by jobs."""


class DataQualityError(RuntimeError):
    """A data quality check failed, so the job aborted before publishing or deleting anything."""


class ConvergenceWarning(UserWarning):
    """Model fitting reached the iteration limit without converging."""
