"""Helpers for cleaning codes and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import ColumnOrName


def clean_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def normalize_code(code: ColumnOrName) -> Column:
    """Trim and uppercase a status, type or outcome code. Blank codes become null."""
    return F.upper(clean_text(code))
