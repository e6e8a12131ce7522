"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_TOTAL_TYPE = "decimal(22,2)"


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*column_names: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.isnotnull(name) for name in column_names)


def row_hash(column_names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns.

    Summing the hashes gives a checksum that ignores row order but is sensitive to duplicates.
    """
    # xxhash64 skips nulls, so without the null flags a value could shift to an adjacent column
    # without changing the hash.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in column_names)
    return F.expr(f"xxhash64({hash_args})")


def zero_if_null(column: ColumnOrName) -> Column:
    return F.coalesce(column, F.lit(0))


def sum_if(column: ColumnOrName, condition: Column) -> Column:
    """Aggregate: sum ``column`` over the rows matching ``condition``, or return 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, as_column(column))))


def as_money(total: ColumnOrName) -> Column:
    """Cast a total to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return zero_if_null(total).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: return the exact sum of ``amount``, optionally filtered by ``where``."""
    return as_money(F.sum(amount) if where is None else sum_if(amount, where))
