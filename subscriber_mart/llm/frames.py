"""DataFrame helpers shared by the corpus operators, using only built-in Spark operations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from subscriber_mart.functions.columns import all_of
from subscriber_mart.session import materialize

CHECKPOINT_CONF = {
    # Clean up shuffle files once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: Python UDFs run alongside sorts and joins that fill the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
DOC_KEY_COLS = ("doc_order", "doc_digest")
NULLS_LAST_SENTINEL = 2**63 - 1
RANGE_BITS = 12
MAX_BROADCAST_NUMBERS = 2_000_000


def store(rows: DataFrame, tuning: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to shared storage under temporary Spark config overrides and read them back.

    The result survives executor loss. It also gives Spark accurate size statistics, so the table is
    broadcast only if it is small, and skewed join partitions are split otherwise.
    """
    conf = rows.sparkSession.conf
    overrides = {**CHECKPOINT_CONF, **(tuning or {})}
    original_conf = {name: conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return materialize(rows)
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def materialize_lookup(
    rows: DataFrame, tuning: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a lookup table of numeric or numeric array columns for joining to the corpus.

    A table with at most `MAX_BROADCAST_NUMBERS` values (16 MB) gets a broadcast hint to avoid
    shuffling the corpus. Larger tables are returned without a hint.
    """

    def count_values(value: Column, data_type: DataType) -> Column:
        if not isinstance(data_type, ArrayType):
            return F.lit(1)
        width = (
            len(data_type.elementType)
            if isinstance(data_type.elementType, StructType)
            else 1
        )
        return 1 + width * F.coalesce(F.size(value), F.lit(0))

    lookup_df = store(rows, tuning)
    values_per_row = sum(
        count_values(F.col(field.name), field.dataType) for field in lookup_df.schema
    )
    [total_values] = lookup_df.agg(F.sum(values_per_row)).first()
    return (
        F.broadcast(lookup_df)
        if (total_values or 0) <= MAX_BROADCAST_NUMBERS
        else lookup_df
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a two-column document key that sorts by integer id, nulls last.

    Rows with the same id but different text are distinct documents. Rows equal in both share a key.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(NULLS_LAST_SENTINEL))
    return dict(zip(DOC_KEY_COLS, (order, F.xxhash64(id_col, text_col)), strict=True))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, Column],
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup`` and add or replace the columns returned by ``columns(match)``.

    ``match`` is the matching lookup row, or null. ``on`` maps each join key in ``lookup`` to an
    expression over ``rows``, compared with null-safe equality. The lookup columns are packed into
    one struct to avoid name collisions with ``rows``.
    """
    match_col = unique_column_name(rows, "match")
    match = F.col(match_col)
    join_condition = all_of(value.eqNullSafe(match[key]) for key, value in on.items())
    joined_df = rows.join(
        lookup.select(F.struct("*").alias(match_col)), join_condition, "left"
    )
    return joined_df.withColumns(dict(columns(match))).drop(match_col)


def hash_range_bucket(key: Column) -> Column:
    """Map a 64-bit hash to one of 4,096 ordered, equal-width buckets, which hashes fill evenly."""
    return F.shiftright(key, 64 - RANGE_BITS)


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Column,
    key_range: Column,
    order: Sequence[Column],
) -> DataFrame:
    """Add ``output_col`` with the exclusive prefix sum of ``value`` within each ``group``.

    ``key_range`` must be non-decreasing in ``order``. Each range is sorted and summed independently,
    then offset by the total of the preceding ranges, so no single task processes an entire group.
    """
    partition_col = unique_column_name(rows, "part")
    offset_col = unique_column_name(rows, "part_start")
    rows = rows.withColumn(
        partition_col, F.struct(group.alias("group"), key_range.alias("range"))
    )

    def sum_preceding(amount: Column, window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    totals_df = rows.groupBy(partition_col).agg(F.sum(value).alias(offset_col))
    range_window = Window.partitionBy(F.col(partition_col)["group"]).orderBy(
        F.col(partition_col)["range"]
    )
    offsets_df = totals_df.withColumn(
        offset_col, sum_preceding(F.col(offset_col), range_window)
    )
    local_sum = sum_preceding(value, Window.partitionBy(partition_col).orderBy(*order))
    return (
        rows.join(offsets_df, partition_col)
        .withColumn(output_col, F.col(offset_col) + local_sum)
        .drop(partition_col, offset_col)
    )
