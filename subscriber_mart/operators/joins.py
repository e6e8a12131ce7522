"""Join helpers for small lookup tables and skewed keys."""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType

from subscriber_mart.functions.columns import all_of, any_of, all_not_null
from subscriber_mart.session import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_FILTER_KEYS = 200

HOT_KEY_ROWS = 10_000
HOT_KEY_SHARE = 0.0002
NUM_SALT_BUCKETS = 1_024


def _collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow summary table for broadcast if it has at most ``max_rows`` rows.

    Spark estimates an aggregate of a large table to be large, and would shuffle the other side of
    the join before learning its actual size. A table over the limit is materialized for a shuffle
    join, where adaptive execution can split skewed keys.
    """
    rows = _collect_if_small(df, max_rows)
    if rows is None:
        return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def join_null_safe(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality."""
    renamed = right.withColumnRenamed(key, f"_{key}")
    return left.join(renamed, F.equal_null(key, f"_{key}"), how).drop(f"_{key}")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_keys: int = MAX_FILTER_KEYS
) -> DataFrame:
    """Keep rows that match a row of ``keys_df`` on all its columns, using null-safe equality.

    Up to ``max_keys`` keys become a filter that prunes the scan; larger sets use a semi join.
    """
    # Collect keys as strings, since Python cannot represent every date that Spark can.
    keys = _collect_if_small(
        keys_df.select([F.col(n).cast("string") for n in keys_df.columns]), max_keys
    )
    if keys is None:
        renamed = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
        join_condition = all_of(
            F.equal_null(name, f"_{name}") for name in keys_df.columns
        )
        return df.join(broadcast_if_small(renamed), join_condition, "left_semi")

    *prefix_cols, last_col = keys_df.columns
    values_by_prefix = defaultdict(list)
    for key in keys.to_pylist():
        values_by_prefix[tuple(key[name] for name in prefix_cols)].append(key[last_col])

    def is_in(name: str, values: list[str | None]) -> Column:
        return _isin_null_safe(name, values, keys_df.schema[name].dataType)

    def build_predicate(prefix: tuple) -> Column:
        prefix_matches = (
            is_in(name, [value])
            for name, value in zip(prefix_cols, prefix, strict=True)
        )
        return all_of(prefix_matches) & is_in(last_col, values_by_prefix[prefix])

    return df.filter(any_of(map(build_predicate, values_by_prefix)))


def _isin_null_safe(name: str, values: Sequence, data_type: DataType) -> Column:
    literals = [
        F.lit(value).cast(data_type.simpleString())
        for value in values
        if value is not None
    ]
    is_match = F.col(name).isin(literals)
    return is_match | F.isnull(name) if None in values else is_match


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return keys reaching both ``min_rows`` and ``HOT_KEY_SHARE`` of all rows (at most 5,000)."""
    threshold = F.greatest(
        F.lit(min_rows), df.agg(F.count("*") * HOT_KEY_SHARE).scalar()
    )
    key_counts = df.groupBy(key).count()
    return [
        row[key] for row in key_counts.filter(F.col("count") >= threshold).collect()
    ]


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Left join on ``key``, salting ``hot_keys`` to spread their rows across partitions.

    Adaptive execution cannot split a skewed join whose other side is an aggregate on the same key.
    Only the lookup rows of hot keys are replicated, and ``hot_keys`` does not affect the result.
    """
    if not hot_keys:
        return df.join(lookup, key, "left")
    is_hot = _isin_null_safe(key, hot_keys, df.schema[key].dataType)
    salt = F.when(is_hot, F.pmod(F.hash(*df.columns), NUM_SALT_BUCKETS)).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", all_salts), [key, "_salt"], "left")
        .drop("_salt")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the right values as of its time, returning one row per left row.

    Each column of ``right`` other than its keys and time is filled with the key's latest non-null
    value at or before the left row's time; wrap values in a struct to take them from the same row.
    ``forward`` uses the earliest value at or after that time, and ``strict`` excludes equal times.

    ``right`` must have one row per key and time. Both sides are unioned into one timeline per key,
    which avoids a many-to-many join. Date timelines are bounded by the calendar. Timestamp ones are
    not, so they are split into equal-sized slices processed independently, even within a burst.
    """
    value_cols = [name for name in right.columns if name not in (*keys, right_time)]
    is_date_type = isinstance(left.schema[left_time].dataType, DateType)

    def to_sort_key(time_col: str) -> Column:
        epoch_time = F.unix_date(time_col) if is_date_type else F.unix_micros(time_col)
        return -epoch_time if forward else epoch_time

    left_rows = left.withColumns(
        {"_at": to_sort_key(left_time) - int(strict), "_asks": F.lit(True)}
    )
    right_rows = right.filter(all_not_null(*keys, right_time)).select(
        *keys,
        *value_cols,
        to_sort_key(right_time).alias("_at"),
        F.lit(False).alias("_asks"),
    )
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True)
    if is_date_type:
        window = Window.partitionBy(*keys)
    else:
        timeline = _slice_timeline(timeline, keys, value_cols)
        window = Window.partitionBy(*keys, "_slice")

    fill_window = window.orderBy("_at", "_asks").rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(fill_window) for name in value_cols
    }
    return (
        timeline.withColumns(filled_cols)
        .filter("_asks")
        .select(*left.columns, *value_cols)
    )


def _slice_timeline(
    timeline: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Range-partition into slices, seeding each with the values carried over from earlier ones."""
    partitioned = timeline.repartitionByRange(
        *keys, "_at", "_asks", F.hash(*timeline.columns)
    )
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

    last_values = (
        F.max_by(name, F.when(all_not_null(name), F.col("_at"))).alias(name)
        for name in value_cols
    )
    slices = sliced.groupBy(*keys, "_slice").agg(
        (F.min("_at") - 1).alias("_at"), *last_values
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        slices.withColumns(
            {
                name: F.last(name, ignorenulls=True).over(prior_window)
                for name in value_cols
            }
        )
        .filter(any_of(all_not_null(name) for name in value_cols))
        .withColumn("_asks", F.lit(False))
    )
    return sliced.unionByName(seed_rows, allowMissingColumns=True)
