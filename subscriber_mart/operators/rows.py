"""General operations on keyed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subscriber_mart.errors import DataQualityError


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def with_columns_evaluated_once(
    rows: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator so that they are evaluated only once.

    With ``withColumns``, the optimizer inlines an expression into every filter that uses it and
    pushes those filters below aggregates. It does neither with generator output.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, preserving its null values.

    Rows that tie on key and order must be exact duplicates. Uses an aggregate rather than a window
    so that skewed keys are partially aggregated before the shuffle and unused columns are pruned.
    """
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    agg_exprs = (
        F.max_by(name, sort_key).alias(name)
        for name in rows.columns
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*agg_exprs)


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing``, so appending them is idempotent."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def union_with_added_flag(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union existing and new rows, setting ``added`` to true for the new ones."""
    return existing.withColumn("added", F.lit(False)).unionByName(
        new_rows.withColumn("added", F.lit(True))
    )


def require_unique(rows: DataFrame, key: str = "subscriber_id") -> None:
    """Raise ``DataQualityError`` if ``key`` has duplicate values."""
    duplicates = rows.groupBy(key).count().filter(F.col("count") > 1)
    [(duplicate_count, example)] = duplicates.agg(F.count("*"), F.min(key)).collect()
    if duplicate_count:
        raise DataQualityError(
            f"{duplicate_count} values of {key} have several rows, such as {example}"
        )


def get_row_count_difference(source: DataFrame, *parts: DataFrame) -> int:
    """Return the row count of ``source`` minus the combined row count of ``parts``."""
    signed_counts = source.select(F.lit(1).alias("rows"))
    for part in parts:
        signed_counts = signed_counts.union(part.select(F.lit(-1)))
    [(difference,)] = signed_counts.agg(F.sum("rows")).collect()
    return difference or 0


def require_matching_row_counts(source: DataFrame, *parts: DataFrame) -> None:
    """Raise ``DataQualityError`` unless the row counts of ``parts`` sum to that of ``source``."""
    difference = get_row_count_difference(source, *parts)
    if difference:
        direction = "lost" if difference > 0 else "gained"
        raise DataQualityError(f"The load {direction} {abs(difference)} rows")
