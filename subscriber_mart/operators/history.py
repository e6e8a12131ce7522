"""Slowly changing dimensions: a Type 1 subscriber table and Type 2 validity-range histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.operators.snapshots import LINE_KEY, stage

_MIN_TIE_BREAK = -(2**63)


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Upsert rows into a subscriber table, recording the result for each key in ``outcome``.

    The entire row with the latest ``data_dt`` is kept. On equal dates incoming rows take precedence
    and are ranked by their ``tie_break`` columns. Keys missing from ``incoming`` are retained, and
    ``first_seen`` is the minimum over all of a key's rows. Idempotent apart from ``outcome``.
    """
    value_cols = [
        name for name in current.columns if name not in (*keys, "first_seen", "outcome")
    ]
    combined = current.withColumn("is_incoming", F.lit(False)).unionByName(
        incoming.withColumn("is_incoming", F.lit(True)), allowMissingColumns=True
    )
    sort_key = F.struct("data_dt", "is_incoming", *tie_break)
    merged = combined.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols, "is_incoming"), sort_key).alias("winner"),
        F.min("first_seen").alias("first_seen"),
        F.bool_and("is_incoming").alias("is_new"),
    )
    outcome = (
        F.when(F.col("is_new"), "INSERTED")
        .when(F.col("winner.is_incoming"), "REPLACED")
        .otherwise("KEPT")
    )
    latest_cols = (f"winner.{name}" for name in value_cols)
    return merged.select(*keys, *latest_cols, "first_seen", outcome.alias("outcome"))


def build_validity_ranges(
    observations: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse one row per line and ``dt`` into one row per run of unchanged ``tracked_cols``.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the latest range. The
    comparison is null-safe, and days on which a line is missing do not close a range.
    """
    line_window = Window.partitionBy(*LINE_KEY).orderBy("dt")
    state = F.struct(*tracked_cols)
    return (
        observations.withColumn(
            "changed", ~state.eqNullSafe(F.lag(state).over(line_window))
        )
        .filter("changed")
        .withColumn("valid_to", F.lead("dt").over(line_window))
        .select(*LINE_KEY, F.col("dt").alias("valid_from"), "valid_to", *tracked_cols)
    )


def merge_adjacent_ranges(ranges: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Narrow a history to ``tracked_cols``, merging adjacent ranges that match on them."""
    return build_validity_ranges(
        ranges.withColumnRenamed("valid_from", "dt"), tracked_cols
    )


def stage_after(ranges: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stage newer snapshots with an existing history so ``build_validity_ranges`` can extend it.

    Each range's start fully represents the snapshots it was built from, and replaces them as a
    lowest-priority row that any real row overrides. Reapplying snapshots is therefore a no-op.
    """
    range_starts = ranges.drop("valid_to").withColumnRenamed("valid_from", "dt")
    range_starts = range_starts.withColumn("row_id", F.lit(_MIN_TIE_BREAK))
    return stage(snapshots.select(*range_starts.columns).union(range_starts))


def range_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference of two histories, with ``difference`` REMOVED or ADDED."""
    combined = before.withColumn("difference", F.lit("REMOVED")).unionByName(
        after.withColumn("difference", F.lit("ADDED"))
    )
    change_type = F.when(F.count("*") == 1, F.min("difference")).alias("difference")
    return (
        combined.groupBy(*before.columns)
        .agg(change_type)
        .filter("difference IS NOT NULL")
    )
