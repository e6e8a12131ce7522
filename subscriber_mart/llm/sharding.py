"""Shard rows with a k-d tree over their metadata, using only built-in Spark operations.

Each tree cell is split along its widest dimension at the byte-weighted median until it maps to a
single shard. Shards are therefore roughly equal in size, and each covers a narrow metadata range,
which enables data skipping. Medians are found by iteratively refining histograms over a narrow
table: all cells in a level are searched together, and only one row per cell is collected.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from subscriber_mart.llm.frames import (
    hash_range_bucket,
    store,
    unique_column_name,
    with_prefix_sum,
)

MAX_SHARDS = 2**18
HISTOGRAM_BITS = 12

# A row's position in a dimension packs its coordinate, group hash and id hash, from high to low bits.
COORDINATE_BITS, GROUP_BITS, ID_BITS = 20, 26, 16

# Fractions of a shard's size: a split's allowed distance from the median, and the largest group
# that is never split.
TOLERANCE = 0.001
WHOLE_GROUP_TOLERANCE = 0.05


class Split(NamedTuple):
    """A cell split: rows at or above position ``cut`` in ``dimension`` move up ``step`` shards."""

    dimension: int
    cut: int
    step: int


class MedianBracket(NamedTuple):
    """A search interval from position ``low`` to ``high``, with the median at byte offset ``wanted``."""

    dimension: int
    low: int
    high: int
    wanted: int
    bin_bits: int


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    *,
    group: Column,
    id_col: str = "doc_id",
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based pseudorandom position in that shard.

    ``dimensions`` may be numbers, dates, timestamps or strings; strings are compared by their first
    six bytes. Unless ``shards`` is given, the shard count is chosen so that ``size`` sums to about
    ``target_bytes`` per shard. Rows with the same ``group`` and dimension values share a shard, but
    a group larger than 5% of a shard may be split by id to keep shards balanced. Duplicate rows
    share a shard and get separate slots.

    Null and non-finite coordinates are treated as the minimum, and a null size as 0. Small inputs
    may leave some shards empty, and empty input leaves all of them empty. Existing ``shard`` and
    ``slot`` columns are overwritten; other columns are preserved.
    """
    data_types = [field.dataType for field in df.select(*dimensions).schema]
    values = F.array(*map(_as_number, dimensions, data_types))
    key = F.xxhash64(id_col, group)
    tiebreaker = F.shiftleft(
        _low_bits(F.xxhash64(group), GROUP_BITS), ID_BITS
    ) + _low_bits(key, ID_BITS)
    size = F.coalesce(size.cast("long"), F.lit(0))
    points = store(
        df.select(values.alias("values"), tiebreaker.alias("tie"), size.alias("size"))
    )

    bounds = (_min_max(F.col("values")[index]) for index in range(len(data_types)))
    total_bytes, *bounds = points.agg(
        F.coalesce(F.sum("size"), F.lit(0)), *bounds
    ).first()
    if shards is None:
        shards = max(1, math.ceil(total_bytes / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"{shards} shards are asked for; there can be 1 to {MAX_SHARDS}"
        )

    scaled = points.withColumn(
        "positions", _scale_dimensions(F.col("values"), F.col("tie"), bounds)
    )
    levels = _build_kd_tree(scaled, len(data_types), shards, total_bytes / shards)

    positions_col = unique_column_name(df, "positions")
    cell_col = unique_column_name(df, "cell")
    assigned = df.withColumns(
        {
            positions_col: _scale_dimensions(values, tiebreaker, bounds),
            cell_col: F.lit(0),
        }
    )
    for splits in levels:
        assigned = _apply_splits(assigned, splits, positions_col, cell_col)
    with_slots = with_prefix_sum(
        assigned,
        "slot",
        F.lit(1),
        group=F.col(cell_col),
        key_range=hash_range_bucket(key),
        order=[key],
    )
    return with_slots.withColumn("shard", F.col(cell_col)).drop(positions_col, cell_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write each shard in slot order to ``shard=<n>`` under ``output_dir``, which must not exist."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _build_kd_tree(
    points: DataFrame, num_dimensions: int, shards: int, shard_bytes: float
) -> list[dict[int, Split]]:
    """Return the splits for each tree level. A cell's id is the first shard in its range."""
    points = points.withColumn("cell", F.lit(0))
    levels, shard_counts = [], {0: shards}
    while shard_counts := {
        cell: count for cell, count in shard_counts.items() if count > 1
    }:
        brackets = _find_widest_dimensions(points, num_dimensions, shard_counts)
        split_positions = _find_weighted_medians(points, brackets, shard_bytes)
        splits = {
            cell: Split(brackets[cell].dimension, position, shard_counts[cell] // 2)
            for cell, position in split_positions.items()
        }
        levels.append(splits)
        points = _apply_splits(points, splits, "positions", "cell")
        upper_counts = {
            cell + split.step: shard_counts[cell] - split.step
            for cell, split in splits.items()
        }
        shard_counts = {
            cell: split.step for cell, split in splits.items()
        } | upper_counts
    return levels


def _find_widest_dimensions(
    points: DataFrame, num_dimensions: int, shard_counts: Mapping[int, int]
) -> dict[int, MedianBracket]:
    """Return a bracket spanning the widest dimension of each non-empty cell."""
    bound_exprs = (
        _min_max(F.col("positions")[index]) for index in range(num_dimensions)
    )
    brackets = {}
    for cell, size, *bounds in (
        points.groupBy("cell").agg(F.sum("size"), *bound_exprs).collect()
    ):
        if cell in shard_counts:
            widths = [(high - low) >> (GROUP_BITS + ID_BITS) for low, high in bounds]
            widest = widths.index(max(widths))
            median_offset = size * (shard_counts[cell] // 2) // shard_counts[cell]
            brackets[cell] = _make_bracket(widest, *bounds[widest], median_offset)
    return brackets


def _find_weighted_medians(
    points: DataFrame, brackets: Mapping[int, MedianBracket], shard_bytes: float
) -> dict[int, int]:
    """Narrow each bracket to its median bin until a bin edge is an acceptable split position."""
    split_positions = {}
    while brackets:
        next_brackets = {}
        for cell, low, high, size, median_offset in _find_median_bins(
            points, brackets
        ).collect():
            is_within_tolerance = (
                min(median_offset, size - median_offset) <= TOLERANCE * shard_bytes
            )
            is_small_group = (
                low >> ID_BITS == high >> ID_BITS
                and size <= WHOLE_GROUP_TOLERANCE * shard_bytes
            )
            if is_within_tolerance or is_small_group or low == high:
                split_positions[cell] = (
                    low if median_offset < size - median_offset else high + 1
                )
            else:
                next_brackets[cell] = _make_bracket(
                    brackets[cell].dimension, low, high, median_offset
                )
        brackets = next_brackets
    return split_positions


def _find_median_bins(
    points: DataFrame, brackets: Mapping[int, MedianBracket]
) -> DataFrame:
    """Return the histogram bin containing each cell's median, and the median's byte offset in it."""
    bracket = _lookup_by_cell(brackets, MedianBracket, F.col("cell"))
    position = F.get("positions", bracket["dimension"].cast("int"))
    bins = (
        points.filter(position.between(bracket["low"], bracket["high"]))
        .groupBy(
            "cell",
            F.call_function("shiftright", position, bracket["bin_bits"].cast("int")),
        )
        .agg(
            F.min(position).alias("low"),
            F.max(position).alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("cell").orderBy("low")
    ) - F.col("size")
    return (
        bins.withColumn("wanted", bracket["wanted"] - preceding_bytes)
        .filter("0 <= wanted AND wanted < size")
        .select("cell", "low", "high", "size", "wanted")
    )


def _make_bracket(
    dimension: int, low: int, high: int, median_offset: int
) -> MedianBracket:
    """Build a bracket whose bins keep groups intact as long as it spans more than one group."""
    range_bits = (low ^ high).bit_length()
    min_bin_bits = ID_BITS if range_bits > ID_BITS else 0
    return MedianBracket(
        dimension,
        low,
        high,
        median_offset,
        max(min_bin_bits, range_bits - HISTOGRAM_BITS),
    )


def _apply_splits(
    df: DataFrame, splits: Mapping[int, Split], positions_col: str, cell_col: str
) -> DataFrame:
    split = _lookup_by_cell(splits, Split, F.col(cell_col))
    is_upper = F.get(positions_col, split["dimension"].cast("int")) >= split["cut"]
    step = F.when(is_upper, split["step"]).otherwise(0)
    return df.withColumn(cell_col, F.col(cell_col) + step.cast("int"))


def _lookup_by_cell(
    by_cell: Mapping[int, Split | MedianBracket], kind: type, cell: Column
) -> Column:
    """Return a cell's entry, or null, from a literal array with at most one entry per shard."""
    entries = [by_cell.get(index) for index in range(max(by_cell, default=0) + 1)]
    entries_json = json.dumps([entry and entry._asdict() for entry in entries])
    fields = ", ".join(f"{name} BIGINT" for name in kind._fields)
    return F.get(F.from_json(F.lit(entries_json), f"ARRAY<STRUCT<{fields}>>"), cell)


def _as_number(dimension: Column, kind: DataType) -> Column:
    """Convert a dimension to an order-preserving double, or null if it is not finite."""
    if isinstance(kind, StringType):
        dimension = F.conv(F.rpad(F.hex(F.substring(dimension, 1, 6)), 12, "0"), 16, 10)
    elif isinstance(kind, DateType):
        dimension = F.unix_date(dimension)
    number = dimension.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def _scale_dimensions(
    values: Column, tiebreaker: Column, bounds: Sequence[Sequence[float | None]]
) -> Column:
    """Min-max scale all dimensions to the same range so their widths in a cell are comparable."""

    def encode_position(index: int, low: float | None, high: float | None) -> Column:
        if low == high:
            return tiebreaker
        fraction = (values[index] / 2 - low / 2) / (high / 2 - low / 2)
        coordinate = F.coalesce(F.floor(fraction * (2**COORDINATE_BITS - 1)), F.lit(0))
        return F.shiftleft(coordinate, GROUP_BITS + ID_BITS) + tiebreaker

    return F.array(
        *(encode_position(index, *min_max) for index, min_max in enumerate(bounds))
    )


def _min_max(value: Column) -> Column:
    return F.array(F.min(value), F.max(value))


def _low_bits(hash_value: Column, num_bits: int) -> Column:
    return hash_value.bitwiseAND(2**num_bits - 1)
