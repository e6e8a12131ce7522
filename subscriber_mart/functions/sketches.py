"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import ColumnOrName, zero_if_null

# 2**14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(ids: ColumnOrName) -> Column:
    """Aggregate: build a sketch of the distinct non-null ids."""
    return F.hll_sketch_agg(ids, HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Aggregate: merge a group's sketches and estimate the number of distinct ids."""
    return zero_if_null(F.hll_sketch_estimate(F.hll_union_agg(sketch, True)))
