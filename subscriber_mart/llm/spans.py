"""Helpers for span arrays: structs of ``start`` and exclusive ``end``, in zero-based code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = make_span(last["start"], F.greatest(last["end"], span["end"]))
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(span["start"] <= last["end"], extended).otherwise(
            F.array_append(acc, span)
        )

    sorted_spans = F.sort_array(
        F.transform(spans, lambda span: make_span(span["start"], span["end"]))
    )
    return F.aggregate(sorted_spans, F.expr(EMPTY_SPANS_SQL), merge_or_append)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text`` with ``replacement``.

    ``spans`` must be sorted and non-overlapping, as returned by `merge_spans`.
    """
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, replacement))
