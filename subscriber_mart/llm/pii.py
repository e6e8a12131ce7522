"""PII detection using regexes for structured identifiers and a skip-chain CRF for the rest.

Regexes match email addresses, IP addresses, card numbers and phone numbers. The CRF tags names,
street addresses and secrets, and propagates a label from one mention to all others in the document.
Each text is processed independently and in full, with no shuffle.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.arrays import merge_ranges
from subscriber_mart.llm.crf import Span, Tagger, train_tagger
from subscriber_mart.llm.frames import hash_range_bucket, with_prefix_sum
from subscriber_mart.llm.pii_examples import generate_examples
from subscriber_mart.llm.spans import merge_spans, replace_spans
from subscriber_mart.llm.words import make_text_udf

PATTERN_KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Emails are matched by expanding outward from the @, which runs in linear time on any input.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile(r"[^0-9]")


def with_pii_spans(
    docs: DataFrame, tagger: Tagger | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII: kind, start and exclusive end in code points.

    Spans are ordered by kind, `PATTERN_KINDS` before the tagger's, and then by start. Regex spans
    of different kinds may overlap; tagger spans they fully cover are dropped. Null and empty texts
    have no spans. All rows are preserved, including duplicates. An existing ``spans`` column is
    overwritten and other columns are unchanged. Texts are processed in full regardless of length.
    Empty input produces empty output.
    """
    detect_pii_udf = make_text_udf(
        partial(_detect_pii, tagger or default_tagger()), SPANS_SCHEMA
    )
    return docs.withColumn("spans", detect_pii_udf(text_col))


def redact(text: Column, spans: Column, placeholder: str = "[removed]") -> Column:
    """Replace each region of ``text`` covered by ``spans`` with ``placeholder``."""
    return replace_spans(text, merge_spans(spans), placeholder)


def fit_tagger(labeled_docs: DataFrame, max_training_chars: int = 2_000_000) -> Tagger:
    """Train a tagger on a random sample of ``(text, spans)`` rows, up to ``max_training_chars``.

    Rows without text are ignored, and null spans mean the text contains no PII.
    """
    sort_key = F.xxhash64("text")
    text_length = F.length("text")
    texts = labeled_docs.filter(text_length.between(1, max_training_chars)).select(
        "text", "spans"
    )
    with_offsets = with_prefix_sum(
        texts,
        "before",
        text_length,
        group=F.lit(0),
        key_range=hash_range_bucket(sort_key),
        order=[sort_key],
    )
    sample = with_offsets.filter(
        F.col("before") + text_length <= max_training_chars
    ).collect()
    sample.sort(key=lambda row: row.before)
    return train_tagger([(row.text, row.spans or []) for row in sample])


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained on synthetic names, addresses and secrets in common contexts."""
    return train_tagger(generate_examples())


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping any that are invalid."""
    spans = [("email", start, end) for start, end in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _detect_pii(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    results = []
    for text, predictions in zip(texts, tagger.spans(texts), strict=True):
        pattern_spans = find_pattern_spans(text)
        tagger_spans = sorted(
            span for span in predictions if span[0] not in PATTERN_KINDS
        )
        results.append(
            pattern_spans
            + (
                _drop_covered_spans(pattern_spans, tagger_spans)
                if pattern_spans and tagger_spans
                else tagger_spans
            )
        )
    return results


def _drop_covered_spans(covering_spans: list[Span], spans: list[Span]) -> list[Span]:
    starts, ends = merge_ranges(*np.array([span[1:] for span in covering_spans]).T)
    covered_ends = [0, *ends]
    return [
        span for span in spans if covered_ends[bisect_right(starts, span[1])] < span[2]
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_NON_DIGIT_RE.sub("", match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_RE.sub("", match)) <= 15
