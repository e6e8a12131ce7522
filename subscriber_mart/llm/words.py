"""Vectorized word tokenization and Arrow UDF helpers for batches of texts."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from subscriber_mart.llm.arrays import RollingHash

CHUNK_CHARS = 250_000

# Character classes are bit flags so that a word can combine several.
GAP = 0
LETTER = 1
CAPITAL = 2
DIGIT = 4
IDEOGRAPH = 8


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(category[0], GAP)


# Covers the first two Unicode planes. Higher code points clip to the last entry, an ideograph.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(0x20001)], np.uint8
)


class TokenizedTexts:
    """Texts tokenized into flat arrays of words: runs of letters and digits, or single ideographs.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, ``hashes`` are
    case-insensitive, and ``text_of`` maps each word to its text index. The words of text ``i`` are
    ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n" + "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(
            np.int64
        )
        self.kinds = char_classes = _CHAR_CLASSES.take(codes, mode="clip")
        is_word_char = char_classes != GAP
        is_alnum = char_classes & (LETTER | CAPITAL | DIGIT) != 0
        is_boundary = ~(is_alnum[:-1] & is_alnum[1:])
        self.starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1

        upper_indices = np.flatnonzero(char_classes == CAPITAL)
        upper_codes, inverse = np.unique(codes[upper_indices], return_inverse=True)
        codes[upper_indices] = np.array(
            [ord(chr(code).lower()[0]) for code in upper_codes], int
        )[inverse]
        self.characters = RollingHash(codes.view(np.uint64))
        self.hashes = self.characters.of(self.starts, self.ends)

        self.text_starts = np.cumsum([1] + [len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    def stems(self, length: int) -> np.ndarray:
        """Return the hash of the first ``length`` characters of each word."""
        return self.characters.of(
            self.starts, np.minimum(self.starts + length, self.ends)
        )

    def start_in_text(self, word_indices: np.ndarray) -> np.ndarray:
        return self.starts[word_indices] - self.text_starts[self.text_of[word_indices]]

    def end_in_text(self, word_indices: np.ndarray) -> np.ndarray:
        return self.ends[word_indices] - self.text_starts[self.text_of[word_indices]]


def chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Yield chunks of whole texts, sized to keep working arrays in CPU cache. Nulls become empty."""
    chunk, size = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append((value.as_py() or b"").decode("utf-8", "replace"))
        size += len(chunk[-1]) + 1
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def make_text_udf(
    batch_fn: Callable[[list[str]], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        parts = [pa.array(batch_fn(chunk), arrow_type) for chunk in chunk_texts(texts)]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)
