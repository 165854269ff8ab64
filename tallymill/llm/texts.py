"""Vectorised text processing and word tokenisation with NumPy, in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, mix64, concat_ranges

# Intermediate arrays are many times larger than the text; this size keeps them in the CPU cache.
SLICE_BYTES = 2**19

# A batch includes the row that exceeds this limit, so leave headroom to fit a 2**21-byte buffer.
BATCH_BYTES = 2_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> "Texts":
        """Create an instance by concatenating byte strings."""
        return cls(b"".join(strings), sizes_to_bounds(list(map(len, strings))))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def codes(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position in ``data``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def to_arrow(self) -> pa.Array:
        """Return the strings as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """Tokenised texts; the words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    spellings: Texts
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        data = self.spellings.data
        bounds = self.spellings.bounds
        uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        block_counts = (np.diff(bounds) + 7) // 8
        block_indices = concat_ranges(0, block_counts)
        starts = np.repeat(bounds[:-1], block_counts) + 8 * block_indices
        sizes = np.minimum(np.repeat(bounds[1:], block_counts) - starts, 8)
        blocks = (uint64_view[starts] & _LOW_BYTE_MASKS[sizes]) + block_indices.astype(
            np.uint64
        ) * GOLDEN_GAMMA
        return np.add.reduceat(mix64(blocks), sizes_to_bounds(block_counts)[:-1])


def split_words(texts: Texts, separators: bytes) -> Words:
    """Split texts into words on the given ASCII separators."""
    table = bytes(code not in separators for code in range(256))
    is_word_byte = np.frombuffer(texts.data.translate(table), np.bool_)
    continues_word = np.zeros(len(is_word_byte) + 1, np.bool_)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    tokens = Texts(
        texts.data.translate(None, separators), sizes_to_bounds(ends - starts)
    )
    return Words(tokens, ends, np.searchsorted(starts, texts.bounds))


def split_normalised_words(texts: Texts) -> Words:
    """Lowercase ASCII letters and split texts on non-alphanumeric ASCII characters."""
    return split_words(Texts(texts.data.lower(), texts.bounds), NOT_ALPHANUMERIC)


def text_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split an array of non-null strings into slices of up to ``max_bytes``.

    Individual strings are never split; one that exceeds the limit gets its own slice.
    """
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        content = data[bounds[start] : bounds[end]].to_pybytes() if data else b""
        yield slice(start, end), Texts(content, bounds[start : end + 1] - bounds[start])
        start = end


def text_bytes(text_col: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    A task holds several copies of each batch and its results, mostly off-heap, and Spark's default
    limit is 64 MB. The setting is not restored because Spark only reads it when a job runs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_text_batches(
    func: Callable[..., Mapping[str, Any]],
    schema: str,
    *extra_cols: Column | str,
    content: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of rows in an Arrow UDF and return the result as a struct column.

    Args:
        func: takes ``Texts`` and one Arrow array per column in ``extra_cols``, and returns a
            column of values for each field in ``schema``.
        content: non-null binary column to process. Defaults to the bytes of the ``text`` column.
    """
    _limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values, *extra_arrays = batch.flatten()
            for row_slice, texts in text_slices(values, slice_bytes):
                columns = func(texts, *(array[row_slice] for array in extra_arrays))
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return arrow_udf(process_batches, return_type)(
        struct(text_bytes() if content is None else content, *extra_cols)
    )


def report(documents: DataFrame, findings: Column) -> DataFrame:
    """Select ``doc_id`` and flatten the ``findings`` struct into top-level columns."""
    return documents.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )
