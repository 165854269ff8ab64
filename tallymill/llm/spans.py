"""Utilities for merging text spans, joining them to their documents, and removing them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, xxhash64

from tallymill.llm.arrays import sizes_to_bounds, build_struct_lists
from tallymill.llm.storage import settle
from tallymill.llm.texts import Texts

SPANS_TYPE = "array<struct<start: int, end: int>>"

# The join key combines the document id with a hash of its text, so findings join back to the
# correct row even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_rank", "text_hash")

_NULL_ID_RANK = 2**63 - 1


@dataclass(frozen=True)
class Spans:
    """Half-open ranges, each relative to the start of the text whose index is in ``owners``."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_lists(cls, span_lists: pa.ListArray) -> "Spans":
        """Build spans from one list of (``start``, ``end``) structs per text; null means empty."""
        records = span_lists.flatten()
        sizes = span_lists.value_lengths().fill_null(0).to_numpy()
        starts, ends = (records.field(name).to_numpy() for name in ("start", "end"))
        return cls(np.repeat(np.arange(len(span_lists)), sizes), starts, ends)

    def to_lists(self, n_texts: int) -> pa.Array:
        """Return an Arrow array with one ``SPANS_TYPE`` value per text."""
        return build_struct_lists(
            self.owners, n_texts, start=self.starts, end=self.ends
        )

    def where(self, selector: np.ndarray) -> "Spans":
        """Select spans by boolean mask or index array."""
        return Spans(self.owners[selector], self.starts[selector], self.ends[selector])

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans, and return them in sorted order."""
        spans = self.where(np.lexsort((self.starts, self.owners)))
        shift = spans.owners.astype(np.int64) << 32
        max_ends = np.maximum.accumulate(shift + spans.ends)
        is_start = np.ones(len(max_ends), np.bool_)
        is_start[1:] = (shift + spans.starts)[1:] > max_ends[:-1]
        return Spans(
            spans.owners[is_start],
            spans.starts[is_start],
            (max_ends - shift)[np.roll(is_start, -1)],
        )

    def totals(self, n_texts: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.owners, self.ends - self.starts, n_texts).astype(
            np.int64
        )

    def excerpts(self, texts: Texts) -> list[bytes]:
        """Return the bytes of each span."""
        text_starts = texts.bounds[self.owners]
        byte_ranges = zip(
            (text_starts + self.starts).tolist(), (text_starts + self.ends).tolist()
        )
        return [texts.data[start:end] for start, end in byte_ranges]

    def cut_from(self, texts: Texts) -> Texts:
        """Return the texts with these spans removed. The spans must already be merged."""
        text_starts = texts.bounds[self.owners]
        starts = [0, *(text_starts + self.ends).tolist()]
        ends = [*(text_starts + self.starts).tolist(), len(texts.data)]
        remaining_bytes = b"".join(
            texts.data[start:end] for start, end in zip(starts, ends)
        )
        return Texts(
            remaining_bytes, texts.bounds - sizes_to_bounds(self.totals(len(texts)))
        )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``DOCUMENT_KEY`` columns; null ids rank last."""
    rank = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_RANK))
    key_columns = (rank.alias("doc_rank"), xxhash64("text").alias("text_hash"))
    return documents.select("doc_id", "text", *key_columns)


def with_findings(
    documents: DataFrame, findings: DataFrame, finding: Column, how: str
) -> DataFrame:
    """Join each document to an array of its distinct ``findings`` on ``DOCUMENT_KEY``.

    The size of each array is bounded by the length of its document.
    """
    findings_by_doc = findings.groupBy(*DOCUMENT_KEY).agg(
        collect_set(finding).alias("findings")
    )
    return documents.join(settle(findings_by_doc), list(DOCUMENT_KEY), how)
