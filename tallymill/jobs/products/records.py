"""Parsers for product lines (``product_id|price|code``) and label lines (``code|description``)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import int32
from tallymill.functions.text import split_nonempty_fields, trimmed
from tallymill.plans.parallel import run_together
from tallymill.sources.lines import (
    ParsedLines,
    any_null,
    field,
    file_name_contains,
    parse_lines,
)

# In a mixed input directory, file names containing this marker hold products; the rest hold labels.
PRODUCT_FILE_MARKER = "relation_a"


def _text_field(index: int, trim: bool) -> Column:
    return trimmed(field(index)) if trim else field(index)


def product_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines from product files."""
    return lines.where(file_name_contains(PRODUCT_FILE_MARKER))


def label_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines from label files."""
    return lines.where(~file_name_contains(PRODUCT_FILE_MARKER))


def parse_products(lines: DataFrame, *, trim: bool = True) -> ParsedLines:
    """Parse product lines, skipping empty fields and trimming the code if ``trim`` is set."""
    return parse_lines(
        lines,
        split_nonempty_fields("line", "|"),
        columns={
            "product_id": int32(field(0)),
            "price": int32(field(1)),
            "code": _text_field(2, trim),
        },
        faults={
            "too_few_fields": any_null("code"),
            "bad_number": any_null("product_id", "price"),
        },
    )


def parse_labels(lines: DataFrame, *, trim: bool = True) -> ParsedLines:
    """Parse label lines, skipping empty fields and trimming both columns if ``trim`` is set."""
    return parse_lines(
        lines,
        split_nonempty_fields("line", "|"),
        columns={"code": _text_field(0, trim), "description": _text_field(1, trim)},
        faults={"too_few_fields": any_null("description")},
    )


def _with_source_hash(
    records: DataFrame, hash_column: str, *data_columns: str
) -> DataFrame:
    return records.select(
        *data_columns, F.hash(*records.drop(*data_columns).columns).alias(hash_column)
    )


@dataclass(frozen=True)
class Relations:
    """Valid products and labels, plus the rejected lines from both inputs.

    Each side has its data columns and a hash of the line's source metadata (``product_origin`` or
    ``label_origin``). A join can use the hash as a salt to spread duplicate lines across tasks.
    """

    products: DataFrame
    labels: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, products: ParsedLines, labels: ParsedLines) -> "Relations":
        """Materialize both parsed inputs once, since a join scans them multiple times."""
        spark = products.rows.sparkSession
        products, labels = run_together(spark, products.computed, labels.computed)
        return cls(
            _with_source_hash(
                products.accepted, "product_origin", "code", "product_id", "price"
            ),
            _with_source_hash(labels.accepted, "label_origin", "code", "description"),
            products.rejected.unionByName(labels.rejected, allowMissingColumns=True),
        )

    @classmethod
    def from_mixed_lines(cls, lines: DataFrame) -> "Relations":
        """Split lines into products and labels by file name and parse them with trimming."""
        return cls.of(
            parse_products(product_lines(lines)), parse_labels(label_lines(lines))
        )
