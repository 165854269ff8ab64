"""Read text files and parse their lines into typed records and rejects.

The CSV reader is not used because these files have no quoting and may contain extra fields, and
some formats skip empty fields instead of preserving their position.
"""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    url_decode,
    when,
)

from tallymill.functions.dates import to_utc_timestamp_ntz
from tallymill.plans.workspace import materialize

# One or more text paths (file, directory or glob), or an existing DataFrame of lines.
LineSource = str | os.PathLike | Sequence[str] | DataFrame


def source_file_name() -> Column:
    """Return each row's source ``file_name``, decoded because Spark reports it URI-encoded."""
    encoded_name = F.replace("_metadata.file_name", lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name")


def source_modification_time() -> Column:
    """Return the source file's modification time as ``arrived_at``, a ``timestamp_ntz`` in UTC."""
    return to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
        "arrived_at"
    )


def read_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Return one row per line, with at least the columns ``file_name`` and ``line``."""
    if isinstance(source, DataFrame):
        return source
    paths = [source] if isinstance(source, str | os.PathLike) else source
    text_df = spark.read.text([os.fspath(path) for path in paths])
    return text_df.select(source_file_name(), col("value").alias("line"))


def file_name_contains(substring: str) -> Column:
    """Match rows by source file name. As a filter, this lets Spark skip entire text files."""
    return col("file_name").contains(substring)


def fields() -> Column:
    """Return the array of a line's fields, for use in the ``columns`` of ``parse_lines``."""
    return col("fields")


def field(position: int) -> Column:
    """Return the field at a zero-based position, or null if the line has too few fields."""
    return get(fields(), position)


def any_null(*names: str) -> Column:
    """Return a condition that is true if any of the named columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in names))


@dataclass(frozen=True)
class ParsedLines:
    """Parsed input lines, each either accepted or rejected.

    Both sets retain the other input columns, such as ``file_name`` and ``line_id``.
    """

    rows: DataFrame
    line_columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The valid records, with typed columns in place of the raw text."""
        return self.rows.where("reason IS NULL").drop("line", "reason")

    @property
    def rejected(self) -> DataFrame:
        """The invalid lines in their raw form, with a rejection ``reason``."""
        return self.rows.where("reason IS NOT NULL").select(
            *self.line_columns, "reason"
        )

    def computed(self) -> "ParsedLines":
        """Materialize the parsed rows to a scratch table so repeated reads do not reparse them."""
        rejected_text = when(col("reason").isNotNull(), col("line"))
        return replace(
            self, rows=materialize(self.rows.withColumn("line", rejected_text))
        )


def parse_lines(
    lines_df: DataFrame,
    split_expr: Column,
    columns: Mapping[str, Column],
    faults: Mapping[str, Column],
) -> ParsedLines:
    """Parse and validate the lines of a batch or streaming DataFrame.

    Args:
        lines_df: a DataFrame with a ``line`` column.
        split_expr: an expression that splits ``line`` into an array of fields.
        columns: typed column expressions, built from ``field``, ``fields`` and earlier columns.
            Names starting with an underscore mark intermediate columns, which are dropped.
        faults: rejection reasons mapped to conditions on the typed columns; the first match wins.
    """
    typed_columns = (expr.alias(name) for name, expr in columns.items())
    reason = coalesce(*(when(condition, name) for name, condition in faults.items()))
    # Predicate pushdown would duplicate the split and regex expressions in every downstream filter.
    # A single-row generator blocks the pushdown, so Spark parses each line only once.
    parsed_df = (
        lines_df.select(*lines_df.columns, split_expr.alias("fields"), *typed_columns)
        .select(*lines_df.columns, inline(array(struct(*columns))))
        .withColumn("reason", reason)
    )
    temp_columns = [name for name in columns if name.startswith("_")]
    return ParsedLines(parsed_df.drop(*temp_columns), lines_df.columns)
