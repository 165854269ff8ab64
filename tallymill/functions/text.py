"""Splitting and trimming of delimited text, with no support for quoting or escaping."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    concat_ws,
    get,
    lit,
    rtrim,
    size,
    split,
    when,
)

# Padding characters: the space (U+0020) and every control character below it.
PADDING_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing padding, preserving non-breaking and other Unicode spaces."""
    return btrim(text, lit(PADDING_CHARS))


def split_fields(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, preserving empty fields."""
    return split(text, re.escape(separator))


def split_nonempty_fields(text: Column | str, separator: str) -> Column:
    """Split on a literal separator and drop empty fields, shifting later fields left."""
    return array_remove(split_fields(text, separator), "")


def has_min_fields(fields: Column, min_count: int) -> Column:
    """Check whether there are at least ``min_count`` fields, ignoring trailing empty ones."""
    return array_join(F.slice(fields, min_count, size(fields)), "") != ""


def last_field(fields: Column) -> Column:
    """Return the last field, or null if there is none."""
    return get(fields, size(fields) - 1)


def words(line: Column | str) -> Column:
    """Split on spaces into non-empty tokens. Tabs and other whitespace are not delimiters."""
    return split_nonempty_fields(line, " ")


def space_pieces(line: Column) -> Column:
    """Split on every space, keeping leading and interior empty tokens but not trailing ones.

    An empty line yields one empty token, while a line of only spaces yields no tokens.
    """
    stripped = rtrim(line)
    return when((stripped == "") & (line != ""), array()).otherwise(
        split(stripped, " ")
    )


def format_template(template: str, *values: Column | str) -> Column:
    """Substitute a value for each ``{}`` placeholder; nulls become empty strings."""
    literals = template.split("{}")
    parts = [lit(literals[0])]
    for value, literal in zip(values, literals[1:], strict=True):
        parts += [value, lit(literal)]
    return concat_ws("", *parts)
