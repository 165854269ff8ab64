"""Strict number parsing, floating-point sort keys and overflow-checked integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    raise_error,
    rint,
    shiftrightunsigned,
    try_multiply,
    try_sum,
    when,
    xxhash64,
)

# Spark's casts accept more than these patterns ("1.0" as an integer, "NaN", "1d", hexadecimal).
_PADDING_PATTERN = r"[\x00-\x20]*"
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

COMPARISON_DECIMALS = 9
WIDE_INTEGER_TYPE = "decimal(38,0)"


def _matches_pattern(text: Column, pattern: str, padded: bool) -> Column:
    padding = _PADDING_PATTERN if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def int32(text: Column, *, padded: bool = True) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit int; return null if invalid or too large."""
    return when(_matches_pattern(text, _INTEGER_PATTERN, padded), text.try_cast("int"))


def digits(text: Column, most: int = 18, *, padded: bool = True) -> Column:
    """Parse one to ``most`` unsigned ASCII digits as a bigint; return null for anything else."""
    return when(
        _matches_pattern(text, f"[0-9]{{1,{most}}}", padded), text.try_cast("bigint")
    )


def finite_decimal(text: Column) -> Column:
    """Parse an optionally padded decimal as a double; ``3,5``, ``NaN`` and ``1e999`` yield null."""
    value = text.try_cast("double")
    return when(
        _matches_pattern(text, _DECIMAL_PATTERN, padded=True)
        & (F.abs(value) < float("inf")),
        value,
    )


def rounded_sort_key(column: str) -> Column:
    """Build a sort key under which doubles tie if they are equal to nine decimal places.

    Floating-point error in a distributed sum depends on summation order and must not break ties.
    """
    return rint(col(column) * 10**COMPARISON_DECIMALS)


def _raise_on_overflow(value: Column) -> Column:
    return coalesce(
        value, raise_error("integer overflow: a result does not fit 64 bits")
    )


def wide_sum(value: Column) -> Column:
    """Sum a group's non-null integers exactly, with 38 digits of precision."""
    return _raise_on_overflow(try_sum(value.cast(WIDE_INTEGER_TYPE)))


def wide_product(left: Column, right: Column) -> Column:
    """Multiply two non-null integers exactly, with 38 digits of precision."""
    return _raise_on_overflow(
        try_multiply(left.cast(WIDE_INTEGER_TYPE), right.cast(WIDE_INTEGER_TYPE))
    )


def to_bigint_exact(value: Column) -> Column:
    """Cast a non-null integer to bigint, failing the job on overflow."""
    return _raise_on_overflow(value.try_cast("bigint"))


def uniform_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic, uniformly distributed number strictly between 0 and 1.

    Unlike ``rand``, this gives a row the same number when a task is retried.
    """
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)
