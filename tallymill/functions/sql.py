"""DuckDB SQL equivalents of the column functions, used to build reference queries for tests."""

_PADDING_PATTERN = r"[\x00-\x20]"


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing characters up to U+0020."""
    return (
        f"regexp_replace({text}, '^{_PADDING_PATTERN}+|{_PADDING_PATTERN}+$', '', 'g')"
    )


def split_nonempty_fields(text: str, separator: str) -> str:
    """Return SQL that splits text into non-empty fields without trimming them."""
    return (
        f"list_filter(string_split({text}, '{separator}'), lambda piece: piece <> '')"
    )


def split_trimmed_fields(text: str, separator: str) -> str:
    """Return SQL that splits text into non-empty fields, then trims each one."""
    return f"list_transform({split_nonempty_fields(text, separator)}, lambda kept: {trimmed('kept')})"


def _try_cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {data_type}) END"


def parse_int32(text: str) -> str:
    """Return SQL that parses an optionally signed 32-bit integer, yielding null if invalid."""
    return _try_cast_if_matches(text, "[+-]?[0-9]+", "INTEGER")


def parse_digits(text: str, max_digits: int = 18) -> str:
    """Return SQL that parses one to ``max_digits`` digits as a bigint, yielding null if invalid."""
    return _try_cast_if_matches(text, f"[0-9]{{1,{max_digits}}}", "BIGINT")


def parse_finite_decimal(text: str) -> str:
    """Return SQL that parses a finite decimal number as a double, yielding null if invalid."""
    value = _try_cast_if_matches(
        text, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    )
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def day_label(date: str) -> str:
    """Return SQL that maps a date to its weekday label."""
    return f"(['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'])[isodow({date})]"
