"""Parsers for movie lines (``movie_id::title::genre|genre``) and helpers for the stored catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    lit,
    transform,
)

from tallymill.functions.numbers import digits
from tallymill.functions.text import has_min_fields, split_fields, trimmed
from tallymill.sources.lines import (
    ParsedLines,
    any_null,
    field,
    fields,
    file_name_contains,
    parse_lines,
)

# In a mixed input directory, file names containing this marker hold movies; the rest hold ratings.
MOVIE_FILE_MARKER = "movies.dat"
SEPARATOR = "::"
FANTASY = "Fantasy"


def movie_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines from movie files."""
    return lines.where(file_name_contains(MOVIE_FILE_MARKER))


def parse_listings(lines: DataFrame) -> ParsedLines:
    """Parse movie lines into string columns, rejecting lines with nothing after the title."""
    return parse_lines(
        lines,
        split_fields("line", SEPARATOR),
        columns={
            "movie_id": field(0),
            "title": field(1),
            "genres": field(2),
            "_complete": has_min_fields(fields(), 3),
        },
        faults={"too_few_fields": ~col("_complete")},
    )


def parse_catalog_entries(lines: DataFrame) -> ParsedLines:
    """Parse movie lines into catalog entries. The ID must be numeric; genres may be empty."""
    return parse_lines(
        lines,
        split_fields("line", SEPARATOR),
        columns={"movie_id": digits(field(0)), "title": field(1), "genres": field(2)},
        faults={"too_few_fields": any_null("genres"), "bad_id": any_null("movie_id")},
    )


def contains_genre(genre: str) -> Column:
    """Check ``genres`` for an exact match, trimming the whole string but not each element."""
    return array_contains(split_fields(trimmed("genres"), "|"), genre)


def distinct_genres() -> Column:
    """Split ``genres`` into distinct, trimmed, non-empty values. Null yields an empty array."""
    raw_genres = split_fields(coalesce("genres", lit("")), "|")
    return array_distinct(array_remove(transform(raw_genres, trimmed), ""))


def extract_movie_genres(movies: DataFrame) -> DataFrame:
    """Return ``movie_id`` and a ``genres`` array for each movie with at least one genre."""
    return movies.select("movie_id", distinct_genres().alias("genres")).where(
        "size(genres) > 0"
    )
