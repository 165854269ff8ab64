"""Parsing of video lines: ``video_id|uploader|age|category|length|views|related ids...|rating``.

The field count varies, so the rating is read from the last field. Empty fields are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bitwise_not,
    col,
    greatest,
    lit,
    size,
)

from tallymill.functions.numbers import digits, finite_decimal
from tallymill.functions.text import last_field, split_nonempty_fields
from tallymill.operators.ranking import latest_per_key
from tallymill.sources.lines import ParsedLines, any_null, field, fields, parse_lines


def parse_videos(lines: DataFrame, **further_columns: Column) -> ParsedLines:
    """Parse lines that end in a rating. Other fields stay raw strings, or are null if missing."""
    return parse_lines(
        lines,
        split_nonempty_fields("line", "|"),
        columns={
            "video_id": field(0),
            "uploader": field(1),
            "category": field(3),
            "length": field(4),
            "views": field(5),
            "rating": finite_decimal(last_field(fields())),
            "field_count": size(fields()),
            **further_columns,
        },
        faults={
            "too_few_fields": any_null("video_id"),
            "bad_number": any_null("rating"),
        },
    )


def _get_latest_listings(parsed: ParsedLines, *columns: str) -> DataFrame:
    valid_df = parsed.accepted.where("field_count >= 5").select(
        "video_id", *columns, "line_id"
    )
    return latest_per_key(valid_df, ["video_id"], "line_id").drop("line_id")


def get_current_videos(lines: DataFrame) -> DataFrame:
    """Return each video's latest listing that has a rating after the category field."""
    return _get_latest_listings(parse_videos(lines), "uploader", "category", "rating")


def get_current_links(lines: DataFrame) -> DataFrame:
    """Return each latest listing's category and distinct ``related`` IDs, excluding self-links."""
    raw_ids = F.slice(fields(), 7, greatest(size(fields()) - 7, lit(0)))
    related_ids = array_except(raw_ids, array(field(0)))
    return _get_latest_listings(
        parse_videos(lines, related=related_ids), "category", "related"
    )


def get_first_rated_listings(lines: DataFrame) -> DataFrame:
    """Return each video's first listing with a valid length, views and a rating from 1 to 5."""
    listings_df = parse_videos(lines).accepted.where(
        "field_count >= 7 AND rating BETWEEN 1 AND 5"
    )
    numeric_cols = {
        name: digits(col(name), padded=False) for name in ("length", "views")
    }
    valid_df = (
        listings_df.withColumns(numeric_cols)
        .dropna(subset=list(numeric_cols))
        .drop("file_name", "field_count")
    )
    return latest_per_key(valid_df, ["video_id"], bitwise_not("line_id")).drop(
        "line_id"
    )
