"""Parsing of trip lines (``region,month/day/year,vehicles,trips``) and trip report helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from tallymill.functions.dates import try_make_date, rolled_date
from tallymill.functions.numbers import int32
from tallymill.functions.text import split_nonempty_fields, split_fields, trimmed
from tallymill.sources.lines import ParsedLines, any_null, field, parse_lines


def parse_trips(lines: DataFrame) -> ParsedLines:
    """Parse trip lines, rejecting invalid dates. Empty fields are skipped and the rest trimmed."""
    return parse_lines(
        lines,
        split_nonempty_fields("line", ","),
        columns={
            "region_code": trimmed(field(0)),
            "_date_parts": split_nonempty_fields(trimmed(field(1)), "/"),
            "_month": int32(get("_date_parts", 0)),
            "_day": int32(get("_date_parts", 1)),
            "_year": int32(get("_date_parts", 2)),
            "report_date": try_make_date(col("_year"), col("_month"), col("_day")),
            "vehicles": int32(field(2)),
            "trips": int32(field(3)),
            "_last_field": field(3),
        },
        faults={
            "too_few_fields": any_null("_last_field"),
            "unreadable_date": any_null("_month", "_day", "_year"),
            "impossible_date": any_null("report_date"),
            "bad_number": any_null("vehicles", "trips"),
        },
    )


def parse_trips_leniently(lines: DataFrame) -> ParsedLines:
    """Parse trip lines, rolling over out-of-range dates and setting unparseable dates to null.

    Empty fields keep their position, and the region code is not trimmed.
    """
    return parse_lines(
        lines,
        split_fields("line", ","),
        columns={
            "region_code": field(0),
            "report_date": rolled_date(field(1)),
            "vehicles": int32(field(2)),
            "trips": int32(field(3)),
            "_last_field": field(3),
        },
        faults={
            "too_few_fields": any_null("_last_field"),
            "bad_number": any_null("vehicles", "trips"),
        },
    )


def filter_complete_reports(reports_df: DataFrame) -> DataFrame:
    """Drop reports with a null region, date, vehicle count or trip count."""
    return reports_df.dropna(subset=["region_code", "report_date", "vehicles", "trips"])


def aggregate_daily_trips(reports_df: DataFrame) -> DataFrame:
    """Sum ``trips`` per region and date, ignoring rows where any of the three is null.

    The result has at most one row per region and day regardless of report volume, which bounds
    the partition size of downstream per-region windows and medians.
    """
    valid_df = reports_df.dropna(subset=["region_code", "report_date", "trips"])
    return valid_df.groupBy("region_code", "report_date").agg(
        F.sum("trips").alias("trips")
    )
