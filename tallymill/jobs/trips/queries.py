"""Entry points that run the trip jobs on a data directory's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.trips import (
    calendars,
    forecast,
    profiles,
    restatements,
    series,
    weekdays,
)
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table

# The backtest holds out the last four weeks of 2023.
FORECAST_START = date(2023, 12, 4)


def weekday_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip and vehicle totals per region and weekday as text, requiring valid dates."""
    lines = read_table(spark, data_dir, "trip_lines")
    return weekdays.write_weekday_trips(
        spark, lines, make_temp_path(spark, "weekday_trips")
    )


def weekday_trips_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip and vehicle totals per region and weekday as text, tolerating invalid dates."""
    lines = read_table(spark, data_dir, "trip_lines")
    return weekdays.write_lenient_weekday_trips(
        spark, lines, make_temp_path(spark, "weekday_trips")
    )


def trip_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trip lines that fail strict parsing, by rejection reason."""
    lines = read_table(spark, data_dir, "trip_lines")
    return weekdays.write_trip_rejects(lines, make_temp_path(spark, "trip_rejects"))


def trip_days_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per region after applying incoming restatements to the stored reports."""
    return restatements.restate_trip_days(
        read_table(spark, data_dir, "trip_reports"),
        read_table(spark, data_dir, "trip_lines"),
        make_temp_path(spark, "trip_days"),
    )


def trip_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and vehicles by region and month, with all subtotals."""
    return calendars.build_calendar_rollup(read_table(spark, data_dir, "trip_reports"))


def trip_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each region's trips by weekday and identify its busiest day."""
    return calendars.pivot_by_weekday(read_table(spark, data_dir, "trip_reports"))


def top_regions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten regions by trips per vehicle, with their prior-month rank."""
    return calendars.get_top_regions_per_month(
        read_table(spark, data_dir, "trip_reports")
    )


def trip_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily trips with rolling seven-day statistics and a running total."""
    return series.compute_rolling_week_stats(
        read_table(spark, data_dir, "trip_reports")
    )


def trip_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a region has no reports."""
    return series.find_reporting_gaps(read_table(spark, data_dir, "trip_reports"))


def trip_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a region's trips deviate sharply from its weekday baseline."""
    return series.detect_daily_anomalies(read_table(spark, data_dir, "trip_reports"))


def trip_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily trips per region, with actuals for comparison."""
    reports = read_table(spark, data_dir, "trip_reports")
    return forecast.write_demand_forecast(
        reports, make_temp_path(spark, "forecast"), FORECAST_START
    )


def region_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions into four clusters by weekly trip profile."""
    reports = read_table(spark, data_dir, "trip_reports")
    return profiles.cluster_regions(reports, make_temp_path(spark, "cluster_profiles"))
