"""Daily trip time series per region: rolling sums, gaps and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    median,
    unix_date,
)

from tallymill.functions.dates import day_label
from tallymill.jobs.trips.records import aggregate_daily_trips


def compute_rolling_week_stats(reports_df: DataFrame) -> DataFrame:
    """Return daily trips per region with a 7-day rolling sum, 7-day lag and running total.

    Window frames use calendar days, so a missing day leaves fewer rows without shifting the frame.
    """
    region_window = Window.partitionBy("region_code").orderBy("day_no")
    week_window = region_window.rangeBetween(-6, 0)
    daily_df = aggregate_daily_trips(reports_df)
    return daily_df.withColumn("day_no", unix_date("report_date")).select(
        *daily_df.columns,
        F.sum("trips").over(week_window).alias("week_trips"),
        count("*").over(week_window).cast("int").alias("week_days"),
        F.sum("trips").over(region_window.rangeBetween(-7, -7)).alias("week_ago_trips"),
        F.sum("trips").over(region_window).alias("running_trips"),
    )


def find_reporting_gaps(reports_df: DataFrame) -> DataFrame:
    """Find the missing date ranges between each region's first and last report."""
    dates_df = reports_df.select("region_code", "report_date").dropna().distinct()
    prev_date = lag("report_date").over(
        Window.partitionBy("region_code").orderBy("report_date")
    )
    gaps_df = dates_df.withColumn("before", prev_date).select(
        "region_code",
        date_add("before", 1).alias("gap_start"),
        date_sub("report_date", 1).alias("gap_end"),
        (datediff("report_date", "before") - 1).alias("missing_days"),
    )
    return gaps_df.where("missing_days > 0")


def detect_daily_anomalies(
    reports_df: DataFrame, mad_threshold: float = 5, min_days: int = 8
) -> DataFrame:
    """Find days with trips more than ``mad_threshold`` MADs from the region's weekday median.

    Using the median and median absolute deviation (MAD) keeps outliers from inflating the
    threshold. Region and weekday groups with fewer than ``min_days`` days or a MAD of zero are
    skipped.
    """
    weekday_window = Window.partitionBy("region_code", "day_label")
    abs_deviation = F.abs(col("trips") - col("usual_trips"))
    stats_df = (
        aggregate_daily_trips(reports_df)
        .withColumn("day_label", day_label("report_date"))
        .withColumn("days", count("*").over(weekday_window))
        .withColumn("usual_trips", median("trips").over(weekday_window))
        .withColumn("spread", median(abs_deviation).over(weekday_window))
        .where((col("days") >= min_days) & (col("spread") > 0))
    )
    return stats_df.where(abs_deviation > mad_threshold * col("spread")).select(
        "region_code", "report_date", "day_label", "trips", "usual_trips", "spread"
    )
