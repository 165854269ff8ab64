"""Forecast daily trips from each region's weekly seasonality and linear trend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from tallymill.jobs.trips.records import aggregate_daily_trips
from tallymill.sinks.tables import write_table

# Days that deviate from their weekday median by more than this fraction are treated as outliers
# and excluded from the trend fit.
_MAX_NORMAL_DEVIATION = 0.5


def _fit_seasonal_trend(history: DataFrame, start: Column, min_days: int) -> DataFrame:
    """Compute each region's weekday medians and fit a linear trend to the trips-to-median ratio."""
    weekday = col("weekday")
    weekday_median = median("trips").over(Window.partitionBy("region_code", "weekday"))
    ratio = try_divide("trips", "usual")
    daily_ratios = (
        history.repartition("region_code")
        .withColumns(
            {"weekday": F.weekday("report_date"), "day": datediff("report_date", start)}
        )
        .withColumn("usual", weekday_median)
        .withColumn("ratio", when(F.abs(ratio - 1) <= _MAX_NORMAL_DEVIATION, ratio))
    )
    weekday_baselines = [
        coalesce(F.max(when(weekday == day, col("usual"))), avg("usual"))
        for day in range(7)
    ]
    models = daily_ratios.groupBy("region_code").agg(
        count("*").alias("days"),
        array(*weekday_baselines).alias("week"),
        coalesce(regr_intercept("ratio", "day"), lit(1.0)).alias("level"),
        coalesce(regr_slope("ratio", "day"), lit(0.0)).alias("growth"),
    )
    return models.where(col("days") >= min_days)


def forecast_demand(
    reports: DataFrame, start: date, horizon_days: int = 28, min_days: int = 28
) -> DataFrame:
    """Forecast each region's daily trips from ``start`` onward, training only on earlier days.

    Regions with fewer than ``min_days`` days of history are excluded. Where the reports cover a
    forecast date, ``actual`` holds the observed total, so a past ``start`` gives a backtest.
    """
    start_date = lit(start)
    history = aggregate_daily_trips(reports.where(col("report_date") < start_date))
    forecast_days = (
        _fit_seasonal_trend(history, start_date, min_days)
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("report_date", date_add(start_date, "day"))
    )
    trend = col("level") + col("growth") * col("day")
    prediction = get("week", F.weekday("report_date")) * trend
    actuals = aggregate_daily_trips(reports.where(col("report_date") >= start_date))
    return forecast_days.join(actuals, ["region_code", "report_date"], "left").select(
        "region_code",
        col("report_date").alias("forecast_date"),
        col("trips").alias("actual"),
        greatest(prediction, lit(0.0)).alias("forecast"),
    )


def write_demand_forecast(
    reports: DataFrame, output_path: str, start: date, *, horizon_days: int = 28
) -> DataFrame:
    """Forecast each region's daily trips from ``start`` onward and write the result as a table."""
    return write_table(forecast_demand(reports, start, horizon_days), output_path)
