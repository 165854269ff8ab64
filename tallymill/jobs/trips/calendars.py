"""Monthly and weekday aggregations of the stored trip reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tallymill.functions.dates import DAY_LABELS, month_start
from tallymill.functions.numbers import rounded_sort_key
from tallymill.jobs.trips.records import filter_complete_reports
from tallymill.operators.ordered import ordered_window
from tallymill.operators.ranking import top_per_group
from tallymill.plans.workspace import materialize

# Grain labels for the region and month cube, indexed by grouping id.
_GRAINS = ("region_month", "region", "month", "total")


def _aggregate_monthly_totals(reports: DataFrame) -> DataFrame:
    month = month_start(col("report_date")).alias("month_start")
    return (
        filter_complete_reports(reports)
        .groupBy("region_code", month)
        .agg(
            count("*").alias("report_count"),
            F.sum("trips").alias("trips"),
            F.sum("vehicles").alias("vehicles"),
        )
    )


def build_calendar_rollup(reports: DataFrame) -> DataFrame:
    """Roll up reports, trips and vehicles by region and month, with subtotals and a grand total."""
    measures = ("report_count", "trips", "vehicles")
    # A cube replicates every input row once per grain, so pre-aggregate to monthly totals first.
    cube = (
        _aggregate_monthly_totals(reports)
        .cube("region_code", "month_start")
        .agg(
            grouping_id().alias("grain"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    return cube.select(
        get(array(*map(lit, _GRAINS)), col("grain").cast("int")).alias("grain"),
        "region_code",
        "month_start",
        *measures,
        try_divide("trips", "vehicles").alias("trips_per_vehicle"),
    )


def pivot_by_weekday(reports: DataFrame) -> DataFrame:
    """Pivot each region's trips by weekday and add ``busiest_day``, taking the earliest on ties."""
    day_cols = [label.lower() for label in DAY_LABELS]
    weekday_totals = (
        F.sum(when(F.weekday("report_date") == weekday, col("trips"))).alias(name)
        for weekday, name in enumerate(day_cols)
    )
    valid_reports = reports.dropna(subset=["region_code", "report_date", "trips"])
    max_trips = greatest(*day_cols)
    busiest_day = coalesce(
        *(when(col(name) == max_trips, name.upper()) for name in day_cols)
    )
    return (
        valid_reports.groupBy("region_code")
        .agg(*weekday_totals)
        .withColumn("busiest_day", busiest_day)
    )


def get_top_regions_per_month(reports: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` regions by trips per vehicle, with their previous rank.

    ``previous_place`` is the rank among all regions in the previous calendar month, so it can
    exceed ``k``. A region is ranked only in months where its vehicle count is positive.
    """
    trips_per_vehicle = (col("trips") / col("vehicles")).alias("trips_per_vehicle")
    eligible_regions = materialize(
        _aggregate_monthly_totals(reports)
        .where("vehicles > 0")
        .select("month_start", "region_code", trips_per_vehicle)
    )
    order_by = [rounded_sort_key("trips_per_vehicle").desc(), "region_code"]
    top_regions = top_per_group(eligible_regions, ["month_start"], order_by, k)
    previous_ranks = ordered_window(
        eligible_regions, ["month_start"], order_by, number="place"
    ).select(
        add_months("month_start", 1).alias("month_start"),
        "region_code",
        col("place").cast("int").alias("previous_place"),
    )
    joined = top_regions.join(previous_ranks, ["month_start", "region_code"], "left")
    return joined.select(*top_regions.columns, "previous_place")
