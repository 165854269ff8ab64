"""Trip and vehicle totals per region and weekday, computed from raw trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallymill.functions.dates import day_label
from tallymill.functions.text import format_template
from tallymill.jobs.trips.records import parse_trips, parse_trips_leniently
from tallymill.sinks.tables import write_table
from tallymill.sinks.text import TextReport
from tallymill.sources.lines import LineSource, read_lines


def aggregate_weekday_totals(trips_df: DataFrame) -> DataFrame:
    """Sum batch or streaming trip records per region and weekday; null dates get an empty label."""
    weekday = coalesce(day_label("report_date"), lit("")).alias("day_label")
    return trips_df.groupBy("region_code", weekday).agg(
        F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles")
    )


def write_weekday_trips(
    spark: SparkSession, source: LineSource, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Aggregate trip files per region and weekday, accepting only valid dates.

    Writes ``region,DAY<tab>trips,vehicles`` lines sorted by the ``region,DAY`` key, overwriting any
    existing report. Malformed lines are quarantined, or fail the job if ``strict`` is set.
    """
    parsed = parse_trips(read_lines(spark, source))
    key = format_template("{},{}", "region_code", "day_label")
    line = format_template("{}\t{},{}", key, "trips", "vehicles")
    result_df = aggregate_weekday_totals(parsed.accepted).withColumn("out_line", line)
    report = TextReport(output_path, order=[key], replace=True)
    return report.publish(result_df, parsed.rejected, strict=strict)


def write_lenient_weekday_trips(
    spark: SparkSession, source: LineSource, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Aggregate trip files per region and weekday, keeping lines with invalid dates.

    Writes ``(region,DAY,trips,vehicles)`` lines and fails if the output directory exists. Lines
    with missing or unparseable counts are quarantined, or fail the job if ``strict`` is set.
    """
    parsed = parse_trips_leniently(read_lines(spark, source))
    line = format_template(
        "({},{},{},{})", "region_code", "day_label", "trips", "vehicles"
    )
    result_df = aggregate_weekday_totals(parsed.accepted).withColumn("out_line", line)
    return TextReport(output_path).publish(result_df, parsed.rejected, strict=strict)


def write_trip_rejects(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the trip lines that would fail a strict weekday run, partitioned by reason."""
    rejected_df = parse_trips(lines).rejected.select(
        "line_id", "file_name", "line", "reason"
    )
    return write_table(rejected_df, output_path, partition_by="reason")
