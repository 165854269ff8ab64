"""Counts of the lines the jobs would reject, by input file and reason."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymill.jobs.deliveries.records import LAYOUTS
from tallymill.operators.joins import tagged_union


def summarize_rejects(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the reject count and first rejected line id per table, layout, file and reason.

    The summary is meant for the upstream data provider. A file that is not listed is safe for any
    job in strict mode. A line is counted once for each layout that rejects it.
    """

    def get_rejected_lines(table: str) -> DataFrame:
        layouts = LAYOUTS[table].items()
        return tagged_union(
            "layout", {name: parse(tables[table]).rejected for name, parse in layouts}
        )

    return (
        tagged_union(
            "source_table", {table: get_rejected_lines(table) for table in tables}
        )
        .groupBy("source_table", "layout", "file_name", "reason")
        .agg(
            count("*").alias("rejected_lines"), F.min("line_id").alias("first_line_id")
        )
    )
