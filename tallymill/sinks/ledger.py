"""Input tracking for incremental jobs: processed files and rejected lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.sinks.store import Table, TableStore
from tallymill.sources.tables import LINE_SCHEMA

PROCESSED_FILES = Table("processed_files", "file_name string, last_line_id bigint")
REJECTED_LINES = Table("rejected_lines", f"{LINE_SCHEMA}, reason string")


def filter_unprocessed_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Return lines from new files and lines past the high-water mark of processed files."""
    if store.is_new():
        return lines
    high_water_marks = (
        store.read(PROCESSED_FILES)
        .groupBy("file_name")
        .agg(F.max("last_line_id").alias("_end"))
    )
    joined_df = lookup_join(lines, high_water_marks, "file_name", "left")
    return joined_df.where("_end IS NULL OR line_id > _end").select(*lines.columns)


def build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Build per-file high-water marks, to be committed together with the resulting data changes."""
    return lines.groupBy("file_name").agg(F.max("line_id").alias("last_line_id"))
