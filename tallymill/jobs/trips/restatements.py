"""Incremental daily trip totals that later batches can restate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tallymill.jobs.trips.records import filter_complete_reports, parse_trips
from tallymill.operators.ranking import latest_per_key
from tallymill.sinks.ledger import (
    PROCESSED_FILES,
    REJECTED_LINES,
    build_ledger_entries,
    filter_unprocessed_lines,
)
from tallymill.sinks.merge import join_existing_rows
from tallymill.sinks.store import Table, TableStore

DAILY_TOTALS = Table(
    "daily_totals",
    "region_code string, report_date date, report_count bigint, vehicles bigint, trips bigint, "
    "arrived_at timestamp_ntz",
    keys=("region_code", "report_date"),
)


def _aggregate_daily_totals(reports: DataFrame, *extra_keys: str) -> DataFrame:
    return reports.groupBy(*DAILY_TOTALS.keys, *extra_keys).agg(
        count("*").alias("report_count"),
        F.sum("vehicles").alias("vehicles"),
        F.sum("trips").alias("trips"),
    )


def _build_upserts(store: TableStore, totals_df: DataFrame) -> DataFrame:
    """Build upserts: a newer batch replaces stored totals, and same-batch files add to them."""
    latest_df = latest_per_key(totals_df, DAILY_TOTALS.keys, struct("arrived_at"))
    joined_df = join_existing_rows(store, DAILY_TOTALS, latest_df)
    merged_cols = {
        name: expr(f"{name} + IF(arrived_at = _stored.arrived_at, _stored.{name}, 0)")
        for name in ("report_count", "vehicles", "trips")
    }
    upserts_df = joined_df.where(
        "_stored.arrived_at IS NULL OR arrived_at >= _stored.arrived_at"
    )
    return upserts_df.withColumns(merged_cols)


def restate_trip_days(
    reports: DataFrame, lines: DataFrame, store_path: str
) -> DataFrame:
    """Upsert trip batches into the daily totals table and return the table.

    A batch is all lines with the same ``arrived_at``. Its totals for a region and day replace
    those from the stored ``reports`` or any earlier batch. Processing is idempotent, and files may
    be applied in any order or grouping. ``reports`` is read only on the first run.
    """
    store = TableStore(lines.sparkSession, store_path)
    unprocessed_df = filter_unprocessed_lines(store, lines)
    parsed = parse_trips(unprocessed_df)
    totals_df = _aggregate_daily_totals(parsed.accepted, "arrived_at")
    if store.is_new():
        totals_df = totals_df.unionByName(
            _aggregate_daily_totals(filter_complete_reports(reports)),
            allowMissingColumns=True,
        )
    store.commit(
        upsert={DAILY_TOTALS: _build_upserts(store, totals_df)},
        append={
            PROCESSED_FILES: build_ledger_entries(unprocessed_df),
            REJECTED_LINES: parsed.rejected,
        },
    )
    origin = when(col("arrived_at").isNull(), "stored").otherwise("delivered")
    return store.read(DAILY_TOTALS).withColumn("origin", origin).drop("arrived_at")
