"""Incrementally loaded SCD Type 2 history of each product's price and code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, struct

from tallymill.jobs.products.records import parse_products, product_lines
from tallymill.operators.ordered import ordered_window
from tallymill.plans.workspace import materialize, materialize_with_metrics
from tallymill.sinks.ledger import (
    PROCESSED_FILES,
    REJECTED_LINES,
    build_ledger_entries,
    filter_unprocessed_lines,
)
from tallymill.sinks.store import Table, TableStore

PRICE_HISTORY = Table(
    "price_history",
    "product_id int, version_no int, price int, code string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz",
    keys=("product_id", "version_no"),
)


def _build_scd2_versions(records: DataFrame) -> DataFrame:
    """Drop each product's unchanged records, then assign ``version_no`` and ``valid_to``.

    The version number is the running sum of ``step``. Records with a null ``line_id`` sort first.
    """
    keys = ["product_id"]
    sort_columns = [asc_nulls_first("line_id")]
    with_previous = ordered_window(
        records, keys, sort_columns, previous={"earlier_terms": "terms"}
    )
    changes = materialize(
        with_previous.where(~col("terms").eqNullSafe(col("earlier_terms")))
    )
    versions = ordered_window(
        changes,
        keys,
        sort_columns,
        running={"version_no": "step"},
        following={"valid_to": "valid_from"},
    )
    return versions.select(
        "product_id", "version_no", "terms.*", "valid_from", "valid_to"
    )


def _validate_load_order(store: TableStore, first_line_id: int | None) -> None:
    if store.is_new() or first_line_id is None:
        return
    for newer_file in (
        store.read(PROCESSED_FILES).where(col("last_line_id") > first_line_id).take(1)
    ):
        raise ValueError(
            f"line {first_line_id} is older than {newer_file.file_name}, which is in the history "
            "already; rebuild the history in a new store"
        )


def update_price_history(lines: DataFrame, store_path: str) -> DataFrame:
    """Extend the price history with the product files that it has not seen, and return it.

    A listing that differs in price or code from the one before it closes the current version and
    opens the next. Only the products of the new files are rewritten. Files must come in order.
    """
    store = TableStore(lines.sparkSession, store_path)
    new_lines = filter_unprocessed_lines(store, product_lines(lines))
    parsed = parse_products(new_lines)
    tracked_attributes = struct("price", "code").alias("terms")
    records = parsed.accepted.select(
        "product_id",
        tracked_attributes,
        col("arrived_at").alias("valid_from"),
        "line_id",
    ).withColumn("step", lit(1))
    # Seed each product with its current version so earlier records need not be replayed.
    current_versions = (
        store.read(PRICE_HISTORY)
        .where("valid_to IS NULL")
        .join(records.select("product_id").distinct(), "product_id", "semi")
        .select(
            "product_id",
            tracked_attributes,
            "valid_from",
            col("version_no").alias("step"),
        )
    )
    records, metrics = materialize_with_metrics(
        records.unionByName(current_versions, allowMissingColumns=True),
        first_line_id=F.min("line_id"),
    )
    _validate_load_order(store, metrics["first_line_id"])
    store.commit(
        upsert={PRICE_HISTORY: _build_scd2_versions(records)},
        append={
            PROCESSED_FILES: build_ledger_entries(new_lines),
            REJECTED_LINES: parsed.rejected,
        },
    )
    return store.read(PRICE_HISTORY)
