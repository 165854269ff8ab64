"""Build upserts that merge incoming rows into a keyed table by precedence or by addition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from tallymill.operators.ranking import latest_per_key
from tallymill.plans.sizing import prevent_oversized_broadcast
from tallymill.plans.workspace import materialize
from tallymill.sinks.store import Table, TableStore


def join_existing_rows(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    """Add a ``_stored`` struct holding the existing row for each key, or null if there is none."""
    keys = list(table.keys)
    if store.is_new():
        stored_df = store.read(table)
    else:
        df = materialize(df)
        stored_df = materialize(store.matching(table, df))
    stored_df = prevent_oversized_broadcast(
        stored_df.select(*keys, struct("*").alias("_stored"))
    )
    return df.join(stored_df, keys, "left")


def build_precedence_upserts(
    store: TableStore,
    table: Table,
    incoming_df: DataFrame,
    precedence: Sequence[str],
    initial: DataFrame,
) -> DataFrame:
    """Return the upserts that keep the highest-ranked row per key, ordered by ``precedence``.

    The merge is idempotent and independent of the order in which rows arrive.

    Args:
        incoming_df: new rows, any number per key.
        precedence: columns to compare, in priority order; nulls rank lowest.
        initial: seed rows for a new store. Missing columns are filled with null.
    """
    rank = struct(*precedence)
    if store.is_new():
        combined_df = incoming_df.unionByName(initial, allowMissingColumns=True)
        return latest_per_key(combined_df, table.keys, rank)
    joined_df = join_existing_rows(
        store, table, latest_per_key(incoming_df, table.keys, rank)
    )
    stored_rank = struct(*(f"_stored.{name}" for name in precedence))
    return joined_df.where(col("_stored").isNull() | (rank > stored_rank)).drop(
        "_stored"
    )


def build_additive_upserts(
    store: TableStore, table: Table, increments_df: DataFrame
) -> DataFrame:
    """Return the upserts that add each key's increments to its stored non-key columns."""
    measures = [
        field
        for field in StructType.fromDDL(table.schema)
        if field.name not in table.keys
    ]
    deltas_df = increments_df.groupBy(*table.keys).agg(
        *(
            F.sum(col(field.name).cast(field.dataType)).alias(field.name)
            for field in measures
        )
    )
    totals = {
        field.name: col(field.name) + coalesce(col("_stored")[field.name], lit(0))
        for field in measures
    }
    return (
        join_existing_rows(store, table, deltas_df).withColumns(totals).drop("_stored")
    )
