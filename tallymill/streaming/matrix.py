"""Incremental sparse matrix multiplication over a stream of cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.numbers import WIDE_INTEGER_TYPE, to_bigint_exact
from tallymill.jobs.matrices.records import LEFT_MATRIX, RIGHT_MATRIX, parse_cells
from tallymill.operators.sparse import POSITION_COLUMNS, wide_multiply
from tallymill.plans.workspace import materialize
from tallymill.sinks.merge import build_additive_upserts
from tallymill.sinks.store import TOMBSTONE_COLUMN, Table
from tallymill.streaming.job import StreamJob

# Cells of both matrices, keyed by inner index (the join key). ``lane`` salts dense indices.
CELLS = Table(
    "cells",
    "inner_idx bigint, lane int, is_left boolean, outer_idx bigint, cell_value bigint",
    keys=("inner_idx", "lane", "is_left", "outer_idx"),
    lookup_depth=2,
)
_SALT_BUCKETS = 32

# Uses a wide type because an entry may exceed 64 bits after one batch and fit again after the next.
PRODUCT = Table(
    "product",
    f"row_idx bigint, col_idx bigint, cell_value {WIDE_INTEGER_TYPE}",
    keys=POSITION_COLUMNS,
)


class MatrixProductStream(StreamJob):
    """Maintains the non-zero entries of the product of ``matrix_a`` and ``matrix_b``.

    When a batch adds dA to A and dB to B, the product changes by ``dA (B + dB) + A dB``. Only this
    delta is computed, and only affected entries are written. Malformed lines go to ``rejected``.
    """

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_cells(source)
        cells = parsed.accepted.where(
            col("matrix_name").isin(LEFT_MATRIX, RIGHT_MATRIX)
        )
        return {
            "product": self._committing(cells, self._apply),
            "rejected": self._appending(parsed.rejected, "rejected"),
        }

    def _touched_cells(self, cells: DataFrame) -> DataFrame:
        """Return the ``before`` and ``change`` values of all cells at the batch's inner indices."""
        is_left = f"matrix_name = '{LEFT_MATRIX}'"
        outer_idx = f"bigint(IF({is_left}, row_idx, col_idx))"
        keyed_df = cells.selectExpr(
            f"bigint(IF({is_left}, col_idx, row_idx)) AS inner_idx",
            f"pmod(hash({outer_idx}), {_SALT_BUCKETS}) AS lane",
            f"{is_left} AS is_left",
            f"{outer_idx} AS outer_idx",
            "0L AS before",
            "cell_value AS change",
        )
        if not self.store.is_new():
            keyed_df = materialize(keyed_df)
            salt = explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
            lookup_keys = materialize(
                keyed_df.select("inner_idx").distinct().withColumn("lane", salt)
            )
            keyed_df = keyed_df.union(
                self.store.matching(CELLS, lookup_keys).withColumn("change", lit(0))
            )
        sum_exprs = (F.sum(name).alias(name) for name in ("before", "change"))
        return materialize(keyed_df.groupBy(*CELLS.keys).agg(*sum_exprs))

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        affected_cells = self._touched_cells(batch_df)
        # Compute both terms as one block matrix product: hstack(dA, A) times vstack(B + dB, dB).
        blocks_expr = (
            "IF(is_left, array(change, before), array(before + change, change))"
        )
        stacked_df = affected_cells.selectExpr(
            "*", f"posexplode({blocks_expr}) AS (half, cell_value)"
        )
        stacked_df = stacked_df.where("cell_value <> 0").withColumn(
            "at", expr("2 * inner_idx + half")
        )
        product_delta = wide_multiply(
            stacked_df.where("is_left").selectExpr(
                "outer_idx row_idx", "at col_idx", "cell_value"
            ),
            stacked_df.where("!is_left").selectExpr(
                "at row_idx", "outer_idx col_idx", "cell_value"
            ),
        )
        product_upserts = build_additive_upserts(self.store, PRODUCT, product_delta)
        upserts = {
            CELLS: affected_cells.where("change <> 0").withColumn(
                "cell_value", expr("before + change")
            ),
            PRODUCT: product_upserts.withColumn(
                TOMBSTONE_COLUMN, col("cell_value") == 0
            ),
        }
        self.store.commit(upsert=upserts, version=version)

    def result(self) -> DataFrame:
        return self.store.read(PRODUCT).withColumn(
            "cell_value", to_bigint_exact(col("cell_value"))
        )
