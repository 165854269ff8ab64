"""Streaming join of products and labels on product code."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.dates import to_instant
from tallymill.jobs.products.records import (
    label_lines,
    parse_labels,
    parse_products,
    product_lines,
)
from tallymill.operators.joins import balanced_join, lookup_join, prefilter_by_keys
from tallymill.plans.parallel import run_together
from tallymill.plans.workspace import ObservedResult, materialize_with_metrics
from tallymill.sinks.store import Table
from tallymill.streaming.job import MIN_TIMESTAMP, OrderedStreamJob

# Arrival times are stored as microseconds since the Unix epoch.
PRODUCTS = Table(
    "products",
    "product_line_id bigint, code string, product_id int, price int, product_time bigint",
)
LABELS = Table(
    "labels", "label_line_id bigint, code string, description string, label_time bigint"
)
JOINED = Table(
    "joined",
    "product_line_id bigint, label_line_id bigint, code string, product_id int, price int, "
    "description string",
)


def _prepare_join_side(rows: DataFrame, side: str) -> ObservedResult:
    """Materialize one join side with prefixed line ID and time columns and min/max time metrics."""
    time_col = f"{side}_time"
    timestamped_df = rows.withColumn(
        time_col, unix_micros(to_instant(col("arrived_at")))
    )
    renamed_df = timestamped_df.withColumnRenamed("line_id", f"{side}_line_id").drop(
        "file_name", "arrived_at"
    )
    max_time = coalesce(F.max(time_col), lit(MIN_TIMESTAMP))
    return materialize_with_metrics(
        renamed_df, earliest=F.min(time_col), latest=max_time
    )


class ProductLabelStream(OrderedStreamJob):
    """Left-joins each product on ``code`` to all labels that arrive at most ``wait`` after it.

    A match is appended as soon as both sides have arrived. An unmatched product is appended with a
    null label once a later arrival shows that its join window has expired, so a label's arrival
    time must not precede the lines of an earlier batch. Malformed lines go to ``rejected``.

    Spark's stream-stream join would keep all products of a hot key in one state partition. Storing
    both sides as tables instead lets each batch split its own skewed keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, wait: timedelta = timedelta(days=14)
    ):
        super().__init__(spark, path)
        self.wait = wait // timedelta(microseconds=1)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        products = parse_products(product_lines(source))
        labels = parse_labels(label_lines(source))
        combined_df = products.accepted.unionByName(
            labels.accepted, allowMissingColumns=True
        )
        return {
            "joined": self._committing(combined_df, self._apply),
            "rejected": self._appending(
                products.rejected.union(labels.rejected), "rejected"
            ),
        }

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        is_product = col("product_id").isNotNull()
        (products, product_times), (labels, label_times) = run_together(
            self.spark,
            partial(
                _prepare_join_side,
                batch_df.where(is_product).drop("description"),
                "product",
            ),
            partial(
                _prepare_join_side,
                batch_df.where(~is_product).drop("product_id", "price"),
                "label",
            ),
        )
        prev_watermark = self._clock()
        self._require_open(label_times["earliest"], prev_watermark, "a label")
        watermark = max(prev_watermark, product_times["latest"], label_times["latest"])
        pending_df = self._waiting(prev_watermark)
        all_labels = labels.unionByName(self.store.read(LABELS))

        joined_df = self._matches(
            products, prefilter_by_keys(all_labels, products.select("code"))
        )
        if not self.store.is_new():
            newly_labelled_df = prefilter_by_keys(pending_df, labels.select("code"))
            joined_df = joined_df.unionByName(self._matches(newly_labelled_df, labels))
        expired_df = products.unionByName(pending_df).where(
            col("product_time") < watermark - self.wait
        )
        joined_df = joined_df.unionByName(
            self._unmatched(expired_df, all_labels), allowMissingColumns=True
        )
        self.store.commit(
            append={PRODUCTS: products, LABELS: labels, JOINED: joined_df},
            replace=self._clock_at(watermark),
            version=version,
        )

    def _waiting(self, watermark: int) -> DataFrame:
        """Return products with an open join window; Parquet statistics prune older files."""
        return self.store.read(PRODUCTS).where(
            col("product_time") >= watermark - self.wait
        )

    def _matches(self, products: DataFrame, labels: DataFrame) -> DataFrame:
        joined_df = balanced_join(products, labels, "code")
        return joined_df.where(col("label_time") <= col("product_time") + self.wait)

    def _unmatched(self, products: DataFrame, labels: DataFrame) -> DataFrame:
        first_labels = labels.groupBy("code").agg(
            F.min("label_time").alias("label_time")
        )
        is_late = col("label_time") > col("product_time") + self.wait
        joined_df = lookup_join(products, first_labels, "code", "left")
        return joined_df.where(col("label_time").isNull() | is_late)

    def result(self) -> DataFrame:
        """Return the emitted rows plus the products still waiting for their first label."""
        joined_df = self.store.read(JOINED)
        unmatched_df = self._unmatched(
            self._waiting(self._clock()), self.store.read(LABELS)
        )
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True).select(
            *joined_df.columns
        )
