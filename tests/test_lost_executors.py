"""Multi-step jobs recover when all executor state is lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.jobs.graphs.queries import matrix_shortest_paths
from tallymill.jobs.ratings.queries import movie_rating_sequence, rating_bias_fit
from tests.helpers import assert_same_rows


def lose_executor_state(spark):
    """Simulate losing all executors by dropping every cached block and shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query", [matrix_shortest_paths, rating_bias_fit, movie_rating_sequence]
)
def test_result_is_unchanged_after_executor_loss(
    spark, awkward_dir, as_if_large, monkeypatch, query
):
    baseline_df = query(spark, awkward_dir)
    expected = baseline_df.collect()
    executor_losses = []

    def with_executor_loss(method):
        def wrapper(*args):
            result = method(*args)
            executor_losses.append(lose_executor_state(spark))
            return result

        return wrapper

    for cls, method_name in (
        (type(baseline_df), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    assert_same_rows(query(spark, awkward_dir), expected)
    assert executor_losses
