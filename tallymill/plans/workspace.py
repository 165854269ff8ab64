"""Intermediate results on storage shared by all executors.

Nothing is stored only on an executor, so executor loss causes recomputation but never data loss.

``materialize`` writes a scratch Parquet table, which gives later joins accurate size statistics and
allows column pruning. Iterative jobs use ``checkpoint`` instead, which preserves partitioning but
inherits the size estimate of the plan it replaces.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallymill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

ObservedResult = tuple[DataFrame, dict[str, Any]]

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    A local session without one gets a temporary directory that is removed at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallymill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit location."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tallymill/{uuid.uuid4().hex}-{name}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables that ``materialize`` writes in this scope and delete them on exit.

    DataFrames built in the scope may read those tables, so finish using them before it exits.
    Tables written outside any scope are retained, like Spark's own checkpoints.
    """
    scratch_paths = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = make_temp_path(spark, "scratch")
    rows.write.parquet(path)
    if (scratch_paths := _scoped_tables.get()) is not None:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly save iteration state as a reliable checkpoint that preserves partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _compute_with_metrics(
    compute: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: dict[str, Column],
) -> ObservedResult:
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return compute(observed_df), observation.get


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> ObservedResult:
    """Materialize the rows and collect aggregate metrics in the same pass."""
    return _compute_with_metrics(materialize, rows, metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return materialized_df, metrics["row_count"]


def checkpoint_with_metrics(rows: DataFrame, **metrics: Column) -> ObservedResult:
    """Checkpoint the rows and collect aggregate metrics in the same pass."""
    return _compute_with_metrics(checkpoint, rows, metrics)
