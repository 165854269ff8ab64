"""Quarantine malformed input lines, or fail on them in strict mode."""

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from tallymill.plans.parallel import run_together
from tallymill.plans.workspace import materialize

Result = TypeVar("Result")


class RejectedLineError(ValueError):
    """Raised when a job in strict mode encounters a malformed line."""


def fail_on_rejects(rejected: DataFrame) -> None:
    """Raise ``RejectedLineError`` for the first rejected line found, if any."""
    for row in rejected.take(1):
        raise RejectedLineError(f"{row.reason} in {row.file_name}: {row.line!r}")


def quarantine_path(output_path: str) -> str:
    """Return the quarantine directory for an output path."""
    return f"{str(output_path).rstrip('/')}_rejected"


def quarantine(rejected: DataFrame, output_path: str) -> None:
    """Write rejected lines and their rejection reasons as Parquet next to a job's output.

    Each run writes its own partition of ``<output_path>_rejected``, so rerunning on corrected
    input does not overwrite earlier rejects.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    rejected.write.parquet(f"{quarantine_path(output_path)}/run={run_id}")


def run_with_quarantine(
    action: Callable[[], Result], rejected: DataFrame, output_path: str, *, strict: bool
) -> Result:
    """Run ``action`` while quarantining rejects. In strict mode, fail on any reject up front."""
    if strict:
        fail_on_rejects(rejected)
        return action()
    return run_together(
        rejected.sparkSession, action, partial(quarantine, rejected, output_path)
    )[0]


def materialize_with_quarantine(
    df: DataFrame, rejected: DataFrame, output_path: str, *, strict: bool
) -> DataFrame:
    """Materialize a job's result, handling rejected lines with ``run_with_quarantine``."""
    return run_with_quarantine(
        partial(materialize, df), rejected, output_path, strict=strict
    )
