"""Shared storage helpers for scratch tables, broadcast variables and file I/O in tasks."""

import pickle
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.sizing import session_settings
from tallymill.plans.workspace import materialize
from tallymill.sources import files

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BUFFER_BYTES = 2**20

# Map Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table and clean up its shuffle files immediately."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df.select("*"))


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped object, even where its class is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object so it is sent once per Python worker instead of once per task.

    The caller is responsible for checking the object's size.
    """
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for task output and return its URI. Raise if the folder is not empty."""
    if files.count_entries(spark, path):
        raise FileExistsError(f"{path} is not empty")
    files.create_folder(spark, path)
    # Match Spark's file metadata, which uses a single slash for URIs without a host.
    return files.qualify_path(spark, path).replace(":///", ":/", 1)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + colon + rest)


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success.

    This makes task retries safe: a retry overwrites the file and partial output is never visible.
    """
    file_system, path = resolve_uri(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.partial"
    stream = file_system.open_output_stream(temp_path, None, _BUFFER_BYTES)
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{path}/{name}")


@contextmanager
def private_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary folder for one task attempt and delete it on exit."""
    file_system, path = resolve_uri(f"{parent}/{uuid.uuid4().hex}")
    file_system.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, file_system)
    finally:
        file_system.delete_dir(path)
