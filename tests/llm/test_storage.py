"""Tests for shared storage URI resolution and cleanup after failed writes."""

from types import SimpleNamespace

import pytest

from tallymill.llm import storage


@pytest.mark.parametrize(
    "uri, opened",
    [
        ("s3a://bucket/s3a:x", "s3://bucket/s3a:x"),
        ("s3n://bucket/x", "s3://bucket/x"),
        ("hdfs://host:8020/x", "hdfs://host:8020/x"),
        ("/shared/x", "/shared/x"),
    ],
)
def test_hadoop_schemes_are_translated(monkeypatch, uri, opened):
    monkeypatch.setattr(storage.fs, "FileSystem", SimpleNamespace(from_uri=str))
    assert storage.resolve_uri(uri) == opened


def test_failed_write_keeps_existing_file_and_leaves_no_temp_files(tmp_path):
    with storage.published(tmp_path.as_uri(), "file") as stream:
        stream.write(b"whole")
    with pytest.raises(EOFError), storage.published(
        tmp_path.as_uri(), "file"
    ) as stream:
        stream.write(b"half")
        raise EOFError
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("file", b"whole")
    ]
