"""Tests for the corpus operator CLI."""

import pytest

from tallymill.cli import main
from tallymill.llm.commands import COMMANDS
from tallymill.llm.queries import default_rank_file
from tallymill.llm.warc import read_index, read_records
from tests.llm.corpora import to_multiset, documents, generate_text


def run(*args):
    main([str(arg) for arg in args], "tallymill.llm", COMMANDS)


def test_every_command_has_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            run(command, "--help")
        assert f"usage: tallymill.llm {command}" in capsys.readouterr().out


def test_commands_can_be_chained(spark, tmp_path):
    rows = [
        (1, generate_text(1, 60)),
        (2, "too short"),
        (3, f"{generate_text(3, 60)} CC BY-NC 4.0"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "raw"))
    run("filter-quality", tmp_path / "raw", tmp_path / "good")
    run("filter-licenses", tmp_path / "good", tmp_path / "free", "--max-score", 0.6)
    run("encode", tmp_path / "free", default_rank_file(), tmp_path / "ids")
    run("decode", tmp_path / "ids", default_rank_file(), tmp_path / "bytes")
    assert to_multiset(spark.read.parquet(str(tmp_path / "bytes"))) == to_multiset(
        [(1, rows[0][1].encode())]
    )


def test_corrupt_archives_can_be_skipped_and_are_reported(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "whole.warc").write_bytes(record)
    # This archive is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(record + record[:-6])
    run("normalise-warc", tmp_path / "*.warc", tmp_path / "out", "--skip-damaged")
    sources_df = spark.read.parquet(str(tmp_path / "out_sources"))
    status_df = sources_df.selectExpr(
        "substring_index(source, '/', -1)", "n_records", "damage"
    )
    expected = [
        ("whole.warc", 1, None),
        ("cut.warc", 0, "a record's content is cut short"),
    ]
    assert to_multiset(status_df) == to_multiset(expected)
    records_df = read_records(read_index(spark, str(tmp_path / "out")))
    assert to_multiset(records_df.select("payload")) == to_multiset([(b"abc",)])
