"""Tests for WARC archives: lossless round trips, indexed random access and corrupt files."""

import gzip
import zlib
from urllib.parse import unquote, urlparse

import duckdb
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.queries import warc_round_trip
from tallymill.llm.sql import ARCHIVED_PAGES
from tallymill.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tallymill.sources.tables import literal_table, table_path
from tests.llm.corpora import CLASHING_COLUMNS, to_multiset, generate_text, sample_rows

# A synthetic page that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né</p>"
PAGES = [
    *((100 - n, f"https://example.org/{n}", "é" * 50) for n in range(40)),
    (1, "https://example.org/a b\r\nWARC-Type: x", "x" * 99),
    (2, None, "x" * 99),
    (3, "", None),
    (4, 'https://example.org/"ü"', ""),
    (5, "https://example.org/lookalike", WARC_LIKE_PAYLOAD),
    (6, "https://example.org/long", generate_text("page", 300_000)),
    (7, "https://example.org/twice", "y" * 100),
    (7, "https://example.org/twice", "y" * 100),
    (None, "https://example.org/no-id", "y" * 100),
]


def pages(spark, rows):
    df = literal_table(spark, rows, "page_id bigint, url string, html string")
    return df.repartition(3, "url").withColumns(dict.fromkeys(CLASHING_COLUMNS, lit(0)))


def record(record_type, content):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: a\r\n b\r\nContent-Length: {len(content)}"
    return header.encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def read_file_bytes(uri):
    with open(unquote(urlparse(uri).path), "rb") as file:
        return file.read()


@pytest.mark.parametrize("case", ["odd", "sample", "empty"])
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, as_if_large, case):
    sample = sample_rows(sample_dir, "pages", "page_id", "url", "html")
    path = table_path(tmp_path, "pages")
    pages(spark, {"odd": PAGES, "sample": sample, "empty": []}[case]).write.parquet(
        path
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{path}/*.parquet'")
        expected = connection.execute(ARCHIVED_PAGES).fetchall()
    assert to_multiset(warc_round_trip(spark, str(tmp_path))) == to_multiset(expected)


def test_each_record_becomes_gzip_member_at_indexed_offset(spark, tmp_path):
    source_dir = str(tmp_path / "one stream")
    output_dir = str(tmp_path / "many members")
    written = write_archives(pages(spark, PAGES), source_dir).collect()
    assert sum(row.n_records for row in written) == len(PAGES)
    normalised = normalise_archives(spark, source_dir, output_dir).collect()
    index = read_index(spark, output_dir).orderBy("offset").collect()
    for source, archive, n_records in normalised:
        decompressor, archive_bytes = zlib.decompressobj(31), read_file_bytes(archive)
        decompressed = decompressor.decompress(read_file_bytes(source))
        assert decompressor.eof and not decompressor.unused_data
        archive_index = [row for row in index if row.archive == archive]
        records = [
            zlib.decompress(archive_bytes[row.offset :][: row.length], 31)
            for row in archive_index
        ]
        assert b"".join(records) == decompressed and len(records) == n_records

    response_index_df = read_index(spark, output_dir).where("record_type = 'response'")
    responses = read_records(response_index_df, split_bytes=500).collect()
    assert {row.payload.decode() for row in responses} == {
        html or "" for *_, html in PAGES
    }
    revisits = read_records(
        read_index(spark, output_dir).where("record_type = 'revisit'")
    ).collect()
    assert len(revisits) == 40 and not any(row.payload for row in revisits)
    record_ids = {row.fields["warc-record-id"] for row in responses}
    assert {row.fields["warc-refers-to"] for row in revisits} <= record_ids
    with pytest.raises(FileExistsError):
        normalise_archives(spark, source_dir, output_dir)


def test_reads_third_party_archives(spark, tmp_path):
    records = [record("warcinfo", b""), record("resource", bytes(range(256)))]
    layouts = {
        "plain": b"".join(records),
        "stream": gzip.compress(b"".join(records)),
        "members": b"".join(map(gzip.compress, records)),
    }
    for name, content in layouts.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl").write_bytes(content)
    normalise_archives(spark, str(tmp_path / "in/*"), str(tmp_path / "out"))
    records_df = read_records(read_index(spark, str(tmp_path / "out")))
    expected = [("warcinfo", "a b", b""), ("resource", "a b", bytes(range(256)))] * 3
    assert to_multiset(
        records_df.selectExpr("fields['warc-type']", "fields.note", "payload")
    ) == to_multiset(expected)


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record("resource", b"abc"))[:-9],
        record("resource", b"abc")[:-6],
        b"<html>",
    ],
    ids=["cut stream", "cut record", "no archive"],
)
def test_corrupt_file_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        normalise_archives(spark, str(tmp_path / "bad.warc.gz"), str(tmp_path / "out"))
    assert not list((tmp_path / "out").iterdir())
