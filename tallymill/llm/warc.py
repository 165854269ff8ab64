"""Write WARC archives, recompress them to be splittable, and read their records by index.

A WARC file compressed as a single gzip stream can only be read sequentially, by one task.
``normalise_archives`` decompresses it once, rewrites each record as a separate gzip member, and
writes a sidecar index of the offsets. This gives every task random access to the records.

Tasks stream these files directly, on any file system that PyArrow supports, and commit each file
only once it is complete. A retried task overwrites its own output.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm import warc_records
from tallymill.llm.storage import resolve_uri, create_output_folder, published, settle
from tallymill.llm.texts import text_bytes, text_slices
from tallymill.llm.warc_records import BLANK_LINE, GZIP_WBITS
from tallymill.operators.joins import counted_join
from tallymill.plans.sizing import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 4
SPLIT_BYTES = 2**22

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)

_INDEXED_FIELDS = ("warc-type", "warc-record-id", "warc-target-uri")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**20
_WRITE_RESULT_SCHEMA = "archive string, n_records bigint"
_NORMALISE_RESULT_SCHEMA = f"source string, {_WRITE_RESULT_SCHEMA}, damage string"
_RECORD_SCHEMA = (
    "archive string, offset bigint, fields map<string, string>, "
    "http_fields map<string, string>, payload binary"
)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit(first_line), *lines)
    return concat(header.cast("binary"), lit(BLANK_LINE))


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page id and payload digest so a revisit can reference its response."""
    md5_hex = md5(concat_ws(" ", page_id_col, "digest"))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialise_pages(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Serialise each page as a WARC record in a binary ``record`` column."""
    payloads = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    by_digest = payloads.where(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("n")
    )
    annotated = counted_join(
        payloads, settle(digest_stats.where("n > 1")), "digest", "n", "left"
    )

    is_revisit = expr("first_id IS NOT NULL AND NOT first_id <=> page_id")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    annotated = annotated.withColumn(
        "block", concat(_format_header("HTTP/1.1 200 OK", http_fields), body)
    )
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("first_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("block"),
    }
    record = concat(_format_header("WARC/1.1", fields), "block", lit(BLANK_LINE))
    return annotated.select(record.alias("record"))


def _write_stream(folder: str, level: int, batches: Batches) -> Batches:
    first_batch = next(filter(len, batches), None)
    if first_batch is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
    n_records = 0
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    with published(folder, name) as sink:
        for batch in chain([first_batch], batches):
            n_records += len(batch)
            for _, records in text_slices(batch["record"]):
                sink.write(compressor.compress(records.data))
        sink.write(compressor.flush())
    yield pa.record_batch({"archive": [f"{folder}/{name}"], "n_records": [n_records]})


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = GZIP_LEVEL,
) -> DataFrame:
    """Write each (``page_id``, ``url``, ``html``) row as a WARC record, one gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response record and the others as revisit records that reference it. Rows tied for
    the smallest id are all responses, and null ids sort last. Null ``html`` is treated as empty,
    long ``html`` is not truncated, a null ``url`` becomes ``about:blank``, and other columns are
    ignored. Empty input writes no files.

    Returns one row per written ``archive`` with its ``n_records``.

    Args:
        folder: output folder, which must be new or empty.
        captured_at: capture timestamp for all records. Defaults to the current time.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    records = _serialise_pages(
        pages, captured_at or datetime.now(timezone.utc), min_revisit_bytes
    )
    return settle(
        records.mapInArrow(partial(_write_stream, uri, level), _WRITE_RESULT_SCHEMA)
    )


def _normalise(source: str, folder: str, level: int) -> dict:
    # Hash the full URI to avoid collisions between files with the same name in different folders.
    name = f"{xxhash.xxh3_64_hexdigest(source.encode())}{ARCHIVE_SUFFIX}"
    file_system, path = resolve_uri(source)
    offset = n_records = 0
    with (
        io.BufferedReader(
            file_system.open_input_stream(path, None), _BUFFER_BYTES
        ) as source_file,
        published(folder, name + INDEX_SUFFIX) as index,
        published(folder, name) as archive,
    ):
        uncompressed = source_file
        if source_file.peek().startswith(_GZIP_MAGIC):
            uncompressed = io.BufferedReader(
                gzip.GzipFile(fileobj=source_file, mode="rb"), _BUFFER_BYTES
            )
        for length, fields in warc_records.copy_as_members(
            uncompressed, archive, level
        ):
            index_values = (
                " ".join(fields.get(field, "").split()) for field in _INDEXED_FIELDS
            )
            index.write(
                "\t".join([str(offset), str(length), *index_values]).encode() + b"\n"
            )
            offset, n_records = offset + length, n_records + 1
    return {"archive": f"{folder}/{name}", "n_records": n_records}


def _normalise_all(
    schema: pa.Schema, folder: str, level: int, skip_damaged: bool, batches: Batches
) -> Batches:
    for source in chain.from_iterable(batch["source"].to_pylist() for batch in batches):
        try:
            result = _normalise(source, folder, level)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            if not skip_damaged:
                raise ValueError(f"{source} is damaged: {error}") from error
            result = {"n_records": 0, "damage": str(error)}
        yield pa.RecordBatch.from_pylist([{"source": source, **result}], schema)


def normalise_archives(
    spark: SparkSession,
    source: str,
    folder: str,
    level: int = GZIP_LEVEL,
    skip_damaged: bool = False,
) -> DataFrame:
    """Rewrite each WARC file with one gzip member per record and a tab-separated sidecar index.

    Input may be single-member gzip, multi-member gzip or uncompressed. Headers and content are
    preserved byte for byte, and records of any size are copied in bounded memory. By default, a
    corrupt file fails the job with an error naming it. No output is committed for that file.

    Returns one row per ``source`` with its output ``archive`` and ``n_records``.

    Args:
        source: input file, folder or glob.
        folder: output folder, which must be new or empty.
        skip_damaged: skip corrupt files so that one bad download does not fail an entire crawl.
            Their ``archive`` is null and an additional ``damage`` column holds the error message.
    """
    source_files = spark.read.format("binaryFile").load(source)
    sources = source_files.select(col("_metadata.file_path").alias("source"))
    schema = to_arrow_schema(StructType.fromDDL(_NORMALISE_RESULT_SCHEMA))
    normalise = partial(
        _normalise_all, schema, create_output_folder(spark, folder), level, skip_damaged
    )
    results = settle(sources.mapInArrow(normalise, _NORMALISE_RESULT_SCHEMA))
    return results if skip_damaged else results.drop("damage")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location and metadata of each record in a folder of normalised archives."""
    reader = spark.read.schema(INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    path = col("_metadata.file_path")
    archive = left(path, F.length(path) - len(INDEX_SUFFIX)).alias("archive")
    return reader.csv(folder, sep="\t", quote="").select(archive, "*")


def _iter_records(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for archive, members in zip(batch["archive"].to_pylist(), batch["members"]):
            file_system, path = resolve_uri(archive)
            with io.BufferedReader(
                file_system.open_input_file(path), _BUFFER_BYTES
            ) as archive_file:
                for offset, length in zip(
                    *(array.to_pylist() for array in members.values.flatten())
                ):
                    archive_file.seek(offset)
                    record = io.BytesIO(
                        zlib.decompress(archive_file.read(length), GZIP_WBITS)
                    )
                    fields = warc_records.parse_fields(warc_records.read_header(record))
                    block = b"".join(warc_records.read_block(record, fields))
                    http_fields, payload = warc_records.split_http(fields, block)
                    yield {
                        "archive": archive,
                        "offset": offset,
                        "fields": fields,
                        "http_fields": http_fields,
                        "payload": payload,
                    }


def _read_splits(schema: pa.Schema, batches: Batches) -> Batches:
    rows, batch_bytes = [], 0
    for row in _iter_records(batches):
        rows.append(row)
        batch_bytes += len(row["payload"]) + sum(map(len, row["fields"].values()))
        if batch_bytes >= SPLIT_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records listed by ``read_index``. Filter the index first to read a subset.

    Each row has the record's ``archive``, ``offset``, WARC ``fields`` and ``http_fields`` (both
    keyed by lowercase name), and ``payload``. Files are divided into splits of ``split_bytes`` and
    records starting in the same split are read together, so large files are read in parallel.
    """
    split = (col("offset") / split_bytes).cast("bigint").alias("split")
    members = sort_array(collect_list(struct("offset", "length"))).alias("members")
    locations = index.select("archive", split, "offset", "length")
    partitioned = locations.repartition(
        get_shuffle_partitions(index.sparkSession), "archive", "split"
    )
    read = partial(_read_splits, to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA)))
    return (
        partitioned.groupBy("archive", "split")
        .agg(members)
        .mapInArrow(read, _RECORD_SCHEMA)
    )
