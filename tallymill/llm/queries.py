"""Queries that apply the corpus operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``labels`` (doc_id,
toxic) and ``pages`` (page_id, url, html). Each may have additional columns.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    flatten,
    sha2,
    size,
    sort_array,
    transform,
)

from tallymill.llm import warc
from tallymill.llm.bpe import encode_documents
from tallymill.llm.chunk_dedup import remove_repeated_chunks
from tallymill.llm.decontamination import contamination_report
from tallymill.llm.jaccard_join import similarity_classes
from tallymill.llm.licenses import BASE_NOTICES, license_report
from tallymill.llm.quality import quality_report
from tallymill.llm.secret_scan import SECRET_PATTERNS, secret_report
from tallymill.llm.suffix_dedup import PASSAGE_WORDS, remove_repeats
from tallymill.llm.toxicity import grade_toxicity, train_on_flags
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import table_path

RANK_FILE_NAME = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def default_rank_file() -> str:
    """Return the path of the BPE rank file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE_NAME)


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_join_with_commas("item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "longest_start",
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, compression ratios and quality filter result."""
    return quality_report(read_corpus_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, restriction score and base notice positions."""
    base_notices = F.filter("notices", lambda notice: notice.phrase.isin(*BASE_NOTICES))
    return license_report(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices.word).alias("first_word"),
        array_max(base_notices.word).alias("last_word"),
        _join_with_commas(
            sort_array(array_distinct(flatten(base_notices.labels)))
        ).alias("base_labels"),
        _join_with_commas("labels").alias("labels"),
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and number of similarity links."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_id"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per known pattern and the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return _join_with_commas(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    return secret_report(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise them, and summarise each record read back.

    Revisit records store no payload, so their size and digest come from their headers.
    """
    streams_path = make_temp_path(spark, "warc-streams")
    members_path = make_temp_path(spark, "warc-members")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), streams_path)
    warc.normalise_archives(spark, streams_path, members_path)
    is_revisit = "fields['warc-type'] = 'revisit'"
    declared_bytes = "bigint(http_fields['content-length'])"
    declared_digest = "substring_index(fields['warc-payload-digest'], ':', -1)"
    return warc.read_records(warc.read_index(spark, members_path)).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        f"IF({is_revisit}, {declared_bytes}, octet_length(payload)) AS payload_bytes",
        f"IF({is_revisit}, {declared_digest}, sha2(payload, 256)) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Return encoded documents with SHA-256 digests of their token ids and decoded bytes."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(documents, default_rank_file(), decode=True)
    return with_token_digests(encoded).drop("token_ids")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarise the result per document.

    Repeated passages of 50 words or more are also counted, even if they are too short to remove.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeats(documents, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_shared",
        size("passages").cast("bigint").alias("n_passages"),
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated chunks and report each document's byte counts, spans and output digest."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
        "n_shared",
        (col("n_shared") > 0).alias("has_repeat"),
        "spans",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled documents."""
    documents, labels = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    return grade_toxicity(documents, train_on_flags(documents, labels))
