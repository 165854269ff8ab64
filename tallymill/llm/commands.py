"""The corpus operators as commands from table to table: ``python -m tallymill.llm COMMAND ...``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import bpe, toxicity, warc
from tallymill.llm.chunk_dedup import remove_repeated_chunks
from tallymill.llm.decontamination import WINDOW_WORDS, drop_contaminated
from tallymill.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tallymill.llm.license_expressions import PERMISSIVE
from tallymill.llm.licenses import drop_restricted
from tallymill.llm.quality import drop_low_quality
from tallymill.llm.secret_scan import redact_secrets
from tallymill.llm.suffix_dedup import WINDOW_BYTES, remove_repeats
from tallymill.sinks.tables import write_table


def _filter_quality(documents: DataFrame, output_path: str) -> None:
    """Keep documents that meet the minimum length and have a compression ratio typical of prose."""
    write_table(drop_low_quality(documents), output_path)


def _filter_licenses(
    documents: DataFrame, output_path: str, max_score: float = PERMISSIVE
) -> None:
    """Keep documents whose licence restrictiveness score (0 to 1) does not exceed the maximum."""
    write_table(drop_restricted(documents, max_score), output_path)


def _decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    output_path: str,
    window: int = WINDOW_WORDS,
) -> None:
    """Drop documents that share a word n-gram with the benchmark."""
    write_table(drop_contaminated(documents, benchmark, window), output_path)


def _redact_secrets(documents: DataFrame, output_path: str) -> None:
    """Replace credentials and high-entropy keys in documents with a redaction marker."""
    write_table(redact_secrets(documents), output_path)


def _dedup_near(
    documents: DataFrame,
    output_path: str,
    threshold: float = SimilarityConfig.threshold,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    write_table(
        drop_near_duplicates(documents, SimilarityConfig(threshold=threshold)),
        output_path,
    )


def _dedup_suffixes(
    documents: DataFrame, output_path: str, window: int = WINDOW_BYTES
) -> None:
    """Remove all occurrences of long duplicated byte sequences."""
    write_table(remove_repeats(documents, window), output_path)


def _dedup_chunks(documents: DataFrame, output_path: str) -> None:
    """Deduplicate passages, keeping the first occurrence of each."""
    write_table(remove_repeated_chunks(documents), output_path)


def _train_toxicity(documents: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Train and save a toxicity model on the labels' grade column, or the toxic flag if absent."""
    train = (
        toxicity.train_on_grades
        if "grade" in labels.columns
        else toxicity.train_on_flags
    )
    toxicity.save_model(documents.sparkSession, train(documents, labels), model_path)


def _score_toxicity(documents: DataFrame, model_path: str, output_path: str) -> None:
    """Score each document's expected toxicity severity using a saved model."""
    model = toxicity.load_model(documents.sparkSession, model_path)
    write_table(toxicity.grade_toxicity(documents, model), output_path)


def _encode(documents: DataFrame, rank_file: str, output_path: str) -> None:
    """Encode documents as byte-level BPE token ids."""
    write_table(bpe.encode_documents(documents, rank_file), output_path)


def _decode(encoded: DataFrame, rank_file: str, output_path: str) -> None:
    """Decode token ids back into bytes."""
    write_table(bpe.decode_documents(encoded, rank_file), output_path)


def _normalise_warc(
    spark: SparkSession,
    source: str,
    folder: str,
    level: int = warc.GZIP_LEVEL,
    skip_damaged: bool = False,
) -> None:
    """Rewrite WARC files with per-record gzip and an index, and list them in FOLDER_sources."""
    results = warc.normalise_archives(spark, source, folder, level, skip_damaged)
    write_table(results, f"{folder.rstrip('/')}_sources")


COMMANDS = {
    "filter-quality": _filter_quality,
    "filter-licenses": _filter_licenses,
    "decontaminate": _decontaminate,
    "redact-secrets": _redact_secrets,
    "dedup-near": _dedup_near,
    "dedup-suffixes": _dedup_suffixes,
    "dedup-chunks": _dedup_chunks,
    "learn-toxicity": _train_toxicity,
    "grade-toxicity": _score_toxicity,
    "encode": _encode,
    "decode": _decode,
    "write-warc": warc.write_archives,
    "normalise-warc": _normalise_warc,
}
