"""Document toxicity scoring using ordinal regression on bag-of-words features.

The features are ``log(1 + count)`` for each lowercased word. Spark takes a bounded sample of the
labelled documents and counts their words. The model is fitted on the full vocabulary, with L1
regularisation as the only feature selection. Training holds one sparse matrix entry in memory per
distinct word in each sampled text. Scoring the corpus is then a single pass without a shuffle.

Labels are rows of ``doc_id`` and an integer ``grade``. Labels with a null in either column or no
matching document are ignored. Identical texts are deduplicated, keeping the highest grade.
"""

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, sha2, xxhash64

from tallymill.llm.arrays import bounds_to_group_ids, build_struct_lists
from tallymill.llm.ordinal import Examples, fit_ordinal
from tallymill.llm.storage import settle
from tallymill.llm.texts import (
    Texts,
    Words,
    map_text_batches,
    split_normalised_words,
    report,
    text_bytes,
)
from tallymill.sources.tables import literal_table

_MODEL_SCHEMA = "words array<binary>, weights array<double>, thresholds array<double>, grades array<int>"
_WORD_COUNTS_SCHEMA = "cells array<struct<word: binary, count: int>>"
_PREDICTION_SCHEMA = (
    "severity double, toxic_probability double, grade int, toxic boolean"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_examples: maximum number of labels to train on, sampled by smallest ``doc_id`` hash.
        penalty: L1 regularisation strength, in log-likelihood per unit of weight.
    """

    max_examples: int = 20_000
    penalty: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model with ``weights`` for ``words`` and ``thresholds`` between ascending ``grades``."""

    words: list[bytes]
    weights: list[float]
    thresholds: list[float]
    grades: list[int]


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a model as a single-row Parquet table. The path must not already exist."""
    literal_table(spark, [astuple(model)], _MODEL_SCHEMA).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_model``."""
    return ToxicityModel(
        **spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().to_pylist()[0]
    )


def _split_lowercase_words(texts: Texts) -> Words:
    def lowercase_unicode(text: bytes) -> bytes:
        return (
            text if text.isascii() else text.decode(errors="replace").lower().encode()
        )

    return split_normalised_words(Texts.of(list(map(lowercase_unicode, texts))))


def _count_features(
    text_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text id, feature id and count of each distinct pair, in sorted order."""
    pairs, counts = np.unique(text_ids << 32 | feature_ids, return_counts=True)
    return *np.divmod(pairs, 2**32), counts


def _count_words(texts: Texts) -> dict:
    words = _split_lowercase_words(texts)
    encoded = words.spellings.to_arrow().dictionary_encode()
    text_ids, word_ids, counts = _count_features(
        bounds_to_group_ids(words.bounds), encoded.indices.to_numpy()
    )
    tokens = encoded.dictionary.take(word_ids)
    return {
        "cells": build_struct_lists(text_ids, len(texts), word=tokens, count=counts)
    }


def _count_vocabulary_words(
    vocabulary: list[bytes], texts: Texts
) -> tuple[np.ndarray, ...]:
    """Count in-vocabulary words with ``_count_features``, using vocabulary indices as ids."""
    words = _split_lowercase_words(texts)
    word_ids = pc.index_in(
        words.spellings.to_arrow(), pa.array(vocabulary, pa.large_binary())
    )
    match_positions = np.flatnonzero(word_ids.is_valid().to_numpy(zero_copy_only=False))
    return _count_features(
        words.bounds.searchsorted(match_positions, "right") - 1,
        word_ids.drop_null().to_numpy(),
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labels and return their distinct texts, each with a ``digest`` and ``grade``."""
    max_grade = F.max("grade").alias("grade")
    labels_by_doc = (
        labels.select("doc_id", col("grade").cast("int")).dropna().groupBy("doc_id")
    )
    sampled_labels = settle(
        labels_by_doc.agg(max_grade)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    by_digest = labelled.groupBy(sha2(text_bytes(), 256).alias("digest"))
    return settle(by_digest.agg(max_grade, first("text").alias("text")))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[pa.Array, Examples]:
    """Return the sample's vocabulary and training examples in a deterministic order."""
    sample = _sample_labelled_texts(documents, labels, training.max_examples)
    word_counts = map_text_batches(_count_words, _WORD_COUNTS_SCHEMA)["cells"].alias(
        "cells"
    )
    return _build_feature_matrix(
        sample.select("digest", "grade", word_counts).toArrow().sort_by("digest")
    )


def _build_feature_matrix(sample: pa.Table) -> tuple[pa.Array, Examples]:
    word_counts = sample["cells"].combine_chunks()
    tokens, counts = word_counts.flatten().flatten()
    encoded = tokens.dictionary_encode()
    word_ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
    rows = word_counts.value_parent_indices().to_numpy()
    columns = word_ranks[encoded.indices.to_numpy()]
    # Sort for reproducible floating-point sums: entry order depends on the other texts in the task.
    order = np.argsort(rows << 32 | columns)
    values = np.log1p(counts.to_numpy()[order])
    grades = sample["grade"].to_numpy()
    return encoded.dictionary.sort(), Examples(rows, columns[order], values, grades)


def _fit(vocabulary: pa.Array, examples: Examples, penalty: float) -> ToxicityModel:
    grades, ranks = np.unique(examples.grades, return_inverse=True)
    if len(grades) < 2:
        return ToxicityModel([], [], [], grades.tolist() or [0])
    weights, thresholds = fit_ordinal(
        examples._replace(grades=ranks), len(vocabulary), penalty
    )
    selected_ids = np.flatnonzero(weights)
    selected_words = vocabulary.take(selected_ids).to_pylist()
    return ToxicityModel(
        selected_words,
        weights[selected_ids].tolist(),
        thresholds.tolist(),
        grades.tolist(),
    )


def train_on_grades(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on severity grades, where 0 means harmless.

    If all labels have the same grade, the model always predicts it. With no labels, it predicts 0.
    """
    return _fit(
        *_build_training_examples(documents, labels, training), training.penalty
    )


def train_on_flags(
    documents: DataFrame, flags: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a three-grade model (harmless, mild, severe) from binary ``toxic`` labels.

    An initial binary fit identifies abusive words as those that at least double the odds. A flagged
    document is graded severe if its abusive word count exceeds the median for flagged documents,
    and mild otherwise. The final model is fitted to these grades on the full vocabulary, so weakly
    predictive words also contribute.
    """
    labels = flags.select("doc_id", col("toxic").cast("boolean").alias("grade"))
    vocabulary, examples = _build_training_examples(documents, labels, training)
    is_toxic = examples.grades > 0
    if is_toxic.any() and not is_toxic.all():
        weights, _ = fit_ordinal(examples, len(vocabulary), training.penalty)
        rows, _, values = (
            array[weights[examples.columns] >= 1] for array in examples[:3]
        )
        abusive_counts = np.bincount(rows, np.rint(np.expm1(values)), len(is_toxic))
        grades = is_toxic * (1 + (abusive_counts > np.median(abusive_counts[is_toxic])))
        examples = examples._replace(grades=grades)
    return _fit(vocabulary, examples, training.penalty)


def _predict_toxicity(model: ToxicityModel, texts: Texts) -> dict:
    text_ids, feature_ids, counts = _count_vocabulary_words(model.words, texts)
    scores = np.bincount(
        text_ids, np.take(model.weights, feature_ids) * np.log1p(counts), len(texts)
    )

    exceedance_probs = np.exp(
        -np.logaddexp(0, np.array(model.thresholds) - scores[:, None])
    )
    grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
    grades = np.array(model.grades)
    median_grade = grades[(exceedance_probs > 0.5).sum(axis=1)]
    return {
        "severity": grade_probs @ grades,
        "toxic_probability": (grade_probs @ (grades > 0)).clip(0, 1),
        "grade": median_grade,
        "toxic": median_grade > 0,
    }


def grade_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Predict each document's expected grade (``severity``) and median ``grade``.

    ``toxic`` is true if the median grade is above 0, and ``toxic_probability`` is the probability
    of a grade above 0. Returns one row per input row, including duplicates and rows with a null id.
    Null or empty text is scored like text with no in-vocabulary words. Long text is not truncated.
    """
    return report(
        documents,
        map_text_batches(partial(_predict_toxicity, model), _PREDICTION_SCHEMA),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_severity: float = 0.5
) -> DataFrame:
    """Filter to rows whose expected grade is at most ``max_severity``, preserving all columns."""
    return documents.where(
        map_text_batches(partial(_predict_toxicity, model), _PREDICTION_SCHEMA)[
            "severity"
        ]
        <= max_severity
    )
