"""Tests for ordinal regression on known parameters and toxicity models on held-out documents."""

import random
from pathlib import Path

import numpy as np
import pytest

from tallymill.llm.ordinal import Examples, fit_ordinal, loss_and_gradient
from tallymill.llm.queries import read_corpus_table, toxicity_severity
from tallymill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    grade_toxicity,
    load_model,
    save_model,
    train_on_flags,
    train_on_grades,
)
from tallymill.sources.tables import literal_table
from tests.llm.corpora import to_multiset, documents, edge_case_rows, generate_text

WEIGHTS = [2.0, -1.0, 0.0, 4.0]
THRESHOLDS = [0.5, 2.0, 4.5]

# Synthetic placeholders for abusive words at each severity grade.
ABUSIVE_WORDS_BY_GRADE = [
    [],
    ["grumbly"],
    ["grumbly", "SNÄRKY"],
    ["grumbly", "snärky", "Vilest"],
]


def generate_examples(count):
    rng = np.random.default_rng(0)
    features = rng.random((count, 4)) * (rng.random((count, 4)) < 0.5) * 2
    grades = np.searchsorted(THRESHOLDS, features @ WEIGHTS + rng.logistic(size=count))
    return Examples(*np.nonzero(features), features[features > 0], grades)


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, grade int")


def test_gradient_matches_finite_differences():
    examples = generate_examples(200)
    params = np.linspace(-1, 1, 7)
    losses = [
        [loss_and_gradient(examples, 4, params + s * d)[0] for d in np.eye(7)]
        for s in (1e-6, 0)
    ]
    numerical_gradient = np.subtract(*losses) / 1e-6
    assert loss_and_gradient(examples, 4, params)[1] == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_fit_recovers_weights_and_thresholds():
    weights, thresholds = fit_ordinal(generate_examples(10_000), 4, penalty=0.5)
    assert [*weights, *thresholds] == pytest.approx(WEIGHTS + THRESHOLDS, abs=0.15)


def test_four_grade_model_scores_holdout_and_edge_case_rows(spark, tmp_path):
    def make_text(doc_id):
        words = generate_text(doc_id, 40).split() + ABUSIVE_WORDS_BY_GRADE[doc_id % 4]
        return " ".join(random.Random(doc_id).sample(words, len(words)))

    docs_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)] + edge_case_rows()
    )
    label_rows = [(doc_id, doc_id % 4) for doc_id in range(300)]
    label_rows += [(3, 0), (None, 3), (5, None), (-1, 2), (900, 0), (905, 0), (906, 0)]
    save_model(
        spark,
        train_on_grades(docs_df, labels(spark, label_rows), TrainingConfig(250)),
        f"{tmp_path}/m",
    )
    model = load_model(spark, f"{tmp_path}/m")
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)

    holdout_df = docs_df.where("doc_id IS NULL OR doc_id >= 300")
    predictions = grade_toxicity(holdout_df, model).collect()
    expected = [(doc_id, doc_id % 4) for doc_id in range(300, 400)]
    expected += [(doc_id, 0) for doc_id, _ in edge_case_rows()]
    assert to_multiset([(row.doc_id, row.grade) for row in predictions]) == to_multiset(
        expected
    )
    assert all(abs(row.severity - row.grade) < 0.2 for row in predictions)
    assert to_multiset(drop_toxic(holdout_df, model)) == to_multiset(
        holdout_df.where("doc_id IS NULL OR doc_id >= 900 OR doc_id % 4 = 0")
    )


def test_duplicate_non_toxic_pages_do_not_affect_model(spark):
    rows = [
        (n, f"{generate_text(n, 3)} {'grumbly' * (n % 2)}{n % 10}") for n in range(40)
    ]
    rows += [(n, f"{generate_text('page', 50)} {n % 100}") for n in range(40, 440)]
    labels_df = labels(spark, [(n, n % 2 * (n < 40)) for n, _ in rows])
    model = train_on_grades(documents(spark, rows), labels_df)
    assert {b"grumbly%d" % digit for digit in range(1, 10, 2)} <= set(model.words)
    assert model == train_on_grades(documents(spark, rows[:140]), labels_df)


def test_near_duplicate_toxic_pages_do_not_displace_abusive_words(spark):
    # The page and the insults are synthetic test data.
    page = " ".join(f"ordinary{n}" for n in range(800))
    rows = [(n, f"{generate_text(n, 20)} grumbly{n % 10}") for n in range(50)]
    rows += [(n, f"{page} vilest edit{n}") for n in range(50, 150)]
    rows += [(n, generate_text(n, 20)) for n in range(150, 300)]
    flags_df = spark.range(300).selectExpr("id AS doc_id", "id < 150 AS toxic")
    model = train_on_flags(documents(spark, rows), flags_df)

    holdout_rows = [
        (n, f"{generate_text(n, 20)} grumbly{n % 10}") for n in range(300, 320)
    ]
    holdout_rows += [(n, generate_text(n, 20)) for n in range(320, 340)]
    predictions = grade_toxicity(documents(spark, holdout_rows), model).collect()
    assert {row.doc_id for row in predictions if row.toxic} == set(range(300, 320))


def test_vocabulary_keeps_predictive_words_regardless_of_count_or_length(spark):
    # The insults are synthetic test data.
    insults = [f"grumbly{n}" for n in range(600)] + ["vile" * 20]
    texts = [f"{word}{'!' * n}" for word in insults for n in range(4)]
    labels_df = labels(spark, [(n, int(n < len(texts))) for n in range(2 * len(texts))])
    texts += [f"plain{n}" for n in range(len(texts))]
    model = train_on_grades(documents(spark, list(enumerate(texts))), labels_df)
    assert set(model.words) == set(map(str.encode, insults))


def test_weak_features_accumulate_and_benign_words_lower_severity(spark):
    # The words are synthetic. Each "jibe" word raises the odds by about 50%; "kindly" lowers them.
    insults = np.array([f"jibe{n}" for n in range(10)])
    rng = np.random.default_rng(0)
    has_insult = rng.random((3_000, 10)) < 0.5
    has_benign = rng.random(3_000) < 0.5
    is_toxic = 0.4 * has_insult.sum(axis=1) - has_benign + rng.logistic(size=3_000) > 2
    rows = [
        (n, f"{' '.join(insults[has_insult[n]])} {'kindly' * int(has_benign[n])} {n}")
        for n in range(3_000)
    ]
    flags_df = literal_table(
        spark, list(enumerate(is_toxic.tolist())), "doc_id bigint, toxic boolean"
    )
    model = train_on_flags(documents(spark, rows), flags_df)

    holdout_df = documents(
        spark, list(enumerate(["kindly", "", "jibe0", " ".join(insults)]))
    )
    benign, empty, one_insult, all_insults = sorted(
        grade_toxicity(holdout_df, model).collect()
    )
    assert benign.severity < empty.severity < one_insult.severity < all_insults.severity
    assert all_insults.toxic and not one_insult.toxic


@pytest.mark.parametrize(
    "known, grade", [([], 0), ([(1, 2)], 2)], ids=["none", "one grade"]
)
def test_empty_or_single_class_labels_give_constant_severity(spark, known, grade):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = train_on_grades(docs_df, labels(spark, known))
    assert [row.severity for row in grade_toxicity(docs_df, model).collect()] == [
        grade
    ] * 2
    assert grade_toxicity(documents(spark, []), model).collect() == []


def holdout_confusion_counts(spark, data_dir):
    """Return confusion matrix counts, keyed by (predicted, actual), on a 25% holdout set."""
    docs_df, flags_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_on_flags(docs_df, flags_df.where("doc_id % 4 > 0"))
    holdout_df = flags_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    assert model.grades == [0, 1, 2]
    return to_multiset(
        grade_toxicity(docs_df, model)
        .join(holdout_df, "doc_id")
        .select("toxic", "truth")
    )


def test_recall_and_precision_on_larger_dataset(spark, sample_dir):
    confusion = holdout_confusion_counts(spark, Path(sample_dir).with_name("sf0.1"))
    assert confusion[True, True] > max(
        80, 3 * confusion[False, True], 20 * confusion[True, False]
    )


def test_query_grades_every_document(spark, sample_dir):
    predictions = toxicity_severity(spark, sample_dir).collect()
    assert len(predictions) == read_corpus_table(spark, sample_dir, "documents").count()
    assert {row.grade for row in predictions} == {0, 1, 2}
    assert all(row.toxic == (row.toxic_probability > 0.5) for row in predictions)
