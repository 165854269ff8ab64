"""Topic modelling for a collection of text files using non-negative matrix factorization (NMF).

The file-by-word matrix is approximated by the product of two non-negative factors, with a
``vector`` of topic weights per file and per word. Both factors remain DataFrames and are fitted by
alternating least squares. Every iteration uses all words and files, and only topic-by-topic
matrices are collected to the driver.

With random initialization, two topics often converge on the same theme and miss another. The first
iterations therefore allow negative weights to find the subspace spanned by all themes. Each topic
is then initialized from an anchor file, an extreme point in that subspace.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    transform,
    try_divide,
    zip_with,
)

from tallymill.functions.numbers import uniform_hash
from tallymill.jobs.words.records import count_words_per_file
from tallymill.operators import kernels
from tallymill.operators.dense import find_extreme_rows, times_matrix
from tallymill.operators.joins import (
    RepeatedJoin,
    lookup_join,
    repeated_join,
    tagged_union,
)
from tallymill.operators.ranking import top_per_group
from tallymill.plans.sizing import fixed_partitioning, get_shuffle_partitions
from tallymill.plans.workspace import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_count,
)
from tallymill.sources.tables import literal_table

TOPICS_SCHEMA = "kind string, topic_no int, name string, weight double"

_UNCONSTRAINED_ITERATIONS = 2


class _Factor(NamedTuple):
    """A file or word factor matrix, with its Gram matrix and column sums."""

    rows: DataFrame
    gram: np.ndarray
    totals: list[float]


def _compute_tfidf(counts: DataFrame, file_count: int) -> DataFrame:
    """Compute TF-IDF with log-scaled counts and a non-zero smoothed IDF, L2-normalised per file."""
    idf = log((1 + file_count) / count("*")).alias("rarity")
    tfidf = lookup_join(counts, materialize(counts.groupBy("word").agg(idf)), "word")
    tfidf = materialize(
        tfidf.selectExpr("file_name", "word", "log1p(occurrences) * rarity cell")
    )
    norms = materialize(
        tfidf.groupBy("file_name").agg(expr("sqrt(sum(cell * cell)) length"))
    )
    with_norms = lookup_join(tfidf, norms, "file_name")
    return with_norms.selectExpr("file_name", "word", "cell / length AS cell")


def _build_factor(vectors: DataFrame, topics: int) -> _Factor:
    upper = np.triu_indices(topics)
    products = ", ".join(f"sum(vector[{i}] * vector[{j}])" for i, j in zip(*upper))
    totals = ", ".join(f"sum(vector[{topic}])" for topic in range(topics))
    vectors, metrics = checkpoint_with_metrics(
        vectors, products=expr(f"array({products})"), totals=expr(f"array({totals})")
    )
    gram = np.zeros((topics, topics))
    gram[upper] = gram.T[upper] = metrics["products"]
    return _Factor(vectors, gram, metrics["totals"])


def _project_onto_factor(
    tfidf: RepeatedJoin, fixed_factor: _Factor, key: str
) -> DataFrame:
    sums = ", ".join(
        f"sum(cell * vector[{topic}])" for topic in range(len(fixed_factor.gram))
    )
    return (
        tfidf.join(fixed_factor.rows).groupBy(key).agg(expr(f"array({sums}) AS vector"))
    )


def _solve_unconstrained(
    tfidf: RepeatedJoin, fixed_factor: _Factor, key: str
) -> _Factor:
    """Solve least squares for each ``key``, holding the other factor fixed."""
    inverse = np.linalg.pinv(
        fixed_factor.gram, rcond=kernels.NEGLIGIBLE, hermitian=True
    )
    return _build_factor(
        times_matrix(_project_onto_factor(tfidf, fixed_factor, key), inverse, key),
        len(inverse),
    )


def _solve_nonnegative(tfidf: RepeatedJoin, fixed_factor: _Factor, key: str) -> _Factor:
    """Solve non-negative least squares for each ``key``, holding the other factor fixed."""
    solve = partial(kernels.nonnegative_solutions, fixed_factor.gram)
    vectors = _project_onto_factor(tfidf, fixed_factor, key).mapInArrow(
        solve, f"{key} string, vector array<double>"
    )
    return _build_factor(vectors, len(fixed_factor.gram))


def _to_anchor_basis(file_factor: _Factor) -> _Factor:
    """Express each file as a mixture of the anchor files, the most mutually dissimilar ones."""
    anchors = find_extreme_rows(
        file_factor.rows,
        file_factor.gram,
        get_shuffle_partitions(file_factor.rows.sparkSession),
    )
    basis_change = np.pad(
        np.linalg.pinv(anchors), [(0, 0), (0, len(file_factor.gram) - len(anchors))]
    )
    mixtures = times_matrix(file_factor.rows, basis_change, "file_name")
    clipped = transform("vector", lambda weight: greatest(weight, lit(0.0)))
    return _build_factor(mixtures.withColumn("vector", clipped), len(basis_change))


def learn_file_topics(
    lines: DataFrame,
    topics: int = 10,
    words_per_topic: int = 10,
    iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Fit an NMF topic model to a collection of text files.

    Rows of kind ``word`` list each topic's top words, with the word's share of the topic as
    ``weight``. Rows of kind ``file`` hold each file's topic distribution, with weights that sum to
    1; a blank file gets a uniform distribution. Returns no rows if the collection has no words.
    """
    if topics < 1 or iterations < 1:
        raise ValueError("there must be at least one topic and one iteration")
    spark = lines.sparkSession
    counts, file_count = count_words_per_file(lines)
    tfidf, entry_count = materialize_with_count(
        _compute_tfidf(counts.dropna(), file_count)
    )
    if not entry_count:
        return literal_table(spark, [], TOPICS_SCHEMA)

    file_names = counts.select("file_name").distinct()
    initial_weights = (
        uniform_hash("file_name", lit(seed), lit(topic)) - 0.5
        for topic in range(topics)
    )
    with (
        fixed_partitioning(spark, entry_count),
        repeated_join(tfidf, "file_name", "word") as by_file,
        repeated_join(tfidf, "word", "file_name") as by_word,
    ):
        file_factor = _build_factor(
            file_names.withColumn("vector", array(*initial_weights)), topics
        )
        for _ in range(_UNCONSTRAINED_ITERATIONS):
            file_factor = _solve_unconstrained(
                by_word, _solve_unconstrained(by_file, file_factor, "word"), "file_name"
            )
        file_factor = _to_anchor_basis(file_factor)
        for _ in range(iterations):
            word_factor = _solve_nonnegative(by_file, file_factor, "word")
            file_factor = _solve_nonnegative(by_word, word_factor, "file_name")

    topic_totals = lit(list(word_factor.totals))
    shares = posexplode(zip_with("vector", topic_totals, try_divide)).alias(
        "topic", "weight"
    )
    word_weights = word_factor.rows.select(col("word").alias("name"), shares).where(
        "weight > 0"
    )
    top_words = top_per_group(
        word_weights, ["topic"], [desc("weight"), "name"], words_per_topic
    )

    scaled_weights = zip_with(
        "vector", topic_totals, lambda weight, total: weight * total
    )
    distribution_sql = f"IF(whole > 0, transform(amounts, a -> a / whole), array_repeat(1 / {topics}, {topics}))"
    file_topics = (
        file_names.join(file_factor.rows, "file_name", "left")
        .withColumn("amounts", scaled_weights)
        .withColumn(
            "whole", expr("aggregate(amounts, 0D, (total, amount) -> total + amount)")
        )
        .selectExpr(
            "file_name AS name", f"posexplode({distribution_sql}) AS (topic, weight)"
        )
    )
    return tagged_union("kind", {"word": top_words, "file": file_topics}).select(
        "kind", (col("topic") + 1).alias("topic_no"), "name", "weight"
    )
