"""Word frequency and collocation statistics for a text corpus."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    replace,
    size,
    spark_partition_id,
    when,
)

from tallymill.functions.text import words
from tallymill.operators.counting import count_items
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_per_group
from tallymill.plans.sizing import get_shuffle_partitions
from tallymill.plans.workspace import materialize, materialize_with_metrics

_SKETCHES_PER_MERGE = 64


def get_top_words_per_language(documents_df: DataFrame, k: int = 20) -> DataFrame:
    """Return each language's ``k`` most frequent words and their share of its total word count.

    Words are split on spaces and line breaks. Documents with a null language form their own group.
    """
    space = lit(" ")
    normalized_text = replace(replace("text", lit("\n"), space), lit("\r"), space)
    counts_df = materialize(
        count_items(documents_df, words(normalized_text), "word", "occurrences", "lang")
    )
    totals_df = counts_df.groupBy(col("lang").alias("of_lang")).agg(
        F.sum("occurrences").alias("total")
    )
    top_words_df = top_per_group(counts_df, ["lang"], [desc("occurrences"), "word"], k)
    return top_words_df.join(totals_df, col("lang").eqNullSafe(col("of_lang"))).select(
        *top_words_df.columns, (col("occurrences") / col("total")).alias("share")
    )


def find_collocations(lines: DataFrame, min_occurrences: int = 5) -> DataFrame:
    """Return bigrams with their ``lift``: observed count over expected count under independence.

    Bigrams do not span lines. Rare bigrams are omitted but still contribute to expected counts.
    """
    tokens = col("words")
    num_bigrams = size(tokens) - 1
    bigrams = arrays_zip(
        F.slice(tokens, 1, num_bigrams), F.slice(tokens, 2, num_bigrams)
    )
    tokenized_df = lines.select(words("line").alias("words"))
    bigrams_df = tokenized_df.select(
        inline(when(num_bigrams > 0, bigrams)).alias("first_word", "second_word")
    )
    counts_df, metrics = materialize_with_metrics(
        bigrams_df.groupBy("first_word", "second_word").agg(
            count("*").alias("occurrences")
        ),
        pairs=F.sum("occurrences"),
    )
    frequent_df = counts_df.where(col("occurrences") >= min_occurrences)
    for word_col in ("first_word", "second_word"):
        totals_df = counts_df.groupBy(word_col).agg(
            F.sum("occurrences").alias(f"{word_col}_total")
        )
        frequent_df = lookup_join(frequent_df, totals_df, word_col)
    expected = (
        col("first_word_total") / lit(metrics["pairs"]) * col("second_word_total")
    )
    return frequent_df.select(
        "first_word",
        "second_word",
        "occurrences",
        (col("occurrences") / expected).alias("lift"),
    )


def find_frequent_words(
    lines: DataFrame, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Find all words with a relative frequency of at least ``min_share``, using approximate counts.

    Each task builds a fixed-size frequent-items sketch instead of counting the full vocabulary,
    and the sketches are merged by tree aggregation. Counts are off by at most ``max_error`` times
    ``total_words``, which is exact. No word below ``min_share - max_error`` is reported.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and smaller than the share")
    # A sketch with m counters is off by at most 3.5 / m of the total. Keeping that under half of
    # max_error lets a threshold midway through the error band separate frequent words from others.
    num_counters = math.ceil(7 / max_error)
    max_candidates = min(num_counters, math.ceil(1 / (min_share - max_error)))
    num_buckets = get_shuffle_partitions(lines.sparkSession)
    bucket_id = spark_partition_id() % num_buckets
    sketches_df = (
        lines.select(bucket_id.alias("lane"), "line")
        .select("lane", explode(words("line")).alias("word"))
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            count("*").alias("total_words"),
        )
    )
    while num_buckets > 1:
        num_buckets = math.ceil(num_buckets / _SKETCHES_PER_MERGE)
        sketches_df = sketches_df.groupBy(
            (col("lane") % num_buckets).alias("lane")
        ).agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total_words").alias("total_words"),
        )
    estimates = expr(f"approx_top_k_estimate(sketch, {max_candidates})")
    candidates_df = sketches_df.select(
        inline(estimates).alias("word", "occurrences"), "total_words"
    )
    return candidates_df.where(
        col("occurrences") >= col("total_words") * (min_share - max_error / 2)
    )
