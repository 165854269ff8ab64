"""End-to-end tests for the corpus pipeline, using documents that each exercise a different stage."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length

import corpus_pipeline
from tallymill.sources.tables import literal_table, table_path
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    sha256,
)
from tests.test_lost_executors import lose_executor_state

BENCHMARK_ITEM = generate_text("item", 20)

# Dummy password, for testing only.
SECRET_ASSIGNMENT = "password = made-up-value"
ROWS = [
    (1, generate_text("cut", 49)),
    (2, generate_text("cut", 52)),
    (3, generate_text("copied", 200)),
    (4, generate_text("copied", 200)),
    (5, generate_text("copied", 205)),
    (6, f"{generate_text(6, 100)} {BENCHMARK_ITEM}"),
    (7, f"{generate_text(7, 100)} {SECRET_ASSIGNMENT}"),
    (8, "again and " * 100),
    *edge_case_rows(),
]


def write_data_dir(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(table_path(data_dir, "documents"))
    benchmark_df = literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, ROWS)
    docs_df = input_df = spark.read.parquet(table_path(data_dir, "documents"))
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage == [
        [0, 2, 3, 4, 5, 6, 7, 905, 905, 906, 906, 908],
        [0, 2, 3, 6, 7, 905, 906, 908],
        [0, 2, 3, 7, 905, 906, 908],
        [0, 2, 3, 7, 905, 906, 908],
    ]
    assert not docs_df.where("n_chars <> length(text) OR text LIKE '%made-up%'").count()


def test_run_recovers_from_executor_loss(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(spark, tmp_path, ROWS[:8])
    original_write = DataFrameWriter.parquet

    def write_then_simulate_executor_loss(writer, path):
        original_write(writer, path)
        lose_executor_state(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_executor_loss)
    result_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    redacted_texts = {
        doc_id: text.replace(SECRET_ASSIGNMENT, "[SECRET]") for doc_id, text in ROWS[:8]
    }
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, sha256(redacted_texts[doc_id])) for doc_id in (2, 3, 7)]
    )


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
