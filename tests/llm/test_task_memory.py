"""Per-task memory use: Arrow batch sizes and the number of Python workers."""

import pytest

from tallymill.llm import jaccard_crowds
from tallymill.llm.storage import settle
from tallymill.llm.texts import map_text_batches, report
from tallymill.plans.sizing import session_settings
from tallymill.sources.tables import literal_table
from tests.llm.corpora import to_multiset, generate_text

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("chosen, most_bytes", [(None, 2**21), ("100000", 2**17)])
def test_arrow_batch_size_is_bounded_without_truncating_texts(
    spark, chosen, most_bytes
):
    def measure_batch(texts, doc_ids):
        # An Arrow slice shares its parent batch's buffer, which holds eight bytes per ID.
        batch_rows = doc_ids.buffers()[1].size // 8
        return {
            "n_bytes": list(map(len, texts)),
            "batch_rows": [batch_rows] * len(texts),
        }

    text_expr = "repeat('x', IF(id = 999, 3000000, 10000)) AS text"
    docs_df = spark.range(1_000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    with session_settings(spark, {BATCH_LIMIT: chosen or "1"}):
        if chosen is None:
            spark.conf.unset(BATCH_LIMIT)
        rows = report(
            docs_df,
            map_text_batches(measure_batch, "n_bytes int, batch_rows int", "doc_id"),
        ).collect()
    assert [row.n_bytes for row in rows] == [10_000] * 999 + [3_000_000]
    assert max(row.batch_rows for row in rows) * 10_000 <= most_bytes


def test_singleton_detection_uses_one_python_worker_per_task(spark, monkeypatch):
    python_eval_counts = []

    def settle_spy(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        python_eval_counts.append(plan.count("ArrowEvalPython"))
        return settle(df)

    monkeypatch.setattr(jaccard_crowds, "settle", settle_spy)
    footer = generate_text("footer", 100)
    texts = [footer, f"{footer} edit", f"{generate_text('own', 100)} {footer}"]
    rows = [(0, text_id, 1, text.encode()) for text_id, text in enumerate(texts)]
    members_df = literal_table(
        spark, rows, "crowd int, text_id int, copies int, content binary"
    )
    assert to_multiset(
        jaccard_crowds.HotBucketGroups(members_df, 5, 0.8).loners()
    ) == to_multiset([(2,)])
    assert max(python_eval_counts) == 1
