"""Tests for checkpoints, session settings and the transactional table store."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallymill.plans.parallel import run_together
from tallymill.plans.sizing import fixed_partitioning, session_settings
from tallymill.plans.workspace import (
    CHECKPOINT_SETTING,
    checkpoint,
    materialize,
    materialize_with_count,
    scratch_scope,
    get_checkpoint_dir,
)
from tallymill.sinks.merge import build_additive_upserts
from tallymill.sinks.store import (
    COMPACTION_CHANGE_SETS,
    TOMBSTONE_COLUMN,
    Table,
    TableStore,
)
from tallymill.sources import files
from tallymill.sources.tables import literal_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    physical_plan,
    stopping_at_commit,
)

STOCK = Table("stock", "item string, amount bigint", keys=("item",))
LOG = Table("log", "id bigint")


def stock(spark, **amounts):
    """Build stock rows to upsert. An amount of None marks the item for deletion."""
    df = literal_table(spark, list(amounts.items()), STOCK.schema)
    return df.withColumn(TOMBSTONE_COLUMN, col("amount").isNull())


def make_stub_session(master, settings):
    """Return a stub session with no checkpoint directory, and a list recording any set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_checkpoint_dir_uses_cluster_config():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_SETTING: "/shared/checkpoints"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["/shared/checkpoints"]


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_checkpoint_dir(make_stub_session("local[2]", {})[0])).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session("yarn", {})[0])


def test_materialized_rows_are_read_from_reliable_storage(spark):
    df, count = materialize_with_count(spark.range(10))
    assert count == 10
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )
    lineage = checkpoint(df)._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            unscoped_df = materialize(spark.range(3))
            with scratch_scope(spark):
                run_together(spark, *[partial(materialize, unscoped_df)] * 2)
                assert len(list(tmp_path.glob("*/*"))) == 3
    assert len(list(tmp_path.glob("*/*"))) == 1
    assert unscoped_df.count() == 3


def test_fixed_partitioning_restores_session_config_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), fixed_partitioning(spark, 10**10):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
        raise SimulatedCrash
    assert spark.conf.getAll == original_conf


def test_upserts_update_insert_and_delete_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    assert store.read(STOCK).collect() == []
    store.commit(upsert={STOCK: stock(spark, a=1, b=2, c=3, never=None)})
    store.commit(upsert={STOCK: stock(spark, a=10, b=None, d=4)})
    store.commit(upsert={STOCK: stock(spark, b=20, d=None)})
    assert_same_rows(
        TableStore(spark, tmp_path).read(STOCK), [("a", 10), ("b", 20), ("c", 3)]
    )


def test_change_sets_are_compacted_into_snapshot(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    expected = {}
    for i in range(COMPACTION_CHANGE_SETS + 2):
        updates = {f"item{i}": i, "shared": i}
        store.commit(upsert={STOCK: stock(spark, **updates)})
        expected |= updates
    assert_same_rows(store.read(STOCK), expected.items())
    assert len(store.superseded_folders(STOCK)) > COMPACTION_CHANGE_SETS


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit(
        replace={STOCK: spark.range(200_000).selectExpr("string(id) item", "id amount")}
    )
    for i in range(COMPACTION_CHANGE_SETS):
        store.commit(upsert={STOCK: stock(spark, shared=i)})
    assert store.superseded_folders(STOCK) == []


def test_appends_are_compacted_to_limit_directory_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymill.sinks.store._MOST_FOLDERS", 2)
    store = TableStore(spark, tmp_path)
    for i in range(4):
        store.commit(append={LOG: spark.range(i, i + 1)})
    assert_same_rows(store.read(LOG), spark.range(4))
    assert len(store.superseded_folders(LOG)) == 3


def test_appended_rows_are_rewritten_at_most_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallymill.sinks.store._MOST_FOLDERS", 2)
    store = TableStore(spark, tmp_path)
    for i in range(9):
        store.commit(append={LOG: spark.range(i, i + 1, numPartitions=1)})
    assert_same_rows(TableStore(spark, tmp_path).read(LOG), spark.range(9))
    assert spark.read.parquet(f"{tmp_path}/*/log.*").count() == 2 * 9


def find_shuffled_scans(node, below_exchange=False):
    """Yield the root paths of Parquet scans below an Exchange node in a physical plan."""
    below_exchange = below_exchange or "Exchange" in node.nodeName()
    if node.nodeName().startswith("Scan parquet") and below_exchange:
        yield node.relation().location().rootPaths().toString()
    for i in range(node.children().size()):
        yield from find_shuffled_scans(node.children().apply(i), below_exchange)


def test_batch_lookup_does_not_shuffle_large_table(spark, tmp_path, as_if_large):
    store = TableStore(spark, tmp_path / "it's here")
    store.commit(
        upsert={STOCK: spark.range(20_000).selectExpr("string(id) item", "id amount")}
    )
    store.commit(upsert={STOCK: stock(spark, **{"1": None, "2": -2, "new": 0})})
    batch_df = materialize(
        stock(spark, **dict.fromkeys(["1", "2", "3", "new", "unknown"], 0))
    )
    assert_same_rows(store.matching(STOCK, batch_df), [("2", -2), ("3", 3), ("new", 0)])
    assert store.read(STOCK).count() == 20_000 and not spark.catalog.listTables()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (store.matching(STOCK, batch_df), store.read(STOCK)):
            shuffled_paths = " ".join(
                find_shuffled_scans(df._jdf.queryExecution().executedPlan())
            )
            assert (
                "stock.changes" in shuffled_paths
                and "0000000000-" not in shuffled_paths
            )


@pytest.mark.parametrize(("size", "broadcast"), [(100, True), (400_000, False)])
def test_key_broadcast_depends_on_uncompressed_size(spark, tmp_path, size, broadcast):
    grid = Table("grid", "x bigint, y bigint, amount bigint", keys=("x", "y"))
    cells_df = materialize(
        spark.range(size).selectExpr("id div 32 x", "id % 32 y", "1L amount")
    )
    store = TableStore(spark, tmp_path)
    store.commit(upsert={grid: cells_df})
    doubled_df = build_additive_upserts(store, grid, cells_df)
    store.commit(upsert={grid: doubled_df})
    for df in (doubled_df, store.matching(grid, cells_df), store.read(grid)):
        assert ("BroadcastExchange" in physical_plan(df)) == broadcast
        assert_same_rows(df.groupBy("amount").count(), [(2, size)])


def test_interrupted_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit(upsert={STOCK: stock(spark, a=1)}, append={LOG: spark.range(1)})
    commit_kwargs = {
        "upsert": {STOCK: stock(spark, a=2)},
        "append": {LOG: spark.range(1, 2)},
    }
    with stopping_at_commit():
        store.commit(**commit_kwargs)
    assert_same_rows(store.read(STOCK), [("a", 1)])
    assert_same_rows(store.read(LOG), [(0,)])
    store.commit(**commit_kwargs)
    assert_same_rows(store.read(STOCK), [("a", 2)])
    assert_same_rows(store.read(LOG), [(0,), (1,)])


def test_commit_fails_if_concurrent_writer_commits_first(spark, tmp_path, monkeypatch):
    def write_after_concurrent_commit(session, *writes):
        monkeypatch.undo()
        TableStore(spark, tmp_path).commit(append={LOG: spark.range(1)})
        return run_together(session, *writes)

    monkeypatch.setattr(
        "tallymill.sinks.store.run_together", write_after_concurrent_commit
    )
    store = TableStore(spark, tmp_path)
    with pytest.raises(RuntimeError, match="another writer"):
        store.commit(append={LOG: spark.range(5)})
    assert_same_rows(store.read(LOG), [(0,)])


def test_only_one_writer_wins_commit_marker_race(spark, tmp_path, monkeypatch):
    def create_marker_after_concurrent_commit(*args):
        monkeypatch.undo()
        TableStore(spark, tmp_path).commit(append={LOG: spark.range(3)})
        files.create_marker(*args)

    monkeypatch.setattr(files, "create_marker", create_marker_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another writer"):
        TableStore(spark, tmp_path).commit(append={LOG: spark.range(3)})
    assert_same_rows(TableStore(spark, tmp_path).read(LOG), spark.range(3))


def test_commit_versions_must_strictly_increase(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.commit(replace={LOG: spark.range(1)}, version=4)
    with pytest.raises(ValueError):
        store.commit(replace={LOG: spark.range(2)}, version=4)


def test_opening_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore.existing(spark, tmp_path)


def test_is_new_raises_on_legacy_store_layout(spark, tmp_path):
    files.create_marker(spark, f"{tmp_path}/_commits/0000000000-3fa9c1d2", "")
    with pytest.raises(RuntimeError, match="layout"):
        TableStore(spark, tmp_path).is_new()
