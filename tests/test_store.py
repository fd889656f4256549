from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from branchtally.operators.merge import (
    LayeredTable,
    append_unique,
    latest_wins,
    merge_newer,
    upsert,
)
from branchtally.sources.filesystem import HadoopFolder
from branchtally.sources.scratch import scratch_scope, get_checkpoint_dir, stash
from branchtally.sources.store import TableStore
from tests.tables import (
    FIRST_LOAD,
    SECOND_LOAD,
    THIRD_LOAD,
    create_df,
    collect_sorted_rows,
    utc,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id long, value string", rows).coalesce(1)


def list_data_files(store: TableStore) -> set[Path]:
    return set(Path(store.folder.location.removeprefix("file:")).rglob("*.parquet"))


def test_transaction_commits_multiple_tables_atomically(spark, store, pairs):
    reader = TableStore(spark, store.folder.location)
    with store.transaction() as txn:
        txn.replace("a", pairs((1, "x")))
        txn.append("b", pairs((2, None)))
        assert "a" not in reader
    assert (
        collect_sorted_rows(reader.read("a")),
        collect_sorted_rows(reader.read("b")),
    ) == ([(1, "x")], [(2, None)])


def test_interrupted_transaction_rolls_back(store, pairs):
    with store.transaction() as txn:
        txn.replace("a", pairs((1, "x")))
    files_before = list_data_files(store)
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        upsert(txn, "a", pairs((1, "y")), ["id"])
        txn.notes["mark"] = 1
        raise KeyboardInterrupt
    assert collect_sorted_rows(store.read("a")) == [(1, "x")]
    assert list_data_files(store) == files_before and not store.state().notes


def test_reader_snapshot_is_isolated_from_later_commits(store, pairs):
    with store.transaction() as txn:
        snapshot_df = txn.replace("a", pairs((1, "old")))
    with store.transaction() as txn:
        txn.replace("a", pairs((1, "new")))
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]


def test_concurrent_write_conflict_rejects_second_commit(spark, store, pairs):
    with pytest.raises(
        RuntimeError, match="another writer"
    ), store.transaction() as slow_txn:
        slow_txn.replace("a", pairs((1, "slow")))
        with TableStore(spark, store.folder.location).transaction() as fast_txn:
            fast_txn.replace("a", pairs((1, "fast")))
    assert collect_sorted_rows(store.read("a")) == [(1, "fast")]


def test_new_reader_sees_latest_commit(spark, store):
    for commit_number in range(1, 20):
        with store.transaction() as txn:
            txn.notes["number"] = commit_number
        assert TableStore(spark, store.folder.location).state().notes == {
            "number": commit_number
        }


def test_append_rejects_schema_mismatch(store, pairs):
    with pytest.raises(ValueError, match="holds struct"), store.transaction() as txn:
        txn.append("a", pairs((1, "x")))
        txn.append("a", pairs((2, "y")).withColumn("id", col("id").cast("string")))


def test_upsert_overwrites_with_nulls_and_rewrites_only_touched_files(store, pairs):
    with store.transaction() as txn:
        untouched_files = txn.append("a", pairs((1, "x"), (9, "x"))).inputFiles()
        touched_files = txn.append("a", pairs((2, "x"), (3, "x"))).inputFiles()
    with store.transaction() as txn:
        upsert(txn, "a", pairs((2, None), (4, "y")), ["id"])
    df = store.read("a")
    assert collect_sorted_rows(df) == [
        (1, "x"),
        (2, None),
        (3, "x"),
        (4, "y"),
        (9, "x"),
    ]
    assert set(untouched_files) <= set(df.inputFiles()) and set(
        touched_files
    ).isdisjoint(df.inputFiles())


def test_upsert_preserves_untouched_files_in_same_directory(spark, store, pairs):
    with store.transaction() as txn:
        files_before = txn.replace(
            "a", spark.range(0, 3, 1, 3).withColumn("value", lit("x"))
        ).inputFiles()
        upsert(txn, "a", pairs((1, "y")), ["id"])
        upsert(txn, "a", pairs((2, "z")), ["id"])
    assert collect_sorted_rows(store.read("a")) == [(0, "x"), (1, "y"), (2, "z")]
    assert len(set(files_before) & set(store.read("a").inputFiles())) == 1


def test_adopt_and_upsert_reject_partitioned_tables(store, pairs):
    df = pairs((1, "x"))
    with store.transaction() as txn:
        txn.replace("a", df, partition_by=["value"])
        with pytest.raises(ValueError, match="partitioned"):
            txn.adopt("b", txn.paths("a"), df.schema)
        with pytest.raises(ValueError, match="partitioned"):
            upsert(txn, "a", df, ["id"])


def test_latest_wins_handles_out_of_order_updates(store, pairs):
    with store.transaction() as txn:
        for value in (None, "c", "b"):
            upsert(txn, "a", pairs((1, value)), ["id"], latest_wins("value"))
    assert collect_sorted_rows(store.read("a")) == [(1, "c")]


def test_layered_table_preserves_base_files_until_compaction(spark, store, pairs):
    table = LayeredTable("a", keys=("id",))
    with store.transaction() as txn:
        table.add(txn, spark.range(0, 3200, 1, 32).withColumn("value", lit("z")))
        base_files = set(txn.read("a").inputFiles())
        for value in ("y", None):
            table.add(txn, pairs(*((row_id, value) for row_id in range(16, 3216, 16))))
    expected = [
        (row_id, None if row_id and row_id % 16 == 0 else "z") for row_id in range(3201)
    ]
    assert (
        len(base_files) == 32
        and set(store.read("a").inputFiles()) == base_files
        and len(list_data_files(store)) == 34
    )
    assert collect_sorted_rows(table.read(store.state())) == expected
    with store.transaction() as txn:
        table.fold(txn)
    assert (
        store.state().names() == ["a"]
        and collect_sorted_rows(table.read(store.state())) == expected
    )


def test_replace_where_keeps_rows_when_predicate_is_null(store, pairs):
    with store.transaction() as txn:
        txn.replace("a", pairs((1, "x"), (2, None), (3, "y")))
        txn.replace_where("a", col("value") == "x", pairs((4, "x")))
    assert collect_sorted_rows(store.read("a")) == [(2, None), (3, "y"), (4, "x")]


def test_compaction_merges_small_files(store, pairs):
    with store.transaction() as txn:
        for row_id in range(3):
            txn.append("a", pairs((row_id, "x")))
        txn.compact("a", ["id"])
    assert len(store.read("a").inputFiles()) == 1
    assert collect_sorted_rows(store.read("a"), "id") == [(0,), (1,), (2,)]


def test_merge_newer_loads_only_rows_strictly_after_high_water_mark(spark, store):
    def merge_and_get_ids(rows, **options):
        with store.transaction() as txn:
            merge_newer(
                txn,
                "a",
                create_df(spark, "id long, at timestamp", rows),
                ["id"],
                "at",
                **options
            )
        return [row[0] for row in collect_sorted_rows(store.read("a"))]

    assert merge_and_get_ids([]) == []
    assert merge_and_get_ids([(0, utc("1970-01-01")), (1, SECOND_LOAD)]) == [1]
    assert merge_and_get_ids([(2, FIRST_LOAD), (3, SECOND_LOAD), (4, THIRD_LOAD)]) == [
        1,
        4,
    ]
    assert merge_and_get_ids([(2, FIRST_LOAD)], full_refresh=True) == [2]


def test_append_unique_rejects_entire_batch_on_duplicate_keys(store, pairs):
    def try_append(*ids):
        with store.transaction() as txn:
            result = append_unique(
                txn, "a", pairs(*((row_id, "x") for row_id in ids)), "id"
            )
        return result.offered_rows, result.clashing_ids, store.read("a").count()

    assert try_append(1, 2) == (2, 0, 2)
    assert try_append(2, 2, 3, 3, 4) == (5, 2, 2)
    assert try_append() == (0, 0, 2)
    assert try_append(3) == (1, 0, 3)


def test_folder_discards_only_paths_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(KeyError):
        HadoopFolder(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_stash_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark, pairs):
    with scratch_scope(spark):
        file = Path(stash(pairs((1, "x"))).inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_checkpoint_dir(make_fake_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))
