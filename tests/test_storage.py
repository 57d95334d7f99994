"""Tests for atomic table operations and the chunk store."""

import shutil

import pytest

from findling import schemas
from findling.session import ensure_checkpoint_folder, create_work_folder
from findling.sources.tables import table_path
from findling.storage.folder import Folder
from findling.storage.store import CHUNKS, ChunkStore
from findling.storage.warehouse import ConcurrentWriteError, Table, Warehouse
from tests.helpers import collect_column, frame, collect_rows, settings_of

NUMBERS = Table("numbers", "id bigint, note string", key=("id",))
OTHERS = Table("others", "id bigint", key=("id",))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house ä"))


def ids(df):
    return sorted(collect_column(df, "id"))


def test_work_folders_are_unique_and_under_checkpoint_folder(spark):
    assert ensure_checkpoint_folder(spark).removeprefix("file:") in create_work_folder(
        spark
    )
    assert create_work_folder(spark) != create_work_folder(spark)


def test_failed_transaction_rolls_back(spark, warehouse):
    warehouse.append(NUMBERS, spark.range(2))
    with pytest.raises(KeyboardInterrupt), warehouse.transaction():
        warehouse.remove(NUMBERS, spark.range(1))
        warehouse.append(OTHERS, spark.range(5))
        assert ids(warehouse.read(NUMBERS)) == [1]
        raise KeyboardInterrupt
    assert (ids(warehouse.read(NUMBERS)), ids(warehouse.read(OTHERS))) == ([0, 1], [])
    tables = [batch.split("/")[-2] for batch in warehouse.obsolete_batches()]
    assert sorted(tables) == ["numbers_removed_by_id", "others"]


def test_concurrent_write_fails_second_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction():
        warehouse.set_note("winner", "slow")
        Warehouse(spark, warehouse.path).set_note("winner", "quick")
    assert warehouse.note("winner") == "quick"


@pytest.mark.parametrize("broadcast_bytes", ["1000", "50"])
def test_delete_does_not_affect_later_writes_or_earlier_snapshots(
    spark, warehouse, broadcast_bytes
):
    with settings_of(spark, {"spark.findling.broadcastBytes": broadcast_bytes}):
        before = warehouse.append(NUMBERS, spark.range(4)).frame
        warehouse.remove(NUMBERS, spark.range(1))
        warehouse.upsert(
            NUMBERS, spark.range(0, 3, 2).selectExpr("id", "'new' AS note")
        )
        warehouse.append_new(
            NUMBERS, spark.range(2, 5).selectExpr("id", "'late' AS note")
        )
        after = dict(warehouse.read(NUMBERS).collect())
    assert after == {0: "new", 1: None, 2: "new", 3: None, 4: "late"}
    assert ids(before) == [0, 1, 2, 3]
    assert warehouse.has_files(NUMBERS.removals(["id"])) == (broadcast_bytes == "1000")

    warehouse.compact(NUMBERS)
    assert dict(warehouse.read(NUMBERS).collect()) == after
    assert len(warehouse.read(NUMBERS).inputFiles()) == 1


def test_repeated_commits_trigger_batch_compaction(spark, warehouse):
    for i in range(23):
        with warehouse.transaction():
            warehouse.remove(NUMBERS, spark.sql(f"SELECT {i % 15}L AS id"))
            warehouse.append(NUMBERS, spark.sql(f"SELECT {i % 15}L AS id, {i} AS note"))
    df = warehouse.read(NUMBERS)
    assert sorted(df.collect()) == sorted((n % 15, str(n)) for n in range(8, 23))
    assert len(df.inputFiles()) < 15


def test_latest_manifest_lookup_needs_few_existence_checks(
    spark, warehouse, monkeypatch
):
    for i in range(300):
        warehouse.set_note("count", i)
    checked_names, original_holds = [], Folder.holds
    monkeypatch.setattr(
        Folder,
        "holds",
        lambda self, name: checked_names.append(name) or original_holds(self, name),
    )
    reader = Warehouse(spark, warehouse.path)
    assert reader.note("count") == 299 and len(checked_names) < 30
    checked_names.clear()
    assert reader.note("count") == 299 and len(checked_names) == 1


def test_copied_warehouse_reads_from_new_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "here")).append(NUMBERS, spark.range(2))
    copy = Warehouse(spark, str(shutil.copytree(tmp_path / "here", tmp_path / "there")))
    assert ids(copy.read(NUMBERS)) == [0, 1]
    assert all("/there/" in file for file in copy.read(NUMBERS).inputFiles())


def test_new_store_is_empty_with_expected_schema(spark, tmp_path):
    store = ChunkStore(spark, str(tmp_path))
    assert not store.exists() and store.create().exists()
    assert store.chunks().dtypes == frame(spark, CHUNKS.schema, []).dtypes
    assert store.chunks().count() == 0


def test_loading_keeps_ids_and_hashes_unique(spark, store):
    def load(*pairs):
        rows = [
            {"id": id_, "content": text, "content_hash": text} for id_, text in pairs
        ]
        return store.load(frame(spark, schemas.DOCUMENT_CHUNKS, rows)).rows

    assert load((2, "a"), (1, "a"), (3, "b")) == 2
    assert load((1, "c"), (4, "b"), (5, "d")) == 1
    with pytest.raises(ValueError, match="id of its own"):
        load((6, "e"), (6, "f"))
    assert dict(store.chunks().select("id", "content").collect()) == {
        1: "a",
        3: "b",
        5: "d",
    }
    assert store.next_id() == 6


def test_deleted_chunk_is_reindexed_on_reload(spark, store):
    chunks = spark.sql("SELECT 7L AS id, 'Tor' AS content, 'hash' AS content_hash")
    store.postings.build(store.load(chunks).frame)
    store.delete(chunks.select("id"))
    assert ids(store.postings.postings()) == []
    store.load(chunks)
    assert ids(store.postings.postings()) == [7]


def test_compaction_preserves_rows_and_drops_references_to_adopted_files(
    spark, store, odd_dir
):
    store.adopt(table_path(odd_dir, "document_chunks"))
    store.delete(spark.sql("SELECT 'pending/1.md' AS source_path"))
    before = store.chunks().orderBy("id")
    store.compact()
    assert repr(collect_rows(store.chunks().orderBy("id"))) == repr(
        collect_rows(before)
    )
    assert all("/store/chunks/" in file for file in store.chunks().inputFiles())
    with pytest.raises(ValueError, match="empty store"):
        store.adopt(table_path(odd_dir, "document_chunks"))
