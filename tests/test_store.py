"""Tests for atomic commits, upserts, compaction and versioning in ``TableStore``."""

import pytest

from boardwright.sources import store as store_module
from boardwright.sources.store import TableStore
from tests.compare import assert_same_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def test_failed_transaction_rolls_back(spark, output, pairs):
    store = TableStore(spark, output)
    store.save("first", pairs(("a", 1)))
    with pytest.raises(InterruptedError), store.transaction(step=2) as txn:
        txn.replace("first", pairs(("a", 2)))
        txn.append("second", pairs(("b", 2)))
        raise InterruptedError
    for reader in (store, TableStore(spark, output)):
        assert_same_rows(reader.read("first"), [("a", 1)])
        assert "second" not in reader and reader.progress == {}


def test_commit_from_stale_snapshot_is_rejected(spark, output, pairs):
    stale_store = TableStore(spark, output)
    current_store = TableStore(spark, output)
    current_store.save("table", pairs(("fast", 1)))
    with pytest.raises(FileExistsError):
        stale_store.save("table", pairs(("slow", 1)))
    assert_same_rows(TableStore(spark, output).read("table"), [("fast", 1)])


def test_reopened_store_loads_latest_commit(spark, output):
    for version in range(1, 12):
        with TableStore(spark, output).transaction(step=version):
            pass
        reopened = TableStore(spark, output)
        assert (reopened.version, reopened.progress) == (version, {"step": version})


def test_upsert_replaces_and_deletes_by_key_including_null_keys(spark, output, pairs):
    store = TableStore(spark, output)
    store.save("table", pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    with store.transaction() as txn:
        deleted_df = pairs(("b", 0), ("c", 0))
        txn.upsert(
            "table", pairs((None, 2), ("c", 2), ("d", 2)), ["key"], deleted=deleted_df
        )
        txn.upsert("table", pairs((None, None)), ["key"], deleted=pairs(("d", 0)))
    assert_same_rows(
        TableStore(spark, output).read("table"), [("a", 1), ("c", 2), (None, None)]
    )


def test_many_small_writes_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = TableStore(spark, output)
    for step in range(6):
        batch_df = spark.sql(f"SELECT {step % 2} AS key, {step} AS value")
        with store.transaction() as txn:
            txn.append("log", batch_df)
            txn.upsert("latest", batch_df, ["key"])
    assert_same_rows(store.read("log"), [(step % 2, step) for step in range(6)])
    assert_same_rows(store.read("latest"), [(0, 4), (1, 5)])
    for table in ("log", "latest"):
        assert (
            len({file.rpartition("/")[0] for file in store.read(table).inputFiles()})
            <= 3
        )


def test_append_compaction_does_not_rewrite_base_files(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = TableStore(spark, output)
    base_files = set(store.save("log", spark.range(100)).inputFiles())
    for row_id in range(100, 103):
        with store.transaction() as txn:
            txn.append("log", spark.range(row_id, row_id + 1))
    assert base_files < set(store.read("log").inputFiles())
    assert_same_rows(store.read("log"), [(row_id,) for row_id in range(103)])


def test_earlier_version_is_read_only(spark, output, pairs):
    for value in (1, 2):
        TableStore(spark, output).save("table", pairs(("a", value)))
    earlier = TableStore(spark, output, version=1)
    latest = TableStore(spark, output)
    assert_same_rows(earlier.read("table"), [("a", 1)])
    assert_same_rows(spark.read.parquet(*latest.folders_in_use()), [("a", 2)])
    with pytest.raises(FileExistsError):
        earlier.save("table", pairs(("a", 3)))
