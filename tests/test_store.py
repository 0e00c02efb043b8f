from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot.sources.scratch import Scratch
from earshot.sources.store import TableStore
from tests.helpers import rows, table, values


def make_numbers_df(*numbers: int):
    return table("n int", *[(n,) for n in numbers])


def test_transaction_commits_tables_atomically(store):
    with store.change() as txn:
        txn.replace("one", make_numbers_df(1))
        txn.replace("two", make_numbers_df(2))
        assert values(txn.read("one"), "n") == [1]
        assert store.snapshot().table_names == []
    assert store.snapshot().table_names == ["one", "two"]


def test_failed_transaction_rolls_back_and_removes_its_files(store):
    store.save("one", make_numbers_df(1))
    files_before = sorted(Path(store.root.path).rglob("*.parquet"))
    with pytest.raises(RuntimeError), store.change() as txn:
        txn.replace("one", make_numbers_df(2))
        raise RuntimeError("stopped")
    assert values(store.read("one"), "n") == [1]
    assert sorted(Path(store.root.path).rglob("*.parquet")) == files_before


def test_uncommitted_files_from_killed_writer_are_ignored(store):
    store.save("one", make_numbers_df(1))
    with pytest.raises(KeyboardInterrupt), store.change() as txn:
        txn.append("one", make_numbers_df(2))
        raise KeyboardInterrupt
    with store.change() as txn:
        txn.append("one", make_numbers_df(3))
    assert values(store.read("one"), "n") == [1, 3]


def test_readers_have_snapshot_isolation(store):
    snapshot_df = store.save("one", make_numbers_df(1))
    store.save("one", make_numbers_df(2))
    assert (values(snapshot_df, "n"), values(store.read("one"), "n")) == ([1], [2])


def test_latest_manifest_is_found_after_old_manifests_expire(store):
    for version in range(1, 11):
        with store.change():
            pass
        assert store.snapshot().version == version
    for manifest_path in sorted(Path(store.root / "published").glob("*.json"))[:5]:
        manifest_path.unlink()
    assert store.snapshot().version == 10


def test_append_resolves_columns_by_name_and_validates_types(store):
    store.save("pairs", table("a int, b string", (1, "x")))
    with store.change() as txn:
        metrics = txn.append(
            "pairs", table("b string, a int", ("y", 2)), highest=F.max("a")
        )
        txn.append("pairs", table("b string, a int"))
        with pytest.raises(ValueError, match="columns and types"):
            txn.append("pairs", table("a string, b string", ("3", "z")))
    assert metrics == {"rows_written": 1, "highest": 2}
    assert rows(store.read("pairs")) == [(1, "x"), (2, "y")]
    assert rows(txn.added("pairs")) == [(2, "y")]
    assert len(store.snapshot().saves("pairs")) == 2


def test_compaction_runs_only_on_fragmented_tables(store, monkeypatch):
    monkeypatch.setattr("earshot.sources.store._MAX_SAVES", 2)
    dir_counts = []
    for n in range(3):
        with store.change() as txn:
            txn.append("one", make_numbers_df(n))
            txn.compact("one")
        dir_counts.append(len(txn.saves("one")))
    assert (dir_counts, values(store.read("one"), "n")) == ([1, 2, 1], [0, 1, 2])


def test_compaction_does_not_rewrite_large_old_directory(store, monkeypatch):
    monkeypatch.setattr("earshot.sources.store._MAX_SAVES", 2)
    store.save("one", make_numbers_df(*range(100)))
    (large_dir,) = store.snapshot().saves("one")
    with store.change() as txn:
        for n in (100, 101):
            txn.append("one", make_numbers_df(n))
        txn.compact("one")
    assert len(txn.saves("one")) == 2 and txn.saves("one")[0] == large_dir
    assert store.snapshot().row_count("one") == store.read("one").count() == 102


def test_superseded_folders_exclude_current_and_uncommitted_data(store):
    first_file = store.save("one", make_numbers_df(1)).inputFiles()[0]
    with store.change() as txn:
        txn.replace("one", make_numbers_df(2))
        txn.new_location("export")
    with store.change() as txn:
        txn.append("one", make_numbers_df(3))
        (superseded_dir,) = store.superseded_folders()
    assert Path(urlsplit(first_file).path).parent == Path(urlsplit(superseded_dir).path)


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.change() as txn:
        txn.replace("one", make_numbers_df(1))
        TableStore(spark, store.root.path).save("one", make_numbers_df(2))
    assert values(store.read("one"), "n") == [2]


def test_reading_missing_table_raises_without_default_schema(store):
    assert store.read("absent", {"n": "int"}).dtypes == [("n", "int")]
    with pytest.raises(KeyError, match="absent"):
        store.read("absent")


def test_sql_binds_parameters_as_literals_and_allows_empty_results(store):
    store.save("words", table("word string", ("rock",), ("it's",)))
    statement = "SELECT word FROM words WHERE word = :word"
    assert values(store.sql(statement, {"word": "it's"}), "word") == ["it's"]
    assert values(store.sql(statement, {"word": "' OR ''='"}), "word") == []


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with Scratch(spark) as scratch:
        scratch_file = Path(
            urlsplit(scratch.keep(make_numbers_df(1)).inputFiles()[0]).path
        )
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert scratch_file.is_relative_to(urlsplit(checkpoint_dir).path)
    assert not scratch_file.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_tables_use_zstd_compression(store):
    (file_uri,) = store.save("numbers", make_numbers_df(1).coalesce(1)).inputFiles()
    assert (
        pq.read_metadata(urlsplit(file_uri).path).row_group(0).column(0).compression
        == "ZSTD"
    )
