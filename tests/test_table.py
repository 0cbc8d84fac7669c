"""Tests for table storage: atomic writes, read isolation and file cleanup."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import list_data_files, failing, local_path, collect_sorted_tuples
from vaultloom.operators.merge import compute_change_set, compute_inserts
from vaultloom.sources import scratch
from vaultloom.sources.filesystem import Folder
from vaultloom.sources.table import PartitionLayout, Table

UNCHANGED_ITEMS = {f"steady{n}": n for n in range(12)}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "stock"), PartitionLayout(part="left(item, 1)"))


@pytest.fixture
def stock(spark):
    return lambda **counts: spark.createDataFrame(
        list(counts.items()), "item string, n int"
    ).coalesce(2)


def merge_snapshot(table: Table, snapshot_df) -> None:
    table.merge(
        compute_change_set(snapshot_df, table.read_if_exists(), ["item"]), ["item"]
    )


def test_merge_rewrites_only_changed_partitions(table, stock, at_any_size):
    merge_snapshot(table, stock(**UNCHANGED_ITEMS, changed=1, constant=1, dropped=1))
    before = table.contents
    merge_snapshot(table, stock(**UNCHANGED_ITEMS, changed=None, constant=1, added=1))
    assert dict(collect_sorted_tuples(table.read())) == {
        **UNCHANGED_ITEMS,
        "changed": None,
        "constant": 1,
        "added": 1,
    }
    assert before.folders.keys() & table.contents.folders.keys() == set(
        before.folders_of("s".__eq__)
    )
    assert dict(collect_sorted_tuples(table.read_previous())) == {
        **UNCHANGED_ITEMS,
        "changed": 1,
        "constant": 1,
        "dropped": 1,
    }


def test_skips_write_without_new_rows(table, stock):
    table.append(stock(a=1))
    files = list_data_files(table.path)
    table.append(compute_inserts(stock(a=2), table.read(), ["item"]))
    merge_snapshot(table, stock(a=1))
    assert (table.contents.number, list_data_files(table.path)) == (0, files)


def test_empty_table_preserves_schema(table, stock):
    table.append(stock())
    assert (table.exists, table.read().dtypes, collect_sorted_tuples(table.read())) == (
        True,
        stock().dtypes,
        [],
    )


def test_new_columns_are_null_in_older_rows(table, stock):
    table.append(stock(a=1))
    table.append(stock(b=2).withColumn("shelf", F.lit("top")).drop("n"))
    assert collect_sorted_tuples(table.read()) == [("a", 1, None), ("b", None, "top")]
    assert table.read_previous().columns == ["item", "n"]


def test_column_type_change_requires_overwrite(table, stock):
    table.append(stock(a=1))
    retyped_df = stock(a=1).withColumn("n", F.lit("one"))
    with pytest.raises(TypeError, match="other types in: n"):
        table.append(retyped_df)
    table.overwrite(retyped_df)
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(table.read_previous()),
    ) == ([("a", "one")], [("a", 1)])


@pytest.mark.parametrize(
    "write",
    [
        lambda table: table.append(failing(table.read())),
        lambda table: table.overwrite(failing(table.read())),
        lambda table: table.rewrite(failing, compact=True),
    ],
    ids=["append", "overwrite", "rewrite"],
)
def test_failed_write_leaves_table_unchanged(spark, table, stock, write):
    table.append(stock(a=1))
    with pytest.raises(PySparkException, match="a task was lost"):
        write(table)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(Table(spark, table.path).read())
        == [("a", 1)]
    )


def test_staged_rows_are_invisible_until_commit(spark, table, stock):
    table.append(stock(a=1))
    reader = Table(spark, table.path)
    staged = table.write(stock(b=2))
    assert (collect_sorted_tuples(table.rows_of(staged)), reader.read().count()) == (
        [("b", 2)],
        1,
    )
    table.switch(staged)
    assert reader.read().count() == 2


def test_overwrite_rejects_non_table_path_and_preserves_files(table, stock):
    stock(a=1).write.parquet(table.path)
    files = list_data_files(table.path)
    with pytest.raises(FileExistsError, match="not a table"):
        table.overwrite(stock(b=1))
    assert list_data_files(table.path) == files


def test_purge_deletes_stale_folders_from_current_run_and_reports_others(
    spark, table, stock
):
    table.overwrite(stock(a=1))
    initial_files = list_data_files(table.path)
    next_run_table = Table(spark, table.path)
    next_run_table.overwrite(stock(a=2, b=2))
    merge_snapshot(next_run_table, stock(a=3, b=2))
    [retained_folder] = next_run_table.purge()
    assert (
        list_data_files(retained_folder) == initial_files
        and len(list_data_files(table.path)) == 3
    )
    assert collect_sorted_tuples(table.read()) == [("a", 3), ("b", 2)]
    with pytest.raises(LookupError):
        table.read_previous()


def test_replace_file_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri()
    )
    folder = Folder(spark, "viewfs://mounted/data/notes")
    for content in (b"first", b"second"):
        folder.replace_file("note", content)
    assert (folder.names(), folder.read_text("note")) == (["note"], "second")


def test_scratch_files_use_shared_folder_and_are_cleaned_up(spark):
    shared_folder = local_path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    with scratch.stashed(spark.range(3)) as df:
        files = [local_path(file) for file in df.inputFiles()]
        assert df.count() == 3 and all(
            file.is_relative_to(shared_folder) for file in files
        )
    assert shared_folder.exists() and not any(file.exists() for file in files)


def test_replacing_checkpoint_deletes_previous_files(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df, _ = checkpointer.add(spark.range(3))
    files = [local_path(file) for file in first_df.inputFiles()]
    second_df, n_even = checkpointer.replace(
        first_df.selectExpr("id + 1 AS id"), F.expr("id % 2 = 0")
    )
    assert (second_df.count(), n_even) == (3, 1) and not any(
        file.exists() for file in files
    )


def test_scratch_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda spark: False)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark)
