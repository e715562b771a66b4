from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from placard.runtime.scratch import (
    LOCAL_SCRATCH_VARIABLE,
    delete_materialized,
    materialize,
    get_scratch_root,
    staged,
)
from placard.sources.warehouse import KeyedTable, Warehouse
from tests.support.compare import assert_rows_equal
from tests.support.rows import make_df

NAME_VALUE_SCHEMA = "name string, value int"


def test_replace_overwrites_all_rows(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(table.read().filter("id > 0"))
    assert_rows_equal(table.read(), [(1,), (2,)])
    assert snapshot_df.count() == 3


def test_repeated_replace_retains_three_versions(spark, warehouse):
    for row_count in range(10):
        warehouse.table("numbers").replace(spark.range(row_count))
        for name, split in warehouse.write_split(
            spark.range(row_count), lit("a"), {"a": ["id"], "b": ["id"]}
        ).items():
            warehouse.table(name).replace(split)
    assert [warehouse.read(name).count() for name in ("numbers", "a", "b")] == [9, 9, 0]
    assert len(list(Path(warehouse.root).rglob("_SUCCESS"))) == 3 + 3


def test_unrelated_file_in_commit_log_is_ignored(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(3))
    Path(warehouse.path("numbers/commits/notes.txt")).touch()
    assert (table.version(), table.append(spark.range(2)).read().count()) == (1, 5)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(3), progress="first")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()),
            progress="second",
        )
    assert (table.read().count(), table.progress()) == (3, "first")


def test_moved_warehouse_preserves_rows_and_progress(spark, warehouse, tmp_path):
    warehouse.table("numbers").append(spark.range(1), progress=0).append(
        spark.range(2), progress=1
    )
    table = Warehouse(spark, Path(warehouse.root).rename(tmp_path / "elsewhere")).table(
        "numbers"
    )
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])
    assert table.progress() == 1


def test_reading_unwritten_table_requires_schema(warehouse):
    assert warehouse.table("pairs", NAME_VALUE_SCHEMA).read().dtypes == [
        ("name", "string"),
        ("value", "int"),
    ]
    with pytest.raises(FileNotFoundError, match="pairs"):
        warehouse.read("pairs")


def test_write_split_allows_empty_split(spark, warehouse):
    df = make_df(spark, [("a", 1)], NAME_VALUE_SCHEMA)
    splits = warehouse.write_split(
        df, lit("full"), {"full": ["value"], "bare": ["name"]}
    )
    assert_rows_equal(warehouse.scan(splits["full"]), [(1,)])
    assert_rows_equal(warehouse.scan(splits["bare"]), [])


@pytest.mark.parametrize(("max_pending", "folders"), [(16, 4), (1, 2)])
def test_upserts_insert_update_and_delete(spark, warehouse, max_pending, folders):
    table = KeyedTable(warehouse, "pairs", NAME_VALUE_SCHEMA, ["name"], max_pending)
    change_batches = [
        [
            ("kept", 1, False),
            ("updated", 1, False),
            ("gone", 1, False),
            (None, 1, False),
        ],
        [("updated", 2, False), ("back", 2, False)],
        [("gone", None, True), ("back", None, True), (None, 3, False)],
        [("back", 4, False)],
    ]
    for batch_id, rows in enumerate(change_batches):
        table.upsert(
            make_df(spark, rows, f"{NAME_VALUE_SCHEMA}, deleted boolean"),
            progress=batch_id,
        )
    assert_rows_equal(
        table.read(), [("kept", 1), ("updated", 2), (None, 3), ("back", 4)]
    )
    assert (table.progress(), len(warehouse.table("pairs").folders())) == (3, folders)


def test_upserts_of_one_key_rewrite_only_its_bucket(spark, warehouse):
    table = KeyedTable(
        warehouse, "pairs", NAME_VALUE_SCHEMA, ["name"], max_pending=1, bucket_by="name"
    )
    table.upsert(make_df(spark, [(str(i), 0) for i in range(200)], NAME_VALUE_SCHEMA))
    initial_files = set(table.read().inputFiles())
    for value in (1, 2, 3):
        table.upsert(make_df(spark, [("7", value)], NAME_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(str(i), 3 * (i == 7)) for i in range(200)])
    assert (
        len(initial_files),
        len(initial_files - set(table.read().inputFiles())),
    ) == (warehouse.buckets, 1)


def test_staged_cleanup_deletes_its_files_and_keeps_materialized_data(spark):
    materialized_df = materialize(spark.range(2))
    with staged(spark.range(3), spark) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 2


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_scratch_root_uses_only_shared_storage(monkeypatch):
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, "/local/disk")
    defaults = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert (
        get_scratch_root(
            make_fake_cluster_session(
                defaults | {"spark.checkpoint.dir": "hdfs:///shared/"}
            )
        )
        == "hdfs:///shared"
    )
    assert get_scratch_root(make_fake_cluster_session(defaults)) == "hdfs:///warehouse"


def test_only_materialized_tables_can_be_deleted(spark, tmp_path):
    materialized_df = materialize(spark.range(2))
    files = [Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()]
    delete_materialized(materialized_df)
    assert files and not any(file.exists() for file in files)

    spark.range(2).write.parquet(str(tmp_path / "given"))
    with pytest.raises(KeyError):
        delete_materialized(spark.read.parquet(str(tmp_path / "given")))
