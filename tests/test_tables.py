from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, create_df
from watchmill import files
from watchmill.errors import ConfigurationError, IncompleteRunError
from watchmill.sources.tables import (
    KeyedTable,
    VersionedTable,
    overwrite_partitions,
    write_by_outcome,
)
from watchmill.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)

SCHEMA = "key string, value int"


def test_overwrites_only_partitions_present_in_input(spark, tmp_path):
    overwrite_partitions(
        create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("b", 3)]), str(tmp_path), "key"
    )
    result_df = overwrite_partitions(
        create_df(spark, SCHEMA, [("b", 4), ("c", 5)]), str(tmp_path), "key"
    )
    assert_rows_equal(result_df, [("a", 1), ("b", 4), ("c", 5)])


def test_write_by_outcome_raises_on_missing_rows(spark, tmp_path):
    df = create_df(spark, SCHEMA, [("a", 1), ("b", 2)])
    with pytest.raises(IncompleteRunError):
        write_by_outcome(df, df.filter("value = 1"), str(tmp_path), ["key"])


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read_latest(), [])
    table.write(create_df(spark, SCHEMA, [("a", 1)]), 0)
    create_df(spark, SCHEMA, [("half", 0)]).write.parquet(table.path(1))
    assert_rows_equal(table.read_latest(), [("a", 1)])
    table.write_once(create_df(spark, SCHEMA, [("b", 2)]), table.next_number())
    assert_rows_equal(table.read_all(), [("a", 1), ("b", 2)])


def test_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    updates = [
        ({"a": 1, None: 1, "b": 1}, []),
        ({"a": 2, "c": None}, ["b"]),
        ({None: 3}, ["a"]),
        ({"b": 4}, []),
        ({"a": 5}, [None]),
    ]
    history = [{}]
    for upserts, deleted_keys in updates:
        deletes_df = create_df(spark, "key string", zip(deleted_keys))
        table.upsert(create_df(spark, SCHEMA, upserts.items()), withdrawn=deletes_df)
        merged = {**history[-1], **upserts}
        history.append(
            {key: value for key, value in merged.items() if key not in deleted_keys}
        )
    assert len(list((tmp_path / "snapshots").iterdir())) == 2
    for version, state in enumerate(history):
        assert_rows_equal(table.read(before=version), state.items())


def test_upsert_with_existing_version_is_a_no_op(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_df(spark, SCHEMA, [("a", 1)]), 7)
    table.upsert(create_df(spark, SCHEMA, [("a", 2)]), 7)
    assert_rows_equal(table.read(), [("a", 1)])


def test_filtered_reads_match_null_keys_and_exclude_deleted_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_df(spark, SCHEMA, [(None, 1), ("a", 5), ("b", 6)]))
    table.upsert(
        create_df(spark, SCHEMA, [(None, 2)]),
        withdrawn=create_df(spark, "key string", [("a",)]),
    )
    assert_rows_equal(
        table.read(matching=create_df(spark, "key string", [(None,), ("a",)])),
        [(None, 2)],
    )
    assert_rows_equal(table.read(where=col("value") > 4), [("b", 6)])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(create_df(spark, SCHEMA, [("a", 1)]))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_removes_only_its_own_folders(spark):
    outside = Path(create_scratch_folder(spark, "outside"))
    with scratch_scope():
        inside = Path(create_scratch_folder(spark, "inside"))
        assert inside.is_dir()
    assert outside.is_dir() and not inside.exists()


def test_snapshot_does_not_rewrite_earlier_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], 2, partition_by="value")
    table.upsert(create_df(spark, SCHEMA, [("stays", 1), ("moves", 1), ("goes", 1)]))
    table.upsert(create_df(spark, SCHEMA, []))
    table.upsert(create_df(spark, SCHEMA, [("moves", 2), ("goes", 2)]))
    table.upsert(
        create_df(spark, SCHEMA, [("new", 3)]),
        withdrawn=create_df(spark, SCHEMA, [("goes", 2)]),
    )
    rewritten_partitions = (tmp_path / "snapshots" / "version=3").glob("value=*")
    assert sorted(folder.name for folder in rewritten_partitions) == [
        "value=2",
        "value=3",
    ]
    for _ in range(3):
        assert_rows_equal(table.read(), [("stays", 1), ("moves", 2), ("new", 3)])
        table.upsert(create_df(spark, SCHEMA, []))
    assert_rows_equal(
        table.read(partitions=col("value") >= 2), [("moves", 2), ("new", 3)]
    )


def test_upsert_with_explicit_version_does_not_list_earlier_versions(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], 1, partition_by="value")
    for version in (1000, 1001):
        table.upsert(create_df(spark, SCHEMA, [(str(version), version)]), version)

    listed_paths, original_find = [], files.find
    monkeypatch.setattr(
        files,
        "find",
        lambda *args: listed_paths.append(args[1]) or original_find(*args),
    )
    table.upsert(create_df(spark, SCHEMA, [("1001", 1005)]), 1005)
    assert_rows_equal(table.read(before=1006), [("1000", 1000), ("1001", 1005)])
    assert listed_paths == [str(tmp_path / "snapshots" / "version=1005")]


def test_reads_across_large_gaps_in_version_numbers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for version, key in ((0, "a"), (500, "b"), (900, "c")):
        table.upsert(create_df(spark, SCHEMA, [(key, version)]), version)
    assert_rows_equal(table.read(before=900), [("a", 0), ("b", 500)])
    assert_rows_equal(table.read(before=5000), [("a", 0), ("b", 500), ("c", 900)])
