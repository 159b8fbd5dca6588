"""Tests for warehouse tables and temporary storage."""

from functools import partial
from itertools import count

import pytest

from tests.comparison import assert_rows
from tests.failures import INJECTED_FAILURE_MESSAGE, stop_at
from tillhouse.session import (
    build_session,
    run_concurrently,
    materialize,
    materialize_result,
    build_stream_session,
    temporary_tables,
)
from tillhouse.sources.folders import Folder
from tillhouse.sources.warehouse import Warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse directory under a new database with no registered tables."""
    database = f"{warehouse.database}_again"
    return Warehouse(
        warehouse.spark, warehouse.folder.root, database, {"t": "it's a table"}
    )


def test_tables_are_discovered_from_warehouse_directory(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    warehouse.append("t", spark.range(1, 2))
    warehouse.replace(
        "parts", spark.range(2).selectExpr("id", "int(id) AS part"), "part"
    )
    reopened = reopen_warehouse(warehouse)
    assert_rows(reopened.read("t"), (0,), (1,))
    assert reopened.comment("t") == "it's a table"
    assert_rows(reopened.read("parts"), (0, 0), (1, 1))
    with pytest.raises(LookupError, match="no table"):
        reopened.read("unknown")


def test_reader_sees_partitions_and_columns_written_by_another_job(spark, warehouse):
    reader = reopen_warehouse(warehouse)
    for partition, columns in enumerate([["id"], ["id"], ["id", "id AS twin"]]):
        warehouse.replace(
            "t",
            spark.range(partition, 3).selectExpr(*columns, f"{partition} AS p"),
            "p",
        )
        expected = ((*[n] * len(columns), partition) for n in range(partition, 3))
        assert_rows(reader.read("t"), *expected)


def test_append_is_idempotent_per_batch(spark, warehouse):
    for batch_id in ("first", "second", "first"):
        warehouse.append("t", spark.range(1), batch_id)
    assert_rows(warehouse.read("t"), (0,), (0,))


def test_failed_append_commits_no_rows(spark, warehouse):
    warehouse.append("t", spark.range(1))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost task'), id) AS id"
    )
    with pytest.raises(Exception, match="lost task"):
        warehouse.append("t", failing_df, "second")
    assert not warehouse.has_batch("t", "second")
    assert_rows(warehouse.read("t"), (0,))


def test_update_overwrites_only_partitions_in_result(spark, warehouse):
    warehouse.replace("t", spark.range(2).selectExpr("id", "int(id) AS part"), "part")
    updated_df = warehouse.update(
        "t", lambda df: df.filter("part = 1").selectExpr("9L AS id", "part")
    )
    assert_rows(updated_df, (0, 0), (9, 1))


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_update_is_atomic_when_any_rename_fails(
    spark, tmp_path, monkeypatch, partition_by
):
    input_df = spark.range(2).selectExpr("id", "int(id) AS part")
    original_publish = Folder.publish
    monkeypatch.delattr("tillhouse.session._scratch_root")
    for allowed_renames in range(6 if partition_by else 4):
        warehouse = Warehouse(spark, str(tmp_path / f"target-{allowed_renames}"))
        warehouse.replace("t", input_df, partition_by)
        rename_counter = count()

        def failing_publish(*args):
            if next(rename_counter) == allowed_renames:
                raise OSError(INJECTED_FAILURE_MESSAGE)
            original_publish(*args)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match=INJECTED_FAILURE_MESSAGE
        ):
            patch.setattr(Folder, "publish", failing_publish)
            warehouse.update("t", lambda df: df.selectExpr("id + 10 AS id", "part"))

        reopened = reopen_warehouse(warehouse)
        first_id = 10 if allowed_renames else 0
        assert_rows(reopened.read("t"), (first_id, 0), (first_id + 1, 1))
        doubled_df = reopened.update(
            "t", lambda df: df.selectExpr("id * 2 AS id", "part")
        )
        assert_rows(doubled_df, (2 * first_id, 0), (2 * first_id + 2, 1))


def test_replace_all_leaves_tables_unchanged_when_one_write_fails(spark, warehouse):
    warehouse.replace_all({"t": spark.range(1), "u": spark.range(1)})
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost task'), id) AS id"
    )
    with pytest.raises(Exception, match="lost task"):
        warehouse.replace_all({"t": spark.range(5, 6), "u": failing_df})
    for name in "tu":
        assert_rows(spark.table(warehouse.qualified(name)), (0,))
        assert_rows(reopen_warehouse(warehouse).read(name), (0,))


def test_replace_overrides_interrupted_update(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with stop_at("_swap_in", "t", after_write=False):
        warehouse.update("t", lambda df: df)
    warehouse.replace("t", spark.range(5, 6))
    assert_rows(warehouse.read("t"), (5,))


def test_empty_table_preserves_partitioning(spark, warehouse):
    input_df = spark.range(2).selectExpr("id", "string(id) AS part")
    warehouse.replace("t", input_df.limit(0), "part")
    reopened = reopen_warehouse(warehouse)
    for row_id in range(2):
        updated_df = reopened.update(
            "t", lambda _: input_df.filter(input_df.id == row_id)
        )
    assert_rows(updated_df, (0, "0"), (1, "1"))
    with pytest.raises(ValueError, match="partitioned"):
        reopened.append("t", input_df)


def test_database_cannot_be_reused_for_another_directory(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


@pytest.mark.parametrize("name", ["", "..", "a/b", "_progress"])
def test_replace_rejects_invalid_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="cannot name"):
        warehouse.replace(name, spark.range(1))


def test_log_entries_are_numbered_sequentially(warehouse):
    assert warehouse.folder.last_note("log") is None
    for number in range(1, 12):
        assert warehouse.folder.add_note("log", f"né {number}") == number
        assert warehouse.folder.last_note("log") == f"né {number}"


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in paths)


def test_stream_session_inherits_config_without_modifying_parent(spark):
    build_session(settings={"spark.executor.memory": "3g"})
    original_conf = spark.conf.getAll
    stream_session = build_stream_session(spark, state_partitions=3)
    assert stream_session.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert stream_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark, scratch_tables):
    def double_ids():
        return materialize(existing_df, "step").selectExpr("2 * id AS id")

    existing_df = materialize(spark.range(2), "earlier")
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE), temporary_tables(
        spark
    ):
        run_concurrently(spark, partial(materialize, existing_df, "beside"))
        assert_rows(materialize_result(spark, double_ids, "result"), (0,), (2,))
        assert scratch_tables() == ["beside", "earlier", "result"]
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)
    assert scratch_tables() == ["earlier"]
    assert_rows(existing_df, (0,), (1,))


def test_compression_defaults_to_zstd_unless_overridden_by_session(
    spark, warehouse, configure
):
    def get_codecs(table_name: str) -> set[str]:
        return {path.split(".")[-2] for path in warehouse.read(table_name).inputFiles()}

    warehouse.replace("replaced", spark.range(3))
    for _ in range(2):
        warehouse.append("appended", spark.range(3))
    assert get_codecs("replaced") == get_codecs("appended") == {"zstd"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    warehouse.replace("replaced", spark.range(3))
    assert get_codecs("replaced") == {"snappy"}
