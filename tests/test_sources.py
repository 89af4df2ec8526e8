import gzip
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tallystar.quality import csv_required_columns
from tallystar.schemas import WH_TIME, MissingColumnsError
from tallystar.sources import scratch
from tallystar.sources.blocks import ORDERS_PER_BLOCK, WIDTH_SETTING, OrderBlocks
from tallystar.sources.csv_files import read_deliveries
from tallystar.sources.scratch import Workspace, materialize, new_folder
from tallystar.sources.store import MAX_FOLDERS, ConcurrentUpdateError, Store
from tallystar.sources.tables import Source
from tests.support import make_csv_rows, collect_rows, override_spark_conf


def ids(store, table_name="t"):
    return sorted(row.id for row in store.read(table_name).collect())


def test_commit_publishes_writes_atomically(spark, target):
    writer = Store(spark, target)
    original_df = writer.publish("t", spark.range(2))
    writer.replace("t", writer.read("t").selectExpr("id + 10 AS id"))
    writer.append("u", spark.range(1))
    writer.note("step", 2)

    before = Store(spark, target)
    assert (before.names(), ids(before), before.progress) == (["t"], [0, 1], {})
    writer.commit()
    after = Store(spark, target)
    assert (after.names(), ids(after), after.progress) == (
        ["t", "u"],
        [10, 11],
        {"step": 2},
    )
    assert sorted(collect_rows(original_df)) == [(0,), (1,)]
    assert after.unused_paths() == before.paths("t")


def test_partition_overwrite_replaces_or_clears_only_selected_partitions(spark, target):
    store = Store(spark, target)
    partition_expr = expr("id div 10")
    store.replace("t", spark.range(0, 30, 5), partition=partition_expr)
    unchanged_path = store.paths("t")[0]
    store.replace("t", spark.range(11, 13), partition=partition_expr, parts=[1, 2])
    assert ids(store) == [0, 5, 11, 12] and unchanged_path in store.paths("t")
    assert store.read("t", [1]).count() == 2 and store.read("t", [2]).columns == ["id"]


def test_unpartitioned_table_ignores_partition_filter(spark, target):
    store = Store(spark, target)
    store.replace("t", spark.range(3))
    assert store.read("t", [7]).count() == 3


@pytest.mark.parametrize("rows_per_block", [10_000, 5])
def test_writes_partition_by_block_regardless_of_row_count(
    spark, target, rows_per_block
):
    order_number_expr = f"id % 20 * {ORDERS_PER_BLOCK} + id AS ordernumber"
    orders_df = spark.range(20 * rows_per_block).selectExpr(order_number_expr)
    store = Store(spark, target)
    blocks = OrderBlocks.touched_by(store, orders_df)
    blocks.replace("t", orders_df)
    blocks.append("t", orders_df)
    assert len(store.paths("t")) == 40
    assert blocks.read("t").count() == 40 * rows_per_block
    assert store.read("t", [3]).count() == 2 * rows_per_block


def test_target_retains_initial_block_width(spark, target):
    orders_df = spark.range(30).toDF("ordernumber")
    store = Store(spark, target)
    with override_spark_conf(spark, {WIDTH_SETTING: "10"}):
        OrderBlocks.touched_by(store, orders_df).replace("t", orders_df)
    store.commit()
    assert OrderBlocks.touched_by(Store(spark, target), orders_df).numbers == {0, 1, 2}


def test_append_limits_directory_count_and_skips_empty_input(spark, target):
    store = Store(spark, target)
    for row_id in range(2 * MAX_FOLDERS):
        assert collect_rows(
            store.append("t", spark.range(row_id, row_id + 1, 1, 1))
        ) == [(row_id,)]
    paths = store.paths("t")
    store.append("t", spark.range(0))
    assert ids(store) == list(range(2 * MAX_FOLDERS))
    assert store.paths("t") == paths and len(paths) <= MAX_FOLDERS


def test_concurrent_commits_preserve_all_updates(spark, target):
    with ThreadPoolExecutor(3) as pool:
        for trial in range(30):
            stores = [Store(spark, target) for _ in range(3)]
            for job_id, store in enumerate(stores):
                store.note(f"job {job_id}", trial)
            list(pool.map(Store.commit, stores))
            assert list(Store(spark, target).progress.values()) == [trial] * 3


def test_concurrent_writers_conflict_only_on_same_table(spark, target):
    first_writer, second_writer, conflicting_writer = (
        Store(spark, target) for _ in range(3)
    )
    first_writer.publish("t", spark.range(1))
    second_writer.publish("u", spark.range(2))
    with pytest.raises(ConcurrentUpdateError):
        conflicting_writer.publish("t", spark.range(3))
    reader = Store(spark, target)
    assert (ids(reader), ids(reader, "u")) == ([0], [0, 1])


def test_read_raises_on_missing_column_or_table(spark, tmp_path):
    dates_df = spark.sql("SELECT date'2024-01-02' AS ORDER_DATE, 2024 AS year")
    dates_df.write.partitionBy("year").parquet(str(tmp_path / "wh_time.parquet"))
    source = Source(spark, str(tmp_path))
    assert collect_rows(source.read(WH_TIME, "order_date", "year")) == collect_rows(
        dates_df
    )
    with pytest.raises(MissingColumnsError, match="month"):
        source.read(WH_TIME)
    with pytest.raises(FileNotFoundError):
        Source(spark, str(tmp_path / "elsewhere")).read(WH_TIME)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_workspace_removes_only_its_own_tables(spark):
    external_df = materialize(spark.range(3))
    with Workspace(spark) as workspace:
        workspace_file = Path(
            workspace.materialize(external_df).inputFiles()[0].removeprefix("file:")
        )
        assert workspace_file.exists()
    assert not workspace_file.exists() and external_df.count() == 3


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "k8s://host", "spark://host:7077"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder(session_without_shared_folder(master), "job")


def test_local_mode_falls_back_to_temp_dir():
    assert (
        Path(new_folder(session_without_shared_folder("local[2]"), "job"))
        .parents[1]
        .is_dir()
    )


def test_line_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    files = {
        "a+1 %.csv": ["head", "", "é"],
        "b.csv": [f"line {index}" for index in range(3000)],
        "c.csv": ["only"],
    }
    for file_name, lines in files.items():
        (tmp_path / file_name).write_text("\r\n".join(lines), encoding="utf-8")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines = read_deliveries(Source(spark, str(tmp_path))).drop("received_at")
        assert sorted(collect_rows(lines)) == make_csv_rows(files)


def test_line_numbers_are_stable_without_materializing_raw_text(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    scratch_dir = tmp_path / "shared"
    files = {"a.csv": [f"line {index}" for index in range(3000)]}
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join(files["a.csv"]))
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "5000"}
    with override_spark_conf(
        spark, small_split_conf
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "new_folder", lambda *_: str(scratch_dir / uuid4().hex))
        lines_df = read_deliveries(Source(spark, str(input_dir))).drop("received_at")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        assert sorted(collect_rows(lines_df)) == make_csv_rows(files)
    assert not any(
        "raw_text" in pq.read_schema(file).names
        for file in scratch_dir.rglob("*.parquet")
    )


def test_input_files_are_not_silently_skipped(spark, tmp_path, caplog):
    (tmp_path / "UP.CSV").write_text("CITY")
    (tmp_path / "z.csv.gz").write_bytes(gzip.compress(b"CITY"))
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("CITY")
    validation_rows = collect_rows(
        csv_required_columns(spark, str(tmp_path)), "file_name", "missing_columns"
    )
    city_missing_by_file = {
        file_name: "CITY" in missing for file_name, missing in validation_rows
    }
    assert city_missing_by_file == {
        "UP.CSV": False,
        "z.csv.gz": False,
        "empty.csv": True,
    }
    assert "notes.txt: not_csv" in caplog.text and "empty.csv: empty" in caplog.text
