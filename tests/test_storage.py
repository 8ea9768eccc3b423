"""Check that staged and saved data stays consistent across task failures, interrupted jobs and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelflens.sources.saved import SavedTable, ScreenedTable, upsert_by_key
from shelflens.sources.staging import ROW_ID, stage
from shelflens.sources.storage import (
    get_current_release,
    new_release,
    resolve_output_folder,
    get_shared_folder,
)
from tests.support.checks import assert_dataframe_rows, stop_here


def fail_first_task_attempt(df):
    """Make each task fail after emitting its rows on the first attempt and succeed on retry."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the task is lost for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    df = fail_first_task_attempt(spark.range(100).repartition(3))
    staged = stage(df)
    assert (staged.count, staged.size) == (100, 800)
    assert staged.numbered.agg(
        F.count_distinct("id"), F.count_distinct(ROW_ID)
    ).first() == (100, 100)
    assert_dataframe_rows(
        SavedTable(spark, str(tmp_path)).replace(df).read(), None, zip(range(100))
    )


def test_staging_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    staged = stage(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and staged.rows.count() == 3
    )
    assert resolve_output_folder(spark, None).startswith(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_estimates_size_of_nested_and_null_values(spark):
    df = spark.createDataFrame(
        [(["a" * 1000, None], [1.0] * 100), (None, None)],
        "a array<string>, b array<float>",
    )
    assert 1400 <= stage(df.select(F.struct("a", "b").alias("both"))).size <= 1450


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path / "odd [name] {here}")).replace(
        spark.range(3)
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('stopped for the test')) AS id"
            )
        )
    assert_dataframe_rows(table.read(), None, zip(range(3)))


def test_upsert_compacts_batches_and_keeps_latest_version_per_key(spark, tmp_path):
    table = ScreenedTable(spark, str(tmp_path), upsert_by_key("id"))
    for batch_id in range(10):
        columns = (
            "id",
            f"{batch_id} AS batch",
            f"IF(id = {batch_id} AND id % 4 = 0, 'bad', NULL) AS error",
        )
        table.apply(
            batch_id,
            lambda: spark.range(batch_id, batch_id + 2, numPartitions=1).selectExpr(
                *columns
            ),
        )
    table.apply(9, stop_here).apply(3, stop_here)

    assert len(table.folders()) == 3
    assert_dataframe_rows(
        table.accepted(), None, [(key, min(key, 9)) for key in range(11) if key % 4]
    )
    assert_dataframe_rows(table.quarantined().select("id"), None, [(0,), (4,), (8,)])


def test_concurrent_releases_reject_second_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job changed"), new_release(
        spark, str(tmp_path)
    ):
        with new_release(spark, str(tmp_path)) as committed_release:
            pass
    assert get_current_release(spark, str(tmp_path)) == committed_release
