"""Tests for the shared directory, file I/O, schema validation and concurrent tasks."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from swipewatch import schemas
from swipewatch.session import run_concurrently
from swipewatch.sources import files, workspace
from swipewatch.sources.tables import write_table


def test_outputs_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    assert workspace.output_dir(spark, None, "job").startswith(
        f"file:{checkpoint_dir}/"
    )
    assert workspace.output_dir(spark, None, "job") != workspace.output_dir(
        spark, None, "job"
    )
    checkpointed = workspace.checkpoint_dataframe(spark.range(3))
    assert list(checkpoint_dir.glob("*/rdd-*")) and checkpointed.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_dir(cluster_session)


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    files.write_json(
        spark, str(tmp_path / "whole.json"), {"day": date(2020, 1, 1), "text": "é"}
    )
    (tmp_path / "cut.json").write_text('{"rows": 1')
    assert files.read_json(spark, str(tmp_path / "whole.json")) == {
        "day": "2020-01-01",
        "text": "é",
    }
    assert files.read_json(spark, str(tmp_path / "cut.json")) is None
    assert files.read_json(spark, str(tmp_path / "absent.json")) is None


def test_write_table_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path
):
    write_table(spark.range(5), str(tmp_path / "table"))
    assert write_table(spark.range(2), str(tmp_path / "table")).count() == 2
    (tmp_path / "notes.txt").write_text("keep")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(2), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_conform_to_schema_widens_compatible_types_and_rejects_others(spark):
    target_schema = schemas.schema_of(key=schemas.LONG)
    assert schemas.conform_to_schema(
        spark.sql("select 1 as key, 2 as extra"), target_schema, "t"
    ).dtypes == [("key", "bigint")]
    with pytest.raises(
        schemas.SchemaError, match="t does not match its declared schema"
    ):
        schemas.conform_to_schema(spark.sql("select 'one' as key"), target_schema, "t")


def test_concurrent_tasks_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "caller")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("test.owner"), spark.range(2).count
    ) == ["caller", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
