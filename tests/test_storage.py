"""Test versioned Parquet tables and scratch folders."""

from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from forecourt.sources import scratch
from forecourt.sources.folders import Folder
from forecourt.sources.table import Table
from tests.support import assert_same_rows


class TestTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return Table(spark, str(tmp_path / "numbers"), "id bigint")

    def test_append_accumulates_rows_and_replace_overwrites_them(self, spark, table):
        assert table.read().isEmpty()
        table.append(spark.range(1))
        table.append(spark.range(2))
        assert_same_rows(table.read(), [(0,), (0,), (1,)])
        assert_same_rows(table.read(after=1), [(0,), (1,)])
        table.replace(table.read().distinct(), source_version=7)
        assert_same_rows(table.read(), [(0,), (1,)])
        assert (table.version, table.source_version) == (3, 7)
        assert [Path(path).name for path in table.superseded()] == [
            "v000002-append",
            "v000001-append",
        ]

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        table.replace(spark.range(1))
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.replace(
                spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) AS id")
            )
        assert_same_rows(table.read(), [(0,)])

    def test_read_ignores_uncommitted_files(self, spark, table):
        spark.range(5).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(f"{table.path}/v000001-append")
        table.append(spark.range(1))
        assert_same_rows(table.read(), [(0,)])


class TestScratch:
    def test_uses_session_checkpoint_dir(self, spark, tmp_path):
        with mock.patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
            scratch_path = scratch.create_scratch_folder(spark, "trial")
        assert Path(scratch_path.removeprefix("file:")).parent == tmp_path

    def test_context_manager_removes_only_folders_created_inside_it(self, spark):
        path_before = scratch.create_scratch_folder(spark, "trial")
        with scratch.short_lived_scratch():
            path_inside = scratch.create_scratch_folder(spark, "trial")
        path_after = scratch.create_scratch_folder(spark, "trial")
        assert [
            Folder(spark, path).exists()
            for path in (path_before, path_inside, path_after)
        ] == [True, False, True]

    def test_raises_on_cluster_without_checkpoint_dir(self):
        mock_spark = mock.Mock(
            **{
                "conf.get.return_value": None,
                "sparkContext.getCheckpointDir.return_value": None,
            }
        )
        mock_spark.sparkContext.master = "yarn"
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch.create_scratch_folder(mock_spark, "trial")
