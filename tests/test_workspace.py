"""Tests for the storage location and lifecycle of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from curbpulse.concurrency import run_concurrently
from curbpulse.reporting import step
from curbpulse.workspace import (
    materialize,
    materialize_sequentially,
    materialize_result,
    get_shared_root,
    temporary_table,
    temporary_tables,
)


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def get_input_folder(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session(master, {}))


def test_temporary_tables_cleans_up_only_tables_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        folders = [
            get_input_folder(df)
            for df in (
                materialize(outer_df),
                *run_concurrently(spark, lambda: materialize(outer_df)),
            )
        ]
        assert all(folder.exists() for folder in folders)
    assert not any(folder.exists() for folder in folders)
    assert outer_df.count() == 3


def test_temporary_table_cleanup_preserves_derived_tables(spark):
    with temporary_table(spark.range(3)) as source_df:
        folder = get_input_folder(source_df)
        derived_df = materialize(source_df.limit(1))
    assert not folder.exists() and derived_df.count() == 1


def test_materialize_result_keeps_result_and_removes_intermediate_tables(spark):
    folders = []

    def build(n_rows: int) -> DataFrame:
        intermediate_df = materialize(spark.range(n_rows))
        folders.append(get_input_folder(intermediate_df))
        return intermediate_df

    assert materialize_result(build, 3).count() == 3 and not folders[0].exists()


def test_materialize_sequentially_combines_parts_into_one_table(spark):
    with temporary_tables():
        df = materialize_sequentially(
            spark.range(start, end) for start, end in [(0, 0), (0, 2), (1, 3)]
        )
        assert sorted(row.id for row in df.collect()) == [0, 1, 1, 2]
        folder = get_input_folder(df)
    assert not folder.exists()


def test_failed_step_logs_and_reraises_error(job_log):
    with pytest.raises(ZeroDivisionError), step("sums"):
        divmod(1, 0)
    assert "sums: failed: integer division" in job_log.text
