"""Tests for scratch paths, concurrent jobs and object store options."""

from unittest.mock import Mock

import pytest

from tidewake.session import object_store_options, new_scratch_path, run_concurrently


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get = {"spark.checkpoint.dir": checkpoint_dir}.get
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    session = mock_cluster_session("s3a://shared/scratch/")
    first_path, second_path = (new_scratch_path(session, "orders") for _ in range(2))
    assert (
        first_path.startswith("s3a://shared/scratch/orders-")
        and first_path != second_path
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(None), "orders")


def test_run_concurrently_raises_only_after_other_jobs_finish(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: row_counts.append(spark.range(6 // divisor).count()),
            [0, 2, 3],
        )
    assert sorted(row_counts) == [2, 3]


def test_object_store_uses_tls_unless_endpoint_is_http():
    ssl_config_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_options("http://store.invalid:9000")[ssl_config_key] == "false"
    assert object_store_options("store.invalid")[ssl_config_key] == "true"
