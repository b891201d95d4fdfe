"""Tests for shared storage paths and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillroll.session import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    run_concurrently,
    get_shared_dir,
)


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession, since a process can have only one active SparkContext."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    first = new_scratch_path(cluster_session)
    second = new_scratch_path(cluster_session)
    assert first != second and first.startswith("hdfs:///shared/tillroll-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_stub_session("yarn", {}))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_stub_session("local[2]", {})
    assert get_shared_dir(local_session) == get_shared_dir(local_session)
    assert Path(get_shared_dir(local_session)).is_dir()


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark,
            lambda n: (n, context.getLocalProperty("spark.jobGroup.id")),
            range(20),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(n, "nightly") for n in range(20)]


def test_run_concurrently_raises_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: completed.append(6 // n), [0, 1, 2])
    assert sorted(completed) == [3, 6]
