from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from timepoint import scratch


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path


def session(master, **conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_local_session_falls_back_to_single_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = session("local[2]")
    assert {
        scratch.shared_folder(local_session),
        scratch.shared_folder(local_session),
    } == {str(path) for path in tmp_path.iterdir()}
    assert len(list(tmp_path.iterdir())) == 1


def test_cluster_session_requires_shared_folder_config():
    assert (
        scratch.shared_folder(
            session("yarn", **{scratch.SHARED_FOLDER: "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER):
        scratch.shared_folder(session("yarn"))


def test_scope_cleans_up_only_its_own_tables(spark, shared):
    outer_df = scratch.pin(spark.range(3))
    with scratch.short_lived(spark):
        scoped_files = get_input_files(scratch.pin(spark.range(3)))
        assert scoped_files and all(
            file.is_relative_to(shared) for file in scoped_files
        )
    assert not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_iterate_until_converged_retains_only_final_state(spark, shared):
    result_df = scratch.iterate_until_converged(
        spark.range(1),
        lambda state_df: state_df.selectExpr("id + 1 AS id"),
        F.col("id") < 3,
    )
    assert result_df.collect() == [(3,)]
    assert len(list(shared.glob("*/step-*"))) == 1
