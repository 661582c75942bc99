"""Tests for the pipeline's intermediate storage and for resuming after a failure."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import Doc, documents


class StubStages:
    """Stub pipeline stages that append their name to the text and record their input files."""

    def __init__(self):
        self.broken = None
        self.ran = ""
        self.inputs = []
        self.stored = []

    def named(self, name):
        def stage(spark, docs_df, sf_dir):
            self.ran += name
            self.inputs.append(Path(urlparse(docs_df.inputFiles()[0]).path))
            self.stored.append([file.exists() for file in self.inputs])
            suffix = (
                F.raise_error("broken off").cast("string")
                if name == self.broken
                else F.lit(name)
            )
            return docs_df.withColumn("text", F.concat("text", suffix))

        return name, stage


@pytest.fixture
def stages(spark, tmp_path, monkeypatch):
    documents(spark, [Doc(1, "old ")]).write.parquet(f"{tmp_path}/documents.parquet")
    stubs = StubStages()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stubs.named(name) for name in "abcd"]
    )
    return stubs


def test_intermediate_output_is_deleted_after_next_stage_writes(
    spark, tmp_path, stages
):
    assert corpus_pipeline.run(spark, str(tmp_path)).first().text == "old abcd"
    assert stages.stored[-1] == [True, False, False, True]
    assert [file.exists() for file in stages.inputs] == [True, False, False, False]


def test_resumes_after_failure_and_restarts_when_input_changes(spark, tmp_path, stages):
    def run_pipeline(failing_stage=None):
        stages.broken, stages.ran = failing_stage, ""
        result_df = corpus_pipeline.run_resumable(
            spark, str(tmp_path), f"{tmp_path}/work"
        )
        return [row.text for row in result_df.collect()], stages.ran

    with pytest.raises(Exception, match="broken off"):
        run_pipeline(failing_stage="c")
    assert run_pipeline() == (["old abcd"], "cd")
    assert run_pipeline() == (["old abcd"], "")
    documents(spark, [Doc(1, "new ")]).write.mode("overwrite").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert run_pipeline() == (["new abcd"], "abcd")
