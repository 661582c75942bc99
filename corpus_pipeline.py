"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and read back by the
next stage, so losing an executor recomputes at most part of one stage. All stages but the last preserve the columns of
``documents``. See the operators in ``timepoint.llm`` for how nulls, empty texts and duplicate rows are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.llm.documents import read_documents
from timepoint.llm.line_dedup import drop_repeated_lines
from timepoint.llm.mixing import plan_mix
from timepoint.llm.packing import pack_documents, assemble_sequences
from timepoint.llm.quality import drop_low_quality
from timepoint.llm.queries import RECIPE
from timepoint.llm.simhash import drop_near_duplicates
from timepoint.llm.tokens import Encoder
from timepoint.scratch import new_scratch_path, short_lived
from timepoint.settings import build_session
from timepoint.sources.files import compute_listing_digest, read_json, write_json


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive, or that match no language."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and recompute ``n_chars``. No rows are dropped."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Identical rows share a cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to approximately its target size. A document appears at most twice and keeps its ID."""
    return plan_mix(docs, RECIPE).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into 1,024-token sequences. Return one row per chunk."""
    return pack_documents(docs, Encoder.load())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def _after(spark: SparkSession, sf_dir: str, stages: int) -> DataFrame:
    """Materialize the output of the first ``stages`` stages. Each stage cleans up its intermediate input."""
    if not stages:
        return read_documents(spark, sf_dir)
    name, stage = STAGES[stages - 1]
    output_path = new_scratch_path(spark, name)
    with short_lived(spark):
        stage(spark, _after(spark, sf_dir, stages - 1), sf_dir).write.parquet(
            output_path
        )
    return spark.read.parquet(output_path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. At most two stage outputs are stored at a time."""
    return _after(spark, sf_dir, len(STAGES))


def run_resumable(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output under ``work`` so that an interrupted job can resume.

    A completed stage is skipped if its input files are unchanged. Each attempt writes to a new directory, and none
    are deleted. Changes to the stage code or the tokenizer are not detected and require a new ``work`` directory.
    """
    input_path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        checkpoint_path = f"{work}/{name}.json"
        input_digest = compute_listing_digest(spark, [input_path])
        checkpoint = read_json(spark, checkpoint_path)
        if checkpoint.get("files") != input_digest:
            checkpoint = {"files": input_digest, "result": f"{name}-{uuid4().hex[:12]}"}
            with short_lived(spark):
                stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                    f"{work}/{checkpoint['result']}"
                )
            write_json(spark, checkpoint_path, checkpoint)
        input_path = f"{work}/{checkpoint['result']}"
    return spark.read.parquet(input_path)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work",
        help="a shared folder that keeps each stage's result, to resume after a failure",
    )
    args = parser.parse_args()
    session = build_session("corpus")
    pieces = (
        run_resumable(session, args.tables, args.work)
        if args.work
        else run(session, args.tables)
    )
    assemble_sequences(pieces).write.parquet(args.output)
