"""Materialization of intermediate tables in the cluster's shared scratch directory.

Reused results and the output of each loop iteration are written as Parquet under
``spark.checkpoint.dir``. Unlike cached blocks, they survive executor loss, and they give the optimizer
accurate size statistics for join planning. Each application gets its own directory, which is deleted on exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from uuid import uuid4

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from timepoint.settings import MAX_SEARCH_STEPS
from timepoint.sources.files import SUCCESS_MARKER, get_fs_and_path

SHARED_FOLDER = "spark.checkpoint.dir"

T = TypeVar("T")

_scope: ContextVar[str | None] = ContextVar("scope", default=None)


class IterationLimitError(RuntimeError):
    """Raised instead of returning incomplete results when a loop reaches its iteration limit."""


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(f"Set {SHARED_FOLDER} to a folder that all executors share.")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="timepoint-"))
    return context.getCheckpointDir()


@cache
def _get_app_scratch_dir(context: SparkContext, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/timepoint-{uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(context, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, deleted when the application or the enclosing ``short_lived`` block exits."""
    parent = _scope.get() or _get_app_scratch_dir(
        spark.sparkContext, shared_folder(spark)
    )
    return f"{parent}/{label}-{uuid4().hex[:12]}"


def _delete_scratch_dir(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that long-running jobs don't accumulate them."""
    folder = new_scratch_path(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_scratch_dir(spark, folder)


def _store(
    frame: DataFrame, folder: str, measures: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    if measures:
        frame = frame.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    frame.write.option(SUCCESS_MARKER, False).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder), (
        observation.get if measures else {}
    )


def materialize_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and return the result with the given aggregates, observed during the write."""
    return _store(frame, new_scratch_path(frame.sparkSession, "table"), measures)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def pin(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet and return a DataFrame backed by those files."""
    return materialize_with_metrics(frame)[0]


def iterate_until_converged(
    state_df: DataFrame, step_fn: Callable[[DataFrame], DataFrame], pending: Column
) -> DataFrame:
    """Apply ``step_fn`` until no row matches ``pending``, materializing each state and deleting the previous one."""
    spark = state_df.sparkSession
    max_iterations = MAX_SEARCH_STEPS.get(spark)
    previous_folder = None
    for _ in range(max_iterations + 1):
        folder = new_scratch_path(spark, "step")
        state_df, metrics = _store(state_df, folder, {"pending": F.count_if(pending)})
        if previous_folder:
            _delete_scratch_dir(spark, previous_folder)
        if not metrics["pending"]:
            return state_df
        state_df = step_fn(state_df)
        previous_folder = folder
    raise IterationLimitError(
        f"Not finished after {max_iterations} steps; raise {MAX_SEARCH_STEPS.key} to go on."
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
