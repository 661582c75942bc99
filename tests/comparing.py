"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from timepoint.plans.catalog import QUERIES
from timepoint.sources.schemas import TABLE_SCHEMAS

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition shuffles of data that no
# aggregate or limit has reduced.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Exchange SinglePartition.*\n(?!.*(Aggregate|LocalLimit)).*|(InArrow|InPandas).*\n(.*\n)?.*SinglePartition"
)


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from the matching constant in its sibling ``_sql`` module, if any."""
    try:
        return getattr(
            import_module(f"{QUERIES[query_name].__module__}_sql"),
            query_name.upper(),
            None,
        )
    except ModuleNotFoundError:
        return None


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    rounded_keys = [
        f'round("{field.name}", 5)'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    return (
        duckdb.from_arrow(table)
        .order(", ".join(exact_keys + rounded_keys))
        .to_arrow_table()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match. Floats are compared with a tolerance because summation order varies."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, (a, b) in enumerate(zip(actual_col, expected_col))
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a multiset of tuples, converting arrays to tuples as well."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def explain_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``, including AQE changes if the DataFrame has been executed."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan before any AQE changes. Unlike ``explain_plan``, this is thread-safe."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watched_writes(forbidden: re.Pattern) -> Iterator[list[str]]:
    """Capture the plan of every write, including intermediate tables, and fail any that matches ``forbidden``."""
    plans = []

    def with_plan_check(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(plan := get_initial_plan(writer._df))
            assert not forbidden.search(plan)
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in ("parquet", "csv", "saveAsTable"):
            monkeypatch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield plans
