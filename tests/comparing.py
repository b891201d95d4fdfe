"""Helpers for comparing Spark results with their reference SQL definitions."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillroll.plans.definitions import load_sql_definition
from tillroll.sources.schemas import INPUT_SCHEMAS

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB's in-process engine, with the tables in ``data_dir`` registered as views."""
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        duckdb.execute(f"CREATE OR REPLACE VIEW {name} AS FROM read_parquet('{files}')")
    return duckdb.sql(sql)


def fetch_reference_rows(data_dir: str, name: str) -> list[tuple]:
    return run_sql(data_dir, load_sql_definition(name)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_matches_reference_sql(result: DataFrame, data_dir: str, name: str) -> None:
    assert_matches_sql(result, data_dir, load_sql_definition(name))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return found == wanted


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
