"""Helpers for comparing Spark results with DuckDB results or expected rows computed in Python."""

import io
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def compute_roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    """Compute the ROC AUC of (label, score) pairs, counting ties as 0.5."""
    negative_scores = sorted(score for label, score in labelled_scores if not label)
    concordant_counts = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for label, score in labelled_scores
        if label
    ]
    return sum(concordant_counts) / len(concordant_counts) / len(negative_scores)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]
