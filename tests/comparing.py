"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from failwatch.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("set TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve using the rank-sum formula."""
    ranks, num_positives = scores.rank(), labels.sum()
    return (ranks[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[dict]:
    doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in doubles_last]
    ).to_pylist()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-10)
    return actual == expected
