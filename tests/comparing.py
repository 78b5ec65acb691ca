"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.plans.statements import expand_includes


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(expand_includes(sql)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in non_float_columns])


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, allowing for rounding error in floating-point sums."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_values = actual[field.name]
        expected_values = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_values.is_null().equals(
                expected_values.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_values.to_numpy(), expected_values.to_numpy(), rtol=1e-9
            )
        elif not actual_values.equals(expected_values):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_values, expected_values = next(
                (a, b) for a, b in row_pairs if a[field.name] != b[field.name]
            )
            raise AssertionError(f"{actual_values} is not {expected_values}")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
