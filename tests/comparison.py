"""Helpers for comparing Spark results with DuckDB reference queries."""

import csv
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfcast.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in [*SCHEMAS, "sales_wide"]:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = [
        field.name
        for field in table.schema
        if not (field.type == pa.float64() or pa.types.is_list(field.type))
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def read_csv_folder(folder: str) -> list[dict[str, str]]:
    """Read all rows from a directory of CSV part files with headers, in file order."""
    texts = [
        part.read_text(encoding="utf-8")
        for part in sorted(Path(folder).glob("part-*.csv"))
    ]
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def read_parquet_folder(folder: str) -> list[dict]:
    """Read all rows from a directory of Parquet part files, in file order."""
    return [
        row
        for part in sorted(Path(folder).glob("part-*.parquet"))
        for row in pq.read_table(part).to_pylist()
    ]
