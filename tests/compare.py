"""Helpers for comparing tables, ignoring row order and allowing a floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.schema import TABLE_SCHEMAS
from barloom.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                True,
            )
        else:
            is_equal = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert len(mismatches) == 0, (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
