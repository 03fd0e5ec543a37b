"""Helpers for comparing Spark results with DuckDB SQL results or other Spark results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from ratehouse.operators.gold import gold_daily, gold_monthly
from ratehouse.operators.silver import checked_rates, silver_rates
from ratehouse.sources.warehouse import Warehouse


def collect_query_params(modules: Iterable[ModuleType]) -> list:
    """Return pytest parameters pairing each ``NAME_SQL`` constant with its module's ``name`` function."""
    return [
        pytest.param(
            getattr(module, name := attr_name.removesuffix("_SQL").lower()),
            sql,
            id=name,
        )
        for module in modules
        for attr_name, sql in vars(module).items()
        if attr_name.endswith("_SQL")
    ]


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def assert_matches_full_build(
    warehouse: Warehouse, bronze: DataFrame, today: date
) -> None:
    """Assert that the stored silver and gold tables match a full rebuild from bronze."""
    silver = silver_rates(bronze)
    gold = warehouse.gold()
    assert_same_rows(warehouse.silver(), silver)
    assert_same_rows(gold.daily, gold_daily(checked_rates(silver, today)))
    assert_same_rows(gold.monthly, gold_monthly(checked_rates(silver, today)))


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"type of {name}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )
