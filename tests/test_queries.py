"""Compare each predefined query with its reference SQL and check its plan for expensive operators."""

from __future__ import annotations

import pkgutil
from importlib import import_module

import pytest

from ratehouse import queries
from tests.comparing import assert_same_rows, collect_query_params, run_duckdb_sql

QUERY_MODULES = [
    import_module(info.name)
    for info in pkgutil.iter_modules(queries.__path__, "ratehouse.queries.")
]


@pytest.mark.parametrize(("query", "sql"), collect_query_params(QUERY_MODULES))
def test_query_matches_reference_sql(spark, awkward_dir, query, sql, capsys):
    result_df = query(spark, awkward_dir)
    assert_same_rows(result_df, run_duckdb_sql(sql, awkward_dir))

    result_df.explain()
    plan = capsys.readouterr().out
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan
