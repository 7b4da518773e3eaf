"""Check that every query expressible in plain SQL exactly matches its reference SQL run in DuckDB."""

import importlib
import importlib.util
import re

import pytest

from paystrata.cli import QUERY_PACKAGES, discover_queries
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
STATEMENTS = {
    name.lower(): statement
    for package in QUERY_PACKAGES
    if importlib.util.find_spec(f"paystrata.{package}.sql")
    for name, statement in vars(
        importlib.import_module(f"paystrata.{package}.sql")
    ).items()
    if name.lower() in QUERIES
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_typical_data(spark, small_data, name):
    assert_matches_sql(QUERIES[name](spark, small_data), STATEMENTS[name], small_data)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_data(spark, awkward_data, name):
    result = QUERIES[name](spark, awkward_data)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, STATEMENTS[name], awkward_data)
