"""Each query with an equivalent SQL file gives the same rows as that SQL run in DuckDB."""

import importlib

import pytest

from staylens.plans import query_family, equivalent_sql
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

NAMES = sorted(equivalent_sql())


def _query(name):
    module = importlib.import_module(f"staylens.plans.{query_family(name)}")
    return getattr(module, name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_equivalent_sql(spark, duck_small, duck_odd, name, folder):
    con = duck_small if folder == "sf0.01" else duck_odd
    sql = equivalent_sql()[name]
    expected_cursor = con.execute(sql)
    expected_columns = [d[0] for d in expected_cursor.description]
    expected = expected_cursor.fetchall()
    result = _query(name)(spark, sf_dir(folder))
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected, label=f"{name}@{folder}")
