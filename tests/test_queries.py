"""Run every catalog query on three datasets and compare it with its reference SQL, if any."""

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    run_sql,
    sample_data_dir,
    run_params_concurrently,
    write_tables,
)
from toposift.operators.ranking import HOT_GROUP_SETTING
from toposift.queries import sql
from toposift.queries.catalog import all_queries

QUERIES = all_queries()

# The edge-case tables also run with a session time zone far from UTC and a low hot-group threshold.
EDGE_CASE_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    HOT_GROUP_SETTING: "40",
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    return {
        "sample": sample_data_dir("sf0.001"),
        "awkward": write_tables(root / "awkward", **generate_edge_case_tables()),
        "empty": write_tables(root / "empty"),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name: str, tables: str):
        session = spark.newSession()
        if tables == "awkward":
            for key, value in EDGE_CASE_CONF.items():
                session.conf.set(key, value)
        return QUERIES[name](session, folders[tables]).toArrow()

    yield from run_params_concurrently(request, run_query)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, tables, results, folders):
    result = results[name, tables].result()
    if name in sql.list_queries():
        assert_same_table(result, run_sql(folders[tables], sql.build_statement(name)))
    if tables == "awkward":
        assert result.num_rows > 0


def test_every_sql_statement_has_a_catalog_query():
    assert set(sql.list_queries()) <= set(QUERIES)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
