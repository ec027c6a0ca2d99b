"""Check each named query against its reference SQL, where one is defined."""

import importlib
import pkgutil

import pytest

import fareloom.queries
from fareloom.models import encoding
from fareloom.operators import joins, quantiles
from tests.compare import assert_matches_sql
from tests.running import run_all

MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(fareloom.queries.__path__, "fareloom.queries.")
]
SQL_CASES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
}
# One query for each use of a join or lookup whose strategy depends on input size.
SIZE_DEPENDENT_QUERIES = (
    "export_file_checksums",
    "rejected_tickets",
    "fare_by_dimension",
    "route_fare_outliers",
    "route_fare_boxplots",
    "residual_histogram",
    "actual_vs_predicted_grid",
    "encode_feature_matrix",
    "quote_form_records",
    "form_options",
    "kfold_assignment",
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "percentile(",
    "median(",
)


def assert_queries_match_sql(spark, query_names, data_dir, spark_conf=None):
    """Compare the queries with their reference SQL in a separate Spark session."""
    session = spark.newSession()
    for key, value in (spark_conf or {}).items():
        session.conf.set(key, value)

    def check_query(name):
        query, sql = SQL_CASES[name]
        result_df = query(session, data_dir)
        assert_matches_sql(result_df, sql, data_dir)
        return result_df

    return run_all(check_query, reversed(list(query_names)))


@pytest.fixture(scope="module")
def on_sample_tables(spark, medium_dir):
    return assert_queries_match_sql(spark, SQL_CASES, medium_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, rough_dir):
    return assert_queries_match_sql(
        spark, SQL_CASES, rough_dir, {"spark.sql.session.timeZone": "Europe/Berlin"}
    )


@pytest.fixture(scope="module")
def as_if_large(spark, rough_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 20)
        patch.setattr(quantiles, "MAX_PIECES", 8)
        patch.setattr(encoding, "INLINE_CATEGORIES", 30)
        return assert_queries_match_sql(
            spark,
            SIZE_DEPENDENT_QUERIES,
            rough_dir,
            {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        )


@pytest.mark.parametrize("name", SQL_CASES)
def test_query_matches_sql_and_avoids_unscalable_operators(
    on_sample_tables, name, capsys
):
    on_sample_tables(name).explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", SQL_CASES)
def test_query_matches_sql_on_edge_cases_in_non_default_time_zone(
    on_awkward_tables, name
):
    on_awkward_tables(name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_table_strategies(as_if_large, name):
    as_if_large(name)
