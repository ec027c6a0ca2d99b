from __future__ import annotations

import pytest

from fareloom.llm import queries
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    queries.ngram_jaccard_join: queries.NGRAM_JACCARD_JOIN_SQL,
    queries.exact_top_k_search: queries.EXACT_TOP_K_SEARCH_SQL,
    queries.url_filter: queries.URL_FILTER_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, large_dir, query):
    assert_matches_sql(query(spark, large_dir), SQL_BY_QUERY[query], large_dir)
