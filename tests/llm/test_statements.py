"""Test corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest

from panhouse.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["benchmark overlap", "archived pages"],
)
def test_query_matches_reference_sql(spark, season_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.register(
                name, queries.read_corpus_table(spark, season_dir, name).toArrow()
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, season_dir).toArrow()
    sort_key = expected.schema.names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
