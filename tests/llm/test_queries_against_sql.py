import duckdb
import pytest

from pixelvet.llm import queries, queries_sql
from pixelvet.llm.tables import SCHEMAS
from pixelvet.sources.tables import table_path
from tests.support.compare import assert_same

SQL_BY_QUERY = {
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}


def run_corpus_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same(
        query(spark, sample_dir), run_corpus_sql(sample_dir, SQL_BY_QUERY[query])
    )
