import duckdb
import pytest

from fieldfuse.llm import queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_join, queries.JACCARD_JOIN_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
        (queries.lexical_search, queries.LEXICAL_SEARCH_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        result_df = query(spark, small_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
