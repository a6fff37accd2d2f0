import duckdb
import pytest

from contactloom.llm import queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.line_dedup, queries.LINE_DEDUP_SQL, id="lines"),
        pytest.param(
            queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL, id="substrings"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())
