"""Helpers for comparing query results with their reference SQL, run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb

from contactloom.model import INPUT_SCHEMAS, TABLES
from contactloom.queries.sql import statement

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp",
    "VARCHAR[]": "array<string>",
    "STRUCT(kind VARCHAR, number VARCHAR)[]": "array<struct<kind:string,number:string>>",
}


def open_duckdb(data_dir):
    connection = duckdb.connect()
    for table_name in (*INPUT_SCHEMAS, *TABLES):
        path = Path(data_dir) / f"{table_name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, reporting sample mismatches on failure."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"


def assert_matches_sql(result_df, query_name, data_dir):
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(statement(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types)), (
            result_df.dtypes,
            expected_types,
        )
        assert_same_rows(result_df.collect(), expected.fetchall())
