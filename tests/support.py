"""Helpers for building small inputs and comparing results."""

import datetime
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward_data import SCHEMAS, make_staged_row

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from dictionaries using the named input table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def make_staged_df(spark, rows):
    """Create a DataFrame of staged rows, using defaults for unspecified columns."""
    return make_input_df(
        spark, "trending_staged", [make_staged_row(**row) for row in rows]
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_queries_concurrently(spark, data_dir, queries):
    """Run the queries concurrently, since a single small query leaves most cores idle.

    Returns a function that looks up a query's result or re-raises its exception.
    """
    with ThreadPoolExecutor(5) as pool:
        futures = {query: pool.submit(query, spark, data_dir) for query in queries}
    return lambda query: futures[query].result()


def connect_duckdb(data_dir=None, **tables):
    """Open a DuckDB connection with views over the Parquet files in `data_dir` and any row lists."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet") if data_dir else ():
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    for table_name, rows in tables.items():
        connection.register(table_name, pa.Table.from_pylist(rows, SCHEMAS[table_name]))
    return connection


def assert_matches_sql(df, sql, data_dir=None, **tables):
    connection = connect_duckdb(data_dir, **tables)
    expected = connection.sql(sql)
    columns = [(name, _SQL_TYPES[dtype]) for name, dtype in df.dtypes]
    assert columns == list(zip(expected.columns, map(str, expected.types))), columns
    assert_same_rows(collect_tuples(df), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def snapshot_files(directory):
    """Map the relative path of each file under a directory to its bytes and modification time."""
    root = Path(str(directory).removeprefix("file://"))
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in files
    }


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    def format_value(value):
        if isinstance(value, datetime.datetime):
            return value.astimezone(datetime.UTC).isoformat()
        return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)

    return [format_value(value) for value in row]
