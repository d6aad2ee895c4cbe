"""Helpers for configuring Spark sessions, running reference SQL and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rentloom.operators.joins import BROADCAST_LIMIT_SETTING

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs. They are unset on exit, so previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def collect_sorted_rows(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, nulls first."""
    rows = data.collect() if isinstance(data, DataFrame) else data

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(
    sql: str, location: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables at ``location`` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(location).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(duckdb_type, duckdb_type.lower()))
            for name, duckdb_type, *_ in schema
        ]
        return dtypes, connection.execute(sql).fetchall()


def fetch_sql_rows(sql: str, location: str | Path) -> list[tuple]:
    """Run ``sql`` in DuckDB over the tables at ``location`` and return its rows."""
    return run_sql(sql, location)[1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_matches_sql(df: DataFrame, sql: str, location: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    expected_dtypes, expected_rows = run_sql(sql, location)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (float, int)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
