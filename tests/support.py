"""Helpers shared by the tests."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gondola.sources import snapshot


def sample_data_dir(scale: str) -> str:
    """Return the sample snapshot directory for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[dict | tuple], ddl: str) -> pa.Table:
    """Build an Arrow table with a DDL schema. Dict rows may omit any column, and tuples may omit trailing ones."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of a snapshot table."""
    return spark.createDataFrame(
        make_arrow_table(rows, snapshot.TABLE_SCHEMAS.get(schema, schema))
    )


def write_snapshot(output_dir: Path, **rows_by_table: Iterable[dict | tuple]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name, ddl in snapshot.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), ddl),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_snapshot_rows(sf_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a snapshot table without Spark."""
    return pq.read_table(f"{sf_dir}/{table_name}.parquet").to_pylist()


def run_sql(sf_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a snapshot."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(sf_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as ``rows_of``."""

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order. Floats use a relative tolerance of 1e-9, and NaN equals NaN."""

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sf_dir: str, query: str) -> None:
    """Assert that the result matches the query's columns, types and rows, after normalizing ``*_json`` columns."""
    actual = result.toArrow()
    expected = run_sql(sf_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        rows_of(_normalize_json_columns(actual)),
        rows_of(_normalize_json_columns(expected)),
    )


def plain_json(text: str) -> str:
    """Canonicalize a JSON string so that equivalent values compare equal."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def fail_on_nth_call(func: Callable, call_no: int) -> Callable:
    """Wrap ``func`` so that call number ``call_no`` (1-based) raises without invoking it."""
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_no:
            raise RuntimeError("staged crash")
        return func(*args, **kwargs)

    return wrapper


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_json_columns(table: pa.Table) -> pa.Table:
    for index, name in enumerate(table.column_names):
        if name.endswith("_json"):
            table = table.set_column(
                index,
                name,
                pa.array(map(plain_json, table[name].to_pylist()), pa.string()),
            )
    return table
