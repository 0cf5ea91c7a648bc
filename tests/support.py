"""Helpers that build small tables and compare results."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from typefill.sources.tables import SCHEMAS, TYPE_PREDICATE

START = datetime(2025, 3, 8, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Allow one rounding step: summation order can change a score that lies on a rounding boundary.
TOLERANCE = 1.5e-9


def make_arrow_table(name: str, records: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def make_input_df(
    spark: SparkSession, name: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, records))


def parse_rows(text: str, lang: str = "en") -> list[tuple[str, ...]]:
    """Parse a string such as "a knows b, b knows c" into rows for one language edition."""
    return [(lang, *item.split()) for item in text.split(",") if item.strip()]


def make_change_row(
    change_id: int, operation: str, triple: str, offset_minutes: float, delay: float = 0
) -> tuple:
    """Build a change feed row dated `offset_minutes` after `START`, published `delay` minutes later."""
    changed_at = START + timedelta(minutes=offset_minutes)
    terms = [TYPE_PREDICATE if term == "a" else term for term in triple.split()]
    return (
        change_id,
        "en",
        operation,
        *terms,
        changed_at,
        changed_at + timedelta(minutes=delay),
    )


def read_records(data_dir: str, name: str) -> list[tuple]:
    return rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_text_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all Spark text part files under a directory."""
    files = output_dir.rglob("part-*.txt")
    return sorted(
        line for file in files for line in file.read_text("utf-8").split("\n")[:-1]
    )


def list_data_files(output_dir: Path) -> set[Path]:
    """Return the Spark part files under a directory. Every write generates new file names."""
    return set(output_dir.rglob("part-*"))


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator:
    """Patch a function to raise if its arguments satisfy `when`, and assert the block fails."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(query: Callable) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value.timestamp()) if isinstance(value, datetime) else repr(value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [round(value, 10) for value in row if isinstance(value, float)]


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=TOLERANCE)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the SQL query result."""
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)
