"""All jobs and reports, each a function of a Spark session and a directory of input tables.

Batch queries that write data take an optional `output` directory and default to scratch space.
Stream replays always write to scratch space. Where a result can be expressed in SQL, a `<NAME>_SQL`
constant next to the query holds a straightforward DuckDB reference implementation, and the tests
compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from typefill.queries import (
    audits,
    conversion,
    curation,
    estimates,
    evaluation,
    graph,
    inference,
    maintenance,
    ontology,
    statistics,
    streams,
)

TOPICS = (
    conversion,
    statistics,
    inference,
    maintenance,
    streams,
    audits,
    curation,
    evaluation,
    ontology,
    graph,
    estimates,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run(
    name: str, spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the named query, writing any output files under `output`."""
    query = catalog()[name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, data_dir, output)
    return query(spark, data_dir)
