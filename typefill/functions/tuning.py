"""Column expressions that improve Spark performance without changing results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Use in a separate `select`.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it. It
    cannot inline generator output, so this uses a generator that yields exactly one row.
    """
    return F.explode(F.array(expr))


def sort_prefix(*keys: str) -> Column:
    """Return a hash column to prepend to string grouping keys in a sort-based aggregation.

    The sorter compares an eight-byte prefix of the first key and compares full rows only on a tie.
    IRIs share a common prefix, whereas their hashes rarely tie.
    """
    return F.xxhash64(*keys).alias("sort_prefix")
