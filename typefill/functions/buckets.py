"""Column expressions for bucketing degrees, scores and resources."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from typefill.functions import iris
from typefill.vocabulary import SCORE_DIGITS

N_FOLDS = 4


def rounded(value: Column) -> Column:
    """Round a non-negative value half up to `SCORE_DIGITS` decimal places.

    Uses plain arithmetic because the built-in `round` converts every value via a decimal string.
    """
    scale = 10.0**SCORE_DIGITS
    half_even = F.rint(value * scale)
    return (half_even + (value * scale - half_even == 0.5).cast("double")) / scale


def power_of_two_floor(number: Column) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.pow(2, F.length(F.bin(number)) - 1).cast("long")


def count_thresholds_reached(score: Column, thresholds: Sequence[float]) -> Column:
    """Count the thresholds that the score meets or exceeds, returning 0 for a null score.

    Comparing with each threshold avoids the floating-point boundary errors of scaling the score.
    """
    return sum(
        (F.when(score >= threshold, 1).otherwise(0) for threshold in thresholds),
        F.lit(0),
    )


def assign_fold(resource: Column) -> Column:
    """Assign a resource to a validation fold using the first hex digit of its hash key."""
    digit = F.conv(F.substring(iris.hash_iri(resource), 1, 1), 16, 10).cast("int")
    return (digit * N_FOLDS / 16).cast("int")


def is_held_out(resource: Column) -> Column:
    """Return whether the resource is in the 25% holdout set, regardless of edition."""
    return assign_fold(resource) == 0
