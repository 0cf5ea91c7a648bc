"""Bloom filter for pruning non-matching rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in a filter, which bounds its broadcast size.
MAX_WORDS = 2**21

_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4


def _word(on: list[str], n_words: int) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(n_words))


def _bits(on: list[str]) -> Column:
    shifts = [
        F.shiftrightunsigned(F.xxhash64(*on), 58 - 6 * i) for i in range(_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    masks = [
        F.call_function("shiftleft", one, (shift % 64).cast("int")) for shift in shifts
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


@dataclass(frozen=True)
class BloomKeyFilter:
    """A Bloom filter stored as a small table, for key sets that are too large to broadcast.

    There are no false negatives. The false positive rate is a few percent and rises once the
    filter is capped at `MAX_WORDS`, so candidates still need an exact comparison.
    """

    on: list[str]
    n_words: int
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> BloomKeyFilter:
        """Build a filter on all columns of `keys`, which should be cheap to reread."""
        on = keys.columns
        n_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
        by_word = keys.groupBy(_word(on, n_words).alias("_word"))
        return cls(on, n_words, by_word.agg(F.bit_or(_bits(on)).alias("_bits")))

    def mark(
        self, rows: DataFrame, name: str, on: list[str] | None = None
    ) -> DataFrame:
        """Add a boolean column `name` that is true if the filter might contain the key in `on`."""
        on = on or self.on
        with_word = rows.withColumn("_word", _word(on, self.n_words))
        joined = with_word.join(F.broadcast(self.words), "_word", "left")
        mask = _bits(on)
        is_candidate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.select(*rows.columns, is_candidate.alias(name))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into candidates and definite non-matches without shuffling them."""
        flagged = self.mark(rows, "_is_candidate")
        is_candidate = F.col("_is_candidate")
        candidates = flagged.filter(is_candidate)
        non_matches = flagged.filter(~is_candidate)
        return candidates.select(rows.columns), non_matches.select(rows.columns)
