"""Bitmap-backed key sets for testing membership without shuffling wide rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.sources.folders import materialize

# Caps a Bloom filter at about a million 64-bit words, regardless of the number of keys.
SIEVE_BITS = 1 << 26


def _word(bit_index: Column) -> Column:
    return F.shiftright(bit_index, 6)


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )


def _build_bitmap(df: DataFrame, bit_index: Column) -> DataFrame:
    return df.groupBy(_word(bit_index).alias("_word")).agg(
        F.bit_or(_bit_mask(bit_index)).alias("_bits")
    )


def _is_bit_set(bit_index: Column) -> Column:
    return (_word(bit_index) == F.col("_word")) & (
        _bit_mask(bit_index).bitwiseAND(F.col("_bits")) != 0
    )


class IdBitmap:
    """An exact set of the values in an integer column, stored as a bitmap.

    Adjacent ids are packed into 64-bit `words`, so up to 64 times as many can be broadcast as in a
    plain join. Beyond that, Spark shuffles both sides.
    """

    def __init__(self, ids_df: DataFrame, key: str) -> None:
        self._id = F.col(key).cast("bigint")
        self.words = materialize(_build_bitmap(ids_df, self._id))

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return df.join(self.words, _is_bit_set(self._id), "left_anti")


@dataclass(frozen=True)
class BloomFilter:
    """A bounded-size bitmap of hashed keys, which is always broadcast.

    There are no false negatives, and the false positive rate is about 1.5% per million keys, so
    matches must be verified by an exact check. Key matching is null-safe.
    """

    words: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, keys_df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys in `keys_df`."""
        return cls(_build_bitmap(keys_df, F.pmod(F.xxhash64(*keys), SIEVE_BITS)), keys)

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in `df`, shuffling only the key hashes."""
        duplicate_hashes = (
            df.groupBy(F.xxhash64(*keys).alias("hash"))
            .count()
            .filter(F.col("count") > 1)
        )
        return cls(
            materialize(_build_bitmap(duplicate_hashes, F.pmod("hash", SIEVE_BITS))),
            keys,
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self._join(df, "left_semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter, whose key is definitely not in the set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        bit_index = F.pmod(F.xxhash64(*self.keys), SIEVE_BITS)
        return df.join(F.broadcast(self.words), _is_bit_set(bit_index), how)
