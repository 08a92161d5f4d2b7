"""A bounded-size Bloom filter for pruning non-matching rows before an exact join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter uses one 64-bit word per key, clamped to between 2 ** 16 and 2 ** 22 words (32 MB). Exceeding that many
# keys only raises the false positive rate.
MIN_ADDRESS_BITS, MAX_ADDRESS_BITS = 16, 22
# Number of bits each key sets within a single word. Each bit position comes from six bits of the hash.
_PROBES = 5


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes. False positives are possible, but false negatives are not."""

    words: np.ndarray

    @classmethod
    def of(cls, materialized_df: DataFrame, key: Column) -> BloomFilter:
        """Build a filter from the ``key`` hashes of ``materialized_df``, aggregating the words on the executors."""
        address_bits = min(
            max(materialized_df.count().bit_length(), MIN_ADDRESS_BITS),
            MAX_ADDRESS_BITS,
        )
        nonzero_words = (
            materialized_df.groupBy(shiftrightunsigned(key, 64 - address_bits))
            .agg(bit_or(_probe_mask(key)))
            .toArrow()
        )
        words = np.zeros(1 << address_bits, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the set."""
        words = self.words[(hashes >> np.uint64(self._shift)).view(np.int64)]
        signed = hashes.view(np.int64)
        indices = np.flatnonzero(words >> (signed & 63) & 1)
        for probe in range(1, _PROBES):
            indices = indices[
                words[indices] >> (signed[indices] >> 6 * probe & 63) & 1 == 1
            ]
        return indices

    def might_contain(self, spark: SparkSession, key: Column) -> Column:
        """Return a boolean column indicating whether the hash ``key`` may be in the set."""
        words = pa.ListArray.from_arrays([0, len(self.words)], self.words)
        word = get(
            spark.createDataFrame(pa.table({"words": words})).scalar(),
            self._address(key),
        )
        return word.bitwiseAND(_probe_mask(key)) == _probe_mask(key)

    @property
    def _shift(self) -> int:
        return 65 - len(self.words).bit_length()

    def _address(self, key: Column) -> Column:
        return shiftrightunsigned(key, self._shift).cast("int")


def _probe_mask(key: Column) -> Column:
    bit_positions = (
        shiftright(key, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_PROBES)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("bigint"), n) for n in bit_positions),
    )
