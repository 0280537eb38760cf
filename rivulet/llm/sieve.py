"""A sieve of fixed size: tells tasks which keys can't be in a large set, so that they pass over them early.

A key is tested by one bit that its hash chooses.  Keys of the set always pass.  Others pass now and then, more
often the larger the set is; an exact step that follows must sort them out.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a sieve: 8 MB, whatever the size of the set.
BITS = 1 << 26


def sieve(keys: DataFrame, hashed: Column) -> Broadcast:
    """The bits set by ``hashed`` (bigint) over the rows of ``keys``, for :class:`KnownWords` and :func:`which_pass`."""
    slots = keys.select(hashed.bitwiseAND(F.lit(BITS - 1)).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("slot").bitwiseAND(F.lit(63)).cast("int"))
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, "<i8")
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits.tobytes())


class KnownWords(dict):
    """For each word of a language its hash if it may be in the set, and otherwise 0; worked out when first asked for.

    The set's keys were hashed by Spark's ``xxhash64`` as language, space and word.
    """

    def __init__(self, lang: str, words: Broadcast, most: int = 400_000):
        self.lang, self.bits, self.most = f"{lang} ".encode(), words.value, most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        hashed = xxhash.xxh64_intdigest(self.lang + word, 42)
        self[word] = known = hashed if self.bits[(hashed & BITS - 1) >> 3] >> (hashed & 7) & 1 else 0
        return known


def which_pass(bits: bytes, hashed: np.ndarray) -> np.ndarray:
    """Which of an array of unsigned 64-bit hashes may be in the set."""
    slots = hashed & np.uint64(BITS - 1)
    return (np.frombuffer(bits, np.uint8)[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1) == 1
