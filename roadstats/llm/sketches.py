"""Sketches of shingle sets that rule out most dissimilar pairs without reading the sets.

A sketch has one bit for each of ``BITS`` bins: whether the set holds an odd number of hashes in it. Every bit
in which two sketches differ stands for at least one hash that only one of the sets has. Sets that differ
in too few hashes to be dissimilar can therefore never be ruled out; the others mostly are, unless they are very large.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 512


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of distinct 64-bit hashes, as signed 64-bit words."""
    odd = np.bincount((hashes % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_alike(one: str, other: str, n_one: str, n_other: str, percent: int) -> Column:
    """Whether sets with these sketches and sizes can share ``percent`` of their union."""
    words = [F.bit_count(F.get(one, F.lit(word)).bitwiseXOR(F.get(other, F.lit(word)))) for word in range(BITS // 64)]
    apart = reduce(lambda total, word: total + word, words)
    return apart * (100 + percent) <= (F.col(n_one).cast("long") + F.col(n_other)) * (100 - percent)
