"""Fingerprints that tell how much two texts would help to compress each other.

A text is parsed as Lempel and Ziv's compressor does: each phrase is the shortest stretch
that has not been a phrase before. Texts that share passages share phrases, the longer ones
above all. A fingerprint holds the smallest hashes of the set of phrases, and the share
of equal ones estimates how much two sets have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Places of a fingerprint. Each holds the smallest hash of its share of all phrases, as four hex digits.
PLACES = 128
FIRST = np.arange(PLACES, dtype=np.uint64) << np.uint64(57)  # the range of hashes of each place
BASE = np.uint64(0x9E3779B97F4A7C15)


def phrase_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each phrase that parsing ``data`` puts into the dictionary.

    The dictionary is a trie. A phrase is one byte more than an earlier phrase, so its hash
    follows from that one's: hash = byte + 1 + BASE * hash before. All are solved together, each
    turn replacing a phrase's reference by that of the phrase it refers to.
    """
    trie: dict[int, int] = {}
    enter, node, new = trie.setdefault, 0, 256
    for byte in data:
        node = enter(node | byte, new)
        if node == new:  # not a phrase before: it is one now, and the next begins
            node, new = 0, new + 256
    keys = np.fromiter(trie, np.int64, len(trie))
    before = np.concatenate([[0], keys >> 8])
    value = np.concatenate([[0], (keys & 255) + 1]).astype(np.uint64)
    factor = np.full(len(value), BASE)
    while before.any():
        value, factor, before = value + factor * value[before], factor * factor[before], before[before]
    value ^= value >> np.uint64(32)
    value *= BASE
    return value[1:] ^ (value[1:] >> np.uint64(29))


def fingerprint(text: str | None) -> str:
    """The fingerprint of ``text``: ``PLACES`` smallest hashes in hex, 0000 where no phrase falls."""
    hashes = np.sort(phrase_hashes((text or "").encode("utf-8", "surrogatepass")))
    starts = np.searchsorted(hashes, FIRST)
    used = np.diff(starts, append=len(hashes)) > 0
    least = np.zeros(PLACES, ">u2")
    # In a long text the smallest hashes of a place begin alike, so their last digits are kept.
    least[used] = hashes[starts[used]] % np.uint64(0xFFFF) + np.uint64(1)
    return least.tobytes().hex()


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the whole ``text`` as column ``name``, replacing one of that name.

    Equal texts have equal fingerprints; null and empty texts have no phrases, only zeros.
    """
    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return docs.withColumn(name, fingerprints(text))


@F.pandas_udf(DoubleType())
def _likeness(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pair in batches:
        one, other = (np.frombuffer(bytes.fromhex("".join(side)), ">u2").reshape(-1, PLACES) for side in pair)
        used = ((one > 0) | (other > 0)).sum(axis=1)
        same = ((one == other) & (one > 0)).sum(axis=1)
        yield pd.Series(np.where(used > 0, same / np.maximum(used, 1), 1.0))


def likeness(one: Column, other: Column) -> Column:
    """How much the phrases behind two fingerprints have in common: shared ones to all, from 0 to 1.

    Fingerprints of texts without phrases are alike (1). The estimate strays by about 0.04. Null
    if either fingerprint is.
    """
    nothing = F.lit("0" * 4 * PLACES)
    return F.when(one.isNotNull() & other.isNotNull(), _likeness(F.coalesce(one, nothing), F.coalesce(other, nothing)))
