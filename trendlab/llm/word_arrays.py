"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Used inside Arrow tasks where an operator looks at every word of the corpus:
splitting, hashing and n-grams are a few array operations per batch instead
of Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 2 << 20

#: Bytes outside words when words are runs of anything but ASCII white space.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes outside words when words are runs of letters; bytes of non-ASCII characters count as letters.
NOT_LETTERS = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
#: Bytes with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_ODD = 0x9E3779B97F4A7C15
_STEP = np.uint64(_ODD)
_BACK = np.uint64(pow(_ODD, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts: byte ranges, 64-bit hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Text i has the words first[i] to first[i + 1].
    first: np.ndarray
    #: Running sums that hashes are taken from.
    sums: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text in the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of more than ``length`` bytes, and the hashes of their first ``length`` bytes."""
        longer = np.flatnonzero(self.ends - self.starts > length)
        return longer, _hash(self.sums, self.starts[longer], self.starts[longer] + length)


def _hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges: the sum of the bytes' values times powers of an odd number, from running sums."""
    return mixed((sums[ends] - sums[starts]) * _powers(_BACK, len(sums))[starts])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a string column of about ``limit`` bytes, each with its first row; nulls become empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def split_words(texts: pa.Array, outside: np.ndarray = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Words of a slice from :func:`text_slices`; ``fold_case`` treats A-Z as a-z."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    base = int(offsets[0])
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[base : int(offsets[-1])] if buffer else np.empty(0, np.uint8)
    offsets = offsets - base
    if fold_case:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~outside[data]
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[1:-1][edges]
    closes[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_STEP, len(data)), out=sums[1:])
    return Words(data, starts, ends, _hash(sums, starts, ends), np.searchsorted(starts, offsets), sums)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n words from each word on, for all but the last n - 1 words."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = total * _STEP + hashes[i : i + len(total)]
    return mixed(total)
