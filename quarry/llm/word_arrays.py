"""Words and word shingles of many texts at once, as NumPy arrays.

A batch of texts is one run of bytes. Hashes of all its words come from
running sums over these bytes, and hashes of shingles from those of the words,
so no Python code runs per word or per document. Words are split at ASCII
white space (``[^\\x20\\x09-\\x0D]+``) and A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time. A longer text is worked on alone, and whole.
CHUNK_BYTES = 1 << 19
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """``hashes`` of all words in order; document ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    rows: slice
    hashes: np.ndarray
    first: np.ndarray
    #: For prefixes: where words start, their bytes, running sums over the bytes and what divides them.
    starts: np.ndarray
    sizes: np.ndarray
    running: np.ndarray
    back: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def documents(self) -> np.ndarray:
        """The document of each word, counted from the first of this batch."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of the words that have as many, and which words these are."""
        which = np.flatnonzero(self.sizes >= size)
        at = self.starts[which]
        return mixed((self.running[at + size] - self.running[at]) * self.back[at] + np.uint64(size)), which


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: A random-looking number for each byte, the same for A-Z and a-z.
BYTE_VALUES = mixed((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64))])


def words(texts: pa.Array) -> Iterator[Words]:
    """Word hashes of a column of texts, some documents at a time; null and blank texts have no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1)
        yield _words(raw[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start], slice(start, end))
        start = end


def _words(raw: np.ndarray, offsets: np.ndarray, rows: slice) -> Words:
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    first = np.searchsorted(starts, offsets)
    # sum(byte[i] * base^i) over a word, divided by base^start: equal for equal words wherever they stand.
    # The base is odd, so it has an inverse modulo 2^64. Bytes are mixed first to keep sums of them apart.
    longest = max(CHUNK_BYTES, 1 << (len(raw) - 1).bit_length()) if len(raw) else 1
    values = BYTE_VALUES[raw] * _powers(_BASE, longest)[: len(raw)]
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    back = _powers(pow(_BASE, -1, 1 << 64), longest)
    sizes = ends - starts
    hashes = mixed((running[ends] - running[starts]) * back[starts] + sizes.astype(np.uint64))
    return Words(rows, hashes, first, starts, sizes, running, back)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, by the position of its first word."""
    total = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        total = mixed(total + hashes[k : k + len(total)] + np.uint64(k + 1))
    return total


def shingle_documents(batch: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles inside documents: ``(hash, document, position)``.

    A document with some words but fewer than ``width`` has one shingle, its whole sequence.
    """
    document = batch.documents
    position = np.arange(len(batch.hashes)) - batch.first[:-1][document]
    full = np.flatnonzero(position + width <= batch.counts[document])
    hashes = shingles(batch.hashes, width)[full]
    short = np.flatnonzero((batch.counts > 0) & (batch.counts < width))
    if len(short):
        whole = [mixed(shingles(batch.hashes[batch.first[i] : batch.first[i + 1]], int(batch.counts[i])) + np.uint64(1)) for i in short]
        hashes = np.concatenate([hashes, *whole])
        return hashes, np.concatenate([document[full], short]), np.concatenate([position[full], np.zeros(len(short), int)])
    return hashes, document[full], position[full]
