"""Words and word sequences of many documents as NumPy arrays.

A batch of texts arrives from Spark as one Arrow buffer of UTF-8 bytes. The
functions here find the words in that buffer, hash them, and hash every run
of n consecutive words, without making a Python object per word. Hashes are
64-bit sums of random byte values times powers of an odd number, so the hash
of any run follows from two running totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes handled at once; one longer document is still taken whole.
SLICE_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F

# Words that end at white space: anything but space and \t \n \v \f \r.
UNSPACED = np.ones(256, dtype=bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False

# Letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# A-Z as a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = np.full(size, self.base, np.uint64), np.full(size, self.inverse, np.uint64)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of some documents: ``data[start:end]`` each, in order.

    ``first[i]:first[i + 1]`` are the words of document i, and
    ``offset[i]:offset[i + 1]`` its bytes.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    value: np.ndarray
    offset: np.ndarray

    def text(self, a: int, b: int) -> str:
        """The text from word ``a`` up to word ``b``, as it stands."""
        return self.data[self.start[a] : self.end[b - 1]].tobytes().decode() if b > a else ""

    def document(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def left(self) -> np.ndarray:
        """How many words of its document there are from each word on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.start))

    def runs(self, n: int) -> np.ndarray:
        """A hash of the n words from each word on; only valid where ``left() >= n``."""
        size = len(self.value)
        up, down = _WORDS.upto(size + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.value * up[:size])])
        ends = np.minimum(np.arange(size) + n, size)
        return mix((total[ends] - total[:size]) * down[:size])


def find_words(texts: pa.Array, kind: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """The words of an Arrow string array; null texts have none.

    ``kind`` says which bytes belong to words, ``fold`` maps bytes first.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        nowhere = np.zeros(len(texts) + 1, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, nowhere, none.astype(np.uint64), nowhere)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = data if fold is None else fold[data]
    inside = kind[data]
    edge = np.zeros(len(data) + 1, bool)  # a document begins or ends here
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = _BYTES.upto(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up[: len(data)])])
    value = mix((total[end] - total[start]) * down[start])
    return Words(data, start, end, np.searchsorted(start, offsets), value, offsets)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of ``column``."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def sliding(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over the n values from each one on; the last n - 1 see fewer."""
    out, width = values.copy(), 1
    while width < n:
        step = min(width, n - width)
        out[:-step] = pick(out[:-step], out[step:]) if step < len(out) else out[:-step]
        width += step
    return out


def winnow(hashes: np.ndarray, valid: np.ndarray, window: int) -> np.ndarray:
    """Which hashes are the minimum of some ``window`` consecutive ones.

    Equal minima all count, so equal runs of ``window`` hashes select the
    same places in any two documents. ``valid`` is false where a hash would
    reach into the next document; no window spans such a place.
    """
    top = np.uint64(2**64 - 1)
    values = np.where(valid, np.minimum(hashes, top - np.uint64(1)), top)
    whole = np.where(sliding(values, window, np.maximum) == top, np.uint64(0), sliding(values, window, np.minimum))
    whole[len(whole) - window + 1 :] = 0
    reach = sliding(whole[::-1], window, np.maximum)[::-1]
    return valid & (reach == values)
