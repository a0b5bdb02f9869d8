"""Vectorised hashes of words and byte windows over whole Arrow batches of texts.

Every function works on the UTF-8 bytes of many texts at once.  A running
polynomial sum over the bytes gives the 64-bit hash of any stretch by one
subtraction and one multiplication, so no loop runs over bytes or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from carestar.llm.words import text_pieces

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _byte_values(fold_case: bool, seed: int = 7) -> np.ndarray:
    values = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


EXACT = _byte_values(fold_case=False)
FOLDED = _byte_values(fold_case=True)
SECOND = _byte_values(fold_case=False, seed=8)  # for hashes that don't depend on those by EXACT

#: Bytes of words split at white space: everything but blank, tab, newline, vertical tab, form feed, return.
NON_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Bytes of words made of letters and digits; bytes of multi-byte characters all count as letters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into runs of about ``max_bytes``: (first row, bytes, text offsets).

    Null texts are empty.  A longer text is a run of its own.
    """
    for row, piece in text_pieces(texts, max_bytes):
        piece = piece.cast(pa.large_string()).fill_null("")
        buffers = piece.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[piece.offset : piece.offset + len(piece) + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.empty(0, np.uint8)
        yield row, data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Running:
    """Hashes of stretches of one byte array."""

    def __init__(self, data: np.ndarray, values: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _power(_BASE, len(data)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """A 64-bit hash of each stretch ``starts[i]:ends[i]``; slices stand for all positions in a row."""
        inverse = _power(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's range among them; no word crosses texts."""
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    if len(data):
        before[offsets[offsets < len(data)]] = False
        after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)
