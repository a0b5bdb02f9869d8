"""Words of whole Arrow batches of texts, found with Arrow's own string kernels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Everything that stands between words of a-z, 0-9 and characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_pieces(texts: pa.Array, max_bytes: int = 1 << 22) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch of texts into runs of about ``max_bytes``: (first row, texts); a longer text is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = int(sizes[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield at, texts.slice(at, end - at)
        at = end


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, A-Z read as a-z, and where each text's words begin and end in it.

    A null text has none.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), _BETWEEN)
    flat = pc.list_flatten(parts)
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    offsets = parts.offsets.to_numpy()
    return flat.filter(full), before[offsets - offsets[0]]
