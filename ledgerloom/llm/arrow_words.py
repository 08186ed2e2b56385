"""Words of many texts at once, by Arrow kernels inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at a time, which bounds a task's memory; one longer text is split by itself.
BYTES_AT_ONCE = 1 << 23


class Words(NamedTuple):
    """The words of some texts in their order."""

    distinct: pa.Array
    numbers: np.ndarray
    """Per word, its place in ``distinct``."""
    owners: np.ndarray
    """Per word, the place of its text."""


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BYTES_AT_ONCE`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        packs = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(packs)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, between: str) -> Words:
    """Words of texts with A-Z lower-cased, split where the pattern ``between`` matches; null has none."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), between)
    words, owners = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(filled).dictionary_encode()
    numbers = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return Words(encoded.dictionary, numbers, owners.filter(filled).to_numpy(zero_copy_only=False))
