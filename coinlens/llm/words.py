"""Splitting batches of texts into words with Arrow kernels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task.
SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """Words of a batch of texts: ``codes`` index ``distinct``; text ``i`` holds
    the codes from ``ends[i - 1]`` (0 for the first) to ``ends[i]``."""

    codes: np.ndarray
    ends: np.ndarray
    distinct: pa.Array

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def split_words(texts: pa.Array) -> Words:
    """Runs of anything but ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    ends = lists.offsets.to_numpy()[1:] - lists.offsets.to_numpy()[0]
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty string
        kept = codes != blank
        ends = np.concatenate([[0], np.cumsum(kept)])[ends]
        codes = codes[kept]
    return Words(codes, ends.astype(np.int64), encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash per string, the same in every process."""
    return pd.util.hash_array(np.asarray(strings.to_pylist(), dtype=object), categorize=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
