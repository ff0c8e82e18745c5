"""Words of many texts at once, as arrays over the bytes of an Arrow column.

A word is a run of ASCII letters, digits and characters outside ASCII; A-Z count
as lower case. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text that are looked at together, few enough for their arrays to stay in the processor's cache. A longer text is a slice of its own.
SLICE_BYTES = 1 << 18


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
        table[byte] = byte
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


#: Lower-cased byte for bytes of words, 0 for all others.
WORD_BYTES = _word_bytes()
_MIX = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """`hashes`, `starts` and `ends` (bytes) by word; text `i` has words `first[i]` to `first[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def free_name(frame: DataFrame, name: str) -> str:
    """The name, with underscores before it if the frame has such a column already."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset of each text, with the end as the last one."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    where = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[where[0] : where[-1]], where - where[0]


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `most` bytes of text, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    each = np.full(size, _BASE, np.uint64)
    back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    each[0] = back[0] = 1
    return np.cumprod(each), np.cumprod(back)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly, so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run `values[start:end]` that doesn't depend on where the run lies."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, back = _powers(max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the texts that `text_bytes` returned."""
    low = WORD_BYTES[data]
    inside = low > 0
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    cuts = offsets[1:-1]
    before[cuts] = False  # a text begins here
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[cuts] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(run_hashes(_MIX[low], starts, ends), starts, ends, np.searchsorted(starts, offsets))
