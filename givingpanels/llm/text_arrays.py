"""Whole columns of text as NumPy byte arrays: words, word hashes and byte n-grams.

Texts are handled as UTF-8 bytes. A 256-entry table says what each byte counts
as inside a word; zero separates words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2**64


def byte_table(separators: bytes) -> np.ndarray:
    """Lower-cases A-Z and turns ``separators`` into zero; every other byte stays."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


# Words run over everything but blanks. NUL is no blank; it counts as a byte that UTF-8 never has.
BLANK_SEPARATED = byte_table(b" \t\n\x0b\x0c\r")
BLANK_SEPARATED[0] = 0xFF
# Words run over a-z, 0-9 and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
# Words run over a-z and everything beyond ASCII.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; the last offset is the end. NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = column.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows that hold about CHUNK_BYTES of text each (or one longer text)."""
    if not batch.num_rows:
        return
    column = batch.column(batch.schema.get_field_index(text))
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def stretches(data: np.ndarray, may_begin: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Cuts ``data`` into stretches of about CHUNK_BYTES, so that a long text needs no more memory than short ones.

    ``may_begin`` takes the bytes before and the bytes at some places and says where a stretch may begin.
    """
    at = 0
    while at < len(data):
        end = at + CHUNK_BYTES
        while end < len(data):
            part = data[end - 1:end + CHUNK_BYTES]
            good = np.flatnonzero(may_begin(part[:-1], part[1:]))
            if len(good):
                end += int(good[0])
                break
            end += CHUNK_BYTES
        yield at, min(end, len(data))
        at = end


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n."""
    def run(x: int) -> np.ndarray:
        steps = np.full(n, x & (2**64 - 1), np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return run(BASE), run(pow(BASE, -1, 2**64))


class Words(NamedTuple):
    """Words of several texts in order; ``begin`` and ``end`` are byte positions in ``mapped``."""

    mapped: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry for the end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """The words of every text with a 64-bit hash each. No word crosses from one text into the next."""
    mapped = table[data]
    if not len(mapped):
        none = np.empty(0, np.int64)
        return Words(mapped, none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = mapped != 0
    edge = np.zeros(len(mapped) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    size = 1 << max(16, int(len(mapped)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(mapped) + 1, np.uint64)
    np.cumsum(mapped * up[:len(mapped)], out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * down[begin])
    return Words(mapped, begin, end, hashes, np.searchsorted(begin, offsets))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each text's first entry up to the next text's (zero for none)."""
    if not len(values):
        return np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    kind = np.int64 if values.dtype == bool else values.dtype
    out = np.zeros((len(first) - 1, *values.shape[1:]), kind)
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, first[:-1][full], axis=0, dtype=kind)
    return out
