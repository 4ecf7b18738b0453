"""Whole columns of text as byte arrays, cut into words without a Python loop per word.

Spark hands text to Python as Arrow string arrays: one buffer of UTF-8 bytes and the offsets of the
rows in it. The functions here find word limits in that buffer with NumPy and give the words back as
an Arrow array over the same bytes, which Arrow can reduce to its distinct values.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Code points with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Bytes of text worked on at once; a longer document is a block of its own.
BLOCK_BYTES = 8 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offsets of the rows in them; a null row has no bytes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds at most ``size`` bytes of text or list items, or of one row."""
    for batch in batches:
        measure = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        ends, start = np.cumsum(pc.fill_null(measure(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@cache
def _classes() -> np.ndarray:
    """The class of each code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[list(WHITE_SPACE)] = SPACE
    return table


def _byte_classes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each byte's character, and the positions of white space of several bytes."""
    found = _classes()[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return found, lead
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    point = data[lead].astype(np.int32) & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
    for k in (1, 2, 3):
        more = size > k
        point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
    kind = _classes()[point]
    for k in range(4):
        found[lead[size > k] + k] = kind[size > k]
    return found, lead[kind == SPACE]


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of a UTF-8 text belongs to."""
    return _byte_classes(data)[0]


def pretoken_offsets(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of byte-level BPE begin, and the end of the bytes.

    The pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` in each row; together they cover all of its bytes.
    """
    n = len(data)
    if not n:
        return np.zeros(1, np.int64)
    kind, wide_spaces = _byte_classes(data)
    first = np.zeros(n + 1, bool)  # of a row
    first[rows] = True
    first[n] = True
    space = kind == SPACE
    begins = np.ones(n + 1, bool)
    # Letters, numbers and the rest begin where the kind changes, but a blank before them is theirs.
    begins[1:n] = (kind[1:] != kind[:-1]) & (data[:-1] != 0x20)
    # White space begins after other text; its last character also does, if text follows in the row.
    begins[1:n] |= space[1:] & ~space[:-1]
    text_follows = np.zeros(n, bool)
    text_follows[:-1] = ~space[1:] & ~first[1:n]
    begins[:n] |= space & text_follows
    for at in wide_spaces:
        stop = at + (2 if data[at] < 0xE0 else 3)
        begins[at + 1 : stop] = False
        begins[at] |= not first[stop] and not space[stop]
    begins |= first
    # An apostrophe that begins a pre-token takes a contraction's letters with it.
    quotes = np.flatnonzero(begins[:n] & (data == 0x27))
    following = np.zeros((3, len(quotes)), np.uint8)
    for k in (1, 2):
        inside = quotes + k < n
        inside[inside] = ~first[quotes[inside] + k]
        following[k][inside] = data[quotes[inside] + k]
    one = np.isin(following[1], list(b"stmd"))
    two = np.isin(following[1].astype(np.int32) << 8 | following[2], [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")]) & (following[1] > 0)
    begins[quotes[one | two] + 1] = False
    begins[quotes[one] + 2] = True
    begins[quotes[two] + 3] = True
    return np.flatnonzero(begins)


def words_between(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The spans between neighbouring offsets, as an Arrow array over the same bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
