"""Hashes of words and word shingles for whole Arrow batches of texts, without a Python loop over words.

A word is a run of bytes other than ASCII white space (or, with LETTERS_ONLY, other than any ASCII character that is
neither letter nor digit), with ASCII letters folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so that memory does not follow the batch size.
SLICE_BYTES = 1 << 20
#: And of fewer rows than 65,536, so that a row number fits 16 bits.
MAX_ROWS = 65_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LETTERS_ONLY = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts end to end, and where each begins (one more entry at the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of (first row, the texts' UTF-8 bytes end to end, where each text begins, with an end entry); NULL is empty."""
    raw, offsets = _bytes_of(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(
    texts: pa.Array, separators: np.ndarray = WHITE_SPACE
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of (first row, hashes of all words in order, where each row's words begin, with an end entry)."""
    raw, offsets = _bytes_of(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, row + MAX_ROWS)
        begins = offsets[row : end + 1] - offsets[row]
        part = _FOLD[raw[offsets[row] : offsets[end]]]
        edge = np.zeros(len(part) + 1, bool)
        edge[begins] = True
        word = np.append(~separators[part], False)
        before = np.append(False, word[:-1])
        starts = np.flatnonzero(word & (edge | ~before))
        ends = np.flatnonzero(before & (edge | ~word))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(part)), out=total[1:])
        hashes = mix((total[ends] - total[starts]) * _power(_INVERSE, len(part) + 1)[starts])
        yield row, hashes, np.searchsorted(starts, begins)
        row = end


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` successive words, and the row of each.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words), np.uint64)
    left = bounds[rows + 1] - np.arange(len(words)) if len(words) else np.zeros(0, np.int64)
    for k in range(size):
        here = words[k:] * _power(_BASE, size + 1)[k + 1]
        total[: len(here)] += np.where(left[: len(here)] > k, here, np.uint64(0))
    first = np.zeros(len(words), bool)
    first[bounds[:-1][counts > 0]] = True
    keep = (left >= size) | first
    return mix(total[keep]), rows[keep]
