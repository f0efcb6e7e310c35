"""Words of many texts at once, as numpy arrays.

A block holds the bytes of consecutive texts. Words are runs of bytes of one class, and a
word or a run of words is compared by a 64-bit hash, taken from running sums so that a
window of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95

# Bytes that separate words: space and the control characters from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
NOT_SPACE = ~WHITE_SPACE
# Letters, digits and every byte of a non-ASCII character.
LETTERS_DIGITS = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Block(NamedTuple):
    rows: slice  # the texts' rows in the batch
    data: np.ndarray  # their bytes
    bounds: np.ndarray  # where each text begins, and the end of the last


class Words(NamedTuple):
    start: np.ndarray  # of each word, in the block's bytes
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words
    hashes: np.ndarray


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary column into blocks of whole texts, of about ``most`` bytes each."""
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < n:
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        bounds = offsets[row:after + 1]
        yield Block(slice(row, after), data[bounds[0]:bounds[-1]], bounds - bounds[0])
        row = after


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, b, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def running(values: np.ndarray, base: int) -> np.ndarray:
    """Weighted running sums, from which ``between`` takes the hash of any stretch."""
    size = 1 << max(10, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, size)[0][:len(values)], out=sums[1:])
    return sums


def between(sums: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    size = 1 << max(10, int(len(sums) - 1).bit_length())
    return mix((sums[end] - sums[start]) * _powers(base, size)[1][start] + (end - start).astype(np.uint64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def split(data: np.ndarray, bounds: np.ndarray, of_word: np.ndarray = NOT_SPACE) -> Words:
    """The words of a block's texts; ``of_word`` tells for each byte whether it is of a word."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = of_word[data]
    begins = inside[1:] & ~inside[:-1]
    ends = begins.copy()
    np.logical_and(~inside[1:], inside[:-1], out=ends)
    edges = bounds[1:-1]  # a word never runs on into the next text
    run_on = edges[inside[edges] & inside[edges + 1]]
    begins[run_on] = True
    ends[run_on] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = between(running(_BYTE_VALUES[data], _BYTE_BASE), start, end, _BYTE_BASE)
    return Words(start, end, np.searchsorted(start, bounds), hashes)


def byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` bytes from each byte on."""
    start = np.arange(max(0, len(data) - length + 1))
    return between(running(_BYTE_VALUES[data], _BYTE_BASE), start, start + length, _BYTE_BASE)


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a window of ``length`` words of one text starts, and the window's hash."""
    start = np.arange(len(hashes))
    start = start[start + length <= np.repeat(first[1:], np.diff(first))]
    return start, between(running(hashes, _WORD_BASE), start, start + length, _WORD_BASE)


def covered(start: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the stretches."""
    depth = np.bincount(start, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, how many of its places are flagged."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[first])


def stretches(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the words (or other hashes) of each stretch, as ``windows`` gives it."""
    return between(running(hashes, _WORD_BASE), start, end, _WORD_BASE)


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, where its least value stands first."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        if len(at) <= step:
            return at[:0]
        here, there = at[:-step], at[step:]
        at, reach = np.where(values[there] < values[here], there, here), reach + step
    return at
