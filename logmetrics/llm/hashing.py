"""Words of whole texts as arrays of 64-bit hashes.

Tasks read texts as Arrow buffers and work on bytes with numpy, a block of
about a megabyte at a time (a longer text is a block of its own), so memory
does not depend on the number of rows.  All hashes are fixed by the text alone:
they are equal in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
U64 = np.uint64
_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class _Powers:
    """Powers of an odd number modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, U64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, b in (("up", self.base), ("down", self.inverse)):
                steps = np.full(max(n, BLOCK_BYTES), b, U64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=U64))
        return self.up[:n], self.down[:n]


_bytes, _words = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


class WordRule(NamedTuple):
    """Which bytes belong to words and what each byte counts as."""

    inside: np.ndarray
    value: np.ndarray


def word_rule(separators: bytes, fold_case: bool) -> WordRule:
    """Words are runs of bytes outside ``separators``; ``fold_case`` reads A-Z as a-z."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    value = mix(np.arange(1, 257, dtype=U64) * U64(_WORD_STEP))
    if fold_case:
        value[65:91] = value[97:123]
    return WordRule(inside, value)


WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SPACED_WORDS = word_rule(WHITE_SPACE, fold_case=False)
FOLDED_WORDS = word_rule(WHITE_SPACE, fold_case=True)
#: Letters, digits and all characters beyond ASCII.
PLAIN_WORDS = word_rule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


class Words(NamedTuple):
    """Words of a block of texts: hashes, byte bounds in ``data``, and for text ``i``
    of the block its words ``first[i]:first[i + 1]`` and where it starts in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null reads as empty."""
    column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of up to ``most`` bytes; each run has one text at least."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def words_of(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Find and hash the words of texts ``data[offsets[i]:offsets[i + 1]]``."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = rule.inside[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True  # words never run from one text into the next
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:n]
    starts = np.flatnonzero(inside & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~inside))
    up, down = _bytes(n + 1)
    sums = np.zeros(n + 1, U64)
    np.cumsum(rule.value[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def word_blocks(column: pa.Array, rule: WordRule) -> Iterator[tuple[int, int, Words]]:
    """(first row, row behind the last, words) for each block of a string column."""
    data, offsets = text_bytes(column)
    for lo, hi in blocks(offsets):
        yield lo, hi, words_of(data, offsets[lo : hi + 1], rule)


def prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums from which :func:`sequence_hash` reads the hash of any run of words."""
    sums = np.zeros(len(hashes) + 1, U64)
    np.cumsum(hashes * _words(len(hashes) + 1)[0][: len(hashes)], out=sums[1:])
    return sums


def sequence_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences ``starts:ends``."""
    down = _words(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`bytes_hash` reads the hash of any string in ``data``."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(SPACED_WORDS.value[data] * _bytes(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def bytes_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the strings ``starts:ends``."""
    return mix((sums[ends] - sums[starts]) * _bytes(len(sums))[1][starts] + (ends - starts).astype(U64))


def joined_hash(sums: np.ndarray, a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences ``a:b`` followed by ``c:d``, with a <= b <= c <= d;
    equal to :func:`sequence_hash` of the same words in one run."""
    up, down = _words(len(sums))
    right = (sums[d] - sums[c]) * down[c] * up[b - a]
    return mix((sums[b] - sums[a]) * down[a] + right + (b - a + d - c).astype(U64))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + counts[i] - 1`` of all ``i``, joined."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` consecutive words of one text: (hash, first word, text)."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    at = ranges(words.first[:-1], counts)
    return sequence_hash(prefix_sums(words.hashes), at, at + size), at, np.repeat(np.arange(len(counts)), counts)
