"""Words and word sequences of whole texts as NumPy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are read in small pieces
straight from Arrow's buffers, so memory does not follow the batch size.
Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[32, *range(9, 14)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = np.where(_WORD_BYTE, mix(np.arange(1, 257)), np.uint64(0))
_FACTOR, _GRAM = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the powers 0 to n - 1, modulo 2 to the 64."""
    known = _powers.get(factor)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), factor, np.uint64)
        steps[0] = 1
        known = _powers[factor] = np.multiply.accumulate(steps)
    return known[:n]


def joined(codes: np.ndarray, factor: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``codes[start:end]``, wherever it stands."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(factor, len(codes)), out=total[1:])
    moved = (total[end] - total[start]) * powers(pow(factor, -1, 1 << 64), len(codes) + 1)[start]
    return mix(moved + (end - start).astype(np.uint64))


def runs(counts: np.ndarray) -> np.ndarray:
    """0 to count - 1 for each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


class Words(NamedTuple):
    """The words of a piece of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end``
    are byte positions in ``data``, ``offsets`` those of the texts.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``size`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths) - lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, at, held = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def read_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` folds A to Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD_BYTE[data]
    begins, finishes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[1:-1][heads]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    finishes[tails] = inside[1:-1][tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    code = joined(_BYTE_CODE[data], _FACTOR, start, end)
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, code)


def sequence_codes(words: Words, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hash of the ``length`` words from each position in ``start``."""
    return joined(words.code, _GRAM, start, start + length)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every run of ``size`` words within one text."""
    counts = np.maximum(words.counts() - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    return words.first[:-1][owner] + runs(counts), owner


def smallest(codes: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` neighbouring codes."""
    wide = 1
    while 2 * wide <= span:
        codes = np.minimum(codes[: len(codes) - wide], codes[wide:])
        wide *= 2
    rest = span - wide
    return np.minimum(codes[: len(codes) - rest], codes[rest:]) if rest else codes
