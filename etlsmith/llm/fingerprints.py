"""Fingerprints made of a text's most improbable byte windows.

The entropy of a 32-byte window says what kind of content it holds; kinds that are
rare in the corpus make better features.  In every stretch of a text the window of
the rarest kind wins a vote, and windows with enough votes are the features.  Short
texts have few of these, so windows of eight bytes join in: all of them up to 96 bytes,
and ever fewer beyond, always those of the least codes, so that texts of almost equal
length choose the same ones.  Where a phrase comes again and again all windows tie and
none wins, so texts that mostly repeat themselves have features for their repetitions
too.  Features go into a chain of Bloom filters, 160 to a filter, so a fingerprint grows
with its text.  Two fingerprints are compared by the bits that their filters share beyond
what chance would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from etlsmith.llm.words import joined, mix, pieces, runs, smallest, text_bytes

WIDTH, STRETCH, VOTES = 32, 16, 4
SHORT_TEXT, SHORT_WIDTH = 96, 8
#: Longer texts would take two windows of eight bytes or fewer, beside hundreds of others.
MOST_SHORT = 4096
#: Lengths of phrases whose repetition leaves no window enough votes.
TIED = (1, 2, 3, 4, 8, 16, 32)
KINDS = 256
FILTER_BYTES, PER_FILTER, BITS_EACH = 256, 160, 5

_COUNT = np.arange(WIDTH + 1)
#: c log2 c for each count c, in fixed point, so that sums don't drift.
_WEIGHT = np.round(_COUNT * np.log2(np.maximum(_COUNT, 1)) * 2**20).astype(np.int64)
_CODE = mix(np.arange(1, 257))


def window_kinds(data: np.ndarray) -> np.ndarray:
    """Entropy of each window of ``WIDTH`` bytes, in ``KINDS`` steps."""
    n = len(data) - WIDTH + 1
    if n < 1:
        return np.empty(0, np.uint8)
    ahead, behind = np.ones(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WIDTH):
        same = data[:-lag] == data[lag:]
        ahead[:-lag] += same
        behind[lag:] += same
    total = np.empty(n, np.int64)
    total[0] = _WEIGHT[np.bincount(data[:WIDTH])].sum()
    leaving, coming = ahead[: n - 1], behind[WIDTH:]
    total[1:] = (_WEIGHT[leaving - 1] - _WEIGHT[leaving] + _WEIGHT[coming + 1] - _WEIGHT[coming])
    np.cumsum(total, out=total)
    return (KINDS - 1 - total * (KINDS - 1) // _WEIGHT[WIDTH]).astype(np.uint8)


def _owned(offsets: np.ndarray, span: int, n: int) -> np.ndarray:
    """Which of the first ``n`` positions have ``span`` bytes of their own text after them."""
    left = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n)
    return left >= span


def _repetitions(data: np.ndarray) -> np.ndarray:
    """A code for every ``WIDTH`` short windows that repeat a near one, or all distinct ones if none does.

    Codes are numbered, so that two texts share more of them the longer both repeat the same phrase.
    """
    start = np.arange(len(data) - SHORT_WIDTH + 1)
    codes = joined(_CODE[data], 0x9E3779B97F4A7C15, start, start + SHORT_WIDTH)
    again = np.zeros(len(codes), bool)
    for lag in TIED:
        same = codes[lag:] == codes[:-lag]
        again[lag:] |= same
        again[:-lag] |= same
    if not again.any():
        return np.unique(codes)
    codes = codes[again]
    least = np.minimum.reduceat(codes, np.arange(0, len(codes), WIDTH))
    return mix(least + np.arange(len(least), dtype=np.uint64))


def _repetitive(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts repeat themselves for half of their length or more."""
    sizes, found = np.diff(offsets), np.zeros(len(offsets) - 1, bool)
    for lag in (3, WIDTH):
        same = np.zeros(len(data) + 1, np.int64)
        np.cumsum(data[:-lag] == data[lag:], out=same[1 : max(len(data) - lag, 0) + 1])
        inner = np.maximum(sizes - lag, 0)
        found |= 2 * (same[offsets[:-1] + inner] - same[offsets[:-1]]) >= np.maximum(inner, 1)
    return found


def _numbered(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Gives codes that a text has several times a new value each time, so that repetitions count."""
    order = np.lexsort((codes, owner))
    place = np.arange(len(codes))
    again = np.append(False, (codes[order][1:] == codes[order][:-1]) & (owner[order][1:] == owner[order][:-1]))[: len(codes)]
    number = place - np.maximum.accumulate(np.where(again, 0, place)) if len(codes) else place
    made = codes.copy()
    made[order] = np.where(again, mix(codes[order] + number.astype(np.uint64)), codes[order])
    return made


def features(texts: pa.Array, rarity: np.ndarray) -> list[np.ndarray]:
    """Codes of the chosen windows of each text, in order.

    Texts of fewer than eight bytes are one feature, and only empty ones have none.
    """
    data, offsets = text_bytes(texts)
    n = max(len(data) - WIDTH + 1, 0)
    rank = rarity[window_kinds(data)].astype(np.uint64) << np.uint64(40) | np.arange(n, dtype=np.uint64)
    chosen = np.zeros(n, bool)
    if n >= STRETCH:
        best = smallest(rank, STRETCH)
        best = best[_owned(offsets, STRETCH + WIDTH - 1, len(best))] & np.uint64(2**40 - 1)
        at, votes = np.unique(best, return_counts=True)
        chosen[at[votes >= VOTES].astype(np.int64)] = True
    sizes = np.diff(offsets)
    start = np.flatnonzero(chosen)
    codes = joined(_CODE[data], 0x9E3779B97F4A7C15, start, start + WIDTH)
    width = np.minimum(sizes, SHORT_WIDTH)
    counts = np.where((width > 0) & (sizes < MOST_SHORT), sizes - width + 1, 0)
    first = np.repeat(offsets[:-1], counts) + runs(counts)
    short = _numbered(joined(_CODE[data], 0x9E3779B97F4A7C15, first, first + np.repeat(width, counts)), np.repeat(np.arange(len(sizes)), counts))
    share = np.minimum(1.0, (SHORT_TEXT / np.maximum(sizes, 1)) ** 2)
    least = short <= np.repeat(share * float(2**64 - 2**12), counts).astype(np.uint64)
    start, codes = np.append(start, first[least]), np.append(codes, short[least])
    order = np.argsort(start, kind="stable")
    start, codes = start[order], codes[order]
    if not len(texts):
        return []
    found = np.split(codes, np.searchsorted(start, offsets[1:-1]))
    bare = np.array([len(own) == 0 for own in found])
    for i in np.flatnonzero((sizes >= SHORT_TEXT) & (bare | _repetitive(data, offsets))):
        found[i] = np.append(_repetitions(data[offsets[i] : offsets[i + 1]]), found[i])
    return found


def filters(codes: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters that holds ``codes``, a row each."""
    chain = np.zeros((-(-len(codes) // PER_FILTER), FILTER_BYTES * 8), np.uint8)
    row = np.arange(len(codes)) // PER_FILTER
    for i in range(BITS_EACH):
        chain[row, (codes >> np.uint64(11 * i)).astype(np.int64) & 2047] = 1
    return np.packbits(chain, axis=1)


def likeness(a: str, b: str) -> float:
    """0 to 1: bits that two fingerprints share beyond chance; 1 for equal ones."""
    if a == b:
        return 1.0
    a, b = sorted((np.frombuffer(bytes.fromhex(x), np.uint64).reshape(-1, FILTER_BYTES // 8) for x in (a, b)), key=len)
    if not len(a):
        return 0.0
    bits_a, bits_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    best = np.empty(len(a))
    for i, own in enumerate(a):
        shared = np.bitwise_count(own & b).sum(1, dtype=np.int64)
        chance = bits_a[i] * bits_b / (8 * FILTER_BYTES)
        best[i] = np.clip((shared - chance) / np.maximum(np.maximum(bits_a[i], bits_b) - chance, 1), 0, 1).max()
    return float((best * bits_a).sum() / bits_b.sum()) if bits_b.sum() > bits_a.sum() else float(np.average(best, weights=bits_a))


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.zeros(KINDS, np.int64)
        for part in pieces(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            kinds = window_kinds(data)
            found += np.bincount(kinds[_owned(offsets, WIDTH, len(kinds))], minlength=KINDS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(KINDS)), pa.array(found)], ["kind", "n"])


def kind_rarity(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Rank of each kind of window by how seldom all texts have it, rarest first.

    Kinds of hardly any entropy, such as rows of one character, come last.
    """
    counted = docs.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(_kinds, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n"))
    number = {r.kind: r.n for r in counted.collect()}
    order = sorted(range(KINDS), key=lambda k: (k < KINDS // 4, number.get(k, 0), k))
    rank = np.empty(KINDS, np.uint8)
    rank[order] = np.arange(KINDS)
    return rank


def fingerprints(texts: pa.Array, rarity: np.ndarray) -> list[str]:
    """Each text's fingerprint in hexadecimal digits; null reads as empty."""
    made = []
    for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        made += [filters(codes).tobytes().hex() for codes in features(part.column("text"), rarity)]
    return made


def fingerprint(rarity: np.ndarray):
    """``fingerprints`` as a column function."""
    return F.arrow_udf(lambda texts: pa.array(fingerprints(texts, rarity), pa.string()), StringType())


@F.arrow_udf(DoubleType())
def _likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([likeness(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def alike(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, 0 to 1; null reads as the fingerprint of empty text."""
    return _likenesses(a, b)
