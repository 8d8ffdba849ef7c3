"""Packing documents into training sequences of several permitted lengths.

Documents are dealt at random into shards, and each shard is packed on its own,
longest first.  A piece goes where it leaves the least room.  If no open sequence
has room, a new one opens in the length that costs least per token it can be expected
to hold, given the pieces still to come.  Long sequences cost more than short ones of
the same tokens, because attention grows with their square.  In the end each sequence shrinks to the least permitted length that holds
its contents.  Documents longer than the longest sequence are cut into several
pieces, and nothing is dropped.
"""

from __future__ import annotations

import os
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from etlsmith.llm.stages import kept
from etlsmith.session import settled

LENGTHS = (1024, 2048, 4096, 8192)
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 1 << 18
SEQUENCE = "shard int, number long, capacity int, used int, doc_ids array<long>, starts array<long>, lengths array<int>"


def expected_fill(room: int, sizes: list[int], at: int) -> int:
    """How much of ``room`` the pieces from ``at`` on can fill, the greatest first; ``sizes`` are negative and rise."""
    left = room
    while left and (at := bisect_left(sizes, -left, at)) < len(sizes):
        left += sizes[at]
        at += 1
    return room - left


def pack(pieces: list[tuple[int, int | None, int]], lengths: tuple[int, ...] = LENGTHS, overhead: int = 64, even: int = 24_576) -> list[tuple[int, list]]:
    """Sequences as (capacity, pieces) from pieces (length, id, start).

    ``overhead`` is what a sequence costs besides its tokens.  At length ``even``
    attention costs as much as everything else.
    """
    pieces = sorted(pieces, key=lambda p: (-p[0], p[1] is None, p[1] or 0, p[2]))
    sizes = [-p[0] for p in pieces]
    cost = {c: c + c * c / even + overhead for c in lengths}
    room: list[tuple[int, int]] = []
    held: list[list] = []
    for n, piece in enumerate(pieces, 1):
        size = piece[0]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            space, i = room.pop(at)
        else:
            space = min((c for c in lengths if c >= size), key=lambda c: (cost[c] / (size + expected_fill(c - size, sizes, n)), c))
            i = len(held)
            held.append([])
        held[i].append(piece)
        if space > size:
            insort(room, (space - size, i))
    return [(next(c for c in lengths if c >= sum(p[0] for p in own)), own) for own in held]


def _pack_shard(lengths: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, shard = [], 0
        for batch in batches:
            if batch.num_rows:
                shard = batch.column("shard")[0].as_py()
            pieces += zip(*(batch.column(c).to_pylist() for c in ("length", "id", "start")))
        made = pack(pieces, lengths)
        for at in range(0, len(made), 10_000):
            part = made[at : at + 10_000]
            yield pa.RecordBatch.from_arrays([
                pa.array([shard] * len(part), pa.int32()), pa.array(range(at, at + len(part)), pa.int64()), pa.array([c for c, _ in part], pa.int32()),
                pa.array([sum(p[0] for p in own) for _, own in part], pa.int32()), pa.array([[p[1] for p in own] for _, own in part], pa.list_(pa.int64())),
                pa.array([[p[2] for p in own] for _, own in part], pa.list_(pa.int64())), pa.array([[p[0] for p in own] for _, own in part], pa.list_(pa.int32())),
            ], ["shard", "number", "capacity", "used", "doc_ids", "starts", "lengths"])

    return run


def packed(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, shard_rows: int = 100_000, id_column: str = "doc_id", tokens_column: str = "n_tokens") -> DataFrame:
    """One row per sequence: ``shard`` and ``number`` name it, ``capacity`` and ``used`` are its length
    and contents in tokens, and ``doc_ids``, ``starts`` and ``lengths`` list the pieces of documents in it.

    Documents of null or no tokens take up no room and appear in no sequence.
    """
    lengths = tuple(sorted(lengths))
    tokens = F.col(f"`{tokens_column}`").cast("long")
    rows = settled(docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), tokens.alias("tokens")), "lengths").where("tokens > 0")
    shards = max(1, -(-rows.count() // shard_rows))
    pieces = rows.select("id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(lengths[-1]).cast("long"))).alias("start"))
    pieces = pieces.select("id", "start", F.least(F.lit(lengths[-1]), F.col("tokens") - F.col("start")).cast("int").alias("length"))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "start"), F.lit(shards)).cast("int"))
    return dealt.repartitionByRange(shards, "shard").groupBy("shard").applyInArrow(_pack_group(lengths), SEQUENCE)


def _pack_group(lengths: tuple[int, ...]):
    def run(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_pack_shard(lengths)(iter(rows.to_batches())))

    return run


def token_counts(tokenizer_dir: str, file: str = "byte_bpe_50k.tiktoken"):
    """A column function that counts a text's tokens in a byte-level vocabulary; null has none.

    Without double spaces, tokens never cross a space, so words are counted one by
    one and remembered.
    """
    with open(os.path.join(tokenizer_dir, file), "rb") as ranks:
        vocabulary = ranks.read()

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        number = kept(vocabulary, lambda: _token_counter(vocabulary))
        return pa.array([number(t.as_py()) for t in texts], pa.int64())

    return count


class _WordTokens(dict):
    """Tokens of each word after a space, counted once."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self.encode(f" {word}"))
        return n


def _token_counter(vocabulary: bytes) -> Callable[[str | None], int]:
    """Counts a text's tokens, and remembers the words it has seen."""
    from tiktoken import Encoding

    ranks = {b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    encode = Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    known = _WordTokens(encode)

    def number(text: str | None) -> int:
        if not text or "  " in text:
            return len(encode(text or ""))
        if len(known) > KNOWN_WORDS:
            known.clear()
        first, *words = text.split(" ")
        return len(encode(first)) + sum(map(known.__getitem__, words))

    return number
