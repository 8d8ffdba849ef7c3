"""SentencePiece encoding with seeded merge dropout, and its exact inverse.

Text is cut into chunks of spaces and the word after them.  In each chunk the best
possible merge is applied again and again; with dropout, each merge that comes up is
skipped with that probability.  Every chunk of every text draws on its own, so a word
may be cut differently each time.  Without dropout the result is the usual one.  All
chunks of a batch that differ, in their text or in what they skip, are merged side by
side in arrays.  Texts stay in Arrow's buffers; only different chunks become Python strings.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from etlsmith.llm.words import mix, runs, text_bytes
from etlsmith.llm.words import pieces as parts_of

CHUNK = re.compile(r" *[^ ]+| +")
SPACE = "▁"
KNOWN_CHUNKS = 1 << 20
#: Longer chunks hardly ever come twice, so they aren't remembered.
LONG_CHUNK = 24
#: Characters that are merged side by side; their arrays fit into a processor's cache.
SIDE_BY_SIDE = 1 << 15
PART_BYTES = 1 << 20
SLOT_BITS = 20
#: No piece, and the rank of no merge.
NONE, NEVER = -(1 << 40), 1 << 62


class Vocabulary:
    """Pieces of a BPE model with byte fallback, and the merges that make them."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self.size = len(model)
        names = [model.id_to_piece(i) for i in range(self.size)]
        plain = {n: i for i, n in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.byte = np.array([names.index(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.text = [names[i].replace(SPACE, " ").encode() for i in range(self.size)]
        for b, i in enumerate(self.byte):
            self.text[i] = bytes([b])
        self.chars = {ord(n.replace(SPACE, " ")): i for n, i in plain.items() if len(n) == 1}
        merges = sorted((plain[n[:k]] * self.size + plain[n[k:]], -model.get_score(i), i) for n, i in plain.items() for k in range(1, len(n)) if n[:k] in plain and n[k:] in plain)
        self.pair = np.array([m[0] for m in merges], np.int64)
        self.rank = np.unique([m[1] for m in merges], return_inverse=True)[1].astype(np.int64)
        self.made = np.array([m[2] for m in merges], np.int64)
        # The merge whose pair has a slot to itself, -1 for a free slot and -2 for one that several pairs share.
        slots = self._slots(self.pair)
        self.slot = np.full(1 << SLOT_BITS, -1, np.int32)
        self.slot[slots] = np.where(np.bincount(slots, minlength=len(self.slot))[slots] > 1, -2, np.arange(len(slots)))

    def encode(self, chunks: list[str], dropout: float, key: int) -> list[bytes]:
        """Piece ids of each chunk of one text as 32-bit integers; ``key`` stands for the text."""
        found, counts = Segmenter(self, dropout).encode(pa.array(chunks, pa.large_string()), chunk_keys(np.array([key]), [len(chunks)]))
        return [own.tobytes() for own in np.split(found, np.cumsum(counts)[:-1])]

    def merged(self, chunks: list[str], skipped: list[tuple[int, ...]]) -> tuple[list[bytes], np.ndarray]:
        """Piece ids of each chunk, and how many merges came up in it.

        ``skipped`` has the numbers of the merges that are not applied, in the order in which they come up.
        """
        skips = np.array([(i, turn) for i, own in enumerate(skipped) for turn in own], np.int64).reshape(-1, 2)
        found, start, counts, turns = self.merge(self.letters(chunks), np.array(list(map(len, chunks)), np.int64), *skips.T)
        return [found[a : a + n].tobytes() for a, n in zip(start.tolist(), counts.tolist())], turns

    def letters(self, chunks: list[str]) -> np.ndarray:
        """The piece of each character of all chunks; -1 less its code for those that the model lacks."""
        known, back = np.unique(np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).astype(np.int64), return_inverse=True)
        return np.array([self.chars.get(c, -1 - c) for c in known.tolist()], np.int64)[back]

    def merge(self, letters: np.ndarray, lengths: np.ndarray, skipper: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids; of each chunk, where its own begin among them, how many it has, and how many merges came up in it.

        ``lengths`` has the number of letters of each chunk.  Chunk ``skipper[i]`` doesn't apply its merge number ``skipped[i]``.
        """
        order, first = np.argsort(-lengths, kind="stable"), np.cumsum(lengths) - lengths
        start, counts, turns, place = (np.empty(len(lengths), np.int64) for _ in range(4))
        place[order] = np.arange(len(order))
        skipper = place[skipper]
        by_place = np.argsort(skipper)
        skipper, skipped = skipper[by_place], skipped[by_place]
        made, at, total = [np.empty(0, np.int32)], 0, 0
        while at < len(order):
            own = order[at : at + max(1, SIDE_BY_SIDE // (int(lengths[order[at]]) + 2))]
            skips = slice(*np.searchsorted(skipper, [at, at + len(own)]))
            found, counts[own], turns[own] = self._merge(letters, first[own], lengths[own], skipper[skips] - at, skipped[skips])
            start[own] = total + np.cumsum(counts[own]) - counts[own]
            made.append(found)
            at, total = at + len(own), total + len(found)
        return np.concatenate(made), start, counts, turns

    def _merge(self, letters: np.ndarray, first: np.ndarray, lengths: np.ndarray, skipper: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merges chunks side by side: one in each column, with a free row above and below."""
        wide, high = len(lengths), int(lengths[0]) + 2
        row = np.arange(high)[:, None]
        inside = (row > 0) & (row <= lengths)
        piece = np.full((high, wide), NONE)
        piece[inside] = letters[(first + row - 1)[inside]]
        skips = np.zeros((int(skipped.max(initial=-1)) + 1, wide), bool)
        skips[skipped, skipper] = True
        # The merge of each piece with the next one, and its rank and row; the least is the best, and the leftmost of equal ones.
        bits = high.bit_length()
        merge = np.full((high, wide), -1)
        merge[:-1] = self._merges(piece[:-1], piece[1:])
        best = np.where(merge >= 0, self.rank[merge] << bits | row, NEVER)
        piece, merge, places = piece.ravel(), merge.ravel(), best.ravel()
        after = np.arange(wide, wide + high * wide)
        before = after - 2 * wide
        turns, turn = np.zeros(wide, np.int64), 0
        while True:
            least = best.min(0)
            column = np.flatnonzero(least < NEVER)
            if not len(column):
                break
            turns[column] += 1
            at = (least[column] & ((1 << bits) - 1)) * wide + column
            if turn < len(skips):
                skip = skips[turn, column]
                places[at[skip]] = NEVER
                at, column = at[~skip], column[~skip]
            gone = after[at]
            then, prior = after[gone], before[at]
            new = piece[at] = self.made[merge[at]]
            piece[gone], places[gone] = NONE, NEVER
            after[at], before[then] = then, at
            # A merged piece makes new pairs with both neighbours.
            pairs = np.concatenate([at, prior])
            found = merge[pairs] = self._merges(np.concatenate([new, piece[prior]]), np.concatenate([piece[then], new]))
            places[pairs] = np.where(found >= 0, self.rank[found] << bits | pairs // wide, NEVER)
            turn += 1
        piece = piece.reshape(high, wide).T
        left = piece != NONE
        counts, piece = left.sum(1), piece[left]
        unknown = np.flatnonzero(piece < 0)
        if len(unknown):
            spelled = [self.byte[list(chr(-1 - c).encode())] for c in piece[unknown].tolist()]
            times = np.ones(len(piece), np.int64)
            times[unknown] = [len(s) for s in spelled]
            counts = np.bincount(np.repeat(np.arange(wide), counts), times, wide).astype(np.int64)
            piece = np.repeat(piece, times)
            piece[piece < 0] = np.concatenate(spelled)
        return piece.astype(np.int32), counts, turns

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair of pieces, or -1."""
        want = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        row = self.slot[self._slots(want)]
        several = np.nonzero(row == -2)
        row[several] = np.minimum(np.searchsorted(self.pair, want[several]), len(self.pair) - 1)
        return np.where(self.pair[row] == want, row, -1)

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode()[1:]


def chunk_keys(text_keys: np.ndarray, counts: list[int] | np.ndarray) -> np.ndarray:
    """A key for each chunk of each text, from the text's key and the chunk's position."""
    return mix(np.repeat(mix(text_keys.astype(np.uint64)), counts) + runs(np.array(counts, np.int64)).astype(np.uint64))


def _drawn(keys: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1."""
    return ((mix(keys) >> np.uint64(11)) + 0.5) * 2.0**-53


class Segmenter:
    """Encodes chunks with dropout.

    It remembers how chunks end without dropout, and how many merges come up in them.
    Draws say how many merges pass before each one that is skipped.  Most chunks skip
    none; of the others, each chunk with the same merges skipped is worked out once.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float):
        self.vocabulary, self.dropout = vocabulary, dropout
        self.scale = np.log1p(-dropout) if dropout < 1 else -np.inf
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.letters, self.pieces = array("q"), array("i")
        #: Of each known chunk: where its letters and pieces are, how many it has, and how many merges come up.
        self.first, self.length, self.start, self.count, self.turns = (array("q") for _ in range(5))

    def _numbers(self, names: list[str]) -> np.ndarray:
        """The number of each chunk among the known ones."""
        new = [n for n in dict.fromkeys(names) if n not in self.known]
        if new:
            letters, length = self.vocabulary.letters(new), np.array(list(map(len, new)), np.int64)
            first, none = len(self.letters) + np.cumsum(length) - length, np.empty(0, np.int64)
            found, start, counts, turns = self.vocabulary.merge(letters, length, none, none)
            self.known.update(zip(new, range(len(self.first), len(self.first) + len(new))))
            for held, own in ((self.first, first), (self.length, length), (self.start, start + len(self.pieces)), (self.count, counts), (self.turns, turns), (self.letters, letters), (self.pieces, found)):
                held.frombytes(own.tobytes())
        return np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))

    def _skips(self, number: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Chunks that skip merges and which of these skip the same; then every skipped merge, with the first chunk of those."""
        turn = np.floor(np.log(_drawn(keys)) / self.scale)
        rest = np.flatnonzero(turn < np.frombuffer(self.turns, np.int64)[number])
        turn, keys, number = turn[rest], keys[rest], number[rest]
        # Numbers start far from turns, so that no chunk's code is that of another one's skips.
        length, code, at, skips = np.frombuffer(self.length, np.int64)[number], mix(number + (1 << 40)), np.arange(len(rest)), []
        while len(at):
            skips.append((at, turn.astype(np.int64)))
            code[at] = mix(code[at] + skips[-1][1].astype(np.uint64))
            turn += 1 + np.floor(np.log(_drawn(keys[at] + np.uint64(len(skips)))) / self.scale)
            # Each merge takes a letter's place, and there are less than three pairs to merge for each letter.
            more = turn < np.minimum(length[at] - 1 + len(skips), 3 * length[at])
            at, turn = at[more], turn[more]
        _, one, same = np.unique(code, return_index=True, return_inverse=True)
        place = np.full(len(rest), -1)
        place[one] = np.arange(len(one))
        skipper, skipped = map(np.concatenate, zip(*skips)) if skips else (at, at)
        skipper = place[skipper]
        return rest, same, skipper[skipper >= 0], skipped[skipper >= 0]

    def encode(self, chunks: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all chunks, and how many each has; a chunk's key decides what is skipped."""
        if len(self.first) > KNOWN_CHUNKS:
            self._forget()
        different = chunks.dictionary_encode()
        long = pc.greater(pc.utf8_length(different.dictionary), LONG_CHUNK)
        which = different.indices.to_numpy()
        number = self._numbers(pc.if_else(long, "", different.dictionary).to_pylist())[which]
        start, counts = (np.frombuffer(x, np.int64)[number] for x in (self.start, self.count))
        known = len(self.pieces)

        def put(at: np.ndarray, same: np.ndarray, *ways: np.ndarray) -> None:
            found, first, n, _ = self.vocabulary.merge(*ways)
            start[at], counts[at] = len(self.pieces) + first[same], n[same]
            self.pieces.frombytes(found.tobytes())

        if self.scale:
            rest, same, skipper, skipped = self._skips(number, keys)
            one = np.empty(same.max(initial=-1) + 1, np.int64)
            one[same] = number[rest]
            first, length = (np.frombuffer(x, np.int64)[one] for x in (self.first, self.length))
            put(rest, same, np.frombuffer(self.letters, np.int64)[np.repeat(first, length) + runs(length)], length, skipper, skipped)
        whole = np.flatnonzero(long.to_numpy(zero_copy_only=False)[which])
        if len(whole):
            own = chunks.take(pa.array(whole)).to_pylist()
            length = np.array(list(map(len, own)), np.int64)
            skipper, turn = np.repeat(np.arange(len(own)), 3 * length), runs(3 * length)
            skip = _drawn(keys[whole][skipper] + turn.astype(np.uint64)) < self.dropout
            put(whole, np.arange(len(own)), self.vocabulary.letters(own), length, skipper[skip], turn[skip])
        made = np.frombuffer(self.pieces, np.int32)[np.repeat(start, counts) + runs(counts)]
        del self.pieces[known:]
        return made, counts


def text_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, bytes, np.ndarray]:
    """All chunks, how many each text has, and the texts' bytes and the offsets between them.

    Each text gets a space in front, as the model wants it; null and empty texts have no chunks.
    """
    data, offsets = text_bytes(texts)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)
    offsets = offsets + np.append(0, np.cumsum(filled))
    space = data == 32
    begins = space & ~np.append(False, space[:-1])[: len(space)]
    begins[offsets[:-1][filled]] = True
    start = np.flatnonzero(begins)
    held = data.tobytes()
    chunks = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(np.append(start, len(data))), pa.py_buffer(held))
    return chunks, np.diff(np.searchsorted(start, offsets)), held, offsets


def segmented(docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0, text_column: str = "text") -> DataFrame:
    """The same rows plus ``pieces`` (ids) and ``lossless`` (whether they decode to the text).

    Draws depend on ``seed``, the whole text and the place in it, so equal texts get
    equal pieces.  Null and empty texts have no pieces.
    """

    @F.arrow_udf(StructType([StructField("pieces", ArrayType(IntegerType())), StructField("lossless", BooleanType())]))
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        segmenter, spelling = Segmenter(vocabulary, dropout), pa.array(vocabulary.text, pa.large_binary())
        for texts, keys in columns:
            found, right = [], []
            for part in parts_of(pa.RecordBatch.from_arrays([texts, keys], ["text", "key"]), "text", PART_BYTES):
                chunks, counts, held, offsets = text_chunks(part.column("text"))
                ids, sizes = segmenter.encode(chunks, chunk_keys(part.column("key").to_numpy(), counts))
                ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
                ids = pa.array(ids)
                _, at, decoded = spelling.take(ids).buffers()
                at, decoded = np.frombuffer(at, np.int64)[ends].tolist(), decoded.to_pybytes() if decoded else b""
                offsets = offsets.tolist()
                right += [decoded[a:b] == held[c:d] for a, b, c, d in zip(at, at[1:], offsets, offsets[1:])]
                found.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids))
            made = pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([made, pa.array(right, pa.bool_())], ["pieces", "lossless"])

    text = F.col(f"`{text_column}`")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("pieces", "lossless")]
    rows = docs.select(*own, run(text, F.xxhash64(text, F.lit(seed))).alias("_made"))
    return rows.select(*own, "_made.pieces", "_made.lossless")
