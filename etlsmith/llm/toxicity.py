"""Toxicity scores for texts whose insults may be disguised.

A disguised word (``1d1ot``, ``i.d.i.o.t``, ``idiooot``) is seen as a message that a
noisy channel has garbled.  Each of its characters may stand for several letters
or for nothing, at a cost; a Viterbi search finds the reading that the character
model of the language of the corpus finds likeliest.  A second search may also end
words and begin new ones, for whole sentences that are spelled letter by letter.  Words
without digits, marks, single-letter runs or long repetitions have one reading only:
themselves.
The score joins the evidence of all marked words and word beginnings in the restored text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import inf, log, prod
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from etlsmith.llm.stages import kept, perhaps_among
from etlsmith.llm.words import pieces, read_words, sequence_codes, windows
from etlsmith.session import settled

#: Letters that a digit or mark is used for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou", "#": "h"}
#: Marks that are put between letters.
FILLERS = ".-_*~^'`,"
#: Letters, or marks in their place, with white space or marks between any two of them.
SPACED = re.compile(r"(?<!\w)(?<!\w['’])(?:[\w$@€][\s.,\-_*]{1,4}){3,}[\w$@€](?!\w)")
STRETCHED = re.compile(r"(\w)\1\1")
DOUBLED = re.compile(r"(.)\1", re.DOTALL)
UNFILLED = str.maketrans("", "", FILLERS)
EDGE = ".,;:!?\"'()[]{}«»“”…%&*#$|<>"
BEGINNINGS = (4, 5, 6)
SKETCH = 8
#: Words that a worker remembers, and those that it remembers with all their features.
KNOWN_WORDS, KNOWN_FEATURES = 1 << 18, 1 << 16


def folded(letters: str) -> str:
    """Letters beyond the Latin ones, which no disguise stands for, as one symbol for each block of their script.

    So the letter model stays small, whatever languages the corpus has.
    """
    return letters if letters.isascii() else "".join(c if c < "\u0250" else chr(ord(c) & ~0xFF) for c in letters)


class Letters:
    """Log-probability of a letter after the two before it, from counts of folded triples."""

    def __init__(self, triples: dict[str, int]):
        self.triples, self.pairs, self.costs = triples, Counter(), {}
        for triple, n in triples.items():
            self.pairs[triple[:2]] += n

    def cost(self, before: str, letter: str) -> float:
        triple = before + letter
        known = self.costs.get(triple)
        if known is None:
            if len(self.costs) > KNOWN_WORDS:
                self.costs.clear()
            known = self.costs[triple] = -log((self.triples.get(folded(triple), 0) + 0.1) / (self.pairs.get(folded(before), 0) + 4))
        return known


def restored(word: str, letters: Letters, swap: float = 1.0, drop: float = 0.5, breaks: bool = False) -> str:
    """The likeliest plain word behind a disguised one; with ``breaks``, the likeliest words, joined by spaces."""
    word = "".join(word.lower().split())
    if not breaks and LOOKS_LIKE.keys().isdisjoint(word):
        only = word.translate(UNFILLED)
        if not DOUBLED.search(only):
            return only
    # Each path's text is a chain of (text before, letter), so that long runs take time by their length only.
    paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    known = letters.costs
    for c in word:
        if breaks:
            total, state = min([(cost + letters.cost(state, "$"), state) for state, (cost, _) in paths.items() if state != "^^"], default=(inf, ""))
            if state and ("^^" not in paths or total < paths["^^"][0]):
                paths["^^"] = total, (paths[state][1], " ")
        options = [(x, swap) for x in LOOKS_LIKE.get(c, "")] + [(c, 0.0)] * (c.isalpha() or c not in LOOKS_LIKE and c not in FILLERS)
        after: dict[str, tuple[float, tuple | None]] = {}
        droppable = c in FILLERS or c in LOOKS_LIKE and not c.isdigit()
        for state, (cost, text) in paths.items():
            for x, extra in options:
                step = known.get(state + x)
                total, end = cost + extra + (letters.cost(state, x) if step is None else step), state[1] + x
                if end not in after or total < after[end][0]:
                    after[end] = total, (text, x)
            if (droppable or state[1] == c) and (state not in after or cost + drop < after[state][0]):
                after[state] = cost + drop, text
        paths = after
    _, state = min((cost + letters.cost(state, "$"), state) for state, (cost, _) in paths.items())
    text, said = paths[state][1], []
    while text:
        text, x = text
        said.append(x)
    return "".join(reversed(said))


class Reader:
    """Features of words; each distinct word is looked at once."""

    def __init__(self, letters: Letters, wanted: dict[str, float] | None = None):
        self.letters, self.wanted, self.known = letters, wanted, {}
        # Plain words that begin unlike every wanted feature have none.
        self.heads = None if wanted is None else {f[: BEGINNINGS[0]] for f in wanted}

    def word(self, raw: str) -> tuple[str, ...]:
        word = raw.strip(EDGE)
        if not word:
            return ()
        if word.isalpha() and LOOKS_LIKE.keys().isdisjoint(raw) and not STRETCHED.search(word):
            if self.heads is not None and word[: BEGINNINGS[0]] not in self.heads:
                return ()
            found = (word, *(f"{word[:k]}-" for k in BEGINNINGS if len(word) > k))
            return found if self.wanted is None else tuple(f for f in found if f in self.wanted)
        forms = {word}
        # Marks at the edges may be punctuation or letters, as in "$tupid!".
        start = len(raw) - len(raw.lstrip(EDGE))
        before, after = ("".join(c for c in marks if c in LOOKS_LIKE) for marks in (raw[:start], raw[start + len(word) :]))
        for guise in {word, before + word + after}:
            if any(map(str.isalpha, guise)) and (not guise.isalpha() or STRETCHED.search(guise)):
                forms.add(restored(guise, self.letters))
                forms.update(restored(guise, self.letters, breaks=True).split())
        found = forms | {f"{w[:k]}-" for w in forms for k in BEGINNINGS if len(w) > k}
        return tuple(found if self.wanted is None else found & self.wanted.keys())

    def text(self, text: str | None) -> set[str]:
        """Features of a whole text; none for null or empty text."""
        text, known = (text or "").lower(), self.known
        if len(known) > (KNOWN_FEATURES if self.wanted is None else KNOWN_WORDS):
            known.clear()
        found: set[str] = set()
        words, heads, size = {*text.split(), *SPACED.findall(text)}, self.heads, BEGINNINGS[0]
        if heads is not None and not STRETCHED.search(text):
            words = [w for w in words if w[:size] in heads or not w.isalpha()]
        for raw in words:
            hit = known.get(raw)
            if hit is None:
                hit = known[raw] = self.word(raw)
            if hit:
                found.update(hit)
        return found


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = Counter()
    for batch in batches:
        for text in batch.column("text"):
            words.update((text.as_py() or "").lower().split())
            if len(words) > KNOWN_WORDS:
                yield _letter_triples(words)
                words.clear()
    yield _letter_triples(words)


def _letter_triples(words: Counter) -> pa.RecordBatch:
    plain = [w for w in words if w.isalpha() and not STRETCHED.search(w)]
    letters = np.frombuffer("".join([f"^^{w}$" for w in plain]).encode("utf-32-le"), np.uint32).astype(np.int64)
    letters = np.where(letters < 0x250, letters, letters & ~0xFF)  # as folded() does
    times = np.repeat(np.array([words[w] for w in plain], np.int64), [len(w) + 3 for w in plain])
    within = np.flatnonzero((letters[:-2] != ord("$")) & (letters[1:-1] != ord("$")))
    triples, at = np.unique(letters[within] << 42 | letters[within + 1] << 21 | letters[within + 2], return_inverse=True)
    found = np.bincount(at, times[within], len(triples)).astype(np.int64)
    names = ["".join(chr(t >> k & 0x1FFFFF) for k in (42, 21, 0)) for t in triples.tolist()]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found)], ["triple", "n"])


def character_model(docs: DataFrame) -> Letters:
    """Letter triples counted over all texts."""
    counted = docs.select("text").mapInArrow(_triples, "triple string, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    return Letters({r.triple: r.n for r in counted.collect()})


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least hashes of five words in a row, of which edited copies share some."""
    for batch in batches:
        for part in pieces(batch, "text"):
            words = read_words(part.column("text"))
            codes = sequence_codes(words, windows(words, 5)[0], 5).view(np.int64)
            at = np.append(0, np.cumsum(np.maximum(words.counts() - 4, 0)))
            least = [np.unique(codes[a:b])[:SKETCH] for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "text", "toxic")), pa.array(least, pa.list_(pa.int64()))], ["id", "text", "toxic", "sketch"])


def _seen(letters: Letters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(letters)
        for batch in batches:
            for part in pieces(batch, "text", 8 << 20):
                seen = Counter()
                for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                    seen.update((w, toxic) for w in reader.text(text))
                    seen["", toxic] += 1
                names, sides = zip(*seen)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sides, pa.int32()), pa.array(list(seen.values()), pa.int64())], ["feature", "toxic", "n"])

    return run


def learned(docs: DataFrame, labels: DataFrame, letters: Letters, sample: int = 40_000) -> dict[str, float]:
    """Features that mark toxic texts, each with the share of its documents that are toxic.

    ``labels`` has ``id`` and ``toxic``.  At most about ``sample`` labelled rows are
    used, chosen by a hash of their id, and one of each group of edited copies.  A
    feature counts when chance alone would hardly make its documents so toxic.
    """
    labels = labels.where("toxic is not null and id is not null")
    part = min(1.0, sample / max(labels.count(), 1))
    labels = settled(labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(part * (1 << 20))).dropDuplicates(["id"]), "labels")
    texts = perhaps_among(docs, "id", labels).join(labels, "id").select("id", "text", F.col("toxic").cast("int").alias("toxic"))
    texts = settled(texts.mapInArrow(_sketch, "id long, text string, toxic int, sketch array<long>"), "examples")
    shared = texts.select("id", "toxic", F.explode("sketch").alias("code"))
    copies = shared.join(shared.groupBy("code", "toxic").agg(F.min("id").alias("first")), ["code", "toxic"]).where("first < id").select("id").distinct()
    texts = texts.join(copies, "id", "left_anti").select("text", "toxic")
    counts = (
        texts.mapInArrow(_seen(letters), "feature string, toxic int, n long").groupBy("feature")
        .agg(F.coalesce(F.sum(F.when(F.col("toxic") > 0, F.col("n"))), F.lit(0)).alias("bad"), F.sum("n").alias("n"))
    )
    counts = settled(counts.where("bad >= 3 or feature = ''"), "features")
    total = counts.where("feature = ''").first()
    if total is None or not 0 < total.bad < total.n:
        return {}
    usual = total.bad / total.n
    share = (F.col("bad") + 0.5) / (F.col("n") + 1)
    surprise = F.col("bad") * F.log(share / usual) + (F.col("n") - F.col("bad")) * F.log((1 - share) / (1 - usual))
    marked = counts.where((F.col("feature") != "") & (share >= 0.9) & (surprise > log(max(counts.count(), 1)) + 2))
    return {r.feature: r.share for r in marked.select("feature", share.alias("share")).collect()}


def scored(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same rows plus ``score``, 0 to 1: how likely the text is toxic.

    ``labels`` holds ids and ``toxic`` (1 or 0) of the documents to learn from.  A
    text without any marked feature, such as null or empty text, scores 0.05.
    """
    plain = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    letters = character_model(plain)
    weights = learned(plain, labels.select(F.col(id_column).alias("id"), "toxic"), letters)
    model = uuid4().hex

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        reader = kept(model, lambda: Reader(letters, weights))  # with the words it knows from earlier tasks
        return pa.array([1 - 0.95 * prod(1 - weights[f] for f in reader.text(t)) for t in texts.to_pylist()], pa.float64())

    return docs.withColumn("score", score(F.col(f"`{text_column}`")))
