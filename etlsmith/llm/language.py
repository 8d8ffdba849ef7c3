"""Language identification by sparse logistic regression on character n-grams.

Letters are read in lower case, everything between them as one space, and all runs
of one to four characters are counted in hashed slots.  Counts are weighted by how few
documents have the slot (TF-IDF) and scaled to length one.  One pass after another
over a bounded sample trains the weights by follow-the-regularised-leader, whose
elastic-net penalty leaves most of them at zero.  A temperature learned from further
rows turns the scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlsmith.llm.words import mix, pieces
from etlsmith.session import settled

SLOT_BITS = 16
LONGEST_GRAM = 4
PART_BYTES = 1 << 17  # text whose n-grams are counted at once, little enough for a processor's cache
MARKED_TEXTS = 64  # texts whose slots are marked at once, one byte a slot; sums of marks must fit into a byte
UNKNOWN = "und"


class Grams(NamedTuple):
    """Slots of each text in order: text ``owner[i]`` has ``count[i]`` n-grams in ``slot[i]``."""

    owner: np.ndarray
    slot: np.ndarray
    count: np.ndarray


@cache
def _lettered() -> np.ndarray:
    """Whether each code point is a letter or a mark."""
    every = np.delete(np.arange(0x110000, dtype=np.uint32), slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    found = pc.replace_substring_regex(pa.array([every]), r"[^\p{L}\p{M}]+", "")[0].as_py()
    lettered = np.zeros(0x110000, bool)
    lettered[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = True
    return lettered


def _occurrences(texts: pa.Array) -> np.ndarray:
    """Every n-gram where it occurs, as the number of its text followed by the bits of its slot."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    lower = pc.if_else(pc.match_substring_regex(lower, r"\p{L}"), lower, "")
    codes = np.frombuffer("".join(f" {t} \n" for t in lower.to_pylist()).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(pc.utf8_length(lower).to_numpy().astype(np.int64) + 3)
    letter = _lettered()[codes]
    # What follows a letter is read too: it stands for the space between words.
    read = letter.copy()
    read[1:] |= letter[:-1]
    read[ends - 1] = read[ends[:-1]] = read[:1] = True
    breaks = np.zeros(len(codes), bool)
    breaks[ends - 1] = True
    read = np.flatnonzero(read)
    letter, breaks = letter[read], breaks[read]
    codes = np.where(letter, codes[read], ord(" ")).astype(np.uint64)
    kind = np.uint32 if len(texts) <= 1 << (32 - SLOT_BITS) else np.uint64
    owner = (np.cumsum(breaks, dtype=kind) - breaks) << kind(SLOT_BITS)
    keys, code, whole = [np.empty(0, kind)], np.zeros(len(codes), np.uint64), ~breaks
    for size in range(1, min(LONGEST_GRAM, len(codes)) + 1):
        n = len(codes) - size + 1
        code = code[:n] * np.uint64(0x100000001B3) + codes[size - 1 :]
        whole = whole[:n] & ~breaks[size - 1 :]
        slot = mix(code + np.uint64(size)) >> np.uint64(64 - SLOT_BITS)
        keys.append((owner[:n] | slot.astype(kind))[whole if size > 1 else letter])
    return np.concatenate(keys)


def grams(texts: pa.Array) -> Grams:
    """Count the character n-grams of whole texts."""
    key = np.sort(_occurrences(texts))
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    count, key = np.diff(first, append=len(key)), key[first].astype(np.int64)
    return Grams(key >> SLOT_BITS, key & ((1 << SLOT_BITS) - 1), count)


def weighted(found: Grams, rarity: np.ndarray, texts: int) -> np.ndarray:
    """TF-IDF weight of each count, with the weights of one text scaled to length one."""
    x = (1 + np.log(found.count)) * rarity[found.slot]
    length = np.sqrt(np.bincount(found.owner, x * x, texts))
    return x / np.maximum(length, 1e-12)[found.owner]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 << SLOT_BITS) + 1, np.int64)
    for batch in batches:
        for part in pieces(batch, "text", PART_BYTES):
            for start in range(0, part.num_rows, MARKED_TEXTS):
                texts = part.column("text").slice(start, MARKED_TEXTS)
                seen = np.zeros((len(texts), 1 << SLOT_BITS), np.uint8)
                seen.reshape(-1)[_occurrences(texts)] = 1
                total[:-1] += np.add.reduce(seen, axis=0, dtype=np.uint8)
                total[-1] += len(texts)
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(total[slots])], ["slot", "n"])


def rarities(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot over all of ``docs``."""
    counted = docs.select("text").mapInArrow(_document_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    total = np.zeros((1 << SLOT_BITS) + 1)
    for slot, n in counted:
        total[slot] = n
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


class Leader:
    """Multinomial weights by follow-the-regularised-leader with an elastic net."""

    def __init__(self, languages: int, rate: float = 1.0, lasso: float = 0.02, ridge: float = 0.02):
        self.rate, self.lasso, self.ridge = rate, lasso, ridge
        self.pulls = np.zeros((1 << SLOT_BITS, languages))
        self.squares = np.zeros_like(self.pulls)

    def weights(self, slots: np.ndarray | slice) -> np.ndarray:
        pulls, squares = self.pulls[slots], self.squares[slots]
        return np.where(np.abs(pulls) > self.lasso, (np.sign(pulls) * self.lasso - pulls) / ((1 + np.sqrt(squares)) / self.rate + self.ridge), 0.0)

    def learn(self, slots: np.ndarray, x: np.ndarray, language: int) -> None:
        """Take one text into account."""
        weights = self.weights(slots)
        miss = shares(x @ weights)
        miss[language] -= 1
        slope = np.outer(x, miss)
        squares = self.squares[slots]
        more = squares + slope**2
        self.pulls[slots] += slope - (np.sqrt(more) - np.sqrt(squares)) / self.rate * weights
        self.squares[slots] = more


def shares(scores: np.ndarray) -> np.ndarray:
    """Scores as probabilities along the last axis."""
    power = np.exp(scores - scores.max(-1, keepdims=True))
    return power / power.sum(-1, keepdims=True)


def _led(rarity: np.ndarray, languages: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = Leader(languages)
        for batch in batches:
            for part in pieces(batch, "text", PART_BYTES):
                found = grams(part.column("text"))
                x = weighted(found, rarity, part.num_rows)
                cuts = np.searchsorted(found.owner, np.arange(part.num_rows + 1))
                for a, b, language in zip(cuts, cuts[1:], part.column("language").to_pylist()):
                    if b > a:
                        leader.learn(found.slot[a:b], x[a:b], language)
        weights = leader.weights(slice(None))
        slots = np.flatnonzero(weights.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(list(weights[slots]), pa.list_(pa.float64()))], ["slot", "weights"])

    return run


class Model(NamedTuple):
    """What is needed to tell languages apart; ``slots`` are those with any weight."""

    languages: list[str]
    rarity: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text and language, and whether the text has letters at all."""
        found = grams(texts)
        x = weighted(found, self.rarity, len(texts))
        row = np.full(1 << SLOT_BITS, len(self.slots))
        row[self.slots] = np.arange(len(self.slots))
        parts = np.vstack([self.weights, np.zeros((1, len(self.languages)))])[row[found.slot]] * x[:, None]
        scores = np.zeros((len(texts), len(self.languages)))
        present, first = np.unique(found.owner, return_index=True)
        if len(present):
            scores[present] = np.add.reduceat(parts, first)
        known = np.zeros(len(texts), bool)
        known[present] = True
        return scores / self.temperature, known


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", PART_BYTES):
                scores, known = model.scores(part.column("text"))
                rows = part.filter(pa.array(known))
                yield pa.RecordBatch.from_arrays([rows.column("language"), pa.array(list(scores[known]), pa.list_(pa.float64()))], ["language", "scores"])

    return run


def calmed(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature, from 1/8 to 8, under which the right languages are likeliest."""
    def surprise(temperature: float) -> float:
        right = shares(scores / temperature)[np.arange(len(scores)), languages]
        return -np.log(np.maximum(right, 1e-300)).sum()

    return min(np.exp2(np.linspace(-3, 3, 97)), key=surprise) if len(scores) else 1.0


def trained(examples: DataFrame, sample: int = 5_000, passes: int = 3) -> Model | None:
    """Learn from rows of ``text`` and ``language``; none if no row has both.

    Document frequencies are counted over all examples.  The weights come from about
    ``sample`` texts, shared out evenly among the languages and chosen by a hash of the
    text, with copies counted once; a fifth of them sets the temperature.
    """
    examples = examples.where("text is not null and language is not null").select("text", "language", F.xxhash64("text").alias("code"))
    found = examples.groupBy("language").agg(F.approx_count_distinct("code").alias("texts")).orderBy("language").collect()
    if not found:
        return None
    rarity = rarities(examples)
    part = F.create_map(*(F.lit(x) for i, r in enumerate(found) for x in (r.language, F.struct(F.lit(i).alias("at"), F.lit(min(1.0, sample / len(found) / r.texts)).alias("share")))))
    chosen = examples.withColumn("part", part[F.col("language")]).where(F.pmod("code", F.lit(1 << 20)) < F.col("part.share") * (1 << 20))
    chosen = settled(chosen.select("text", F.col("part.at").alias("language"), "code").dropDuplicates(["code"]), "examples")
    probe = F.pmod(F.shiftright("code", 20), F.lit(5)) == 0
    order = chosen.where(~probe).withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
    lessons = order.repartition(1).sortWithinPartitions("pass", F.xxhash64("code", "pass")).select("text", "language")
    weights = lessons.mapInArrow(_led(rarity, len(found)), "slot int, weights array<double>").collect()
    model = Model([r.language for r in found], rarity, np.array([r.slot for r in weights], int), np.array([r.weights for r in weights]).reshape(-1, len(found)), 1.0)
    trials = chosen.where(probe).select("text", "language").mapInArrow(_scored(model), "language int, scores array<double>").collect()
    return model._replace(temperature=float(calmed(np.array([r.scores for r in trials]), np.array([r.language for r in trials], int))))


def _named(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in pieces(batch, "text", PART_BYTES):
                scores, known = model.scores(part.column("text"))
                best = np.where(known, scores.argmax(1), len(model.languages))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names[best], pa.string()), pa.array(np.where(known, shares(scores).max(1), 0.0))], ["id", "lang_pred", "score"])

    return run


def identified(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``, the probability that it is right.

    Texts that are null or have no letter are ``und`` with score 0, as is every text
    when there is no model.  Repeated rows and rows without an id are kept.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(id_column), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    named = rows.mapInArrow(_named(model), f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return named.withColumnRenamed("id", id_column)
