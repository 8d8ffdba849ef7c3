"""Quality rules whose cutoffs keep false rejections under a proven limit.

Two base rules need no labels: too few words, and too many words in repeated
eight-word windows.  Two more rules measure the share of symbols and the share of
words that repeat the word before them.  Labelled documents that pass the base
rules are the holdout, split into strata; copies of a text are one piece of evidence.  In each stratum a rule's cutoff moves
from lenient to strict as long as an exact binomial bound shows that good
documents are lost at no more than the rule's part of ``limit``.  The confidence
is shared among all rules and strata (Bonferroni); a fixed order of cutoffs needs
no further correction.  Of the proven cutoffs, the one that separates the labels
best is used.  A stratum with too few labels for a proof loses nothing to these rules.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from etlsmith.llm.stages import keep_nothing
from etlsmith.llm.words import pieces, read_words, sequence_codes, windows

REPEAT_WORDS = 8
RULES = {"symbols": ("n_symbols", "word_chars"), "echoes": ("n_echoes", "n_words")}
LOSS_WEIGHT = 20  # a share of good documents lost weighs as much as so many times that share of bad ones caught
LEAST_GAIN = 0.01  # a rule that gains less is not used
STEPS = 100  # cutoffs per rule, evenly spaced from 0 to 1
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes")

_CHARACTER = np.ones(256, np.int64)
_CHARACTER[[32, *range(9, 14), *range(0x80, 0xC0)]] = 0
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for each text; null reads as empty."""
    words = read_words(texts)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return total[at[1:]] - total[at[:-1]]

    start, owner = windows(words, REPEAT_WORDS)
    code = sequence_codes(words, start, REPEAT_WORDS) + owner.astype(np.uint64)
    order = np.argsort(code)
    same = code[order][1:] == code[order][:-1]
    twice = start[order[np.append(same, False) | np.append(False, same)]] if len(order) else start
    edges = np.zeros(len(words.code) + 1, np.int64)
    edges[twice] += 1
    edges[twice + REPEAT_WORDS] -= 1
    echo = np.append(False, words.code[1:] == words.code[:-1])[: len(words.code)]
    echo[words.first[:-1][words.counts() > 0]] = False
    repeated = []
    for text in texts.to_pylist():
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")] if text else []
        repeated.append(len(lines) - len(set(lines)))
    return [words.counts(), per_text(_CHARACTER[words.data], words.offsets), per_text(_SYMBOL[words.data], words.offsets),
            np.array(repeated, np.int64), per_text(np.cumsum(edges[:-1]) > 0, words.first), per_text(echo, words.first)]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def measured(texts: pa.Array) -> pa.Array:
    keep_nothing()
    found = [text_counts(part.column("text")) for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
    columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], COUNTS)


def chance_of_so_few(lost: int, n: int, rate: float) -> float:
    """Probability of at most ``lost`` events in ``n`` trials at ``rate`` each."""
    term = lambda k: exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(rate) + (n - k) * log1p(-rate))
    return sum(map(term, range(lost + 1)))


def proven_cutoff(good: np.ndarray, bad: np.ndarray, rate: float, doubt: float) -> int | None:
    """Cutoff in steps from labelled counts per step, or none when nothing can be proven.

    Documents at or above the cutoff are rejected.
    """
    n, best, ties = int(good.sum()), LEAST_GAIN, []
    for cutoff in range(len(good) - 1, 0, -1):
        lost = int(good[cutoff:].sum())
        if lost >= n * rate or chance_of_so_few(lost, n, rate) > doubt:
            break
        gain = bad[cutoff:].sum() / max(bad.sum(), 1) - LOSS_WEIGHT * lost / n
        if gain > best:
            best, ties = gain, [cutoff]
        elif ties and gain == best:
            ties.append(cutoff)
    return ties[len(ties) // 2] if ties else None


def _share(rule: str) -> Column:
    part, whole = (F.col("counts")[c] for c in RULES[rule])
    return F.coalesce(F.least(F.floor(STEPS * F.try_divide(part, whole)), F.lit(STEPS)), F.lit(0)).cast("int")


def judged(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.05, doubt: float = 0.05,
           min_words: int = 20, max_repeat_percent: int = 30, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same rows plus ``counts`` (a struct), ``base_failed`` and ``kept``.

    ``labels`` holds ids and ``quality`` (1 good, 0 bad; rows with a null are not
    used).  ``stratum`` is a column with few values; null is one of them.  A text
    that is null, empty or blank has no words and fails the base rules.
    """
    own = [c for c in docs.columns if c not in ("counts", "base_failed", "kept")]
    rows = docs.select(*(F.col(f"`{c}`") for c in own), measured(F.col(f"`{text_column}`")).alias("counts"))
    count = F.col("counts")
    rows = rows.withColumn("base_failed", (count["n_words"] < min_words) | (100 * count["n_repeat_words"] > max_repeat_percent * count["n_words"]))

    group = F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit(""))
    holdout = rows.select(F.col(f"`{id_column}`").alias("id"), group.alias("stratum"), F.xxhash64(f"`{text_column}`").alias("code"), "base_failed", *(_share(r).alias(r) for r in RULES)).where("not base_failed")
    known = labels.where("quality is not null").select(F.col(id_column).alias("id"), F.col("quality"))
    tally = (
        holdout.join(known, "id").select("stratum", "code", "quality", *RULES).distinct()
        .select("stratum", "quality", F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.col(r))))).alias("rule", "step"))
        .groupBy("stratum", "rule", "step", "quality").count().collect()
    )
    seen = {}
    for r in tally:
        seen.setdefault((r.stratum, r.rule), np.zeros((2, STEPS + 1), np.int64))[int(r.quality > 0), r.step] += r["count"]
    cutoffs = {k: proven_cutoff(x[1], x[0], limit / len(RULES), doubt / len(seen)) for k, x in seen.items()}
    rejected = F.col("base_failed")
    for (name, rule), cutoff in sorted(cutoffs.items()):
        if cutoff is not None:
            rejected = rejected | ((group == name) & (_share(rule) >= cutoff))
    return rows.withColumn("kept", ~rejected)
