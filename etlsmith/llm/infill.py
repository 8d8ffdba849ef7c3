"""Fill-in-the-middle training texts: the middle of a document is moved to its end.

A text is cut between units (words of A to Z, or single other characters).  Unit
borders are found in UTF-8 bytes, while lengths are reported in characters.  An
index of the exceptions translates between the two: it holds only the characters
of several bytes, so a stretch of plain ASCII costs nothing but a subtraction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlsmith.llm.words import pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class CharacterIndex:
    """Positions of characters and bytes in UTF-8 ``data``, each found from the other."""

    def __init__(self, data: np.ndarray):
        self.first_bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.first_bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.append(0, np.cumsum(excess))
        self.characters_before = self.first_bytes - self.excess[:-1]

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Number of characters before each byte position ``at``, which must start a character."""
        return at - self.excess[np.searchsorted(self.first_bytes, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Byte position of each character number ``at``."""
        return at + self.excess[np.searchsorted(self.characters_before, at)]


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a unit starts, in texts that lie between ``offsets``."""
    letter = _LETTER[data]
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[offsets[:-1][offsets[:-1] < len(data)]] = False
    return np.flatnonzero(~inside & ((data & 0xC0) != 0x80))


def _arranged(plain_from: int, spm_below: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield arrange(part, plain_from, spm_below)

    return run


def arrange(part: pa.RecordBatch, plain_from: int, spm_below: int) -> pa.RecordBatch:
    """Cut and reorder the texts of one batch by its columns ``draw``."""
    data, offsets = text_bytes(part.column("text"))
    starts = unit_starts(data, offsets)
    first = np.searchsorted(starts, offsets)
    units = np.diff(first)
    draws = part.column("draw").flatten().to_numpy().reshape(-1, 4)
    cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
    at = np.append(starts, len(data))[first[:-1, None] + cuts]
    characters = CharacterIndex(data)
    begin, one, two = (characters.characters(x) for x in (offsets[:-1], at[:, 0], at[:, 1]))
    outputs, forms = [], []
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        text = data[a:b].tobytes()
        if not text or draws[i, 2] % 100 >= plain_from or any(mark in text for mark in MARKS):
            forms.append("plain")
            outputs.append(text)
            continue
        prefix, middle, suffix = text[: at[i, 0] - a], text[at[i, 0] - a : at[i, 1] - a], text[at[i, 1] - a :]
        if draws[i, 3] % 100 < spm_below:
            forms.append("spm")
            outputs.append(b"".join((MARKS[1], suffix, MARKS[0], prefix, MARKS[2], middle)))
        else:
            forms.append("psm")
            outputs.append(b"".join((MARKS[0], prefix, MARKS[1], suffix, MARKS[2], middle)))
    plain = np.array(forms) == "plain"
    return pa.RecordBatch.from_arrays(
        [part.column("id"), pa.array(units), pa.array(forms, pa.string()), pa.array(one - begin, mask=plain), pa.array(two - one, mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
        ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
    )


def infilled(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
) -> DataFrame:
    """One row per document: id, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` tells the order of the parts: ``psm`` (prefix, suffix, middle), ``spm``
    or ``plain``, the text as it is.  All choices follow from ``seed`` and the id, so
    repeated rows, a lost task or a second run give the same output.  Empty and null
    texts stay plain, as do texts that hold one of the marks; their lengths are null.
    Rows without an id are all cut by the same draw.  Other columns are left out.
    """
    identity = F.col(f"`{id_column}`")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(identity.cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    rows = docs.select(identity.alias("id"), F.col(f"`{text_column}`").alias("text"), draws.alias("draw"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = rows.mapInArrow(_arranged(100 - plain_percent, spm_percent), f"id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")
    return cut.withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The document's text, from an output and its form."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )
