"""Conversations as training text, with a loss mask and a way back.

A turn holds typed parts.  Text parts are written out; images, audio and documents
become placeholders in their place, while their references and the tokens that they
will take up are listed beside the text.  Control strings start with ``<|``; where
a text has that itself, or ends in ``<``, a backslash follows the ``<``, so no text can
end its turn, however it is split into parts, and reading back restores every character.  Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that one unit of an attachment takes: a tile of an image, a second of audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
END = "<|end|>\n"
#: What stands for an attachment in texts that are read back: Unicode's object replacement character.
ATTACHMENT = "\ufffc"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"<(?=\||\z)", r"<\\")


def unescaped(text: Column) -> Column:
    # Backslashes of the text itself are doubled, so an odd one after "<" was put there.
    return F.replace(F.regexp_replace(text, r"<\\((?:\\\\)*+)(?!\\)", "<$1"), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text; null reads as empty."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), none.cast("string").alias("ref"), none.cast("long").alias("units")))


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``parts`` is an array of structs with ``kind`` (text, image, audio, document),
    ``text``, ``ref`` and ``units``.  Returns ``conv_id``, ``formatted``, ``loss``
    (start and length, in characters, of each assistant turn), ``attachments``
    (turn, kind, ref, tokens, in order) and ``attachment_tokens``.

    Turns stand in order of ``turn``, null first, and ties in order of role and
    content; repeated rows are repeated turns.  Null parts, roles and texts read as empty.
    """
    part = lambda p: F.when(p["kind"] == "text", escaped(F.coalesce(p["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), F.when(p["kind"].isin(*UNIT_TOKENS), p["kind"]).otherwise("part"), F.lit("|>")))
    tokens = lambda p: F.coalesce(F.create_map(*(F.lit(x) for kv in UNIT_TOKENS.items() for x in kv))[p["kind"]] * p["units"], F.lit(0)).cast("long")
    present = F.filter("parts", lambda p: p.isNotNull())
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.array_join(F.transform(present, part), ""), F.lit("")).alias("body"),
        F.coalesce(F.transform(F.filter(present, lambda p: p["kind"] != "text"), lambda p: F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), tokens(p).alias("tokens"))), F.array()).alias("attached"),
    )
    head = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("<|>"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = (
        rows.withColumn("head", head).withColumn("place", F.row_number().over(order))
        .withColumn("end", F.sum(F.char_length("head") + F.char_length("body") + len(END)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    start = F.col("end") - len(END) - F.char_length("body")
    loss = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length")))
    listed = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("said"), loss.alias("loss"), "attached"))).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return listed.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["said"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["loss"]), lambda x: x.isNotNull()).alias("loss"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_back(chats: DataFrame) -> DataFrame:
    """Adds ``turns`` (role and text, as they were) and ``loss_text`` (all text under the mask) to formatted chats.

    Attachments read as ``ATTACHMENT``.
    """
    plain = lambda text: unescaped(F.regexp_replace(text, r"<\|[a-z]+\|>", ATTACHMENT))
    said = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda x: x != "")
    turn = lambda x: F.struct(
        unescaped(F.substring_index(F.substring(x, 3, 2**31 - 1), "<|>", 1)).alias("role"),
        plain(F.substring(x, F.instr(x, "<|>") + 3, F.lit(2**31 - 1))).alias("text"),
    )
    spans = F.transform("loss", lambda s: plain(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.withColumn("turns", F.transform(said, turn)).withColumn("loss_text", F.array_join(spans, ""))
