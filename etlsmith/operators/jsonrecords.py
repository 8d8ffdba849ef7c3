"""JSON text payloads to typed columns and back.

Decoding uses ``from_json`` with a corrupt-record column: a payload that is
not one JSON object (blank, truncated, an array, a bare value) is flagged and
routed to a quarantine instead of turning into a row of NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COL = "_corrupt_record"

# Fields of a person message, all read as text.
PERSON_MESSAGE_FIELDS = (
    "fname", "lname", "email", "principal", "passport_make_date",
    "passport_expiry_date", "ipaddress", "mobile",
)

# Timestamps in JSON text keep their microseconds.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def text_schema(fields: Sequence[str]) -> T.StructType:
    """A struct of nullable string fields."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def non_empty(c: Column | str) -> Column:
    """True for a payload that is neither NULL nor empty text (blank text stays)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


# A number outside of strings, with all that stands between it and the number before.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A code point that is reserved for use within programs, so texts don't hold it.
_MARK = "\ufdd0"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _numbers_marked(payload: Column) -> Column:
    """JSON text with its numbers as marked strings, which the parser leaves as they are written."""
    return F.regexp_replace(payload, _NUMBER, f'$1"{_MARK}$2{_MARK}"')


def _unmarked(text: Column) -> Column:
    """A parsed value with its numbers, also those inside nested JSON text, as they were written."""
    for mark in (f'"{_MARK}', f'{_MARK}"', _MARK):
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text


def text_map(payload: Column) -> Column:
    """The fields of a JSON object as a map of texts; the last one counts where a name is repeated."""
    parsed = F.from_json(_numbers_marked(payload), "map<string,string>", STRICT)
    return F.transform_values(parsed, lambda _, value: _unmarked(value))


def is_one_object(payload: Column) -> Column:
    """True for text that is exactly one JSON object; NULL for some other texts."""
    # JSON allows exactly these four whitespace characters around a value.
    stripped = F.btrim(payload, F.lit(" \t\n\r"))
    return (
        stripped.startswith("{")
        & stripped.endswith("}")
        # The parser stops after the first value.  Text after it can't fit both into an array and into an object.
        & (F.json_array_length(F.concat(F.lit("["), stripped, F.lit("]"))) == 1)
        & (F.size(F.json_object_keys(F.concat(F.lit('{"a":'), stripped, F.lit("}")))) == 1)
    )


def decode_json(
    df: DataFrame, payload_col: str, schema: T.StructType, out_col: str = "record"
) -> DataFrame:
    """Parse ``payload_col`` into struct ``out_col`` and flag payloads that are not one object.

    ``schema`` has text fields.  Adds boolean ``_is_object``: false for blank text,
    malformed JSON or a value that is not an object.  A JSON number keeps its digits as
    they are written; escapes are decoded; extra fields are ignored.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COL, T.StringType(), True)])
    payload = F.col(payload_col).cast("string")
    parsed = F.from_json(_numbers_marked(payload), with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COL, **STRICT})
    is_object = parsed.isNotNull() & parsed.getField(CORRUPT_COL).isNull() & is_one_object(payload)
    return df.withColumn(out_col, parsed).withColumn("_is_object", F.coalesce(is_object, F.lit(False)))


def quarantine_kind(payload_col: str = "payload") -> Column:
    """Why a payload was quarantined: ``blank``, ``not_object`` or ``malformed``.

    ``blank`` is whitespace only; ``not_object`` does not start with ``{``
    (an array, a bare value, junk); ``malformed`` starts like an object but
    does not parse as exactly one (truncated, trailing text).
    """
    stripped = F.btrim(F.col(payload_col).cast("string"), F.lit(" \t\n\r"))
    return (
        F.when(stripped == "", F.lit("blank"))
        .when(~stripped.startswith("{"), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def split_decoded(decoded: DataFrame, out_col: str = "record") -> tuple[DataFrame, DataFrame]:
    """Split a ``decode_json`` result into (objects, quarantine).

    Objects keep the other columns plus the struct's fields; the quarantine
    keeps the original columns (the envelope and raw payload).
    """
    other = [c for c in decoded.columns if c not in (out_col, "_is_object")]
    fields = [f.name for f in decoded.schema[out_col].dataType.fields if f.name != CORRUPT_COL]
    good = decoded.where("_is_object").select(*other, *[_unmarked(F.col(f"{out_col}.{f}")).alias(f) for f in fields])
    bad = decoded.where(~F.col("_is_object")).select(*other)
    return good, bad


def encode_json(df: DataFrame, cols: Sequence[str] | None = None, out_col: str = "value") -> Column:
    """One JSON object per row from ``cols`` (all columns by default), in column order.

    NULL fields are left out; timestamps keep microseconds.
    """
    cols = list(cols) if cols is not None else df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS).alias(out_col)


def decode_messages(
    messages: DataFrame, payload_col: str = "payload", fields: Sequence[str] = PERSON_MESSAGE_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Drop NULL or empty payloads and decode the rest; returns ``(rows, quarantine)``.

    Rows keep every other column plus ``fields`` as text; the quarantine holds
    whole messages whose payload is not one JSON object (blank text included).
    Works on batch and streaming frames alike.
    """
    present = messages.where(non_empty(payload_col))
    return split_decoded(decode_json(present, payload_col, text_schema(fields)))
