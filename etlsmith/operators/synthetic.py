"""Synthetic dirty person records, generated in parallel from ``spark.range``.

Every value is a pure function of ``(seed, id, field)`` through ``xxhash64``,
so the same seed and ``n`` give the same rows on any cluster and partitioning.
The mix matches what the cleansing jobs must handle: 6 of 19 email suffixes
are bad, every fifth mobile has an extra leading 9, passports expire 1 to 100
months after the as-of date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# First and last names used by the generator (our own lists).
FIRST_NAMES = (
    "Asha", "Bo", "carlos", "Dmitri", "Eve", "Farah", "Gus", "Hana", "Ilka", "Jonas",
    "Kofi", "Leif", "Mei", "Noor", "Omar", "Petra", "Rafael", "Sanna", "Teo", "Uma",
    "Viktor", "Wiremu", "Xia", "Yara", "Zoë",
)
LAST_NAMES = (
    "Ashby", "Bramby", "Corby", "Dunby", "Elby", "Fenwood", "Garby", "Holby", "Ingby",
    "Kessby", "Lorwood", "Marwood", "Norby", "Orrby", "Pellby", "Quarby", "Ravford",
    "Stanwood", "Thornford", "Udby",
)
# Email suffixes appended to 'fname_lname': 13 that the batch email rule accepts, and
# 6 that it rejects for a doubled '@' (twice), no '@', '#', '@#' and '##'.
GOOD_EMAIL_SUFFIXES = tuple(f"@host{i:02}.example.com" for i in range(13))
BAD_EMAIL_SUFFIXES = tuple(f"{mark}host{i:02}.example.com" for i, mark in enumerate(("@@", "@@", "", "#", "@#", "##")))
EMAIL_SUFFIXES = GOOD_EMAIL_SUFFIXES + BAD_EMAIL_SUFFIXES

PEOPLE_COLUMNS = (
    "id", "fname", "lname", "principal", "emailid", "mobile",
    "passport_make", "passport_expire", "ipaddress",
)


def _draw(seed: int, field: str, modulus: int) -> Column:
    """A uniform integer in ``[0, modulus)`` from ``(seed, id, field)``."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(modulus))


def _pick(values: tuple[str, ...], seed: int, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, field, len(values)) + 1).cast("int"))


def generate_people(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    as_of: str | dt.date = "2024-01-01",
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` dirty person rows with ids ``0 .. n-1``."""
    base = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    fname = _pick(FIRST_NAMES, seed, "fname")
    lname = _pick(LAST_NAMES, seed, "lname")
    number = F.lit(9800000000) + _draw(seed, "mobile", 100000000)
    mobile = F.when(F.col("id") % 5 == 0, F.concat(F.lit("9"), number.cast("string"))).otherwise(
        number.cast("string")
    )
    months = _draw(seed, "months", 100) + 1
    days = F.floor(months * 365 / 12).cast("int")
    micros = _draw(seed, "time", 86_400_000_000)
    expire = (
        F.date_add(F.lit(str(as_of)).cast("date"), days).cast("timestamp_ntz")
        + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), micros.cast("decimal(18,6)") / 1_000_000)
    )
    make = expire - F.make_ym_interval(F.lit(10), F.lit(0))
    ip_int = _draw(seed, "ip", 4294967295) + 1
    octets = [F.shiftright(ip_int, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    ipaddress = F.concat_ws(".", *octets)
    return (
        base.select(
            F.col("id"),
            fname.alias("fname"),
            lname.alias("lname"),
            mobile.alias("mobile"),
            expire.alias("passport_expire"),
            make.alias("passport_make"),
            ipaddress.alias("ipaddress"),
            _pick(EMAIL_SUFFIXES, seed, "email").alias("_suffix"),
        )
        .withColumn("principal", F.concat(F.col("fname"), F.lit("@EXAMPLE.COM")))
        .withColumn("emailid", F.concat(F.col("fname"), F.lit("_"), F.col("lname"), F.col("_suffix")))
        .select(*PEOPLE_COLUMNS)
    )


# Field names and order of the JSON layout, as stream producers send them.
JSON_FIELDS = (
    ("fname", "fname"), ("lname", "lname"), ("emailid", "email"), ("principal", "principal"),
    ("passport_make", "passport_make_date"), ("passport_expire", "passport_expiry_date"),
    ("ipaddress", "ipaddress"), ("mobile", "mobile"),
)
SEPARATORS = {"csv": ",", "tsv": "\t", "psv": "|"}


def write_people(
    df: DataFrame, path: str, layout: str = "csv", sep: str | None = None, mode: str = "error"
) -> None:
    """Write generated rows as delimited text with a header, or as JSON lines.

    The separator follows the layout (comma, tab, pipe) unless ``sep`` is
    given.  Timestamps are written with microseconds.  JSON uses the stream
    field names, with every value as a string.  ``mode`` is the save mode; by
    default an existing folder is an error.
    """
    ts_text = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    if layout == "json":
        cols = [
            (F.date_format(c, ts_text) if c.startswith("passport") else F.col(c).cast("string")).alias(name)
            for c, name in JSON_FIELDS
        ]
        df.select(*cols).write.mode(mode).json(path)
        return
    if layout not in SEPARATORS:
        raise ValueError(f"layout must be one of csv, tsv, psv or json, not {layout!r}")
    out = df.select(*[
        F.date_format(c, ts_text).alias(c) if c.startswith("passport") else F.col(c)
        for c in PEOPLE_COLUMNS if c != "id"
    ])
    (out.write.mode(mode)
        .option("header", True).option("sep", sep or SEPARATORS[layout]).csv(path))
