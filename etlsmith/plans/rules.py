"""Jobs that apply one cleansing rule to each raw person record.

Rows sharing a ``record_id`` are copies of one source line, so each job
first keeps the distinct ``(record_id, inputs)`` projection (a hash aggregate
that shrinks on the map side) and then applies the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlsmith.functions import emails, names, network, phones, times
from etlsmith.operators.jsonrecords import encode_json
from etlsmith.plans.people import FULL_LOWER_SQL
from etlsmith.session import read_table


def _records(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_records").select("record_id", *cols).distinct()


def years_until(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-01") -> DataFrame:
    """Years left until each passport expires, to two decimals."""
    df = _records(spark, tables_dir, "passport_expire")
    return df.select("record_id", times.years_until("passport_expire", as_of).alias("years_left"))


_YEARS_SQL = "round(datediff('day', DATE '2024-01-01', CAST(passport_expire AS DATE)) / 365.0::DOUBLE, 2)"

YEARS_UNTIL_SQL = "SELECT DISTINCT record_id, " + _YEARS_SQL + " AS years_left FROM person_records"


def expiry_priority(
    spark: SparkSession, tables_dir: str, as_of: str = "2024-01-01", threshold: float = 3
) -> DataFrame:
    """Years left and ``CRITICAL`` / ``LOW`` priority per record."""
    df = _records(spark, tables_dir, "passport_expire")
    years = times.years_until("passport_expire", as_of)
    return df.select(
        "record_id", years.alias("years_left"), times.expiry_priority(years, threshold).alias("priority")
    )


EXPIRY_PRIORITY_SQL = (
    "SELECT DISTINCT record_id, " + _YEARS_SQL + " AS years_left, CASE WHEN " + _YEARS_SQL
    + " < 3 THEN 'CRITICAL' ELSE 'LOW' END AS priority FROM person_records"
)


def phone_status(spark: SparkSession, tables_dir: str, max_len: int = 10) -> DataFrame:
    """``valid`` / ``invalid`` per mobile number by length."""
    df = _records(spark, tables_dir, "mobile")
    return df.select("record_id", "mobile", phones.phone_status("mobile", max_len).alias("mobile_status"))


PHONE_STATUS_SQL = """
SELECT DISTINCT record_id, mobile, CASE WHEN length(mobile) <= 10 THEN 'valid' ELSE 'invalid' END AS mobile_status
FROM person_records
"""


def phone_repair(spark: SparkSession, tables_dir: str, max_len: int = 10) -> DataFrame:
    """Mobile numbers cut to ``max_len`` characters, keeping the left or the right end."""
    df = _records(spark, tables_dir, "mobile")
    return df.select(
        "record_id",
        phones.repair_phone("mobile", max_len, "left").alias("mobile_left"),
        phones.repair_phone("mobile", max_len, "right").alias("mobile_right"),
    )


PHONE_REPAIR_SQL = """
SELECT DISTINCT record_id, left(mobile, 10) AS mobile_left, right(mobile, 10) AS mobile_right FROM person_records
"""


def network_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``BNZ`` for first octets 190 to 199, else ``others``."""
    df = _records(spark, tables_dir, "ipaddress")
    return df.select("record_id", "ipaddress", network.network_label("ipaddress").alias("network"))


NETWORK_LABEL_SQL = """
SELECT DISTINCT record_id, ipaddress,
  CASE WHEN regexp_full_match(split_part(trim(ipaddress), '.', 1), '[0-9]+')
        AND TRY_CAST(split_part(trim(ipaddress), '.', 1) AS INTEGER) BETWEEN 190 AND 199
       THEN 'BNZ' ELSE 'others' END AS network
FROM person_records
"""


def _email_job(spark: SparkSession, tables_dir: str, rule) -> DataFrame:
    df = _records(spark, tables_dir, "emailid")
    return df.select("record_id", "emailid", rule("emailid").alias("email_ok"))


def email_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails flagged by the symbol screen (``@@``, ``#``, missing ``@``)."""
    return _email_job(spark, tables_dir, emails.symbols_ok)


EMAIL_SYMBOLS_SQL = """
SELECT DISTINCT record_id, emailid, NOT (emailid LIKE '%@@%' OR emailid LIKE '%#%' OR NOT emailid LIKE '%@%') AS email_ok
FROM person_records
"""


def email_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails flagged by the batch rule, applied to the text as stored."""
    return _email_job(spark, tables_dir, emails.prefix_ok)


EMAIL_PREFIX_SQL = (
    "SELECT DISTINCT record_id, emailid, regexp_matches(emailid, '" + emails.PREFIX_PATTERN
    + "') AS email_ok FROM person_records"
)


def email_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails flagged by the stream rule on the lower-cased text."""
    return _email_job(spark, tables_dir, emails.strict_ok)


EMAIL_STRICT_SQL = (
    "SELECT DISTINCT record_id, emailid, (regexp_matches(lower(emailid), '" + emails.STRICT_PATTERN
    + "') AND NOT regexp_matches(emailid, '[^\\x00-\\x7F]')) AS email_ok FROM person_records"
)


def principal_names(spark: SparkSession, tables_dir: str, realm: str = "HADOOP.COM") -> DataFrame:
    """Account principal from first and last name; replaces the stored principal."""
    df = _records(spark, tables_dir, "fname", "lname")
    return df.select("record_id", "fname", "lname", names.make_principal("fname", "lname", realm).alias("principal"))


PRINCIPAL_NAMES_SQL = """
SELECT DISTINCT record_id, fname, lname,
       """ + FULL_LOWER_SQL.format("substring(fname, 1, 3)") + " || " + FULL_LOWER_SQL.format("lname") + """ || '@HADOOP.COM'
         AS principal
FROM person_records
"""


def normalize_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passport timestamps as ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped."""
    df = _records(spark, tables_dir, "passport_make", "passport_expire")
    return df.select(
        "record_id",
        times.normalize_seconds("passport_make").alias("passport_make"),
        times.normalize_seconds("passport_expire").alias("passport_expire"),
    )


NORMALIZE_SECONDS_SQL = """
SELECT DISTINCT record_id, strftime(passport_make, '%Y-%m-%d %H:%M:%S') AS passport_make,
       strftime(passport_expire, '%Y-%m-%d %H:%M:%S') AS passport_expire
FROM person_records
"""


def tidy_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, upper-cased and initial forms of raw names."""
    df = _records(spark, tables_dir, "fname", "lname")
    fname_trim = F.trim("fname")
    return df.select(
        "record_id",
        fname_trim.alias("fname_trim"),
        F.ltrim("lname").alias("lname_ltrim"),
        F.rtrim("lname").alias("lname_rtrim"),
        F.upper(fname_trim).alias("fname_upper"),
        names.initial(fname_trim).alias("initial"),
    )


TIDY_STRINGS_SQL = """
SELECT DISTINCT record_id, trim(fname) AS fname_trim, ltrim(lname) AS lname_ltrim, rtrim(lname) AS lname_rtrim,
       upper(trim(fname)) AS fname_upper, substring(trim(fname), 1, 1) AS initial
FROM person_records
"""


def json_encode_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw record as one JSON object of its non-NULL columns, in column order."""
    raw = read_table(spark, tables_dir, "person_records").distinct()
    return raw.select("record_id", encode_json(raw))


def reshape_people(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Slim current-passport view: named people whose passport is valid at ``as_of``."""
    raw = read_table(spark, tables_dir, "person_records")
    return (
        raw.where(F.col("fname").isNotNull() & (F.col("passport_expire") >= F.lit(as_of).cast("timestamp_ntz")))
        .withColumnRenamed("emailid", "email")
        .drop("principal", "mobile", "passport_make", "ipaddress", "source_file")
    )


RESHAPE_PEOPLE_SQL = """
SELECT record_id, fname, lname, emailid AS email, passport_expire FROM person_records
WHERE fname IS NOT NULL AND passport_expire >= TIMESTAMP '2024-01-01 00:00:00'
"""
