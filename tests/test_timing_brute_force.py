"""Timestamp parsing and the network label against Python versions, on random texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from etlsmith.functions.times import parse_dotted_timing, parse_timestamp_text

DOTTED = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2})\.(\d{2})\.(\d{2})\.(\d{3}|\d{6})")
COLONS = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?")


def python_dotted(text, keep_fraction):
    m = DOTTED.fullmatch(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int(frac) * (1000 if len(frac) == 3 else 1) if keep_fraction else 0
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None


def python_colons(text):
    m = COLONS.fullmatch(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int((frac or ".0")[1:].ljust(6, "0"))
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None


def random_texts(rnd, n):
    out = []
    for _ in range(n):
        y = rnd.choice(["2020", "2021", "1900", "2000", "0999"])
        mo = rnd.choice(["01", "02", "12", "13", "00"])
        d = rnd.choice(["01", "28", "29", "30", "31", "32"])
        h = rnd.choice(["00", "23", "24"])
        mi = rnd.choice(["00", "59", "60"])
        s = rnd.choice(["00", "59", "60"])
        frac = rnd.choice(["123", "123456", "12", "1234", "1234567", ""])
        sep = rnd.choice([".", ".", ":"])
        text = f"{y}-{mo}-{d} {h}{sep}{mi}{sep}{s}" + (f".{frac}" if frac else "")
        out.append(rnd.choice([text, text, text + " ", "x" + text]))
    return out


def test_parsers_match_python(spark):
    texts = random_texts(random.Random(5), 600) + [None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_dotted_timing("t", True), parse_dotted_timing("t", False), parse_timestamp_text("t")).collect()
    for text, (frac, whole, colons) in zip(texts, got):
        assert frac == python_dotted(text, True), text
        assert whole == python_dotted(text, False), text
        assert colons == python_colons(text), text


def test_network_label_matches_python(spark):
    from etlsmith.functions.network import network_label

    rnd = random.Random(9)
    parts = ["190", "199", "189", "200", "195", "0195", "19", "", " ", "x", "1e2", "+195", "-195", "1955", "٣"]
    texts = [rnd.choice(["", " "]) + ".".join(rnd.choice(parts) for _ in range(rnd.randint(1, 5))) + rnd.choice(["", " "])
             for _ in range(400)] + [None]

    def python_label(text):
        if text is None:
            return "others"
        head = text.strip(" ").split(".")[0]
        ok = re.fullmatch(r"[0-9]+", head) is not None and 190 <= int(head) <= 199
        return "BNZ" if ok else "others"

    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r[0] for r in df.select(network_label("ip")).collect()]
    assert got == [python_label(t) for t in texts]
