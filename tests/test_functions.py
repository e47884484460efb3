"""Number cleaning and text normalisation, with ANSI mode on and off."""

from __future__ import annotations

import unicodedata

import pytest

from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.functions.text import case_fold, match_key, nfc, normalize_name

CASES = [
    ("1.234", 1234),
    ("1.234.567", 1234567),
    ("-1.000", -1000),
    ("12.5", 125),
    ("1234", 1234),
    ("  42 ", 42),
    ("\t7\t", 7),
    ("1.234,5", None),
    ("..", None),
    ("n/a", None),
    ("-", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("9" * 20, None),
    ("1 234", None),
    ("1e3", None),
    ("١٢", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_grouped_int(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
        got = {r.i: r.n for r in df.select("i", parse_grouped_int("t").alias("n")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == {i: v for i, (_, v) in enumerate(CASES)}


def test_nfc_and_fold_match_python(spark):
    words = ["Cañada", unicodedata.normalize("NFD", "Cañada"), "STRASSE ß", "  Ávila  de   los  ", None, ""]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select("w", nfc("w").alias("n"), case_fold("w").alias("f"), normalize_name("w").alias("z")).collect()
    for r in rows:
        if r.w is None:
            assert r.n is None and r.f is None and r.z is None
            continue
        assert r.n == unicodedata.normalize("NFC", r.w)
        assert r.f == r.w.casefold()
        expect = " ".join(unicodedata.normalize("NFC", r.w).split())
        assert r.z == (expect or None)


def test_match_key_ignores_case_accents_form_and_spacing(spark):
    variants = ["Peñaolmos", "PEÑAOLMOS", unicodedata.normalize("NFD", "Peñaolmos"), " penaolmos  "]
    df = spark.createDataFrame([(v,) for v in variants], "v string")
    keys = {r.k for r in df.select(match_key("v").alias("k")).collect()}
    assert keys == {"penaolmos"}
