"""Cleaning rules for typed workbook text, on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leaklens.functions.text import (
    fold_audit_verdict, fold_verdict, normalise_header, parse_channel_list, parse_test_date, with_parsed_reading,
)

READINGS = [
    ("0,812", 0.812, 0.812, 0.812, False),
    ("0,750-0,790", 0.77, 0.75, 0.79, True),
    ("1.2 – 1.4 bar", 1.3, 1.2, 1.4, True),
    ("750-790", 0.77, 0.75, 0.79, True),
    ("0,750-790", 0.395375, 0.00075, 0.79, True),
    ("0,9-0,7", 0.8, 0.9, 0.7, True),
    ("1250", 1.25, 1.25, 1.25, False),
    ("100", 100.0, 100.0, 100.0, False),
    ("-0,2", -0.2, -0.2, -0.2, False),
    ("0,750-0,7900,760-0,800", 0.77, 0.75, 0.79, True),
    ("1,250-1,3000,760-0,800", 1.275, 1.25, 1.3, True),
    ("1.2 bar", None, None, None, False),
    ("1.5d", None, None, None, False),
    ("inf", None, None, None, False),
    ("  \t0.8\n", 0.8, 0.8, 0.8, False),
]


def test_reading_examples(spark):
    df = spark.createDataFrame([(r[0],) for r in READINGS], "text string")
    got = {r["text"]: r for r in with_parsed_reading(df, "text", "r").select("text", "r.*").collect()}
    for text, value, lo, hi, is_range in READINGS:
        row = got[text]
        for name, want in (("value", value), ("lo", lo), ("hi", hi)):
            assert (row[name] is None) if want is None else row[name] == pytest.approx(want, rel=1e-12), (text, name)
        assert row["is_range"] is is_range, text


LISTS = [("3, 4", [3, 4]), ("1 2", [1, 2]), ("12", [12]), ("2,2,x", [2, 2]), ("1 2,3", [3]), ("NOK", []),
         ("3.0", []), ("", []), (None, [])]


def test_failed_channel_examples(spark):
    df = spark.createDataFrame(LISTS, "text string, want array<int>")
    for row in df.select("want", parse_channel_list(F.col("text")).alias("got")).collect():
        assert list(row["got"]) == list(row["want"])


def test_verdict_folding(spark):
    df = spark.createDataFrame([(" tamam ",), ("Fail",), ("başarılı",), ("?",), (None,), ("hata\t",), ("GOOD",)], "t string")
    got = [r[0] for r in df.select(fold_verdict(F.col("t"))).collect()]
    assert got == ["OK", "NOK", "UNKNOWN", "UNKNOWN", "UNKNOWN", "NOK", "OK"]
    audit = [r[0] for r in df.select(fold_audit_verdict(F.col("t"))).collect()]
    assert audit == ["OK", "UNKNOWN", "UNKNOWN", "UNKNOWN", None, "NOK", "UNKNOWN"]


def test_header_normalisation(spark):
    df = spark.createDataFrame([("Sıra No",), ("BİMAL OK/NOK",), ("Değer 1",), (" Açıklama ",), ("Unnamed: 10",)], "h string")
    got = [r[0] for r in df.select(normalise_header(F.col("h"))).collect()]
    assert got == ["sira_no", "bimal_oknok", "deger_1", "aciklama", "unnamed_10"]


def test_dates_day_first_and_iso(spark):
    rows = [("03.04.2024", dt.datetime(2024, 4, 3)), ("3.4.2024 07:05", dt.datetime(2024, 4, 3, 7, 5)),
            ("03/04/2024 07:05:09", dt.datetime(2024, 4, 3, 7, 5, 9)), ("2024-04-03T10:11:12", dt.datetime(2024, 4, 3, 10, 11, 12)),
            ("2024-04-03 10:11", dt.datetime(2024, 4, 3, 10, 11)), ("31.02.2024", None), ("dün", None), (None, None),
            ("3/4/2024", None), ("03.04/2024", None), ("2024-4-3", None), ("03.04.2024 7:05", None), ("3.04.2024", dt.datetime(2024, 4, 3))]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = [r[0] for r in df.select(parse_test_date(F.col("t"))).collect()]
    assert got == [r[1] for r in rows]
