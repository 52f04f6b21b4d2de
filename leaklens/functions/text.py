"""Cleaning rules for hand-typed workbook text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Surrounding whitespace, tabs and line breaks included (``trim`` only drops spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A number as operators type it: optional sign, digits, optional fraction.
_NUM = r"[+-]?\d+(?:\.\d+)?"
# A range typed as "number - number" (hyphen or en dash), at the start of the text.
_RANGE_PREFIX = rf"^({_NUM})\s*[-–]\s*({_NUM})"
_WHOLE_NUMBER = rf"^{_NUM}$"

# Folding of Turkish and look-alike letters applied to headers before matching,
# as (letters, replacement) pairs.
HEADER_FOLDS = (
    ("ıİý", "i"),
    ("ğĞð�", "g"),
    ("üÜ", "u"),
    ("şŞþ", "s"),
    ("öÖ", "o"),
    ("çÇ", "c"),
)

# Typed line verdicts that mean a pass or a failure (after trim and upper-case).
VERDICT_OK_WORDS = ("OK", "TAMAM", "BASARILI", "GOOD")
VERDICT_NOK_WORDS = ("NOK", "HATA", "BASARISIZ", "BAD", "FAIL")
# Typed audit verdicts that mean a pass or a failure.
AUDIT_OK_WORDS = ("OK", "TAMAM")
AUDIT_NOK_WORDS = ("NOK", "HATA")


def strip(col: Column) -> Column:
    """Remove surrounding whitespace of every kind."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    return F.coalesce(strip(col) == F.lit(""), F.lit(True))


def normalise_header(col: Column) -> Column:
    """Header text folded to a plain lower-case key such as ``deger_1``."""
    letters = "".join(src for src, _ in HEADER_FOLDS)
    targets = "".join(dst * len(src) for src, dst in HEADER_FOLDS)
    folded = F.translate(strip(col), letters, targets)
    kept = F.regexp_replace(folded, r"(?U)[^\p{L}\p{N}_\s]", "")
    return F.regexp_replace(F.lower(kept), " ", "_")


def fold_verdict(col: Column) -> Column:
    """Line verdict: OK, NOK or UNKNOWN (missing text is UNKNOWN)."""
    key = F.upper(strip(col))
    return (
        F.when(key.isin(*VERDICT_OK_WORDS), F.lit("OK"))
        .when(key.isin(*VERDICT_NOK_WORDS), F.lit("NOK"))
        .otherwise(F.lit("UNKNOWN"))
    )


def fold_audit_verdict(col: Column) -> Column:
    """Audit verdict: OK, NOK, UNKNOWN for other text, null when missing or blank."""
    key = F.upper(strip(col))
    return (
        F.when(key.isNull() | (key == F.lit("")), F.lit(None).cast("string"))
        .when(key.isin(*AUDIT_OK_WORDS), F.lit("OK"))
        .when(key.isin(*AUDIT_NOK_WORDS), F.lit("NOK"))
        .otherwise(F.lit("UNKNOWN"))
    )


def _millibar_to_bar(x: Column, hi: Column) -> Column:
    return F.when(hi > F.lit(100.0), x / F.lit(1000.0)).otherwise(x)


def with_parsed_reading(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = ``struct(value, lo, hi, is_range)``: the typed pressure in bar.

    Decimal commas become points.  Over-long text (two readings glued
    together) is cut before the first ``0.``, or to 20 characters.  A leading
    ``a-b`` is an interval whose midpoint is the value; values above 100 are
    millibar and divided by 1000.  Anything else gives nulls.

    The rule is evaluated in stages (one projection each) so that every
    intermediate text is computed once per row.
    """
    k = f"_{out}"
    t = F.regexp_replace(strip(F.col(text)), ",", ".")
    cut_at = F.instr(F.col(f"{k}_t"), "0.")
    staged = df.withColumn(f"{k}_t", t).withColumn(
        f"{k}_s",
        F.when(F.length(F.col(f"{k}_t")) > 20,
               F.when(cut_at > 1, F.substring_index(F.col(f"{k}_t"), "0.", 1))
               .otherwise(F.substring(F.col(f"{k}_t"), 1, 20)))
        .otherwise(F.col(f"{k}_t")),
    )
    sh = F.col(f"{k}_s")
    staged = staged.withColumns({
        f"{k}_rng": sh.rlike(_RANGE_PREFIX),
        f"{k}_a": F.regexp_extract(sh, _RANGE_PREFIX, 1).try_cast("double"),
        f"{k}_b": F.regexp_extract(sh, _RANGE_PREFIX, 2).try_cast("double"),
        f"{k}_one": F.when(sh.rlike(_WHOLE_NUMBER), sh.try_cast("double")),
    })
    rng, a, b, one = (F.col(f"{k}_{x}") for x in ("rng", "a", "b", "one"))
    staged = staged.withColumns({
        f"{k}_lo": F.when(rng, _millibar_to_bar(a, b)).otherwise(_millibar_to_bar(one, one)),
        f"{k}_hi": F.when(rng, _millibar_to_bar(b, b)).otherwise(_millibar_to_bar(one, one)),
    })
    lo, hi = F.col(f"{k}_lo"), F.col(f"{k}_hi")
    staged = staged.withColumn(f"{k}_v", F.when(rng, (lo + hi) / F.lit(2.0)).otherwise(lo))
    value = F.col(f"{k}_v")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    null = F.lit(None).cast("double")
    staged = staged.withColumn(out, F.struct(
        F.when(finite, value).otherwise(null).alias("value"),
        F.when(finite, lo).otherwise(null).alias("lo"),
        F.when(finite, hi).otherwise(null).alias("hi"),
        (F.coalesce(rng, F.lit(False)) & finite).alias("is_range"),
    ))
    return staged.drop(*[f"{k}_{x}" for x in ("t", "s", "rng", "a", "b", "one", "lo", "hi", "v")])


def parse_channel_list(col: Column) -> Column:
    """Failed-channel text as an integer array, never null.

    Split on commas when there is one, otherwise on whitespace; keep parts
    made only of digits, in typed order, repeats included.
    """
    t = F.coalesce(col, F.lit(""))
    parts = F.when(F.instr(t, ",") > 0, F.split(t, ",")).otherwise(F.split(strip(t), r"\s+"))
    cleaned = F.transform(parts, lambda p: strip(p))
    digits = F.filter(cleaned, lambda p: p.rlike(r"^[0-9]+$"))
    as_int = F.transform(digits, lambda p: p.try_cast("int"))
    return F.filter(as_int, lambda x: x.isNotNull())


_TIME = r"(\d{2}):(\d{2})(?::(\d{2}))?"
# Dots with one or two digits, slashes with two.
_DOTTED = rf"^(\d{{1,2}})\.(\d{{1,2}})\.(\d{{4}})(?: {_TIME})?$"
_SLASHED = rf"^(\d{{2}})/(\d{{2}})/(\d{{4}})(?: {_TIME})?$"
_ISO = rf"^(\d{{4}})-(\d{{2}})-(\d{{2}})(?:[ T]{_TIME})?$"


def _stamp(t: Column, pattern: str, y: int, m: int, d: int) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    def num(i: int, default: str = "0") -> Column:
        s = part(i)
        return F.when(s == F.lit(""), F.lit(default)).otherwise(s)

    return F.when(
        t.rlike(pattern),
        F.try_make_timestamp_ntz(
            part(y).cast("int"),
            part(m).cast("int"),
            part(d).cast("int"),
            num(4).cast("int"),
            num(5).cast("int"),
            num(6).cast("decimal(16,6)"),
        ),
    )


def _any_stamp(t: Column) -> Column:
    return F.coalesce(_stamp(t, _DOTTED, 3, 2, 1), _stamp(t, _SLASHED, 3, 2, 1), _stamp(t, _ISO, 1, 2, 3))


def parse_test_date(col: Column) -> Column:
    """Zone-less test time from day-first or ISO text; impossible dates give null."""
    return _any_stamp(strip(col))


def with_parsed_date(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the parsed test time of column ``text`` (trimmed once per row)."""
    k = f"_{out}_t"
    return df.withColumn(k, strip(F.col(text))).withColumn(
        out, _any_stamp(F.col(k))).drop(k)


def whole_number(col: Column) -> Column:
    """Text read as a whole number (``126`` or ``126.0``), else null."""
    t = strip(col)
    return F.when(t.rlike(r"^[+-]?\d{1,18}(\.0*)?$"), F.regexp_extract(t, r"^([+-]?\d+)", 1).cast("bigint"))
