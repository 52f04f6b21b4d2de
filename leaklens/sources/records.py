"""JSON exports of the external document store.

An export file holds ``{"data": [record, ...]}``.  Every record field is
optional and loosely typed (numbers as text, decimal commas, lists or comma
strings), and a record may embed its original as JSON text.  Records are read
with a fixed schema -- each one as a string map -- and turned into test rows
with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.functions.text import parse_test_date, strip

_BODY = "struct<data: array<string>>"
_RECORD = "map<string,string>"
DEFAULT_SHEET = "Sayfa1"


def _number(text: Column) -> Column:
    """A stored number, also from text with a decimal comma; null when unreadable."""
    t = F.regexp_replace(strip(text), ",", ".")
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))


def _first_reading(m: Column, n: int) -> Column:
    """The first usable reading among a channel's fields; null when there is none."""
    tries = [_number(m[f"channel_{n}"]), _number(m[f"channel_{n}_min"]), _number(m[f"deger_{n}"]),
             _number(m[f"deger_{n}_parsed"])]
    pick = None
    for t in reversed(tries):
        usable = t.isNotNull() & (t != F.lit(0.0))
        pick = F.when(usable, t) if pick is None else F.when(usable, t).otherwise(pick)
    return pick


def _channel_list(text: Column) -> Column:
    t = strip(F.coalesce(text, F.lit("")))
    as_list = F.from_json(t, "array<string>")
    parts = F.when(t.startswith("["), as_list).otherwise(F.split(t, ","))
    digits = F.filter(F.transform(parts, lambda p: strip(p)), lambda p: p.rlike(r"^[0-9]+$"))
    ints = F.transform(digits, lambda p: p.try_cast("int"))
    return F.coalesce(F.filter(ints, lambda x: x.isNotNull()), F.array().cast("array<int>"))


def _whole(text: Column) -> Column:
    v = _number(text)
    return F.when(v == F.floor(v), v.cast("bigint"))


def _effective(raw: Column) -> Column:
    """A record's fields by name: those of its embedded original if it has a valid one."""
    m = F.from_json(raw, _RECORD)
    orig_text = m["original_data"]
    orig = F.when(F.coalesce(strip(orig_text), F.lit("")) != "", F.from_json(orig_text, _RECORD))
    return F.coalesce(orig, m, F.create_map().cast(_RECORD))


def record_rows(exports: DataFrame) -> DataFrame:
    """One row per record: ``export_id, position, rec`` (the effective field map)."""
    parsed = exports.select("export_id", F.from_json("body", _BODY).alias("b"))
    recs = parsed.select("export_id", F.posexplode(F.col("b.data")).alias("position", "raw"))
    return recs.select("export_id", F.col("position").cast("int"), _effective(F.col("raw")).alias("rec"))


def record_ingest(exports: DataFrame) -> DataFrame:
    """Exported records as test rows, with the store's defaults and fallbacks."""
    r = record_rows(exports)
    m = F.col("rec")
    pos = F.col("position")
    cols = [
        "export_id", "position",
        F.coalesce(_whole(m["sira_no"]), pos.cast("bigint")).alias("serial_no"),
        F.coalesce(_whole(m["row_index"]), pos.cast("bigint")).alias("row_index"),
        F.coalesce(m["sheet_name"], F.lit(DEFAULT_SHEET)).alias("sheet"),
        F.coalesce(_whole(m["sheet_index"]).cast("int"), F.lit(0)).alias("sheet_index"),
        F.coalesce(m["test_result"], F.lit("UNKNOWN")).alias("verdict"),
        F.coalesce(m["vardiya"], F.lit("")).alias("shift"),
        F.coalesce(m["tarih"], F.lit("")).alias("tested_at_text"),
        F.coalesce(m["bimal_result"], F.lit("")).alias("audit_verdict"),
        _channel_list(m["nok_channels"]).alias("failed_channels"),
    ]
    for n in CHANNELS:
        cols += [
            F.coalesce(_first_reading(m, n), F.lit(0.0)).alias(f"p{n}"),
            F.coalesce(_number(m[f"channel_{n}_min"]), F.lit(0.0)).alias(f"p{n}_lo"),
            F.coalesce(_number(m[f"channel_{n}_max"]), F.lit(0.0)).alias(f"p{n}_hi"),
        ]
    return r.select(*cols)


def _first_of_equal(exports: DataFrame) -> DataFrame:
    """The exports' records as rows, each distinct record once, where it was exported first.

    A variant keeps the fields of an object in order of their names, so its text is the
    same for records that differ only in field order or spacing.
    """
    parsed = exports.select("export_id", "exported_at", F.from_json("body", _BODY).alias("b"))
    recs = parsed.select("export_id", "exported_at", F.posexplode(F.col("b.data")).alias("position", "raw"))
    same = F.coalesce(F.to_json(F.try_parse_json("raw")), F.col("raw"))
    place = F.struct("exported_at", "export_id", "position")
    first = recs.groupBy(F.sha2(same, 256).alias("same")).agg(F.min(place).alias("at"), F.min_by("raw", place).alias("raw"))
    return first.select("at.export_id", F.col("at.position").cast("int").alias("position"), "raw")


def record_history(exports: DataFrame) -> DataFrame:
    """All exported tests as typed rows, each once, with missing figures left null.

    The rules are those of ``record_ingest`` except that nothing stands in for a missing
    number, shift, date or audit verdict.  Empty records give no row.
    """
    r = _first_of_equal(exports).withColumn("rec", _effective(F.col("raw"))).where(F.size("rec") > 0)
    m = F.col("rec")
    cols = [
        "export_id", "position", _whole(m["sira_no"]).alias("serial_no"), _whole(m["row_index"]).alias("row_index"),
        F.coalesce(m["sheet_name"], F.lit(DEFAULT_SHEET)).alias("sheet"),
        F.coalesce(_whole(m["sheet_index"]).cast("int"), F.lit(0)).alias("sheet_index"),
        F.coalesce(m["test_result"], F.lit("UNKNOWN")).alias("verdict"),
        F.nullif(m["vardiya"], F.lit("")).alias("shift"),
        parse_test_date(m["tarih"]).alias("tested_at"),
        F.nullif(m["bimal_result"], F.lit("")).alias("audit_verdict"),
        _channel_list(m["nok_channels"]).alias("failed_channels"),
    ]
    for n in CHANNELS:
        cols += [_first_reading(m, n).alias(f"p{n}"), _number(m[f"channel_{n}_min"]).alias(f"p{n}_lo"),
                 _number(m[f"channel_{n}_max"]).alias(f"p{n}_hi")]
    return r.select(*cols)
