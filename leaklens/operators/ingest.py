"""From raw workbook cells to the typed test table.

``cells`` has one row per non-empty cell: ``workbook, sheet, sheet_index,
row_index, col_index, text, cell_type``; row 0 of a sheet is its header.
Headers differ between workbooks, so every sheet's header row is first mapped
to canonical fields; data rows are then stacked by field with one
conditional aggregation keyed by row (a single shuffle), and cleaned with
native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.functions.text import (
    fold_audit_verdict,
    fold_verdict,
    is_blank,
    normalise_header,
    parse_channel_list,
    parse_test_date,
    strip,
    whole_number,
    with_parsed_date,
    with_parsed_reading,
)
from leaklens.operators.ordered import running_totals
from leaklens.sources.store import written_once

SHEET_KEY = ["workbook", "sheet"]
ROW_KEY = ["workbook", "sheet", "sheet_index", "row_index"]
TEXT_FIELDS = ("serial_no", "tested_at", "shift", "order_no", "verdict", "audit_verdict", "note",
               "p1", "p2", "p3", "p4")
# Unlabelled positions read whatever their header: failure markers (10, 11)
# and the audit sheet's failed channel (17).
MARKER_COLUMNS = (10, 11, 17)
UNLABELLED = "unlabelled"
# Columns that may hold the failed-channel list.
LIST_CANDIDATES = (UNLABELLED, "verdict_extra", "verdict")


def _has(key: Column, *words: str) -> Column:
    cond = None
    for w in words:
        c = key.contains(w)
        cond = c if cond is None else (cond & c)
    return cond


def header_mapping(cells: DataFrame) -> DataFrame:
    """Canonical field of every header cell.

    Rules, first match wins: blank or 'unnamed' -> unlabelled; sira+no ->
    serial_no; tarih -> tested_at; vardiya -> shift; order -> order_no;
    test+ok -> verdict (leftmost) or verdict_extra; bimal+ok -> audit_verdict;
    aciklama/description -> note; deger/value -> pN (lowest digit 1-4 in the
    header, else one more than the reading columns to its left); else
    unlabelled.  A field reached twice in a sheet stays with the leftmost
    column.  Windows here are per sheet over header cells only.
    """
    h = cells.where(F.col("row_index") == 0).select(
        *SHEET_KEY, "col_index", F.col("text").alias("header"), normalise_header(F.col("text")).alias("key")
    )
    key = F.col("key")
    kind = (
        F.when((key == "") | key.contains("unnamed"), UNLABELLED)
        .when(_has(key, "sira", "no"), "serial_no")
        .when(key.contains("tarih"), "tested_at")
        .when(key.contains("vardiya"), "shift")
        .when(key.contains("order"), "order_no")
        .when(_has(key, "test", "ok"), "verdict")
        .when(_has(key, "bimal", "ok"), "audit_verdict")
        .when(key.contains("aciklama") | key.contains("description"), "note")
        .when(key.contains("deger") | key.contains("value"), "reading")
        .otherwise(UNLABELLED)
    )
    sheet = Window.partitionBy(*SHEET_KEY).orderBy("col_index")
    h = h.withColumn("kind", kind).withColumn(
        "readings_left",
        F.coalesce(F.sum(F.when(F.col("kind") == "reading", 1).otherwise(0))
                   .over(sheet.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn(
        "verdicts_left",
        F.coalesce(F.sum(F.when(F.col("kind") == "verdict", 1).otherwise(0))
                   .over(sheet.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    digit = F.when(key.contains("1"), 1).when(key.contains("2"), 2).when(key.contains("3"), 3) \
        .when(key.contains("4"), 4)
    channel = F.coalesce(digit, F.col("readings_left") + 1)
    field = (
        F.when(F.col("kind") == "reading",
               F.when(channel <= 4, F.concat(F.lit("p"), channel.cast("string"))).otherwise(F.lit(UNLABELLED)))
        .when((F.col("kind") == "verdict") & (F.col("verdicts_left") > 0), "verdict_extra")
        .otherwise(F.col("kind"))
    )
    h = h.withColumn("field", field)
    first = Window.partitionBy(*SHEET_KEY, "field").orderBy("col_index")
    repeated = (F.row_number().over(first) > 1) & ~F.col("field").isin(UNLABELLED, "verdict_extra")
    return h.withColumn("field", F.when(repeated, F.lit(UNLABELLED)).otherwise(F.col("field"))) \
        .select(*SHEET_KEY, "col_index", "header", "field")


def data_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("row_index") > 0)


def _lists_a_channel(text: Column) -> Column:
    t = strip(text)
    single = t.rlike(r"^[1-4]$")
    parts = F.transform(F.split(t, ","), lambda p: strip(p))
    listed = (F.instr(t, ",") > 0) & F.exists(parts, lambda p: p.rlike(r"^[1-4]$"))
    return single | listed


def failed_column_detect(cells: DataFrame, mapping: DataFrame | None = None, sample: int = 20) -> DataFrame:
    """Per sheet, the unlabelled column where operators list failed channels.

    A candidate qualifies when one of its first ``sample`` non-blank data
    cells is a digit 1-4 or a comma list holding one; column 10 wins if it
    qualifies, else the qualifying column with most non-blank cells.
    """
    mapping = mapping if mapping is not None else header_mapping(cells)
    filled = data_cells(cells).where(~is_blank(F.col("text")))
    fields = mapping.select(*SHEET_KEY, "col_index", "field")
    cand = filled.join(fields, [*SHEET_KEY, "col_index"], "left").where(
        F.col("field").isNull() | F.col("field").isin(*LIST_CANDIDATES)
    )
    w = Window.partitionBy(*SHEET_KEY, "col_index").orderBy("row_index")
    first = cand.withColumn("_rn", F.row_number().over(w))
    per_col = first.groupBy(*SHEET_KEY, "col_index").agg(
        F.count(F.lit(1)).alias("filled"),
        F.bool_or((F.col("_rn") <= sample) & _lists_a_channel(F.col("text"))).alias("qualifies"),
    ).where(F.col("qualifies"))
    pick = Window.partitionBy(*SHEET_KEY).orderBy(
        (F.col("col_index") == 10).desc(), F.col("filled").desc(), F.col("col_index")
    )
    return per_col.withColumn("_rk", F.row_number().over(pick)).where(F.col("_rk") == 1) \
        .select(*SHEET_KEY, F.col("col_index").cast("int"))


def _sheet_flags(cells: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per sheet: whether any cell sits in column 10 and whether an audit column is mapped."""
    col10 = cells.groupBy(*SHEET_KEY).agg(F.bool_or(F.col("col_index") == 10).alias("has_col10"))
    audit = mapping.groupBy(*SHEET_KEY).agg(F.bool_or(F.col("field") == "audit_verdict").alias("has_audit_col"))
    return col10.join(audit, SHEET_KEY, "left").select(
        *SHEET_KEY, "has_col10", F.coalesce(F.col("has_audit_col"), F.lit(False)).alias("has_audit_col")
    )


def stacked_rows(cells: DataFrame, mapping: DataFrame | None = None, detected: DataFrame | None = None) -> DataFrame:
    """Every data row with a non-blank cell, one text column per field.

    Adds ``col_10``, ``col_11``, ``col_17`` and ``list_text`` (the detected
    failed-channel column).  The per-sheet tables joined here have a few
    rows per sheet; the pivot is one aggregation keyed by row.
    """
    mapping = mapping if mapping is not None else header_mapping(cells)
    detected = detected if detected is not None else failed_column_detect(cells, mapping)
    d = data_cells(cells).join(mapping.select(*SHEET_KEY, "col_index", "field"), [*SHEET_KEY, "col_index"], "left") \
        .join(detected.select(*SHEET_KEY, F.col("col_index").alias("list_col")), SHEET_KEY, "left")
    text = F.col("text")
    aggs = [F.max(F.when(F.col("field") == f, text)).alias(f) for f in TEXT_FIELDS]
    aggs += [F.max(F.when(F.col("col_index") == c, text)).alias(f"col_{c}") for c in MARKER_COLUMNS]
    aggs += [
        F.max(F.when(F.col("col_index") == F.col("list_col"), text)).alias("list_text"),
        F.max(F.when((F.col("field") == "tested_at") & (F.col("cell_type") == "d"), F.lit(True))).alias("_date_cell"),
        F.bool_or(~is_blank(text)).alias("_filled"),
    ]
    return d.groupBy(*ROW_KEY).agg(*aggs).where(F.col("_filled")).drop("_filled", "_date_cell")


def add_sequence(rows: DataFrame, name: str = "seq", group: tuple[str, ...] = ("workbook", "sheet_index"),
                 order: str = "row_index") -> DataFrame:
    """Number rows 0, 1, 2, ... by (*group, order).

    Rows are ranked within their group (a sheet, bounded by the workbook
    format), and each group's offset is a running sum over the per-group row
    counts, one row per group, so no task sorts all rows or all groups.
    """
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = running_totals(sizes, group, ["_rows"]).select(*group, (F.col("_rows_so_far") - F.col("_rows")).alias("_offset"))
    local = rows.withColumn("_local", F.row_number().over(Window.partitionBy(*group).orderBy(order)) - 1)
    return local.join(offsets, list(group)).withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_offset", "_local")


def sheet_union(cells: DataFrame) -> DataFrame:
    """All data rows of all sheets stacked by canonical field, text unparsed."""
    rows = add_sequence(stacked_rows(cells))
    return rows.select("seq", "workbook", "sheet", F.col("sheet_index").cast("int"), "row_index",
                       *TEXT_FIELDS, *[f"col_{c}" for c in MARKER_COLUMNS])


def clean_readings(cells: DataFrame) -> DataFrame:
    """Every reading cell parsed into value, interval and range flag in bar."""
    mapping = header_mapping(cells).where(F.col("field").isin(*[f"p{n}" for n in CHANNELS]))
    d = data_cells(cells).join(mapping.select(*SHEET_KEY, "col_index", "field"), [*SHEET_KEY, "col_index"])
    parsed = with_parsed_reading(d.select(*SHEET_KEY, "row_index", F.substring("field", 2, 1).cast("int")
                                          .alias("channel"), "text"), "text", "r")
    return parsed.select(*SHEET_KEY, "row_index", "channel", "text", "r.value", "r.lo", "r.hi", "r.is_range")


def _failed_channels(rows: DataFrame) -> Column:
    main = parse_channel_list(F.col("list_text"))
    backup = parse_channel_list(F.col("col_17"))
    return F.when((F.size(main) == 0) & F.col("col_17").isNotNull(), backup).otherwise(main)


def clean_failed_channels(cells: DataFrame) -> DataFrame:
    rows = stacked_rows(cells)
    return rows.select(*SHEET_KEY, "row_index", _failed_channels(rows).alias("failed_channels"))


def clean_verdicts(cells: DataFrame) -> DataFrame:
    rows = stacked_rows(cells)
    return rows.select(*SHEET_KEY, "row_index", fold_verdict(F.col("verdict")).alias("verdict"),
                       fold_audit_verdict(F.col("audit_verdict")).alias("audit_verdict"))


def _audit_override(audit: Column) -> Column:
    """Audit verdict after the audit-sheet marker rule (needs the sheet flags)."""
    on_audit_sheet = F.lower(F.col("sheet")).contains("bimal")
    marker = F.when(F.coalesce(F.upper(strip(F.col("col_10"))).contains("NOK"), F.lit(False)), F.lit("NOK")) \
        .otherwise(F.lit("OK"))
    return (
        F.when(on_audit_sheet & F.col("has_col10"), marker)
        .when(on_audit_sheet & ~F.col("has_audit_col"), F.lit("OK"))
        .otherwise(audit)
    )


def audit_marker_override(cells: DataFrame) -> DataFrame:
    """Audit verdicts of audit-sheet rows after the NOK-marker rule."""
    mapping = header_mapping(cells)
    rows = stacked_rows(cells, mapping).where(F.lower(F.col("sheet")).contains("bimal"))
    rows = rows.join(_sheet_flags(cells, mapping), SHEET_KEY, "left")
    return rows.select(*SHEET_KEY, "row_index",
                       _audit_override(fold_audit_verdict(F.col("audit_verdict"))).alias("audit_verdict"))


def clean_dates(cells: DataFrame) -> DataFrame:
    rows = with_parsed_date(stacked_rows(cells), "tested_at", "_when")
    return rows.select(*SHEET_KEY, "row_index", F.col("_when").alias("tested_at"))


def workbook_tests(cells: DataFrame) -> DataFrame:
    """The typed test table of all rows in ``cells``, numbered in load order."""
    mapping = header_mapping(cells)
    rows = stacked_rows(cells, mapping).join(_sheet_flags(cells, mapping), SHEET_KEY, "left")
    rows = with_parsed_date(rows, "tested_at", "_when")
    readings = []
    for n in CHANNELS:
        rows = with_parsed_reading(rows, f"p{n}", f"_r{n}")
        r = F.col(f"_r{n}")
        readings += [r["value"].alias(f"p{n}"), r["lo"].alias(f"p{n}_lo"), r["hi"].alias(f"p{n}_hi"),
                     r["is_range"].alias(f"p{n}_is_range")]
    typed = rows.select(
        "workbook", "sheet", F.col("sheet_index").cast("int").alias("sheet_index"), "row_index",
        whole_number(F.col("serial_no")).alias("serial_no"),
        F.col("_when").alias("tested_at"),
        "shift", "order_no",
        fold_verdict(F.col("verdict")).alias("verdict"),
        _audit_override(fold_audit_verdict(F.col("audit_verdict"))).alias("audit_verdict"),
        "note",
        _failed_channels(rows).alias("failed_channels"),
        F.col("col_10").alias("marker_10"), F.col("col_11").alias("marker_11"),
        *readings,
    )
    numbered = add_sequence(typed, "test_id")
    cols = ["test_id", "workbook", "sheet", "sheet_index", "row_index", "serial_no", "tested_at", "shift",
            "order_no", "verdict", "audit_verdict", "note", "failed_channels", "marker_10", "marker_11"]
    for n in CHANNELS:
        cols += [f"p{n}", f"p{n}_lo", f"p{n}_hi", f"p{n}_is_range"]
    return numbered.select(*cols)


def merge_tests(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Replace re-uploaded workbooks in the stored table and append the new rows.

    New ids continue after the largest id of the rows that stay, so merging
    the same upload again gives the same table.
    """
    # One row per workbook: few beside the tests, which are then filtered where they are.
    uploaded_books = written_once(uploaded.select("workbook").distinct(), "uploaded_books")
    kept = stored.join(uploaded_books, "workbook", "left_anti")
    base = kept.agg(F.max("test_id")).scalar()
    fresh = uploaded.withColumn("test_id", F.coalesce(base, F.lit(-1)) + F.lit(1) + F.col("test_id"))
    return kept.unionByName(fresh.select(*kept.columns))
