"""Typed workbook cells that an upload cannot use, for the people who typed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.functions.text import fold_audit_verdict, fold_verdict, is_blank, with_parsed_date, with_parsed_reading
from leaklens.operators.ingest import SHEET_KEY, data_cells, header_mapping
from leaklens.operators.readings import PLAUSIBLE_MAX, PLAUSIBLE_MIN

READINGS = tuple(f"p{n}" for n in CHANNELS)
CHECKED = (*READINGS, "tested_at", "verdict", "audit_verdict")


def upload_rejects(cells: DataFrame) -> DataFrame:
    """One row per filled cell of a mapped column whose text gives no usable value, with the reason.

    Reasons: ``bad_reading`` (no pressure can be read), ``implausible_reading`` (it lies
    outside the plausible range), ``bad_date`` and ``unknown_verdict``.
    """
    fields = header_mapping(cells).where(F.col("field").isin(*CHECKED)).select(*SHEET_KEY, "col_index", "field")
    typed = data_cells(cells).where(~is_blank(F.col("text"))).join(fields, [*SHEET_KEY, "col_index"])
    parsed = with_parsed_date(with_parsed_reading(typed, "text", "_reading"), "text", "_when")
    field, value = F.col("field"), F.col("_reading.value")
    unknown = F.when(field == "verdict", fold_verdict(F.col("text"))).when(
        field == "audit_verdict", fold_audit_verdict(F.col("text"))) == "UNKNOWN"
    reason = (
        F.when(field.isin(*READINGS) & value.isNull(), "bad_reading")
        .when(field.isin(*READINGS) & ~value.between(PLAUSIBLE_MIN, PLAUSIBLE_MAX), "implausible_reading")
        .when((field == "tested_at") & F.col("_when").isNull(), "bad_date")
        .when(unknown, "unknown_verdict")
    )
    # Filtering after the aggregation keeps the filter from parsing every text once more.
    judged = parsed.withColumn("reason", reason).dropDuplicates([*SHEET_KEY, "row_index", "col_index"])
    return judged.where(F.col("reason").isNotNull()).select(
        *SHEET_KEY, "row_index", F.col("col_index").cast("int"), "field", "text", "reason")
