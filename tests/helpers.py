"""Small test tables shaped like the stored test table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

TESTS_SCHEMA = (
    "test_id bigint, workbook string, sheet string, sheet_index int, row_index bigint, serial_no bigint, "
    "tested_at timestamp_ntz, shift string, order_no string, verdict string, audit_verdict string, note string, "
    "failed_channels array<int>, marker_10 string, marker_11 string, "
    "p1 double, p1_lo double, p1_hi double, p1_is_range boolean, p2 double, p2_lo double, p2_hi double, p2_is_range boolean, "
    "p3 double, p3_lo double, p3_hi double, p3_is_range boolean, p4 double, p4_lo double, p4_hi double, p4_is_range boolean"
)


def make_tests(spark: SparkSession, rows: list[dict]):
    """Rows given as dicts of the fields that matter; everything else gets a plain default."""
    out = []
    for i, r in enumerate(rows):
        ps = [r.get(f"p{n}") for n in range(1, 5)]
        rec = [
            r.get("test_id", i), r.get("workbook", "wb.xlsx"), r.get("sheet", "Sayfa1"), r.get("sheet_index", 0),
            r.get("row_index", i + 1), r.get("serial_no", i + 1), r.get("tested_at", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)),
            r.get("shift", "GUNDUZ"), r.get("order_no"), r.get("verdict", "OK"), r.get("audit_verdict"), r.get("note"),
            r.get("failed_channels", []), r.get("marker_10"), r.get("marker_11"),
        ]
        for p in ps:
            rec += [p, p, p, False]
        out.append(tuple(rec))
    return spark.createDataFrame(out, TESTS_SCHEMA)


def counted(df):
    """``df``, and a counter of the rows that are read of it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read
