"""Workbook files merged as they arrive, with a log of what each changed.

The stream only adds: every batch writes the cells, the tests and one summary row for each
of its files.  The log and the current test table follow from all files together, in order
of their ids, so neither depends on how the stream was cut, and a stop at any point leaves
no test lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaklens.functions.stats import pct
from leaklens.operators.ordered import running_totals
from leaklens.operators.uploads import file_tests
from leaklens.session import shared_root
from leaklens.sources.workbook import SCAN_COLUMNS, scan_files
from leaklens.streaming.scoring import file_stream

FILES_SCHEMA = "file_id bigint, path string, uploaded_at timestamp_ntz, content binary"
SUMMARY_SCHEMA = "file_id bigint, path string, readable boolean, cells bigint, tests bigint, ok bigint, nok bigint"


def _counts(tests: DataFrame, by: str) -> DataFrame:
    return tests.groupBy(by).agg(F.count(F.lit(1)).alias("tests"), *[
        F.count_if(F.col("verdict") == v).alias(v.lower()) for v in ("OK", "NOK")])


def watch_uploads(spark: SparkSession, source: str, out: str, files_per_trigger: int = 100):
    """Start the stream over the upload table in ``source``; returns the query.

    A file counts once, however often it is delivered.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        cells = f"{out}/cells/batch={batch_id}"
        scan_files(batch).write.mode("overwrite").parquet(cells)
        scanned = spark.read.schema(SCAN_COLUMNS).parquet(cells)
        files = scanned.groupBy("file_id", F.col("workbook").alias("path")).agg(F.bool_and("readable").alias("readable"), F.count("sheet").alias("cells"))
        summary = files.join(_counts(file_tests(scanned), "file_id"), "file_id", "left").na.fill(0, ["tests", "ok", "nok"])
        summary.write.mode("overwrite").parquet(f"{out}/files/batch={batch_id}")

    stream = file_stream(spark, source, FILES_SCHEMA, files_per_trigger).dropDuplicates(["file_id"])
    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/_checkpoint/uploads")
        .trigger(availableNow=True)
        .start()
    )


def _files(spark: SparkSession, out: str) -> DataFrame:
    files = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{out}/files").drop("batch")
    return files.withColumn("effective", F.col("readable") & (F.col("cells") > 0))


def unreadable_uploads(spark: SparkSession, out: str) -> DataFrame:
    """The files that could not be read, set aside: ``file_id`` and ``path``."""
    return _files(spark, out).where("NOT readable").select("file_id", "path")


def arrived_cells(spark: SparkSession, out: str) -> DataFrame:
    """What ``scan_files`` gave for all files that change the stored table."""
    effective = _files(spark, out).where("effective").select("file_id")
    return spark.read.schema(SCAN_COLUMNS).parquet(f"{out}/cells").drop("batch").join(effective, "file_id", "left_semi")


def upload_log(spark: SparkSession, out: str, first: DataFrame) -> DataFrame:
    """One row per file: the tests it added and replaced, and the whole table's figures right after it.

    ``first`` is the stored test table before any upload.
    """
    files, figures = _files(spark, out), ("tests", "ok", "nok")
    shared_root(spark)
    counts = _counts(first, "workbook").checkpoint()  # the tests themselves are read once
    stored = counts.select(F.col("workbook").alias("path"), *[F.col(c).alias(f"first_{c}") for c in figures])
    versions = Window.partitionBy("path").orderBy("file_id")
    effective = files.where("effective").join(stored, "path", "left").select(
        "file_id", *figures, *[F.coalesce(F.lag(c).over(versions), F.col(f"first_{c}"), F.lit(0)).alias(f"old_{c}") for c in figures])
    changes = files.drop(*figures).join(effective, "file_id", "left").na.fill(0)
    changes = changes.withColumns({f"more_{c}": F.col(c) - F.col(f"old_{c}") for c in figures})
    start = counts.select(F.struct(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])).scalar()
    after = running_totals(changes, ["file_id"], [f"more_{c}" for c in figures])
    total, ok, nok = (F.col(f"more_{c}_so_far") + start[c] for c in figures)
    return after.select("file_id", "path", "readable", "tests", F.col("old_tests").alias("replaced"), total.alias("total"),
                        ok.alias("ok"), nok.alias("nok")).withColumn("yield_decided", pct(F.col("ok"), F.col("ok") + F.col("nok")))
