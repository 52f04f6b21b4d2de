"""What uploads of workbook files hold, compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.operators.ingest import workbook_tests
from leaklens.sources.workbook import CELL_COLUMNS

#: A test is told by these, wherever it is written down.
CONTENT = ["serial_no", "tested_at", "verdict", *[f"p{n}" for n in CHANNELS]]
#: Tests of a file that stand for it when it is looked for in larger ones; files with up to twice as many are compared in full.
STAND_INS = 8192


def file_tests(scanned: DataFrame) -> DataFrame:
    """The tests of every readable file (see ``scan_files``) with its ``file_id``, each file cleaned by itself."""
    cells = scanned.where("sheet IS NOT NULL").withColumn("workbook", F.col("file_id").cast("string"))
    return workbook_tests(cells.select(*CELL_COLUMNS)).withColumn("file_id", F.col("workbook").cast("bigint")).drop("workbook")


def readable_files(scanned: DataFrame) -> DataFrame:
    """``file_id``, ``path`` and the number of ``cells`` of every readable file."""
    files = scanned.groupBy("file_id", F.col("workbook").alias("path")).agg(
        F.bool_and("readable").alias("readable"), F.count("sheet").alias("cells"))
    return files.where("readable").drop("readable")


def upload_changes(scanned: DataFrame, tests: DataFrame) -> DataFrame:
    """The tests that each new version of a workbook added, removed or changed against the version before.

    ``tests`` are those of ``file_tests``, stored.  Sheets are compared as a whole first; only
    those that differ are compared row by row.
    """
    order = Window.partitionBy("path").orderBy("file_id")
    versions = readable_files(scanned).withColumn("before", F.lag("file_id").over(order)).where("before IS NOT NULL")
    compared = [c for c in tests.columns if c not in ("file_id", "test_id", "sheet", "sheet_index", "row_index")]
    key = ["file_id", "sheet", "row_index"]
    new = tests.join(versions.select("file_id"), "file_id").select(*key, F.struct(*compared).alias("new"))
    old = tests.withColumnRenamed("file_id", "before").join(versions.select("file_id", "before"), "before")
    old = old.select(*key, F.struct(*compared).alias("old"))

    def sheets(rows: DataFrame, side: str) -> DataFrame:
        hashes = [F.sum(F.xxhash64(F.lit(seed), "row_index", side).cast("decimal(20,0)")) for seed in (1, 2)]
        return rows.groupBy("file_id", "sheet").agg(F.struct(F.count(F.lit(1)), *hashes).alias(side))

    differ = sheets(new, "new").join(sheets(old, "old"), ["file_id", "sheet"], "full").where("NOT (new <=> old)").select("file_id", "sheet")
    rows = new.join(differ, ["file_id", "sheet"], "left_semi").join(old.join(differ, ["file_id", "sheet"], "left_semi"), key, "full")
    fields = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = rows.withColumn("change", change).withColumn("fields", F.when(F.col("change") == "changed", fields).otherwise(F.array().cast("array<string>")))
    found = found.where("change <> 'changed' OR size(fields) > 0").join(versions.select("file_id", "path"), "file_id")
    return found.select("file_id", "path", "sheet", "row_index", "change", "fields")


def upload_overlap(tests: DataFrame, least: float = 0.5, stand_ins: int = STAND_INS) -> DataFrame:
    """Pairs of files that share at least ``least`` of the tests of the one with fewer.

    Each file is looked up by a part of its tests, chosen by their hash: ``stand_ins`` of them
    at least, so that a share is right within 0.04.  The other file takes part in full, however
    much larger it is.
    """
    measured = tests.where(" OR ".join(f"p{n} IS NOT NULL" for n in CHANNELS))
    # Fields are marked one by one: a hash skips nulls.
    known = measured.select("file_id", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in CONTENT]).alias("test")).distinct()
    sizes = known.groupBy("file_id").agg(F.count(F.lit(1)).alias("size"))
    known = known.join(sizes, "file_id")
    every = F.greatest(F.lit(1).cast("bigint"), F.expr(f"shiftleft(1L, CAST(floor(log2(size / {float(stand_ins)})) AS INT))"))
    asked = known.where(F.when(F.col("size") < 2 * stand_ins, True).otherwise(F.pmod(F.xxhash64("test"), every) == 0))
    counts = asked.groupBy("file_id").agg(F.count(F.lit(1)).alias("asked"))
    small = asked.select("test", F.col("file_id").alias("small"), F.col("size").alias("small_size"))
    large = known.select("test", F.col("file_id").alias("large"), F.col("size").alias("large_size"))
    pairs = small.join(large, "test").where("small_size < large_size OR (small_size = large_size AND small < large)")
    shared = pairs.groupBy("small", "large").agg(F.count(F.lit(1)).alias("shared")).join(counts.withColumnRenamed("file_id", "small"), "small")
    shared = shared.withColumn("share", F.col("shared") / F.col("asked")).where(F.col("share") >= least)
    return shared.select(F.greatest("small", "large").alias("file_id"), F.least("small", "large").alias("earlier_id"), "share")
