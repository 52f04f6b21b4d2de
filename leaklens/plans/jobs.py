"""Multi-step jobs that store tables: uploads, record loads, merges, hygiene.

Each job writes its tables as new versions below an output folder (see
``sources.store``), so rerunning it or restarting it after a stop never
leaves rows doubled or lost, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.operators import agreement as ag
from leaklens.operators import distributions as dist
from leaklens.operators import ingest as ing
from leaklens.operators import requests as rq
from leaklens.operators import yields as yl
from leaklens.operators.readings import channel_readings
from leaklens.operators.rejects import upload_rejects
from leaklens.operators.rules import BadRule, rule_alarms, rule_condition
from leaklens.operators.scoring import history_scoring
from leaklens.operators.summaries import daily_summaries
from leaklens.operators.uploads import file_tests
from leaklens.plans.reports import bundle, to_long
from leaklens.sources.records import record_history, record_ingest
from leaklens.sources.store import read_current, write_version, written_once
from leaklens.sources.tables import distinct_tests
from leaklens.sources.workbook import current_cells, newest_files, scan_files, unreadable_files


def _store(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = write_version(df, f"{folder.rstrip('/')}/{name}")
    return df.sparkSession.read.parquet(path)


def ingest_workbooks(cells: DataFrame, folder: str) -> DataFrame:
    """Clean uploaded cells into the test table and store it as the current version."""
    return _store(ing.workbook_tests(cells), folder, "tests")


def merge_upload(stored: DataFrame, cells: DataFrame, folder: str) -> DataFrame:
    """Replace re-uploaded workbooks in the stored tests and store the merged table."""
    uploaded = ing.workbook_tests(cells)
    return _store(ing.merge_tests(stored, uploaded), folder, "tests")


def upload_refresh(files: DataFrame, stored: DataFrame, folder: str) -> DataFrame:
    """Merge uploaded workbook files into the stored tests and compare the yields before and after.

    ``files`` has ``file_id``, ``path`` and ``content``; the newest readable file of a path
    counts.  The merged table becomes the current version of ``<folder>/tests``; damaged
    files are listed in ``<folder>/unreadable_files`` and leave their workbook as it was.
    """
    scanned = _store(scan_files(files), folder, "scanned_cells")
    write_version(unreadable_files(scanned), f"{folder.rstrip('/')}/unreadable_files")
    stored = written_once(stored, "tests_before")  # merged below, and read for every figure before
    cells = current_cells(scanned, written_once(newest_files(scanned), "newest_files"))
    before = _yield_figures(stored).withColumnRenamed("value", "before")
    after = _yield_figures(merge_upload(stored, cells, folder)).withColumnRenamed("value", "after")
    return before.join(after, ["section", "key", "metric"], "full").select("section", "key", "metric", "before", "after")


def _yield_figures(tests: DataFrame) -> DataFrame:
    """Yields of the tests, their channels and sheets, and the audit agreement, one row per figure."""
    parts = [
        to_long(yl.verdict_summary(tests), "verdict_summary", []),
        to_long(yl.channel_yield(tests), "channel_yield", ["channel"]),
        to_long(yl.sheet_yield(tests), "sheet_yield", ["sheet"]),
        to_long(ag.agreement_rates(tests), "agreement_rates", []),
    ]
    figures = bundle(parts).where(F.col("value").isNotNull())
    return figures.select("section", F.coalesce("key", F.lit("")).alias("key"), "metric", "value")


def _best_worst(yields: DataFrame) -> DataFrame:
    best = Window.orderBy(F.col("ok_pct").desc(), "channel")
    worst = Window.orderBy(F.col("ok_pct").asc(), "channel")
    # at most four rows
    ranked = yields.select("channel", F.row_number().over(best).alias("b"), F.row_number().over(worst).alias("w"))
    return ranked.agg(F.max(F.when(F.col("b") == 1, F.col("channel"))).alias("best_channel"),
                      F.max(F.when(F.col("w") == 1, F.col("channel"))).alias("worst_channel"))


def analyse_stored(tests: DataFrame, folder: str) -> None:
    """Channel, sheet and audit analyses of a freshly stored test table."""
    root = folder.rstrip("/")
    write_version(yl.channel_yield(tests), f"{root}/channel_yield")
    write_version(yl.sheet_yield(tests), f"{root}/sheet_yield")
    write_version(ag.agreement_rates(tests), f"{root}/agreement_rates")


def upload_summary(cells: DataFrame, folder: str) -> DataFrame:
    """The upload reply: store the ingested tests, analyse them, summarise in one row."""
    tests = ingest_workbooks(cells, folder)
    analyse_stored(tests, folder)
    summary = yl.verdict_summary(tests)
    picks = _best_worst(yl.channel_yield(tests)).select(F.struct("best_channel", "worst_channel")).scalar()
    return summary.select(
        "total", "ok", "nok", "unknown", "sheets", "yield_decided", "yield_all",
        picks["best_channel"].cast("int").alias("best_channel"), picks["worst_channel"].cast("int").alias("worst_channel"),
    )


def load_records(exports: DataFrame, folder: str) -> DataFrame:
    """Load exported records and store them as a Parquet table."""
    return _store(record_ingest(exports), folder, "records")


def load_history(exports: DataFrame, folder: str) -> DataFrame:
    """Store all exported tests, each once, as the current test table."""
    return _store(record_history(exports), folder, "tests")


def list_rejects(cells: DataFrame, folder: str) -> DataFrame:
    """Store the cells that an upload cannot use as a table of their own."""
    return _store(upload_rejects(cells), folder, "rejected_cells")


def score_history(tests: DataFrame, version: str | None, folder: str) -> DataFrame:
    """Score every stored test with the saved models and store the result."""
    return _store(history_scoring(tests, version), folder, "scored_tests")


def records_as_tests(records: DataFrame) -> DataFrame:
    """Loaded records shaped like the stored test table (ids in export order)."""
    numbered = ing.add_sequence(records, "test_id", group=("export_id",), order="position")
    cols = ["test_id", F.lit(None).cast("string").alias("workbook"), "sheet", "sheet_index", "row_index",
            "serial_no", F.lit(None).cast("timestamp_ntz").alias("tested_at"), "shift", "verdict",
            F.when(F.col("audit_verdict") == "", None).otherwise(F.col("audit_verdict")).alias("audit_verdict"),
            "failed_channels"]
    cols += [F.lit(None).cast("string").alias(c) for c in ("order_no", "note", "marker_10", "marker_11")]
    for n in CHANNELS:
        cols += [f"p{n}", f"p{n}_lo", f"p{n}_hi", F.lit(False).alias(f"p{n}_is_range")]
    return numbered.select(*cols)


def record_channel_yield(exports: DataFrame, folder: str) -> DataFrame:
    """The record-load reply: store records as the current tests, analyse, strict channel yield."""
    records = load_records(exports, folder)
    tests = _store(records_as_tests(records), folder, "tests")
    analyse_stored(tests, folder)
    return yl.strict_channel_yield(
        channel_readings(records, carry=("verdict", "failed_channels"), fields=("value",), present_only=True)
    )


def repeated_test_rows(raw: DataFrame, folder: str) -> DataFrame:
    """Test ids loaded more than once; the table without copies is stored alongside, the current tests stay as they are."""
    write_version(distinct_tests(raw), f"{folder.rstrip('/')}/distinct_tests")
    return raw.groupBy("test_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def validate_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Validation verdict per request id; invalid rows go to a quarantine table."""
    write_version(rq.quarantine(requests), f"{folder.rstrip('/')}/quarantine")
    return rq.request_validation(requests)


def current_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The test table that the last upload, merge or record load stored; every analysis can read it."""
    return read_current(spark, f"{folder.rstrip('/')}/tests")


def store_summaries(tests: DataFrame, folder: str) -> DataFrame:
    """Store the daily summaries of all tests; questions about periods read them instead of the tests."""
    return _store(daily_summaries(tests), folder, "daily_summaries")


def read_uploads(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Decode all uploaded files once and store their cells and tests, each file by itself."""
    scanned = _store(scan_files(files), folder, "uploaded_cells")
    return scanned, _store(file_tests(scanned), folder, "uploaded_tests")


def raise_alarms(tests: DataFrame, rules: dict[str, str], folder: str) -> DataFrame:
    """Check all tests against the rules, store every alarm, and report each rule: accepted or refused, and why."""
    spark, conditions, refused = tests.sparkSession, {}, {}
    for name, text in rules.items():
        try:
            conditions[name] = rule_condition(text, tests.schema)
        except BadRule as bad:
            refused[name] = str(bad)
    counts = _store(rule_alarms(tests, conditions), folder, "alarms").groupBy("rule").agg(F.count(F.lit(1)).alias("alarms"))
    report = spark.createDataFrame([(name, name in conditions, refused.get(name)) for name in rules], "rule string, accepted boolean, reason string")
    alarms = F.when(F.col("accepted"), F.coalesce("alarms", F.lit(0)))
    return report.join(counts, "rule", "left").select("rule", "accepted", alarms.alias("alarms"), "reason")


def channel_condition(tests: DataFrame) -> DataFrame:
    """Each channel's health with its dense passing band and the result of the normality test."""
    health = dist.channel_health(tests).select("channel", "score", "risk")
    bands = dist.density_band(tests).select("channel", "mode", "lo", "hi")
    normal = dist.normality_test(tests).select("channel", "p", "is_normal")
    return health.join(bands, "channel", "left").join(normal, "channel", "left")
