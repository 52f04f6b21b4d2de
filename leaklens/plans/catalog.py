"""One job per analysis over the stored test table.

Each function reads the tables it needs from ``data_dir`` -- the stored test
table each test once -- and returns the operator's lazy result.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens.operators import agreement as ag
from leaklens.operators import anomalies as an
from leaklens.operators import bands as bd
from leaklens.operators import distributions as dist
from leaklens.operators import ingest as ing
from leaklens.operators import level_shifts as ls
from leaklens.operators import lookback as lb
from leaklens.operators import models as mdl
from leaklens.operators import notes as nt
from leaklens.operators import requests as rq
from leaklens.operators import scoring as sc
from leaklens.operators import readings as rd
from leaklens.operators import summaries as sm
from leaklens.operators import uploads as up
from leaklens.operators import yields as yl
from leaklens.session import new_run_path, shared_path
from leaklens.plans import jobs, reports as rp, training
from leaklens.sources.export import export_tests
from leaklens.sources.store import written_once
from leaklens.sources.workbook import current_cells, newest_files, scan_files
from leaklens.streaming import final_rates, monitor, scoring as st, sessions, uploads
from leaklens.sources.tables import REQUESTS, TESTS, WORKBOOKS, load_cells, load_exports, load_requests, load_tests, read_table, table_path


def channel_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.channel_readings(load_tests(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.channel_attribution(load_tests(spark, data_dir))


def plausibility_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.plausibility_screen(load_tests(spark, data_dir))


def verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.verdict_summary(load_tests(spark, data_dir))


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.dataset_statistics(load_tests(spark, data_dir))


def channel_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.channel_yield(load_tests(spark, data_dir))


def channel_yield_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.channel_yield_strict(load_tests(spark, data_dir))


def channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.channel_ranking(yl.channel_yield(load_tests(spark, data_dir)))


def channel_verdict_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.channel_verdict_stats(load_tests(spark, data_dir))


def channel_fail_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.channel_fail_deviation(load_tests(spark, data_dir))


def channel_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.channel_interval_profile(load_tests(spark, data_dir))


def pressure_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.pressure_envelope(load_tests(spark, data_dir))


def sheet_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.sheet_yield(load_tests(spark, data_dir))


def sheet_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.sheet_channel_profile(load_tests(spark, data_dir))


def shift_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.shift_yield(load_tests(spark, data_dir))


def sheet_failed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.sheet_failed_channels(load_tests(spark, data_dir))


def failed_channel_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.failed_channel_pareto(load_tests(spark, data_dir))


def sheet_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.sheet_comparison(load_tests(spark, data_dir))


def channel_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.channel_moments(load_tests(spark, data_dir))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return yl.approx_channel_quantiles(load_tests(spark, data_dir))


def period_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading quantiles of months, years and all time, from stored daily summaries."""
    summaries = jobs.store_summaries(load_tests(spark, data_dir), stored_tables(spark, data_dir))
    return sm.period_quantiles(summaries)


def pass_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.pass_baseline(load_tests(spark, data_dir))


def density_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.density_band(load_tests(spark, data_dir))


def credible_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.credible_interval(load_tests(spark, data_dir))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.normality_test(load_tests(spark, data_dir))


def channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.channel_trend(load_tests(spark, data_dir))


def channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.channel_drift(load_tests(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and for how long a channel's passing readings moved to another level."""
    return ls.level_shifts(load_tests(spark, data_dir))


def channel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.channel_correlation(load_tests(spark, data_dir))


def channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.channel_health(load_tests(spark, data_dir))


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.baseline_anomalies(load_tests(spark, data_dir))


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.channel_scorecard(load_tests(spark, data_dir))


# -- line test against audit test ------------------------------------------------

def audit_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.audit_population(load_tests(spark, data_dir)).select("test_id", "sheet", "verdict", "audit_verdict")


def agreement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.agreement_rates(load_tests(spark, data_dir))


def agreement_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.agreement_crosstab(load_tests(spark, data_dir))


def agreement_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.agreement_drilldown(load_tests(spark, data_dir))


def audit_failed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.audit_failed_channels(load_tests(spark, data_dir))


def agreement_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.agreement_findings(load_tests(spark, data_dir))


def serial_join_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.serial_join_correlation(load_tests(spark, data_dir))


def verdict_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.verdict_r2(load_tests(spark, data_dir))


def false_reject_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ag.false_reject_bands(load_tests(spark, data_dir))


def outcome_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests kept for band selection with both_ok and both_nok on, escape and false_reject off."""
    flags = {"both_ok": True, "both_nok": True, "escape": False, "false_reject": False}
    return ag.outcome_filter_view(load_tests(spark, data_dir), flags)


# -- failure notes -----------------------------------------------------------------

def audit_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the line had said about every audited unit before its audit."""
    return lb.audit_lookback(load_tests(spark, data_dir))


def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.top_failure_reasons(load_tests(spark, data_dir))


def failure_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.failure_categories(load_tests(spark, data_dir))


def defect_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.defect_terms(load_tests(spark, data_dir))


def defect_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.defect_clusters(load_tests(spark, data_dir))


# -- pressure bands ----------------------------------------------------------------

def band_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.band_success(load_tests(spark, data_dir))


def audit_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.audit_compatibility(load_tests(spark, data_dir))


def max_yield_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.max_yield_band(load_tests(spark, data_dir))


def multi_objective_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.multi_objective_band(load_tests(spark, data_dir))


def robust_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.robust_band(load_tests(spark, data_dir))


def adaptive_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.adaptive_band(load_tests(spark, data_dir))


def target_setpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.target_setpoints(load_tests(spark, data_dir))


def band_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.band_sensitivity(load_tests(spark, data_dir))


def band_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.band_risk_summary(load_tests(spark, data_dir))


def band_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.band_recommendations(load_tests(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.iqr_outliers(load_tests(spark, data_dir))


def band_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pressure-range job with the default request (max-yield, every test kept).

    Its tables are written to a fresh folder below the shared root.
    """
    return bd.band_optimization(load_tests(spark, data_dir), "max_yield", None,
                                output=new_run_path(spark, "band_optimization"))


def band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do the bands chosen from tests before 2025 hold for the tests since?"""
    return bd.band_backtest(load_tests(spark, data_dir), dt.datetime(2025, 1, 1))


# -- workbook upload ---------------------------------------------------------------

def stored_tables(spark: SparkSession, data_dir: str) -> str:
    """The folder of the tables that jobs over ``data_dir`` store; each run replaces what the last one stored.

    Its ``tests`` table is the current test table: ``jobs.current_tests`` reads it for any analysis.
    """
    return shared_path(spark, "tables", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.header_mapping(load_cells(spark, data_dir))


def failed_column_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.failed_column_detect(load_cells(spark, data_dir))


def sheet_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.sheet_union(load_cells(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.clean_readings(load_cells(spark, data_dir))


def clean_failed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.clean_failed_channels(load_cells(spark, data_dir))


def clean_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.clean_verdicts(load_cells(spark, data_dir))


def audit_marker_override(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.audit_marker_override(load_cells(spark, data_dir))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.clean_dates(load_cells(spark, data_dir))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all uploaded cells into typed tests, which become the current test table."""
    return jobs.ingest_workbooks(load_cells(spark, data_dir), stored_tables(spark, data_dir))


def tests_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = jobs.merge_upload(load_tests(spark, data_dir), load_cells(spark, data_dir),
                               stored_tables(spark, data_dir))
    return merged.select("test_id", "workbook", "sheet", "row_index", "verdict", "audit_verdict",
                         "p1", "p2", "p3", "p4")


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.upload_summary(load_cells(spark, data_dir), stored_tables(spark, data_dir))


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of all uploaded workbook files, of each path the newest readable one."""
    return current_cells(scan_files(read_table(spark, data_dir, WORKBOOKS)))


def upload_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploaded workbook files into the stored tests and report how the yields changed."""
    return jobs.upload_refresh(read_table(spark, data_dir, WORKBOOKS), load_tests(spark, data_dir),
                               stored_tables(spark, data_dir))


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed cells that an upload cannot use, with the reason."""
    return jobs.list_rejects(load_cells(spark, data_dir), stored_tables(spark, data_dir))


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each new version of a workbook changed against the version before."""
    return up.upload_changes(*jobs.read_uploads(read_table(spark, data_dir, WORKBOOKS), stored_tables(spark, data_dir)))


def upload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that hold largely the same tests, whatever their paths."""
    _, tests = jobs.read_uploads(read_table(spark, data_dir, WORKBOOKS), stored_tables(spark, data_dir))
    return up.upload_overlap(tests)


def upload_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge workbook files into the current test table as they arrive, and log what each changed."""
    out, first = new_run_path(spark, "upload_log"), load_tests(spark, data_dir)
    first = written_once(first, "first_tests")  # merged below, then counted for the log
    uploads.watch_uploads(spark, table_path(data_dir, WORKBOOKS), out).awaitTermination()
    cells = uploads.arrived_cells(spark, out)
    jobs.merge_upload(first, current_cells(cells, written_once(newest_files(cells), "newest_files")), stored_tables(spark, data_dir))
    return uploads.upload_log(spark, out, first)


def channel_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's condition on the current test table, newest uploads included."""
    folder = stored_tables(spark, data_dir)
    jobs.upload_refresh(read_table(spark, data_dir, WORKBOOKS), load_tests(spark, data_dir), folder)
    return jobs.channel_condition(jobs.current_tests(spark, folder))


#: Alarm rules as users typed them; the last three cannot be used.
RULES = {
    "low3": "p3 < 1.5 AND verdict = 'OK'",
    "missed": "audit_verdict = 'NOK' and not Verdict = 'NOK'",
    "range1": "(p1 < 0 OR p1 > 3.5) AND note IS NULL",
    "column": "p5 > 1",
    "kind": "p1 > 'high'",
    "cut": "verdict = 'OK' AND",
}


def alarm_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all stored tests against the users' alarm rules and refuse bad ones with a reason."""
    return jobs.raise_alarms(load_tests(spark, data_dir), RULES, stored_tables(spark, data_dir))


# -- document-store records, export and stored-table hygiene -----------------------

def record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_records(load_exports(spark, data_dir), stored_tables(spark, data_dir))


def record_channel_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.record_channel_yield(load_exports(spark, data_dir), stored_tables(spark, data_dir))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported test once, with missing readings left missing."""
    return jobs.load_history(load_exports(spark, data_dir), stored_tables(spark, data_dir))


def tests_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_tests(load_tests(spark, data_dir), new_run_path(spark, "tests_export"))


def repeated_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.repeated_test_rows(read_table(spark, data_dir, TESTS), stored_tables(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.validate_requests(load_requests(spark, data_dir), stored_tables(spark, data_dir))


# -- anomalies ---------------------------------------------------------------------

def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.zscore_anomalies(load_tests(spark, data_dir))


def isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.isolation_anomalies(load_tests(spark, data_dir))


def density_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.density_anomalies(load_tests(spark, data_dir))


def anomaly_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.anomaly_vote(load_tests(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.anomaly_report(load_tests(spark, data_dir))


# -- pass/fail models --------------------------------------------------------------

PRESETS = ("base", "large")


def _saved(spark: SparkSession, data_dir: str, table: str, models: tuple[str, ...], schema: str) -> DataFrame:
    """A table saved with the given models of both presets; only models that are missing are fitted."""
    tests, path = load_tests(spark, data_dir), table_path(data_dir, TESTS)
    found = [f"{m}/{table}" for p in PRESETS for m in training.ensure_models(tests, path, p, models)]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.feature_table(load_tests(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.stratified_split(mdl.feature_table(load_tests(spark, data_dir))) \
        .select("preset", "test_id", "label", "split")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.scale_features(mdl.stratified_split(mdl.feature_table(load_tests(spark, data_dir))))


def _model_metrics(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    metrics = _saved(spark, data_dir, "metrics", (model,), training.METRICS)
    return metrics.select("preset", "n_train", "n_test", "accuracy", "majority")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_metrics(spark, data_dir, "forest")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_metrics(spark, data_dir, "boosted")


def train_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_metrics(spark, data_dir, "network")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved(spark, data_dir, "importance", ("forest", "boosted"), training.IMPORTANCE)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.leaderboard(_saved(spark, data_dir, "metrics", mdl.MODELS, training.METRICS))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold accuracies: the large preset's models always, the base preset's forest if it leads."""
    tests, path = load_tests(spark, data_dir), table_path(data_dir, TESTS)
    base = [f"{m}/metrics" for m in training.ensure_models(tests, path, "base", mdl.MODELS)]
    rows = training.cross_validation(tests, "large", None)
    if base:
        rows += training.cross_validation(tests, "base", training.leaderboard(spark.read.parquet(*base)))
    return spark.createDataFrame(rows, training.CV)


def _retrain(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    tests = load_tests(spark, data_dir)
    folder = training.model_folder(spark, table_path(data_dir, TESTS))
    return training.training_report(spark, training.train_preset(tests, preset, folder))


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the base preset, replace its saved models atomically, report the metrics."""
    return _retrain(spark, data_dir, "base")


def model_training_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the large preset, replace its saved models atomically, report the metrics."""
    return _retrain(spark, data_dir, "large")


# -- scoring requests and streams ----------------------------------------------------

def _base_models(spark: SparkSession, data_dir: str) -> str | None:
    return training.ensure_trained(spark, load_tests(spark, data_dir), table_path(data_dir, TESTS), "base")


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = rq.valid_requests(load_requests(spark, data_dir))
    return sc.ensemble_predict(requests, _base_models(spark, data_dir))


def history_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored test scored by the base models, with suspected escapes marked."""
    return jobs.score_history(load_tests(spark, data_dir), _base_models(spark, data_dir), stored_tables(spark, data_dir))


#: Tests from this time on measure the models that were fitted on all earlier ones.
BACKTEST_FROM = dt.datetime(2025, 1, 1)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base models on earlier tests and measure them month by month on later ones."""
    tests, cutoff = load_tests(spark, data_dir), F.lit(BACKTEST_FROM).cast("timestamp_ntz")
    version = training.train_preset(tests.where(F.col("tested_at") < cutoff), "base", new_run_path(spark, "backtest"), checked=False)
    return sc.model_backtest(tests.where(F.col("tested_at") >= cutoff), version)


def explain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = rq.valid_requests(load_requests(spark, data_dir)).where(F.coalesce(F.col("explain"), F.lit(False)))
    return sc.explain_readings(requests, dist.density_band(load_tests(spark, data_dir)))


def _scored_stream(spark: SparkSession, data_dir: str) -> str:
    out = new_run_path(spark, "stream_scoring")
    bands = jobs._store(dist.density_band(load_tests(spark, data_dir)), out, "density_bands")
    query = st.score_stream(spark, table_path(data_dir, REQUESTS), _base_models(spark, data_dir), bands, out)
    query.awaitTermination()
    return out


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream over all requests (restart-safe) and return its log."""
    out = _scored_stream(spark, data_dir)
    return st.read_log(spark, out).select(*st.LOG_COLUMNS)


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log into the bounded per-station view and return its final state."""
    out = _scored_stream(spark, data_dir)
    query = st.recent_predictions_stream(spark, f"{out}/log", out)
    query.awaitTermination()
    return st.latest_snapshots(spark, out)


def station_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and count, per station and hour, the readings outside their passing band."""
    out = new_run_path(spark, "station_monitor")
    bands = jobs._store(dist.density_band(load_tests(spark, data_dir)), out, "density_bands")
    monitor.monitor_stations(spark, table_path(data_dir, REQUESTS), bands, out).awaitTermination()
    return monitor.station_hours(spark, out)


def station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and show when each station was at work."""
    out = new_run_path(spark, "station_sessions")
    sessions.watch_sessions(spark, table_path(data_dir, REQUESTS), out).awaitTermination()
    return sessions.station_sessions(spark, out)


def station_final_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and report each station's out-of-band rate over sliding hours."""
    out = new_run_path(spark, "station_final_rates")
    final_rates.watch_rates(spark, table_path(data_dir, REQUESTS), dist.density_band(load_tests(spark, data_dir)), out).awaitTermination()
    return final_rates.final_rates(spark, out, ended=True)


# -- report bundles -------------------------------------------------------------------

def _report_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tests, each once, written down so that the sections of a report don't each search for copies."""
    path = new_run_path(spark, "report_tests")
    load_tests(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.channel_report(_report_tests(spark, data_dir))


def sheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.sheet_report(_report_tests(spark, data_dir))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.audit_report(_report_tests(spark, data_dir))


def pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.pattern_discovery(_report_tests(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    board = model_leaderboard(spark, data_dir)
    return rp.quality_report(_report_tests(spark, data_dir), board)
