"""Line test against the trusted audit test.

Most figures read the audit population: the audit sheet, or the default
sheet when no audit sheet exists.  Tests are *paired* when both verdicts are
OK or NOK; the four outcomes are both_ok, both_nok, escape (line OK, audit
NOK) and false_reject (line NOK, audit OK).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens import CHANNELS
from leaklens.operators.readings import channel_readings

AUDIT_SHEET = "bimal değerleri"
DEFAULT_SHEET = "Sayfa1"
OUTCOMES = ("both_ok", "both_nok", "escape", "false_reject")


def outcome_expr(verdict: str = "verdict", audit: str = "audit_verdict") -> Column:
    v, a = F.col(verdict), F.col(audit)
    return (
        F.when((v == "OK") & (a == "OK"), "both_ok")
        .when((v == "NOK") & (a == "NOK"), "both_nok")
        .when((v == "OK") & (a == "NOK"), "escape")
        .when((v == "NOK") & (a == "OK"), "false_reject")
    )


def audit_sheet(tests: DataFrame) -> Column:
    """The name of the audit sheet, or of the default sheet when there is none.

    The choice is a scalar ``EXISTS`` subquery evaluated once, not a join.
    """
    has_audit = tests.where(F.col("sheet") == AUDIT_SHEET).select(F.lit(1)).exists()
    return F.when(has_audit, F.lit(AUDIT_SHEET)).otherwise(F.lit(DEFAULT_SHEET))


def audit_population(tests: DataFrame) -> DataFrame:
    """Tests of the audit sheet, or of the default sheet when there is none."""
    return tests.where(F.col("sheet") == audit_sheet(tests))


def _outcome_counts(population: DataFrame) -> DataFrame:
    o = outcome_expr()
    return population.agg(
        F.count(o).alias("paired"),
        *[F.count_if(o == name).alias(name) for name in OUTCOMES],
    )


def agreement_rates(tests: DataFrame) -> DataFrame:
    """Outcome counts and shares, and line, audit and joint pass rates."""
    c = _outcome_counts(audit_population(tests))
    paired = F.col("paired")

    def share(x: Column) -> Column:
        return F.when(paired > 0, F.lit(100.0) * x / paired).otherwise(F.lit(0.0))

    joint = share(F.col("both_ok"))
    return c.select(
        "paired", *OUTCOMES,
        *[share(F.col(n)).alias(f"{n}_pct") for n in OUTCOMES],
        share(F.col("both_ok") + F.col("escape")).alias("line_pass_pct"),
        share(F.col("both_ok") + F.col("false_reject")).alias("audit_pass_pct"),
        joint.alias("joint_pass_pct"),
        F.when(paired > 0, F.lit(100.0) - joint).otherwise(F.lit(0.0)).alias("any_fail_pct"),
    )


def agreement_crosstab(tests: DataFrame) -> DataFrame:
    """Two-by-two table of paired tests with margins, always nine rows."""
    c = _outcome_counts(audit_population(tests))
    cells = {
        ("OK", "OK"): F.col("both_ok"), ("OK", "NOK"): F.col("escape"),
        ("NOK", "OK"): F.col("false_reject"), ("NOK", "NOK"): F.col("both_nok"),
    }
    cells[("OK", "All")] = cells[("OK", "OK")] + cells[("OK", "NOK")]
    cells[("NOK", "All")] = cells[("NOK", "OK")] + cells[("NOK", "NOK")]
    cells[("All", "OK")] = cells[("OK", "OK")] + cells[("NOK", "OK")]
    cells[("All", "NOK")] = cells[("OK", "NOK")] + cells[("NOK", "NOK")]
    cells[("All", "All")] = F.col("paired")
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("verdict"), F.lit(a).alias("audit_verdict"), n.cast("bigint").alias("n"))
        for (v, a), n in cells.items()
    ])))


def agreement_drilldown(tests: DataFrame, k: int = 100) -> DataFrame:
    """The first k tests of each outcome, formatted for review."""
    pop = audit_population(tests).withColumn("outcome", outcome_expr()).where(F.col("outcome").isNotNull())
    w = Window.partitionBy("outcome").orderBy("test_id")
    top = pop.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

    def reading(n: int) -> Column:
        p = F.col(f"p{n}")
        return F.when(p.isNull(), F.lit("-")).otherwise(F.format_string("%.3f", p)).alias(f"p{n}_text")

    return top.select(
        "outcome", F.col("rank").cast("int"), "test_id", "serial_no",
        F.coalesce(F.date_format("tested_at", "dd.MM.yyyy"), F.lit("-")).alias("date"),
        *[reading(n) for n in CHANNELS],
        F.coalesce(F.col("note"), F.lit("-")).alias("note_text"),
    )


def audit_failed_channels(tests: DataFrame) -> DataFrame:
    """Mentions of channels 1-4 on audit-NOK tests, and their share of those tests."""
    nok = audit_population(tests).where(F.col("audit_verdict") == "NOK")
    agg = nok.agg(
        F.count(F.lit(1)).alias("m"),
        *[F.sum(_mentions(n)).alias(f"c{n}") for n in CHANNELS],
    )
    return agg.select(F.inline(F.array(*[
        F.struct(
            F.lit(n).alias("channel"),
            F.coalesce(F.col(f"c{n}"), F.lit(0)).cast("bigint").alias("mentions"),
            F.when(F.col("m") > 0, F.lit(100.0) * F.coalesce(F.col(f"c{n}"), F.lit(0)) / F.col("m"))
            .otherwise(F.lit(0.0)).alias("pct"),
        ) for n in CHANNELS
    ])))


def _mentions(n: int) -> Column:
    return F.size(F.filter("failed_channels", lambda x: x == F.lit(n)))


def agreement_findings(tests: DataFrame) -> DataFrame:
    """Coded findings from the agreement rates; no rows without paired tests."""
    r = agreement_rates(tests)

    def finding(cond: Column, code: str, severity: str, value: str) -> Column:
        return F.when(cond, F.struct(F.lit(code).alias("code"), F.lit(severity).alias("severity"),
                                     F.col(value).alias("pct")))

    checks = F.array_compact(F.array(
        finding(F.col("escape") > 0, "escape", "critical", "escape_pct"),
        finding(F.col("false_reject") > 0, "false_reject", "warning", "false_reject_pct"),
        finding(F.col("audit_pass_pct") < 70, "low_audit_pass", "critical", "audit_pass_pct"),
        finding(F.col("joint_pass_pct") > 95, "high_joint_pass", "success", "joint_pass_pct"),
    ))
    return r.where(F.col("paired") > 0).select(F.inline(checks))


def _r_from_sums(m: Column, sx: Column, sy: Column, sxy: Column) -> Column:
    """Pearson r of two 0/1 flags from pair count and sums; null without variance."""
    m, sx, sy, sxy = (c.cast("double") for c in (m, sx, sy, sxy))
    vx = m * sx - sx * sx
    vy = m * sy - sy * sy
    return F.when((m > 0) & (vx > 0) & (vy > 0), (m * sxy - sx * sy) / F.sqrt(vx * vy))


def serial_join_correlation(tests: DataFrame) -> DataFrame:
    """Pass-flag correlation of line and audit results paired by serial number.

    Every matching (line, audit) pair counts, but the pairs are never
    materialised: each side is first reduced to per-key counts of rows and of
    OK rows, and the pair sums are products of those counts.  A serial number
    repeated on many rows therefore costs one row per side, not rows squared.
    """
    key = ["workbook", "serial_no"]
    line = tests.where(F.col("serial_no").isNotNull()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("l_n"), F.count_if(F.col("verdict") == "OK").alias("l_ok")
    )
    audit = audit_population(tests).where(
        F.col("serial_no").isNotNull() & F.col("audit_verdict").isNotNull()
    ).groupBy(*key).agg(
        F.count(F.lit(1)).alias("a_n"), F.count_if(F.col("audit_verdict") == "OK").alias("a_ok")
    )
    s = line.join(audit, key).agg(
        F.sum(F.col("l_n") * F.col("a_n")).alias("matches"),
        F.sum(F.col("l_ok") * F.col("a_n")).alias("line_ok"),
        F.sum(F.col("l_n") * F.col("a_ok")).alias("audit_ok"),
        F.sum(F.col("l_ok") * F.col("a_ok")).alias("both_ok"),
    )
    m = F.coalesce(F.col("matches"), F.lit(0))
    r = _r_from_sums(m, F.col("line_ok"), F.col("audit_ok"), F.col("both_ok"))
    return s.select(
        m.cast("bigint").alias("matches"),
        F.coalesce(F.col("line_ok"), F.lit(0)).cast("bigint").alias("line_ok"),
        F.coalesce(F.col("audit_ok"), F.lit(0)).cast("bigint").alias("audit_ok"),
        r.alias("r"), (r * r).alias("r2"),
    )


def verdict_r2(tests: DataFrame, min_n: int = 10) -> DataFrame:
    """r squared of the line and audit pass flags; 0 with few tests or no variance."""
    both = tests.where(F.col("verdict").isNotNull() & F.col("audit_verdict").isNotNull())
    x = (F.col("verdict") == "OK").cast("long")
    y = (F.col("audit_verdict") == "OK").cast("long")
    s = both.agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
    r = _r_from_sums(F.col("n"), F.col("sx"), F.col("sy"), F.col("sxy"))
    return s.select(
        F.col("n").cast("bigint"),
        F.when((F.col("n") >= min_n) & r.isNotNull(), r * r).otherwise(F.lit(0.0)).alias("r2"),
    )


def false_reject_bands(tests: DataFrame, min_cases: int = 5) -> DataFrame:
    """Reading bands of false rejects per channel, and whether escapes are frequent."""
    r = channel_readings(tests, carry=("verdict", "audit_verdict"), fields=("value",))
    o = outcome_expr()
    frv = F.when(o == "false_reject", F.col("value"))
    agg = r.groupBy("channel").agg(
        F.count_if(o == "false_reject").alias("fr_total"),
        F.count_if(o == "escape").alias("escape_total"),
        F.count(frv).alias("n"), F.avg(frv).alias("mean"), F.min(frv).alias("band_lo"), F.max(frv).alias("band_hi"),
    )
    return agg.where((F.col("fr_total") > min_cases) & (F.col("n") > 0)).select(
        F.col("channel").cast("int"), F.col("fr_total").cast("bigint"), F.col("n").cast("bigint"),
        "mean", "band_lo", "band_hi", F.col("escape_total").cast("bigint"),
        (F.col("escape_total") > min_cases).alias("many_escapes"),
    )


def outcome_filter(tests: DataFrame, flags: dict[str, bool] | None = None) -> DataFrame:
    """Keep tests whose outcome is switched on.

    ``flags`` maps outcome names to booleans; an outcome left out counts as
    on.  With no flags, or all four off, every test is kept (outcome null
    where none applies).
    """
    flags = dict(flags or {})
    for name, value in flags.items():
        if name not in OUTCOMES:
            raise ValueError(f"unknown outcome flag: {name!r}")
        if not isinstance(value, bool):
            raise TypeError(f"outcome flag {name!r} must be a boolean, got {type(value).__name__}")
    tagged = tests.withColumn("outcome", outcome_expr())
    kept = [name for name in OUTCOMES if flags.get(name, True)]
    if not flags or not kept:
        return tagged
    return tagged.where(F.col("outcome").isin(*kept))


def outcome_filter_view(tests: DataFrame, flags: dict[str, bool] | None = None) -> DataFrame:
    return outcome_filter(tests, flags).select("test_id", "outcome")
