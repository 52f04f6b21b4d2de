"""Daily summaries of readings that answer quantiles of any span of days without the tests.

A summary is a quantile sketch per day, sheet and channel.  Sketches merge: those of a
year have the same bound on their error as those of a day, and cost the same to read
however many tests a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens.operators.agreement import audit_population
from leaklens.operators.readings import channel_readings

#: Size of a sketch; ranks are then right within 0.3 % of the readings (with 99 % certainty).
SKETCH = 1600
QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}


def daily_summaries(tests: DataFrame) -> DataFrame:
    """``day``, ``sheet``, ``channel``, the number of readings ``n`` and their ``sketch``.

    Tests without a time are summarised under no day, so that every sheet appears.
    """
    rows = channel_readings(tests, carry=("tested_at", "sheet"), fields=("value",))
    return rows.groupBy(F.to_date("tested_at").alias("day"), "sheet", F.col("channel").cast("int").alias("channel")).agg(
        F.count("value").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("sketch"))


def span_quantiles(summaries: DataFrame, by: list[str]) -> DataFrame:
    """The number of readings and their quantiles for every group of summaries."""
    merged = summaries.where("n > 0").groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
    found = merged.withColumn("q", F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUANTILES.values()))))
    return found.select(*by, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)])


def period_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of every month, every year and all time, for all sheets and for the audited tests alone."""
    both = summaries.withColumn("sheets", F.lit("all")).union(audit_population(summaries).withColumn("sheets", F.lit("audit")))
    periods = F.array(F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"), F.lit("all"))
    rows = both.where("day IS NOT NULL").withColumn("period", F.explode(periods))
    return span_quantiles(rows, ["period", "sheets", "channel"])
