"""Yields and pressure bands as functions that any SQL query of the session can call.

``channel_yields(sheet)`` and ``passing_bands()`` are tables, ``outside_band(channel, value)``
is a condition.  They are SQL themselves, so Spark plans them as part of the query that calls
them, and they run in its JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leaklens.operators.distributions import density_band
from leaklens.operators.yields import channel_yield


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def register_functions(tests: DataFrame) -> None:
    """Make the functions known to the session of ``tests``, which they answer from.

    ``channel_yields(NULL)`` covers all sheets.  ``outside_band`` is null for a missing value
    and for a channel without a band.
    """
    spark = tests.sparkSession
    by_sheet, overall, bands = channel_yield(tests, by=("sheet",)), channel_yield(tests), density_band(tests)
    for name, df in {"_yields_by_sheet": by_sheet, "_yields": overall, "_bands": bands}.items():
        df.createOrReplaceTempView(f"leaklens{name}")
    names = ", ".join(overall.columns)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION channel_yields(of_sheet STRING) RETURNS TABLE ({_columns(overall)}) RETURN
        SELECT {names} FROM leaklens_yields_by_sheet WHERE sheet = of_sheet
        UNION ALL SELECT {names} FROM leaklens_yields WHERE of_sheet IS NULL""")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION passing_bands() RETURNS TABLE ({_columns(bands)}) RETURN SELECT * FROM leaklens_bands")
    limit = "(SELECT first({}) FROM leaklens_bands WHERE channel = of_channel)"
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION outside_band(of_channel INT, reading DOUBLE) RETURNS BOOLEAN RETURN "
              f"reading < {limit.format('lo')} OR reading > {limit.format('hi')}")
