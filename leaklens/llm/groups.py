"""Joins and groupings that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.session import new_run_path, shared_root

SALTS = 32
#: Up to this many rows of a few numbers each are sent to every executor; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def kept(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate table, in the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table as Parquet to the shared folder and read it back."""
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group(rows: DataFrame, by: list[str], row_key: str, *totals: Column) -> DataFrame:
    """Add aggregates of its group to every row; ``by`` must hold no nulls.

    A window or plain join would send a group to one task.  Here the groups are
    pre-aggregated where the rows lie, and each group's totals then meet its rows
    in up to ``SALTS`` places, chosen by a hash of ``row_key``.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(row_key), F.lit(SALTS)).cast("int"))
    groups = salted.groupBy(*by).agg(*totals, F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"))
    places = groups.withColumn("_salt", F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit(_salts, s) = 1)")))
    return salted.join(places.drop("_salts"), [*by, "_salt"]).drop("_salt")


def only_in(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose ``on`` columns occur in ``keys`` (a stored table), which goes to every executor if it is small."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, "left_semi")


def not_in(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose ``on`` columns don't occur in ``keys`` (a stored table); see ``only_in``."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, "left_anti")


def look_up(rows: DataFrame, key: str, table: DataFrame, row_key: str) -> DataFrame:
    """Left-join ``table`` (one row per ``key``) to rows that may share a key in any number.

    A table row is copied only to the up to ``SALTS`` places where rows with its key are.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(row_key), F.lit(SALTS)).cast("int"))
    places = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(places, [key, "_salt"], "left").drop("_salt")
