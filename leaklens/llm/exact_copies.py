"""Exact copies of texts, found by refining groups: length, then prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.llm.groups import BROADCAST_ROWS, kept, with_group


def one_spaced(text: str) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty.

    The pattern leaves single spaces alone, so that most words cost no replacement.
    """
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), runs, " ")


def exact_copies(docs: DataFrame, carry: Column, key: str = "doc_id", text: str = "text", prefix: int = 200) -> DataFrame:
    """Which rows copy another row's text: ``key``, ``keep_id``, ``group_size``, ``kept``, ``carried``.

    Texts are equal when they agree after ``one_spaced``.  Of equal texts the
    smallest ``key`` is kept.  Every row of ``docs`` comes out once; ``carry`` is an
    expression over its columns that comes along (``F.struct("*")`` for the whole row).

    The first pass groups by text length and, within a length, by a hash of the
    first ``prefix`` characters.  Only rows whose group has company are hashed in
    full, by the second pass.  Beyond ``BROADCAST_ROWS`` such groups the second pass
    hashes every row: that costs less than moving texts to a join.

    A null text counts as empty.  A row without a key stays and is in no group.
    Rows that repeat a key and a text count in ``group_size`` and share one decision.
    """
    body = docs.select(F.col(key).alias("id"), one_spaced(text).alias("body"), carry.alias("carried"))
    seen = body.select("*", F.length("body").alias("chars"), F.xxhash64(F.substring("body", 1, prefix)).alias("head"))
    groups = kept(
        seen.where("id is not null").groupBy("chars", "head").agg(F.count("*").alias("n")).where("n > 1").select("chars", "head")
    )
    company = seen.where("id is not null")
    if groups.count() <= BROADCAST_ROWS:
        company = company.join(F.broadcast(groups), ["chars", "head"], "left_semi")
    hashed = kept(company.select("id", "chars", "head", F.unhex(F.sha2("body", 256)).alias("full")))
    copies = (
        with_group(hashed, ["full"], "id", F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .groupBy("id", "chars", "head")
        .agg(F.min("first").alias("first"), F.max("n").alias("n"))
    )
    out = seen.drop("body").join(copies, ["id", "chars", "head"], "left")
    keep = F.coalesce("first", "id")
    return out.select(
        F.col("id").alias(key),
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep == F.col("id"), F.lit(True)).alias("kept"),
        "carried",
    )
