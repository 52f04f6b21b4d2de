"""Credentials in texts: strong patterns, and weak parts that complete each other.

An access identifier, a secret and an endpoint are each common on their own in
clean text; a few lines that hold a secret beside the identifier or address it
belongs to are a leaked credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of 24 hex digits, and access identifiers of 20 characters, are found directly at their full length.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ACCOUNT = r"""(?i)(?:client_?id|access_?key_?id|account|user(?:_?name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s\"'<>]{4,}"
BLOB = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}"
#: In the order in which kinds are listed.  Only the first three are reported on their own.
KINDS = ("assign", "access", "hex", "account", "endpoint", "blob")
SECRETS = (0, 2, 5)


def _matches(kind: int, pattern: str, possible: Column, minimum: int = 0) -> Column:
    """The leftmost non-overlapping matches: (kind, number, length of the gap before, length, whether long enough)."""
    text = F.col("body")
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if minimum else F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        value.alias("value"),
    )
    part = F.transform(
        found,
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            F.length(x["gap"]).alias("gap"),
            F.length(x["hit"]).alias("size"),
            (F.length(x["value"]) >= minimum).alias("good"),
        ),
    )
    # The last gap has no match behind it.
    return F.when(possible, F.filter(part, lambda x: x["size"].isNotNull())).otherwise(F.array().cast(PARTS))


PARTS = "array<struct<kind:int,number:int,gap:int,size:int,good:boolean>>"


def credential_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """Every credential span of every text: ``key`` and ``found``, an array of (start, kind, end, strong).

    Positions are code points, ends exclusive; ``kind`` numbers ``KINDS``.  Strong
    kinds (a secret assigned to a name, a cloud access identifier, a long hex
    string) are always reported.  A weak part is reported only when its complement
    lies within ``reach`` characters in the same text: for an account or an
    endpoint that is a secret, for a bare random-looking string an identifier or
    an endpoint.  The parts of a text are swept in order of position, once forward
    and once backward, which joins each to its nearest complement in linear time.

    A null text counts as empty and gives an empty array.  Rows that repeat a key
    and a text give one row.  Other columns are ignored.
    """
    body = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    named = F.contains("body", F.lit("=")) | F.contains("body", F.lit(":"))
    strong = body.select(
        "*",
        F.concat(
            _matches(0, ASSIGN, named & F.col("body").rlike(ASSIGN), 6),
            _matches(1, ACCESS, F.contains("body", F.lit("AKIA"))),
            _matches(2, HEX, F.col("body").rlike(HEX)),
            _matches(3, ACCOUNT, named & F.col("body").rlike(ACCOUNT)),
            _matches(4, ENDPOINT, F.contains("body", F.lit("://"))),
        ).alias("parts"),
    )
    beside = F.exists("parts", lambda x: x["kind"].isin(1, 3, 4))
    parts = strong.select(
        "id", F.xxhash64("body").alias("copy"), F.explode_outer(F.concat("parts", _matches(5, BLOB, beside))).alias("part")
    ).select("id", "copy", "part.*")
    line = Window.partitionBy("id", "copy", "kind").orderBy("number")
    spans = (
        parts.dropDuplicates(["id", "copy", "kind", "number"])
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(line))
        .where("good or kind is null")
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("is_secret", F.col("kind").isin(*SECRETS))
    )
    sweep = Window.partitionBy("id", "copy").rowsBetween(Window.unboundedPreceding, -1)
    forward, backward = sweep.orderBy("start", "kind"), sweep.orderBy(F.desc("start"), F.desc("kind"))

    def near(secret: bool) -> Column:
        other = F.col("is_secret") == F.lit(secret)
        before = F.col("start") - F.max(F.when(other, F.col("end"))).over(forward)
        after = F.min(F.when(other, F.col("start"))).over(backward) - F.col("end")
        return F.coalesce(before <= reach, F.lit(False)) | F.coalesce(after <= reach, F.lit(False))

    linked = spans.withColumn("linked", F.when(F.col("is_secret"), near(False)).otherwise(near(True)))
    span = F.struct("start", "kind", "end", (F.col("kind") < 3).alias("strong"))
    return linked.groupBy("id", "copy").agg(
        F.sort_array(F.collect_list(F.when((F.col("kind") < 3) | F.col("linked"), span))).alias("found")
    ).select(F.col("id").alias(key), "found")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
