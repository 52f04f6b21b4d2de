"""Removing lines that repeat an earlier line, exactly or with one word changed.

Words are the unit of edits.  Two lines are within one edit (a word inserted,
deleted or replaced) exactly when deleting one word makes them equal: from the
longer one, or from both at the same position.  So every line emits a hash of
itself without each of its words.  Lines with equal hashes are then verified on
their words, and of those within one edit the earliest stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.llm.exact_copies import one_spaced
from leaklens.llm.groups import kept, only_in, stored, with_group


def _tidy(line: str) -> Column:
    """The words of a line, one space apart.  Most lines already are, which a plain search tells faster than a pattern."""
    odd = F.lit(False)
    for space in ("  ", "\t", "\r", "\v", "\f"):
        odd = odd | F.contains(line, F.lit(space))
    return F.trim(F.when(odd, one_spaced(line)).otherwise(F.col(line)))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line that holds a word: its place (id, number), its words one space apart, their count and hash."""
    lines = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.posexplode(F.split(F.col(text), "\n", -1)).alias("number", "line")
    )
    return (
        lines.select(F.struct("id", "number").alias("place"), _tidy("line").alias("line"))
        .where("line != ''")
        .withColumn("n", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
        .withColumn("hash", F.xxhash64("line"))
    )


def _end_keys() -> Column:
    """Hashes of the first and last words of a line; lines within one edit share at least one.

    An edit spares the words before or the words behind it, and one of these runs is
    at least half of the shorter line.  Runs are cut to a power of two, so that lines
    whose lengths differ by one seldom differ in it; where they can, both are taken.
    """
    sizes = [F.pow(F.lit(2), F.floor(F.log2(F.floor(n / 2)))).cast("int") for n in (F.col("n"), F.col("n") - 1)]
    ends = [F.call_function("substring_index", "line", F.lit(" "), k * side) for k in sizes for side in (1, -1)]
    return F.array_distinct(F.array(*(F.xxhash64(end, F.lit(i % 2)) for i, end in enumerate(ends))))


def _shortened(lines: DataFrame) -> DataFrame:
    """The hash of every line (``gone`` = -1) and of the line without word ``gone``.

    A hash is the exclusive or of one hash per word and position.  Running over the
    line once gives all its variants: the words before the gap keep their position,
    those behind it move up by one.
    """
    words = lines.select("hash", "n", F.posexplode(F.split("line", " ", -1)).alias("at", "word")).select(
        "hash", "n", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved")
    )
    line = Window.partitionBy("hash").orderBy("at")
    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    first = F.coalesce(F.expr("bit_xor(here)").over(line.rowsBetween(start, -1)), F.lit(0).cast("long"))
    # One sort serves all three: the words behind the gap are all words without those up to it.
    rest = F.expr("bit_xor(moved)").over(line.rowsBetween(start, end)).bitwiseXOR(F.expr("bit_xor(moved)").over(line.rowsBetween(start, 0)))
    variants = words.select("hash", "n", "at", "here", first.alias("first"), rest.alias("rest"))
    without = F.struct(F.col("at").alias("gone"), F.xxhash64(F.col("first").bitwiseXOR(F.col("rest")), F.col("n") - 1).alias("variant"))
    whole = F.struct(F.lit(-1).alias("gone"), F.xxhash64(F.col("first").bitwiseXOR(F.col("here")), F.col("n")).alias("variant"))
    both = F.when(F.col("at") == F.col("n") - 1, F.array(without, whole)).otherwise(F.array(without))
    return variants.select("hash", F.explode(both).alias("v")).select("hash", "v.*")


def _left() -> Column:
    """A digest of ``line`` without its word ``gone``: equal ones prove that two lines are within one edit."""
    words = F.split("line", " ", -1)
    left = F.filter(words, lambda word, at: at != F.col("gone"))
    return F.unhex(F.sha2(F.concat_ws(" ", left), 256))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """The lines to remove: ``id``, ``number`` (from 0) and ``hash``.

    Lines end at a line feed and are compared as sequences of words.  A line goes if
    an equal line stands before it, in order of ``key`` and line number, or if it has
    ``min_words`` words or more and an earlier such line is within one edit.  Lines are
    judged on the input, so the earlier line may itself go.  Blank lines stay.
    """
    lines = _lines(docs, key, text)
    light = stored(lines.select("place", "hash", "n", F.when(F.col("n") >= min_words, _end_keys()).alias("ends")), "lines")
    placed = with_group(light.select("place", "hash"), ["hash"], "place", F.min("place").alias("first"))
    distinct = light.groupBy("hash").agg(F.min_by("ends", "place").alias("ends"))
    ends = distinct.select("hash", F.explode("ends").alias("end"))
    company = kept(with_group(ends, ["end"], "hash", F.count("*").alias("lines")).where("lines > 1").select("hash").distinct())

    candidates = only_in(lines.where(F.col("n") >= min_words), company, ["hash"])
    variants = stored(_shortened(candidates.select("hash", "n", "line").dropDuplicates(["hash"])), "line-variants")
    two = F.min("hash") != F.max("hash")
    shared = kept(variants.groupBy("variant").agg(two.alias("two")).where("two").select("variant"))
    variants = kept(only_in(variants, shared, ["variant"]))
    # In a run of one word every gap leaves the same: a gap counts if another line shares it, or else once.
    beside = kept(variants.where("gone >= 0").groupBy("variant", "gone").agg(two.alias("two")).where("two").select("variant", "gone"))
    once = variants.groupBy("hash", "variant").agg(F.min("gone").alias("gone")).select("hash", "gone")
    variants = kept(only_in(variants, beside, ["variant", "gone"]).select("hash", "gone").union(once).distinct())
    # Hashes proposed these; from here on, lines are compared by what is really left of them.
    proposed = only_in(lines.select("hash", "place", "line"), kept(variants.select("hash").distinct()), ["hash"])
    first = proposed.groupBy("hash").agg(F.min("place").alias("place"), F.min("line").alias("line"))
    variants = kept(variants.join(first, "hash").select("hash", "place", "gone", _left().alias("variant")))

    replaced = with_group(variants.where("gone >= 0"), ["variant", "gone"], "hash", F.min("place").alias("earliest")).select("hash", "place", "earliest")
    longer, shorter = variants.where("gone >= 0"), variants.where("gone = -1").select("variant", F.col("hash").alias("short"), F.col("place").alias("short_place"))
    pairs = longer.join(shorter, "variant")
    deleted = pairs.select("hash", "place", F.col("short_place").alias("earliest"))
    inserted = pairs.select(F.col("short").alias("hash"), F.col("short_place").alias("place"), F.col("place").alias("earliest"))
    near = replaced.union(deleted).union(inserted).where("earliest < place").select("place").distinct()

    again = placed.where("place > first").select("place")
    return again.union(near).select("place.*")


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """``docs`` without the lines named by ``repeated_lines``: ``key``, ``text``, ``n_lines`` and ``n_removed``.

    Every row of ``docs`` comes out once.  A null text stays null and has no lines;
    a row without a key is left as it is.  Rows that repeat a key are one document to
    the search and lose the same line numbers.
    """
    gone = repeated_lines(docs, key, text, min_words).groupBy("id").agg(F.collect_set("number").alias("gone"))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(gone, "id", "left")
    rows = rows.withColumn("lines", F.split("text", "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    left = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    return rows.select(
        F.col("id").alias(key),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias(text),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
