"""Phrases whose words occur together more often than apart.

The occurrences of phrases are kept as sorted relations, one row per slice of texts:
the phrase at every position, in order.  The phrases of one more word come from joining
a relation with itself, shifted by one position; they are counted over all slices, and
only occurrences of frequent ones stay for the next length.  No rare phrase has to be
looked at again, since no part of a frequent phrase is rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.llm.arrow_text import text_slices
from leaklens.llm.groups import BROADCAST_ROWS, stored

#: Characters that end a piece (no phrase crosses them), as the one that stands for all of them.
BREAK = b"."
PIECES = bytes.maketrans(b".,;:!?\n\v\f\r\t", BREAK * 10 + b" ")
#: A position without a phrase that can still grow.
NONE = -1
RELATION = "slice bigint, lang string, codes binary"


def _packed(codes: np.ndarray) -> bytes:
    """Codes as bytes, all first ones before all second ones, compressed: most codes are small."""
    planes = np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return len(codes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<i4").ravel()


def _relation(slice_id: int, lang: str, codes: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """One row with the occurrences of a slice; neighbouring empty positions are one."""
    empty = codes == NONE
    own = _packed(codes[~(empty & np.r_[False, empty[:-1]])])
    nulls = [pa.nulls(1, t) for t in (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64())]
    return pa.record_batch([pa.array([slice_id]), pa.array([lang]), pa.array([own], pa.binary()), *nulls], names)


COLUMNS = ["slice", "lang", "codes", "word", "a", "b", "code", "n"]
SCHEMA = f"{RELATION}, word string, a bigint, b bigint, code int, n bigint"


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every slice of texts: their occurrences as local codes, and each word once with its code and count."""
    slices = 0
    for batch in batches:
        for rows in text_slices(batch, "text"):
            langs = rows.column("lang").dictionary_encode()
            texts = rows.column("text").cast(pa.binary())
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                own = texts.take(pa.array(np.flatnonzero(langs.indices.to_numpy() == i))).to_pylist()
                tokens = BREAK.join([*own, b""]).lower().translate(PIECES).replace(BREAK, b" . ").split()
                words = pa.array(tokens, pa.binary()).dictionary_encode()
                del own, tokens
                codes, known = words.indices.to_numpy(), words.dictionary
                breaks = known.index(BREAK).as_py()
                count = np.bincount(codes, minlength=len(known))
                ids = np.delete(np.arange(len(known)), breaks)
                slice_id = (TaskContext.get().partitionId() << 32) + slices
                slices += 1
                yield _relation(slice_id, lang, np.where(codes == breaks, NONE, codes), COLUMNS)
                n = len(ids)
                yield pa.record_batch(
                    [
                        pa.array(np.full(n, slice_id)), pa.array([lang] * n, pa.string()), pa.nulls(n, pa.binary()),
                        known.take(pa.array(ids)).cast(pa.string()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                        pa.array(ids, pa.int32()), pa.array(count[ids], pa.int64()),
                    ],
                    COLUMNS,
                )
    pa.default_memory_pool().release_unused()


def _longer(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Join each slice's relation with itself at adjacent positions.

    ``frequent`` names the codes that are frequent, with the phrase's id in all slices.  The
    next relation is left out after the ``last`` length.
    """
    for batch in batches:
        for slice_id, lang, codes, frequent in zip(*(batch.column(c) for c in ("slice", "lang", "codes", "frequent")), strict=True):
            codes, frequent = _unpacked(codes.as_py()), frequent.values
            code, phrase = frequent.field("code").to_numpy(), frequent.field("id").to_numpy()
            known = np.full(max(codes.max(initial=0), code.max(initial=0)) + 2, NONE)  # the last one is for NONE
            known[code] = np.arange(len(code))
            at = known[codes]
            left, right = at[:-1], at[1:]
            both = (left != NONE) & (right != NONE)
            pairs, new, n = np.unique(left[both] * len(code) + right[both], return_inverse=True, return_counts=True)
            slice_id, lang = slice_id.as_py(), lang.as_py()
            if not last:
                grown = np.full(len(left), NONE)
                grown[both] = new
                yield _relation(slice_id, lang, grown, COLUMNS)
            size = len(pairs)
            yield pa.record_batch(
                [
                    pa.array(np.full(size, slice_id)), pa.nulls(size, pa.string()), pa.nulls(size, pa.binary()), pa.nulls(size, pa.string()),
                    pa.array(phrase[pairs // max(len(code), 1)]), pa.array(phrase[pairs % max(len(code), 1)]),
                    pa.array(np.arange(size), pa.int32()), pa.array(n, pa.int64()),
                ],
                COLUMNS,
            )


def _named(counts: DataFrame, length: int) -> DataFrame:
    """Give every phrase a number that no phrase of another length has."""
    return stored(counts.withColumn("id", F.monotonically_increasing_id() * 8 + length), "phrases")


def _small(df: DataFrame) -> DataFrame:
    """A stored table, marked to be sent to every executor if it is small; larger ones are joined by shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _cut(length: int) -> Column:
    """The cut of a phrase in two with the lowest score; of equal ones the first."""
    cuts = []
    for k in range(1, length):
        left, right = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.expr(f"cast(2000000 as decimal(10,0)) * cast(a as decimal(20,0)) div (heads[{k - 1}] + tails[{length - k - 1}])")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in a language, with their scores.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and pieces
    into words at spaces and tabs.  Null texts count as empty, null languages as ``und``;
    repeated rows count as often as they occur.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``a`` (its occurrences), ``l`` and
    ``r`` (those of its first and second part, at the cut where the parts hold together
    least), ``n`` (all words of the language) and ``score`` (millionths of the share of the
    parts' occurrences that belong to the phrase).  Phrases that mostly occur within one
    longer frequent phrase (80 % or more) are left out.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = stored(texts.mapInArrow(_words, SCHEMA), "occurrences")
    words = found.where("code is not null")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = words.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    phrases = _named(counts, 1).select("id", "a", "lang", F.array("word").alias("words"), F.array("a").alias("heads"),
                                       F.array("a").alias("tails"), F.array().cast("array<bigint>").alias("within"), "word")
    on, lengths = ["lang", "word"], []
    for length in range(2, longest + 1):
        # Every slice gets the ids of its own frequent phrases only.
        ids = found.where("code is not null").join(_small(phrases.select("id", *on)), on)
        ids = ids.groupBy("slice").agg(F.collect_list(F.struct("code", "id")).alias("frequent"))
        relation = found.where("codes is not null").select("slice", "lang", "codes").join(ids, "slice")
        last = length == longest
        found = stored(relation.mapInArrow(lambda batches, last=last: _longer(batches, last), SCHEMA), "occurrences")
        counts = found.where("code is not null").groupBy("a", "b").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
        left = phrases.select(F.col("id").alias("a"), "lang", F.col("words").alias("first"), "heads", F.col("within").alias("in_a"))
        right = phrases.select(F.col("id").alias("b"), F.element_at("words", -1).alias("word"), "tails", F.col("within").alias("in_b"))
        own = F.array("a", "b") if length > 2 else F.array().cast("array<bigint>")
        phrases = _named(counts, length).join(left, "a").join(right, "b").select(
            "id", F.col("total"), "lang", F.concat("first", F.array("word")).alias("words"),
            F.concat("heads", F.array("total")).alias("heads"), F.concat("tails", F.array("total")).alias("tails"),
            F.array_distinct(F.concat("in_a", "in_b", own)).alias("within"), "a", "b",
        )
        phrases = stored(phrases, "phrases")
        lengths.append(phrases.withColumn("a", F.col("total")).withColumn("cut", _cut(length)).drop("b", "total", "heads", "tails"))
        on = ["a", "b"]
    candidates = lengths[0]
    for more in lengths[1:]:
        candidates = candidates.union(more.select(candidates.columns))
    longer = candidates.select(F.explode("within").alias("id"), F.col("a").alias("longer")).groupBy("id").agg(F.max("longer").alias("longer"))
    alone = candidates.join(longer, "id", "left").where("longer is null or 100 * longer < 80 * a")
    return alone.join(sizes, "lang").select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by score, then occurrences, then phrase, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
