"""Mixing the documents of several sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.llm.groups import kept

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
#: Up to this many blocks of a source are dealt one by one; beyond it their number is drawn from the normal limit.
DEALT_SINGLY = 500


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target``, the words that the mix takes of each source (``place``, ``source_size``).

    Together the targets are ``share`` of all words, in proportion to the weights,
    which repeat along the order of ``place``.  No target exceeds ``most`` times its
    source's size; what a source can't give is shared among the others by weight.
    Sources sorted by the level at which they run dry make that one running sum.
    """
    whole = Window.unboundedPreceding, Window.unboundedFollowing
    everything = Window.rowsBetween(*whole)
    turn = F.pmod(F.row_number().over(Window.orderBy("place")) - 1, F.lit(len(weights)))
    by_level = Window.orderBy("dry_at", "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    dry = F.col("level") > F.col("dry_at")
    return (
        sources.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("dry_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("rest", F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.first(F.when(~dry, F.col("level")), ignorenulls=True).over(by_level.rowsBetween(*whole)))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("place", "source_size", "target")
    )


def _split_blocks(tree: DataFrame, seed: int) -> DataFrame:
    """Split every node's blocks between two children of equal size, by a multivariate hypergeometric draw.

    The sources are gone through in turn: of the ``room`` places left in the first
    child and the ``left`` blocks not yet dealt, a source with q blocks gets a
    hypergeometric share.  A small q is dealt block by block, which is that
    distribution; a large one takes its normal limit, held to what is possible.
    """
    chance = f"(pmod(xxhash64({seed}, shard, size(s.out), {{}}), 1000003) + 0.5D) / 1000003"
    single = (
        "aggregate(sequence(1, q), named_struct('k', 0L, 'i', 0L), (a, i) -> named_struct("
        f"'k', a.k + if({chance.format('i')} * (s.left - a.i) < s.room - a.k, 1L, 0L), 'i', a.i + 1L), a -> a.k)"
    )
    spread = "sqrt(s.room * (q / s.left) * (1 - q / s.left) * ((s.left - s.room) / greatest(s.left - 1D, 1D)))"
    normal = f"sqrt(-2 * ln({chance.format(-1)})) * cos(2 * pi() * {chance.format(-2)})"
    many = f"least(q, s.room, greatest(0L, s.room - s.left + q, cast(round(s.room * (q / s.left) + {spread} * {normal}) as bigint)))"
    draw = f"case when q = 0 then 0L when q <= {DEALT_SINGLY} then {single} else {many} end"
    first = (
        "aggregate(quotas, named_struct('left', total, 'room', total div 2, 'out', cast(array() as array<bigint>)), (s, q) -> "
        f"transform(array({draw}), k -> named_struct('left', s.left - q, 'room', s.room - k, 'out', concat(s.out, array(k))))[0], s -> s.out)"
    )
    halves = tree.withColumn("total", F.expr("aggregate(quotas, 0L, (a, q) -> a + q)")).withColumn("first", F.expr(first))
    return halves.select(
        F.explode(F.expr("array(named_struct('shard', shard * 2, 'quotas', first), named_struct('shard', shard * 2 + 1, 'quotas', zip_with(quotas, first, (q, f) -> q - f)))")).alias("n")
    ).select("n.*")


def mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    levels: int = 4,
    block_words: int = 4096,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often, how much of and where each document enters the mix.

    One row per row of ``docs``: ``key``, ``size`` (words), ``source_size``,
    ``target`` (of its source, see ``source_targets``) and ``copies``, an array of
    (words, shard, place).  The documents of a source stand in random order on a
    line of words that is cut into blocks; the mix takes the line from its start
    until the target is reached, and starts over when it ends.  So every document
    is taken about equally often, and only one per source is taken in part (its
    first ``words`` words).  A tree of random splits deals the exact block counts to
    ``2 ** levels`` output shards; ``place`` is the random order within a shard.
    The order depends on ``seed`` and ``key`` alone, so reruns agree.

    Sources are in code point order, null last, for the weights.  A null or blank
    text has no words and no copies.  Repeated rows are mixed like any others.
    """
    from_source = F.concat(F.col(source).isNull().cast("int").cast("string"), F.coalesce(F.col(source).cast("string"), F.lit("")))
    rows = kept(
        docs.select(
            F.col(key).alias("id"),
            from_source.alias("place"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(key)).alias("turn"),
        )
    ).withColumn("bucket", F.shiftrightunsigned("turn", 52))
    buckets = rows.groupBy("place", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("place").agg(F.sum("words").alias("source_size")), weights, share, most)
    blocks = F.ceil(F.col("target") / block_words)
    tree = targets.agg(F.expr(f"transform(array_sort(collect_list(struct(place, ceil(target / {block_words}) as blocks))), x -> x.blocks)").alias("quotas"))
    tree = tree.select(F.lit(0).cast("long").alias("shard"), "quotas")
    for _ in range(levels):
        tree = _split_blocks(tree, seed)
    dealt = tree.select("shard", F.posexplode("quotas").alias("number", "blocks"))
    ends = Window.partitionBy("number").orderBy("shard")
    dealt = dealt.withColumn("end", F.sum("blocks").over(ends)).groupBy("number").agg(F.expr("transform(array_sort(collect_list(struct(shard, end))), x -> x.end)").alias("ends"))
    numbered = targets.withColumn("number", F.row_number().over(Window.orderBy("place")) - 1).withColumn("blocks", blocks)
    plan = numbered.join(dealt, "number").drop("number", "blocks")
    line = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = buckets.withColumn("words_before", F.coalesce(F.sum("words").over(line), F.lit(0))).drop("words").join(plan, "place")

    within = Window.partitionBy("place", "bucket").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at = rows.join(plan, ["place", "bucket"]).withColumn(
        "start", F.col("words_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    )

    def copy(number: Column) -> Column:
        start = F.col("start") + number * F.col("source_size")
        words = F.least(F.col("size"), F.round("target").cast("long") - start)
        return F.struct(
            words.alias("words"),
            F.size(F.filter("ends", lambda e: e <= F.floor(start / block_words))).alias("shard"),
            F.xxhash64(F.lit(seed), F.col("id"), number).alias("place"),
        )

    rounds = F.sequence(F.lit(0).cast("long"), F.lit(int(most)).cast("long"))
    copies = F.filter(F.transform(rounds, copy), lambda c: c["words"] > 0)
    return at.select(F.col("id").alias(key), "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mixture`` takes it (see there for ``options``).

    A document taken in part keeps its first words.  Rows without a key are left out,
    and of rows that repeat a key and a size all are taken alike.
    """
    plan = mixture(docs, key=key, text=text, **options).where(F.size("copies") > 0)
    plan = plan.select(F.col(key).alias("_key"), F.col("size").alias("_size"), "copies").dropDuplicates(["_key", "_size"])
    rows = docs.select(F.struct("*").alias("row"), F.regexp_count(F.col(text), F.lit(WORD)).cast("long").alias("words"))
    taken = rows.join(plan, (F.col(f"row.{key}") == F.col("_key")) & (F.col("words") == F.col("_size")))
    taken = taken.select("row", "words", F.explode("copies").alias("copy"))
    part = F.array_join(F.slice(F.split(F.trim(f"row.{text}"), r"[\x20\x09-\x0D]+"), 1, F.col("copy.words").cast("int")), " ")
    body = F.when(F.col("copy.words") < F.col("words"), part).otherwise(F.col(f"row.{text}"))
    return taken.select(F.col("row").withField(text, body).alias("row")).select("row.*")
