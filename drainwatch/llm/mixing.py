"""Mixes the sources of a corpus to target weights and deals the mix to output shards.

The material of a source is a stream: its documents in random order, over and over. The mix takes the stream's first so many
words and cuts them into blocks. A tree over the shards splits the blocks of all sources in halves: how many blocks of each
source go left is a multivariate hypergeometric draw, so every shard gets its exact share of blocks and, but for chance, the
same mix. The blocks themselves are dealt in random order, and each shard is shuffled on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainwatch.functions.ranking import keyed_running_totals

WORD = r"[^\x20\x09-\x0D]+"
#: A plan of up to so many sources is small enough to be sent to all tasks.
MOST_SENT = 100_000
_SOURCE = ["unnamed", "source"]


def source_targets(sources: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Number the ``sources`` (unnamed, source, source_size) and share all their words out by weight, as ``target``.

    No target exceeds ``most_copies`` times the source's words; the excess goes to the others by weight. In order of
    limit over weight, the level (words for a weight of 1) that is left by the sources before rises as long as these reach
    their limits and falls from then on, so the highest one is where the sharing ends.
    """
    by_name, everything = Window.orderBy(*_SOURCE), Window.partitionBy()
    number = F.row_number().over(by_name) - 1
    shares = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sources.withColumn("number", number).withColumn("weight", F.element_at(shares, F.col("number") % len(weights) + 1))
    limit = F.col("source_size") * F.lit(float(most_copies))
    order = Window.orderBy(limit / F.col("weight"), "number")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / open_weight
    return numbered.withColumn("level", level).withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything))).drop("level")


def _left_half(seed: int) -> Column:
    """How many blocks of each source go to the left half of a tree node.

    Block by block, one goes left with the chance of the places still open there over the blocks still to come. That draws
    exactly half of the blocks, each half as likely as any other.
    """
    return F.expr(f"""
        aggregate(
          sequence(1, size(quotas)),
          array(named_struct('open', blocks div 2, 'rest', blocks)),
          (states, i) -> concat(states, array(aggregate(
            if(quotas[i - 1] > 0, sequence(1L, quotas[i - 1]), cast(array() as array<bigint>)),
            element_at(states, -1),
            (s, k) -> named_struct('open', s.open - if(pmod(xxhash64({seed}L, level, node, i, k), s.rest) < s.open, 1L, 0L), 'rest', s.rest - 1L)))))
    """)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """(node, quotas) of each of 2^levels shards, from one row with the array ``quotas``: the blocks of every source."""
    nodes = quotas.select(F.lit(0).cast("bigint").alias("node"), "quotas")
    for level in range(levels):
        counted = nodes.select("node", "quotas", F.lit(level).alias("level"), F.expr("aggregate(quotas, 0L, (n, q) -> n + q)").alias("blocks"))
        drawn = counted.select("node", "quotas", _left_half(seed).alias("states"))
        halves = drawn.select("node", "quotas", F.expr("transform(quotas, (q, i) -> states[i].open - states[i + 1].open)").alias("left"))
        nodes = halves.select(F.explode(F.expr("""array(
            named_struct('node', 2 * node, 'quotas', left),
            named_struct('node', 2 * node + 1, 'quotas', zip_with(quotas, left, (q, l) -> q - l)))""")).alias("n")).select("n.*")
    return nodes


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, levels: int = 6, blocks_per_shard: int = 16, seed: int = 2024
) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, source, text) and which of 2^``levels`` shards it goes to.

    Sources in order of name, null last, have the ``weights`` in turn. Returned are doc_id, source, text_hash, size (words),
    source_size, target (words that the mix should take of the source) and pieces: an array of copy, shard, place (random
    order in the shard) and length (words, from the start). A source's pieces add up to its target, rounded; to that end one
    document may be taken in part. The same rows give the same mix in any partitioning.

    Null and empty texts have no words and no pieces; repeated rows are taken each for itself; an empty table gives no rows.
    Other columns are ignored. The table of sources (not their documents) must fit one task.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select(
        "doc_id", F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("source"),
        F.xxhash64("text").alias("text_hash"), size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("spread"),
    )
    order = [F.col(c) for c in ("spread", "doc_id", "text_hash", "size")]
    placed = keyed_running_totals(sized, _SOURCE, order, {"end": F.col("size")}).withColumn("start", F.col("end") - F.col("size"))

    sources = source_targets(placed.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size")), weights, most_copies)
    block = F.greatest(F.lit(1), F.ceil(F.sum("source_size").over(Window.partitionBy()) / (blocks_per_shard << levels))).cast("bigint")
    sources = sources.withColumn("wanted", F.round("target").cast("bigint")).withColumn("block", block)
    sources = sources.withColumn("blocks", F.ceil(F.col("wanted") / F.col("block")).cast("bigint")).checkpoint()

    quotas = sources.groupBy().agg(F.array_sort(F.collect_list(F.struct("number", "blocks")))["blocks"].alias("quotas")).where("size(quotas) > 0")
    shards = split_quotas(quotas, levels, seed).select("node", F.posexplode("quotas").alias("number", "blocks")).where("blocks > 0")
    dealt = shards.select("number", F.posexplode(F.expr("array_repeat(node, int(blocks))")).alias("k", "shard"))
    dealt = dealt.groupBy("number").agg(F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "number", "shard", "k").alias("at"), "shard")))["shard"].alias("shards"))
    plan = sources.join(dealt, "number", "left").checkpoint()
    if plan.count() <= MOST_SENT:
        plan = F.broadcast(plan)

    pieces = F.expr(f"""
        transform(
          filter(transform(sequence(0, {most_copies - 1}), c -> named_struct('copy', c, 'at', c * source_size + start)), p -> size > 0 and p.at < wanted),
          p -> named_struct('copy', p.copy, 'shard', shards[int(p.at div block)], 'place', xxhash64({seed}L, p.copy, spread), 'length', least(size, wanted - p.at)))
    """)
    name = F.when(~F.col("unnamed"), F.col("source")).alias("source")
    return placed.join(plan, _SOURCE).select("doc_id", name, "text_hash", "size", "source_size", "target", pieces.alias("pieces"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """(shard, place, doc_id, text) of every piece of a ``mix`` of ``docs``, each shard together and in its random order.

    Whole documents keep their text as it is; one taken in part is given as its words, joined by blanks.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).dropDuplicates(["doc_id", "text_hash"])
    taken = mix.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "size", F.explode("pieces").alias("p"))
    found = taken.join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("p.length").cast("int")), " ")
    text = F.when(F.col("p.length") < F.col("size"), part).otherwise(F.col("text"))
    rows = found.select("p.shard", "p.place", "doc_id", text.alias("text"))
    return rows.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place", "doc_id")
