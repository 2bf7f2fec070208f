"""Mix sources to target weights: whole numbers of equal blocks by highest quotients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.numbering import word_count
from shelfspark.session import stored

# Weights given to the sources in order, repeating.
WEIGHTS = (5, 2, 1)
BLOCK_TOKENS = 64
SHARD_TOKENS = 1_000_000


def apportion(parties: DataFrame, group: str, votes: str, seats: str, name: str) -> DataFrame:
    """Sainte-Laguë: give each group's ``seats`` to the highest quotients votes / (2k + 1).

    Starts from the rounded proportional share, which holds all quotients above a common bar, then
    adds or takes back the few seats that rounding left over, again by quotient. Only the quotients
    near the bar are listed: a party's seats can move by its share of (left over + parties), plus
    one. Ties go by the order of the party's columns. No votes give no seats.
    """
    group_of = Window.partitionBy(group)
    columns = parties.columns
    share = F.coalesce(F.try_divide(F.col(votes).cast("double"), F.sum(votes).over(group_of).cast("double")), F.lit(0.0))
    near = (parties.withColumn("_share", share)
            .withColumn("_whole", F.floor(F.col("_share") * F.col(seats) + 0.5))
            .withColumn("_left", F.when(F.sum("_share").over(group_of) > 0,
                                        F.col(seats) - F.sum("_whole").over(group_of)).otherwise(0))
            .withColumn("_parties", F.count(F.lit(1)).over(group_of)))
    span = (F.ceil(F.col("_share") * (F.abs("_left") + F.col("_parties"))) + 1).cast("int")
    listed = near.withColumn("_step", F.explode(F.sequence(F.lit(1), span)))
    seat = F.when(F.col("_left") > 0, F.col("_whole") + F.col("_step") - 1).otherwise(F.col("_whole") - F.col("_step"))
    quotient = F.when(seat >= 0, F.col(votes) / (2 * F.greatest(seat, F.lit(0)) + 1))
    best_first = F.when(F.col("_left") > 0, -quotient).otherwise(quotient)
    ranked = listed.withColumn("_rank", F.row_number().over(
        group_of.orderBy(F.asc_nulls_last(best_first), *columns)))
    moved = F.sum(F.when(F.col("_rank") <= F.abs("_left"), F.signum("_left")).otherwise(0))
    return (ranked.groupBy(*columns, "_whole").agg(moved.alias("_moved"))
            .select(*columns, (F.col("_whole") + F.col("_moved")).cast("bigint").alias(name)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = 150,
                   most: int = 2) -> DataFrame:
    """Per source its size and target: ``percent`` of all sizes shared by weight.

    Sources take the ``weights`` in code-point order, null last, repeating. A target stops at
    ``most`` times its source's size; the excess is shared by weight among the others. Works on one
    row per source: sources are filled in the order in which they reach their stop.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    stop = (F.col("source_size") * most).cast("double")
    asked = F.sum("source_size").over(every) * (percent / 100)
    by_stop = every.orderBy(F.col("_stop") / F.col("_weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("_stop").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("_weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    filled = (totals.withColumn("_weight", weight).withColumn("_stop", stop).withColumn("_asked", asked)
              .withColumn("_full", F.col("_stop") / F.col("_weight") <= (F.col("_asked") - before) / after))
    rest = F.col("_asked") - F.sum(F.when(F.col("_full"), F.col("_stop")).otherwise(0.0)).over(every)
    sharing = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(every)
    target = F.when(F.col("_full"), F.col("_stop")).otherwise(F.col("_weight") * F.try_divide(rest, sharing))
    return filled.select("source", "source_size", target.alias("target"))


def mix_to_targets(rows: DataFrame, sizes: DataFrame, key: str = "doc_id", seed: int = 17,
                   block_tokens: int = BLOCK_TOKENS, shard_tokens: int = SHARD_TOKENS, **targets) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (tokens the mix takes) to rows with ``source`` and ``size``.

    ``sizes`` holds the same rows' key, source and size. All targets together make a number of
    blocks of ``block_tokens``; highest quotients share them out, first over the sources, then over
    each source's shards of about ``shard_tokens``. In a shard, the rows stand in seeded order on
    one line of tokens, and its blocks are taken from the front, starting over when the line is
    used up. So a row is taken whole, once or twice, or not at all, but for the one where the last
    block ends. ``taken`` never exceeds twice the size. The same rows and seed give the same mix.
    Null sources form one source; null keys and equal rows are ordinary rows; a row without tokens
    takes nothing. A source of any size is spread over its shards.
    """
    wanted = source_targets(sizes, **targets)
    quotas = apportion(
        wanted.withColumn("_all", F.lit(0)).withColumn(
            "_seats", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_tokens)),
        "_all", "target", "_seats", "_quota")
    shards = F.ceil(F.greatest("source_size", F.lit(1)) / shard_tokens)
    plan = stored(quotas.select(F.col("source").alias("_source"), "source_size", "target", "_quota",
                                shards.alias("_shards")))
    draw = F.xxhash64(F.col(key), F.lit(seed))

    def dealt(some: DataFrame) -> DataFrame:
        return (some.join(plan, F.col("source").eqNullSafe(F.col("_source")))
                .withColumn("_draw", draw).withColumn("_shard", F.pmod("_draw", F.col("_shards"))))

    parts = apportion(
        dealt(sizes).groupBy("_source", "_quota", "_shard").agg(F.sum("size").alias("_line")),
        "_source", "_line", "_quota", "_blocks"
    ).select(F.col("_source").alias("_of"), F.col("_shard").alias("_at"), "_line", "_blocks")
    in_order = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64("_draw"), key, "size")
    start = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    tokens = F.col("_blocks") * block_tokens
    rounds = F.coalesce(F.floor(F.try_divide(tokens, F.col("_line"))), F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), tokens - rounds * F.col("_line") - F.col("_start")))
    return (dealt(rows).withColumn("_start", start)
            .join(parts, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_shard") == F.col("_at")))
            .select(*rows.columns, "source_size", "target",
                    F.least(2 * F.col("size"), rounds * F.col("size") + last).cast("bigint").alias("taken")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    sizes = stored(spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_to_targets(sizes, sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_whole(docs: DataFrame, size: Column | None = None, **options) -> DataFrame:
    """The mix itself: each document as often as its taken tokens come to its size, rounded.

    Documents keep their columns; other columns named like the mix's own are left out of the
    result only if they are not among the input's.
    """
    names = docs.columns
    packed = docs.select("doc_id", "source", (word_count(F.col("text")) if size is None else size).alias("size"),
                         F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"))
    sizes = stored(packed.select("doc_id", "source", "size"))
    times = F.coalesce(F.round(F.try_divide(F.col("taken"), F.col("size"))), F.lit(0)).cast("int")
    return (mix_to_targets(packed, sizes, **options).withColumn("times", times).filter("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select(*(F.col("row").getField(c).alias(c) for c in names)))
