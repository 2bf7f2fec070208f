"""Connected components of an undirected link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfspark.session import ensure_checkpoint_dir


def _kept(links: DataFrame) -> tuple[DataFrame, dict]:
    """The links as a reliable checkpoint, with their number and two hashes over all of them.

    The hashes are taken while the checkpoint is written, so telling whether links changed needs no job.
    """
    ensure_checkpoint_dir(links.sparkSession)
    seen = Observation()
    code = F.xxhash64("a", "b")
    kept = links.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(code).alias("xor"),
                         F.sum(F.shiftrightunsigned(code, 32)).alias("sum")).checkpoint(eager=True)
    return kept, seen.get


def components(links: DataFrame) -> DataFrame:
    """Map every ``node`` of the links (``a``, ``b``) to the smallest node it is joined to (``root``).

    Alternates two steps until no link changes: every node hands its larger neighbours to its
    smallest one, then every node points itself and its smaller neighbours to the smallest. Only
    minima are taken per node, so a node with very many links needs no list of them. The number of
    steps grows with the logarithm of the longest chain; the loop ends only when nothing changes.
    """
    links, before = _kept(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        larger = both.join(low, "node").filter("other > node and other <> low").select(
            F.col("low").alias("a"), F.col("other").alias("b"))
        first = larger.distinct()
        lowest = first.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
        smaller = first.withColumnRenamed("b", "node").join(lowest, "node").select(
            F.col("low").alias("a"), F.explode(F.array("node", "a")).alias("b")).filter("a <> b")
        changed, after = _kept(smaller.distinct())
        if after == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        links, before = changed, after
