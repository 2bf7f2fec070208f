"""Joins whose few heavy keys would give one task too many pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS_PER_TASK = 10_000_000


def join_hubs(dealt: DataFrame, copied: DataFrame, key: str, pairs_per_part: int = PAIRS_PER_TASK) -> DataFrame:
    """Inner join on ``key`` in which a key with very many pairs is split by size.

    A key found n times on one side and m times on the other gives n * m pairs. Its ``dealt`` rows are
    dealt to one part per ``pairs_per_part`` of them (n parts at most), and its ``copied`` rows go to each
    part. Only keys above that size are listed, so their table is small; all others keep one part.
    ``key`` must not be null. Other column names must differ between the sides.
    """
    counts = (dealt.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .join(copied.groupBy(key).agg(F.count(F.lit(1)).alias("_m")), key))
    parts = F.least(F.ceil(F.col("_n") * F.col("_m") / F.lit(pairs_per_part)), F.col("_n")).cast("int")
    heavy = counts.select(key, parts.alias("_parts")).filter(F.col("_parts") > 1)
    number = F.coalesce("_parts", F.lit(1))
    left = (dealt.join(heavy, key, "left")
            .withColumn("_part", F.pmod(F.xxhash64(*dealt.columns), number).cast("int")).drop("_parts"))
    right = (copied.join(heavy, key, "left")
             .withColumn("_part", F.explode(F.sequence(F.lit(0), number - 1))).drop("_parts"))
    return left.join(right, [key, "_part"]).drop("_part")
