"""Gapless numbers and running totals inside large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group is numbered in this many parts side by side.
PARTS = 256

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def number_within(rows: DataFrame, group: str, order: Column, name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each value of ``group``.

    Rows are dealt to ``parts`` parts of their group by ``order`` (a 64-bit hash), numbered inside
    each part, and shifted by the sizes of the parts before. However large one group is, a task
    sorts only a part of it. Equal rows may swap numbers between runs.
    """
    dealt = rows.withColumn("_order", order).withColumn("_part", F.pmod("_order", F.lit(parts)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).count()
              .select("_group", "_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_order", *rows.columns))
    return (dealt.withColumn("_inside", inside)
            .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .select(*rows.columns, (F.col("_shift") + F.col("_inside") - 1).cast("bigint").alias(name)))
