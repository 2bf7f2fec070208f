"""Running totals that stay balanced when one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column,
                out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same ``keys`` up to this row.

    Rows are ordered by ``order``; ``bucket`` must be a non-decreasing function of that order
    (for example ``seq div width``). A plain window would put every row of a key into one task.
    Here the window runs per (keys, bucket), and each bucket adds the total of the key's earlier
    buckets, found on the much smaller table of per-bucket sums. A hot key is therefore spread
    over as many tasks as it has buckets.
    """
    framed = df.withColumn("_bucket", bucket)
    totals = framed.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket",
                            F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (framed.join(offsets, [*keys, "_bucket"])
            .withColumn(out, F.col("_offset") + F.sum(value).over(within))
            .drop("_bucket", "_offset"))


def neighbour_value(df: DataFrame, keys: list[str], order: str, value: str, bucket: Column,
                    out: str, direction: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous (``direction='previous'``) or next row of the key.

    Rows are ordered by the unique column ``order``; ``bucket`` must be a non-decreasing function
    of it. The window runs per (keys, bucket), so a key holding a large share of all rows is
    spread over its buckets. The first or last row of a bucket takes its neighbour from the
    adjacent non-empty bucket, found on the small table of per-bucket edge rows. ``value``
    should be fixed-width (numbers, booleans, dates) so the edge aggregate stays a hash
    aggregate. Null key values form their own keys.
    """
    framed = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    if direction == "previous":
        inner, at_edge = F.lag(value).over(w), F.lag(order).over(w).isNull()
        edge = F.max_by(value, order)
        across = F.lag("_edge_value")
    elif direction == "next":
        inner, at_edge = F.lead(value).over(w), F.lead(order).over(w).isNull()
        edge = F.min_by(value, order)
        across = F.lead("_edge_value")
    else:
        raise ValueError("direction is 'previous' or 'next'")
    edges = framed.groupBy(*keys, "_bucket").agg(edge.alias("_edge_value"))
    renamed = {k: f"_key_{i}" for i, k in enumerate(keys)}
    linked = edges.select(*[F.col(k).alias(renamed[k]) for k in keys], F.col("_bucket").alias("_edge_bucket"),
                          across.over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_across"))
    shifted = framed.select("*", inner.alias("_inner"), at_edge.alias("_at_edge"))
    # Null key values are keys like any other, hence the null-safe equality.
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col("_bucket") == F.col("_edge_bucket")]
    return (shifted.join(linked, cond)
            .withColumn(out, F.when(F.col("_at_edge"), F.col("_across")).otherwise(F.col("_inner")))
            .drop("_bucket", "_inner", "_at_edge", "_across", "_edge_bucket", *renamed.values()))
