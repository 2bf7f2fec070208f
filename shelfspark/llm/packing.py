"""Pack texts of similar length into batches of a fixed token budget."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.numbering import number_within, word_count
from shelfspark.session import stored


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket boundaries (longest length in each) with the least padding over a histogram.

    ``lengths`` ascend. With ``least[j]`` the smallest padding of the first j lengths in b buckets,
    one bucket more ends at length j and starts after the best i < j.
    """
    lengths, counts = np.asarray(lengths, np.float64), np.asarray(counts, np.float64)
    n = len(lengths)
    number = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * lengths)))
    least = np.concatenate(([0], np.full(n, np.inf)))
    starts = []
    for _ in range(min(buckets, n)):
        now, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        now[0] = 0
        for j in range(1, n + 1):
            padding = least[:j] + lengths[j - 1] * (number[j] - number[:j]) - (tokens[j] - tokens[:j])
            start[j] = np.argmin(padding)
            now[j] = padding[start[j]]
        least = now
        starts.append(start)
    ends, j = [], n
    for start in reversed(starts):
        if j:
            ends.append(int(lengths[j - 1]))
            j = int(start[j])
    return ends[::-1]


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", max_tokens: int = 2048, buckets: int = 16,
         budget: int = 65_536, seed: int = 5) -> DataFrame:
    """Place every piece of every text in a batch: one row per piece.

    A text is cut into pieces of at most ``max_tokens`` words, so none is shortened and the global
    histogram has at most ``max_tokens`` lengths. Dynamic programming over it picks up to
    ``buckets`` padded lengths with the least padding. Inside a bucket, pieces in seeded order fill
    batches of ``budget // padded length`` pieces; only the last batch of a bucket may be short.

    Returns ``key``, ``piece`` (from 0), ``first_word`` and ``n_tokens`` of the piece, ``n_words`` of
    the whole text, ``padded`` (the bucket's length), ``batch`` (numbered over all buckets) and
    ``place`` in it. A null or empty text has one row with ``n_tokens`` 0 and no batch. Equal rows
    are packed each; other columns are not read; an empty table gives no rows.
    """
    if budget < max_tokens:
        raise ValueError("budget must hold at least one piece of max_tokens")
    sized = docs.select(F.col(key), word_count(F.col(text)).alias("n_words"))
    last = F.greatest(F.ceil(F.col("n_words") / max_tokens) - 1, F.lit(0)).cast("int")
    pieces = stored(sized.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
                    .withColumn("first_word", F.col("piece").cast("bigint") * max_tokens)
                    .withColumn("n_tokens", F.least(F.lit(max_tokens).cast("bigint"), F.col("n_words") - F.col("first_word"))))
    histogram = sorted(tuple(r) for r in pieces.filter("n_tokens > 0").groupBy("n_tokens").count().collect())
    lengths = np.array([h[0] for h in histogram], np.int64)
    counts = np.array([h[1] for h in histogram], np.int64)
    ends = best_boundaries(lengths, counts, buckets) or [max_tokens]
    inside = np.searchsorted(ends, lengths)
    filled = [int(counts[inside == b].sum()) for b in range(len(ends))]
    batches = [0, *accumulate(-(-n // (budget // end)) for n, end in zip(filled, ends))]

    bucket = F.lit(0)
    for end in ends[:-1]:
        bucket = bucket + (F.col("n_tokens") > end).cast("int")
    of = lambda values: F.element_at(F.array(*(F.lit(v).cast("bigint") for v in values)), F.col("_bucket") + 1)
    placed = number_within(pieces.filter("n_tokens > 0").withColumn("_bucket", bucket), "_bucket",
                           F.xxhash64(key, "piece", F.lit(seed)), "_slot")
    size = F.floor(F.lit(budget) / of(ends))
    packed = placed.select(key, "piece", "first_word", "n_tokens", "n_words", of(ends).alias("padded"),
                           (of(batches[:-1]) + F.floor(F.col("_slot") / size)).alias("batch"),
                           (F.col("_slot") % size).alias("place"))
    none = F.lit(None).cast("bigint")
    return packed.unionByName(pieces.filter("n_tokens = 0").select(
        key, "piece", "first_word", "n_tokens", "n_words", none.alias("padded"), none.alias("batch"), none.alias("place")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The batch and place of every piece of every document."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
