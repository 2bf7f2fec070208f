"""Drop rows that a later join can't need before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The table of known keys has at most this many rows of 64 bits, whatever the number of keys.
WORDS = 1 << 18


def may_match(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may be among ``keys``.

    No row with a known key is lost. Some others stay, more of them the more keys there are, so an exact
    join must follow. The keys' hashes are marked in a table of bounded size that every task gets.
    """
    place = F.xxhash64(key)
    word, bit = F.pmod(F.shiftright(place, 6), F.lit(WORDS)), place.bitwiseAND(F.lit(63)).cast("int")
    known = (keys.select(word.alias("_word"), bit.alias("_bit"))
             .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    marked = rows.withColumn("_word", word).join(F.broadcast(known), "_word")
    return marked.filter(F.getbit("_bits", bit) == 1).select(*rows.columns)
