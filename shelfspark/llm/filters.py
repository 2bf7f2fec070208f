"""Bitmaps of fixed size that tell tasks which rows a later join can't need."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spot(key: str, bits: int) -> Column:
    """The bit of a key."""
    return F.pmod(F.xxhash64(key), F.lit(bits))


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str, bits: int) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys``, and those where it can't be.

    Both sides are told apart where they lie: the bitmap's pieces, ``bits`` / 8 bytes in all, go to every task.
    """
    at = spot(key, bits) + 1
    pieces = F.broadcast(keys.groupBy(F.bitmap_bucket_number(at).alias("_number"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_piece")))
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring(F.col("_piece"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.expr("shiftright(_byte, _bit) & 1") == 1, F.lit(False))
    marked = (rows.withColumn("_number", F.bitmap_bucket_number(at)).join(pieces, "_number", "left")
              .withColumn("_byte", byte).withColumn("_bit", (place % 8).cast("int")))
    return tuple(marked.filter(some).select(*rows.columns) for some in (found, ~found))


def key_bitmap(keys: DataFrame, key: str, bits: int) -> np.ndarray:
    """The bits of all keys, packed. A bit that is not set rules its keys out; one that is set may belong to others."""
    at = spot(key, bits) + 1
    bitmap = np.zeros(bits // 8, np.uint8)
    for number, part in (keys.groupBy(F.bitmap_bucket_number(at).alias("number"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("part")).collect()):
        bitmap[(number - 1) * len(part):][:len(part)] = np.frombuffer(part, np.uint8)
    return bitmap


def possible(batch: pa.RecordBatch, bitmap: np.ndarray) -> pa.RecordBatch:
    """The rows whose column ``spot`` names a bit that is set."""
    spots = batch.column("spot").to_numpy()
    return batch.take(pa.array(np.flatnonzero(bitmap[spots >> 3] >> (spots & 7).astype(np.uint8) & 1)))
