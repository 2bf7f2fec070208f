"""Assign rows to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.numbering import number_within


def jump_hash(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of ``key`` among ``shards``; adding a shard moves keys only into the new one.

    A key starts at shard 0 and jumps ahead from shard b to floor((b + 1) / r), with r in (0, 1]
    drawn from the key and the step. Its shard is the last stop below ``shards``. The stops do not
    depend on the number of shards, so one more shard changes a key's place only if its next stop
    is exactly the new shard. Every jump moves at least one shard on, so ``shards`` steps suffice.
    A null key counts as one key.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), step), 11) + 1) / F.lit(float(2**53))
        ahead = F.floor((state["next"] + 1) / draw).cast("double")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), ahead.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0.0).alias("at"), F.lit(0.0).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"].cast("int"))


def shard_rows(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot`` (0, 1, ... in each shard).

    Only the key and the number of shards decide the shard, so rows with equal or null keys share
    one. Extra columns pass through; an empty table stays empty. Large shards are numbered in parts.
    """
    placed = (rows.withColumn("shard", jump_hash(F.col(key), shards, seed))
              .withColumn("grown_shard", jump_hash(F.col(key), shards + 1, seed)))
    return number_within(placed, "shard", F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns), F.lit(seed + 1)), "slot")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's size in bytes, text checksum and place among ``shards`` shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
