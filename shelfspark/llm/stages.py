"""Corpus stages: each takes documents and returns documents, or their places in batches at the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import mixing, packing, repeats, similar, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below their language's toxicity threshold, by a model fitted to ``labels``."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = toxicity.score(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text"), model, ["row"])
    kept = rows.filter(F.col("toxicity") < toxicity.threshold(model, F.col("row.lang")))
    return kept.select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Repeated rows of one id count as one document. Documents without an id are kept as they are.
    """
    groups = similar.similar_texts(docs)
    leaders = groups.filter("component = doc_id").select(F.col("doc_id").alias("leader")).distinct()
    named = docs.filter("doc_id is not null").join(leaders, F.col("doc_id") == F.col("leader"), "left_semi")
    return named.dropDuplicates(["doc_id"]).unionAll(docs.filter("doc_id is null"))


def with_text(text: Column, columns: list[str]) -> list[Column]:
    """The columns of ``row`` with a new text and its length."""
    new = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return [new.get(c, F.col("row").getField(c)).alias(c) for c in columns]


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occurred earlier; one of which nothing remains is dropped.

    Where a cut runs through a character, its remaining bytes are dropped as well.
    """
    whole = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(F.try_validate_utf8(F.col("kept").cast("string")))
    repaired = F.coalesce(whole, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    text = F.when(F.col("row._has_text"), repaired)
    # The text itself comes back as what is kept of it, so it is not carried along twice.
    others = [c for c in docs.columns if c != "text"]
    return (repeats.without_repeats(docs.withColumn("_has_text", F.col("text").isNotNull()), [*others, "_has_text"]).filter("n_removed = 0 or n_removed < n_bytes")
            .select(*with_text(text, docs.columns)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixing.repeated_whole(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch and place of every piece of every document."""
    return packing.pack(docs)
