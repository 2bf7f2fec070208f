"""Rule-based quality filter whose cut-offs adapt to each language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.words import SPACE, blocks, per_batch, split
from shelfspark.session import stored

# Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Each measure with the distance from the quartiles that is always accepted, so that a source of
# very uniform texts does not reject harmless ones.
MEASURES = {
    "mean_word_chars": 2.0,
    "symbols_per_word": 0.1,
    "dup_line_share": 0.2,
    "repeat_word_share": 0.15,
}


def _counts(batch: pa.RecordBatch):
    parts = []
    for _, data, offsets in blocks(batch.column(batch.num_columns - 1)):
        words = split(data, offsets)
        n = len(offsets) - 1
        inner = np.concatenate(([0], np.cumsum(~SPACE[data] & ~_CONTINUES[data])))
        symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
        codes, at = words.windows(words.codes(), 3)
        row = words.rows[at]
        order = np.lexsort((codes, row))
        same = (codes[order][1:] == codes[order][:-1]) & (row[order][1:] == row[order][:-1])
        again = np.zeros(len(codes), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        covered = np.zeros(len(words.starts), bool)
        for k in range(3):
            covered[at[again] + k] = True
        repeats = np.concatenate(([0], np.cumsum(covered)))[words.first]
        lines = np.zeros((n, 2), np.int64)
        text = data.tobytes()
        for r in range(n):
            seen = [x for x in text[offsets[r]:offsets[r + 1]].split(b"\n") if x and not x.isspace()]
            lines[r] = len(seen) - len(set(seen)), len(seen)
        parts.append(np.column_stack((np.diff(words.first), np.diff(inner[offsets]), np.diff(symbols[offsets]),
                                      lines[:, 0], np.diff(repeats), lines[:, 1])))
    table = np.concatenate(parts)
    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(c) for c in table.T)],
                                     names=[*batch.schema.names[:-1], *COUNTS])


def text_counts(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` columns and the counts of each whole text.

    ``n_words``, ``word_chars`` (characters inside words), ``n_symbols`` (of :data:`SYMBOLS`),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word windows that occur twice or more in the text) and ``n_lines`` (lines with a word).
    A null text has no words.
    """
    columns = docs.select(*keys, F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields[:-1]),
                        *(f"{c} bigint" for c in COUNTS)])
    return columns.mapInArrow(per_batch(_counts), schema)


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    lines = F.greatest(F.col("n_lines"), F.lit(1)).cast("double")
    return {"mean_word_chars": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "dup_line_share": F.col("n_dup_lines") / lines, "repeat_word_share": F.col("n_repeat_words") / words}


def adaptive_ranges(counts: DataFrame, groups: list[str], min_texts: int = 200, reach: float = 3.0) -> DataFrame:
    """The accepted range of each measure per group, from mergeable quantile sketches.

    Every text enters the sketch of its finest group (all of ``groups``); sketches are then merged
    upwards, dropping the last group column each time. A group of fewer than ``min_texts`` texts
    takes the range of the next larger one. The range reaches ``reach`` quartile distances beyond
    the quartiles, and at least the distance in :data:`MEASURES`.
    """
    sketches = counts.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(F.col(m)).alias(m) for m in MEASURES))
    result = sketches
    for depth in range(len(groups) - 1, -1, -1):
        upper = sketches.groupBy(*groups[:depth]).agg(
            F.sum("n").alias("_n"), *(F.kll_merge_agg_double(F.col(m)).alias(f"_{m}") for m in MEASURES))
        for g in groups[:depth]:
            upper = upper.withColumnRenamed(g, f"_{g}")
        match = F.lit(True)
        for g in groups[:depth]:
            match = match & F.col(g).eqNullSafe(F.col(f"_{g}"))
        small = F.col("n") < min_texts
        result = result.join(F.broadcast(upper) if not depth else upper, match, "left").select(
            *groups, *(F.when(small, F.col(f"_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES),
            F.when(small, F.col("_n")).otherwise(F.col("n")).alias("n"))
    ranges = []
    for m, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in (0.25, 0.75))
        beyond = F.greatest(reach * (high - low), F.lit(least))
        ranges += [(low - beyond).alias(f"{m}_low"), (high + beyond).alias(f"{m}_high")]
    return result.select(*groups, *ranges)


def quality_verdicts(docs: DataFrame, key: str = "doc_id", groups: tuple[str, ...] = ("lang", "source"),
                     text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
                     min_texts: int = 200, reach: float = 3.0) -> DataFrame:
    """Judge every text: fixed base rules first, then ranges learned per language and source.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of
    the words in repeated three-word windows. ``kept``: passes the base rules and has every measure
    inside its group's range. The ranges come from the texts that pass the base rules, over the
    whole table. Null languages and sources form groups of their own; repeated rows are judged each
    on their own and come out alike; an empty table gives no rows. Only the named columns are read,
    so further columns of any name are ignored.
    """
    names = [f"group_{i}" for i in range(len(groups))]
    columns = docs.select(F.col(key), *(F.col(g).cast("string").alias(n) for g, n in zip(groups, names)),
                          F.col(text).alias("text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counts = stored(text_counts(columns, [key, *names])).withColumn("base_failed", failed).withColumns(_measures())
    ranges = adaptive_ranges(counts.filter(~F.col("base_failed")), names, min_texts, reach)
    for n in names:
        ranges = ranges.withColumnRenamed(n, f"of_{n}")
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"of_{n}"))
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return counts.join(ranges, same, "left").select(
        key, *COUNTS, *MEASURES, "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                         "n_repeat_words", "base_failed", "kept", *MEASURES)
