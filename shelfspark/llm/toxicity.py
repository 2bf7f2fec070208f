"""Toxicity scores from a small convolutional network over hashed words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.words import SPACE, blocks, per_batch, split
from shelfspark.session import stored

# ASCII letters in lower case; every other ASCII character separates words, so "IDEA!!" is "idea".
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32

# A word is looked up whole and by its first bytes, which stand for the stem of inflected words.
PREFIXES = (3, 4, 5, 6)
WIDTHS = (1, 2, 3)
# Texts of this many bytes are trained on at a time.
TRAINED_BYTES = 1 << 22
# Text is split into words in blocks of this many bytes, which take about 60 times that in memory.
BLOCK_BYTES = 1 << 19


def token_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Per word its hashed embedding rows (whole word and prefixes), and where each text's words begin."""
    words = split(_FOLD[data], offsets, SPACE)
    codes = [words.codes(), *(words.prefix_codes(n) for n in PREFIXES)]
    return np.stack([c % np.uint64(buckets) for c in codes], 1).astype(np.int32), words.first


@dataclass
class ToxicityModel:
    """Embeddings, filters of several widths, an output layer, and a threshold per language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    shifts: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def vectors(self, tokens: np.ndarray) -> np.ndarray:
        """Each word's vector: the sum of its embedding rows, added one by one so that few are held."""
        total = self.embeddings[tokens[:, 0]]
        for rows in tokens.T[1:]:
            total += self.embeddings[rows]
        return total

    def features(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response in each text, at least 0, and the word where it begins (or -1)."""
        texts = len(first) - 1
        vectors = self.vectors(tokens)
        ends = np.repeat(first[1:], np.diff(first))
        best, where = [], []
        for width, weights, shift in zip(WIDTHS, self.filters, self.shifts):
            pooled = np.zeros((texts, weights.shape[2]), np.float32)
            at = np.full(pooled.shape, -1, np.int64)
            whole = np.flatnonzero(np.arange(len(vectors)) + width <= ends)
            if len(whole):
                response = shift + sum(vectors[whole + k] @ weights[k] for k in range(width))
                begin = np.searchsorted(whole, first[:-1])
                some = np.flatnonzero(np.searchsorted(whole, first[1:]) > begin)
                pooled[some] = np.maximum(np.maximum.reduceat(response, begin[some], axis=0), 0)
                if self.training:
                    for t in some:
                        r = response[begin[t]:np.searchsorted(whole, first[t + 1])]
                        at[t] = np.where(pooled[t] > 0, whole[begin[t] + r.argmax(0)], -1)
            best.append(pooled)
            where.append(at)
        return np.concatenate(best, 1), np.concatenate(where, 1)

    training: bool = False

    def parameters(self) -> list[np.ndarray]:
        """The arrays that training changes."""
        return [self.embeddings, *self.filters, *self.shifts, self.output]

    def logits(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.features(tokens, first)[0] @ self.output + self.bias

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability-like score of each text, between 0 and 1."""
        tokens, first = token_buckets(data, offsets, len(self.embeddings))
        return sigmoid(self.scale * self.logits(tokens, first).astype(np.float64))

    def threshold(self, lang: str | None) -> float:
        return self.thresholds.get(lang, self.thresholds.get(None, 0.5))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def summed(rows: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], np.ndarray], piece: int = 1 << 13) -> np.ndarray:
    """The sum of the vectors that ``total`` makes of each partition of ``rows``.

    Vectors are added piece by piece on the executors; only their sum reaches the driver.
    """
    def pieces(batches: Iterator[pa.RecordBatch]):
        vector = np.asarray(total(batches), np.float32)
        cut = [vector[k:k + piece].tobytes() for k in range(0, len(vector), piece)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cut)), pa.int32()), pa.array(cut, pa.binary())], names=["piece", "part"])

    def add(table: pa.Table) -> pa.Table:
        whole = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in table["part"])
        return pa.table({"piece": table["piece"][:1], "part": pa.array([whole.tobytes()], pa.binary())})

    schema = "piece int, part binary"
    found = rows.mapInArrow(pieces, schema).groupBy("piece").applyInArrow(add, schema).collect()
    return np.concatenate([np.zeros(0), *(np.frombuffer(r.part) for r in sorted(found))])


def tokenised(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The hashed words of each text and the texts' labels, a block of texts at a time."""
    for batch in batches:
        toxic, column = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool), batch.column("text")
        for row, _, offsets in blocks(column, TRAINED_BYTES):
            texts = []
            for _, data, cuts in blocks(column.slice(row, len(offsets) - 1), BLOCK_BYTES):
                tokens, first = token_buckets(data, cuts, buckets)
                texts += [tokens[a:b] for a, b in zip(first, first[1:])]
            yield texts, toxic[row:row + len(texts)]


def log_odds(seen: np.ndarray) -> np.ndarray:
    """Each bucket's share in the smoothed log odds of toxicity; 0 for one that was never seen.

    ``seen`` has a row for clean and one for toxic texts: how many hold each bucket, and how many there are.
    """
    clean, toxic = np.log(seen[:, :-1] + 1) - np.log(seen[:, -1:] + 2)
    return (np.where(seen[:, :-1].any(0), toxic - clean, 0) / (1 + len(PREFIXES))).astype(np.float32)


def _start(buckets: int, dims: int, filters: int, seed: int) -> ToxicityModel:
    """A fresh network; the first embedding component is left to the log odds of toxicity."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (buckets, dims)).astype(np.float32)
    embeddings[:, 0] = 0
    layers = [random.normal(0, 0.3, (w, dims, filters)).astype(np.float32) for w in WIDTHS]
    for weights in layers:
        weights[:, 0] = np.abs(weights[:, 0])
    return ToxicityModel(embeddings, layers, [np.zeros(filters, np.float32) for _ in WIDTHS],
                         np.full(filters * len(WIDTHS), 0.1, np.float32))


def fit(model: ToxicityModel, parts: Iterable[tuple[list[np.ndarray], np.ndarray]], weights: np.ndarray,
        epochs: int = 2, batch: int = 64, rate: float = 0.02, seed: int = 3) -> np.ndarray:
    """Train ``model`` by gradient descent (Adam) on blocks of tokenised texts; returns the counts for `log_odds`.

    ``weights`` has the weight of a clean and of a toxic text. Each block is counted and then gone
    through ``epochs`` times before the next, so that only one is held. The log odds of the texts met
    so far are part of the embeddings while training and are taken out at the end. Only the words where a filter's response is
    highest receive a gradient, as max pooling passes on nothing else; so embeddings change in a few
    rows per step.
    """
    model.training = True
    random = np.random.default_rng(seed)
    filters, dims = len(model.shifts[0]), model.embeddings.shape[1]
    dense = [*model.filters, *model.shifts, model.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in dense]
    seen = np.zeros((2, len(model.embeddings) + 1))
    step = 0
    for texts, toxic in parts:
        model.embeddings[:, 0] -= log_odds(seen)
        for tokens, label in zip(texts, toxic.astype(int)):
            seen[label, np.unique(tokens)] += 1
            seen[label, -1] += 1
        model.embeddings[:, 0] += log_odds(seen)
        weight = weights[toxic.astype(int)]
        order = np.concatenate([random.permutation(len(texts)) for _ in range(epochs)])
        for begin in range(0, len(order), batch):
            chosen = order[begin:begin + batch]
            tokens = np.concatenate([texts[i] for i in chosen])
            first = np.concatenate(([0], np.cumsum([len(texts[i]) for i in chosen])))
            pooled, where = model.features(tokens, first)
            error = (sigmoid(pooled @ model.output + model.bias) - toxic[chosen]) * weight[chosen] / len(chosen)
            grads = [np.zeros_like(p) for p in dense]
            grads[-1][:] = error @ pooled
            back = error[:, None] * model.output * (where >= 0)
            vectors = model.vectors(tokens)
            for n, width in enumerate(WIDTHS):
                columns = slice(n * filters, (n + 1) * filters)
                text, unit = np.nonzero(where[:, columns] >= 0)
                at, flow = where[:, columns][text, unit], back[:, columns][text, unit]
                np.add.at(grads[len(WIDTHS) + n], unit, flow)
                for k in range(width):
                    np.add.at(grads[n][k].T, unit, flow[:, None] * vectors[at + k])
                    change = -rate * flow[:, None] * model.filters[n][k][:, unit].T
                    np.add.at(model.embeddings, tokens[at + k], change[:, None, :].astype(np.float32))
            model.bias -= rate * float(error.sum())
            step += 1
            for p, g, (m, v) in zip(dense, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    model.embeddings[:, 0] -= log_odds(seen)
    model.training = False
    return seen


def fit_parts(rows: DataFrame, model: ToxicityModel, weights: np.ndarray, **options) -> tuple[ToxicityModel, np.ndarray]:
    """Train a copy of ``model`` on each partition of ``rows`` and average what they learnt by their numbers of texts.

    The log odds come from the counts over all partitions. Also returns the numbers of clean and toxic texts.
    """
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def total(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = deepcopy(sent.value)
        seen = fit(own, tokenised(batches, len(own.embeddings)), weights, **options)
        learnt = [(p - q).ravel() for p, q in zip(own.parameters(), sent.value.parameters())]
        return np.concatenate([seen.ravel(), seen[:, -1].sum() * np.concatenate([*learnt, [own.bias]])])

    found, model = summed(rows, total), deepcopy(model)
    if not len(found):
        return model, np.zeros(2)
    size = 2 * (len(model.embeddings) + 1)
    seen, mean = found[:size].reshape(2, -1), found[size:] / max(1, found[:size].reshape(2, -1)[:, -1].sum())
    for p in model.parameters():
        p += mean[:p.size].reshape(p.shape).astype(np.float32)
        mean = mean[p.size:]
    model.embeddings[:, 0] += log_odds(seen)
    model.bias = float(mean[0])
    return model, seen[:, -1]


def calibrate(model: ToxicityModel, counts: list[tuple[str | None, float, int, int]], least: int = 30) -> None:
    """Centre the scores so that 0.5 separates the classes best, and set a threshold per language.

    ``counts`` has the numbers of clean and toxic texts per language and logit. A cut lies midway in
    the gap between neighbouring logits that gives the fewest errors. A language with fewer than
    ``least`` texts of either class uses the common cut.
    """
    def by_logit(rows: Iterable[tuple[str | None, float, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, logits, clean, toxic = zip(*rows)
        x, at = np.unique(logits, return_inverse=True)
        return x, np.bincount(at, clean), np.bincount(at, toxic)

    def cut(x: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
        errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
        low = np.flatnonzero(errors == errors.min())
        gaps = np.concatenate(([x[0] - 1], x, [x[-1] + 1]))
        at = low[np.argmax(gaps[low + 1] - gaps[low])]
        return float((gaps[at] + gaps[at + 1]) / 2)

    x, clean, toxic = by_logit(counts)
    common = cut(x, clean, toxic)
    away = np.abs(x - common)
    order = np.argsort(away)
    texts = np.cumsum((clean + toxic)[order])
    model.bias -= common
    model.scale = 3 / max(float(away[order][np.searchsorted(texts, texts[-1] / 2)]), 1e-3)
    model.thresholds = {None: 0.5}
    for lang in {r[0] for r in counts if r[0] is not None}:
        x, clean, toxic = by_logit(r for r in counts if r[0] == lang)
        if min(clean.sum(), toxic.sum()) >= least:
            model.thresholds[lang] = float(sigmoid(np.array(model.scale * (cut(x, clean, toxic) - common))))


def count_logits(docs: DataFrame, known: DataFrame, key: str, model: ToxicityModel, least: int = 30) -> list[tuple[str | None, float, int, int]]:
    """The numbers of clean and toxic texts per language and logit, to 1/256.

    Languages with fewer than ``least`` texts of either class are counted together, as null. Only the
    logits meet the labels, not the texts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def measured(batch: pa.RecordBatch):
        logits = [sent.value.logits(*token_buckets(data, offsets, len(sent.value.embeddings)))
                  for _, data, offsets in blocks(batch.column("text"), BLOCK_BYTES)]
        steps = np.round(np.clip(np.concatenate(logits), -100, 100) * 256).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column("lang"), pa.array(steps)], names=[key, "lang", "step"])

    toxic = F.col("toxic").cast("long")
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, lang string, step int"
    counts = stored(docs.select(key, "lang", "text").mapInArrow(per_batch(measured), schema).join(known, key)
                    .groupBy("lang", "step").agg(F.sum(1 - toxic).alias("clean"), F.sum(toxic).alias("toxic")))
    large = (counts.groupBy("lang").agg(F.least(F.sum("clean"), F.sum("toxic")).alias("fewer"))
             .filter(F.col("fewer") >= least).select(F.col("lang").alias("known")))
    found = (counts.join(large, F.col("lang") == F.col("known"), "left").groupBy("known", "step")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect())
    return [(r.known, r.step / 256, r.clean, r.toxic) for r in found]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", buckets: int = 1 << 16, dims: int = 8, filters: int = 8,
          seed: int = 3, texts_per_part: int = 2000, **options) -> ToxicityModel:
    """Fit and calibrate a model on all ``docs`` (key, text, lang) that ``labels`` (key, toxic) marks 0 or 1.

    A copy of the network is trained on each partition of the labelled texts, and what the copies learnt
    is averaged; word counts are summed over all of them, and the scores of all labelled texts give the
    thresholds. The texts are dealt out by key, so that each partition has a fair share of both classes;
    if they are too few for all cores, about ``texts_per_part`` go to a partition. The driver receives only sums of fixed size. Null labels are left out; a document
    labelled twice counts as toxic if it ever was. Labels of one class only, or none, give a model
    that scores every text alike.
    """
    known = (labels.filter(F.col("toxic").isNotNull() & F.col(key).isNotNull()).groupBy(key)
             .agg((F.max("toxic") > 0).alias("toxic")))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = np.array([sizes.get(False, 0), sizes.get(True, 0)])
    rows = docs.select(key, "text").join(known, key)
    parts = max(1, int(texts.sum()) // texts_per_part)
    # A table may be sorted by class; a copy that met one class only would learn nothing of use.
    dealt = rows.repartition(parts, key) if parts < docs.sparkSession.sparkContext.defaultParallelism else rows.repartition(key)
    rows = dealt.sortWithinPartitions(F.xxhash64(key, F.lit(seed)), F.xxhash64("text"))
    model, classes = fit_parts(rows.select("toxic", "text"), _start(buckets, dims, filters, seed),
                               texts.sum() / (2 * np.maximum(texts, 1)), seed=seed, **options)
    if not classes.all():
        return ToxicityModel(np.zeros((1, 1), np.float32), [np.zeros((w, 1, 1), np.float32) for w in WIDTHS],
                             [np.zeros(1, np.float32) for _ in WIDTHS], np.zeros(len(WIDTHS), np.float32),
                             bias=1.0 if classes[1] else -1.0)
    calibrate(model, count_logits(docs, known, key, model))
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``toxicity`` (0 to 1) of every whole text.

    Only the text decides the score. A null or empty text scores what the network gives for no
    words; equal texts score alike. The model, of fixed size, is sent to the executors once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch):
        scores = np.concatenate([sent.value.scores(data, offsets) for _, data, offsets in
                                 blocks(batch.column(batch.num_columns - 1), BLOCK_BYTES)])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)],
                                         names=[*batch.schema.names[:-1], "toxicity"])

    rows = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), "toxicity double"])
    return rows.mapInArrow(per_batch(scored), schema)


def threshold(model: ToxicityModel, lang: Column) -> Column:
    """The model's threshold for each row's language."""
    cut = F.lit(model.threshold(None))
    for name, value in sorted((k, v) for k, v in model.thresholds.items() if k is not None):
        cut = F.when(lang == name, value).otherwise(cut)
    return cut


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    model = train(docs, labels)
    cut = threshold(model, F.col("lang"))
    return score(docs, model, ["doc_id", "lang"]).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), cut.alias("threshold"),
        (F.col("toxicity") >= cut).alias("rejected"))
