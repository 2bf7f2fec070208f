"""Align the tokens of two tokenizers over the same texts and count which ones end together.

Both tokenizers cut the same bytes, so their tokens are intervals. Intervals that overlap, directly
or through others, coalesce into groups: the shortest stretches that both tokenizers see whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.words import per_batch
from shelfspark.session import new_run_dir

# How byte-level vocabularies split a text before merging: contractions, words, numbers, signs, spaces.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts are cut at the first word after this many characters; no token reaches across such a cut.
CUT = 1 << 16
_WORD = re.compile(r"(?<=\S) (?=\S)")
COUNTS = ("n_a", "n_b", "n_groups")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE vocabulary from a ``tokenizers`` JSON file; encodes a text with a space before it."""

    def __init__(self, file: bytes):
        model, letters = json.loads(file)["model"], byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        # Encoding by ids is right only if tokens are numbered in the order of their merges.
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = [model["vocab"]["".join(m)] for m in merges]
        if made != sorted(made):
            raise ValueError("the vocabulary is not numbered in the order of its merges")
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._encoding = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A ``sentencepiece`` model with byte fallback; it adds the space before a text by itself."""

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("pieces that reach across words are not supported")
        self.tokens = [bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else
                       b"" if self._model.is_control(i) or self._model.is_unknown(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def cut(text: str, size: int = CUT) -> list[str]:
    """Parts of a text that, joined by spaces, give it back; each begins with a word."""
    parts, start = [], 0
    while len(text) - start > size and (space := _WORD.search(text, start + size)):
        parts.append(text[start:space.start()])
        start = space.end()
    return [*parts, text[start:]]


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: a new one begins where a start reaches all ends before it."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return group


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (index in a, index in b) of overlapping tokens. The tokens of each side are in order."""
    first = np.searchsorted(ends_b, starts_a, "right")
    count = np.searchsorted(starts_b, ends_a, "left") - first
    a = np.repeat(np.arange(len(count)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + first[a]


def linkable(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Every id pair that can end together, as sorted codes ``a * len(b) + b``.

    Of two tokens that end at the same byte, the longer one ends with the shorter one. So the
    vocabularies alone limit the pairs, however large the corpus.
    """
    by_bytes = [defaultdict(list), defaultdict(list)]
    for side, tokens in zip(by_bytes, (a, b)):
        for i, token in enumerate(tokens):
            side[token].append(i)
    pairs = {i * len(b) + j for i, token in enumerate(a) for k in range(len(token)) for j in by_bytes[1].get(token[k:], ())}
    pairs |= {i * len(b) + j for j, token in enumerate(b) for k in range(len(token)) for i in by_bytes[0].get(token[k:], ())}
    return np.array(sorted(pairs), np.int64)


class Aligner:
    """Two vocabularies and what follows from them."""

    def __init__(self, a, b):
        self.sides = (a, b)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        self.pairs = linkable(a.tokens, b.tokens)
        # Every id followed by each separator, so that groups are written without formatting numbers.
        self.names = [str(i) + mark for mark in ",|;" for i in range(max(len(a.tokens), len(b.tokens)))]

    def align(self, parts: list[str]) -> Iterator[tuple[tuple[int, int, int], str, np.ndarray] | None]:
        """Per part: numbers of a tokens, b tokens and groups, the groups as text, and the linked pairs.

        A part's pairs are places in :attr:`pairs`. Null if the tokens do not give the part's bytes back.
        """
        encoded = [side.encode(parts) for side in self.sides]
        whole = [all(b"".join(map(side.tokens.__getitem__, ids[i])) == f" {part}".encode() for side, ids in zip(self.sides, encoded))
                 for i, part in enumerate(parts)]
        ids, counts, starts, ends = [], [], [], []
        for side, lengths in zip(encoded, self.lengths):
            good = [x for x, ok in zip(side, whole) if ok]
            counts.append(np.array([len(x) for x in good], np.int64))
            ids.append(np.fromiter(chain.from_iterable(good), np.int64, counts[-1].sum()))
            ends.append(np.cumsum(lengths[ids[-1]]))
            starts.append(ends[-1] - lengths[ids[-1]])
        group = coalesce(np.concatenate(starts), np.concatenate(ends))
        a, b = overlaps(starts[0], ends[0], starts[1], ends[1])
        together = ends[0][a] == ends[1][b]
        a, b = a[together], b[together]
        links = np.searchsorted(self.pairs, ids[0][a] * len(self.sides[1].tokens) + ids[1][b]).astype(np.uint32)

        side = np.repeat([0, 1], [len(x) for x in ids])
        order = np.lexsort((side, group))
        changes = np.diff(group[order], append=-1) != 0
        mark = np.where(changes, 2, np.diff(side[order], append=0) != 0)
        names = (np.concatenate(ids)[order] + mark * (len(self.names) // 3)).tolist()
        at = [np.concatenate(([0], np.cumsum(c))) for c in counts]
        linked = np.searchsorted(a, at[0])
        done = 0
        for ok in whole:
            if not ok:
                yield None
                continue
            (a0, a1), (b0, b1) = (x[done:done + 2].tolist() for x in at)
            n_groups = int(np.count_nonzero(changes[a0 + b0:a1 + b1]))
            text = "".join(map(self.names.__getitem__, names[a0 + b0:a1 + b1]))[:-1]
            yield (a1 - a0, b1 - b0, n_groups), text, links[linked[done]:linked[done + 1]]
            done += 1


@lru_cache(maxsize=2)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(ByteLevel(byte_level), Pieces(pieces))


def _blocks(texts: list[str | None], size: int = 1 << 20) -> Iterator[tuple[list[int], list[str]]]:
    """The parts of all texts in runs of about ``size`` characters, each with the number of its text."""
    rows, parts, length = [], [], 0
    for row, text in enumerate(texts):
        for part in cut(text) if text else ():
            rows.append(row)
            parts.append(part)
            length += len(part)
            if length > size:
                yield rows, parts
                rows, parts, length = [], [], 0
    if parts:
        yield rows, parts


def align_texts(docs: DataFrame, byte_level: str, pieces: str, keep: list[str], text: str = "text") -> DataFrame:
    """Align every text's tokens under a byte-level vocabulary (a) and a piece model (b).

    ``byte_level`` and ``pieces`` are paths of their files, read here and sent to the tasks. Both
    tokenizers see the text with a space before it. Returns the ``keep`` columns as struct ``row`` (so no
    name clashes), ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that end
    together), ``n_best`` (links whose id pair is the most frequent one of its b id in the whole
    corpus, ties included), ``count_sum`` (how often each link's id pair is linked in the corpus, summed)
    and ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor have texts whose bytes a tokenizer does not give back:
    their numbers are 0 and the digest is ''. Repeated rows count each time. Long texts are aligned in
    parts cut between words, with equal results. Texts are encoded once; the links are kept in a
    table of the run for the second step, which needs the counts of the whole corpus.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    sent = spark.sparkContext.broadcast(tuple(files))

    def aligned(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n = batch.num_rows
        numbers, digests, links, broken = np.zeros((n, 3), np.int64), [None] * n, [[] for _ in range(n)], set()
        for rows, parts in _blocks(batch.column("text").to_pylist()):
            for row, found in zip(rows, _aligner(*sent.value).align(parts)):
                if found is None:
                    broken.add(row)
                    continue
                numbers[row] += found[0]
                joint = ";" if digests[row] else ""
                digests[row] = digests[row] or hashlib.sha256()
                digests[row].update((joint + found[1]).encode())
                links[row].append(found[2].tobytes())
        for row in broken:
            numbers[row], digests[row], links[row] = 0, None, []
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c) for c in numbers.T), pa.array([d.hexdigest() if d else "" for d in digests]),
             pa.array([b"".join(x) for x in links], pa.binary())],
            names=["row", *COUNTS, "groups_sha256", "links"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in COUNTS)
    path = new_run_dir(spark, "alignment")
    (rows.mapInArrow(per_batch(aligned), f"row {kind}, {numbers}, groups_sha256 string, links binary")
     .write.option("compression", "zstd").parquet(path))
    table = spark.read.parquet(path)

    aligner = _aligner(*files)
    size, width = len(aligner.pairs), len(aligner.sides[1].tokens)
    counts = np.zeros(size, np.int64)
    tally = table.select("links").mapInArrow(_tally(size), "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts[tally.column("pair").to_numpy()] = tally.column("n").to_numpy()
    best = np.zeros(width, np.int64)
    np.maximum.at(best, aligner.pairs % width, counts)
    known = spark.sparkContext.broadcast((counts, counts == best[aligner.pairs % width]))

    def scored(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts, leads = known.value
        found = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("links")]
        columns = zip(*((len(x), int(leads[x].sum()), int(counts[x].sum())) for x in found))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in columns)],
                                         names=[*batch.schema.names[:-1], "n_links", "n_best", "count_sum"])

    return table.mapInArrow(per_batch(scored), f"row {kind}, {numbers}, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint")


def _tally(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each of ``size`` pairs is linked in a task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for links in batch.column("links"):
                np.add.at(total, np.frombuffer(links.as_buffer(), np.uint32), 1)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(total[pairs])], names=["pair", "n"])
    return run


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens aligned between two vocabularies; ``tokenizers`` defaults to TOKENIZER_DIR."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_texts(docs, f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model", ["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), *COUNTS, "n_links", "n_best", "count_sum", "groups_sha256")
