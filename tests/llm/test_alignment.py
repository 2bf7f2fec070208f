"""Token alignment against a plain computation that walks over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfspark.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Invented texts: accents, other scripts, white space runs, special token names, and the sign that pieces use for a space.
TEXTS = ["Hello world", "", None, " ", "  two  spaces  ", "tabs\tand\r\n\nlines \n", "naïve café über", "日本語の文 and Ελλάδα", "a<|endoftext|>b <s> </s> <0x41>",
         "under▁score", "\x00 zero \x1f", "don't we'll I'M 123 4567,89!?", "👍🏽 x" * 5, "Hello world", "x" * 300, "  no break   wide", "é ​"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def plain(text, tokenizers):
    """(a ids, b ids, groups, links) of one text, or None without tokens."""
    if not text:
        return None
    a, b = tokenizers
    letters = alignment.byte_letters()
    tokens_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    tokens_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (tokens_a, tokens_b)):
        return None
    ends = []
    for side in (tokens_a, tokens_b):
        at, found = 0, {}
        for i, token in side:
            at += len(token)
            found[at] = i
        ends.append(found)
    groups, links, members = [], [], ([], [])
    for end in sorted(set(ends[0]) | set(ends[1])):
        for side, ids in zip(ends, members):
            if end in side:
                ids.append(str(side[end]))
        if end in ends[0] and end in ends[1]:
            groups.append("|".join(map(",".join, members)))
            links.append((ends[0][end], ends[1][end]))
            members = ([], [])
    return len(tokens_a), len(tokens_b), groups, links


def expected(texts, tokenizers):
    found = [plain(t, tokenizers) for t in texts]
    counts = Counter(link for f in found if f for link in f[3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for f in found:
        if f is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, groups, links = f
            yield (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest())


def results(spark, texts, **more):
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, links int, row string")
    out = alignment.align_texts(rows, *FILES, ["doc_id", "links"]).orderBy("row.doc_id").collect()
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in out]


def test_odd_texts_match_a_plain_alignment(spark, tokenizers):
    assert results(spark, TEXTS) == list(expected(TEXTS, tokenizers))


def test_documents_match_a_plain_alignment(spark, odd, tokenizers):
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").select("text").collect()]
    got = [tuple(r)[1:] for r in alignment.aligned_documents(spark, odd).orderBy("doc_id").select(
        "doc_id", *alignment.COUNTS, "n_links", "n_best", "count_sum", "groups_sha256").collect()]
    assert got == list(expected(texts, tokenizers))


def test_parts_of_a_long_text_align_like_the_whole(tokenizers):
    text = "It isn't  so  simple, \n\n is it? Ünd ▂ 12 345 " * 40
    assert " ".join(alignment.cut(text, 50)) == text and len(alignment.cut(text, 50)) > 20
    aligner = alignment._aligner(*(open(f, "rb").read() for f in FILES))
    (whole,), parts = aligner.align([text]), list(aligner.align(alignment.cut(text, 50)))
    assert whole[1] == ";".join(p[1] for p in parts)
    assert whole[0] == tuple(np.sum([p[0] for p in parts], 0))
    assert whole[2].tolist() == np.concatenate([p[2] for p in parts]).tolist()


def test_no_rows(spark):
    assert results(spark, []) == [] and results(spark, [None]) == [(0, 0, 0, 0, 0, 0, "")]


def test_intervals_coalesce_until_a_start_reaches_every_end():
    starts, ends = np.array([0, 4, 6, 0, 2, 6]), np.array([4, 6, 9, 2, 6, 9])
    assert alignment.coalesce(starts, ends).tolist() == [0, 0, 1, 0, 0, 1]
    a, b = alignment.overlaps(starts[:3], ends[:3], starts[3:], ends[3:])
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2)]
