"""Remove passages that occurred earlier in the corpus, found by longest previous factors.

The longest previous factor of a position is the longest string that starts there and also starts
earlier. It comes from the suffix order: of all earlier positions, the nearest ones before and
after in that order share the most. A suffix order of a whole corpus fits no machine, so positions
are first dealt by an anchor that equal passages have in common, and each part is ordered alone.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.filters import key_bitmap, possible, split_by_keys, spot
from shelfspark.llm.words import _BYTE_CODES, _PLACE, blocks, mix, per_batch
from shelfspark.session import stored

MIN_BYTES = 100
# Bytes of an anchor; a passage of MIN_BYTES holds MIN_BYTES - ANCHOR + 1 candidates for one.
ANCHOR = 32
# Bits of the filter that holds the anchors found more than once.
FILTER_BITS = 27
# Bits of the filter that holds the texts with something to cut.
MARKED_BITS = 1 << 23
# Bytes of text per part of either pass; there are at least LEAST_PARTS.
PART_BYTES, LEAST_PARTS = 1 << 23, 64
# Stretches that a task remembers at a time, to send equal ones once.
REMEMBERED = 1 << 17
# Anchors are looked for in blocks of this many bytes, which take about 65 times that in memory.
BLOCK_BYTES = 1 << 19
# Strings that are ordered at a time.
ORDERED = 100_000
_FIRST_KEY, _LAST_KEY = -2**63, 2**63 - 1


def packed(data: bytes) -> bytes:
    """Text as it is sent between tasks."""
    return pa.Codec("zstd", 1).compress(data, asbytes=True)


def unpacked(data: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(data, size, asbytes=True)


def earlier_and_lower(values: np.ndarray) -> np.ndarray:
    """For each index the nearest one before it with a smaller value, or -1."""
    before = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(before >= 0)
    while len(open_):
        open_ = open_[values[before[open_]] > values[open_]]
        before[open_] = before[before[open_]]
        open_ = open_[before[open_] >= 0]
    return before


def longest_previous_factors(strings: np.ndarray) -> np.ndarray:
    """How many first bytes each row shares at most with a row above it.

    ``strings`` holds one position's next bytes per row, in corpus order, all equally long.
    """
    n, depth = strings.shape
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{depth}").ravel(), kind="stable")
    previous = earlier_and_lower(order)
    following = n - 1 - earlier_and_lower(order[::-1])[::-1]
    best = np.zeros(n, np.int64)
    for near, known in ((previous, previous >= 0), (following, following < n)):
        at = np.flatnonzero(known)
        for some in np.array_split(at, 1 + len(at) // 100_000):
            differs = strings[order[some]] != strings[order[near[some]]]
            shared = np.where(differs.any(1), differs.argmax(1), depth)
            best[order[some]] = np.maximum(best[order[some]], shared)
    return best


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every ``length``-byte string inside a row: its lowest-hashed part.

    Returns per run of neighbouring strings with the same anchor: the anchor's hash, the first
    string's start and the number of strings. Equal strings have equal anchors.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty.astype(np.uint64), empty, empty
    codes = _BYTE_CODES[data]
    size = 1
    while size < ANCHOR:
        codes = codes[:-size] * _PLACE[size] + codes[size:]
        size *= 2
    codes = mix(codes)
    places = np.uint64((1 << 28) - 1)
    lowest = (codes & ~places) | np.arange(len(codes), dtype=np.uint64)
    span, wide = length - ANCHOR + 1, 1
    while wide * 2 <= span:
        lowest = np.minimum(lowest[:-wide], lowest[wide:])
        wide *= 2
    if span > wide:
        lowest = np.minimum(lowest[:wide - span], lowest[span - wide:])
    at = (lowest & places).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int64)
    rows = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(inside, offsets[rows], 1)
    np.add.at(inside, np.minimum(offsets[rows + 1] - length + 1, len(at)), -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    at = at[starts]
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (np.diff(starts) != 1)))) if len(at) else empty
    return codes[at[new]], starts[new], np.diff(np.append(new, len(at)))


def anchors_by_block(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The same as :func:`anchors`, for some rows at a time."""
    found, row = [], 0
    while row < len(offsets) - 1:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        hashes, start, count = anchors(data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row], length)
        found.append((hashes, start + offsets[row], count))
        row = to
    return tuple(np.concatenate(x) for x in zip(*found))


def _distinct(batch: pa.RecordBatch, firsts: np.ndarray) -> pa.RecordBatch:
    """The first row of each text in a batch, by key, without rows that are known to be later copies."""
    batch = possible(batch, firsts)
    if not batch.num_rows:
        return batch
    order = np.lexsort((batch.column("doc").to_numpy(), batch.column("code").to_numpy()))
    codes = batch.column("code").to_numpy()[order]
    return batch.take(pa.array(order[np.concatenate(([True], codes[1:] != codes[:-1]))]))


def _repeated_anchors(texts: DataFrame, firsts, length: int, parts: int) -> np.ndarray:
    """A bitmap of fixed size with the hashes of all anchors that occur more than once."""
    share = (1 << FILTER_BITS) // parts
    # A part is named by the first bits of its hashes; the next 32 tell them apart there.
    named = parts.bit_length() - 1

    def found(batch: pa.RecordBatch):
        batch = _distinct(batch, firsts.value)
        if not batch.num_rows:
            return
        codes = batch.column("code").to_numpy()
        hashes, texts = [], []
        for row, data, offsets in blocks(batch.column("text")):
            anchor, start, _ = anchors_by_block(data, offsets, length)
            hashes.append(anchor)
            of = np.searchsorted(offsets, start, "right") - 1
            texts.append(codes[row + of].astype(np.uint32) ^ (start - offsets[of]).astype(np.uint32))
        hashes, texts = np.concatenate(hashes), np.concatenate(texts)
        part = (hashes >> np.uint64(64 - FILTER_BITS)) // np.uint64(share)
        hashes = (hashes << np.uint64(named) >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(part, kind="stable")
        names, begin = np.unique(part[order], return_index=True)
        cuts = list(zip(begin, [*begin[1:], len(order)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.astype(np.int32)), *(pa.array([x[order[a:b]].tobytes() for a, b in cuts], pa.binary()) for x in (hashes, texts))],
            names=["part", "hashes", "texts"])

    def repeated(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        hashes, texts = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table.column(c)])
                         for c, t in (("hashes", np.uint32), ("texts", np.uint32)))
        order = np.lexsort((texts, hashes))
        hashes, texts = hashes[order], texts[order]
        again = hashes[1:][(hashes[1:] == hashes[:-1]) & (texts[1:] != texts[:-1])]
        bits = np.zeros(share, np.uint8)
        bits[again >> np.uint32(32 + named - FILTER_BITS)] = 1
        return pa.table({"part": pa.array([part], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    rows = (texts.mapInArrow(per_batch(found), "part int, hashes binary, texts binary")
            .repartition(parts, "part").groupBy("part").applyInArrow(repeated, "part int, bits binary"))
    for part, bits in rows.collect():
        bitmap[part * share // 8:][:share // 8] = np.frombuffer(bits, np.uint8)
    return bitmap


def _seen_earlier(seen: dict[bytes, tuple[int, int, int]], text: bytes, place: tuple[int, int, int]) -> int | None:
    """The document of an equal stretch before ``place`` (doc, code, start); null if none is known.

    ``seen`` keeps the earliest place of each stretch. One in the same text counts as before all documents.
    """
    known = seen.get(text)
    if known and known < place:
        if known[0] < place[0]:
            return known[0]
        return _FIRST_KEY if known[1] == place[1] else None
    if len(seen) >= REMEMBERED:
        seen.clear()
    seen[text] = place
    return None


def _matched(table: pa.Table, length: int) -> pa.Table:
    """The byte ranges of one part's texts that are covered by strings which start earlier."""
    gone = np.frombuffer(b"".join(x.as_py() for x in table.column("gone")), np.int64).reshape(-1, 4)
    rows = zip(*(np.frombuffer(b"".join(x.as_py() for x in table.column(c)), t).tolist()
                 for c, t in (("anchor", np.uint32), ("doc", np.int64), ("code", np.int64), ("start", np.uint32), ("count", np.uint16))))
    counts = (np.frombuffer(x.as_py(), np.uint16) for x in table.column("count"))
    blob = b"".join(unpacked(x.as_py(), int(n.sum()) + len(n) * (length - 1)) for x, n in zip(table.column("bytes"), counts))
    stretches, at = [], 0
    for anchor, doc, code, start, count in rows:
        to = at + count + length - 1
        stretches.append((anchor, doc, code, start, blob[at:to]))
        at = to
    stretches.sort()
    spans: list[tuple[int, int, int]] = []
    open_: list[tuple[int, int, bytes]] = []

    def order_open() -> None:
        """Find the previous factors of all strings in the stretches gathered so far."""
        if not open_:
            return
        data = np.frombuffer(b"".join(x[2] for x in open_), np.uint8)
        counts = np.array([len(x[2]) - length + 1 for x in open_])
        begin = np.cumsum(counts + length - 1) - (counts + length - 1)
        of = np.repeat(np.arange(len(open_)), counts)
        inner = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings = np.lib.stride_tricks.sliding_window_view(data, length)[begin[of] + inner]
        hit = np.flatnonzero(longest_previous_factors(strings) >= length)
        for run in np.split(hit, np.flatnonzero((np.diff(hit) != 1) | (np.diff(of[hit]) != 0)) + 1):
            if len(run):
                code, start, _ = open_[of[run[0]]]
                spans.append((code, start + int(inner[run[0]]), start + int(inner[run[-1]]) + length))
        open_.clear()

    waiting = 0
    for _, group in groupby(stretches, key=lambda x: x[0]):
        first: dict[bytes, tuple[int, int]] = {}
        for _, _, code, start, text in group:
            if text not in first:
                first[text] = (code, start)
            elif first[text] != (code, start):
                spans.append((code, start, start + len(text)))
        if len(first) > 1:
            if waiting > ORDERED:
                order_open()
                waiting = 0
            open_ += [(*place, text) for text, place in first.items()]
            waiting += sum(len(text) - length + 1 for text in first)
    order_open()
    found = np.array([(*x, _FIRST_KEY) for x in spans], np.int64).reshape(-1, 4)
    return pa.table(dict(zip(("code", "start", "end", "behind"), np.concatenate((gone, found)).T.copy())))


def repeated_ranges(texts: DataFrame, first: DataFrame, firsts, length: int = MIN_BYTES) -> DataFrame:
    """Byte ranges (``code``, ``start``, ``end``) of distinct texts that repeat document ``behind``.

    A range counts only if ``behind`` comes before the first document with that text.

    ``texts`` has ``doc`` (the order of texts), ``code`` (equal for equal texts) and ``text``; ``first`` has
    the first ``doc`` of each code and its ``bytes``, and ``firsts`` is a broadcast bitmap of these. Later copies of whole texts are left out, as
    far as a bitmap of fixed size tells them; the number of parts follows the bytes of the others. Two
    passes run over them: the first finds anchors that occur more than once, the second sends the
    bytes around those anchors to the part that orders them. Of equal stretches a task sends only
    those that come before all it has met, so a very common passage does not fill a part. Anchors are filtered by a bitmap of
    fixed size; if it fills up, more bytes are sent, and the result stays the same.
    """
    context = texts.sparkSession.sparkContext
    texts = texts.withColumn("spot", spot("doc", 1 << FILTER_BITS))
    parts = LEAST_PARTS
    total = first.agg(F.sum("bytes")).first()[0] or 0
    while parts * PART_BYTES < total:
        parts *= 2
    sent = context.broadcast(_repeated_anchors(texts, firsts, length, parts))

    def around(batches):
        seen: dict[bytes, tuple[int, int, int]] = {}
        for batch in batches:
            batch = _distinct(batch, firsts.value)
            if batch.num_rows:
                yield from sent_of(batch, seen)

    def sent_of(batch: pa.RecordBatch, seen: dict):
        docs, codes = batch.column("doc").to_numpy(), batch.column("code").to_numpy()
        for row, data, offsets in blocks(batch.column("text")):
            anchor, start, count = anchors_by_block(data, offsets, length)
            spot = (anchor >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            some = np.flatnonzero(sent.value[spot >> 3] >> (spot & 7).astype(np.uint8) & 1)
            text = data.tobytes()
            of = np.searchsorted(offsets, start, "right") - 1
            inner = start - offsets[of]
            kept, stretches, gone = [], {}, []
            for i, at, size, *place in zip(*(x.tolist() for x in (some, start[some], count[some] + length - 1, docs[row + of[some]],
                                                                 codes[row + of[some]], inner[some]))):
                stretch = text[at:at + size]
                behind = _seen_earlier(seen, stretch, tuple(place))
                if behind is None:
                    kept.append(i)
                    stretches[i] = stretch
                else:
                    gone.append((place[1], place[2], place[2] + size, behind))
            some = np.array(kept, np.int64)
            part = (mix(anchor[some]) % np.uint64(parts)).astype(np.int32)
            some = some[np.argsort(part, kind="stable")]
            names, begin = np.unique(np.sort(part), return_index=True)
            columns = (anchor.astype(np.uint32), docs[row + of], codes[row + of], inner.astype(np.uint32), count.astype(np.uint16))
            cuts = [some[a:b] for a, b in zip(begin, [*begin[1:], len(some)])]
            # Ranges already known may pass through any part; the block's first text picks one.
            if gone:
                names = np.append(names, np.int32(int(codes[row]) % parts))
                cuts.append(some[:0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()), *(pa.array([c[x].tobytes() for x in cuts], pa.binary()) for c in columns),
                 pa.array([packed(b"".join(stretches[i] for i in x.tolist())) for x in cuts], pa.binary()),
                 pa.array([b""] * (len(cuts) - bool(gone)) + [np.array(gone, np.int64).tobytes()] * bool(gone), pa.binary())],
                names=["part", "anchor", "doc", "code", "start", "count", "bytes", "gone"])

    return (texts.mapInArrow(around, "part int, anchor binary, doc binary, code binary, start binary, count binary, bytes binary, gone binary")
            .repartition(parts, "part").groupBy("part").applyInArrow(lambda table: _matched(table, length), "code bigint, start bigint, end bigint, behind bigint"))


def without_repeats(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
                    length: int = MIN_BYTES) -> DataFrame:
    """Cut from every text the bytes of ``length``-byte strings that also start earlier.

    Earlier means in a row with a smaller key, or further ahead in the same text; a null key comes
    last. Strings are judged on the input, may overlap, and never reach across texts. Returns the
    ``keep`` columns as struct ``row`` (so no name clashes), ``n_bytes``, ``n_removed``, ``n_spans``
    (ranges cut) and ``kept`` (binary: the remaining bytes joined). A later copy of a whole text of
    ``length`` bytes or more is cut entirely. Rows that repeat key and text count as one document.
    A null text is empty. Texts are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_LAST_KEY)).alias("doc"),
                        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("code"), F.col(text).alias("text"))
    first = stored(texts.groupBy("code").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"),
                                             F.max(F.octet_length("text")).alias("bytes")))
    firsts = docs.sparkSession.sparkContext.broadcast(key_bitmap(first, "first", 1 << FILTER_BITS))
    ranges = (repeated_ranges(texts, first, firsts, length).groupBy("code", "start", "end").agg(F.min("behind").alias("behind"))
              .groupBy("code").agg(F.collect_list(F.struct("start", "end", "behind")).alias("ranges")))
    copied = first.filter("n > 1").select("code", "first")
    marks = stored(ranges.join(copied, "code", "full").withColumn(
        "ranges", F.filter("ranges", lambda r: F.col("first").isNull() | (r["behind"] == _FIRST_KEY) | (r["behind"] < F.col("first")))))

    def sent(batch: pa.RecordBatch):
        """Texts made small for the shuffle. Of a later copy, which is cut entirely, only the size is needed."""
        at = batch.column("spot").to_numpy()
        maybe_first = firsts.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
        texts = [x.as_py() or b"" for x in batch.column("text")]
        small = [packed(x) if here or len(x) < length else None for x, here in zip(texts, maybe_first)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("row", "doc", "code")), pa.array(small, pa.binary()), pa.array([len(x) for x in texts], pa.int64())],
            names=["row", "doc", "code", "text", "size"])

    def cut(batch: pa.RecordBatch):
        out = []
        for text, size, ranges, copy in zip(*(batch.column(c) for c in ("text", "size", "ranges", "copy"))):
            text, size, ranges = text.as_py(), size.as_py(), ranges.as_py()
            if copy.as_py() and size >= length:
                out.append((size, size, 1, b""))
                continue
            text = (text or b"") if size is None else unpacked(text, size)
            if not ranges:
                out.append((len(text), 0, 0, text))
                continue
            whole, gone = np.frombuffer(text, np.uint8), np.zeros(len(text) + 1, np.int64)
            for r in ranges:
                gone[r["start"]] += 1
                gone[r["end"]] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            begins = gone & ~np.concatenate(([False], gone[:-1]))
            out.append((len(text), int(gone.sum()), int(begins.sum()), whole[~gone].tobytes()))
        columns = list(zip(*out))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(text).cast("binary").alias("text"),
                       F.coalesce(F.col(key).cast("bigint"), F.lit(_LAST_KEY)).alias("doc"),
                       F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("code"))
    # Most texts repeat nothing. They are told apart first, so that they are not shuffled.
    touched, others = split_by_keys(rows, marks, "code", MARKED_BITS)
    kind = rows.schema["row"].dataType.simpleString()
    touched = touched.withColumn("spot", spot("doc", 1 << FILTER_BITS)).mapInArrow(
        per_batch(sent), f"row {kind}, doc bigint, code bigint, text binary, size bigint")
    joined = touched.join(marks, "code", "left").select(
        "row", "text", "size", "ranges", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)).alias("copy"))
    joined = joined.unionByName(others.select("row", "text", F.lit(None).cast("bigint").alias("size"),
                                              F.lit(None).cast(joined.schema["ranges"].dataType).alias("ranges"), F.lit(False).alias("copy")))
    return joined.mapInArrow(per_batch(cut), f"row {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated passages are cut: sizes and a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeats(docs, ["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
