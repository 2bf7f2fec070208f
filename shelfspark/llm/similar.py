"""Near-duplicate texts: an exact Jaccard join on word shingles with several token orders.

Two texts whose shingle sets overlap enough must share a token among the first few of each set, in
whatever order all tokens of the corpus are ranked. The first order builds the candidates; every
candidate must then also share a token in the first few under each further order before its whole
sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.components import components
from shelfspark.llm.filters import key_bitmap, possible, spot
from shelfspark.llm.words import ASCII_LOWER, blocks, mix, per_batch, split
from shelfspark.session import stored

WIDTH = 5
PERCENT = 75
# Seeds of the token orders after the first.
FURTHER_ORDERS = (11, 23)
# Runs of up to this many texts sharing a token are paired in full at once; see candidate_rows.
SHORT_RUN = 8
# How many of a set's runs tell whether a pair was already given in an earlier run.
LEADING_RUNS = 8
# Passes that join the clear cases before all open pairs are compared.
EARLY_PASSES = 2
# At most this many shingles are ranked as common, and so come last in every order.
COMMON = 200_000
# 64-bit words of a parity map; see parity_map.
MAP_WORDS = 8
# Bits of the filter that holds the texts whose sets are compared.
NEEDED_BITS = 1 << 23
# Text is cut into blocks of this many bytes, whose words and letters take about 40 times that in memory.
BLOCK_BYTES = 1 << 19
_LAST_KEY = 2**63 - 1


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's distinct shingle codes in ascending order."""
    for row, data, offsets in blocks(column, BLOCK_BYTES):
        words = split(ASCII_LOWER[data], offsets)
        codes, at = words.windows(words.codes(), width, whole_short=True)
        cuts = np.searchsorted(at, words.first)
        for r in range(len(offsets) - 1):
            yield row + r, np.unique(codes[cuts[r]:cuts[r + 1]])


def set_code(shingles: np.ndarray) -> np.int64:
    """One 64-bit code for a whole set."""
    return mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0].astype(np.int64)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """A map of fixed size whose bits tell if an odd number of the set's shingles fall on them.

    A shingle that two sets share changes both maps alike. So the maps differ in no more bits than
    there are shingles in just one of the sets.
    """
    odd = np.bincount((shingles % np.uint64(64 * MAP_WORDS)).astype(np.int64), minlength=64 * MAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_map(shingles: np.ndarray) -> bytes:
    """A parity map with at least as many bits as the set has shingles, so that it tells large sets apart too."""
    bits = 64 * MAP_WORDS
    while bits < len(shingles):
        bits *= 2
    return np.packbits((np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """In how many bits two wide maps differ; the longer one is folded to the length of the shorter."""
    a, b = sorted((np.frombuffer(x, np.uint8) for x in (one, other)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def maps_allow_link(map_a: Column, size_a: Column, map_b: Column, size_b: Column, percent: int) -> Column:
    """Whether two sets can be similar enough, given in how many bits their parity maps differ."""
    differing = sum(F.bit_count(map_a[k].bitwiseXOR(map_b[k])) for k in range(MAP_WORDS))
    return (100 + percent) * (size_a + size_b - differing) >= 2 * percent * (size_a + size_b)


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many first tokens of a set must hold one of any set similar enough."""
    return size + (-percent * size // 100) + 1


def in_order(shingles: np.ndarray, common: np.ndarray, seed: int = 0) -> np.ndarray:
    """Tokens in a corpus-wide order: rare ones first, each class by a hash that depends on ``seed``."""
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    frequent = common[at] == shingles if len(common) else np.zeros(len(shingles), bool)
    rank = mix(shingles ^ np.uint64(seed)) if seed else shingles
    return shingles[np.lexsort((rank, frequent))]


def _common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """The most frequent shingles of all texts, from counts that tasks make over their distinct sets."""
    def counted(batch: pa.RecordBatch):
        seen, sets = set(), []
        for _, shingles in shingle_sets(batch.column("text"), width):
            code = set_code(shingles)
            if code not in seen:
                seen.add(code)
                sets.append(shingles)
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= 4
        yield pa.RecordBatch.from_arrays([pa.array(tokens[often].astype(np.int64)), pa.array(counts[often])],
                                         names=["token", "n"])

    rows = (texts.select("text").mapInArrow(per_batch(counted), "token bigint, n bigint").groupBy("token")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(COMMON).select("token").toPandas())
    return np.sort(rows["token"].to_numpy(np.int64).astype(np.uint64))


def _prefix_blobs(texts: DataFrame, common, width: int, percent: int, buckets: int) -> DataFrame:
    """First tokens of every distinct set, dealt by token: packed arrays, one row per task batch and bucket."""
    def packed(batch: pa.RecordBatch):
        seen, tokens, codes, sizes = set(), [], [], []
        for _, shingles in shingle_sets(batch.column("text"), width):
            code = set_code(shingles)
            if len(shingles) and code not in seen:
                seen.add(code)
                first = in_order(shingles, common.value)[:prefix_length(len(shingles), percent)]
                tokens.append(first)
                codes.append(np.full(len(first), code))
                sizes.append(np.full(len(first), len(shingles), np.int32))
        if not tokens:
            return
        columns = [np.concatenate(x) for x in (tokens, codes, sizes)]
        scrambled = mix(columns[0])
        bucket = (scrambled % np.uint64(buckets)).astype(np.int32)
        columns[0] = (scrambled >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        found, begin = np.unique(bucket[order], return_index=True)
        parts = [[c[order[a:b]].tobytes() for a, b in zip(begin, [*begin[1:], len(order)])] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(p, pa.binary()) for p in parts)],
                                         names=["bucket", "token", "code", "size"])

    return texts.select("text").mapInArrow(
        per_batch(packed), "bucket int, token binary, code binary, size binary")


def tokens_needed(size_a: Column, size_b: Column, percent: int) -> Column:
    """How many first tokens two similar sets of these sizes share at least.

    Of the set whose first tokens end earlier in the order, every first token that the other set
    has is among the other's first tokens too. So the overlap is at most the shared first tokens
    plus that set's remaining ones.
    """
    overlap = F.ceil(percent * (size_a + size_b) / (100 + percent))
    rest = lambda size: F.ceil(percent * size / F.lit(100)) - 1
    return F.greatest(F.lit(1), overlap - F.greatest(rest(size_a), rest(size_b)))


def candidate_rows(blobs: DataFrame, percent: int) -> DataFrame:
    """Texts that share a first token.

    A run is all sets with one token in front. Every two sets of a short run whose sizes allow a
    link give a pair (``a``, ``b``, their sizes, ``shared`` tokens). Of a long run only the members
    are listed (``run``, ``a``, ``size``), from which :func:`similar_sets` makes the pairs that are
    still open.
    """
    schema = "a bigint, size int, b bigint, size_b int, shared int, run bigint"

    def runs(table: pa.Table) -> pa.Table:
        kinds = (("token", np.uint32), ("code", np.int64), ("size", np.int32))
        token, code, size = (np.concatenate([np.frombuffer(x.as_py(), t) for x in table.column(c)]) for c, t in kinds)
        order = np.lexsort((code, token))
        token, code, size = token[order], code[order], size[order]
        new = np.concatenate(([True], (token[1:] != token[:-1]) | (code[1:] != code[:-1])))
        token, code, size = token[new], code[new], size[new].astype(np.int64)
        begin = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        length = np.diff(np.append(begin, len(token)))
        start, of = np.repeat(begin, length), np.repeat(length, length)
        at = np.arange(len(token))
        right = [at[(at - start >= step) & (of <= SHORT_RUN)] for step in range(1, SHORT_RUN)]
        left = np.concatenate([r - step for step, r in enumerate(right, 1)])
        right = np.concatenate(right)
        fits = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
        pairs = np.column_stack((code[left], size[left], code[right], size[right]))[fits]
        if len(pairs):
            pairs, shared = np.unique(pairs, axis=0, return_counts=True)
        else:
            shared = np.zeros(0, np.int64)
        long = np.flatnonzero(of > SHORT_RUN)
        run = (np.int64(table.column("bucket")[0].as_py()) << 32) | token[long].astype(np.int64)
        paired = pa.table({"a": pairs[:, 0], "size": pairs[:, 1].astype(np.int32), "b": pairs[:, 2],
                           "size_b": pairs[:, 3].astype(np.int32), "shared": shared.astype(np.int32),
                           "run": pa.nulls(len(pairs), pa.int64())})
        empty = {c: pa.nulls(len(long), t) for c, t in (("b", pa.int64()), ("size_b", pa.int32()), ("shared", pa.int32()))}
        return pa.concat_tables([paired, pa.table({"a": code[long], "size": size[long].astype(np.int32), **empty, "run": run})])

    return blobs.groupBy("bucket").applyInArrow(runs, schema)


def _near(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """The pairs whose wide parity maps allow a link. A map takes an eighth of a byte or two per shingle, a set eight."""
    of = lambda side: reps.select(F.col("code").alias(side), F.col("n").alias(f"n_{side}"), F.col("wide").alias(f"wide_{side}"))

    def allowed(batch: pa.RecordBatch):
        total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        differing = np.array([differing_bits(a.as_buffer(), b.as_buffer()) for a, b in zip(batch.column("wide_a"), batch.column("wide_b"))])
        yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * (total - differing) >= 2 * percent * total))

    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(per_batch(allowed), "a bigint, b bigint")


def _verified(pairs: DataFrame, texts: DataFrame, reps: DataFrame, common, width: int, percent: int) -> DataFrame:
    """The pairs of sets that are similar enough.

    Only texts that stand for a set in some pair send their shingles; a bitmap of fixed size, made
    from hashes of their keys, drops most others before the shuffle, and the join drops the rest.
    The pairs form half a grid of blocks by both codes, so a set with many partners is sent once to
    each block that its side of the grid meets, not once per partner. The grid grows with the
    shingles to compare.
    """
    of = lambda side: reps.select(F.col("code").alias(side), F.col("doc").alias(f"doc_{side}"), F.col("n").alias(f"n_{side}"))
    known = pairs.join(of("a"), "a").join(of("b"), "b")
    nodes = stored(known.select(F.col("a").alias("code"), F.col("doc_a").alias("doc"), F.col("n_a").alias("n"))
                   .unionAll(known.select("b", "doc_b", "n_b")).distinct())
    side = 8 + (nodes.agg(F.sum("n")).first()[0] or 0) // 10_000_000
    spots = [F.pmod(F.xxhash64(code), F.lit(side)) for code in ("a", "b")]
    placed = pairs.withColumn("block", F.least(*spots) * side + F.greatest(*spots))
    cell = F.col("block").alias("cell")
    wanted = (placed.select(cell, F.col("a").alias("code")).unionAll(placed.select(cell, "b")).distinct()
              .join(nodes.select("code", "doc"), "code"))

    sent = texts.sparkSession.sparkContext.broadcast(key_bitmap(nodes, "doc", NEEDED_BITS))

    def shingled(batch: pa.RecordBatch):
        batch = possible(batch, sent.value)
        if batch.num_rows:
            sets = [s for _, s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([set_code(s) for s in sets]), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["doc", "code", "shingles"])

    def compared(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        whole = {c.as_py(): np.frombuffer(s.as_buffer(), np.uint64) for c, s in zip(sets.column("code"), sets.column("shingles"))}
        first = [{c: frozenset(in_order(s, common.value, seed)[:prefix_length(len(s), percent)].tolist())
                  for c, s in whole.items()} for seed in FURTHER_ORDERS]
        links = []
        for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist()):
            if a in whole and b in whole and not any(f[a].isdisjoint(f[b]) for f in first):
                both = len(np.intersect1d(whole[a], whole[b], True))
                if 100 * both >= percent * (len(whole[a]) + len(whole[b]) - both):
                    links.append((a, b))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    sets = (texts.withColumn("spot", spot("doc", NEEDED_BITS)).mapInArrow(per_batch(shingled), "doc bigint, code bigint, shingles binary")
            .join(wanted, ["code", "doc"]).select("cell", "code", "shingles"))
    return placed.groupBy("block").cogroup(sets.groupBy("cell")).applyInArrow(compared, "a bigint, b bigint")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH,
                  percent: int = PERCENT) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns per row ``key``, ``n_shingles`` (size of its set) and ``component``: the smallest key
    that can be reached over links. ASCII letters are compared in lower case. A text of fewer words
    has one shingle of all its words; a null or blank text has none and is linked with nothing. Rows
    with null keys count, but do not name a component unless all its keys are null. Equal rows share
    a component. Other columns are not read.

    Texts with equal sets are compared once, and pairs that other links already join are not
    compared at all. So a large group of near copies costs few comparisons, and no link between
    different groups is lost. Sets and shingles are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_LAST_KEY)).alias("doc"), F.col(text).alias("text"))

    def coded(batch: pa.RecordBatch):
        codes, sizes, maps, wide = zip(*((set_code(s), len(s), parity_map(s), wide_map(s)) for _, s in shingle_sets(batch.column("text"), width)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(codes), pa.array(sizes), pa.array(maps, pa.list_(pa.int64())), pa.array(wide, pa.binary())],
            names=["doc", "code", "n_shingles", "map", "wide"])

    sets = stored(texts.mapInArrow(per_batch(coded), "doc bigint, code bigint, n_shingles bigint, map array<bigint>, wide binary"))
    reps = stored(sets.filter("n_shingles > 0").groupBy("code").agg(
        F.min("doc").alias("doc"), F.first("n_shingles").alias("n"), F.first("map").alias("map"), F.first("wide").alias("wide")))
    links = similar_sets(texts, reps, width, percent)
    roots = components(links).select(F.col("node").alias("code"), "root")
    named = (reps.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code")).select("code", "root", "doc"))
    least = named.groupBy("root").agg(F.min("doc").alias("least"))
    named = named.join(least, "root").select(F.col("code").alias("_code"), "least")
    public = lambda c: F.nullif(c, F.lit(_LAST_KEY))
    return (sets.join(named, (F.col("code") == F.col("_code")) & (F.col("n_shingles") > 0), "left")
            .select(public(F.col("doc")).alias(key), "n_shingles",
                    public(F.coalesce("least", "doc")).alias("component")))


def _apart(members: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a long run, lie in different components and may be similar.

    Sets that share one first token mostly share dozens. Each member brings the first few runs of
    its set, and a pair is given only in the lowest run that both name there; a pair without such
    a run is given in every run that it shares. Parity maps rule out most pairs that are not
    similar, so variants of one text that lie far apart do not all meet. ``shared`` is set high
    enough for any pair, since runs are not counted here.
    """
    members = stored(members)
    leads = members.groupBy("a").agg(F.slice(F.array_sort(F.collect_list("run")), 1, LEADING_RUNS).alias("lead"))
    leads = leads.join(reps.select(F.col("code").alias("a"), "map"), "a")
    members = members.join(leads, "a").select(
        "run", "root_a", "a", "size", F.filter("lead", lambda run: run < F.col("run")).alias("before"), "map")
    # Both sides keep their column names, so that Spark shuffles the members once for both.
    one, other = (lambda c: F.col(f"one.{c}")), (lambda c: F.col(f"other.{c}"))
    return (members.alias("one").join(members.alias("other"), one("run") == other("run"))
            .filter((one("a") < other("a")) & (one("root_a") != other("root_a")))
            .filter(100 * F.least(one("size"), other("size")) >= percent * F.greatest(one("size"), other("size")))
            .filter(maps_allow_link(one("map"), one("size"), other("map"), other("size"), percent))
            .filter(~F.arrays_overlap(one("before"), other("before")))
            .select(one("a").alias("a"), other("a").alias("b"), one("size").alias("size"), other("size").alias("size_b"),
                    one("size").cast("bigint").alias("shared")))


def _with_central(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each member of a long run with the central sets there, where these lie in another component.

    The least changed variant of a text has the most first tokens in common with others, so it lies
    in the most long runs (``weight``), and most variants are similar to it. Only sets of about one
    size can be linked, so each run is looked at in overlapping bands of sizes. A band has two central
    sets: the one of highest weight, and the best outside its component.
    """
    step = math.log(100 / min(percent, 99))
    band = F.floor(F.log(F.col("size")) / step)
    banded = members.withColumn("band", F.explode(F.array(band, band + 1)))
    best = F.max(F.struct("weight", "a", "size", F.col("root_a").alias("root")))
    first = banded.groupBy("run", "band").agg(best.alias("first"))
    banded = banded.join(first, ["run", "band"])
    second = banded.filter("root_a <> first.root").groupBy("run", "band").agg(best.alias("second"))
    pairs = (banded.join(second, ["run", "band"]).withColumn("other", F.explode(F.array("first", "second")))
             .filter("root_a <> other.root"))
    return pairs.select(*(F.when(F.col("a") < F.col("other.a"), x).otherwise(y).alias(n) for x, y, n in (
        (F.col("a"), F.col("other.a"), "a"), (F.col("other.a"), F.col("a"), "b"),
        (F.col("size"), F.col("other.size"), "size"), (F.col("other.size"), F.col("size"), "size_b"))))


def similar_sets(texts: DataFrame, reps: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between set codes that join all similar sets.

    The early passes compare each set only with the one of another component that it meets most
    often; in a long run, just the central sets are partners. This joins large groups with few
    comparisons. The last pass takes every pair that is still apart and shares as many first tokens
    as similar sets must.
    """
    context = texts.sparkSession.sparkContext
    common = context.broadcast(_common_shingles(texts, width))
    total = reps.agg(F.sum("n")).first()[0] or 0
    buckets = 16 + total * (100 - percent) // 100 // 1_000_000
    found = stored(candidate_rows(_prefix_blobs(texts, common, width, percent, buckets), percent))
    pair = ["a", "b", "size", "size_b"]
    short = stored(found.filter("b is not null").groupBy(*pair).agg(F.sum("shared").alias("shared")))
    long = found.filter("run is not null").select("run", "a", "size")
    long = stored(long.join(long.groupBy("a").agg(F.count(F.lit(1)).alias("weight")), "a"))
    links = compared = short.select("a", "b").limit(0)
    roots = short.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)

    for last in (*(False,) * EARLY_PASSES, True):
        def rooted(rows: DataFrame, side: str, roots: DataFrame = roots) -> DataFrame:
            known = roots.select(F.col("node").alias(side), F.col("root").alias("_root"))
            return rows.join(known, side, "left").withColumn(f"root_{side}", F.coalesce("_root", side)).drop("_root")

        members = rooted(long, "a").select("run", "root_a", "a", "size", "weight")
        close = rooted(rooted(short, "a"), "b").filter("root_a <> root_b").select(*pair, "shared")
        enough = F.col("shared") >= tokens_needed(F.col("size"), F.col("size_b"), percent)
        if last:
            ends = members.groupBy("run").agg(F.min("root_a").alias("low"), F.max("root_a").alias("high")).filter("low < high")
            across = _apart(members.drop("weight").join(ends.select("run"), "run"), reps, percent)
            pairs = close.unionAll(across.select(*pair, "shared")).groupBy(*pair).agg(F.sum("shared").alias("shared")).filter(enough)
        else:
            # A pair with a central set is met only in some of the runs that it shares, so its tokens are not counted.
            met = close.filter(enough).unionAll(_with_central(members, percent).withColumn("shared", F.lit(1).cast("bigint")))
            pairs = met.groupBy(*pair).agg(F.sum("shared").alias("shared"))
        pairs = (pairs.filter(100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b"))
                 .join(compared, ["a", "b"], "left_anti").select("a", "b", "shared"))
        if not last:
            sides = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
            pairs = sides.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
        pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        compared = compared.unionAll(pairs)
        pairs = stored(_near(pairs, reps, percent))
        if not pairs.isEmpty():
            links = links.unionAll(stored(_verified(pairs, texts, reps, common, width, percent)))
            roots = components(links) if not last else roots
    return links


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"))
