"""The text preparation operators on small tables, against plain re-computations."""

from __future__ import annotations

import hashlib
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import main_text, mixing, packing, quality, repeats, sharding, similar, top_vectors, toxicity, url_templates
from shelfspark.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, row string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(400))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, shared passages, blanks, nulls, repeated rows; two clashing column names."""
    passage = "the quick brown fox jumps over the lazy dog while " * 3
    texts = [LONG, LONG, LONG.replace("w7 ", "x7 "), LONG.upper(), LONG[:700], "a b", "A b", "", None, " \n\t ", "ünï cödé x",
             "start one " + passage + "end one", passage + "other end", passage * 4, "line\nline\n\nline", "a a a a a a a a"]
    rows = [(i, t, ("en", "de", None)[i % 3], (None, "s1", "s2")[i % 3], "r", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[0], (None, LONG, None, None, None, None), (None, None, None, None, None, None)], SCHEMA)


def test_quality_counts_match_a_plain_count(docs):
    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    got = quality.quality_verdicts(docs).select("doc_id", *quality.COUNTS[:5]).collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, *plain(r.text)) for r in docs.collect())


def test_quality_ranges_reject_the_odd_text_of_a_uniform_source(spark):
    plain = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(80)), "en", "s") for i in range(250)]
    junk = [(999, " ".join(f"{k}#####$$$$$" for k in range(80)), "en", "s")]
    rows = quality.quality_verdicts(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == {999}
    assert not any(r.base_failed for r in rows)


def jaccard_groups(rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.setdefault(frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else None, []).append(i)
    full = [s for s in sets if s]
    group = {s: s for s in full}

    def top(s):
        while group[s] is not s:
            s = group[s]
        return s

    for n, a in enumerate(full):
        for b in full[:n]:
            if 100 * len(a & b) >= 75 * len(a | b):
                group[top(a)] = top(b)
    members = defaultdict(list)
    for s in full:
        members[top(s)] += [i for i in sets[s] if i is not None]
    result = Counter((i, 0, i) for i in sets.get(None, []))
    for s in full:
        result.update((i, len(s), min(members[top(s)], default=None)) for i in sets[s])
    return result


def test_parity_maps_rule_out_distant_sets_only(spark):
    random = np.random.default_rng(5)
    rows, linked = [], []
    for size, changed in [(n, int(n * share)) for n in (1, 8, 150, 2000) for share in (0, 0.1, 0.14, 0.16, 0.3, 1)]:
        a = np.unique(random.integers(0, 2**63, size, dtype=np.uint64))
        b = np.unique(np.concatenate((a[changed:], random.integers(0, 2**63, changed, dtype=np.uint64))))
        both = len(np.intersect1d(a, b))
        linked.append(100 * both >= 75 * (len(a) + len(b) - both))
        rows.append((len(rows), similar.parity_map(a).tolist(), len(a), similar.parity_map(b).tolist(), len(b)))
    table = spark.createDataFrame(rows, "i int, a array<bigint>, n int, b array<bigint>, m int")
    allowed = table.select("i", similar.maps_allow_link(*(F.col(c) for c in ("a", "n", "b", "m")), 75)).collect()
    allowed = [x for _, x in sorted(allowed)]
    assert all(kept for kept, link in zip(allowed, linked) if link)
    assert not allowed[16] and not allowed[17]


def test_similar_texts_match_comparing_all_pairs(docs):
    want = jaccard_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert Counter(map(tuple, similar.similar_texts(docs).collect())) == want


def test_near_copies_in_a_large_group_lose_no_link(spark):
    random = np.random.default_rng(1)
    base = [f"b{k}" for k in range(60)]
    rows = []
    for i in range(120):
        words = list(base)
        for k in random.choice(60, i % 4, replace=False):
            words[k] = f"n{i}_{k}"
        rows.append((i, " ".join(words)))
    got = similar.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == jaccard_groups(rows)


def test_variants_of_one_text_are_joined_by_few_comparisons(spark, monkeypatch):
    # Made-up words: each variant changes three words elsewhere, so all are similar to the base but hardly to each other.
    random, n = np.random.default_rng(5), 200
    base = [f"w{i}" for i in range(200)]
    rows = [(n, " ".join(base))]
    for i in range(n):
        words = list(base)
        for at in random.choice(range(10, 190, 6), 3, replace=False):
            words[at] = f"own{i}"
        rows.append((i, " ".join(words)))
    compared, near = [], similar._near
    monkeypatch.setattr(similar, "_near", lambda pairs, *rest: compared.append(pairs.count()) or near(pairs, *rest))
    got = similar.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component for r in got} == {0}
    assert sum(compared) < 5 * n


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(2).permutation(500).tolist()
    links = [(a, b) for a, b in zip(order, order[1:])] + [(900, 901), (901, 900), (950, 950)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 500)}, 901: 900}


def cut_plainly(rows, length=100):
    seen, result, known = set(), Counter(), {}
    for i, text in sorted((float("inf") if i is None else i, (t or "").encode()) for i, t in rows):
        if (i, text) not in known:
            gone = bytearray(len(text))
            for k in range(len(text) - length + 1):
                if text[k:k + length] in seen:
                    gone[k:k + length] = b"\1" * length
                seen.add(text[k:k + length])
            kept = bytes(b for b, g in zip(text, gone) if not g)
            known[i, text] = (None if i == float("inf") else i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
        result[known[i, text]] += 1
    return result


def test_repeats_are_cut_like_a_scan_of_all_strings(docs):
    got = repeats.without_repeats(docs, docs.columns).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in got) == cut_plainly([(r.doc_id, r.text) for r in docs.collect()])


def test_a_common_passage_is_sent_few_times_and_cut_everywhere(spark, monkeypatch):
    passage = " ".join(f"shared{k}" for k in range(30))
    rows = [(i, f"{i * 7919} own start {passage} own end {i}") for i in range(400)]
    rows += [(i + 1000, rows[i * 37 % 400][1]) for i in range(200)] + [(-i, rows[i][1]) for i in range(390, 400)]
    np.random.default_rng(7).shuffle(rows)
    rows = [(int(i), str(t)) for i, t in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    met, matched = spark.sparkContext.accumulator(0), repeats._matched

    def counted(part, length):
        met.add(sum(len(x.as_py()) // 4 for x in part.column("anchor")))
        return matched(part, length)

    monkeypatch.setattr(repeats, "_matched", counted)
    got = repeats.without_repeats(table, ["doc_id"]).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in got) == cut_plainly(rows)
    assert 0 < met.value < 3000


def test_stretches_are_sent_in_less_than_their_length(spark, monkeypatch):
    # Made-up texts: pairs share a long passage between words of their own.
    rows = [(i, f"{i * 7919} own " + " ".join(f"pair{i // 2} word{k}" for k in range(60)) + f" end {i}") for i in range(200)]
    sent, whole, matched = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0), repeats._matched

    def counted(part, length):
        sent.add(sum(len(x.as_py()) for x in part.column("bytes")))
        for x in part.column("count"):
            counts = np.frombuffer(x.as_py(), np.uint16)
            whole.add(int(counts.sum()) + len(counts) * (length - 1))
        return matched(part, length)

    monkeypatch.setattr(repeats, "_matched", counted)
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), ["doc_id"])
    got = got.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in got) == cut_plainly(rows)
    assert 0 < sent.value < 0.8 * whole.value


def test_longest_previous_factors_match_all_earlier_rows():
    strings = np.random.default_rng(3).integers(0, 2, (200, 12), np.uint8) + 97
    shared = lambda a, b: int(np.argmax(np.append(a != b, True)))
    want = [max((shared(strings[i], strings[j]) for j in range(i)), default=0) for i in range(len(strings))]
    assert repeats.longest_previous_factors(strings).tolist() == want


def test_jump_hash_moves_keys_only_to_the_new_shard(docs):
    rows = sharding.shard_rows(docs, "doc_id", 3).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.doc_id is None}) == 1


def test_highest_quotients_match_seat_by_seat_allocation(spark):
    random = np.random.default_rng(4)
    parties, want = [], {}
    for group in range(30):
        votes, seats = random.integers(0, 1000, 1 + group % 7).tolist(), int(random.integers(0, 40))
        won = [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        parties += [(group, i, v, seats) for i, v in enumerate(votes)]
        want |= {(group, i): w for i, w in enumerate(won)}
    got = mixing.apportion(spark.createDataFrame(parties, "g int, i int, votes long, seats int"), "g", "votes", "seats", "won")
    assert {(r.g, r.i): r.won for r in got.collect()} == want


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, (None, "a", "b", "c")[i % 4], 1 + i * 37 % 500) for i in range(400)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_to_targets(sizes, sizes).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_to_targets(sizes, sizes).collect()))
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    assert all(abs(taken[s] - target[s]) <= mixing.BLOCK_TOKENS for s in target)


def test_boundaries_have_the_least_padding_of_all_choices():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 10, 20, 21]), np.array([5, 1, 7, 2, 2, 1, 3])
    padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths.tolist(), counts.tolist()))
    got = packing.best_boundaries(lengths, counts, 3)
    assert padding(got) == min(padding((*e, 21)) for e in combinations(lengths.tolist()[:-1], 2))


def test_packed_pieces_cover_every_text_within_the_budget(docs):
    rows = packing.pack(docs, max_tokens=50, buckets=3, budget=200).collect()
    tokens = Counter()
    for r in rows:
        tokens[r.doc_id] += r.n_tokens
    words = Counter()
    for r in docs.collect():
        words[r.doc_id] += len(WORD.findall(r.text or ""))
    assert {k: v for k, v in tokens.items() if v} == {k: v for k, v in words.items() if v}
    batches = defaultdict(list)
    for r in rows:
        if r.batch is not None:
            batches[r.batch].append(r)
    for batch in batches.values():
        assert len(batch) * batch[0].padded <= 200 and len({r.padded for r in batch}) == 1
        assert all(r.n_tokens <= r.padded for r in batch)
        assert sorted(r.place for r in batch) == list(range(len(batch)))


def test_toxic_words_are_recognised_in_unseen_texts(spark):
    """The texts are made up; "grumf" and words that begin with "blarg" stand for insults."""
    random = np.random.default_rng(5)
    rows = []
    for i in range(600):
        words = [f"w{k}" for k in random.integers(0, 300, 30)]
        if i % 4 == 0:
            words[random.integers(0, 30)] = ("GRUMF!!", f"blarg{i}")[i % 8 // 4]
        rows.append((i, " ".join(words), "en", int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (600, None, None, None), (601, "", "en", None)], "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 400").select("doc_id", "toxic"), buckets=1 << 14)
    scores = {r.doc_id: r.toxicity for r in toxicity.score(table, model, ["doc_id"]).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, _, toxic in rows[400:])
    assert right >= 190 and all(0 <= s <= 1 for s in scores.values()) and scores[600] == scores[601] < 0.5


def test_only_texts_within_the_word_limit_are_collected(spark, monkeypatch):
    """No text is collected, so no limit is needed: the long one is learnt from like the others."""
    table = spark.createDataFrame([(i, "word " * (5000 if i == 7 else 20), "en", i % 2) for i in range(60)], "doc_id long, text string, lang string, toxic int")
    collected, sums, collect, summed = [], [], type(table).collect, toxicity.summed

    def watched(frame):
        collected.extend({"text", "tokens"} & set(frame.columns))
        return collect(frame)

    monkeypatch.setattr(type(table), "collect", watched)
    monkeypatch.setattr(toxicity, "summed", lambda *of: sums.append(summed(*of)) or sums[-1])
    toxicity.train(table, table.select("doc_id", "toxic"), buckets=1 << 10)
    assert collected == [] and sums[0][[1 << 10, (2 << 10) + 1]].tolist() == [30, 30]


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    table = spark.range(13_000).selectExpr("id as doc_id", "concat('w', id % 50, ' x', id % 2) as text", "'en' as lang", "cast(id % 2 as int) as toxic")
    sums, summed, counts, calibrate = [], toxicity.summed, [], toxicity.calibrate
    monkeypatch.setattr(toxicity, "summed", lambda *of: sums.append(summed(*of)) or sums[-1])
    monkeypatch.setattr(toxicity, "calibrate", lambda model, found: counts.extend(found) or calibrate(model, found))
    toxicity.train(table, table.select("doc_id", "toxic"), buckets=1 << 10)
    assert sums[0][[1 << 10, (2 << 10) + 1]].tolist() == [6500, 6500]
    assert (sum(c[2] for c in counts), sum(c[3] for c in counts)) == (6500, 6500)


def test_a_table_sorted_by_class_is_learnt_as_well(spark):
    """The texts are made up; "grumf" stands for an insult."""
    rows = [(i, f"w{i * 7 % 50} w{i * 11 % 50} " + ("grumf" if i >= 1200 else f"w{i % 50}"), "en", int(i >= 1200)) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic"), buckets=1 << 12, texts_per_part=100)
    found = toxicity.score(table, model, ["toxic"]).groupBy("toxic").agg(F.avg((F.col("toxicity") >= 0.5).cast("int")).alias("marked"))
    assert {r.toxic: round(r.marked, 1) for r in found.collect()} == {0: 0.0, 1: 1.0}


def test_one_class_or_no_labels_still_score(spark):
    table = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert toxicity.score(table, toxicity.train(table, known), ["doc_id"]).first().toxicity < 0.5


def test_url_rules_and_learned_templates(spark):
    urls = [f"http://X.example.com/de/{i}" for i in range(20)] + [f"http://x.example.com/en/{i}" for i in range(20)]
    urls += ["https://a.example.net/en/1?q=/", "https://a.example.net/de/1", "http://b.org/fr/x", "http://net/", "http://planet/", "no url", None, "http://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages, ["page_id"]).collect()}
    assert got[0] == ("x.example.com", "/de/0", "example.com/de/", "block")
    assert got[20] == ("x.example.com", "/en/0", None, "allow")
    assert [got[40 + k] for k in range(8)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de/1", "net/", "block"),
        ("b.org", "/fr/x", "org/fr/", "allow"), ("net", "/", "net/", "block"), ("planet", "/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("b.org", "", None, "allow")]


def test_template_of_mostly_blocked_pages_is_blocked(spark):
    pages = spark.createDataFrame([(i, f"http://h.com/bad/{i % 30}/x{i}") for i in range(300)], "page_id long, url string")
    rules = [("h.com", f"/bad/{k}/", "block") for k in range(10, 30)]
    got = url_templates.judge_urls(pages, ["page_id"], rules=rules).filter("rule is null").select("verdict").distinct().collect()
    assert [r.verdict for r in got] == ["block"]


def test_rare_blocked_words_do_not_block_their_siblings(spark):
    urls = [f"http://{host}.com/{word}/{i}" for host, blocked in (("small", 3), ("large", 6)) for word, n in
            (("de", blocked), ("fr", 2), ("it", 400 * (host == "large")), ("2024", 2)) for i in range(n)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_templates.judge_urls(pages, ["page_id"], rules=[("com", "/de/", "block")]).collect()
    assert len(got) == len(urls) and all((r.verdict == "block") == r.path.startswith("/de/") for r in got)


def test_branches_far_down_a_path_are_judged_apart(spark):
    pages = spark.createDataFrame([(i, f"http://h.com/a/b/c/d/e/{('bad', 'good')[i % 2]}/{i // 2}/x") for i in range(60)], "page_id long, url string")
    rules = [("h.com", f"/a/b/c/d/e/bad/{k}/", "block") for k in range(10, 30)]
    got = url_templates.judge_urls(pages, ["page_id"], rules=rules).collect()
    assert len(got) == 60 and all((r.verdict == "block") == ("/bad/" in r.path) for r in got)


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
      <div id="cookie-notice">We use cookies</div><nav><ul><li><a href=x>Home</a><li>News</ul></nav>
      <article><header><h1>Head&amp;line</h1></header><p><b>First
        part<br>here.<p>Second &lt;b&gt; part, long enough to count as text.</p><div class="ads">Buy</div><ul><li>one<li>two</ul>
      <section class="comments"><p>I disagree with all of this at great length, again and again.</p></section></article>
      <form>Mail <input></form><script>var t = "</p>";</script><aside>See also</aside><footer>&copy; me</footer>"""
    assert main_text.main_text(page).split("\n") == [
        "Head&line", "First part here.", "Second <b> part, long enough to count as text.", "one", "two"]
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p>") == ""
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("frame", [
    "<div class='content has-sidebar'>{}{}</div>", "<div class='layout no-sidebar'>{}{}</div>", "<div class='sidebar-wrapper'>{}{}</div>",
    "<div class=elementor-widget-container>{}</div><div class=elementor-widget-container>{}</div>", "<form id=page>{}{}</form>"])
def test_names_of_layouts_do_not_hide_the_article(frame):
    parts = [" ".join(f"{word}{k}" for k in range(60)) for word in ("first", "second")]
    page = ("<body><div class='site-header'>Site</div>" + frame.format(*(f"<p>{p}</p>" for p in parts))
            + "<div class='widget widget_links'>Elsewhere</div><div id=comments>" + "<p>I disagree at length.</p>" * 200 + "</div>")
    assert main_text.main_text(page).split("\n") == parts


@pytest.mark.parametrize("before,after", [
    ("<div>short</div>", ""), ("", "<section>short</section>"), ("<p>short</p>", ""), ("", "<p>short</p>"), ("", "<ul><li>short</ul>"),
    ("", "<table><tr><td>short</table>"), ("short", ""), ("", "<p><a href=x>short</a></p>")])
def test_short_parts_of_an_article_stay(before, after):
    long = [" ".join(f"{word}{k}" for k in range(80)) for word in ("first", "second", "third")]
    page = ("<body><article>" + before + "<div>" + "".join(f"<p>{p}</p>" for p in long) + "</div>" + after
            + "<ul><li><a href=1>More of this</a><li><a href=2>More of that</a></ul></article></body>")
    assert main_text.main_text(page).split("\n") == ["short"] * bool(before) + long + ["short"] * bool(after)


def test_density_tells_an_article_from_lists_of_links():
    story = [" ".join(f"{word}{k}" for k in range(40)) for word in ("one", "two", "three")]
    links = "<div>" + "".join(f"<div><a href={k}>Another story with number {k}</a></div>" for k in range(60)) + "</div>"
    assert main_text.main_text(f"<body>{links}<div>{''.join(f'<p>{p}</p>' for p in story)}</div>{links}").split("\n") == story


@pytest.mark.parametrize("piece", ["<b ", "<b>", "</b ", "<b x='", "<script ", "<div>", "</i><b>", "<nav><b></i>", "<!-", '<a b="<" '])
def test_unclosed_tags_take_linear_time(piece):
    start = time.perf_counter()
    main_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 30


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "LEAF", 16)
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=6).round(2).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)] + [rows[7], (400, None), (401, [1.0, None] * 3), (402, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in top_vectors.top_products(table, table.filter("vec_id % 20 = 0"), shard_rows=100, query_rows=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:340]}
    want = {q: [(n, i, s) for n, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)]
            for q in whole if q % 20 == 0}
    assert dict(got) == {q: [(n, i, -s) for n, i, s in x] for q, x in want.items()}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert quality.quality_verdicts(none).isEmpty()
    assert similar.similar_texts(none).isEmpty()
    assert repeats.without_repeats(none, ["doc_id"]).isEmpty()
    assert sharding.shard_rows(none, "doc_id", 4).isEmpty()
    assert mixing.repeated_whole(none).isEmpty()
    assert packing.pack(none).isEmpty()
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), ["page_id"]).isEmpty()
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string"), ["page_id"]).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_vectors.top_products(vectors, vectors).isEmpty()


def test_stages_return_the_columns_of_documents(spark, docs, tmp_path):
    from shelfspark.llm import stages

    spark.createDataFrame([(0, 0, 1), (5, 1, 0)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for table in (docs, docs.limit(0)):
        one = stages.keep_one_of_similar(spark, table, str(tmp_path))
        assert one.columns == table.columns
        for stage in (stages.drop_toxic, stages.cut_repeats, stages.mix_sources):
            got = stage(spark, table, str(tmp_path))
            assert got.columns == table.columns
            got.collect()
    kept = stages.keep_one_of_similar(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} >= {0, 4, 5, 7, 8} and not {1, 2, 3, 6} & {r.doc_id for r in kept}


def test_digest_of_an_uncut_text_is_that_of_its_bytes(spark):
    table = spark.createDataFrame([(1, "ä" * 20)], "doc_id long, text string")
    row = repeats.without_repeats(table, ["doc_id"]).first()
    assert hashlib.sha256(bytes(row.kept)).digest() == hashlib.sha256(("ä" * 20).encode()).digest()


def test_shingles_of_long_columns_need_little_memory():
    """However many texts a batch holds, only a block of them is split into words at a time."""
    column = pa.array([" ".join(f"word{(row * k) % 977}" for k in range(400)) for row in range(1500)])
    tracemalloc.start()
    try:
        count = sum(1 for _ in similar.shingle_sets(column, 5))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert count == 1500 and peak < 40_000_000


def test_training_splits_long_columns_in_little_memory():
    texts = [" ".join(f"word{(row * k) % 977}" for k in range(400)) for row in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array([row % 3 == 0 for row in range(1500)]), pa.array(texts)], names=["toxic", "text"])
    tracemalloc.start()
    try:
        parts = [(len(tokens), toxic.tolist()) for tokens, toxic in toxicity.tokenised(iter([batch]), 1 << 16)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(n for n, _ in parts) == 1500 and sum((toxic for _, toxic in parts), []) == [row % 3 == 0 for row in range(1500)]
    assert peak < 80_000_000, peak
