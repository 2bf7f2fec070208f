"""Extract the main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.words import per_batch

# Attributes up to the end of a tag. A tag that a new one interrupts is cut there, so no search runs on to the end of the page.
_ATTRIBUTES = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|iframe|title|textarea|select|object)\b(?:{_ATTRIBUTES}>|[^<>]*+>).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})>"
    r"|</?[a-z!?][^<>]*+>?", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup td th time tt u var wbr".split())
# An opening tag also ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ENCLOSING = frozenset("table ul ol dl article section body html main div".split())
# Elements that are never part of an article.
ASIDE = frozenset("nav footer aside button dialog menu head".split())
# Names in class, id or role that mark page furniture: words of FURNITURE or FOREIGN, alone or joined to others and to PLACES.
FURNITURE = frozenset(
    "notice alert menu nav navbar navigation breadcrumb breadcrumbs sidebar side footer header masthead share sharing social related "
    "recommended newsletter subscribe signup login popup modal widget toolbar pagination skip".split())
# Words that never name a frame around the article.
FOREIGN = frozenset("comment comments replies respond discussion disqus ad ads advert adverts advertisement advertising sponsor "
                    "sponsored promo promotion banner cookie cookies consent gdpr".split())
PLACES = frozenset(
    "site page main global top bottom left right primary secondary inner outer area section box bar block list item items link links "
    "button buttons icon icons form wrap wrapper container content group panel slot unit google gpt div post posts entry article "
    "articles stories blog user reader thread mobile desktop sticky fixed wp to us".split())
CONTENT = frozenset("html body main article h1 h2 h3 h4 h5 h6 p".split())


class Node:
    """An element with its characters, tags, and those of them in links."""

    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "doubtful")

    def __init__(self, tag: str, parent: "Node | None"):
        self.tag, self.parent, self.parts = tag, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.doubtful = False


def _named_furniture(attributes: str) -> bool | None:
    """Whether a class, id or role names furniture; None if it may also be a frame around the article."""
    found = False
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        words = {w for w in re.split("[-_]+", name) if w and not w.isdigit()}
        if words <= FURNITURE | FOREIGN | PLACES and not words <= PLACES and not ("header" in words and words & {"post", "entry", "article"}):
            if words & FOREIGN:
                return True
            found = None
    return found


def _furniture(tag: str, attributes: str, node: Node) -> bool | None:
    if tag in ASIDE:
        return True
    if tag in CONTENT:
        return False
    if tag == "header":
        while node:
            if node.tag in ("article", "main"):
                return False
            node = node.parent
        return True
    named = _named_furniture(attributes) if attributes else False
    return None if tag == "form" and named is False else named


def _without_doubtful(nodes: list[Node]) -> list[Node]:
    """Take out doubtful elements, save those that hold most of the page's text outside links.

    On a page with ``article`` or ``main``, one must also lie around or within the element.
    """
    if not any(n.doubtful for n in nodes):
        return nodes
    plain = {id(n): 0 for n in nodes}
    for node in reversed(nodes):
        plain[id(node)] += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.parent and node.tag != "a":
            plain[id(node.parent)] += plain[id(node)]
    around = {id(n) for n in nodes if n.tag in ("article", "main")}
    within = set(around)
    for node in reversed(nodes):
        if id(node) in around:
            around.add(id(node.parent))
    most, gone, kept, cut = plain[id(nodes[0])] / 2, set(), [], {}
    for node in nodes:
        if id(node.parent) in within:
            within.add(id(node))
        if id(node.parent) in gone:
            gone.add(id(node))
        elif node.doubtful and (plain[id(node)] <= most or around and id(node) not in around | within):
            gone.add(id(node))
            cut[id(node.parent)] = node.parent
        else:
            kept.append(node)
    for node in cut.values():
        node.parts = [p for p in node.parts if id(p) not in gone]
    return kept


def parse(page: str) -> tuple[Node, list[Node]]:
    """The tree of a page without its furniture, and all nodes, parents first."""
    root = Node("html", None)
    nodes, here, hidden, at = [root], root, [], 0
    # How many elements of each kind are open, so that a tag without a partner costs no search.
    opened, covered = Counter(), Counter()

    def close(node: Node) -> Node:
        last = here
        while last is not node.parent:
            opened[last.tag] -= 1
            last = last.parent
        return last

    for token in _TOKEN.finditer(page):
        if token.start() > at and not hidden:
            here.parts.append(html.unescape(page[at:token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if hidden:
            if tag not in VOID:
                if not token[2]:
                    hidden.append(tag)
                    covered[tag] += 1
                elif covered[tag]:
                    while covered[tag] and hidden:
                        last = hidden.pop()
                        covered[last] -= 1
                        if last == tag:
                            break
            continue
        if token[2]:
            if opened[tag]:
                node = here
                while node.tag != tag:
                    node = node.parent
                here = close(node)
            continue
        ends = ENDS.get(tag, frozenset() if tag in INLINE else {"p"})
        if any(opened[kind] for kind in ends):
            node = here
            while node and node.tag not in ENCLOSING:
                up = node.parent
                if node.tag in ends:
                    here = close(node)
                node = up
        if tag in VOID:
            here.parts.append(" " if tag == "br" else "\n" if tag == "hr" else "")
        elif tag != "html":
            furniture = tag != "body" and _furniture(tag, token[4], here)
            if furniture:
                hidden, covered = [tag], Counter([tag])
                continue
            node = Node(tag, here)
            node.doubtful = furniture is None
            here.parts.append(node)
            nodes.append(node)
            opened[tag] += 1
            here = node
    if at < len(page) and not hidden:
        here.parts.append(html.unescape(page[at:]))
    return root, _without_doubtful(nodes)


def measure(root: Node, nodes: list[Node]) -> None:
    """Composite text density of every node: characters per tag, lowered where links prevail."""
    for node in reversed(nodes):
        node.chars += sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page = root.link_chars / max(root.chars, 1)
    for node in nodes:
        chars, tags = node.chars, max(node.tags, 1)
        links, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
        plain = max(chars - node.link_chars, 1)
        base = math.log(chars / plain * node.link_chars + page * chars + math.e)
        node.density = chars / tags * math.log(max(chars / links * tags / link_tags, 1.0) + 1e-12) / math.log(base + 1) if chars else 0.0


def main_text(page: str | None) -> str:
    """The article of one page: blocks in page order, one per line."""
    root, nodes = parse(page or "")
    measure(root, nodes)
    sums = {id(n): sum(p.density for p in n.parts if isinstance(p, Node)) for n in nodes}
    best = max(nodes, key=lambda n: sums[id(n)])
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min((n.density for n in path if n.density > 0), default=0.0)
    chosen, left_out = {id(best)}, set()
    # The outermost article around the densest element, else its main element, belongs to the text as a whole.
    frames = [n for n in path if n.tag == "article"] or [n for n in path if n.tag == "main"]
    within = bool(frames)
    for below, node in zip(path, path[1:]):
        within = within and below is not frames[-1]
        beside = [p for p in node.parts if isinstance(p, Node) and p is not below]
        if within:
            left_out |= {id(p) for p in beside if p.tag not in INLINE | CONTENT and 2 * p.link_chars > p.chars}
        else:
            chosen |= {id(p) for p in beside if p.density >= least or re.fullmatch("h[1-6]", p.tag)}
    chosen |= {id(n) for n in frames[-1:]}

    lines, open_ = [], []

    def end_block() -> None:
        line = " ".join("".join(open_).split())
        open_.clear()
        if line:
            lines.append(line)

    # Depth first without recursion: pages may nest thousands of elements.
    waiting: list[tuple[object, bool]] = [(root, id(root) in chosen)]
    while waiting:
        part, inside = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if inside:
                for k, piece in enumerate(part.split("\n") if part == "\n" else [part]):
                    if k:
                        end_block()
                    open_.append(piece)
        else:
            if id(part) in left_out:
                continue
            inside = inside or id(part) in chosen
            block = part.tag not in INLINE
            if block:
                end_block()
                waiting.append((None, inside))
            elif part.tag in ("td", "th"):
                waiting.append((" ", inside))
            waiting += [(p, inside) for p in reversed(part.parts)]
    end_block()
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, keep: list[str], html_column: str = "html") -> DataFrame:
    """The ``keep`` columns and the ``text`` of every page's article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are set aside by element and by whole names in class, id or role; forms and elements with such a
    name stay if they hold most of the page's text outside links, unless the name means adverts,
    notices on cookies or reader comments. For every other element the composite text
    density is measured; the element whose children's densities sum up highest is the article. An
    ``article`` or ``main`` around it is taken as a whole, save for blocks beside it that are mostly links.
    Elsewhere, the lowest density on its path up to the body is the threshold by which parts beside that
    path belong to it as well. Nothing inside is dropped or shortened. Character references are decoded
    and white space in a block becomes one space. A null or empty page, or one without text, gives
    an empty text; broken mark-up is read as far as it goes. Equal pages give equal texts.
    """
    def extracted(batch: pa.RecordBatch):
        texts = [main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], "text"])

    rows = pages.select(*(F.col(f"`{c}`") for c in keep), F.col(html_column).alias("_html"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), "text string"])
    return rows.mapInArrow(per_batch(extracted), schema)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"), ["page_id", "url"]).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
