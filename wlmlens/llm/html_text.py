"""Main text of web pages: gradient-boosted trees over DOM nodes, decoded from the root down.

Pages with semantic elements teach the trees: what lies in ``article`` or ``main`` is content, menus,
footers and the like are not.  Half of the training pages are shown without the names of the content
elements, so that text density, links, position and siblings must tell the same, and half of them
get a piece of furniture inside the article, as sites do with comments and adverts.  The decoder then labels each
page's tree as a whole: content may begin once on the way down, and furniture inside content
ends it, so a node never contradicts those above and below it.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.llm.rows import read_table
from wlmlens.session import discard, stored

#: Pages that the trees are fitted on, at most.
TRAINING_PAGES = 400
#: Longest page that the trees are fitted on, in code points; longer ones are only read.
TRAINING_LENGTH = 250_000

#: Elements whose content is never text of the page.
SILENT = frozenset("head script style noscript template iframe object svg canvas select textarea button".split())
#: Elements that hold raw text up to their end tag.
RAW = frozenset("script style textarea title noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that flow inside a line; all others start and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
CONTENT = frozenset(("article", "main"))
#: Elements that keep a paragraph around them open.
PARAGRAPH_HOLDERS = CONTENT | {"td", "th", "li"}
LISTS = frozenset(("ul", "ol", "menu"))
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
#: Attribute tokens of page furniture.
FURNITURE_TOKENS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie copyright disqus footer "
    "header menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies respond share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_TOKENS = frozenset("article body content entry main post story text".split())

#: What opens markup: a comment, a declaration, a tag with its name, or a tag cut off at the end of the page.
_OPENING = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*)|/?\Z)")
#: All up to the end of a tag; a quoted value may hold ``>``.
_INSIDE_TAG = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+")
#: The host of a URL in lower case, with or without scheme and user.
_HOST = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/:?#]+)"
_ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element; ``parts`` are its texts and child elements in order."""

    name: str
    tokens: frozenset
    parent: int
    depth: int
    parts: list = field(default_factory=list)


class OpenElements:
    """The elements that are open at a place of a page, outermost first.

    The depths of each name are kept apart, so that finding what an end tag closes takes the
    same time on pages of any depth.
    """

    def __init__(self):
        self.path: list[tuple[int, str]] = [(0, "#root")]
        self.depths: dict[str, list[int]] = {}

    def add(self, number: int, name: str) -> None:
        self.depths.setdefault(name, []).append(len(self.path))
        self.path.append((number, name))

    def innermost(self, name: str) -> int:
        """Depth of the innermost open element of this name; 0 if there is none."""
        depths = self.depths.get(name)
        return depths[-1] if depths else 0

    def close(self, name: str, within: frozenset = frozenset()) -> None:
        """Close the innermost element of this name and all in it, unless one of ``within`` lies between."""
        depth = self.innermost(name)
        if depth and all(self.innermost(other) < depth for other in within):
            while len(self.path) > depth:
                self.depths[self.path.pop()[1]].pop()


class Markup:
    """Finds the tags, comments and declarations of a page one after another.

    Markup that never ends reaches to the end of the page.  Where quotes don't pair up, tags end at the
    next ``>`` up to the place where the quotes fail.  So no part of a page is searched
    again for each of many broken tags.
    """

    def __init__(self, html: str):
        self.html = html
        self.last_end = html.rfind(">")
        self.unpaired = 0

    def after(self, at: int) -> tuple[int, int, re.Match, str] | None:
        """The first piece of markup from ``at`` on: its start and end, how it opens, and its attributes."""
        opening = _OPENING.search(self.html, at)
        if opening is None:
            return None
        start, inside = opening.span()
        if opening[0] == "<!--":
            end = self.html.find("-->", inside)
            return start, end + 3 if end >= 0 else len(self.html), opening, ""
        if start > self.last_end:
            return start, len(self.html), opening, ""
        end = -1
        if opening[2] and start >= self.unpaired:
            end = _INSIDE_TAG.match(self.html, inside).end()
            if self.html[end : end + 1] != ">":
                self.unpaired, end = end, -1
        if end < 0:
            end = self.html.find(">", inside)
        return start, end + 1, opening, self.html[inside:end]


def parse(html: str) -> list[Node]:
    """The elements of a page in document order, from a root that holds everything.

    Missing end tags are supplied as browsers do for paragraphs and list items;
    an unfinished tag at the end of a cut page is dropped.  The time taken grows with the length of
    the page, however broken or deep it is.
    """
    nodes = [Node("#root", frozenset(), -1, 0)]
    opened, tags, at = OpenElements(), Markup(html), 0

    def add_text(text: str) -> None:
        if text:
            nodes[opened.path[-1][0]].parts.append(references.unescape(text))

    while found := tags.after(at):
        start, end, opening, attributes = found
        add_text(html[at:start])
        at = end
        if opening[2] is None or start > tags.last_end:
            continue
        name = opening[2].lower()
        if opening[1]:
            opened.close(name)
            continue
        if name in ENDS_PARAGRAPH:
            opened.close("p", PARAGRAPH_HOLDERS)
        elif name == "li":
            opened.close("li", LISTS)
        pairs = _ATTRIBUTE.findall(attributes) if attributes else ()
        tokens = frozenset(t for a in pairs for t in re.split(r"[\s_-]+", "".join(a).lower()) if t)
        parent = opened.path[-1][0]
        nodes[parent].parts.append(len(nodes))
        nodes.append(Node(name, tokens, parent, len(opened.path)))
        if name not in VOID and not attributes.endswith("/"):
            opened.add(len(nodes) - 1, name)
        if name in RAW:
            closing = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(html, at)
            at = closing.start() if closing else len(html)
    add_text(html[at:])
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """A row per node: subtree text density, links, attribute tokens, depth, position and siblings."""
    n = len(nodes)
    text, linked, words, stops, tags, begins = (np.zeros(n) for _ in range(6))
    seen = 0
    for k, node in enumerate(nodes):
        begins[k] = seen
        tags[k] = 1
        if node.name in SILENT:
            continue
        for part in node.parts:
            if isinstance(part, str):
                text[k] += len(part)
                words[k] += part.count(" ") + 1
                stops[k] += part.count(".") + part.count(",")
                seen += len(part)
        linked[k] = text[k] if node.name == "a" else 0
    for k in range(n - 1, 0, -1):
        for sums in (text, linked, words, stops, tags):
            sums[nodes[k].parent] += sums[k]
    parent = np.array([max(0, x.parent) for x in nodes])
    siblings = np.bincount(parent[1:], minlength=n)[parent] if n > 1 else np.ones(n)
    alike: dict[tuple, int] = {}
    for x in nodes:
        alike[x.parent, x.name] = alike.get((x.parent, x.name), 0) + 1
    own = lambda test: np.array([test(x) for x in nodes], float)
    total = max(1.0, text[0])

    def inside(test) -> np.ndarray:
        """Whether the test holds for the node or one above it."""
        found = own(test)
        if found.any():
            for k in range(1, n):
                found[k] = max(found[k], found[parent[k]])
        return found

    return np.column_stack(
        [
            np.log1p(text), np.log1p(tags), text / tags, linked / np.maximum(1, text), stops / np.maximum(1, words),
            text / total, begins / max(1, seen), [x.depth for x in nodes], siblings, [alike[x.parent, x.name] for x in nodes],
            text / np.maximum(1, text[parent]), np.log1p(text[parent]), linked[parent] / np.maximum(1, text[parent]),
            inside(lambda x: x.name in FURNITURE), inside(lambda x: x.name in CONTENT),
            inside(lambda x: bool(x.tokens & FURNITURE_TOKENS)), inside(lambda x: bool(x.tokens & CONTENT_TOKENS)),
            own(lambda x: x.name in SILENT), own(lambda x: x.name in INLINE), own(lambda x: x.name in ("ul", "ol", "li", "table")),
            own(lambda x: x.name in HEADINGS), text[parent] / total,
        ]
    )


#: Column of ``node_features`` that tells of content elements.
NAMED = 14


def with_furniture(html: str, seed: int) -> str:
    """A training page with a piece of furniture between the paragraphs of its article.

    Its text is the page's own, so that only names and attributes tell it apart.
    """
    rng = np.random.default_rng(abs(seed))
    start = max(html.find("<article"), html.find("<main"))
    places = [m.start() for m in re.finditer("<p[ >]", html[start:])]
    if start < 0 or not places:
        return html
    names = sorted(FURNITURE) + ["div", "section"] * len(FURNITURE)
    name, at = names[rng.integers(len(names))], start + places[rng.integers(len(places))]
    token = sorted(FURNITURE_TOKENS)[rng.integers(len(FURNITURE_TOKENS))]
    text = re.sub("<[^>]*>?", " ", html[at : at + int(rng.integers(20, 1500))])
    return f'{html[:at]}<{name} class="{token}"><p>{text}</p><p>{text[:40]}</p></{name}>{html[at:]}'


def semantic_labels(nodes: list[Node]) -> np.ndarray | None:
    """1 for nodes in an ``article`` or ``main``, but for furniture there; None without such an element."""
    if not any(x.name in CONTENT for x in nodes):
        return None
    state = np.zeros(len(nodes), int)
    for k, x in enumerate(nodes[1:], 1):
        above = state[x.parent]
        furniture = x.name in FURNITURE or x.name in SILENT or x.tokens & FURNITURE_TOKENS
        state[k] = 2 if above == 2 or furniture else max(above, int(x.name in CONTENT))
    return (state == 1).astype(int)


class Trees:
    """Fitted trees as plain arrays, so that tasks score whole batches of nodes at once."""

    def __init__(self, model: GBTClassificationModel):
        self.trees, self.weights = [], list(model.treeWeights)
        for tree in model.trees:
            rows: list[tuple] = []

            def add(node) -> int:
                at = len(rows)
                rows.append(())
                if node.subtreeDepth() == 0:
                    rows[at] = (-1, 0.0, at, at, node.prediction())
                else:
                    split = node.split()
                    rows[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
                return at

            add(tree._call_java("rootNode"))
            self.trees.append(tuple(map(np.array, zip(*rows))))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        every = np.arange(len(features))
        for weight, (column, threshold, left, right, value) in zip(self.weights, self.trees):
            at = np.zeros(len(features), int)
            while (column[at] >= 0).any():
                at = np.where(features[every, column[at]] <= threshold[at], left[at], right[at])
            total += weight * value[at]
        return 2 * total


CHANGE = 2.5


def decode(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """The most likely consistent labelling: True for content.

    From the root down a node is before content (0), content (1) or furniture after it (2), and never
    goes back.  Each such change costs ``CHANGE``, so that a weak opinion on one small node, such as a
    short heading, doesn't tear it out of its surroundings.  The best sum of log-odds is found from the leaves up.
    """
    gain = np.column_stack([np.zeros(len(nodes)), odds, np.zeros(len(nodes))])
    silent = [x.name in SILENT for x in nodes]
    gain[silent, 1] = -1e9
    for k in range(len(nodes) - 1, 0, -1):
        a, b, c = gain[k]
        gain[nodes[k].parent] += (max(a, b - CHANGE, c - 2 * CHANGE), max(b, c - CHANGE), c)
    state = np.zeros(len(nodes), int)
    state[0] = int(np.argmax(gain[0]))
    for k, x in enumerate(nodes[1:], 1):
        low = state[x.parent]
        state[k] = low + int(np.argmax(gain[k][low:] - CHANGE * np.arange(3 - low)))
    return state == 1


def chosen_text(nodes: list[Node], content: np.ndarray) -> str:
    """Text of the content nodes: blocks in page order, white space as single spaces."""
    pieces: list[str] = []
    todo: list = [0]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            pieces.append(item)
            continue
        x = nodes[item]
        block = x.name not in INLINE
        own = [p for p in x.parts if not isinstance(p, str) or content[item]]
        todo += [" "] * block + own[::-1] + [" "] * block
    return " ".join("".join(pieces).split())


def training_pages(pages: DataFrame, max_pages: int) -> list[str]:
    """At most ``max_pages`` different pages that have semantic elements, spread over the hosts.

    None is longer than ``TRAINING_LENGTH``.

    Hosts and pages are chosen by hashes among all rows, so the choice doesn't depend on how the
    table is stored.  A page's turn is its hash, as a share of all hashes, times the pages
    of its host: about the n-th page of each host comes n-th, and no host has to be sorted.
    """
    html = F.col("html").cast("string")
    host = F.xxhash64(F.regexp_extract(F.lower(F.coalesce(F.col("url").cast("string"), F.lit(""))), _HOST, 1))
    matching = pages.where("html ilike '%<article%' or html ilike '%<main%'").where(F.length(html) <= TRAINING_LENGTH)
    known = stored(matching.groupBy(F.xxhash64(html).alias("page")).agg(F.min(host).alias("host")), "training-pages")
    hosts = known.groupBy("host").agg(F.count(F.lit(1)).alias("n")).orderBy("host").limit(max_pages)
    turn = (F.col("page") / F.lit(2.0**64) + 0.5) * F.col("n")
    chosen = [r.page for r in known.join(F.broadcast(hosts), "host").orderBy(turn, "page").limit(max_pages).collect()]
    discard(known)
    if not chosen:
        return []
    texts = pages.select(html.alias("html")).where(F.xxhash64("html").isin(chosen)).distinct()
    return [r.html for r in texts.orderBy(F.xxhash64("html")).collect()]


def fit_trees(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> Trees | None:
    """Fit on at most ``max_pages`` pages that have semantic elements; None if none has."""

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page, text in zip(batch["page"], batch["html"]):
                nodes = parse(with_furniture(text, page) if page // 2 % 2 else text)
                labels = semantic_labels(nodes)
                if labels is not None:
                    features = node_features(nodes)
                    if page % 2:
                        features[:, NAMED] = 0
                    yield pd.DataFrame({"features": list(features), "label": labels.astype(float)})

    found = training_pages(pages, max_pages)
    if not found:
        return None
    some = pages.sparkSession.createDataFrame([(h,) for h in found], "html string")
    nodes = (
        some.select(F.xxhash64("html").alias("page"), "html")
        .mapInPandas(examples, "features array<double>, label double")
        .select(array_to_vector("features").alias("features"), "label")
    ).cache()
    try:
        if nodes.select("label").distinct().count() < 2:
            return None
        return Trees(GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, stepSize=0.3, seed=3).fit(nodes))
    finally:
        nodes.unpersist()


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, ``text`` and ``n_chars``.

    The text is the article without menus, headers, footers, notices, adverts, forms and comments;
    character references are decoded and blocks joined by a space.  NULL and empty pages, and pages
    without content, have an empty text.  Repeated rows each get a row.  If no page has
    semantic elements to learn from, their names and attribute tokens alone decide.
    """
    trees = fit_trees(pages)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.iloc[lo : lo + 256]
                parsed = [parse(h or "") for h in part["html"]]
                features = [node_features(p) for p in parsed]
                if trees is None:
                    odds = np.concatenate([2.0 - 8 * (f[:, 13] + f[:, 15] + f[:, 17] > 0) for f in features])
                else:
                    odds = trees.log_odds(np.concatenate(features))
                cuts = np.cumsum([len(p) for p in parsed])[:-1]
                texts = [chosen_text(p, decode(p, o)) for p, o in zip(parsed, np.split(odds, cuts))]
                yield part[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(read_table(spark, folder, "pages"))
