"""Extracts the main text of web pages with a wrapper learnt for each host.

A wrapper is a regular expression over elements, without alternatives: text and elements in order,
some of them optional or repeated. It is inferred by aligning the host's pages one after another.
Where a page disagrees, the wrapper gives way: text that differs becomes a slot, an element that one
side lacks becomes optional, and elements that come back out of order become one repeated group.
The wrapper then shows which element holds the article on this host, and which texts never change.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import column_function, staged, table
from tallyframe.llm.urls import url_host

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)|[^<]+|<""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no markup, up to their own end tag. None of it is article text.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "template", "xmp"}
# Elements that stand within a line of text; all others start a new block.
INLINE = set(
    "a abbr acronym area b base bdi bdo big br button canvas cite code col data del dfn em embed font i img input ins kbd "
    "label link mark meta meter nobr object output param progress q rb rp rt ruby s samp select small source span strike "
    "strong sub sup svg time track tt u var video wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts ends these, if they are still open in the same list or table; others end a paragraph.
ENDS = {name: {name} for name in ("li", "option", "tr")}
ENDS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(("dt", "dd"), {"dt", "dd"})
SCOPES = {"ul", "ol", "dl", "table", "select"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = {"article", "main"}

# Elements that hold no article text, and words that say so in an element's class, id or role.
NOISE_TAGS = set("head nav footer aside form button select menu dialog svg canvas video object".split())
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer comment comments disqus replies respond cookie cookies consent notice "
    "notices popup modal overlay newsletter subscribe signup login share sharing social related recommended widget "
    "toolbar pagination pager contentinfo complementary".split()
)
HEADER_WORDS = {"header", "masthead"}
# Deeper elements count as part of the one at this depth.
MAX_DEPTH = 100


@lru_cache(maxsize=10_000)
def label(tag: str, attributes: str) -> str:
    """Name of an element in wrappers: its tag and first class, after ``!`` if it holds no article text
    and after ``^`` if it is a header, of which only a headline can be article text."""
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    kind = found.get("class", "").split()
    words = {w.lower() for name in ("class", "id", "role") for w in WORDS.findall(found.get(name, ""))}
    if tag in ARTICLE:
        words &= {"comment", "reply"}
    elif tag in ("html", "body"):
        words = set()
    noise = tag in NOISE_TAGS or "hidden" in found or words & NOISE_WORDS or words & {"reply"}
    mark = "!" if noise else "^" if tag == "header" or words & HEADER_WORDS else ""
    name = re.sub(r"[^a-zA-Z_-]+", "", kind[0]) if kind else ""
    return mark + tag + (f".{name}" if name else "")


def tag_of(name: str) -> str:
    return name.lstrip("!^").partition(".")[0]


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str | None, int]]:
    """(path of labels, text, characters in links) of each block in page order; text None where an element starts.

    White space in a text becomes one space, character references are decoded. Elements that are
    never closed end with the one around them.
    """
    html = html or ""
    path: list[str] = []
    tags: list[str] = []
    pieces: list[str] = []
    muted: list[str] = []  # open elements from one within a line on that holds no article text
    linked = position = 0
    in_link = False

    def text() -> str:
        return " ".join(unescape("".join(pieces)).split())

    while position < len(html):
        match = TOKEN.match(html, position)
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            if not muted and (match.group()[0] != "<" or match.group() == "<"):
                pieces.append(match.group())
                linked += len(match.group()) if in_link else 0
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{tag}[^>]*>", re.I).search(html, position)
                position = end.end() if end else len(html)
            continue
        if muted:
            if not closing:
                muted += [tag] * (tag not in VOID)
                continue
            if tag in muted:
                del muted[len(muted) - 1 - muted[::-1].index(tag) :]
                continue
            if tag not in tags:
                continue
            muted = []  # its surroundings end, so it does too
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                pieces.append(" ")
            if not closing and tag not in VOID and label(tag, attributes)[0] == "!":
                muted = [tag]
            continue
        if pieces:
            if line := text():
                yield tuple(path), line, linked
            pieces, linked = [], 0
        ended = {tag} if closing else ENDS.get(tag, {"p"})
        for at in range(len(tags) - 1, -1, -1):
            if tags[at] in ended:
                del tags[at:], path[at:]
                break
            if not closing and tags[at] in SCOPES:
                break
        if closing or tag in VOID:
            continue
        tags.append(tag)
        if len(tags) <= MAX_DEPTH:
            path.append(label(tag, attributes))
            yield tuple(path), None, 0
    if line := text():
        yield tuple(path), line, linked


class Node:
    """One element of a wrapper.

    ``times``: how many of the elements around it hold it. ``parts``: what it holds, in order; each
    part is [repeated, {label: Node}]. ``text``: its own text, '' if none, None for a slot that differs
    from page to page. ``size``, ``linked``: characters of own text in all pages, and those in links.
    """

    __slots__ = ("times", "count", "parts", "text", "size", "linked")

    def __init__(self, times=0, count=0, parts=(), text="", size=0, linked=0):
        self.times, self.count, self.text, self.size, self.linked = times, count, text, size, linked
        self.parts = [[repeated, {name: Node(*node) for name, node in members.items()}] for repeated, members in parts]

    def packed(self) -> list:
        parts = [[repeated, {name: node.packed() for name, node in members.items()}] for repeated, members in self.parts]
        return [self.times, self.count, parts, self.text, self.size, self.linked]

    def place(self, names: set[str], after: int) -> int:
        """Index of the part that holds all of ``names``, next in order if that is so.

        Names that no part has get a new one after part ``after``. Parts that come back out of order,
        or that one element needs together, are folded into one repeated group.
        """
        at = [i for i, (_, members) in enumerate(self.parts) if names & members.keys()]
        if not at:
            self.parts.insert(after + 1, [False, {}])
            return after + 1
        first, last = min(at), max(at)
        if first < after:
            last = max(last, after)
        if last > first:
            group = {name: node for _, members in self.parts[first : last + 1] for name, node in members.items()}
            self.parts[first : last + 1] = [[True, group]]
        return first

    def align(self, other: Node) -> None:
        """Widens this wrapper so that it also matches all that ``other`` matches."""
        if other.size:
            self.text = other.text if not self.size or self.text == other.text else None
        self.times, self.count = self.times + other.times, self.count + other.count
        self.size, self.linked = self.size + other.size, self.linked + other.linked
        after = -1
        for repeated, members in other.parts:
            after = self.place(set(members), after)
            part = self.parts[after]
            part[0] = part[0] or repeated
            for name, node in members.items():
                part[1].setdefault(name, Node()).align(node)

    def pattern(self, name: str) -> str:
        """The wrapper as text: ``#`` for a slot, ``?`` for optional and ``+`` for repeated elements."""
        inner = "#" if self.text is None else self.text and repr(self.text)
        for repeated, members in self.parts:
            shown = "".join(
                node.pattern(label) + ("?" if node.times < self.count else "") for label, node in members.items()
            )
            inner += f"({shown})+" if repeated else shown
        return f"<{name}>{inner}</>"


def page_wrapper(html: str | None) -> Node:
    """The wrapper of a single page: only elements that the page itself repeats are folded."""
    root = Node(1, 1)
    # Of each open element: its node, the index of the part filled last, and the labels met so far.
    open_nodes: list[tuple[Node, list[int], set[str]]] = [(root, [-1], set())]
    for path, text, linked in blocks(html):
        if text is None:
            del open_nodes[len(path) :]
            parent, last, met = open_nodes[-1]
            name = path[-1]
            at = parent.place({name}, last[0])
            part = parent.parts[at]
            last[0] = at
            if name in met:
                part[0] = True
            node = part[1].setdefault(name, Node())
            node.times += name not in met
            node.count += 1
            met.add(name)
            open_nodes.append((node, [-1], set()))
        else:
            node = open_nodes[len(path)][0]
            digest = f"{crc32(text.encode()):08x}"
            node.text = digest if not node.size or node.text == digest else None
            node.size += len(text)
            node.linked += linked
    return root


def host_wrappers(pages: DataFrame, host: str = "host", html: str = "html", fan_in: int = 1000) -> DataFrame:
    """(host, wrapper) learnt from all pages of each host.

    Every task aligns the pages it reads, and then only wrappers move. Those of a host are merged in two
    steps, of which each merges one in ``fan_in`` of the tasks' wrappers, so a host may have any number of pages.
    """
    schema = "host string, part bigint, wrapper string"
    arrow = pa.schema([("host", pa.string()), ("part", pa.int64()), ("wrapper", pa.string())])

    def pack(found: dict[str, Node], part: int) -> pa.RecordBatch:
        columns = [list(found), [part] * len(found), [json.dumps(node.packed()) for node in found.values()]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Node] = {}
        part = 0
        for batch in batches:
            for name, page, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.setdefault(name, Node()).align(page_wrapper(page))
            if len(found) > fan_in:
                yield pack(found, part)
                found = {}
        yield pack(found, part)

    def merge(rows: pa.Table) -> pa.Table:
        whole = Node()
        for wrapper in sorted(rows["wrapper"].to_pylist()):
            whole.align(Node(*json.loads(wrapper)))
        return pa.Table.from_batches([pack({rows["host"][0].as_py(): whole}, 0)])

    task = F.spark_partition_id().cast("bigint")
    learnt = pages.select(F.col(host), F.col(html), (task % fan_in).alias("part")).mapInArrow(learn, schema)
    merged = learnt.groupBy("host", "part").applyInArrow(merge, schema)
    return merged.groupBy("host").applyInArrow(merge, schema).select("host", "wrapper")


def text_size(node: Node, name: str = "-") -> int:
    """Characters of text outside links, menus and the like, without texts that never change."""
    if name[0] in "!^":
        return 0
    own = node.size - node.linked if node.text is None or node.count < 3 else 0
    return own + sum(text_size(child, label) for _, members in node.parts for label, child in members.items())


def holds_article(node: Node) -> bool:
    return any(n[0] != "!" and (tag_of(n) in ARTICLE or holds_article(c)) for _, members in node.parts for n, c in members.items())


def main_places(wrapper: str) -> str:
    """Where a host keeps its articles, as JSON: [paths of its article elements, path of the element with
    most of the text, paths with a text that never changes]. The last two serve pages without the first."""
    root = Node(*json.loads(wrapper))
    articles: list[tuple[int, list[str]]] = []
    fixed: list[list[str]] = []

    def look(node: Node, path: list[str]) -> None:
        for _, members in node.parts:
            for name, child in members.items():
                # A form or a marked box around the whole article is no reason to drop it.
                if name[0] == "!" and (tag_of(name) not in ("form", "div", "section") or not holds_article(child)):
                    continue
                here = [*path, name]
                if tag_of(name) in ARTICLE:
                    articles.append((text_size(child), here))
                if child.text and child.count >= 3:
                    fixed.append(here)
                look(child, here)

    look(root, [])
    most = max((size for size, _ in articles), default=0)
    # The innermost elements with much of the text: an article rather than the main element around it.
    large = [path for size, path in articles if 2 * size >= most]
    inner = [p for p in large if not any(q != p and q[: len(p)] == p for q in large)]

    node, heaviest = root, []
    while True:
        # Of elements that stand side by side, none is the article alone.
        inside = [(text_size(c, n), n, c) for _, members in node.parts for n, c in members.items() if c.parts and c.count == c.times]
        size, name, child = max(inside, key=lambda found: found[:2], default=(0, "", node))
        if not size or 2 * size < text_size(node):
            return json.dumps([inner, heaviest, fixed])
        heaviest.append(name)
        node = child


@lru_cache(maxsize=10_000)
def read_places(places: str) -> list[list[tuple[str, ...]]]:
    articles, heaviest, fixed = json.loads(places)
    return [[tuple(path) for path in paths] for paths in (articles, [heaviest], fixed)]


def main_text(html: str | None, places: str) -> str:
    """The article of a page, a line for each block, given where its host keeps articles."""
    articles, heaviest, fixed = read_places(places)
    texts = [(path, text, linked) for path, text, linked in blocks(html) if text is not None]

    def below(roots: list[tuple[str, ...]], headlines: bool) -> Iterator[tuple[tuple[str, ...], str, int]]:
        for path, text, linked in texts:
            depth = next((len(root) for root in roots if path[: len(root)] == root), None)
            if depth is not None:
                marks = {name[0] for name in path[depth:]}
                if "!" not in marks and ("^" not in marks or headlines and tag_of(path[-1]) in HEADINGS):
                    yield path, text, linked

    found = list(below(articles, True))
    if not found:
        # Texts that never change and lists of links are the page's frame.
        found = [b for b in below(heaviest, False) if b[0] not in fixed and 2 * b[2] <= len(b[1])]
    return "\n".join(text for _, text, _ in found)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: (key, url, text, n_chars).

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out;
    nothing else is. A null or empty page has the text ''. Pages without a url, or with one that names
    no host, share one wrapper. Repeated rows give one row each; other columns play no part.
    """
    with_host = pages.select(key, url, html, url_host(url).alias("_host"))
    learnt = host_wrappers(with_host, "_host", html)
    places = staged(learnt.select("host", column_function(main_places, "string")("wrapper").alias("_places")), "wrappers")
    # Few, short rows: Spark broadcasts them if they are small, else splits the pages of large hosts.
    joined = with_host.join(places, F.col("_host") == F.col("host"), "left")
    texts = joined.select(key, url, column_function(main_text, "string")(html, "_places").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_text(table(spark, root, "pages"))
