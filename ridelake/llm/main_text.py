"""The main text of web pages by minimum cut.

A page is read as a row of text blocks.  A classifier gives each block a cost
for being called content and one for being called boilerplate; blocks next to
each other and blocks of one parent cost extra when they are told apart.  The
cheapest labelling of all blocks is a minimum cut between a content and a
boilerplate terminal, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.text import columns_ddl, in_parts, prepare_workers
from ridelake.sources.tables import table_path

# Comments, elements whose contents are no text, tags, and text; an unclosed one reaches to the end.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button fieldset".split())
CONTENT_TAGS = frozenset(("article", "main"))
# Boilerplate by their tag, but some sites put the whole page into one.
WRAPPING_TAGS = frozenset(("form", "fieldset"))
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-?bar|nav\w*|menu\w*|breadcrumbs?|footer"
    r"|comments?|respond|disqus|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscri\w*|sign-?up|log-?in|related|recommend\w*"
    r"|share|sharing|social|widget|toolbar|pagination|pager|copyright|legal|search)(?:$|[^a-z])", re.IGNORECASE)
HEADER_NAMES = re.compile(r"(?:^|[^a-z])(?:header|masthead|top-?bar)(?:$|[^a-z])", re.IGNORECASE)
CONTENT_NAMES = re.compile(r"(?:^|[^a-z])(?:article|content|main|post|entry|story|body|text)(?:$|[^a-z])", re.IGNORECASE)

# Evidence in log odds that a block is content, and the cost of parting neighbours and blocks of one parent.
IN_BOILERPLATE, IN_CONTENT, CONTENT_NAME, PER_WORD, MOST_WORDS, LINKED, START = -9.0, 4.0, 1.5, 0.08, 25, -4.0, -1.0
NEIGHBOURS, SIBLINGS = 0.6, 0.6
# An element with most of the page's text wraps the page if less than this share of it is content elsewhere.
ELSEWHERE = 0.1


@dataclass(slots=True)
class Block:
    text: str
    parent: int
    score: float


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    boilerplate: bool
    evidence: float  # for content, by its own tag and names
    content: int  # 2 in an article or main element, 1 in one with a telling name, 0 elsewhere
    size: int = 0  # characters of text, of text in article or main elements, and of all content
    in_article: int = 0
    in_content: int = 0


def page_blocks(page: str) -> list[Block]:
    """Text blocks in page order, each with its parent element and its evidence for being content."""
    blocks: list[Block] = []
    elements = [Element("", 0, False, START, 0)]
    stack = [0]  # open block elements
    parts: list[str] = []
    links, linked = 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            share = min(1.0, linked / len(text))
            blocks.append(Block(text, stack[-1], PER_WORD * min(MOST_WORDS, text.count(" ") + 1) + LINKED * share))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if elements[stack[-1]].tag == "head" and (
                text and not text.isspace() or tag and not token["end"] and tag.lower() not in VOID):
            close_block()
            stack.pop()  # its end tag is optional
        if text is not None:
            parts.append(text)
            linked += len(text) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token["end"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        if token["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if elements[stack[k]].tag == tag), 0)
            if depth:
                del stack[depth:]
            links = 0
        elif tag not in VOID:
            if tag in ("p", "li", "tr", "td", "dt", "dd") and elements[stack[-1]].tag == tag:
                stack.pop()
            boilerplate, evidence = _evidence(tag, token["attributes"], any(elements[k].tag in CONTENT_TAGS for k in stack))
            content = elements[stack[-1]].content
            content = 0 if boilerplate else 2 if tag in CONTENT_TAGS else max(content, 1) if evidence else content
            elements.append(Element(tag, stack[-1], boilerplate, evidence, content))
            stack.append(len(elements) - 1)
    close_block()
    _add_inherited(blocks, elements)
    return blocks


def _add_inherited(blocks: list[Block], elements: list[Element]) -> None:
    """Add the evidence of all elements around a block to its score; what wraps the page's content is no boilerplate."""
    for block in blocks:
        element, size = elements[block.parent], len(block.text)
        element.size += size
        element.in_article += size * (element.content == 2)
        element.in_content += size * (element.content > 0)
    for element in reversed(elements[1:]):
        around = elements[element.parent]
        around.size += element.size
        around.in_article += element.in_article
        around.in_content += element.in_content
    page, inherited = elements[0], [START]
    for element in elements[1:]:
        wraps = 2 * element.in_article > page.in_article or (
            2 * element.size > page.size and page.in_content - element.in_content < ELSEWHERE * page.size
            and (element.tag in WRAPPING_TAGS or element.tag not in BOILERPLATE_TAGS))
        inherited.append(inherited[element.parent] + (IN_BOILERPLATE if element.boilerplate and not wraps else element.evidence))
    for block in blocks:
        block.score += inherited[block.parent]


def _evidence(tag: str, attributes: str, inside: bool) -> tuple[bool, float]:
    """Whether an element looks like boilerplate, and else its evidence for content; a header ``inside`` an article is its own."""
    boilerplate = tag in BOILERPLATE_TAGS or tag == "header" and not inside
    evidence = IN_CONTENT if tag in CONTENT_TAGS else 0.0
    if attributes and tag not in ("html", "body"):
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
        if names and (BOILERPLATE_NAMES.search(names) or not inside and HEADER_NAMES.search(names)):
            boilerplate = True
        if names and CONTENT_NAMES.search(names):
            evidence += CONTENT_NAME
    return boilerplate, evidence


def cheapest_labels(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes are content in the cheapest labelling.

    A node on the side that its score speaks against costs the score's size;
    an edge between the sides costs its weight.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = weight
    scores, label = list(scores), [None] * len(scores)
    todo = list(range(len(scores)))
    while todo:  # a score that outweighs all of a node's edges settles it, and its edges then speak for its neighbours
        node = todo.pop()
        if label[node] is None and abs(scores[node]) >= sum(near[node].values()):
            label[node] = scores[node] > 0
            for other, weight in near[node].items():
                scores[other] += weight if label[node] else -weight
                del near[other][node]
                todo.append(other)
            near[node] = {}
    rest = [k for k, known in enumerate(label) if known is None]
    if rest:
        content = _source_side({k: scores[k] for k in rest}, near)
        for k in rest:
            label[k] = k in content
    return label


def _source_side(scores: dict[int, float], room: list[dict[int, float]]) -> set[int]:
    """Nodes on the content side of a minimum cut, after augmenting along shortest paths until none is left."""
    supply = {k: s for k, s in scores.items() if s > 0}
    demand = {k: -s for k, s in scores.items() if s < 0}
    while True:
        came, queue, end = dict.fromkeys((k for k, s in supply.items() if s > 1e-9), -1), deque(), None
        queue.extend(came)
        while queue and end is None:
            node = queue.popleft()
            if demand.get(node, 0) > 1e-9:
                end = node
                break
            for other, free in room[node].items():
                if free > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if end is None:
            return set(came)
        path = [end]
        while came[path[-1]] != -1:
            path.append(came[path[-1]])
        flow = min(supply[path[-1]], demand[end], *(room[a][b] for b, a in zip(path, path[1:], strict=False)))
        supply[path[-1]] -= flow
        demand[end] -= flow
        for b, a in zip(path, path[1:], strict=False):
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0) + flow


def extract_text(page: str) -> str:
    """The content blocks of a page, one per line."""
    blocks = page_blocks(page)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            edges[k - 1, k] = NEIGHBOURS
        if block.parent in last:
            pair = (last[block.parent], k)
            edges[pair] = edges.get(pair, 0) + SIBLINGS
        last[block.parent] = k
    labels = cheapest_labels([block.score for block in blocks], edges)
    return "\n".join(block.text for block, content in zip(blocks, labels, strict=True) if content)


def extract_main_text(pages: DataFrame, html_column: str = "html", kept: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``kept`` columns and ``text``, the main text of the whole page; empty for a page that is null or has none."""
    prepare_workers(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [extract_text(page or "") for page in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=[*kept, "text"])

    rows = pages.select(pages[html_column].alias("page to read"), *kept)
    return rows.mapInArrow(run, columns_ddl(rows.select(*kept)) + ", text string")


def run_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_main_text(spark.read.parquet(table_path(source_dir, "pages"))).selectExpr(
        "page_id", "url", "text", "cast(length(text) as long) as n_chars")
