"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks at block-level tags.  A small linear classifier turns
each block's place in the document tree, its names, its length and its share of
links into a cost of calling it content or boilerplate.  These costs are the
capacities from the source and to the sink of a graph; neighbouring blocks are
joined by edges, stronger under the same parent.  The minimum cut is the
cheapest labelling that does not tear near blocks apart without reason.

Scripts, styles and other parts that are never shown hold no blocks.  Character
references are decoded and white space is reduced to single spaces.  Null and
empty pages, and pages without content, have an empty text.  Repeated pages are
read each for itself, other columns are not read, and an empty table gives an
empty result.  The time taken is linear in a page's markup, also if it is broken.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text_batches import text_slices

START = re.compile(r"<(?:(?P<comment>!--)|(?P<other>[!?])|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*))")
ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>")
#: Parts whose content is no markup; only these run to the end of the page when they are never closed.
RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in "script style title noscript textarea iframe".split()}
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th".split())
#: Parts that are not shown as text, and the tags that end those of them whose end tag was left out.
UNSHOWN_TAGS = frozenset("template select button svg object".split())
ENDED_BY_TEXT = frozenset("select button svg".split())
TEXT_TAGS = frozenset("body main article section h1 h2 h3 h4 h5 h6 p ul ol table".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
ATTRIBUTE = re.compile(r"(?P<name>[^\s=/>\"']+)(?:\s*=\s*(?P<value>\"[^\"]*\"|'[^']*'|[^\s>\"']+))?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.I)
BOILERPLATE_NAME = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|primary|secondary|post|entry)[_-])?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|side-?bar|widget|cookies?|consent|notices?"
    r"|newsletter|subscri\w*|popup|modal|social|shar(?:e|ing)|related|recommend\w*|comments?|respond|repl(?:y|ies)|footer"
    r"|header|masthead|login|search|complementary|contentinfo)"
    r"(?:[_-](?:list|area|section|form|box|wrap|wrapper|container|links?|posts?|menu|bar|banner|block|slot|unit|item|inner))?", re.I)
SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    text: str
    score: float  # above 0: rather content
    parent: int


def is_hidden(attributes: str) -> bool:
    return any(a["name"].lower() == "hidden" or a["name"].lower() == "style" and HIDDEN_STYLE.search(a["value"] or "")
               for a in ATTRIBUTE.finditer(attributes))


def has_boilerplate_name(attributes: str) -> bool:
    """Whether a whole class name, id, role or label is one of boilerplate."""
    return any(BOILERPLATE_NAME.fullmatch(name) for a in ATTRIBUTE.finditer(attributes)
               if a["name"].lower() in ("class", "id", "role", "aria-label")
               for name in (a["value"] or "").strip("\"'").split())


class Part(NamedTuple):
    """A piece of markup and its place; comments and raw text have no tag."""
    start: int
    end: int
    tag: str = ""
    closes: bool = False
    attributes: str = ""


def parts_of(page: str) -> Iterator[Part]:
    """All markup in page order.  Each character is read a bounded number of times, whatever is left unclosed."""
    at = 0
    quotes = True  # whether quotes in tags are still closed somewhere
    while m := START.search(page, at):
        if m["comment"]:
            end = page.find("-->", m.end())
            at = end + 3 if end >= 0 else len(page)
            yield Part(m.start(), at)
            continue
        end = page.find(">", m.end())
        if end < 0:
            return  # no later tag can be complete either
        if not m["other"] and quotes and (page.find('"', m.end(), end) >= 0 or page.find("'", m.end(), end) >= 0):
            whole = ATTRIBUTES.match(page, m.end())
            quotes = whole is not None
            end = whole.end() - 1 if whole else end
        at = end + 1
        tag = (m["tag"] or "").lower()
        if tag in RAW_END and not m["end"]:
            closed = RAW_END[tag].search(page, at)
            at = closed.end() if closed else len(page)
            tag = ""
        yield Part(m.start(), at, tag, bool(m["end"]), page[m.end():end] if tag else "")


class Element(NamedTuple):
    tag: str
    weight: float  # of the tree so far
    parent: int  # number of its block tag
    named: int  # innermost element with a boilerplate name around or at it, 0 for none


class OpenElements:
    """The elements that are open, with the places of each tag and of block tags."""

    def __init__(self):
        self.stack = [Element("", 1.0, 0, 0)]
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def push(self, element: Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.stack))
        if element.tag in BLOCK_TAGS:
            self.blocks.append(len(self.stack))
        self.stack.append(element)

    def last(self, tag: str) -> int:
        """Place of the innermost open element with the tag, 0 for none."""
        places = self.places.get(tag)
        return places[-1] if places else 0

    def cut(self, i: int) -> None:
        """Drop the element at place i and all within it."""
        while len(self.stack) > i:
            tag = self.stack.pop().tag
            self.places[tag].pop()
            if tag in BLOCK_TAGS:
                self.blocks.pop()


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order, with what the classifier makes of them."""
    blocks: list[Block] = []
    open_elements = OpenElements()
    stack = open_elements.stack
    around = [0]  # for each element with a boilerplate name, the next such element around it
    named_of: list[int] = []  # the innermost such element of each block
    around_article: set[int] = {0}  # those whose names don't count, as the article lies within
    unshown = 0  # where on the stack the outermost part that is not shown begins
    seen_article = False
    pieces: list[str] = []
    linked = at = count = 0

    def close() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text:
            words = text.count(" ") + 1
            score = stack[-1].weight + min(words, 40) / 20 - 4 * linked / max(len(text), 1) - 0.5
            blocks.append(Block(text, score, stack[-1].parent))
            named_of.append(stack[-1].named)
        pieces.clear()
        linked = 0

    def leave(i: int) -> None:
        """Close the element at place i of the stack and all within it."""
        nonlocal unshown
        if any(t.tag in BLOCK_TAGS for t in stack[i:unshown or None]):
            close()
        open_elements.cut(i)
        if unshown >= i:
            unshown = 0

    for part in parts_of(page):
        if part.start > at and not unshown:
            piece = page[at:part.start]
            pieces.append(piece)
            if any(t.tag == "a" for t in stack[-4:]):
                linked += len(piece)
        at = part.end
        tag = part.tag
        if not tag:
            continue
        if unshown and not part.closes:
            if tag in TEXT_TAGS and stack[unshown].tag in ENDED_BY_TEXT and open_elements.last("foreignobject") < unshown:
                leave(unshown)
            else:
                if tag not in EMPTY_TAGS and not part.attributes.endswith("/"):
                    open_elements.push(stack[-1]._replace(tag=tag))
                continue
        if tag == "br":
            pieces.append(" ")
        elif part.closes:
            if i := open_elements.last(tag):
                leave(i)
        else:
            if tag in BLOCK_TAGS:
                close()
                nearest = open_elements.blocks[-1] if open_elements.blocks else 0
                if tag in CLOSES_ITSELF and stack[nearest].tag == tag:
                    leave(nearest)
            if tag in EMPTY_TAGS or tag == "svg" and part.attributes.endswith("/"):
                continue
            _, weight, parent, named = stack[-1]
            if tag in UNSHOWN_TAGS:
                unshown = len(stack)
                open_elements.push(Element(tag, weight, parent, named))
                continue
            # later articles can be comments or teasers, which their names tell
            is_main = tag == "main" or tag == "article" and not seen_article
            if is_main:
                outer = named
                while outer not in around_article:
                    around_article.add(outer)
                    outer = around[outer]
            seen_article |= tag == "article"
            inside = open_elements.last("article") or open_elements.last("main")
            own = part.attributes if tag not in ("body", "html", "head") else ""
            if tag in BOILERPLATE_TAGS or tag == "header" and not inside or own and is_hidden(own):
                weight -= 12
            elif own and not is_main and has_boilerplate_name(own):
                around.append(named)
                named = len(around) - 1
            elif tag in ("article", "main") and not inside:
                weight += 6
            elif tag in ("h1", "h2", "h3", "p", "pre", "blockquote"):
                weight += 1
            count += tag in BLOCK_TAGS
            open_elements.push(Element(tag, weight, parent if tag not in BLOCK_TAGS or tag in CLOSES_ITSELF else count, named))
    if not unshown:
        pieces.append(page[at:])
    close()
    depth = [0] * len(around)  # names that count, at and around each named element
    for i, outer in enumerate(around):
        depth[i] = 0 if i in around_article else depth[outer] + 1
    return [b._replace(score=b.score - 12 * depth[named]) for b, named in zip(blocks, named_of)]


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The source's side of the minimum cut: scores above 0 come from the source, the others go to the sink.

    Flow is pushed along shortest paths from nodes with supply left to nodes with demand left.
    """
    left = list(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    reached = [False] * len(scores)
    for source in range(len(scores)):
        while left[source] > 1e-9:
            came = {source: source}
            queue = deque([source])
            sink = -1
            while queue and sink < 0:
                a = queue.popleft()
                for b, capacity in near[a].items():
                    if capacity > 1e-9 and b not in came and not reached[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink < 0:  # nothing reachable from here can ever reach the sink again
                for a in came:
                    reached[a] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(left[source], -left[sink], *(near[a][b] for b, a in zip(path, path[1:])))
            left[source] -= flow
            left[sink] += flow
            for b, a in zip(path, path[1:]):
                near[a][b] -= flow
                near[b][a] += flow
    return reached


def main_text(page: str) -> str:
    blocks = blocks_of(page)
    edges = [(i, i + 1, 1.0 if a.parent == b.parent else 0.2) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    last: dict[int, int] = {}
    for i, b in enumerate(blocks):  # blocks of one parent stay near when others stand between them
        if last.get(b.parent, i - 1) < i - 1:
            edges.append((last[b.parent], i, 0.5))
        last[b.parent] = i
    side = content_side([b.score for b in blocks], edges)
    return "\n\n".join(b.text for b, content in zip(blocks, side) if content)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "html"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([main_text(t) for t in texts], pa.string())],
                ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    return extract_pages(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
