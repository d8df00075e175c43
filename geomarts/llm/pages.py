"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A linear classifier prices each block as content and
as boilerplate; these prices are its links to the two terminals of a flow network.
Blocks next to each other on the page, and blocks under one parent element, are tied
by smoothness edges. The minimum cut is the cheapest labelling of the whole page, so a
short heading between paragraphs stays and a sentence in a menu goes.

Text is content unless something speaks against it: the kind or the name of an element
around it, links, the wording of a notice, or an article elsewhere on the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from geomarts.llm.batches import pieces

# A comment, an empty drawing, a raw-text element with its content, a tag, or a declaration. Each of
# them runs to the end of the page if it is never closed, so every character is read once. A
# quote counts only after an equals sign and only if it is closed.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)(?=[\s/>])[^>]*+>.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)"
    r"|<(?:[!?]|/(?=[^\sa-zA-Z]))[^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNSEEN = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when the next of their kind, or a block that can't stand inside them, begins.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th tr", "th": "td th tr", "option": "option"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements nested deeper than this are read as part of the one around them, as browsers do.
DEEPEST = 512

# What element names, and words in their class, id or role, say about the text inside.
CONTENT_ELEMENTS = frozenset("article main".split())
BOILERPLATE_ELEMENTS = frozenset("nav footer aside menu dialog button fieldset".split())
CONTENT_WORDS = frozenset("article articlebody content entry hentry main post story".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies reply respond".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
# What follows these in a name says what the page around the text has, not what the text is.
MODIFIERS = frozenset("has with no without".split())
# Names that begin with these say what the text is about.
TOPICS = frozenset("category tag topic".split())

# The wording of cookie notices and copyright lines, and of headings above readers' comments.
_COOKIES = re.compile(r"\bcookies?\b", re.IGNORECASE)
_CONSENT = re.compile(
    r"\b(?:accept|agree|consent|experience|akzeptieren|zustimmen|einverstanden|accepter|acceptez|aceptar|acepta|acepto)\b", re.IGNORECASE
)
_RIGHTS = re.compile(r"^(?:©|\(c\)|copyright\b)|\ball rights reserved\b", re.IGNORECASE)
NOTICE_WORDS = 80
_COMMENTS_BEGIN = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|responses|kommentare?|commentaires?|comentarios?)(?: ?\(?\d+\)?)?:?"
    r"|leave a (?:comment|reply)|(?:kommentar schreiben|laisser un commentaire|deja un comentario)",
    re.IGNORECASE,
)

# Classifier weights: evidence for content in favour of boilerplate.
BIAS, IN_CONTENT, BESIDE_CONTENT, LINKED, PER_WORD, MOST_WORDS, SENTENCE = 1.0, 3.0, -3.4, -4.0, 0.05, 40, 0.6
BOILERPLATE_KIND, BOILERPLATE_NAME, NOTICE = -12.0, -7.0, -4.0
# Smoothness edges.
NEXT_TO, SAME_PARENT = 0.3, 0.6


class _Element:
    """An element of a page, with what the classifier needs to know of the text inside."""

    __slots__ = ("name", "parent", "holder", "names", "unseen", "words", "holds", "evidence", "inside", "first", "last")

    def __init__(self, name: str, attributes: str, parent: _Element | None):
        self.name, self.parent, self.names = name, parent, []
        self.unseen = parent.unseen if parent else False
        self.holder = self if parent is None or name not in INLINE and name not in CLOSED_BY_NEXT else parent.holder
        # Words outside links, headings and articles in it, and its first and last block.
        self.words, self.holds, self.first, self.last = 0, {name}, None, None
        self.evidence, self.inside = 0.0, False
        if attributes and name not in ("html", "body"):
            for key, *values in _ATTRIBUTE.findall(attributes):
                key, value = key.lower(), "".join(values)
                if key in ("class", "id", "role", "itemprop"):
                    self.names += [_name_words(part) for part in value.split()]
                elif key == "hidden" or key == "style" and _UNSEEN.search(value):
                    self.unseen = True


def _name_words(name: str) -> set[str]:
    """The words of one class name that tell what an element is: ``commentList`` gives comment, list and commentlist."""
    parts = [part.lower() for part in _NAME_PARTS.findall(name)]
    if parts and parts[0] in TOPICS:
        return set()
    parts = parts[: next((i for i, part in enumerate(parts) if part in MODIFIERS), None)]
    return {*parts, *map("".join, zip(parts, parts[1:], strict=False))}


class _Block:
    __slots__ = ("text", "element", "words", "linked")

    def __init__(self, text: str, element: _Element, linked: float):
        self.text, self.element, self.linked = text, element, linked
        self.words = text.count(" ") + 1


def _read(page: str) -> tuple[list[_Element], list[_Block]]:
    """The elements of a page, outer ones first, and its blocks of visible text in page order."""
    root = _Element("html", "", None)
    elements, stack, blocks = [root], [root], []
    text, linked, links, at = [], 0, 0, 0
    # How many elements of each name are open, and how many were too deep to be kept.
    opened, deeper = Counter(), Counter()

    def close() -> None:
        nonlocal text, linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append(_Block(joined, stack[-1], min(1.0, linked / max(1, sum(map(len, text))))))
        text, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        if not stack[-1].unseen:
            text.append(piece)
            if links:
                linked += len(piece)

    def leave(depth: int) -> None:
        nonlocal links
        for element in stack[depth:]:
            opened[element.name] -= 1
            links -= element.name == "a"
        del stack[depth:]

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        inline = name in INLINE
        if not inline:
            close()
        if found[2]:
            if deeper[name]:
                deeper[name] -= 1
            elif opened[name]:
                depth = len(stack) - 1
                # An inline end tag never closes a block around it.
                while stack[depth].name != name and not (inline and stack[depth].name not in INLINE):
                    depth -= 1
                if stack[depth].name == name and depth:
                    leave(depth)
        elif name not in VOID and not found[4].endswith("/"):
            closes = CLOSED_BY_NEXT.get(name, "" if inline else "p").split()
            if any(opened[other] for other in closes):
                depth = len(stack) - 1
                while depth and stack[depth].name in INLINE:
                    depth -= 1
                if depth and stack[depth].name in closes:
                    leave(depth)
            if len(stack) > DEEPEST:
                deeper[name] += 1
                continue
            stack.append(_Element(name, found[4], stack[-1]))
            elements.append(stack[-1])
            opened[name] += 1
            links += name == "a"
    add(page[at:])
    close()
    return elements, blocks


def _judge(elements: list[_Element], blocks: list[_Block]) -> None:
    """Settle for each element what its kind and name, and those around it, say about the text inside."""
    for i, block in enumerate(blocks):
        block.element.words += round(block.words * (1 - block.linked))
        block.element.first = i if block.element.first is None else block.element.first
        block.element.last = i
    for element in reversed(elements[1:]):
        around = element.parent
        around.words += element.words
        around.holds |= element.holds & {"article", "main", "h1"}
        if element.first is not None:
            around.first = element.first if around.first is None else min(around.first, element.first)
            around.last = element.last if around.last is None else max(around.last, element.last)
    most = elements[0].words / 2
    for element in elements[1:]:
        name, around = element.name, element.parent
        element.evidence, element.inside = around.evidence, around.inside
        if element.evidence < 0:
            continue
        content = sum(not words.isdisjoint(CONTENT_WORDS) and words.isdisjoint(BOILERPLATE_WORDS) for words in element.names)
        against = any(not words.isdisjoint(BOILERPLATE_WORDS) for words in element.names)
        comments = any(not words.isdisjoint(COMMENT_WORDS) for words in element.names)
        header = not element.inside and (
            name == "header" or any("header" in words and words.isdisjoint(CONTENT_WORDS) for words in element.names)
        )
        # What holds the article and most of the page's text is the page, whatever it is called.
        whole = element.words > most and not element.holds.isdisjoint({"main", "h1"} if comments else {"article", "main", "h1"} - {name})
        if name == "form":
            element.evidence = 0.0 if element.words > most else BOILERPLATE_KIND
        elif (name in BOILERPLATE_ELEMENTS or header) and not whole:
            element.evidence = BOILERPLATE_KIND
        elif against and not whole and not (content and (name in CONTENT_ELEMENTS or not comments)):
            element.evidence = BOILERPLATE_NAME
        elif not element.inside and (name in CONTENT_ELEMENTS or content):
            element.inside, element.evidence = True, IN_CONTENT


def _comment_blocks(blocks: list[_Block]) -> set[int]:
    """Blocks that follow a heading such as "3 comments", up to the next heading of its rank or the end of its section."""
    found: set[int] = set()
    end = 0
    for i, block in enumerate(blocks):
        heading = block.element.name
        if i < end or not i or heading not in HEADINGS[1:] or not _COMMENTS_BEGIN.fullmatch(block.text):
            continue
        section = block.element.parent
        while section.parent and section.first == section.last:
            section = section.parent
        end = i + 1
        while end <= section.last and blocks[end].element.name not in HEADINGS[: HEADINGS.index(heading) + 1]:
            end += 1
        found.update(range(i, end))
    return found


def _is_notice(block: _Block) -> bool:
    """Whether a block reads like a cookie notice or a copyright line."""
    if block.words > NOTICE_WORDS:
        return False
    return bool(_RIGHTS.search(block.text) or _COOKIES.search(block.text) and _CONSENT.search(block.text))


def page_blocks(page: str) -> list[tuple[str, float, int]]:
    """Blocks of text in page order: the text, its evidence for content, and a number for its parent element."""
    elements, blocks = _read(page)
    _judge(elements, blocks)
    comments = _comment_blocks(blocks)
    beside = any(block.element.inside and block.element.evidence > 0 for block in blocks)
    priced = []
    for i, block in enumerate(blocks):
        weight = BIAS + block.element.evidence + LINKED * block.linked + PER_WORD * min(block.words, MOST_WORDS)
        weight += SENTENCE * (block.text[-1] in ".!?…\"'”)")
        if not block.element.inside:
            weight += BESIDE_CONTENT * beside + NOTICE * _is_notice(block)
        if i in comments:
            weight += BOILERPLATE_KIND
        priced.append((block.text, weight, id(block.element.holder)))
    return priced


def minimum_cut(weights: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes at the least total cost: which are on the content side.

    A node on the side its weight speaks against costs the weight's size; an edge whose
    ends differ costs its capacity. Flow is sent from content to boilerplate terminals
    along shortest open paths until none is left.
    """
    spare = list(weights)
    around: list[dict[int, float]] = [{} for _ in weights]
    for a, b, capacity in edges:
        around[a][b] = around[a].get(b, 0.0) + capacity
        around[b][a] = around[b].get(a, 0.0) + capacity
    tiny = 1e-9
    while True:
        came = {i: -1 for i, w in enumerate(spare) if w > tiny}
        waiting, sent = deque(came), False
        while waiting:
            node = waiting.popleft()
            if spare[node] < -tiny:
                path, least = [node], -spare[node]
                while came[path[-1]] >= 0:
                    least = min(least, around[came[path[-1]]][path[-1]])
                    path.append(came[path[-1]])
                least = min(least, spare[path[-1]])
                if least > tiny:
                    spare[path[-1]] -= least
                    spare[node] += least
                    for to, start in zip(path, path[1:], strict=False):
                        around[start][to] -= least
                        around[to][start] += least
                    sent = True
                continue
            for other, room in around[node].items():
                if room > tiny and other not in came:
                    came[other] = node
                    waiting.append(other)
        if not sent:
            return [i in came for i in range(len(weights))]


def main_text(page: str | None) -> str:
    """The main text of one page: its content blocks in order, joined by one space."""
    blocks = page_blocks(page or "")
    edges, last = [], {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if parent in last:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    content = minimum_cut([weight for _, weight, _ in blocks], edges)
    return " ".join(text for (text, _, _), kept in zip(blocks, content, strict=True) if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page from its whole HTML.

    Returns one row per input row: the id, the URL, ``text`` and ``n_chars`` (code points). Null or
    empty HTML and pages without content give an empty text. Malformed markup is read as
    far as it goes: unclosed elements end with their parent, and a tag without an end runs to the end of
    the page. Text that browsers hide is left out. Repeated rows each give a row; rows stay in
    their partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 2):
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            sizes = pa.array(list(map(len, texts)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], [id_col, url_col, "text", "n_chars"]
            )

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col, html_col).mapInArrow(
        run, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long"
    )
