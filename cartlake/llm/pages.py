"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from cartlake.llm.text import map_texts

#: What isn't text: comments, elements with raw content, and other markup declarations.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|object)\b[^>]*+(?<=/)>|<(script|style|noscript|template|textarea|title|iframe|svg|object|select)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>",
    re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>""")
#: A tag that ends at the next >, as all do after a quote that is never closed.
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
                    " strong sub sup time tt u var wbr".split())
#: Elements of formulas, whose text is read as part of the line around them.
_MATH = frozenset("math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup munder mover"
                  " munderover mmultiscripts mprescripts mtable mtr mtd maction semantics annotation annotation-xml".split())
#: Elements that never hold the article's text.
_ASIDE = frozenset("nav footer aside form button menu dialog input fieldset".split())
#: Words that mark an element as no part of the article, if its class, id, role or label consists of them and of _PLACE_WORDS.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header"
    " masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies reply search"
    " share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
_PLACE_WORDS = frozenset("area bar block body bottom box container inner left links list main page primary right secondary section site top widgets wrap"
                         " wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An opening tag ends an element of these that is still open, up to the nearest element of the last group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
_BREAKS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section"
                      " table ul".split())
_SCOPES = frozenset("article section div table ul ol dl body td th blockquote main".split())


class _Node:
    __slots__ = ("tag", "parent", "aside", "named", "chars", "tags", "link_chars", "link_tags", "sum", "density", "end")

    def __init__(self, tag: str, parent: _Node | None, aside: bool, named: bool):
        self.tag, self.parent, self.aside, self.named = tag, parent, aside, named
        self.chars = self.tags = self.link_chars = self.link_tags = self.end = 0
        self.sum = self.density = 0.0


def _is_aside(tag: str, parent: _Node) -> bool:
    return parent.aside or tag in _ASIDE or (tag == "header" and not _within(parent, "article"))


def _has_aside_name(tag: str, attributes: str) -> bool:
    """Whether a whole name of an element says that it is no part of the article; a heading's id only repeats its text."""
    for kind, *values in _NAMES.findall(attributes) if "=" in attributes else ():
        if kind.lower() == "id" and tag in _HEADINGS:
            continue
        value = "".join(values).lower()
        for name in value.split() if kind.lower() in ("class", "role") else [value]:
            words = set(re.findall(r"[^\W\d_]+", name))
            if words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLACE_WORDS:
                return True
    return False


def _set_asides(nodes: list[_Node], texts: list[tuple[int, str]]) -> None:
    """Leave out the elements with such names, and all within them, but none that holds the article or most of the page's text.

    Long comments beside an <article> or <main> can be most of the text, and are still left out.
    """
    if not any(n.named for n in nodes):
        return
    chars, articles = [0] * (len(nodes) + 1), [0] * (len(nodes) + 1)
    for number, text in texts:
        if number >= 0 and not nodes[number].aside:
            chars[number + 1] += len(text.strip())
    for i, node in enumerate(nodes):
        chars[i + 1] += chars[i]
        articles[i + 1] = articles[i] + (node.tag in ("article", "main") and not node.aside and not node.named)
    for i, node in enumerate(nodes):
        if node.parent and node.parent.aside:
            node.aside = True
        elif node.named:
            inside, most = articles[node.end] - articles[i], 2 * (chars[node.end] - chars[i]) > chars[-1]
            holds = 0 < inside == articles[-1] or (most and (inside > 0 or not articles[-1]))
            node.aside = node.aside or not holds


def _within(node: _Node | None, tag: str) -> _Node | None:
    while node and node.tag != tag:
        node = node.parent
    return node


#: Put behind a page, so that every search for the end of a tag finds one.
_END = "\0>"


def _tags(page: str) -> Iterator[re.Match]:
    pattern, at = _TAG, 0
    while (at := page.find("<", at)) >= 0:
        tag = pattern.match(page, at)
        if not tag and (tag := _PLAIN_TAG.match(page, at)):
            pattern = _PLAIN_TAG
        if tag and tag[0].endswith(_END):
            return  # never closed, so it is text
        if tag:
            yield tag
        at = tag.end() if tag else at + 1


def _parse(page: str) -> tuple[list[_Node], list[tuple[int, str]]]:
    """Elements in page order, and pieces of text, each with its element's number; -1 marks the end of a block."""
    page = _HIDDEN.sub("", page + _END)
    root = _Node("body", None, False, False)
    nodes, stack, texts = [root], [0], []
    open_tags: dict[str, int] = {}

    def pop() -> None:
        node = nodes[stack.pop()]
        node.end = len(nodes)
        open_tags[node.tag] -= 1

    def close(tags: set[str], scopes: frozenset[str] = frozenset()) -> None:
        """End the outermost open element of these tags within the nearest scope, and all inside it."""
        if any(open_tags.get(t) for t in tags):
            depth = next((i for i in range(len(stack) - 1, 0, -1) if nodes[stack[i]].tag in tags or nodes[stack[i]].tag in scopes), 0)
            if depth and nodes[stack[depth]].tag in tags:
                while len(stack) > depth:
                    pop()

    at = 0
    for tag in _tags(page):
        if tag.start() > at:
            texts.append((stack[-1], page[at:tag.start()]))
        at = tag.end()
        ends, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in _MATH:
            continue
        if name not in _INLINE:
            texts.append((-1, ""))
        if name in ("html", "body", "head"):
            continue
        if ends:
            close({name})
            continue
        if name in _BREAKS_P:
            close({"p"}, _SCOPES)
        elif name in _CLOSES:
            close(_CLOSES[name], _SCOPES - _CLOSES[name])
        parent = nodes[stack[-1]]
        parent.tags += 1
        if name in _VOID:
            continue
        nodes.append(_Node(name, parent, _is_aside(name, parent), _has_aside_name(name, attributes)))
        stack.append(len(nodes) - 1)
        open_tags[name] = open_tags.get(name, 0) + 1
    texts.append((stack[-1], page[at:].removesuffix(_END)))
    while len(stack) > 1:
        pop()
    root.end = len(nodes)
    _set_asides(nodes, texts)
    return nodes, texts


def _measure(nodes: list[_Node], texts: list[tuple[int, str]]) -> None:
    """Composite text density of every element, and the sum over its children.

    The density is characters per tag, weighed down by the share of characters
    and tags that belong to links.
    """
    for number, text in texts:
        if number >= 0 and not nodes[number].aside:
            nodes[number].chars += len(text.strip())
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent and not node.aside:
            node.parent.chars += node.chars
            node.parent.tags += node.tags
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    body = nodes[0]
    body_links = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        chars, tags, links, link_tags = node.chars, max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        if chars and not node.aside:
            base = math.log(chars / max(1, chars - node.link_chars) * node.link_chars + body_links * chars + math.e)
            node.density = chars / tags * max(0.0, math.log(chars / links * tags / link_tags + 1e-9) / base)
        node.sum = node.sum or node.density  # an element without children stands for itself
        if node.parent:
            node.parent.sum += node.density


def _article(nodes: list[_Node]) -> list[int]:
    """Elements whose subtrees make the article.

    The subtree with the largest sum is the core.  Neighbours along its path to
    the body belong to the article as well, but those made up mostly of links
    only if they reach the least density on that path.  An <article> or <main>
    around the core counts whole.
    """
    core = max(range(len(nodes)), key=lambda i: (nodes[i].sum, -i))
    around = _within(nodes[core], "article") or _within(nodes[core], "main")
    if around:
        return [nodes.index(around)]
    path = []
    node = nodes[core]
    while node:
        path.append(node)
        node = node.parent
    threshold = min(n.density for n in path)
    on_path = set(map(id, path))
    return [i for i, n in enumerate(nodes) if i == core or (
        id(n) not in on_path and n.parent and id(n.parent) in on_path and n.parent is not nodes[core]
        and (2 * n.link_chars < n.chars or n.density >= threshold > 0))]


def main_text(page: bytes) -> str:
    """The article of an HTML page, one line for each block of text; empty if there is none.

    Character references are decoded and white space within a block becomes one space.
    """
    nodes, texts = _parse(page.decode())
    _measure(nodes, texts)
    inside = [False] * len(nodes)
    for i in _article(nodes):
        inside[i:nodes[i].end] = [True] * (nodes[i].end - i)
    blocks, block = [], []
    for number, text in [*texts, (-1, "")]:
        if number < 0:
            line = " ".join(html.unescape("".join(block)).split())
            if line:
                blocks.append(line)
            block = []
        elif inside[number] and not nodes[number].aside:
            block.append(text)
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Put `text`, the page's article, in the place of the column html; null pages have an empty one."""
    return map_texts(pages, lambda texts: [list(map(main_text, texts))], "text string", text="html")
