"""Main text of web pages, found by the ratio of text to tag paths.

All text that hangs from one path of tags (``body > article > p``) is alike: in an
article such a path has much text and punctuation for every node, in menus and
notices little. Per path, text length and punctuation are added up and divided
by its nodes (Wu et al., 2013, "Web content extraction via tag path ratios"). Both
are fused, smoothed with the ratio of the element that holds the path, and elements
whose paths stay under a share of the page's best are dropped. What HTML or
an element's own name calls a menu, notice or the like takes no part in this.

A page is one row and is read whole; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# Elements whose source is no text of the page.
UNREAD = "script|style|noscript|template|title|textarea|select|button|svg|iframe|object|canvas|audio|video"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output q ruby rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that hold content of their own, and those whose text can be a page's article.
HOLDERS = frozenset("body div section td".split())
ARTICLES = frozenset("article main".split())
# Elements for what surrounds an article.
SURROUNDINGS = frozenset("nav aside footer header form dialog menu".split())
# Of these, an article inside shows that they only wrap it or were never closed.
WRAPPERS = frozenset("nav header form".split())
# The same as classes, ids and roles name it.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted related respond search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar".split()
)
# An open element that the start of another one ends, and what shields it.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
PARAGRAPH = ({"p"}, {"article", "button", "div", "li", "section", "table", "td"})

# Smallest share of the best element's ratio that an element of the article has.
LEAST_SHARE = 0.25
# Largest share of link text in a list or paragraph outside article elements.
MOST_LINKED = 0.6

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-z][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
# Names such as "has-sidebar" tell what stands beside or inside an element, not what it is.
_LAYOUT = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]\S*")
_MARKS = re.compile(r"[.,;:!?…。、，！？؟।]")


class _Path:
    """A path of tags from the root, with what its text nodes add up to."""

    __slots__ = ("tag", "parent", "below", "noise", "linked", "holder", "block", "chars", "marks", "nodes", "link_chars")

    def __init__(self, tag: str, parent: _Path | None, noise: bool):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.below: dict[tuple, _Path] = {}
        self.linked = tag == "a" or (parent is not None and parent.linked)
        inside = parent is not None and parent.holder.tag in ARTICLES
        self.holder = self if parent is None or tag in ARTICLES or (tag in HOLDERS and not inside) else parent.holder
        self.block = parent.block if parent is not None and tag in INLINE else self
        self.chars = self.marks = self.nodes = self.link_chars = 0

    def child(self, tag: str, attributes: str) -> _Path:
        """The path of an element in this one; of attributes, only the class of a
        holder and what makes it noise set its path apart."""
        found = self.below.get((tag, attributes))
        if found is None:
            noise = self._is_noise(tag, attributes)
            named = _CLASS.search(attributes) if tag in HOLDERS else None
            alike = (tag, noise, named and named[0])
            found = self.below[tag, attributes] = self.below.setdefault(alike, _Path(tag, self, noise))
        return found

    def _is_noise(self, tag: str, attributes: str) -> bool:
        own = bool(attributes) and (_named_noise(attributes) or _HIDDEN.search(attributes) is not None)
        if tag in ARTICLES and self._only_wrapped():
            return own
        if self.noise or tag in ("html", "body"):
            return self.noise
        if tag in SURROUNDINGS and not (tag == "header" and self.holder.tag in ARTICLES):
            return True
        return own

    def _only_wrapped(self) -> bool:
        """Whether nothing but wrappers makes this path noise."""
        path = self
        while path is not None and path.noise:
            if path.tag in SURROUNDINGS - WRAPPERS or path.tag not in WRAPPERS and not path.parent.noise:
                return False
            path = path.parent
        return True

    def add(self, text: str) -> None:
        self.nodes += 1
        self.chars += len(text)
        self.marks += len(_MARKS.findall(text))

    def ratio(self) -> float:
        """Text for each node, raised by its punctuation."""
        return self.chars * (self.nodes + self.marks) / (self.nodes * self.nodes) if self.nodes else 0.0


def _named_noise(attributes: str) -> bool:
    return any(
        not NOISE_NAMES.isdisjoint(_WORDS.findall(_LAYOUT.sub("", value.lower()))) for _, value in _NAMED.findall(attributes)
    )


def _closed(stack: list[_Path], ended: set[str], shields: set[str]) -> None:
    """End the innermost open element of ``ended`` unless a shield is inside it."""
    for at in range(len(stack) - 1, 0, -1):
        if stack[at].tag in ended:
            del stack[at:]
            return
        if stack[at].tag in shields:
            return


def _text_nodes(html: str) -> Iterator[tuple[_Path | None, str]]:
    """Text in page order with its path; None stands for the edge of a block."""
    stack, at = [_Path("", None, False)], 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            yield stack[-1], html[at : token.start()]
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield None, ""
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
        elif tag not in VOID:
            if tag not in INLINE:
                _closed(stack, *PARAGRAPH)
                if tag in ENDS:
                    _closed(stack, *ENDS[tag])
            stack.append(stack[-1].child(tag, "" if tag == "a" else token[4] or ""))
    if at < len(html):
        yield stack[-1], html[at:]


def main_text(html: str | None) -> str:
    """The article of a page as one line; a null, empty or textless page gives ''."""
    nodes, paths = [], {}
    for path, source in _text_nodes(html or ""):
        if path is None:
            nodes.append((None, " "))
        elif not path.noise:
            text = unescape(source) if "&" in source else source
            nodes.append((path, text))
            if bare := text.strip():
                path.add(bare)
                path.block.link_chars += len(bare) * path.linked
                paths[path] = None
    holders: dict[_Path, list[_Path]] = {}
    for path in paths:
        holders.setdefault(path.holder, []).append(path)
    if any(holder.tag in ARTICLES for holder in holders):
        holders = {holder: inside for holder, inside in holders.items() if holder.tag in ARTICLES}
    scores, blocks = {}, {}
    for holder, inside in holders.items():
        whole = _Path("", None, False)
        for path in inside:
            whole.chars, whole.marks, whole.nodes = whole.chars + path.chars, whole.marks + path.marks, whole.nodes + path.nodes
            blocks[path.block] = blocks.get(path.block, 0) + path.chars
        free = 1 - sum(block.link_chars for block in {path.block for path in inside}) / whole.chars
        scores[holder] = free * (max(path.ratio() for path in inside) + whole.ratio()) / 2
    least = LEAST_SHARE * max(scores.values(), default=0.0)
    kept = {
        path
        for holder, inside in holders.items()
        if scores[holder] >= least
        for path in inside
        if holder.tag in ARTICLES or path.block.link_chars <= MOST_LINKED * blocks[path.block]
    }
    return " ".join("".join([text for path, text in nodes if path is None or path in kept or text.isspace()]).split())


@arrow_udf(T.StringType())
def _main_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extracted_text(html: str | Column) -> Column:
    """The main text of a column of HTML pages.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments of readers are left out. Character references are decoded, white
    space becomes one space, and blocks are joined by one space in page
    order. Null and empty pages, and pages without text, give ''.
    """
    return F.coalesce(_main_text(F.col(html) if isinstance(html, str) else html), F.lit(""))
