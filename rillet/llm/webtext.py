"""Main text of web pages by tag-path ratios.

A tag path is the chain of tags from the root to a piece of text.  The parts of
a page that hold its article share few paths with much text and punctuation;
menus, notices and adverts have many short texts.  Per path, text length and
punctuation are summed and divided by the number of its nodes.  Both ratios are
smoothed along the page, fused into one score, and paths over a threshold choose
the content nodes.

Tags and names such as ``nav`` or ``sidebar`` are hints: they lower the scores
inside, and what they mark is left out, unless it turns out to hold the content
itself.  The body of the article is the smallest element that holds nearly all
content nodes; its short paragraphs and headings belong to it, whatever their own
ratio.  Content nodes beside it belong to the article too, each with the largest
element around it that doesn't hold the body, or the headings before it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from rillet.llm.common import slices
from rillet.session import ship_package

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)", re.S)
#: Elements whose content isn't text.
RAW = frozenset("script style template noscript textarea title iframe object svg math canvas audio video head".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements, and words in class, id or role, that mark what is beside an article.
ASIDE_TAGS = frozenset("nav header footer aside form button select menu dialog".split())
ASIDE_WORDS = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies
    disqus footer header menu modal nav navbar navigation newsletter notice popup promo promoted related replies respond
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split())
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
UNSEEN = re.compile(r"style\s*=\s*(?:\"[^\"]*|'[^']*)display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
QUOTED = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*')")
SPACES = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、]")
#: A new one of these closes an open one beside it.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
            "option": "option"}


#: What an element's tag and names say: nothing, that it may be beside the article, or that it is.
NO, MAYBE, YES = range(3)
#: Scores inside a hinted element count this much.
DOUBT = 0.3


class Element:
    __slots__ = ("tag", "parent", "path", "hint", "weight", "main")

    def __init__(self, tag: str, parent: Element | None, path: int, hint: int):
        self.tag, self.parent, self.path, self.hint = tag, parent, path, hint
        self.weight, self.main = 0.0, tag in ("article", "main")


def hint_of(tag: str, attributes: str) -> int:
    """Whole names such as ``sidebar`` say more than parts of names, as in ``has-sidebar``."""
    if tag in ASIDE_TAGS:
        return MAYBE if tag == "form" else YES
    if not attributes or tag in ("html", "body", "main", "article"):
        return NO
    if UNSEEN.search(attributes) or HIDDEN.search(QUOTED.sub("= ", attributes)):
        return YES
    names = " ".join("".join(found) for found in ATTRIBUTE.findall(attributes)).split()
    if any(name.lower() in ASIDE_WORDS for name in names):
        return YES
    return MAYBE if any(word.lower() in ASIDE_WORDS for name in names for word in WORD.findall(name)) else NO


def blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements, parents first, and its blocks of text in order, each with the element it stands in."""
    root = Element("", None, 0, NO)
    here, owner, text, out = root, root, [], []
    elements, paths = [root], {}

    def end_block() -> None:
        line = SPACES.sub(" ", html.unescape("".join(text))).strip()
        if line:
            out.append((owner, line))
        text.clear()

    at, size = 0, len(page)
    while at < size:
        found = TOKEN.search(page, at)
        stop = found.start() if found else size
        if stop > at:
            if not text:
                owner = here
            text.append(page[at:stop])
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            open_ = here
            while open_.parent is not None and open_.tag != tag:
                open_ = open_.parent
            if open_.parent is not None:
                if tag not in INLINE or open_ is here:
                    here = open_.parent
                elif open_.tag == tag and all(t in INLINE for t in _between(here, open_)):
                    here = open_.parent
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else size if tag in ("script", "style") else at
            continue
        if tag in VOID or attributes.endswith("/") and tag not in INLINE and tag not in ("p", "div", "li"):
            continue
        if tag not in INLINE:
            while here.tag in INLINE and here.parent is not None:  # an unclosed inline element ends with its block
                here = here.parent
            if here.tag in SIBLINGS.get(tag, "").split():
                here = here.parent
        # A path is known by its number, so deep nesting takes no more memory than flat pages.
        here = Element(tag, here, paths.setdefault((here.path, tag), len(paths) + 1), hint_of(tag, attributes))
        elements.append(here)
    end_block()
    return elements, out


def _between(low: Element, high: Element) -> Iterator[str]:
    while low is not high:
        yield low.tag
        low = low.parent


def path_scores(found: list[tuple[Element, str]], spread: float = 1.0) -> np.ndarray:
    """Fused text and punctuation ratios of each block's tag path, smoothed along the page."""
    paths = [element.path for element, _ in found]
    names, path = np.unique(paths, return_inverse=True)
    nodes = np.bincount(path)
    length = np.array([len(line) for _, line in found], float)
    marks = np.array([len(PUNCTUATION.findall(line)) for _, line in found], float)
    near = np.arange(-2, 3)
    kernel = np.exp(-near ** 2 / (2 * spread ** 2))
    kernel /= kernel.sum()
    text_ratio, mark_ratio = (
        np.convolve((np.bincount(path, weights=x) / nodes)[path], kernel, "full")[2:len(found) + 2] for x in (length, marks))
    return text_ratio * (mark_ratio + 0.1)


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by line ends; empty for a null page or one without text."""
    elements, found = blocks(page or "")
    if not found:
        return ""
    for element in reversed(elements):
        if element.parent:
            element.parent.main |= element.main
    hinted = _inherit(elements, lambda e: e.hint != NO and not e.main)
    owners = [element for element, _ in found]
    score = path_scores(found) * np.array([DOUBT if hinted[e] else 1.0 for e in owners])
    content = score >= score.mean() * 0.5

    def weigh(keep: np.ndarray) -> float:
        for element in elements:
            element.weight = 0.0
        for chosen, (element, line) in zip(keep, found):
            element.weight += len(line) if chosen else 0
        for element in reversed(elements):
            if element.parent:
                element.parent.weight += element.weight
        return elements[0].weight

    total = weigh(content)
    # Part of a name was a wrong hint if its element holds most of the content, and every hint was on one that holds the main element.
    aside = _inherit(elements, lambda e: e.hint != NO and not e.main and (e.hint == YES or e.weight < 0.5 * total))
    content &= np.array([not aside[e] for e in owners])
    total = weigh(content)
    if not total:
        return ""
    # Climb from the heaviest text to the smallest element that holds nearly all content.
    holder = max(owners, key=lambda e: e.weight)
    while holder.weight < 0.9 * total and holder.parent is not None:
        holder = holder.parent
    scope = _enclosing(holder, "article main") or _enclosing(holder, "div section td body html") or _root(holder)
    above = set(_upwards(scope))
    inside = _inherit(elements, lambda e: e is scope)
    parts = {scope} | {_beside(e, above) for keep, e in zip(content, owners) if keep and not inside[e]}
    whole = _inherit(elements, lambda e: e in parts)
    taken = [not aside[e] and (bool(keep) or whole[e]) for keep, e in zip(content, owners)]
    for i in range(len(found) - 2, -1, -1):
        if taken[i + 1] and not taken[i] and not aside[owners[i]] and not inside[owners[i + 1]]:
            taken[i] = _enclosing(owners[i], "h1 h2 h3 h4 h5 h6") is not None
    return "\n".join(line for take, (_, line) in zip(taken, found) if take)


def _inherit(elements: list[Element], marks: Callable[[Element], bool]) -> dict[Element, bool]:
    """For each element, whether it or one around it is marked."""
    found = {None: False}
    for element in elements:
        found[element] = found[element.parent] or marks(element)
    return found


def _enclosing(element: Element | None, tags: str) -> Element | None:
    while element is not None and element.tag not in tags.split():
        element = element.parent
    return element


def _root(element: Element) -> Element:
    while element.parent is not None:
        element = element.parent
    return element


def _upwards(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _beside(element: Element, above: set[Element]) -> Element | None:
    """The largest element around ``element``, itself included, that isn't one of ``above``."""
    part = None
    while element is not None and element not in above:
        part, element = element, element.parent
    return part


def extract_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_col`` (replaced if the table has it already).

    The whole page is read.  A null page has an empty text; repeated rows stay.
    """
    ship_package(pages.sparkSession)
    rows = pages.drop(text_col) if text_col != html_col else pages
    fields = [field for field in rows.schema.fields if field.name != text_col]
    schema = StructType([*fields, StructField(text_col, StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, html_col)):
            text = pa.array([main_text(page) for page in batch[html_col].to_pylist()], pa.string())
            kept = [name for name in batch.schema.names if name != text_col]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), text], names=[*kept, text_col])

    return rows.mapInArrow(extract, schema)
