"""Main text of web pages by composite text density.

A page is read into a tree of elements. Parts that are never content
(scripts, navigation, forms, adverts, notices, comments) are left out by
their tag or class, unless an element with such a class holds the article
itself. Every remaining element gets a density: characters per
tag, lowered where links hold the characters. The element whose children's
densities sum highest, among those at least as dense as the page's body, is
the core of the article; an enclosing article or main element completes it.
Without one, the article may have several parts: those around the core that
are as dense as the sparsest element holding it belong to the text too.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

#: Elements left out with everything in them.
DROPPED_TAGS = frozenset("head title script style noscript template svg math iframe object nav header footer aside menu form "
                         "button select textarea dialog".split())
#: Whole classes, ids and roles, without hyphens and underscores, that mark an element as something other than the article.
DROPPED_NAMES = frozenset(name.replace("-", "") for name in (
    "ad ads adv advert adverts advertisement advertisements advertising ad-banner ad-block ad-box ad-container ad-slot ad-unit ad-wrapper "
    "banner sponsor sponsored sponsored-content promo promotion promoted promo-box "
    "nav navbar navigation menu main-nav main-menu main-navigation site-nav site-navigation top-nav nav-bar nav-menu nav-links post-navigation "
    "breadcrumb breadcrumbs pagination pager sidebar aside left-sidebar right-sidebar sidebar-left sidebar-right widget widget-area "
    "related related-posts related-articles related-content related-links related-stories recommended recommended-posts recommended-articles "
    "footer header masthead topbar toolbar site-footer site-header page-footer main-footer main-header global-footer global-header "
    "cookie cookies consent cookie-notice cookie-banner cookie-bar cookie-consent cookie-popup cookie-message consent-banner "
    "notice notices notification alert popup modal overlay "
    "newsletter subscribe subscription signup login newsletter-signup newsletter-form subscribe-form signup-form login-form "
    "social share sharing social-links social-media social-icons social-share share-buttons share-bar share-links "
    "comment comments disqus replies respond comment-list comments-area comments-section comment-section comment-form disqus-thread "
    "form search search-form search-box search-bar contentinfo complementary").split())
#: Elements that stay whatever they are named.
UNNAMED_TAGS = frozenset("html body article main".split())
#: Asides of fewer characters, such as an advert on a page with little text, are not taken for the article however short the rest is.
LEAST_ARTICLE_CHARS = 150
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                        "span strike strong sub sup time tt u var wbr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose content is plain characters up to their end tag.
RAW_TAGS = frozenset("script style textarea title noscript iframe".split())
#: An element of the key's kind ends an open one of the values.
ENDS_OPEN = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}

_MARKUP = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
_IN_TAG = re.compile(r""">|=\s*(["'])""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


#: Parts of a class that make it one for readers' comments, and those that only say whether there are any.
COMMENT_PARTS, ABOUT_COMMENTS = frozenset(["comment", "comments"]), frozenset(["with", "has", "no"])


class _TagEnds:
    """Finds the ends of a page's tags in one pass; values in quotes may hold ``>``."""

    def __init__(self, page: str):
        self.page = page
        self.unclosed = {'"': len(page), "'": len(page)}  # from where on no such quote is left

    def after(self, at: int) -> int:
        """Place of the ``>`` that ends the tag read up to ``at``; -1 if none is left."""
        while m := _IN_TAG.search(self.page, at):
            at = m.end()
            if not m[1]:
                return m.start()
            if at < self.unclosed[m[1]]:
                end = self.page.find(m[1], at)
                if end < 0:
                    self.unclosed[m[1]] = at
                else:
                    at = end + 1
        return -1


class _Element:
    __slots__ = ("tag", "parent", "first", "last", "chars", "tags", "link_chars", "link_tags", "children", "own_chars", "own_link_chars", "aside",
                 "comments")

    def __init__(self, tag: str, parent: _Element | None, first: int, aside: bool = False, comments: bool = False):
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.chars = self.tags = self.link_chars = self.link_tags = self.own_chars = self.own_link_chars = 0
        self.aside, self.comments = aside, comments
        self.children: list[_Element] = []


def _holds_comments(names: str) -> bool:
    parts = [set(name.replace("_", "-").split("-")) for name in names.split()] if "comment" in names else []
    return any(p & COMMENT_PARTS and not p & ABOUT_COMMENTS for p in parts)


def _is_aside(names: str) -> bool:
    """Whether an element's names say that it is not the article."""
    return _holds_comments(names) or not DROPPED_NAMES.isdisjoint(names.replace("-", "").replace("_", "").split())


def _names(tag: str, attributes: str) -> str:
    """An element's classes, id and role; none for headings, which often have their own words as id."""
    if "=" not in attributes or tag in HEADING_TAGS:
        return ""
    return " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()


def _read(page: str) -> tuple[_Element, list[str]]:
    """The tree below the page's root and its text pieces in page order; an element spans a range of pieces."""
    root = here = _Element("", None, 0)
    pieces: list[str] = []
    open_tags: dict[str, int] = {}
    dropped: _Element | None = None  # the outermost open element that is left out
    in_link, at, tag_ends = 0, 0, _TagEnds(page)

    def text(raw: str) -> None:
        if raw and dropped is None:
            piece = unescape(raw) if "&" in raw else raw
            pieces.append(piece)
            size = len(piece) - piece.count(" ")
            here.own_chars += size
            here.own_link_chars += size if in_link else 0

    def close(tag: str) -> None:
        nonlocal here, dropped, in_link
        while here.parent is not None:
            done, here = here, here.parent
            open_tags[done.tag] -= 1
            in_link -= done.tag == "a"
            done.last = len(pieces)
            if done is dropped:
                dropped = None
            elif dropped is None:
                here.children.append(done)
                if done.tag not in INLINE_TAGS:
                    pieces.append(" ")
            if done.tag == tag:
                break

    while at < len(page):
        m = _MARKUP.search(page, at)
        if m is None:
            text(page[at:])
            break
        text(page[at:m.start()])
        if m[0] == "<!--":
            end = page.find("-->", m.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        end = page.find(">", m.end()) if m[2] is None else tag_ends.after(m.end())
        if end < 0:  # no tag ends after this
            text(page[m.start():])
            break
        at = end + 1
        if m[2] is None:
            continue
        tag, attributes = m[2].lower(), page[m.end():end]
        if m[1]:
            if open_tags.get(tag):
                close(tag)
            continue
        if tag in VOID_TAGS:
            if tag not in INLINE_TAGS and dropped is None:
                pieces.append(" ")
            continue
        if tag not in INLINE_TAGS:
            if open_tags.get("p"):
                close("p")
            if here.tag == ENDS_OPEN.get(tag):
                close(here.tag)
            if tag == "body" and open_tags.get("head"):
                close("head")
            if dropped is None:
                pieces.append(" ")
        names = _names(tag, attributes) if dropped is None else ""
        here = _Element(tag, here, len(pieces), _is_aside(names), _holds_comments(names))
        open_tags[tag] = open_tags.get(tag, 0) + 1
        in_link += tag == "a"
        if dropped is None and tag in DROPPED_TAGS:
            dropped = here
        if tag in RAW_TAGS:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(page, at)
            at = end.start() if end else len(page)
    close("")
    root.last = len(pieces)
    return root, pieces


def _counted(root: _Element) -> list[_Element]:
    """All elements of a tree, parents before children, with their characters and tags counted."""
    elements = [root]
    for e in elements:  # grows while it is read
        e.chars, e.link_chars, e.tags, e.link_tags = e.own_chars, e.own_link_chars, 0, 0
        elements.extend(e.children)
    for e in reversed(elements):
        if e is not root:
            e.parent.chars += e.chars
            e.parent.tags += e.tags + 1
            e.parent.link_chars += e.link_chars
            e.parent.link_tags += e.link_tags + (e.tag == "a")
    return elements


def _without_asides(root: _Element, pieces: list[str]) -> list[_Element]:
    """The page's elements except asides; their text is blanked.

    An aside stays if it holds the longest article element, or most of that
    article's text. Where no article stands outside asides, one with most of
    the page's text stays too.
    """
    elements = _counted(root)
    if not any(e.aside for e in elements):
        return elements
    marked = [e for e in elements if e.tag == "article" and not e.aside] or [e for e in elements if e.tag == "main"]
    article = max(marked, key=lambda e: e.chars, default=None)
    around, up = set(), article
    while up is not None:
        around.add(up)
        up = up.parent
    hidden = article is None or any(e.aside and e.tag not in UNNAMED_TAGS for e in around)

    def stays(e: _Element) -> bool:
        if not e.aside or e.tag in UNNAMED_TAGS or e in around:
            return True
        if e.chars < LEAST_ARTICLE_CHARS:
            return False
        inside = article is not None and article.first <= e.first and e.last <= article.last
        whole = article.chars if inside else root.chars
        if e.comments:  # there may be more of them than of the article
            return e.chars == whole
        return (inside or hidden) and 2 * e.chars > whole

    left = [root]
    for e in left:  # grows while it is read
        for child in e.children:
            if not stays(child):
                pieces[child.first:child.last] = [""] * (child.last - child.first)
        e.children = [child for child in e.children if stays(child)]
        left.extend(e.children)
    return _counted(root)


def _density(e: _Element, body: _Element) -> float:
    """Characters per tag, scaled down by how much of the element is links."""
    chars, tags = e.chars, max(e.tags, 1)
    if not chars:
        return 0.0
    link_chars, link_tags = max(e.link_chars, 1), max(e.link_tags, 1)
    base = math.log(chars / max(chars - e.link_chars, 1) * e.link_chars + body.link_chars / max(body.chars, 1) * chars + math.e)
    return chars / tags * math.log(max(chars / link_chars * tags / link_tags, 1.0)) / math.log(max(base, 1.0001) + 1)


def _blocks(e: _Element, whole: _Element, pieces: list[str]) -> list[_Element]:
    """The blocks in an element, in page order; a run of bare text and inline elements is one too, but never holds ``whole``."""
    blocks: list[_Element] = []
    run, at = None, e.first
    for child in [*e.children, None]:
        end = e.last if child is None else child.first
        size = sum(len(p) - p.count(" ") for p in pieces[at:end])
        inline = child is not None and child is not whole and child.tag in INLINE_TAGS
        if run is None and (size or inline):
            run = _Element("", e, at)
            blocks.append(run)
        if run is not None:
            run.chars += size
            run.last = end
        if child is None:
            break
        at = child.last
        if inline:
            run.chars += child.chars
            run.tags += child.tags + 1
            run.link_chars += child.link_chars
            run.link_tags += child.link_tags + (child.tag == "a")
            run.last = at
        else:
            blocks.append(child)
            run = None
    return blocks


def _with_other_parts(core: _Element, body: _Element, pieces: list[str]) -> list[_Element]:
    """The core and all blocks around it that are as dense as the sparsest element from the body to the core, in page order.

    A heading belongs to the part that it stands before.
    """
    path = [core]
    while path[-1] is not body and path[-1].parent is not None:
        path.append(path[-1].parent)
    if path[-1] is not body:
        return [core]
    least = min(_density(e, body) for e in path)
    parts = [core]
    for inner, outer in zip(path, path[1:], strict=False):
        follows = False
        for block in reversed(_blocks(outer, inner, pieces)):
            follows = block is inner or _density(block, body) >= least or (follows and block.tag in HEADING_TAGS)
            if follows and block is not inner:
                parts.append(block)
    return sorted(parts, key=lambda e: e.first)


def _spaced(parts: list[_Element], pieces: list[str]) -> str:
    return " ".join(" ".join("".join(pieces[e.first:e.last]) for e in parts).split())


def main_text(page: str | None) -> str:
    """The article's text, white space runs as one space; empty for pages without any."""
    if not page:
        return ""
    root, pieces = _read(page)
    elements = _without_asides(root, pieces)
    # An article element with most of the page's text beside links is the article, however little it holds.
    article = max((e for e in elements if e.tag == "article"), key=lambda e: e.chars, default=None)
    if article is not None and 2 * (article.chars - article.link_chars) > root.chars - root.link_chars:
        return _spaced([article], pieces)
    body = next((e for e in elements if e.tag == "body"), root)
    density = {id(e): _density(e, body) for e in elements}
    least = density[id(body)]
    best, most = body, -1.0
    for e in elements:
        total = sum(density[id(c)] for c in e.children)
        if total > most and density[id(e)] >= least and e.tag not in INLINE_TAGS:
            best, most = e, total
    up: _Element | None = best
    while up is not None and up.tag not in ("article", "main"):
        up = up.parent
    parts = _with_other_parts(best, body, pieces) if up is None else [up]
    return _spaced(parts, pieces)


def extract_text(html: F.Column) -> F.Column:
    """Main-text column of a column of HTML pages; null pages give an empty text."""
    @F.arrow_udf("string")
    def compute(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())
    return compute(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, base_dir, "pages")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
