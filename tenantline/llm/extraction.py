"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas, discounted by the
share of its text that is link text, and passes them to the elements above it.
The best container and those of its siblings that carry text of their own are
kept; an enclosing article element is taken whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import tables

# Comments, declarations, elements whose content is no markup, then tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|noscript|template|svg|math|iframe|textarea|title|object|canvas)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?", re.I | re.S)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
# Elements that never hold article text.
_OUTSIDE = frozenset("nav footer aside form menu button select dialog head label fieldset".split())
# Words in class, id or role that mark parts around an article.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banners?|sidebars?|side|menus?|nav(?:bar|igation)?"
    r"|breadcrumbs?|footers?|masthead|comments?|replies|respond|disqus|cookies?|consent|notices?|popups?|modal|overlay"
    r"|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|widgets?|toolbar|pagination|pager"
    r"|complementary|contentinfo|search|alert|gdpr)(?=$|[\s_-])", re.I)
# Those of them that are words of articles too, and words that name a part of a page beside them.
_TOPICS = frozenset("""alert banner banners consent login menu menus notice notices promotion promotions related recommended
    replies respond search share sharing side signup social subscription""".split())
_PARTS = frozenset("""area articles bar block blocks body box button buttons card cards container content group header icon icons inner
    item items left link links list main media outer panel posts right row section slot stories title top wrap wrapper""".split())
# What an open element of each kind is closed by, besides its own end tag.
_CLOSED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
              "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"}}
_SCOPES = frozenset("article section div main table ul ol dl blockquote td th body aside nav footer header form".split())


#: How far up a paragraph's points reach; what is left of them further up decides nothing.
REACH = 100


def _around(names: str) -> tuple[bool, bool]:
    """Whether class, id and role put an element around the article, and whether that is in doubt.

    It is in doubt for a name such as ``social-history``, where the listed word may be a topic.
    """
    doubt = False
    for name in names.lower().split() if _AROUND.search(names) else ():
        if _AROUND.search(name):
            words = [w for w in re.split(r"[_-]+", name) if w and not w.isdigit()]
            listed = {w for w in words if _AROUND.search(w)}
            if not listed <= _TOPICS or all(w in listed or w in _PARTS for w in words):
                return True, False
            doubt = True
    return False, doubt


class _Tree:
    """Elements in page order, and the blocks of text under them."""

    def __init__(self):
        self.tags, self.parents, self.outside, self.doubtful = ["#page"], [-1], [False], [False]
        # Of each element: whether it lies in an article, the block that its text belongs to, and the place in the stack of the
        # nearest element that a new block may close or that shields those above it.
        self.within, self.owner, self.closable = [False], [0], [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters within links


def _parse(page: str) -> _Tree:
    tree, stack, links, opened = _Tree(), [0], 0, Counter()
    run: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            tree.blocks.append((tree.owner[stack[-1]], text, min(linked, len(text))))
        run.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        for e in stack[depth:]:
            links -= tree.tags[e] == "a"
            opened[tree.tags[e]] -= 1
        del stack[depth:]

    def text(piece: str) -> None:
        nonlocal linked
        if tree.outside[stack[-1]]:
            return
        run.append(piece)
        if links:
            linked += len(piece)

    done = 0
    for m in _MARKUP.finditer(page):
        if m.start() > done:
            text(page[done:m.start()])
        done = m.end()
        tag = (m.group(3) or "").lower()
        if not tag:
            continue
        if m.group(2):
            at = next(i for i in range(len(stack) - 1, 0, -1) if tree.tags[stack[i]] == tag) if opened[tag] else 0
            if at:
                if any(tree.tags[e] in _BLOCKS for e in stack[at:]):
                    flush()
                close(at)
            continue
        if tag == "br":
            text(" ")
            continue
        block = tag in _BLOCKS
        if block:
            flush()
            i = tree.closable[stack[-1]]
            while i:
                open_tag = tree.tags[stack[i]]
                if tag in _CLOSED_BY.get(open_tag, ()):
                    close(i)
                    break
                i = 0 if open_tag in _SCOPES else tree.closable[stack[i - 1]]
        if tag in _VOID:
            continue
        names = " ".join(x for found in _NAMED.findall(m.group(4)) for x in found if x)
        above = stack[-1]
        within = tree.within[above]
        around, doubt = _around(names) if tag not in ("html", "body", "article", "main") else (False, False)
        away = tag in _OUTSIDE or tag == "header" and not within or _HIDDEN.search(m.group(4)) is not None or around or doubt and not within
        e = len(tree.tags)
        tree.tags.append(tag)
        tree.parents.append(above)
        tree.outside.append(away or tree.outside[above])
        tree.doubtful.append(doubt)
        tree.within.append(within or tag in ("article", "main"))
        tree.owner.append(e if block else tree.owner[above])
        tree.closable.append(len(stack) if tag in _CLOSED_BY or tag in _SCOPES else tree.closable[above])
        stack.append(e)
        opened[tag] += 1
        links += tag == "a"
    if done < len(page):
        text(page[done:])
    flush()
    return tree


def _without_link_lists(tree: _Tree) -> list[tuple[int, str, int]]:
    """The blocks of text but for those in doubtful elements that are links for the most part."""
    if True not in tree.doubtful:
        return tree.blocks
    n = len(tree.tags)
    length, linked, away = [0] * n, [0] * n, [False] * n
    for owner, text, in_links in tree.blocks:
        length[owner] += len(text)
        linked[owner] += in_links
    for e in range(n - 1, 0, -1):
        length[tree.parents[e]] += length[e]
        linked[tree.parents[e]] += linked[e]
    for e in range(1, n):
        away[e] = away[tree.parents[e]] or tree.doubtful[e] and 4 * linked[e] >= length[e]
    return [b for b in tree.blocks if not away[b[0]]]


def main_text(page: str | None) -> str:
    """The article's blocks in page order with an empty line between them, or an empty text."""
    if not page:
        return ""
    tree = _parse(page)
    tree.blocks = _without_link_lists(tree)
    n = len(tree.tags)
    points, length, linked = [0.0] * n, [0] * n, [0] * n
    for owner, text, in_links in tree.blocks:
        worth = (1 + text.count(",") + len(text) / 100) * (1 - in_links / len(text))
        # A paragraph's own element passes its points up whole, then ever less of them.
        e = tree.parents[owner] if tree.tags[owner] in ("p", "pre", "li", "td", "blockquote") else owner
        share = 1.0
        while e >= 0 and share <= REACH:
            points[e] += worth / share
            share += 1
            e = tree.parents[e]
        length[owner] += len(text)
        linked[owner] += in_links
    for e in range(n - 1, 0, -1):  # children come after their parents
        length[tree.parents[e]] += length[e]
        linked[tree.parents[e]] += linked[e]
    if not length[0]:
        return ""
    score = [p * (1 - linked[e] / length[e]) if length[e] else 0.0 for e, p in enumerate(points)]
    best = max(range(n), key=lambda e: (score[e], -e))
    enclosing, e = -1, best
    while e >= 0:
        if tree.tags[e] in ("article", "main") and (enclosing < 0 or tree.tags[e] == "article"):
            enclosing = e
        e = tree.parents[e]
    kept = {enclosing if enclosing >= 0 else best}
    if enclosing < 0 and best:
        for e in range(1, n):
            heading = tree.tags[e] in ("h1", "h2", "h3", "h4", "p", "blockquote", "pre", "ul", "ol", "table")
            mostly_text = length[e] and linked[e] < length[e] / 4
            if tree.parents[e] == tree.parents[best] and mostly_text and (heading or score[e] >= score[best] / 5):
                kept.add(e)
    inside = [False] * n
    for e in range(n):
        inside[e] = e in kept or (e > 0 and inside[tree.parents[e]])
    return "\n\n".join(text for owner, text, _ in tree.blocks if inside[owner])


def _extractor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, pages in tables.pieces(batches):
        texts = [main_text(p) for p in pages]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["id", "text", "n_chars"])


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the ``keep`` columns, ``text`` and ``n_chars`` (its code points).

    A null or empty page, or one without text, gives an empty text.  Broken and
    truncated markup is read as far as it goes.  Repeated pages give repeated
    rows.
    """
    packed = pages.select(F.struct(*[F.col(c) for c in keep]).alias("kept"), F.col(html_col).alias("html"))
    schema = tables.with_id(packed.schema["kept"].dataType, "text string, n_chars long")
    return packed.mapInArrow(_extractor, schema).select("id.*", "text", "n_chars")


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_text(tables.read(spark, folder, "pages"))
