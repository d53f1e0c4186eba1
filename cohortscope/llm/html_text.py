"""The main text of web pages, by two passes of rules over their blocks.

A page is cut into blocks at its block-level tags. The first pass decides on each
block by itself: markup that names a menu, footer, advert and so on, or many links,
make it boilerplate; enough length and stop words make it text; what is short or
has few stop words stays open. The second pass gives open blocks the label of the
nearest decided neighbour. The ends of an article element count as text there, and
the ends of the page as boilerplate.

A long block with next to no known stop word is in a language that is not among the listed
ones, and is text if it has few links.

Only links that lead somewhere count as such. Within an article, headings, items and
paragraphs may be links; there it takes a row of them to make a list of links.

Forms, headers and elements named like a sidebar or widget often wrap a whole page.
They are boilerplate unless they hold an article or main element. On a page without
such elements, and within them where they have no other long text, those with most of the
page's long text aren't boilerplate either; on a page without such elements none is if
no long text were left. Comments, consent notices and links to related
pages stay boilerplate, as their parts are often article elements themselves, unless they
hold the page's only article and there is no long text besides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby, zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT_CHARS = 70
LINK_SHARE = 0.5
STOP_SHARE = 0.15
NO_STOP_SHARE = 0.05
LINKS_IN_A_LIST = 3

# Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STOP_WORDS = frozenset("""
a about all an and are as at be but by can for from had has have he her his i if in is it its more not of on
one or she so that the their there they this to was we were what when which who will with would you
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus
pour qu que qui sa se ses son sont sur un une vous y
aber als am auch auf aus bei das dass dem den der die ein eine einen einer es für hat ich ihr im ist mit nach
nicht noch nur oder sein sich sie sind um und von vor war wie wir wird zu zum zur über
al como con del el ella ellos era esta este ha hay las lo los muy más no o para pero por sin sobre su sus
también todo y ya
che chi come con da dal della delle di e gli ha hanno i il in non nel nella per più questo sono una uno
ao aos as com da das do dos em foi não na nas no nos o os pela pelo são seu sua um uma você
aan bij dat deze dit een en het hij ik maar met niet of ook op te van voor was wordt zijn
ale być co czy dla do i jak jako jest już która które który na nie o od po przez się są tak to tym w z za że
а без был была были было бы в во все для до его ее если же за и из или их к как когда мы на не но о он она они от по
при с со так также то только у что это я
""".split())

# Elements whose content is never text, and elements that hold boilerplate.
UNSEEN = frozenset(["head", "noscript", "template", "select", "button", "svg", "iframe", "object",
                    "canvas", "audio", "video", "dialog", "datalist"])
ASIDE = frozenset(["nav", "footer", "aside", "menu"])
MAIN = frozenset(["article", "main"])
VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
                  "track", "wbr"])
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter
output q ruby rp rt s samp small span strike strong sub sup time tt u var wbr""".split())

# Whole names in a class, id or role that say what an element holds, and those that say where it stands.
ASIDE_NAMES = frozenset("""comment comments comment-list comment-respond comments-area comments-section consent cookie
cookie-banner cookie-bar cookie-consent cookie-notice cookies discussion disqus disqus-thread outbrain post-comments
related related-articles related-posts replies respond taboola""".split())
WRAPPER_NAMES = frozenset("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs
complementary contentinfo footer left-sidebar login main-footer main-menu main-nav main-navigation menu modal nav
nav-links nav-menu navbar navigation newsletter newsletter-signup notice notices notification page-footer pagination
popup post-navigation promo promotion right-sidebar search search-form share share-buttons sharing sidebar
sidebar-left sidebar-right signup site-footer site-nav site-navigation social social-links social-share sponsor
sponsored subscribe subscription toolbar widget widget-area""".split())
HEADER_NAMES = frozenset(["header", "main-header", "masthead", "page-header", "site-header", "topbar"])

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
  | <(?P<raw>script|style|textarea|title|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>
  | <(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)(?P<rest2>[^>]*)(?:>|\Z)
  | (?P<text>[^<]+|<)
""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
_ANCHOR = re.compile(r"<(/?)a(?=[\s/>])", re.IGNORECASE)
_HREF = re.compile(r"(?:^|[\s\"'/])href\s*=", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")  # one such letter says as much as three others
_WORD = re.compile(r"[^\W\d_]+")


# Whether an element is boilerplate: no, because of what its article stands in, or by itself.
NOT_ASIDE, AROUND, ASIDE_ITSELF = range(3)


@dataclass
class Block:
    aside: int
    main: int  # which article or main element it is in; 0 for none
    wrapper: int = 0  # the innermost one it is in; 0 for none
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class Wrapper:
    outer: int
    within: bool = False  # an article or main element
    article: bool = False  # whether it holds one
    main: bool = False
    chars: int = 0  # of long text


def _names(attributes: str) -> set[str]:
    return {name for value in _NAMES.findall(attributes) for name in value.strip("\"'").lower().replace("_", "-").split()}


def _is_long(block: Block) -> bool:
    size = len(block.text)
    if size < SHORT_CHARS:
        size += 2 * len(_DENSE.findall(block.text))
    return size >= SHORT_CHARS and block.linked <= LINK_SHARE * len(block.text)


def _mark_wrapped(found: list[Block], wrappers: list[Wrapper]) -> None:
    """Marks the blocks in wrappers that are boilerplate."""
    long = [b for b in found if not b.aside and _is_long(b)]
    for block in long:
        wrappers[block.wrapper].chars += len(block.text)
    for wrapper in wrappers[:0:-1]:
        wrappers[wrapper.outer].chars += wrapper.chars
    articles = any(b.main and not b.aside for b in found)
    mains = any(w.main for w in wrappers)  # then articles elsewhere are teasers
    for by_share in (False, True):
        closed = [False]
        for w in wrappers[1:]:
            most = by_share and (w.within or not articles) and 2 * w.chars > wrappers[0].chars
            holds = w.main or w.article and not mains or most
            closed.append(closed[w.outer] or not holds)
        left = [b for b in long if not closed[b.wrapper]]
        if any(b.main for b in left):
            break
    if left or articles or not long:
        for block in found:
            block.aside = block.aside or (ASIDE_ITSELF if closed[block.wrapper] else NOT_ASIDE)


def _never_closed(html: str) -> set[int]:
    """Where anchors begin that have no end before the next one begins."""
    anchors = list(_ANCHOR.finditer(html))
    return {a.start() for a, following in zip_longest(anchors, anchors[1:]) if not a[1] and not (following and following[1])}


def blocks(html: str) -> list[Block]:
    """The blocks of a page that hold text, in its order."""
    loose = _never_closed(html)
    found: list[Block] = []
    wrappers = [Wrapper(0)]  # the first is the page
    open_tags: list[tuple[str, bool, int, int, int]] = [("", False, NOT_ASIDE, 0, 0)]  # name, unseen, aside, main, wrapper
    still_open = Counter()  # how many tags of each name
    block, mains, breaks = Block(NOT_ASIDE, 0), 0, 0
    link, ends_with_block = False, False

    def finish() -> None:
        nonlocal block, link
        link = link and not ends_with_block
        block.text = " ".join(unescape("".join(block.parts)).split())
        if block.text:
            found.append(block)
        _, _, aside, main, wrapper = open_tags[-1]
        block = Block(aside, main, wrapper)

    for token in _TOKEN.finditer(html):
        if (text := token["text"]) is not None:
            if not open_tags[-1][1]:
                block.parts.append(text)
                block.linked += len(text) if link else 0
                breaks = breaks if text.isspace() else 0
            continue
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        ends = bool(token["end"] or token["end2"])
        if tag == "br":
            breaks += 1
            block.parts.append(" ")
            if breaks == 2:
                finish()
            continue
        if tag == "a":
            link = not ends and bool(_HREF.search(token["rest"] or token["rest2"] or ""))
            ends_with_block = token.start() in loose
        if tag in INLINE:
            names = _names(token["rest"] or "") if not ends and tag != "a" and token["rest"] else ()
            if not names or ASIDE_NAMES.isdisjoint(names) and WRAPPER_NAMES.isdisjoint(names):
                continue
        breaks = 0
        if ends:
            while still_open[tag]:
                closed = open_tags.pop()[0]
                still_open[closed] -= 1
                if closed == tag:
                    break
        elif tag not in VOID and tag != "p":
            _, unseen, aside, main, wrapper = open_tags[-1]
            names = _names(token["rest"] or token["rest2"] or "")
            header = tag == "header" or not names.isdisjoint(HEADER_NAMES)
            if tag in MAIN:
                mains += 1
                main = mains
                aside = AROUND if aside and tag != "main" else NOT_ASIDE
                kind, outer = tag, wrapper
                wrappers[0].main = wrappers[0].main or tag == "main"
                while outer and not aside and not getattr(wrappers[outer], kind):
                    setattr(wrappers[outer], kind, True)
                    outer = wrappers[outer].outer
            elif tag != "body":
                if tag in ASIDE or not names.isdisjoint(ASIDE_NAMES):
                    aside = ASIDE_ITSELF
                if tag == "form" or not names.isdisjoint(WRAPPER_NAMES) or header and not main:
                    wrappers.append(Wrapper(wrapper, main > 0))
                    wrapper = len(wrappers) - 1
            open_tags.append((tag, unseen or tag in UNSEEN, aside, main, wrapper))
            still_open[tag] += 1
        if tag == "body":  # a head that was never closed ends here
            open_tags[:] = [("", False, NOT_ASIDE, 0, 0)]
            still_open.clear()
        finish()
    finish()
    if mains == 1 and not any(_is_long(b) for b in found if not b.aside):
        for b in found:
            b.aside = NOT_ASIDE if b.aside == AROUND else b.aside
    _mark_wrapped(found, wrappers)
    return found


def _is_linked(block: Block) -> bool:
    return block.linked > LINK_SHARE * len(block.text)


def _listed_links(page: list[Block]) -> set[int]:
    """The blocks that stand in a row of links within one article."""
    found: set[int] = set()
    for _, row in groupby(range(len(page)), lambda i: (page[i].main, _is_linked(page[i]))):
        places = list(row)
        if _is_linked(page[places[0]]) and len(places) >= LINKS_IN_A_LIST:
            found.update(places)
    return found


def first_label(block: Block, listed: bool) -> bool | None:
    """True for text, False for boilerplate, None where the block alone doesn't tell.

    ``listed`` says whether it stands in a row of links.
    """
    if block.aside or _is_linked(block) and (listed or not block.main):
        return False
    if not _is_long(block):
        return None
    words = _WORD.findall(block.text.lower())
    known = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    return True if known >= STOP_SHARE or known < NO_STOP_SHARE else None


def main_text(html: str) -> str:
    """The blocks that are text, joined by blank lines."""
    page = blocks(html)
    listed = _listed_links(page)
    first = [first_label(b, i in listed) for i, b in enumerate(page)]

    def seen(order: range) -> list[tuple[int, bool]]:
        """For each block the distance to the last decided one before it in this order, and its label."""
        out, distance, label, main = [(0, False)] * len(page), 0, False, 0
        for i in order:
            if page[i].main != main:
                main = page[i].main
                distance, label = (0, True) if main else (distance, False)
            distance += 1
            out[i] = distance, label
            if first[i] is not None and not (main and page[i].aside):  # an advert ends no article
                distance, label = 0, first[i]
        return out

    before, after = seen(range(len(page))), seen(range(len(page) - 1, -1, -1))
    kept = []
    for block, label, (far, left), (near, right) in zip(page, first, before, after, strict=True):
        if label is None:
            label = (left or right) if far == near else left if far < near else right
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``.

    White space within a block becomes one space, character references are decoded,
    and blocks are joined by an empty line. The whole page is read, however long. A
    null or empty page, or one without text, gives an empty text. An existing column
    of that name is replaced; repeated rows stay; an empty table gives an empty result.
    """
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda html: main_text(html or ""))

    return pages.withColumn(text_col, F.pandas_udf(extracted, "string")(F.coalesce(html_col, F.lit(""))))
