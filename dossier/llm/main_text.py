"""The main text of web pages, selected by their tag paths.

The blocks of an article share few root-to-leaf tag paths, and its paths hold
long, punctuated texts. For each path of a page, the length and the punctuation
of its blocks are summed and divided by their number; both ratios are smoothed
over neighbouring blocks and fused into one weight. Paths whose weight comes
near the page's largest are content, and so is whatever else stands in the
element that holds them all (headings, lists, short paragraphs). Where only the
page's body does, headings and what stands beside each of them are. Elements
that are no article by their tag, class, id or role never take part.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier.llm.tables import corpus_table, python_on_executors

# Weights from this part of the largest one on make a path content.
THRESHOLD = 0.3

TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>)""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
# Elements without an article's text, and words in class, id or role that say the same.
ASIDE = frozenset("aside button canvas datalist dialog footer form head header menu nav object select svg".split())
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs captcha comment comments consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter pagination "
    "sidebar sponsored subscribe toolbar topbar".split()
)
# These say so only in names of one or two words, and the last ones turn a name's meaning round.
WEAK_WORDS = frozenset(
    "alert hidden login modal notice notices overlay popup promo promoted recommended related reply replies respond search share "
    "sharing signup skip social sponsor widget".split()
)
TURNED = frozenset("has no not with without".split())
# Closing tags may be left out: a block ends an open paragraph, and these end an
# open one of their own list or table.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
HOLDERS = frozenset("dl menu ol table tbody tfoot thead ul".split())
CONTENT = frozenset(("article", "main"))


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int = 0  # characters within links
    aside: int = 0  # the innermost element around it that is set aside, by number; 0 for none


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, without those of elements that are no article."""
    open_: list[tuple[str, int]] = []  # tags with the innermost element that is set aside; -1 within a line of text
    around = [0]  # of each element set aside: the one around it
    path: tuple[str, ...] = ()
    found: list[Block] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(Block(path, text, linked, open_[-1][1] if open_ else 0))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not (open_ and open_[-1][1] < 0):
            parts.append(text)
            linked += len(text) * in_link

    while match := TOKEN.search(page, at):
        add(page[at : match.start()])
        at, (closing, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            add(" ")
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            if not closing and attributes and tag not in VOID and set_aside(tag, attributes, False):
                open_.append((tag, -1))
            elif closing and open_ and open_[-1] == (tag, -1):
                open_.pop()
            continue
        end_block()
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if closing:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
        elif tag not in VOID:
            if open_ and open_[-1][0] == "p":
                open_.pop()
            for k in range(len(open_) - 1, -1, -1) if tag in ENDS else ():
                if open_[k][0] in HOLDERS:
                    break
                if open_[k][0] in ENDS[tag]:
                    del open_[k:]
                    break
            in_article = any(t in CONTENT for t, _ in open_)
            aside = open_[-1][1] if open_ else 0
            if aside >= 0 and set_aside(tag, attributes, in_article):
                around.append(aside)
                aside = len(around) - 1
            open_.append((tag, aside))
        path = tuple(t for t, _ in open_)
    add(page[at:])
    end_block()
    wrappers = holding_the_article(found, around)
    return [b for b in found if b.aside in wrappers]


def holding_the_article(found: list[Block], around: list[int]) -> set[int]:
    """Which elements set aside hold the page's article after all, and 0.

    Whole pages stand in a form, or in an element whose class only mentions a
    sidebar. Such an element has an article element or the page's headline, most of the text of
    all articles (of the page, if it has no article element), and next to
    nothing of it is left without that element.
    """
    in_article = any(not CONTENT.isdisjoint(b.path) for b in found)
    own, headed = [0] * len(around), [in_article] * len(around)
    for b in found:
        if b.aside >= 0 and not (in_article and CONTENT.isdisjoint(b.path)):
            own[b.aside] += len(b.text) - min(b.linked, len(b.text))
            headed[b.aside] |= "h1" in b.path
    inside = own.copy()
    for k in range(len(around) - 1, 0, -1):
        inside[around[k]] += inside[k]
        headed[around[k]] |= headed[k]
    wrappers, outside = {0}, own[0]
    for k in range(1, len(around)):
        if headed[k] and around[k] in wrappers and 2 * inside[k] > inside[0] and 10 * outside < inside[k]:
            wrappers.add(k)
            outside += own[k]
    return wrappers


def set_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds no text of the article; an article may have a header of its own."""
    if tag in ASIDE and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("html", "body", *CONTENT):
        return False
    for name in " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if not TURNED.isdisjoint(words):
            continue
        if not ASIDE_WORDS.isdisjoint(words) or len(words) < 3 and not WEAK_WORDS.isdisjoint(words):
            return True
    return False


def content(found: list[Block]) -> list[Block]:
    """The blocks whose tag paths are content."""
    if not found:
        return []
    sums: dict[tuple, list[float]] = defaultdict(lambda: [0, 0, 0])
    for b in found:
        s = sums[b.path]
        s[0] += 1
        s[1] += len(b.text) - min(b.linked, len(b.text))
        s[2] += len(PUNCTUATION.findall(b.text))
    ratios = [(sums[b.path][1] / sums[b.path][0], sums[b.path][2] / sums[b.path][0]) for b in found]
    padded = [ratios[0], *ratios, ratios[-1]]
    weights: dict[tuple, float] = defaultdict(float)
    for k, b in enumerate(found):
        length, marks = ((padded[k][i] + 2 * padded[k + 1][i] + padded[k + 2][i]) / 4 for i in (0, 1))
        weights[b.path] += length * (1 + marks) / sums[b.path][0]
    least = THRESHOLD * max(weights.values())
    chosen = {p for p, w in weights.items() if w >= least}
    # The article element of each chosen path, or else the element that holds its blocks.
    holders = {next((p[: k + 1] for k, t in enumerate(p) if t in CONTENT), p[:-1]) for p in chosen}
    common = commonprefix(list(holders))
    in_body = not below_body(common)
    holders = {h for h in holders if below_body(h)} if in_body else {common}
    return [
        b
        for b in found
        if b.path in chosen or any(b.path[: len(h)] == h for h in holders) or in_body and b.path[-1:] in (("h1",), ("h2",), ("h3",))
    ]


def below_body(path: tuple[str, ...]) -> bool:
    """Whether an element is less than the page's body, which holds everything."""
    return len(path) > 2 or bool(CONTENT & set(path))


def main_text(page: str | None) -> str:
    return "\n".join(b.text for b in content(blocks(page or "")))


def with_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole page, and ``n_chars``.

    Blocks stand in page order, one on a line, with character references
    decoded and white space collapsed. NULL, empty and textless pages have an
    empty text. All rows and columns stay; columns with the two names are replaced.
    """
    python_on_executors(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return pages.withColumn("text", extract(source)).withColumn("n_chars", F.char_length("text").cast("long"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, as text for a corpus."""
    return with_main_text(corpus_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
