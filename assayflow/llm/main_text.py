"""The main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides what is plain: blocks inside menus, headers,
footers, sidebars, notices, adverts, forms and comments are boilerplate, as are blocks made of links; long blocks with
many stop words are text. What remains, mostly short blocks, is ambiguous. The second pass gives each of them the label
of its nearest decided neighbour. Where a page marks its article, that is a hint for the second pass: neighbours count on
the same side of the article's edge only, and without any, a block inside is text and one outside is not.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are with as be by at this from or an a have not but "
    "der die das und ist von zu den mit sich des auf für nicht ein eine dem es im auch als an "
    "le la les de des du et est une un en que qui dans pour pas sur au par avec ce il elle "
    "el los las del que y en un una por con no se su para es lo al como más o".split()
)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = frozenset("script style noscript template textarea title iframe object svg select canvas video audio math".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Names in class, id or role that mark a container as boilerplate.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|dialog|footer|"
    r"header|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|respond|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.IGNORECASE)
# Comments, tags and declarations. Quotes hide a ">" only around a value, and a tag that is not closed takes the rest of the page. No part
# can match in two ways, so a page is read in time proportional to its length.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL
)
WORD = re.compile(r"[^\W\d_]+")

LONG = 70  # characters from which stop words decide
STOP_SHARE = 0.25
LINK_SHARE = 0.33


def _excluded(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("html", "body", "article", "main") and not (tag == "article" and in_article):
        return False
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            if tag != "header" and BOILERPLATE_NAMES.search(value):  # an article's own header holds its title
                return True
        elif name == "hidden" or (name == "aria-hidden" and value == "true") or re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True
    return False


def blocks(html: str) -> list[tuple[str, int, bool, bool]]:
    """(text, characters inside links, excluded, inside the article) of each block that has text, in page order."""
    found: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # tag, whether it is excluded, whether it is an article
    open_names: Counter[str] = Counter()
    linked = links = excluded = articles = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, linked, excluded > 0, articles > 0))
        parts.clear()
        linked = 0

    at = 0
    while True:
        token = TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text:
            parts.append(text)
            if links:
                linked += len(text.strip())
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag in BLOCK_TAGS:
            end_block()
        if tag == "br":
            parts.append(" ")
        elif token[1]:
            if tag == "a":
                links = 0
            if open_names[tag]:
                while True:
                    name, out, article = open_tags.pop()
                    open_names[name] -= 1
                    excluded -= out
                    articles -= article
                    if name == tag:
                        break
        elif tag in RAW_TAGS:
            if not token[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "a":
            links = 1
        elif tag not in VOID_TAGS and (tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS or (token[3] and tag == "span")):
            if tag == "p" and open_tags and open_tags[-1][0] == "p":  # a paragraph ends where the next begins
                _, out, _ = open_tags.pop()
                open_names["p"] -= 1
                excluded -= out
            out = _excluded(tag, token[3], articles > 0)
            if out and tag not in BLOCK_TAGS:
                end_block()
            open_tags.append((tag, out, tag in ARTICLE_TAGS))
            open_names[tag] += 1
            excluded += out
            articles += tag in ARTICLE_TAGS
    end_block()
    return found


def main_text(html: str | None) -> str:
    """The text of a page's article: its blocks in page order, joined by single spaces; "" if there is none."""
    page = blocks(html or "")
    labels: list[bool | None] = []
    for text, linked, out, _ in page:
        words = WORD.findall(text.lower()) if not out and len(text) >= LONG else ()
        if out or linked > LINK_SHARE * len(text):
            labels.append(False)
        elif sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) > 0:
            labels.append(True)
        else:
            labels.append(None)
    # What an article excludes, such as an aside, says nothing about the blocks around it.
    article = [i for i, (_, _, out, inside) in enumerate(page) if inside and not out]
    _follow_neighbours(labels, article, True)
    _follow_neighbours(labels, [i for i, x in enumerate(page) if not x[3]], not article)
    return " ".join(text for (text, *_), label in zip(page, labels, strict=True) if label)


def _follow_neighbours(labels: list[bool | None], places: list[int], alone: bool) -> None:
    """Label the undecided blocks at `places` as the nearest decided one there, text if two are as near, or `alone` if there is none."""
    nearest: dict[int, tuple[int, bool]] = {}
    for order in (places, places[::-1]):
        last = None
        for i in order:
            if labels[i] is not None:
                last = i
            elif last is not None:
                found = (abs(i - last), not labels[last])
                nearest[i] = min(nearest.get(i, found), found)
    for i in places:
        if labels[i] is None:
            labels[i] = not nearest[i][1] if i in nearest else alone


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (html) with the columns text and n_chars, its code points, in place of html; null html is an empty page.

    Each row is judged by itself, repeated rows too. Columns that are named text or n_chars already are replaced.
    """
    extract = F.arrow_udf(lambda column: pa.array([main_text(x) for x in column.to_pylist()], pa.string()), "string")
    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long")).drop("html")
