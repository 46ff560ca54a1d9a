"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of the page becomes one line. An article
shows as a surge in the amount of text summed over a sliding window of lines; it
ends where the sum dives to nothing. All lines between surge and dive are kept,
short ones too.

What markup already tells is used first: text in menus, footers, sidebars,
forms, adverts, notices and reader comments has no weight, nor has anything
outside the page's article element where there is one. Such lines stay in place,
so the window still sees the gap.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import ship_package

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|title|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]{0,9999}"|'[^']{0,9999}')*+)>"""
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup td th time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
APART = frozenset("nav footer aside form menu dialog button fieldset head".split())
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# An id of a heading or paragraph is a place to jump to and says what stands there.
CLASSES = re.compile(NAMES.pattern.replace("class|id|role", "class|role"), re.I)
JUMP_TARGETS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|banner|promo\w*|sponsor\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|"
    r"footer|contentinfo|complementary|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|subscription|signup|login|"
    r"share|sharing|social|comments?|commentlist|disqus|respond|replies|related|recommended|recommendations|pagination|pager|"
    r"toolbar|search|copyright|disclaimer)(?=$|[\s_-])",
    re.I,
)


class Line(NamedTuple):
    text: str
    linked: int  # characters inside links
    apart: bool  # in a menu, footer, advert or the like
    in_article: bool


def page_lines(page: str, use_names: bool = True) -> list[Line]:
    """The blocks of a page in their order; white space in a block is one space."""
    lines: list[Line] = []
    parts: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, set apart, article
    apart = article = linked = at = 0

    def end_line():
        nonlocal linked
        text = " ".join("".join(parts).split())
        lines.append(Line(text, linked, apart > 0, article > 0))
        parts.clear()
        linked = 0

    def close(depth: int):
        nonlocal apart, article
        for _, was_apart, was_article in open_tags[depth:]:
            apart -= was_apart
            article -= was_article
        del open_tags[depth:]

    def add(text: str):
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if any(name == "a" for name, *_ in open_tags[-3:]):
                linked += len(text)

    for tag in TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        ending, name, attributes = tag.group(2, 3, 4) if tag[3] else tag.group(5, 6, 7)
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            end_line()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if ending:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                close(depth)
        elif name not in VOID:
            if open_tags and open_tags[-1][0] in SELF_CLOSING and (open_tags[-1][0] == name or open_tags[-1][0] == "p" and name not in INLINE):
                close(len(open_tags) - 1)
            names = " ".join("".join(m) for m in (CLASSES if name in JUMP_TARGETS else NAMES).findall(attributes)) if attributes else ""
            named = bool(use_names and names and name not in ("html", "body", "main") and APART_NAMES.search(names))
            is_apart = name in APART or named or name == "header" and not article
            is_article = name in ("article", "main") and not is_apart
            apart += is_apart
            article += is_article
            open_tags.append((name, is_apart, is_article))
    add(page[at:])
    end_line()
    return lines


def surges(weights: list[int], window: int, share: float) -> list[tuple[int, int]]:
    """(first, end) of each stretch of lines between a surge and a dive: the sum
    over ``window`` lines rises from nothing and falls back to it. A stretch counts
    if its highest sum reaches ``share`` of the page's highest."""
    sums = [sum(weights[i : i + window]) for i in range(len(weights))]
    found, start, peak = [], None, 0
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start, peak = i, 0
        if total:
            peak = max(peak, total)
        elif start is not None:
            found.append((peak, start, i))
            start = None
    least = share * max(sums, default=0)
    return [(first, end) for peak, first, end in found if peak >= least]


def main_text(page: str | None, window: int = 3, share: float = 0.25) -> str:
    """The article's blocks, one per line. Empty if the page is null or has none.

    Without an article element, links have no weight and a stretch needs ``share``
    of the densest text on the page. Where class names set the whole page apart,
    they are ignored."""
    for use_names in (True, False):
        # Adjacent tags leave empty lines, which say nothing about the distance of two texts.
        lines = [line for line in page_lines(page or "", use_names) if line.text]
        marked = any(line.in_article and not line.apart for line in lines)
        own = [not line.apart and (line.in_article or not marked) for line in lines]
        weights = [
            (len(line.text) if marked else max(0, len(line.text) - line.linked)) if mine else 0
            for line, mine in zip(lines, own)
        ]
        stretches = surges(weights, window, 0 if marked else share)
        kept = [lines[i].text for first, end in stretches for i in range(first, end) if own[i]]
        if kept:
            return "\n".join(kept)
    return ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text and n_chars. Nothing is cut: a page of any
    length is read whole. Repeated rows stay, other columns are left out."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    texts = pages.select(F.col(id_col), F.col(url_col), extract(F.col(html_col)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
