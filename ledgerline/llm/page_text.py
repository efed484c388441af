"""Main text of web pages by consensus of each host's pages.

Pages of one host share a layout. Every page votes for the element of its article, written as
a path of tags and classes without digits. That is the innermost element that holds most of the
readable text, widened to the article or main element around it, and to any element that only
adds headings and paragraphs, so that a title and lead above the body stay. Spark counts the
votes per host, and all pages of the host are extracted again from the winning path. A page
that lacks the path uses its own best element.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments don't count as readable text: they are known by tag, role, class or id. But names can
mislead: where a form or an element named after its layout (``page-sidebar-left``) holds the
page's article, it is a wrapper and stays. So does the header of an article itself.

Defined cases: null and empty pages have no text; pages without a readable host vote only
for themselves; equal votes go to the shorter, then the alphabetically first path; repeated
rows each get their own result row.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.session import write_through

#: Share of a page's readable text that its element must hold.
LEAST_SHARE = 0.8
#: Elements that hold other blocks and can be a page's main element.
CONTAINERS = frozenset("article body div main section td".split())
#: Elements whose text belongs to the article beside them.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head header iframe math menu nav noembed noframes "
    "noscript object script select style svg template textarea title video xmp".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words of class and id values that mark what isn't the article.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts banner breadcrumb breadcrumbs consent cookie cookies disqus footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo promotion related reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
SKIPPED_STARTS = ("advert", "comment", "cookie", "sidebar", "sponsor")
#: Names that a wrapper around the whole page may have, too.
LAYOUT_WORDS = frozenset("banner footer header masthead menu nav navbar navigation sidebar toolbar widget".split())
#: ``no-sidebar`` or ``has-menu`` says what the page looks like, not what the element is.
DESCRIBES = re.compile(r"(?:no|not|has|have|with|without|is|hide|show)[-_]")
#: Characters of headings and paragraphs by which a form or layout element is known as a wrapper, if no article element is in it.
WRAPPED_PROSE = 250
#: A start tag ends these open elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table select".split())

TAG = re.compile(
    r"""<!--(?:>|->|.*?(?:-->|--!>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*>""",
    re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


class Element(NamedTuple):
    """An open element: tag, generalised path, whether it is skipped for sure or may be a wrapper, and its number."""

    tag: str
    path: str
    skipped: bool
    doubtful: bool
    number: int


def is_clutter(tag: str, attributes: dict[str, str], in_article: bool) -> tuple[bool, bool]:
    """Whether an element's tag or attributes say that it isn't part of an article, for sure or unless it is a wrapper."""
    if tag == "form":
        return False, True
    if tag in SKIPPED and not (in_article and tag == "header"):
        return True, False
    if tag in ("html", "body", "main", "article") or not attributes:
        return False, False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split()
    words = {w for name in names if not DESCRIBES.match(name) for w in re.findall(r"[a-z]+", name)}
    words = {w for w in words if w in SKIPPED_WORDS or w.startswith(SKIPPED_STARTS)} - ({"header"} if in_article else set())
    sure = (any(w not in LAYOUT_WORDS for w in words)
            or attributes.get("role", "").lower() in SKIPPED_ROLES or "hidden" in attributes
            or attributes.get("aria-hidden", "").lower() == "true"
            or re.search(r"display\s*:\s*none", attributes.get("style", "").lower()) is not None)
    return sure, bool(words) and not sure


def readable(page: str) -> list[tuple[str, tuple[Element, ...]]]:
    """Readable text of a page in order, each run with the elements open around it.

    A run of a single space stands for the border of a block. A doubtful element is a wrapper if
    it holds the page's article, or ten times the prose that stands outside such elements.
    """
    runs, held, outside, articles = [], {}, 0, set()
    for text, stack in text_runs(page):
        doubtful = [e.number for e in stack if e.doubtful]
        runs.append((text, tuple(stack), doubtful))
        size = len(text) - text.count(" ")
        if size and any(e.tag in PROSE for e in stack):
            for n in doubtful:
                held[n] = held.get(n, 0) + size
            outside += 0 if doubtful else size
        if doubtful and size:
            inner = next((i for i, e in enumerate(stack) if e.tag in ("article", "main")), 0)
            articles.update(e.number for e in stack[:inner] if e.doubtful)
    wrappers = {n for n, size in held.items() if size >= 10 * outside and (n in articles or size >= WRAPPED_PROSE)}
    return [(text, stack) for text, stack, doubtful in runs if wrappers.issuperset(doubtful)]


def text_runs(page: str) -> Iterator[tuple[str, list[Element]]]:
    """The same for all text that isn't clutter for sure. The list of open elements changes from run to run."""
    stack, at, number = [Element("", "", False, False, 0)], 0, 0
    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text and not stack[-1].skipped:
            yield html.unescape(text), stack
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            yield " ", stack
        if tag[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == name:
                    del stack[i:]
                    break
            continue
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
        attributes = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(tag[3])} if tag[3].strip(" /") else {}
        if name not in INLINE and name != "p":
            close_until(stack, {"p"}, CONTAINERS | LISTS)
        elif name == "p":
            close_until(stack, {"p"}, CONTAINERS | LISTS | {"li", "blockquote"})
        if name in ENDS:
            close_until(stack, ENDS[name], LISTS)
        number += 1
        top = stack[-1]
        path = top.path
        if name in CONTAINERS:
            classes = sorted(set(re.sub(r"\d+", "", html.unescape(attributes.get("class", ""))).split()))
            path = f"{path}/{'.'.join([name, *classes])}"
        skipped, doubtful = is_clutter(name, attributes, any(e.tag == "article" for e in stack))
        stack.append(Element(name, path, top.skipped or skipped, doubtful, number))


def close_until(stack: list[Element], tags: set[str], borders: frozenset[str] | set[str]) -> None:
    """Close the innermost open element of ``tags`` unless a border element lies between."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in borders:
            return


def best_path(runs: list[tuple[str, tuple[Element, ...]]]) -> str | None:
    """Path of the element that holds the page's article, given its readable text; None if that is the whole page."""
    held, prose, around, total = {}, {}, {}, 0
    for text, stack in runs:
        size = len(text) - text.count(" ")
        if size:
            total += size
            in_prose = size if any(e.tag in PROSE for e in stack) else 0
            opened = [e for e in stack if e.tag in CONTAINERS or not e.number]
            for i, element in enumerate(opened):
                n = element.number
                if n not in held:
                    held[n], prose[n], around[n] = 0, 0, opened[:i + 1]
                held[n] += size
                prose[n] += in_prose
    most = [n for n, size in held.items() if size >= LEAST_SHARE * total]
    return widened(around[max(most)], held, prose).path or None if most else None


def widened(around: list[Element], held: dict[int, int], prose: dict[int, int]) -> Element:
    """The element that holds the whole article, given the one with most of its text and those around that, outermost first."""
    best = next((e for tag in ("article", "main") for e in reversed(around) if e.tag == tag), around[-1])
    for element in reversed(around[:around.index(best)]):
        added = held[element.number] - held[best.number]
        if added != prose[element.number] - prose[best.number]:
            break
        if added:
            best = element
    return best


def text_under(runs: list[tuple[str, tuple[Element, ...]]], path: str | None) -> str | None:
    """Readable text in all elements with this path; None if there is none. Without a path, all of it."""
    found = [text for text, stack in runs
             if path is None or any(e.path == path and e.tag in CONTAINERS for e in stack)]
    return " ".join("".join(found).split()) or None


def host_of(url: str) -> Column:
    """The host in a URL column, without a leading www."""
    return F.nullif(F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)", 1), F.lit(""))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns ``id_col``, ``url_col``, ``text`` (empty if the page has none) and ``path``, the
    host's winning path (null if it has none).
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html")).withColumn("host", host_of("url"))

    def vote(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": [best_path(readable(x)) for x in batch["html"]]})

    votes = (rows.filter("host is not null").select("host", "html").mapInPandas(vote, "host string, path string")
             .filter("path is not null").groupBy("host", "path").count())
    order = Window.partitionBy("host").orderBy(F.desc("count"), F.length("path"), "path")
    # written first, so that the join is planned by the table's real size
    winners = write_through(votes.withColumn("place", F.row_number().over(order)).filter("place = 1").select("host", "path"),
                            "host-paths")

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(text_under(runs, path) if isinstance(path, str) else None) or text_under(runs, best_path(runs)) or ""
                     for runs, path in zip(map(readable, batch["html"]), batch["path"])]
            yield batch[["id", "url"]].assign(text=texts, path=batch["path"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (rows.join(winners, "host", "left").select("id", "url", "html", "path")
            .mapInPandas(extract, f"id {kind}, url string, text string, path string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
