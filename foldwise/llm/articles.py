"""The main text of web pages, found by composite text density.

A page is read as a tree of its block elements.  Parts that their element or name declares as menus,
headers, footers, sidebars, notices, adverts, forms or comments count as nothing.  Every other
element gets a density: its characters per block, weighed by how few of them are links.  The
element whose children's densities add up to the most holds the article.  If it lies in an
element marked as article or main, all of that is the article.  Otherwise other elements join
it where they are as dense as the thinnest one on the way from the body to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foldwise.llm.rows import packed, table

#: Elements that start and end a block; tags not listed here lie within the text.
BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no markup and no text of the page.
RAW = {tag: re.compile(f"</{tag}[^>]*>?", re.I) for tag in ("iframe", "noframes", "script", "style", "textarea", "title", "xmp")}
#: Elements within the text that show something other than text.
EMBEDDED = frozenset("audio button canvas datalist math noscript object select svg template video".split())
#: Elements that hold no part of an article.
BOILERPLATE = EMBEDDED | frozenset("aside dialog footer form menu nav search".split())
#: Words in a class, id or role that say the same.
NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Items that end when the next one starts: the kinds that end, and the elements that such an end never leaves.
NEXT_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
}
#: A comment, a tag with its attributes, or other markup; each ends with the page at the latest, so none is read twice.
MARKUP = re.compile(
    r"""<(?:!--(?:.*?-->|.*)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?|[!?/][^>]*+>?)""", re.S
)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """The blocks of a page in order, each with its parent, and the runs of text between them."""

    def __init__(self, html: str):
        self.tags, self.parents, self.names = ["body"], [-1], [frozenset()]
        #: Block, text and number of linked characters of each run.
        self.runs: list[tuple[int, str, int]] = []
        self._open, self._count, self._text, self._linked, self._link = [0], Counter(), [], 0, False
        place, end = 0, len(html)
        while place < end:
            at = html.find("<", place)
            at = end if at < 0 else at
            self._read(html[place:at])
            if at == end:
                break
            if not (found := MARKUP.match(html, at)):
                self._read("<")
                place = at + 1
                continue
            place = found.end()
            tag = (found[2] or "").lower()
            if tag and found[1]:
                self._close_tag(tag)
            elif tag in RAW:
                after = RAW[tag].search(html, place)
                place = after.end() if after else end
            elif tag:
                self._open_tag(tag, found[3])
        self._finish_run()

    def _read(self, text: str) -> None:
        if text:
            self._text.append(text)
            self._linked += len(text) * self._link

    def _finish_run(self) -> None:
        if self._text and (text := " ".join(unescape("".join(self._text)).split())):
            self.runs.append((self._open[-1], text, min(self._linked, len(text))))
        self._text, self._linked, self._link = [], 0, False

    def _open_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link = True
        elif tag == "br":
            self._read(" ")
        elif tag in BLOCKS or (tag in EMBEDDED and not attributes.endswith("/")):
            self._finish_run()
            if tag in BLOCKS and self.tags[self._open[-1]] == "p":
                self._end({"p"})
            if tag in NEXT_ENDS:
                self._end(*NEXT_ENDS[tag])
            self.parents.append(self._open[-1])
            self.tags.append(tag)
            words = (w.lower() for _, *values in NAMED.findall(attributes) for w in NAME_WORD.findall("".join(values)))
            self.names.append(frozenset(words) if attributes else frozenset())
            if tag != "hr":
                self._open.append(len(self.tags) - 1)
                self._count[tag] += 1

    def _close_tag(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        elif tag in BLOCKS or tag in EMBEDDED:
            self._finish_run()
            self._end({tag})

    def _end(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        if any(self._count[t] for t in tags):
            for k in range(len(self._open) - 1, 0, -1):
                tag = self.tags[self._open[k]]
                if tag in tags:
                    self._count.subtract(self.tags[j] for j in self._open[k:])
                    del self._open[k:]
                if tag in tags or tag in within:
                    return


def _density(chars: int, blocks: int, linked: int, links: int, link_share: float) -> float:
    """Characters per block, the higher the fewer of them are links; ``link_share`` is that of the whole page."""
    if not chars or not link_share:
        return chars / blocks
    expected = math.log(chars / max(chars - linked, 1) * linked + link_share * chars + math.e)
    return chars / blocks * math.log(max(1.0, chars / max(linked, 1) * blocks / max(links, 1)) + 1) / math.log(expected + 1)


def main_text(html: str | None) -> str:
    """The article of a page: references decoded, white space within a block one space, blocks joined by one space.

    NULL, an empty page and a page of menus alone give an empty text; plain text is an article.
    """
    page = Page(html or "")
    tags, parents, n = page.tags, page.parents, len(page.tags)
    runs = page.runs
    wraps, in_article, gone = [False] * n, [False] * n, [False] * n
    for k in range(n - 1, 0, -1):  # whatever its name, an element around the title or the article isn't boilerplate
        wraps[parents[k]] |= wraps[k] or (tags[k] in ("h1", "main", "article") and NAMES.isdisjoint(page.names[k]))
    for k in range(1, n):
        up = parents[k]
        in_article[k] = in_article[up] or tags[up] in ("article", "main")
        header = not in_article[k] and (tags[k] == "header" or ("header" in page.names[k] and tags[k] == "div"))
        named = tags[k] in BOILERPLATE or (tags[k] != "main" and not NAMES.isdisjoint(page.names[k]))
        gone[k] = gone[up] or header or (named and not (wraps[k] and tags[k] not in ("nav", "aside", "footer")))
    link_share = sum(r[2] for r in runs) / max(1, sum(len(r[1]) for r in runs))
    runs = [r for r in runs if not gone[r[0]]]
    chars, linked, links, blocks, total = ([0] * n for _ in range(5))
    for own, text, link in runs:
        chars[own] += len(text)
        linked[own] += link
        links[own] += link > 0
        blocks[own] += 1
        total[own] += _density(len(text), 1, link, int(link > 0), link_share)
    density = [0.0] * n
    for k in range(n - 1, -1, -1):
        density[k] = _density(chars[k], max(1, blocks[k]), linked[k], links[k], link_share)
        if k:
            for sums in (chars, linked, links, blocks):
                sums[parents[k]] += sums[k]
            total[parents[k]] += density[k]
    # A paragraph alone is no article: the element around it is.
    best = max((k for k in range(n) if tags[k] != "p" and not gone[k]), key=lambda k: (total[k], -k))
    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    on_path = set(path)
    marked = next((k for k in path if tags[k] in ("article", "main")), None)
    least = min(density[k] for k in path)
    kept = [False] * n
    for k in range(n):
        alike = marked is None and k not in on_path and (density[k] >= least or tags[k] == "h1")
        kept[k] = k == (best if marked is None else marked) or (k > 0 and kept[parents[k]]) or alike
    return " ".join(text for own, text, _ in runs if kept[own])


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_articles(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the :func:`main_text` of each: columns ``row`` (the page) and ``article``."""
    source: Column = F.col(html)
    return packed(pages, _main_texts(source).alias("article"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_articles(table(spark, sf_dir, "pages"))
    return found.select("row.page_id", "row.url", F.col("article").alias("text"), F.length("article").cast("long").alias("n_chars"))
