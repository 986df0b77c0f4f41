"""Extracts the main text of web pages from the distribution of text over line blocks.

Markup is stripped to lines of text, one per block element.  The text lengths of
``BLOCK`` neighbouring lines are summed; text is kept from the point where that
sum surges to the point where it dives to nothing.  Elements that by name, role
or class hold menus, notices, adverts, forms or comments leave empty lines.  An
article or main element adds weight: inside it any text begins a surge, so that short
paragraphs are kept, and text outside it goes, unless that is the longer part.  A page
without any surge keeps all lines that are more than links.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import with_text_columns

#: Lines summed at each point.
BLOCK = 3
#: Characters in a block of lines that begin a surge.
SURGE = 80

# Elements whose content is never main text.
ASIDE = frozenset(
    "aside button canvas datalist dialog footer form head header iframe menu nav noscript object option script search "
    "select style svg template textarea title".split()
)
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
ASIDE_NAMES = re.compile(
    r"(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo|related|replies|respond|share|sharing|sidebar|social|sponsored|"
    r"subscribe|teasers?|toolbar|widget)([-_].*)?",
    re.IGNORECASE,
)
# Elements that stand within a line of text; all others end the line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output progress q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[a-zA-Z/!?][^>]*")
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class PageLines(HTMLParser):
    """Collects a page's lines: text, length without links, and whether an article or main element holds it."""

    def __init__(self, by_name: bool):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.open: list[tuple[str, str]] = []
        self.depth = {"aside": 0, "header": 0, "article": 0, "main": 0, "link": 0, "heading": 0}
        self.lines: list[tuple[str, int, bool, bool]] = []
        self.parts: list[str] = []
        self.linked = 0

    def _role(self, tag: str, attrs: dict[str, str | None]) -> str:
        if tag == "header" and self.depth["article"]:
            return "header"
        if tag in ASIDE or "hidden" in attrs or (attrs.get("role") or "").lower() in ASIDE_ROLES:
            return "aside"
        if tag == "article" or (attrs.get("itemprop") or "").lower() == "articlebody":
            named = "article"
        elif tag == "main" or (attrs.get("role") or "").lower() == "main":
            named = "main"
        else:
            named = "link" if tag == "a" else "heading" if tag in HEADINGS else ""
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
        if self.by_name and tag not in ("html", "body") and named not in ("main", "heading") and any(map(ASIDE_NAMES.fullmatch, names)):
            return "aside"
        return named

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text or self.depth["aside"]:  # tags that only nest blocks leave no line
            self.lines.append((text, max(0, len(text) - self.linked), self.depth["article"] > 0, self.depth["main"] > 0))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_line()
        if tag not in VOID:
            role = self._role(tag, dict(attrs))
            self.open.append((tag, role))
            if role:
                self.depth[role] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        # An end tag closes the nearest element of its name; an inline one never closes blocks around it.
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                for _, role in self.open[i:]:
                    if role:
                        self.depth[role] -= 1
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.depth["aside"] or self.depth["header"] and not self.depth["heading"]:
            return
        self.parts.append(data)
        if self.depth["link"] and not (self.depth["article"] and self.depth["heading"]):
            self.linked += len(data.strip())


def surges(lines: list[tuple[str, int, bool, bool]], inside: list[bool]) -> list[tuple[int, int]]:
    """First line and end of each run of lines from a surge of the block sums to the next dive, on one side of the marked element."""
    sums = [sum(line[1] for line in lines[i : i + BLOCK]) for i in range(len(lines))]
    found, i = [], 0
    while i < len(lines):
        first = i
        if lines[i][1] and sums[i] >= (1 if inside[i] else SURGE):
            while i < len(lines) and sums[i] and inside[i] == inside[first]:
                i += 1
            found.append((first, i))
        else:
            i += 1
    return found


def main_lines(lines: list[tuple[str, int, bool, bool]]) -> list[str]:
    """The lines between each surge and the next dive, of the article or main element if it holds most of them."""
    for mark in (2, 3, None):
        inside = [mark is not None and line[mark] for line in lines]
        runs = surges(lines, inside)
        length = {side: sum(line[1] for a, b in runs if inside[a] == side for line in lines[a:b]) for side in (True, False)}
        if mark is None or length[True] and length[True] >= length[False]:
            return [line[0] for a, b in runs if inside[a] or mark is None for line in lines[a:b] if line[0]]


def main_text(html: str) -> str:
    """Main text of one page; blocks are joined by one space."""
    short, last = "", html.rfind("<")
    if CUT_TAG.fullmatch(html, max(0, last)):
        html = html[:last]
    for by_name in (True, False):  # class names can mislead: without them if they leave nothing
        page = PageLines(by_name)
        page.feed(html)
        page.close()
        page.end_line()
        if kept := main_lines(page.lines):
            return " ".join(kept)
        short = short or " ".join(line[0] for line in page.lines if line[1])
    return short


def extract_main_text(df: DataFrame, html_col: str, out_col: str = "text") -> DataFrame:
    """``df`` with the main text of ``html_col`` in ``out_col`` (replaced if it exists).

    NULL or empty pages, and pages without main text, give ''.  Broken or cut-off
    markup is read as far as it goes.  Pages are independent, so repeated rows get
    equal texts and nothing is shuffled.
    """
    return with_text_columns(
        df, html_col, lambda: lambda pages: {out_col: [main_text(p.decode("utf-8", "replace")) for p in pages]}, f"`{out_col}` string"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, "html").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
