"""Visible text of web pages, laid out as a browser would show it."""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Generator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kestrel.session import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object canvas audio video datalist "
             "defs desc metadata annotation annotation-xml".split())
# All other tags, and any text, end an open head.
IN_HEAD = set("head title base basefont bgsound link meta noframes noscript script style template".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset hr".split())
BLOCKS = SPACED | set("html body div section article header footer main nav aside address form li dt dd details summary "
                      "figcaption legend tr caption center option text textarea".split())
# An opening tag ends these open elements, up to the nearest of the given containers.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
} | {tag: ({"p"}, {"td", "th", "li", "button"}) for tag in BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "caption", "option", "text", "textarea"}}
COMMENT_END, MARK_END = re.compile("--!?>"), re.compile(">")
MAX_SPAN = 1000
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass
class Element:
    """An element with its children: other elements and texts."""

    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def visible(self) -> bool:
        return not (self.tag in HIDDEN or "hidden" in self.attrs or UNSEEN.search(self.attrs.get("style") or ""))


class TreeBuilder(HTMLParser):
    """Builds the element tree, closing elements whose end tags may be left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("root")]
        # Where in ``open`` the elements of each tag are, so that deep pages need no search.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.places[self.open.pop().tag].pop()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Skip a comment. One that never ends hides the rest, as in browsers."""
        return end.end() if (end := COMMENT_END.search(self.rawdata, i + 2)) else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        """Skip any other ``<!`` or ``<?`` mark up to the next ``>``."""
        return end.end() if (end := MARK_END.search(self.rawdata, i)) else len(self.rawdata)

    parse_pi = parse_html_declaration

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        if tag in IMPLIED:
            ended, containers = IMPLIED[tag]
            inside = max((self.places[name][-1] for name in containers if self.places[name]), default=0)
            self.close_from(min((places[at] for places in map(self.places.__getitem__, ended)
                                 if (at := bisect(places, inside)) < len(places)), default=len(self.open)))
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_from(len(self.open) - 1)
        self.open[-1].children.append(data)


Steps = Generator["Steps", str, str]


def finished(steps: Steps) -> str:
    """The result of ``steps``, which yield the steps whose results they need: nested to any depth without recursion."""
    waiting, result = [steps], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as end:
            waiting.pop()
            result = end.value
    return result


def _table(table: Element) -> Steps:
    """Rows one to a line, with the cells of a column aligned; what stands outside the cells comes before them.

    A cell that spans several columns takes their joint width; a longer text widens the last of them.
    """
    rows: list[list[tuple[str, int]]] = []
    loose = Element("div")
    for section in table.children:
        in_section = isinstance(section, Element) and section.tag in ("thead", "tbody", "tfoot")
        for part in (section.children if section.visible else []) if in_section else [section]:
            if isinstance(part, str) or part.tag != "tr":
                loose.children.append(part)
            elif part.visible:
                loose.children += [child for child in part.children if isinstance(child, str)]
                rows.append([])
                for cell in part.children:
                    if isinstance(cell, Element) and cell.visible:
                        span = cell.attrs.get("colspan") or ""
                        columns = min(max(int(span), 1), MAX_SPAN) if span.isascii() and span.isdigit() else 1
                        rows[-1].append((" ".join((yield _text(cell)).split()), columns))
    widths: defaultdict[int, int] = defaultdict(int)
    for wide in (False, True):
        for row in rows:
            at = 0
            for text, columns in row:
                if (columns > 1) == wide:
                    missing = len(text) - sum(widths[at + i] + 2 for i in range(columns)) + 2
                    widths[at + columns - 1] += max(missing, 0)
                at += columns
    lines = []
    for row in rows:
        at, line = 0, []
        for text, columns in row:
            line.append(text.ljust(sum(widths[at + i] + 2 for i in range(columns)) - 2))
            at += columns
        lines.append("  ".join(line).rstrip())
    return "\n".join(filter(None, [(yield _text(loose)), *lines]))


def text_of(element: Element) -> str:
    """The text of one element, laid out."""
    return finished(_text(element))


def _text(element: Element) -> Steps:
    """The text of one element: blocks on lines of their own, with an empty line around the spaced ones."""
    done: list[str] = []
    line: list[str] = []
    gap = 0

    def end_line(blank: int) -> None:
        nonlocal gap
        text = "\n".join(" ".join(part.split()) for part in "".join(line).split("\v")).strip("\n")
        line.clear()
        if text:
            put(text)
        gap = max(gap, blank)

    def put(text: str) -> None:
        nonlocal gap
        if done:
            done.append("\n" * max(gap, 1))
        done.append(text)
        gap = 1

    def walk(parent: Element) -> Steps:
        number = 0
        for child in parent.children:
            if isinstance(child, str):
                line.append(child.replace("\v", " "))
            elif not child.visible:
                continue
            elif child.tag == "br":
                line.append("\v")
            elif child.tag == "img":
                line.append(child.attrs.get("alt") or "")
            elif child.tag in BLOCKS:
                blank = 2 if child.tag in SPACED else 1
                end_line(blank)
                if child.tag == "table":
                    block = yield _table(child)
                elif child.tag == "pre":
                    block = "".join(plain(child)).strip("\n")
                elif child.tag == "li":
                    number += 1
                    mark = f"{number}. " if parent.tag == "ol" else "- "
                    block = mark + re.sub(r"\n(?!\n)", "\n" + " " * len(mark), (yield _text(child)))
                else:
                    yield walk(child)
                    end_line(blank)
                    continue
                if block.strip():
                    put(block)
                end_line(blank)
            else:
                yield walk(child)

    yield walk(element)
    end_line(0)
    return "".join(done)


def plain(element: Element) -> list[str]:
    """Visible text as written, for preformatted elements."""
    parts, waiting = [], element.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif child.visible:
            waiting += child.children[::-1]
    return parts


def extract(html: str | None) -> str:
    """All visible text of one page; a null, empty or textless page gives an empty text."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return text_of(builder.open[0])


def with_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col``, the visible text of each whole page; rows and other columns stay."""
    @F.pandas_udf(StringType())
    def visible(html: pd.Series) -> pd.Series:
        return html.map(extract, na_action=None)
    return pages.withColumn(text_col, visible(F.col(html_col)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every stored page."""
    return with_text(read_table(spark, root, "pages")).select("page_id", "url", "text", F.char_length("text").alias("n_chars"))
