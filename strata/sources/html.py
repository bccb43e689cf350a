"""HTML pages held in a table: titles and table rows.

Titles are found by a JVM regular expression; only the decoding of
character references runs in Python, as an Arrow-batched pandas UDF over
the short title strings. Tables need a real parse, which runs per page
in ``mapInArrow`` with the standard library's ``html.parser``. A task holds
the parsed tables of a few pages at a time, however many pages it reads.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

#: Characters of html parsed before the found rows leave the task.
PARSED_AT_ONCE = 2 ** 20
#: Pages of a task, about. Spark may hand all pages of a task to Python at once.
PAGES_A_TASK = 200
COMMENT = r"(?s)<!--.*?(?:-->|\z)"
TITLE = r"(?is)<title\b[^>]*>(.*?)(?:</title\s*>|\z)"


@pandas_udf(StringType())
def unescape_html(text: pd.Series) -> pd.Series:
    """Decode HTML character references (``&amp;`` gives ``&``)."""
    return text.map(lambda s: None if s is None else html.unescape(s))


def html_titles(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Text of the first title element, references decoded and white space stripped.

    Comments do not count, and an unclosed title runs to the end of the page.
    """
    shown = F.regexp_replace(html_col, COMMENT, "")
    raw = F.regexp_extract(shown, TITLE, 1)
    decoded = F.when(raw.contains("&"), unescape_html(raw)).otherwise(raw)
    stripped = F.regexp_replace(decoded, r"(?U)^\s+|\s+\z", "")
    return pages.select(id_col, F.when(shown.rlike(TITLE), stripped).alias("title"))


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, str]]]:
    """The pages (id, html) that have html, in groups of about PARSED_AT_ONCE characters."""
    pages, size = [], 0
    for batch in batches:
        for page_id, page in zip(*batch.columns):
            if page.is_valid:
                pages.append((page_id.as_py(), page.as_py()))
                size += len(pages[-1][1])
            if size >= PARSED_AT_ONCE:
                yield pages
                pages, size = [], 0
    yield pages


class _TableRows(HTMLParser):
    """Collect table rows: for each cell its text nodes and its link texts."""

    def __init__(self, css_class: str | None):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.rows: list[tuple[int, int, list[list[str]], list[list[str]], list[bool]]] = []
        self._table_no = -1
        self._in_table = 0
        self._keep = False
        self._row_no = -1
        self._cells: list[list[str]] | None = None
        self._links: list[list[str]] | None = None
        self._heads: list[bool] | None = None
        self._in_cell = False
        self._in_link = False
        self._skip = 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            self._in_table += 1
            if self._in_table == 1:
                self._table_no += 1
                classes = (a.get("class") or "").split()
                self._keep = self.css_class is None or self.css_class in classes
                self._row_no = -1
        elif tag == "tr" and self._in_table == 1 and self._keep:
            self._end_row()
            self._row_no += 1
            self._cells, self._links, self._heads = [], [], []
        elif tag in ("td", "th") and self._cells is not None:
            self._cells.append([])
            self._links.append([])
            self._heads.append(tag == "th")
            self._in_cell, self._in_link = True, False
        elif tag == "a" and self._in_cell:
            self._in_link = True
            self._links[-1].append("")
        elif tag in ("sup", "style", "script"):
            self._skip += 1
        elif tag == "br" and self._in_cell:
            self._cells[-1].append("")

    def _end_row(self):
        """Record the open row, if any: pages may leave out the end tags of rows and cells."""
        if self._cells is not None:
            self.rows.append((self._table_no, self._row_no, self._cells, self._links, self._heads))
            self._cells = self._links = self._heads = None
            self._in_cell = self._in_link = False

    def close(self):
        super().close()
        self._end_row()

    def handle_endtag(self, tag):
        if tag == "table":
            if self._in_table == 1:
                self._end_row()
            self._in_table = max(0, self._in_table - 1)
        elif tag == "tr":
            self._end_row()
        elif tag in ("td", "th"):
            self._in_cell = False
        elif tag == "a":
            self._in_link = False
        elif tag in ("sup", "style", "script"):
            self._skip = max(0, self._skip - 1)

    def handle_data(self, data):
        if not self._in_cell or self._skip:
            return
        cell = self._cells[-1]
        if not cell:
            cell.append("")
        cell[-1] += data
        if self._in_link:
            self._links[-1][-1] += data


TABLE_ROW_SCHEMA = ("page_id long, table_no int, row_no int, row_head string, "
                    "cells array<array<string>>, links array<array<string>>")


def html_table_rows(pages: DataFrame, css_class: str | None = None,
                    id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One record per table row whose first cell is a header cell of digits.

    ``cells`` holds, per remaining cell, its stripped non-empty text nodes (a
    ``br`` starts a new node); ``links`` holds the texts of its links.
    """
    text_lists = pa.list_(pa.list_(pa.string()))
    layout = pa.schema([("page_id", pa.int64()), ("table_no", pa.int32()), ("row_no", pa.int32()), ("row_head", pa.string()),
                        ("cells", text_lists), ("links", text_lists)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few in _few_pages(batches):
            out = []
            for pid, doc in few:
                parser = _TableRows(css_class)
                parser.feed(doc)
                parser.close()
                for table_no, row_no, cells, links, heads in parser.rows:
                    if not cells or not heads[0]:
                        continue
                    head = " ".join("".join(cells[0]).split())
                    if not head.isdigit():
                        continue
                    texts = [[t.strip() for t in c if t.strip()] for c in cells[1:]]
                    link_texts = [[t.strip() for t in c if t.strip()] for c in links[1:]]
                    out.append((pid, table_no, row_no, head, texts, link_texts))
            yield pa.RecordBatch.from_pylist([dict(zip(layout.names, row)) for row in out], layout)

    return pages.select(F.col(id_col).cast("long").alias(id_col), html_col).mapInArrow(parse, TABLE_ROW_SCHEMA)


class _Tables(HTMLParser):
    """The tables of one class, as rows of cells of (tag, content).

    Content is a list of texts, start tags (``<a``) and end tags (``>a``).
    Character references are decoded and comments skipped by the base class.
    """

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.tables: list[list[list[tuple[str, list[str]]]]] = []
        # One entry for each open table: its rows, or None for another class.
        self._open: list[list | None] = []
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            rows = [] if dict(attrs).get("class") == self.css_class else None
            if rows is not None:
                self.tables.append(rows)
            self._open.append(rows)
            self._cell = None
        elif tag == "tr" and self._open:
            self._cell = None
            if self._open[-1] is not None:
                self._open[-1].append([])
        elif tag in ("td", "th") and self._open:
            rows = self._open[-1]
            self._cell = None if rows is None else []
            if rows is not None:
                rows[-1:] = rows[-1:] or [[]]
                rows[-1].append((tag, self._cell))
        elif self._cell is not None:
            self._cell.append(f"<{tag}")

    def handle_endtag(self, tag):
        if tag == "table" and self._open:
            self._open.pop()
            self._cell = None
        elif tag in ("td", "th", "tr"):
            self._cell = None
        elif self._cell is not None:
            self._cell.append(f">{tag}")

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(f" {data}")


def _without_first(content: list[str], tag: str) -> list[str]:
    """``content`` with a space in place of its first ``tag`` element."""
    if f"<{tag}" not in content:
        return content
    start = end = content.index(f"<{tag}")
    depth = 0 if tag == "br" else 1
    while depth and end + 1 < len(content):
        end += 1
        depth += (content[end] == f"<{tag}") - (content[end] == f">{tag}")
    return [*content[:start], "  ", *content[end + 1:]]


def _text(content: list[str]) -> str:
    return "".join(part[1:] for part in content if part[0] == " ")


def _label(content: list[str]) -> str:
    """A header's text without its first line break, link and footnote mark, on one line."""
    for tag in ("br", "a", "sup"):
        content = _without_first(content, tag)
    return " ".join(_text(content).split())


TABLE_SCHEMA = "page_id long, table_no int, rows array<array<struct<tag:string,text:string,label:string>>>"


def html_tables(pages: DataFrame, css_class: str) -> DataFrame:
    """One record per table whose class attribute is ``css_class``, numbered from 1 within its page.

    ``rows`` holds the cells of each row: the tag, the whole text, and the
    ``label``, which is the text of a header without its first line break, link
    and footnote mark. Pages without html have no tables, nor have comments.
    """
    cell = pa.struct([("tag", pa.string()), ("text", pa.string()), ("label", pa.string())])
    layout = pa.schema([("page_id", pa.int64()), ("table_no", pa.int32()), ("rows", pa.list_(pa.list_(cell)))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few in _few_pages(batches):
            out = []
            for page_id, page in few:
                parser = _Tables(css_class)
                parser.feed(page)
                parser.close()
                for number, rows in enumerate(parser.tables, 1):
                    out.append({"page_id": page_id, "table_no": number,
                                "rows": [[{"tag": tag, "text": _text(content), "label": _label(content)} for tag, content in row] for row in rows]})
            yield pa.RecordBatch.from_pylist(out, layout)

    few = pages.select(F.col("page_id").cast("long"), "html").repartition(pages.count() // PAGES_A_TASK + 1)
    return few.mapInArrow(parse, TABLE_SCHEMA)
