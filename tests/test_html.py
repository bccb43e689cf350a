"""Page titles and HTML table rows."""

import html
import re

import pyarrow as pa
from pyspark.sql import functions as F

from strata.sources import html as html_source
from strata.sources.html import html_table_rows, html_titles
from strata.sources.tables import read_table


def test_titles_match_python_parse(spark, odd_dir):
    pages = read_table(spark, odd_dir, "pages")
    got = {r["page_id"]: r["title"] for r in html_titles(pages).collect()}
    for r in pages.collect():
        m = re.search(r"(?is)<title\b[^>]*>(.*?)</title\s*>", r["html"] or "")
        want = html.unescape(m.group(1)).strip() if m else None
        assert got[r["page_id"]] == want


def test_titles_edge_cases(spark):
    # Made-up pages: entity, no title, attributes and blanks around the text.
    rows = [(1, "<html><head><title>A &amp; B</title></head></html>"),
            (2, "<html><body>no title</body></html>"),
            (3, "<TITLE lang='x'>\n  Spaced  \n</TITLE><title>second</title>")]
    df = spark.createDataFrame(rows, "page_id long, html string")
    got = {r["page_id"]: r["title"] for r in html_titles(df).collect()}
    assert got == {1: "A & B", 2: None, 3: "Spaced"}


def test_table_rows(spark):
    # Made-up table: a header row, one data row with a footnote and a link.
    page = ("<table class='wikitable'><tr><th>No.</th><th>Date</th></tr>"
            "<tr><th>7<sup>[1]</sup></th><td>4 June 2010<br/>18:45</td>"
            "<td><a href='/x'>Site</a> A</td></tr></table>"
            "<table class='other'><tr><th>9</th><td>x</td></tr></table>")
    df = spark.createDataFrame([(5, page)], "page_id long, html string")
    rows = html_table_rows(df, "wikitable").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["row_head"] == "7"
    assert r["cells"] == [["4 June 2010", "18:45"], ["Site A"]]
    assert r["links"] == [[], ["Site"]]


def test_scraped_launch_rows(spark):
    from strata.plans.scraped import FIELDS, scraped_launch_table
    # Made-up launch-history row with a footnote, a line break and links.
    page = ("<table class='wikitable'><tr><th>Flight No.</th><th>Date and time</th></tr>"
            "<tr><th>12<sup>[3]</sup></th><td>4 June 2010<br/>18:45</td><td>F9 v1.0B0003</td>"
            "<td><a href='/a'>CCAFS</a> SLC-40</td><td><a href='/b'>Dragon</a></td><td>525 kg</td>"
            "<td>LEO</td><td><a href='/c'>NASA</a> (COTS)</td><td>Success</td><td>Failure (parachute)</td></tr>"
            "</table>")
    df = spark.createDataFrame([(1, page)], "page_id long, html string")
    rows = scraped_launch_table(df).collect()
    assert len(rows) == 1 and list(rows[0].asDict()) == FIELDS
    assert tuple(rows[0]) == (12, "4 June 2010", "18:45", "F9 v1.0B0003", "CCAFS", "Dragon", "525 kg", "LEO",
                              "NASA", "Success", "Failure (parachute)")


def test_title_ignores_comments_and_may_be_unclosed(spark):
    # Made-up pages with unusual title elements.
    pages = spark.createDataFrame([(1, "<!-- <title>old</title> --><title> New &amp; true </title>"), (2, "<title>Open"),
                                   (3, "<p>none</p>")], "page_id long, html string")
    got = {r["page_id"]: r["title"] for r in html_titles(pages).collect()}
    assert got == {1: "New & true", 2: "Open", 3: None}


def test_launch_table_masses_and_headers(spark):
    from strata.plans.scraped import launch_table_headers, scraped_payload_mass
    # Made-up launch tables: one of another class, one in a comment, one that counts.
    row = lambda head, mass: f"<tr><th>{head}\n</th><td>a</td><td>b</td><td>c</td><td>d</td><td>{mass}</td></tr>"
    page = ("<table class='wikitable'>" + row("1", "5 kg") + "</table><!-- <table class='wikitable plainrowheaders collapsible'></table> -->"
            "<table class='wikitable plainrowheaders collapsible'><tr><th>Launch<br/>outcome</th><th>time (<a href='/u'>UTC</a>)</th>"
            "<th>Mass<sup><a>[b]</a></sup></th><th><a>gone</a></th></tr>"
            + row("7", "4,700&#160;kg (10,362&#160;lb)") + row("note", "1 kg") + row("8", "524\u20131,524.5 kg<sup>[9]</sup>")
            + row("9", "Unknown") + row("10", "&nbsp;") + "<tr><th>11</th><td>short</td></tr></table>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = sorted(map(tuple, scraped_payload_mass(pages).collect()))
    assert got == [(1, 1, 1, 7, "4,700 kg", 4700.0), (1, 1, 2, 8, "524\u20131,524.5 kg", 1524.5), (1, 1, 3, 9, "Unknown", None),
                   (1, 1, 4, 10, None, None), (1, 1, 5, 11, None, None)]
    names = sorted(map(tuple, launch_table_headers(pages).collect()))
    assert names == [(1, 1, 1, "Launch outcome"), (1, 1, 2, "time ( )"), (1, 1, 3, "Mass"), (1, 1, 4, "note")]


def test_rows_and_cells_without_end_tags(spark):
    pages = [(1, "<table class='t'><tr><th>7<td>a <a>x</a><td>b<tr><th>8<td>c</table><p>after"),
             (2, "<table class='t'><tr><th>9<td>d<br>e")]
    rows = html_table_rows(spark.createDataFrame(pages, "page_id long, html string"), "t").orderBy("row_head").collect()
    assert [(r["page_id"], r["row_no"], r["row_head"], r["cells"]) for r in rows] == [
        (1, 0, "7", [["a x"], ["b"]]), (1, 1, "8", [["c"]]), (2, 0, "9", [["d", "e"]])]


def test_found_tables_leave_after_a_few_pages():
    page = "<table class='t'><tr><th>1<td>a</table>" + " " * 100_000
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(50)), "html": [page, None] * 25})
    groups = list(html_source._few_pages(iter([batch, batch])))
    assert [page_id for few in groups for page_id, _ in few] == [*range(0, 50, 2)] * 2
    assert max(len(few) for few in groups) <= html_source.PARSED_AT_ONCE // 100_000 + 1


def test_a_task_holds_few_pages(spark, monkeypatch):
    monkeypatch.setattr(html_source, "PAGES_A_TASK", 10)
    # Made-up pages, all in one partition.
    pages = spark.range(100).coalesce(1).select(F.col("id").alias("page_id"), F.lit("<table class='t'><tr><th>a</th></tr></table>").alias("html"))
    tables = html_source.html_tables(pages, "t")
    sizes = tables.groupBy(F.spark_partition_id()).count().collect()
    assert sum(size["count"] for size in sizes) == 100 and max(size["count"] for size in sizes) <= 20
