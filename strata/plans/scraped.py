"""Launch-history tables scraped from rendered web pages.

Each data row of a launch-history table starts with a header cell holding
the flight number; the ten cells after it carry date and time (two text
nodes), booster version, launch site, payload, payload mass, orbit,
customer, launch outcome and booster landing. Rows are parsed per page in
``strata.sources.html`` and mapped to records with native array expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.html import html_table_rows, html_tables
from strata.sources.tables import read_table

LAUNCH_TABLE = "wikitable plainrowheaders collapsible"

FIELDS = ["flight_no", "date", "time", "version_booster", "launch_site", "payload", "payload_mass",
          "orbit", "customer", "launch_outcome", "booster_landing"]


def _cell_text(cells: Column, i: int) -> Column:
    """All text nodes of cell ``i`` joined by a space; null when the cell is missing or empty."""
    text = F.array_join(F.coalesce(F.get(cells, i), F.array().cast("array<string>")), " ")
    return F.when(text == "", F.lit(None)).otherwise(text)


def _first_link_or_text(cells: Column, links: Column, i: int) -> Column:
    link = F.get(F.get(links, i), 0)
    return F.coalesce(link, _cell_text(cells, i))


def scraped_launch_table(pages: DataFrame, css_class: str = "wikitable") -> DataFrame:
    """One eleven-field record per launch row of the pages' launch tables."""
    rows = html_table_rows(pages, css_class)
    cells, links = F.col("cells"), F.col("links")
    when = F.coalesce(F.get(cells, 0), F.array().cast("array<string>"))
    mass = _cell_text(cells, 4)
    return rows.select(
        F.col("row_head").cast("long").alias("flight_no"),
        F.get(when, 0).alias("date"),
        F.get(when, 1).alias("time"),
        _cell_text(cells, 1).alias("version_booster"),
        _first_link_or_text(cells, links, 2).alias("launch_site"),
        _first_link_or_text(cells, links, 3).alias("payload"),
        mass.alias("payload_mass"),
        _cell_text(cells, 5).alias("orbit"),
        _first_link_or_text(cells, links, 6).alias("customer"),
        _cell_text(cells, 7).alias("launch_outcome"),
        _cell_text(cells, 8).alias("booster_landing"),
    )


def scraped_payload_mass(pages: DataFrame) -> DataFrame:
    """Payload mass in kilograms of every launch row of the saved pages.

    A launch row's first header cell holds only digits, its fifth data cell a
    mass like ``4,700 kg (10,362 lb)``. ``mass_text`` ends with the first
    ``kg``; ``mass_kg`` is the number before it, the upper end of a range.
    """
    cells = lambda row, tag: F.filter(row, lambda cell: cell["tag"] == tag)
    head = lambda row: F.get(cells(row, "th"), F.lit(0))["text"]
    is_launch = lambda row: F.coalesce(head(row).rlike(r"(?U)^\s*[0-9]+\s*\z"), F.lit(False))
    launches = html_tables(pages, LAUNCH_TABLE).select("page_id", "table_no", F.posexplode(F.filter("rows", is_launch)).alias("at", "row"))
    shown = F.regexp_replace(F.translate(F.get(cells(F.col("row"), "td"), F.lit(4))["text"], "\u00a0", " "), r"(?U)^\s+|\s+\z", "")
    cut = F.when(F.contains(shown, F.lit("kg")), F.concat(F.substring_index(shown, "kg", 1), F.lit("kg"))).otherwise(shown)
    number = F.regexp_extract("mass_text", r"(?U)([0-9][0-9,]*(?:\.[0-9]+)?|\.[0-9]+)\s*kg\z", 1)
    return launches.select(
        "page_id", "table_no", (F.col("at") + 1).alias("row_no"),
        F.regexp_extract(head(F.col("row")), "[0-9]+", 0).try_cast("long").alias("flight_no"), F.nullif(cut, F.lit("")).alias("mass_text"),
    ).withColumn("mass_kg", F.replace(number, F.lit(","), F.lit("")).try_cast("double"))


def launch_table_headers(pages: DataFrame) -> DataFrame:
    """The column names of every launch table of the saved pages, in document order.

    Line breaks, links and footnote marks are left out, as are cells that hold
    nothing else, or only a number.
    """
    names = F.transform(F.filter(F.flatten("rows"), lambda cell: cell["tag"] == "th"), lambda cell: cell["label"])
    return (html_tables(pages, LAUNCH_TABLE)
            .select("page_id", "table_no", F.posexplode(F.filter(names, lambda name: ~name.rlike(r"^[0-9]*\z"))).alias("at", "name"))
            .select("page_id", "table_no", (F.col("at") + 1).alias("position"), "name"))


def scraped_payload_mass_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scraped_payload_mass(read_table(spark, data_dir, "launch_pages"))


def launch_table_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_table_headers(read_table(spark, data_dir, "launch_pages"))
