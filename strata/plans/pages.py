"""Web page jobs: page titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.html import html_titles
from strata.sources.tables import read_table


def html_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of every page in the ``pages`` table."""
    return html_titles(read_table(spark, data_dir, "pages"))
