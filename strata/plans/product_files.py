"""Loading delivered product files, whose columns differ, into one stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.sources.files import append_rows, read_csv, replace_table

PRODUCTS = ("productid string, producttype string, label string, productprice decimal(9,2), productpricedaily decimal(9,2), "
            "productpriceweekly decimal(9,2), updated_at timestamp_ntz")


def load_product_files(spark: SparkSession, deliveries: Sequence[str], table: str) -> DataFrame:
    """A new table ``table`` with the rows of each delivery, a file or folder of files with one header.

    Columns are matched by header name. Labels may hold line breaks, so a file is
    read by one task; large deliveries should come as several files.
    """
    stored = replace_table(spark.createDataFrame([], PRODUCTS), table)
    for path in deliveries:
        stored = append_rows(read_csv(spark, path, multiline=True), table)
    return stored
