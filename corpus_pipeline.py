"""From raw documents to training batches.

Each stage takes (spark, docs, data_dir), where docs is what the stage before
returned. Toxic documents go, one document of each group of near copies stays,
the sources are mixed to their weights, and the mix is packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.mixing import mixed_documents
from strata.llm.near_duplicates import without_near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.tables import stored
from strata.llm.toxicity import fit_toxicity, is_held_out, without_toxic
from strata.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that a classifier trained on ``labels`` calls toxic."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~is_held_out()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents up to three times, or not, so that sources meet their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lists the batch of each document of the mix: doc_id, length, padded_length, batch_id."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
