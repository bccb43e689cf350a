"""Exact search for the largest inner products of integer vectors.

Tiles of queries and candidates are multiplied as matrices; each tile selects
its best scores per query before anything is sorted or shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.vector_tiles import search_tiles, usable_vectors
from strata.sources.tables import read_table

ROWS_PER_PRODUCT = 256
#: Integers up to here are exact as doubles.
EXACT = 2 ** 53


def _best_products(k: int):
    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> list:
        found = []
        for start in range(0, len(queries), ROWS_PER_PRODUCT):
            scores = queries[start:start + ROWS_PER_PRODUCT] @ vectors.T
            for query_id, row in zip(query_ids[start:start + ROWS_PER_PRODUCT], scores):
                row = np.where(ids == query_id, -np.inf, row)
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                near = np.flatnonzero((row >= least) & (row > -np.inf))
                near = near[np.argsort(-row[near], kind="stable")[:k]]
                found.append((-row[near], ids[near]))
        return found
    return search


def top_products(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``embeddings`` has vec_id and embedding; each component x counts as
    floor(scale * x). Returns query_id, rank, vec_id and score; equal scores
    rank by the smaller vec_id, and a query with fewer than ``k`` partners
    returns them all. Vectors are compared with those of their own length. See
    ``usable_vectors`` for nulls and repeated ids. Raises if components are so
    large that a score could pass 2 ** 53, beyond which it would not be exact.
    """
    whole = usable_vectors(embeddings).select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"),
                                              F.size("vector").cast("long").alias("part"))
    largest = whole.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0] or 0
    if largest >= EXACT:
        raise ValueError("vectors are too long for exact integer scores; use a smaller scale")
    queries = whole.filter(is_query).withColumnRenamed("vec_id", "query_id")
    return search_tiles(queries, whole, k, _best_products(k)).select("query_id", "rank", "vec_id", (-F.col("sort_by")).cast("long").alias("score"))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
