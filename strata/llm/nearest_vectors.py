"""Approximate nearest vectors by an adaptive scan over dimensions.

Vectors lie in lists around k-means centres, and a query looks only into the
lists nearest to it. Inside a list, vectors are rotated at random and read in
column blocks. After each block, a candidate whose distance so far is already
too long to be among the nearest, by a hypothesis test on random projections,
is given up. The distances returned are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.vector_tiles import matrix, search_tiles, usable_vectors
from strata.sources.tables import read_table

#: Vectors that the centres are fitted on, at most about.
SAMPLE = 20_000
LIST_ROWS, MOST_LISTS, COLUMNS = 2_000, 1_024, 16
#: Recall on the sample that sets the number of lists probed, and the test's
#: width: a true neighbour fails a test with a probability of the order of exp(-TEST_WIDTH ** 2).
RECALL, TEST_WIDTH = 0.97, 3.0


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small matrices."""
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T


def fit_lists(sample: np.ndarray, rows: int, k: int, seed: int = 0) -> tuple[np.ndarray, int]:
    """k-means centres for ``rows`` vectors, and how many lists a query probes.

    The number is the least that finds RECALL of the sample's own nearest
    neighbours; among all vectors neighbours are closer, so it errs upwards.
    """
    rng = np.random.default_rng(seed)
    count = int(np.clip(rows // LIST_ROWS, 1, min(MOST_LISTS, len(sample))))
    centres = sample[rng.choice(len(sample), count, replace=False)]
    for _ in range(10):
        own = _squares(sample, centres).argmin(axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(own, minlength=count)
        np.add.at(sums, own, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    own = _squares(sample, centres).argmin(axis=1)
    asked = rng.choice(len(sample), min(len(sample), 500), replace=False)
    near = np.argsort(_squares(sample[asked], sample), axis=1)[:, 1:k + 1]
    order = np.argsort(np.argsort(_squares(sample[asked], centres), axis=1), axis=1)
    needed = np.take_along_axis(order, own[near], axis=1).ravel()
    return centres, int(np.quantile(needed, RECALL, method="higher")) + 1 if len(needed) else 1


def _assign(models: dict[int, tuple[np.ndarray, int]], held: dict[int, int] | None = None, least: int = 0):
    """Adds ``parts``: a vector's own list or, given the rows ``held`` by each, those that a query probes.

    A query probes further lists until they hold ``least`` vectors.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for vector in batch.column("vector"):
                vector = np.array(vector.as_py())
                centres, probes = models.get(len(vector), (None, 1))
                near = [0] if centres is None else np.argsort(((centres - vector) ** 2).sum(axis=1), kind="stable")
                near = [len(vector) * MOST_LISTS + int(x) for x in near]
                if held is None:
                    parts.append(near[:1])
                else:
                    enough = int(np.searchsorted(np.cumsum([held.get(x, 0) for x in near]), least)) + 1
                    parts.append(near[:max(probes, enough)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.list_(pa.int64()))], [*batch.schema.names, "parts"])
    return assign


def _scan(k: int, seed: int = 0):
    wanted = k + 1  # the query itself lies in one of its lists

    def nearest(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Positions of rows that may be among the ``wanted`` nearest, all ties included."""
        width = len(query)
        kept, squares = np.empty(0, np.int64), np.empty(0)
        start, size = 0, 16 * wanted
        while start < len(rows):
            alive = np.arange(start, min(start + size, len(rows)))
            start, size = start + size, 4096
            limit = np.partition(squares, wanted - 1)[wanted - 1] * (1 + 1e-9) + 1e-12 if len(squares) >= wanted else np.inf
            so_far = np.zeros(len(alive))
            for first in range(0, width, COLUMNS):
                last = min(first + COLUMNS, width)
                so_far = so_far + ((rows[alive, first:last] - query[first:last]) ** 2).sum(axis=1)
                slack = (1 + TEST_WIDTH / np.sqrt(last)) ** 2 if last < width else 1
                stay = so_far <= limit * slack * last / width
                alive, so_far = alive[stay], so_far[stay]
            kept, squares = np.concatenate([kept, alive]), np.concatenate([squares, so_far])
        limit = np.partition(squares, wanted - 1)[wanted - 1] * (1 + 1e-9) + 1e-12 if len(squares) > wanted else np.inf
        return kept[squares <= limit]

    def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> list:
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))[0]
        turned, found = vectors @ rotation, []
        for query_id, query, asked in zip(query_ids, queries, queries @ rotation):
            near = nearest(asked, turned)
            near = near[ids[near] != query_id]
            distances = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distances))[:k]
            found.append((distances[best], ids[near][best]))
        return found
    return search


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """About the ``k`` nearest other vectors of each query by Euclidean distance.

    ``embeddings`` has vec_id and embedding. Returns query_id, rank, vec_id and
    score, the exact distance; equal distances rank by the smaller vec_id.
    Every vector lies in a list; only the centres are fitted on a sample of
    about SAMPLE vectors. Zero vectors take no part; see ``usable_vectors`` for
    nulls and repeated ids. Vectors are compared with those of their own length.
    """
    usable = usable_vectors(embeddings).filter(F.exists("vector", lambda x: x != 0))
    sizes = {row["n"]: row["count"] for row in usable.groupBy(F.size("vector").alias("n")).count().collect()}
    share = min(1.0, SAMPLE / max(1, sum(sizes.values())))
    chosen = usable.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("vec_id").collect()
    models = {n: fit_lists(np.array([row["vector"] for row in chosen if len(row["vector"]) == n]), count, k)
              for n, count in sizes.items() if any(len(row["vector"]) == n for row in chosen)}
    placed = lambda df, *probing: (df.mapInArrow(_assign(models, *probing), "vec_id long, vector array<double>, parts array<long>")
                                   .select("vec_id", "vector", F.explode("parts").alias("part")))
    candidates = placed(usable)
    # At most MOST_LISTS counts for each length of vectors.
    held = {row["part"]: row["count"] for row in candidates.groupBy("part").count().collect()}
    queries = placed(usable.filter(is_query), held, k + 1).withColumnRenamed("vec_id", "query_id")
    return search_tiles(queries, candidates, k, _scan(k)).withColumnRenamed("sort_by", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
