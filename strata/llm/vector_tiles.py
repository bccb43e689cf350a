"""Searching vectors in tiles: blocks of queries against shards of candidates.

Queries and candidates that may meet share a ``part``. A part's candidates are
cut into shards and its queries into blocks, so a tile stays of bounded size
however many rows a part holds. Each tile returns its best matches per query,
and a tree of small merges joins them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored

SHARD, BLOCK, FAN_IN = 16_384, 4_096, 32
#: Lists of matches that sort ascending: the best first, ties by the smaller id.
FOUND = "query_id long, leaf long, found array<struct<sort_by:double,vec_id:long>>"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``vector`` (doubles) of the rows that can be compared.

    Rows whose id or vector is null, or whose vector is empty or holds a null,
    NaN or infinite component, are left out. Repeated rows count once; of
    different vectors under one id, the smallest in array order counts.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"))
            .filter(F.col("vec_id").isNotNull() & (F.size(x) > 0) & ~bad)
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def found_lists(query_ids: np.ndarray, leaf: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """One row per query from its (sort_by, vec_id) arrays, in the layout of FOUND."""
    ends = np.cumsum([0, *(len(ids) for _, ids in found)])
    sort_by, ids = (np.concatenate([np.empty(0, kind), *(x[i] for x in found)]) for i, kind in ((0, np.float64), (1, np.int64)))
    pairs = pa.StructArray.from_arrays([pa.array(sort_by), pa.array(ids)], ["sort_by", "vec_id"])
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "leaf": pa.array(np.full(len(query_ids), leaf, np.int64)),
                     "found": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)})


def search_tiles(queries: DataFrame, candidates: DataFrame, k: int,
                 search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list]) -> DataFrame:
    """The ``k`` best matches of each query over all tiles: query_id, rank, vec_id, sort_by.

    ``queries`` (query_id, part, vector) may name several parts, each once;
    ``candidates`` (vec_id, part, vector) lie in one. ``search`` takes a tile's
    query ids and vectors and candidate ids (rising) and vectors, and returns
    (sort_by, vec_id) arrays of the best per query.
    """
    sizes = stored(candidates.groupBy("part").agg(F.ceil(F.count("vec_id") / SHARD).alias("shards")).join(
        queries.groupBy("part").agg(F.ceil(F.count("query_id") / BLOCK).alias("blocks")), "part"), "parts")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = (queries.join(sizes, "part").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks"))
            .withColumn("shard", numbers("shards")).select("part", "block", "shard", "query_id", "vector"))
    right = (candidates.join(sizes, "part").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))
             .withColumn("block", numbers("blocks"))
             .select(*[F.col(c).alias(f"held_{c}") for c in ("part", "block", "shard")], F.col("vec_id").alias("held_id"), F.col("vector").alias("held_vector")))

    def tile(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        part, _, shard = (x.as_py() for x in key)
        ids = asked["query_id"].to_numpy()
        if not asked.num_rows or not held.num_rows:
            return found_lists(ids[:0], 0, [])
        held = held.sort_by("held_id")
        found = search(ids, matrix(asked["vector"]), held["held_id"].to_numpy(), matrix(held["held_vector"]))
        return found_lists(ids, part * 1_000_003 + shard, found)

    lists = (left.groupBy("part", "block", "shard").cogroup(right.groupBy("held_part", "held_block", "held_shard"))
             .applyInArrow(tile, FOUND))
    most = sizes.agg(F.max("shards")).first()[0] or 1
    width = (queries.groupBy("query_id").count().agg(F.max("count")).first()[0] or 1) * most
    while True:
        width = -(-width // FAN_IN)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k)
        lists = lists.groupBy("query_id", F.pmod(F.xxhash64("leaf"), F.lit(width)).alias("leaf")).agg(merged.alias("found"))
        if width == 1:
            break
    return (lists.select("query_id", F.posexplode("found").alias("at", "match"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "match.vec_id", "match.sort_by"))
