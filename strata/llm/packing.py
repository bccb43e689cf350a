"""Packing documents into batches of similar length.

Each batch is padded to the upper length of its bucket. Dynamic programming
over the global length histogram chooses the bucket boundaries with the least
padding in total; inside a bucket, batches hold as many documents as the token
budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.llm.token_counts import model_file, token_counts
from strata.operators.numbering import number_by_buckets
from strata.sources.tables import read_table

#: Histogram cells per doubling of length; lengths up to this are told apart exactly.
CELLS = 64
ROWS_PER_TASK = 100_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padding.

    ``lengths`` rise, ``counts`` are the documents of each. As the lengths'
    sum is fixed, the least padding is the least padded total.
    """
    if not len(lengths):
        return []
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    size = len(lengths)
    # cost[i, j]: padded tokens of one bucket over the cells i..j.
    cost = lengths[None, :] * (total[None, 1:] - total[:-1, None])
    cost[np.tril_indices(size, -1)] = np.inf
    best, chosen = cost[0].copy(), []
    for _ in range(min(buckets, size) - 1):
        through = np.concatenate([[np.inf], best[:-1]])[:, None] + cost
        start = through.argmin(axis=0)
        step = through[start, np.arange(size)]
        chosen.append(np.where(step < best, start, 0))
        best = np.minimum(best, step)
    edges, end = [], size - 1
    for starts in reversed(chosen):
        if starts[end]:
            edges.append(int(lengths[end]))
            end = starts[end] - 1
    return sorted([*edges, int(lengths[end])])


def pack_by_length(documents: DataFrame, budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """Batches for ``documents`` (doc_id, length): doc_id, length, padded_length, batch_id.

    A batch's documents times its padded_length stay within ``budget``; a
    document longer than that has a batch of its own. Only the last batch of a
    bucket may be part-filled. Null lengths count as 0, repeated rows are packed
    each, and other columns are ignored. Documents lie in hash order within a
    bucket, so a batch mixes sources.
    """
    rows = stored(documents.select("doc_id", F.coalesce("length", F.lit(0)).cast("long").alias("length")), "lengths")
    step = F.greatest(F.lit(1), F.pow(2.0, F.floor(F.log2(F.greatest("length", F.lit(1)))) - int(np.log2(CELLS)) + 1))
    # At most CELLS rows per doubling of length, whatever the number of documents.
    cells = rows.groupBy(F.ceil(F.col("length") / step).alias("cell"), step.alias("step")).agg(F.max("length").alias("top"), F.count("length").alias("n"))
    histogram = sorted((cell["top"], cell["n"]) for cell in cells.collect())
    tops, counts = (np.array(x, np.int64) for x in zip(*histogram)) if histogram else (np.empty(0, np.int64),) * 2
    edges = best_boundaries(tops, counts, buckets)

    padded, capacity, first, before, low = F.lit(None).cast("long"), F.lit(1), F.lit(0), 0, -1
    for edge in edges:
        held = int(counts[(tops > low) & (tops <= edge)].sum())
        inside, room = (F.col("length") > low) & (F.col("length") <= edge), max(1, budget // max(edge, 1))
        padded = F.when(inside, edge).otherwise(padded)
        capacity, first = F.when(inside, room).otherwise(capacity), F.when(inside, before).otherwise(first)
        before, low = before - (-held // room), edge
    place = F.xxhash64("doc_id", "length")
    tasks = F.pmod(F.shiftright(place, 20), F.lit(int(counts.sum()) // ROWS_PER_TASK + 1)).cast("int")
    numbered = number_by_buckets(rows.withColumn("padded_length", padded.cast("long")), tasks, [place, "doc_id", "length"], "position",
                                 start=0, partition_by=["padded_length"])
    return numbered.select("doc_id", "length", "padded_length", (first + F.floor(F.col("position") / capacity)).cast("long").alias("batch_id"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """``pack_by_length`` with the tokens of each text as its length."""
    return pack_by_length(token_counts(documents, model_file()).select("doc_id", F.col("n_tokens").alias("length")))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(read_table(spark, data_dir, "documents"))
