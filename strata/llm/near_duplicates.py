"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each text becomes a set of 5-word shingles and a MinHash signature. Texts
   with equal sets are one node from here on, so large groups of copies cost
   one row.
2. Nodes that agree on all rows of a signature band share a bucket. Buckets are
   cut into blocks, and every pair of blocks is a tile of bounded size; pairs
   are compared inside tiles and never written out as rows.
3. A pair's signatures are compared batch by batch. It is dropped as soon as
   the posterior probability that its similarity reaches the threshold falls
   below the accepted miss probability.
4. The pairs left are confirmed on their full shingle sets, and the confirmed
   links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shingles import mix, shingle_set
from strata.llm.tables import stored
from strata.sources.tables import read_table

BAND_ROWS, BANDS, HASHES, BATCH = 5, 20, 128, 32
#: Members of a block, and rows that one call compares.
BLOCK, ROWS_PER_CALL = 512, 1000
MISS_PROBABILITY = 1e-6


def _multipliers() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature: for each hash function the smallest value over the set."""
    factors = _multipliers()
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[start:start + 4096, None] * factors).min(axis=0))
    return (lowest >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket key per row and band."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(signatures), axis=0)
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15)
                   + signatures[:, i:BANDS * BAND_ROWS:BAND_ROWS].astype(np.uint64) + np.uint64(1))
    return keys.view(np.int64)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, nodes, signatures = [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            # Two sums over the set: equal sets, and only they, share the node.
            nodes.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)],
                                  np.uint64).tobytes())
            signatures.append(signature(shingles))
        keys = band_keys(np.array(signatures, np.uint32).reshape(-1, HASHES))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": sizes, "node": nodes,
                            "signature": [s.tobytes() for s in signatures], "buckets": list(keys)})


def least_matches(compared: int, percent: int) -> int:
    """Fewest equal values of ``compared`` with which a pair stays in.

    With a uniform prior, the posterior probability of a similarity of at
    least t after m equal values of n is P(Binomial(n + 1, t) <= m).
    """
    t, total = percent / 100, 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * t ** m * (1 - t) ** (compared + 1 - m)
        if total >= MISS_PROBABILITY:
            return m
    return compared


def likely_pairs(values: np.ndarray, left: np.ndarray, right: np.ndarray, band: int,
                 percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows of ``values`` that the sequential test keeps, with their matches.

    A pair that shares several buckets is kept only in that of its first
    common band.
    """
    matches = np.zeros((len(left), len(right)), np.uint8)
    for c in range(BATCH):
        matches += values[left, c][:, None] == values[right, c][None, :]
    a, b = np.nonzero(matches >= least_matches(BATCH, percent))
    agreed, a, b = matches[a, b].astype(np.int64), left[a], right[b]
    if left is right:
        agreed, a, b = agreed[a < b], a[a < b], b[a < b]
    for start in range(BATCH, HASHES, BATCH):
        agreed = agreed + (values[a, start:start + BATCH] == values[b, start:start + BATCH]).sum(axis=1)
        keep = agreed >= least_matches(start + BATCH, percent)
        agreed, a, b = agreed[keep], a[keep], b[keep]
    used = BANDS * BAND_ROWS
    shared = (values[a, :used] == values[b, :used]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
    first = shared.argmax(axis=1) == band
    return a[first], b[first], agreed[first]


def _tiles(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """(left rows, right rows, band, signatures) of each tile in ``rows``."""
    values = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, HASHES)
    block = rows["block"].to_numpy()
    for (_, band, i, j), index in rows.groupby(["bucket", "band", "i", "j"], sort=False).indices.items():
        left = index[block[index] == i]
        right = left if i == j else index[block[index] == j]
        yield left, right, band, values


def _involved(percent: int):
    """Keeps the tile members that are in a likely pair."""
    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        used = np.zeros(len(rows), bool)
        for left, right, band, values in _tiles(rows):
            a, b, _ = likely_pairs(values, left, right, band, percent)
            used[a] = used[b] = True
        return rows[used]
    return keep


def _confirmed(percent: int):
    """Links confirmed on full sets; a spanning forest of each tile's links is enough."""
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["bucket", "band", "i", "j", "node"], ignore_index=True)
        sets: dict[bytes, np.ndarray] = {}
        nodes, texts = rows["node"].to_numpy(), rows["text"].to_numpy()
        links = []
        for left, right, band, values in _tiles(rows):
            parent: dict[int, int] = {}

            def root(x: int) -> int:
                while parent.get(x, x) != x:
                    parent[x] = x = parent.get(parent[x], parent[x])
                return x

            a, b, agreed = likely_pairs(values, left, right, band, percent)
            for k in np.argsort(-agreed, kind="stable"):
                x, y = int(a[k]), int(b[k])
                if root(x) == root(y):
                    continue
                for z in (x, y):
                    if nodes[z] not in sets:
                        sets[nodes[z]] = shingle_set(texts[z])
                p, q = sets[nodes[x]], sets[nodes[y]]
                if 100 * min(len(p), len(q)) < percent * max(len(p), len(q)):
                    continue
                common = len(np.intersect1d(p, q, assume_unique=True))
                if 100 * common >= percent * (len(p) + len(q) - common):
                    parent[root(x)] = root(y)
                    links.append((nodes[x], nodes[y]))
        return pd.DataFrame(links, columns=["a", "b"])
    return confirm


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """The component of every document under shingle-set similarity.

    Takes ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked if their sets' intersection is at least ``percent`` hundredths of
    the union. Returns one row per input row: doc_id, text_key (MD5 of the
    text), n_shingles, component_id (the smallest doc_id of the component),
    kept (doc_id = component_id) and group_key, which names the component also
    where it holds no doc_id.

    Null and blank texts have no shingles and are linked with nothing. Repeated
    rows count as copies of each other. Rows without a doc_id take part; they
    are kept only if no document of their component has an id.
    """
    rows = stored(
        documents.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
        .mapInPandas(_sketches, "doc_id long, text_key string, n_shingles long, node binary, signature binary, buckets array<long>"),
        "sketches")
    nodes = (rows.filter("n_shingles > 0").groupBy("node")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("copy"),
                  F.first("signature").alias("signature"), F.first("buckets").alias("buckets")))
    nodes = stored(nodes, "nodes")

    members = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    shared = members.groupBy("bucket").count().filter("count > 1")
    tiles = (members.join(shared, "bucket")
             .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "bucket", "band", "block", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))
    tiles = stored(tiles.join(nodes.select("node", "signature", "copy"), "node"), "tiles")
    call = F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(tiles.count() // ROWS_PER_CALL + 1))
    likely = stored(tiles.groupBy(call.alias("call")).applyInPandas(_involved(percent), tiles.schema), "likely")

    texts = documents.select(F.col("doc_id").alias("id"), "text", F.md5("text").alias("key"))
    call = F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(likely.count() // ROWS_PER_CALL + 1))
    links = (likely.join(texts, (F.col("copy.text_key") == F.col("key")) & F.col("copy.doc_id").eqNullSafe(F.col("id")))
             .select("node", "signature", "bucket", "band", "block", "i", "j", "text")
             .groupBy(call.alias("call")).applyInPandas(_confirmed(percent), "a binary, b binary"))
    labels = connected_components(stored(links, "links"))

    components = (nodes.select("node", "copy.doc_id").join(labels, "node", "left")
                  .select("node", "doc_id", F.coalesce("label", "node").alias("group_key")))
    smallest = components.groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    components = components.select("node", "group_key").join(smallest, "group_key")
    alone = F.col("n_shingles") == 0
    return (rows.select("doc_id", "text_key", "n_shingles", "node").join(components, "node", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    (alone | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
                    F.when(alone, F.concat(F.lit("empty "), F.coalesce(F.col("doc_id").cast("string"), F.lit("?"))).cast("binary"))
                    .otherwise(F.col("group_key")).alias("group_key")))


def without_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one row of each component: that of the smallest doc_id.

    All columns are kept. Of rows that repeat this doc_id, the one with the
    smallest text_key stays. Texts without words stay, but once for each doc_id.
    """
    key = lambda text_key: F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("?")), text_key)
    first = (near_duplicates(documents, percent)
             .groupBy("group_key").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first"))
             .select("first.*").select(key(F.col("text_key")).alias("key")))
    rows = documents.select(F.struct("*").alias("document"), key(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key", "group_key")
