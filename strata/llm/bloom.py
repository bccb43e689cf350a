"""Blocked Bloom filters over 64-bit hashes, built by Spark and broadcast.

A key sets six bits of one 64-bit block, so a lookup reads one word of memory.
Filters are kept by shard, and together never exceed ``MAX_BYTES``: past that
they hold fewer bits a key and let more keys through, but never miss one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.shingles import mix

BYTES_PER_KEY, MAX_BYTES = 4, 64 * 2 ** 20
#: Blocks that one task fills.
SEGMENT = 8_192


def _places(hashes: np.ndarray, blocks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and the bits it sets there."""
    high = np.uint64(32)
    place = ((hashes >> high) * np.asarray(blocks, np.uint64)) >> high
    spread, bits = mix(hashes), np.zeros(hashes.shape, np.uint64)
    for i in range(6):
        bits |= np.uint64(1) << ((spread >> np.uint64(6 * i)) & np.uint64(63))
    return place, bits


def may_hold(blocks: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a shard's filter may hold; none if there is no such shard."""
    if blocks is None:
        return np.zeros(hashes.shape, bool)
    place, bits = _places(hashes, len(blocks))
    return (blocks[place.astype(np.int64)] & bits) == bits


def bloom_filters(keys: DataFrame) -> dict[int, np.ndarray]:
    """The filter of each shard of ``keys`` (shard long, hash long)."""
    counts = {row["shard"]: row["count"] for row in keys.groupBy("shard").count().collect()}
    share = min(BYTES_PER_KEY, MAX_BYTES / max(1, sum(counts.values()))) / 8
    sizes = {shard: int(count * share) + 1 for shard, count in counts.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            named, which = np.unique(shards, return_inverse=True)
            block, bits = _places(batch.column("hash").to_numpy().view(np.uint64), np.array([sizes[s] for s in named.tolist()], np.uint64)[which] if len(named) else 1)
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array((block // np.uint64(SEGMENT)).astype(np.int64)),
                                              pa.array((block % np.uint64(SEGMENT)).astype(np.int64)), pa.array(bits.view(np.int64))],
                                             ["shard", "segment", "block", "bits"])

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        blocks = np.zeros(SEGMENT, np.uint64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        return pa.table({"shard": [key[0].as_py()], "segment": [key[1].as_py()], "blocks": [blocks.tobytes()]})

    segments = (keys.mapInArrow(place, "shard long, segment long, block long, bits long")
                .groupBy("shard", "segment").applyInArrow(fill, "shard long, segment long, blocks binary"))
    filters = {shard: np.zeros(size, np.uint64) for shard, size in sizes.items()}
    for row in segments.collect():
        start = row["segment"] * SEGMENT
        own = filters[row["shard"]][start:start + SEGMENT]
        own[:] = np.frombuffer(row["blocks"], np.uint64)[:len(own)]
    return filters
