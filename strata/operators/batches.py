"""Sums of NumPy arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

LAYOUT = "part long, at long, kind string, shape array<long>, total binary"
#: Values of an array that are sent together.
PIECE = 16_384


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def in_blocks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns of numbers or of equally long lists side by side, as one matrix for every few thousand rows.

    Rows that are read many times cost far less in this form; ``stacked`` gives the matrix of a batch.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = [matrix(batch, c) if pa.types.is_list(batch.schema.field(c).type) else batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
                yield pa.RecordBatch.from_pydict({"size": [batch.num_rows], "block": [np.column_stack(parts).astype(float).tobytes()]})
    return rows.select(*columns).mapInArrow(pack, "size long, block binary")


def stacked(batch: pa.RecordBatch) -> np.ndarray:
    """The matrix that a batch of blocks holds."""
    return np.concatenate([np.frombuffer(block).reshape(size, -1) for size, block in zip(batch.column("size").to_pylist(), batch.column("block").to_pylist())])


def sum_over(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over all batches of ``rows``; None without rows.

    Each task sends one array, cut into pieces that are added up by place. At
    most 32 sums of small arrays reach the driver, and of a large one a single sum.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(batch)
                total = own if total is None else total + own
        if total is not None:
            values, places = np.ravel(total), range(0, max(total.size, 1), PIECE)
            group = TaskContext.get().partitionId() % max(1, 32 // len(places))
            for at in places:
                yield pa.RecordBatch.from_pydict({"part": [group], "at": [at], "kind": [total.dtype.str], "shape": [list(total.shape)],
                                                  "total": [values[at:at + PIECE].tobytes()]})

    def merge(key: tuple, found: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(piece.as_buffer(), kind) for piece, kind in zip(found["total"], found["kind"].to_pylist()))
        return found.slice(0, 1).set_column(4, "total", pa.array([total.tobytes()]))

    sums = rows.mapInArrow(add, LAYOUT).groupBy("part", "at").applyInArrow(merge, LAYOUT).collect()
    if not sums:
        return None
    total = np.zeros(sums[0]["shape"], sums[0]["kind"])
    for row in sums:
        piece = np.frombuffer(row["total"], row["kind"])
        total.reshape(-1)[row["at"]:row["at"] + len(piece)] += piece
    return total
