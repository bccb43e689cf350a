"""Sums of arrays over all rows of a table."""

import numpy as np

from strata.operators.batches import PIECE, sum_over


def test_a_large_sum_reaches_the_driver_once(spark, monkeypatch):
    received, frame = [], type(spark.range(1))
    collect = frame.collect

    def watched(self):
        rows = collect(self)
        received.extend(len(row["total"]) for row in rows)
        return rows
    monkeypatch.setattr(frame, "collect", watched)
    size = 40 * PIECE + 7
    total = sum_over(spark.range(0, 24, numPartitions=12), lambda batch: np.outer([1.0, 2.0], np.full(size, batch.column("id").to_numpy().sum())))
    assert total.shape == (2, size) and (total == [[276.0], [552.0]]).all()
    assert sum(received) == total.nbytes


def test_small_and_missing_sums(spark):
    rows = spark.range(0, 100, numPartitions=40)
    assert sum_over(rows, lambda batch: np.array(batch.num_rows)) == 100
    assert sum_over(rows, lambda batch: np.empty((0, 3))).shape == (0, 3)
    assert sum_over(rows.filter("id < 0"), lambda batch: np.ones(3)) is None
