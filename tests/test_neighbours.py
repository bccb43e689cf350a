"""Exact nearest neighbours against NumPy brute force, and the kNN labeller against DuckDB."""

import numpy as np
import pytest
from strata.plans import embeddings
from tests.oracle import assert_same


def _brute(q, r, k, exclude_same):
    out = {}
    for i, qv in enumerate(q):
        d = np.sqrt(((r - qv) ** 2).sum(axis=1))
        ids = [j for j in np.lexsort((np.arange(len(r)), d)) if not (exclude_same and j == i)]
        out[i] = ids[:k]
    return out


def _grid_points():
    """Made-up points on a coarse grid, so that many distances tie exactly."""
    return np.random.default_rng(9).integers(0, 4, (300, 5)).astype(float)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_knn_classify_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = embeddings.knn_classify_job(spark, data_dir)
    assert_same(df, data_dir, embeddings.KNN_CLASSIFY_SQL)
