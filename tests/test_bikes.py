"""City regressions on bike hires against NumPy least squares."""

import numpy as np
import pandas as pd
import pytest

from strata.plans import bikes
from strata.session import new_work_dir
from strata.sources.tables import read_table


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_city_models_match_numpy(spark, request, which):
    table = read_table(spark, request.getfixturevalue(which), "bike_days")
    folder = new_work_dir(spark, "test-bikes")
    got = {}
    for r in bikes.city_demand_models(table, folder).collect():
        got.setdefault(r["city_id"], {})[r["term"]] = r
    without = {r["city_id"] for r in spark.read.parquet(f"{folder}/without_model").collect()}
    days = table.distinct().toPandas().dropna(subset=bikes.USED)
    assert not without & set(got) and without | set(got) == set(days["city_id"])
    for city, terms in got.items():
        rows = days[days["city_id"] == city].copy()
        held = (pd.to_datetime(rows["dteday"]).dt.day % 3 == 0).to_numpy()
        for c, level in bikes.LEVELS:
            rows[f"{c}_{level}"] = (rows[c] == level).astype(float)
        for c in bikes.SCALED:
            low, high = rows[c][~held].min(), rows[c][~held].max()
            rows[c] = (rows[c] - low) / (high - low) if high > low else 0.0
        used = [c for c in bikes.FEATURES if rows[c][~held].nunique() > 1]
        x, y = np.column_stack([rows[used].to_numpy(float), np.ones(len(rows))]), rows["cnt"].to_numpy(float)
        beta = np.linalg.lstsq(x[~held], y[~held], rcond=None)[0]
        assert set(terms) == {*used, "const"}
        assert np.allclose([terms[t]["coef"] for t in [*used, "const"]], beta, atol=1e-7)
        for name, part in (("train_r2", ~held), ("test_r2", held)):
            r2 = 1 - ((y[part] - x[part] @ beta) ** 2).sum() / ((y[part] - y[part].mean()) ** 2).sum()
            assert abs(terms["const"][name] - r2) < 1e-7
