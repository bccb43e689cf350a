"""Launch table, log and SQL tasks against DuckDB statements of the same results."""

import pytest

from strata.plans import launches as L
from strata.plans import launches_sql
from tests.oracle import assert_same

ON_RECORDS = {
    "launch_records": lambda d: L.launch_records(d),
    "label_landing_outcomes": lambda d: L.label_landing_outcomes(L.launch_records(d)),
    "launch_success_rates": lambda d: L.launch_success_rates(L.label_landing_outcomes(L.launch_records(d))),
    "success_breakdown": lambda d: L.success_breakdown(L.label_landing_outcomes(L.launch_records(d))),
    "payload_slice": lambda d: L.payload_slice(L.label_landing_outcomes(L.launch_records(d))),
    "launch_map_cells": lambda d: L.launch_map_cells(L.label_landing_outcomes(L.launch_records(d))),
    "launchpad_distances": lambda d: L.launchpad_distances(d),
    "launch_log": lambda d: L.launch_log(d),
}
ON_LOG = ["launch_sites", "launches_by_site_prefix", "customer_payload", "booster_mean_payload",
          "first_landing_date", "boosters_in_payload_range", "mission_outcome_counts",
          "max_payload_boosters", "failed_landings_by_month", "landing_outcome_ranking"]


@pytest.mark.parametrize("name", list(ON_RECORDS) + ON_LOG)
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    docs = L.LaunchDocuments.load(spark, data_dir)
    if name in ON_RECORDS:
        df = ON_RECORDS[name](docs)
    else:
        df = getattr(L, name)(L.launch_log(docs))
    assert_same(df, data_dir, getattr(launches_sql, name.upper() + "_SQL"))


def test_features_layout(spark, medium_dir):
    docs = L.LaunchDocuments.load(spark, medium_dir)
    labelled = L.label_landing_outcomes(L.launch_records(docs))
    feats = L.launch_features(labelled).collect()
    names = feats[0]["feature_names"]
    assert names[-8:] == L.NUMERIC
    assert all(len(r["features"]) == len(names) for r in feats)
    first_orbit = [i for i, n in enumerate(names) if n.startswith("orbit_")]
    assert first_orbit == list(range(len(first_orbit)))
    for r in feats:
        assert sum(r["features"][i] for i in first_orbit) in (0.0, 1.0)


def test_quarantine_holds_bad_bodies(spark):
    # Made-up documents: one valid rocket and one cut-short body.
    rows = [("rockets", "r1", "2024-01-01 00:00:00", '{"id": "r1", "name": "Alpha"}'),
            ("rockets", "r2", "2024-01-01 00:00:00", '{"id": "r2", "name": "Be'),
            ("rockets", "r1", "2023-01-01 00:00:00", '{"id": "r1", "name": "Old"}')]
    df = spark.createDataFrame(rows, "endpoint string, doc_id string, fetched_at string, body string") \
        .selectExpr("endpoint", "doc_id", "cast(fetched_at as timestamp_ntz) fetched_at", "body")
    docs = L.LaunchDocuments.parse(df)
    assert [r["name"] for r in docs.rockets.collect()] == ["Alpha"]
    assert [r["doc_id"] for r in docs.quarantine.collect()] == ["r2"]


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_nearest_landmarks_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(L.nearest_landmarks_job(spark, data_dir), data_dir, launches_sql.NEAREST_LANDMARKS_SQL)
