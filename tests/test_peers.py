"""Nearest peers against a comparison of all pairs.  The units are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from arealkit.operators import peers
from arealkit.plans import profiles

FEATURES = ["a", "b", "c"]


def all_pairs(rows: list[tuple], k: int) -> dict:
    """``{(key, rank): (peer, distance)}``; each row is its key and its features."""
    rows = sorted(r for r in rows if not any(x is None or math.isnan(x) for x in r[1]))
    if not rows:
        return {}
    values = np.array([r[1] for r in rows], float)
    spread = values.std(axis=0)
    values = (values - values.mean(axis=0)) / np.where(np.ptp(values, axis=0) > 0, spread, np.inf)
    out = {}
    for at, (key, _) in enumerate(rows):
        far = np.sqrt(((values - values[at]) ** 2).sum(axis=1)).round(12)
        order = [i for i in np.argsort(far, kind="stable") if i != at][:k]
        out |= {(key, rank): (rows[i][0], far[i]) for rank, i in enumerate(order, 1)}
    return out


def assert_same(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for at, (peer, distance) in expected.items():
        assert found[at][0] == peer and math.isclose(found[at][1], distance, abs_tol=1e-9), at


@pytest.mark.parametrize("points_in_region", [2048, 20])
def test_peers_match_all_pairs(spark, monkeypatch, points_in_region):
    monkeypatch.setattr(peers, "POINTS_IN_REGION", points_in_region)
    rng = np.random.default_rng(4)
    made = [*rng.normal(size=(300, 2)).tolist(), *[[0.5, 0.25]] * 150, *rng.normal(50, 9, (5, 2)).tolist(), [None, 1.0], [math.nan, 1.0]]
    rows = [((f"u{i * 7919 % 1000}", "AB"[i % 2]), (*v, 3.0)) for i, v in enumerate(made)]
    table = spark.createDataFrame([(*key, *v, 1.0) for key, v in rows], "id string, state string, a double, b double, c double, at double")
    found = peers.nearest_peers(table, ["id", "state"], FEATURES, k=4).collect()
    assert_same({((r.id, r.state), r["rank"]): (tuple(r.peer), r.distance) for r in found}, all_pairs(rows, 4))


def test_few_units_have_few_peers(spark):
    table = spark.createDataFrame([("x", 1.0), ("y", 2.0), ("z", None)], "id string, a double")
    found = peers.nearest_peers(table, ["id"], ["a"])
    assert sorted((r.id, r["rank"], r.peer.id, r.distance) for r in found.collect()) == [("x", 1, "y", 2.0), ("y", 1, "x", 2.0)]
    assert peers.nearest_peers(table.where("id > 'x'"), ["id"], ["a"]).count() == 0
    assert peers.nearest_peers(table.where("id > 'z'"), ["id"], ["a"]).count() == 0


def test_unit_peers_follow_from_the_profiles(spark, tiny_dir):
    units = [((r.unit_id, r.STUSAB), (math.log(r.totpop), r.share_under_20, r.share_64_over, r.own_share, r.prop_urban20, r.median_income))
             for r in profiles.unit_profile(spark, tiny_dir).collect() if r.totpop]
    found = profiles.unit_peers(spark, tiny_dir).collect()
    assert found
    assert_same({((r.unit_id, r.STUSAB), r["rank"]): ((r.peer_id, r.peer_state), r.distance) for r in found}, all_pairs(units, 5))
