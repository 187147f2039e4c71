"""The error of down-weighting, and case counts against plain sums.  The case register is made up for the test."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import assert_same_rows

from arealkit.operators import families as fam
from arealkit.plans import accuracy, atoms, blocks, cases
from arealkit.sources.tables import read_table


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_accuracy_matches_its_rules(spark, tiny_dir, odd_dir, which):
    folder = tiny_dir if which == "tiny" else odd_dir
    assert_same_rows(accuracy.downweighting_accuracy(spark, folder), accuracy.DOWNWEIGHTING_ACCURACY_SQL, folder)


def test_cases_match_plain_sums(spark, odd_dir):
    register = blocks.load_blocks(spark, odd_dir).where("U7B001 > 20").selectExpr(*cases.PART, "cast(U7B001 % 23 AS int) + 1 AS age_bin")
    found, n_by_age = defaultdict(int), defaultdict(int)
    owners = defaultdict(set)
    for r in blocks.block_unit_assignment(spark, odd_dir).collect():
        owners[r.GEOCODE].add(r.unit_id)
    for r in blocks.load_blocks(spark, odd_dir).where("U7B001 > 20").collect():
        n_by_age[r.U7B001 % 23 + 1] += 1
        for unit in owners[r.GEOCODE]:
            found[unit, r.STUSAB] += 1
    people = defaultdict(int)
    for r in read_table(spark, odd_dir, "cousub_est").collect():
        for family in cases.AGES:
            for age, b in enumerate(family.bins, 1):
                people[age] += r[b] or 0
    # Cells made up for the test: every unit has as many people of an age as its number tells.
    units = sorted({k for k in found if k[0]})[:8] + [("nobody", "AA"), ("without cases", "AA"), ("one missing", "AA")]
    cells = []
    for at, (unit, state) in enumerate(units):
        for family in (*cases.AGES, fam.SEX):
            for age, b in enumerate(family.bins, 1):
                value = 0.0 if unit == "nobody" else None if unit == "one missing" and age == 5 else float(at * age)
                cells.append((state, family.name, unit, b, value, 1))
    cells = spark.createDataFrame(cells, "STUSAB string, family string, unit_id string, bin string, value double, fitted int")
    got = {(r.unit_id, r.STUSAB): r for r in cases.cases_and_expected(
        register, atoms.load_units(spark, odd_dir), cells, read_table(spark, odd_dir, "cousub_est")).collect()}
    assert got.keys() == set(units)
    for at, key in enumerate(units):
        r, population = got[key], sum(2 * at * age for age in range(1, 24))
        expected = sum(2 * at * age * n_by_age[age] / people[age] for age in range(1, 24) if people[age])
        if key[0] in ("nobody", "one missing"):
            population, expected = (0, 0) if key[0] == "nobody" else (None, None)
        assert (r.cases, r.population, r.expected) == (found.get(key, 0), population, expected and pytest.approx(expected))
        assert r.crude_rate == (pytest.approx(1e5 * r.cases / population) if population else None)
        assert r.ratio == (pytest.approx(r.cases / expected) if expected else None)
