"""Territory that units list, keep, gain and lose, against plain sets of atoms."""

from __future__ import annotations

from collections import defaultdict

from conftest import assert_same_rows

from arealkit.plans import atoms, territories


def test_overlap_matches_its_rules(spark, odd_dir, tiny_dir):
    for folder in (odd_dir, tiny_dir):
        assert_same_rows(territories.coverage_overlap(spark, folder), territories.COVERAGE_OVERLAP_SQL, folder)


def owners(spark, pieces, units) -> dict:
    """Units of each atom by precedence, computed one by one."""
    lists = defaultdict(set)
    for r in units.collect():
        lists[r.level, r.statea, r.countya, r.cousuba, r.placea].add(r.unit_id)
    return [next((found for found in (
        lists.get(("place", a.STATEA, None, None, a.PLACEA)), lists.get(("cousub", a.STATEA, a.COUNTYA, a.COUSUBA, None)),
        lists.get(("county", a.STATEA, a.COUNTYA, None, None))) if found), set()) for a in pieces]


def test_edit_review_matches_plain_sets(spark, odd_dir):
    table, before = atoms.load_atoms(spark, odd_dir), atoms.load_units(spark, odd_dir)
    # An edit made up for the test: some places lose their unit, and one county gets another.
    county = before.where("level = 'county'").agg({"gisjoin": "min"}).first()[0]
    after = before.where("level <> 'place' OR placea % 3 <> 0").selectExpr(
        "level", "gisjoin", "statea", "countya", "cousuba", "placea", f"if(gisjoin = '{county}', 'U-new', unit_id) AS unit_id")
    pieces = table.collect()
    had, has = owners(spark, pieces, before), owners(spark, pieces, after)
    groups = defaultdict(lambda: {"before": [], "after": [], "lost": [], "gained": []})
    for a, old, new in zip(pieces, had, has, strict=True):
        for name, some in (("before", old), ("after", new), ("lost", old - new), ("gained", new - old)):
            for unit in some:
                groups[unit, a.STUSAB][name].append(a.totpop)
    expected = set()
    for (unit, state), g in groups.items():
        outcome = "new" if not g["before"] else "gone" if not g["after"] else "changed" if g["lost"] or g["gained"] else "same"
        expected.add((unit, state, outcome, *(None if None in g[k] else sum(g[k]) for k in ("before", "after", "lost", "gained"))))
    rows = territories.edit_review(table, before, after).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert {"changed", "same"} <= {r.outcome for r in rows}
