"""Vintage settings, loading of extracts, state reruns, medians and rollover reviews. All rows are made up."""

from __future__ import annotations

import gzip
import os
from collections import defaultdict

from pyspark.sql import functions as F

from arealkit.plans import atoms, blocks, coverage, estimates, profiles, reruns, reviews
from arealkit.sources.coverage import COVER_TABLE, KEY_COLUMN, NAME_COLUMN
from arealkit.sources.extracts import column_report, read_extract
from arealkit.sources.survey import Vintage
from arealkit.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_other_table_codes_change_no_value(spark, tiny_dir, tmp_path):
    codes = {"QK7N": "AA1N", "QL2P": "BB2P", "QM5R": "CC3R", "QN8S": "DD4S"}
    for name in (*COVER_TABLE.values(), "geo_atoms", "cousub_est", "place_est", "var_dict"):
        df = read_table(spark, tiny_dir, name)
        if name == "var_dict":
            for old, new in codes.items():
                df = df.withColumn("var_code", F.replace("var_code", F.lit(old), F.lit(new)))
        df.withColumnsRenamed({c: codes[c[:4]] + c[4:] for c in df.columns if c[:4] in codes}).write.parquet(str(tmp_path / f"{name}.parquet"))
    vintage = Vintage(*codes.values())
    for job in (estimates.header_standardisation, estimates.column_controls, estimates.seed_estimates):
        assert rows(job(spark, str(tmp_path), vintage)) == rows(job(spark, tiny_dir))


def test_chosen_states_get_the_same_seeds(spark, tiny_dir):
    state, short = read_table(spark, tiny_dir, "geo_atoms").select("STATEA", "STUSAB").orderBy("STATEA").first()
    alone = estimates.seed_estimates(spark, tiny_dir, Vintage(states=(state,)))
    assert rows(alone) == rows(estimates.seed_estimates(spark, tiny_dir).where(F.col("STUSAB") == short))


def test_extracts_keep_zeros_and_line_breaks(spark, tmp_path):
    text = ('STATEA,QK7NE001,NAME_E\n05,7," Ash, ""old""\nand new "\n06,NA,NA\n07,,\n')
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    got = read_extract(spark, str(tmp_path / "a.csv.gz")).drop("unreadable")
    assert rows(got) == [("05", 7, 'Ash, "old"\nand new'), ("06", None, None), ("07", None, None)]
    assert read_extract(spark, str(tmp_path / "a.csv.gz"), Vintage(states=("06",))).count() == 1
    assert rows(column_report(got, "a")) == [
        ("a", "NAME_E", 3, 2, 'Ash, "old"\nand new', 'Ash, "old"\nand new', None),
        ("a", "QK7NE001", 3, 2, "7", "7", 7), ("a", "STATEA", 3, 0, "05", "07", None)]


def test_a_rerun_replaces_only_its_states(spark, odd_dir, tmp_path):
    path = str(tmp_path / "totals")
    pieces, units = atoms.load_atoms(spark, odd_dir), atoms.load_units(spark, odd_dir)
    reruns.store_unit_totals(pieces, units, path)
    assert rows(reruns.stored_unit_totals(spark, path)) == rows(atoms.unit_totals(spark, odd_dir))
    state, short = pieces.join(units.select(F.col("statea").alias("STATEA")), "STATEA").select("STATEA", "STUSAB").first()
    others = {f for f in os.listdir(path) if f.startswith("STUSAB=") and f != f"STUSAB={short}"}
    before = {f: os.listdir(os.path.join(path, f)) for f in others}
    expected = rows(reruns.stored_unit_totals(spark, path).where(F.col("STUSAB") != short))
    for _ in range(2):  # a state that lost all its units keeps none of its old rows
        reruns.store_unit_totals(pieces, units.where(F.col("statea") != state), path, (state,))
        assert rows(reruns.stored_unit_totals(spark, path)) == expected
    assert {f: os.listdir(os.path.join(path, f)) for f in others} == before


def test_medians_lie_inside_their_bracket(spark):
    starts = spark.createDataFrame([("QL2PE002", 0.0), ("QL2PE003", 100.0), ("QL2PE004", 300.0)], "bin string, starts double")
    counts = {"a": (1, 2, 1), "b": (0, 0, 5), "c": (1, None, 1), "d": (0, 0, 0), "e": (2, 0, 2)}
    cells = spark.createDataFrame([(u, "AA", "hhinc", f"QL2PE00{i + 2}", None if v is None else float(v))
                                   for u, vs in counts.items() for i, v in enumerate(vs)],
                                  "unit_id string, STUSAB string, family string, bin string, value double")
    got = {r.unit_id: r.median_income for r in profiles.medians(cells, starts).collect()}
    assert got == {"a": 200.0, "b": 300.0, "c": None, "d": None, "e": 100.0}


def test_profile_has_a_row_per_unit(spark, odd_dir):
    got = profiles.unit_profile(spark, odd_dir).collect()
    totals = {(r.unit_id, r.STUSAB): r for r in atoms.unit_totals(spark, odd_dir).collect()}
    medians = {(r.unit_id, r.STUSAB): r for r in profiles.unit_medians(spark, odd_dir).collect()}
    ages = {(r.unit_id, r.STUSAB): r.asDict() for r in estimates.sexage_estimates(spark, odd_dir).collect()}
    assert len(got) == len(totals)
    for r in got:
        key = (r.unit_id, r.STUSAB)
        assert (r.totpop, r.hh) == (totals[key].totpop, totals[key].hh)
        assert r.median_income == (medians[key].median_income if key in medians else None)
        bins = {c: v for c, v in ages.get(key, {"male_0": None}).items() if c.startswith(("male_", "female_"))}
        if None in bins.values():
            assert r.share_under_20 is None and r.share_64_over is None
        else:
            young = sum(v for c, v in bins.items() if int(c.split("_")[1]) < 20)
            assert abs(r.share_under_20 - (young / sum(bins.values()) if sum(bins.values()) else 0)) < 1e-9


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_reviews_match_a_plain_search(spark, odd_dir):
    rolled = defaultdict(list)
    for level, job in (("county", coverage.county_rollover), ("cousub", coverage.cousub_rollover), ("place", coverage.place_rollover)):
        for r in job(spark, odd_dir).collect():
            rolled[level, r[KEY_COLUMN[level]]].append(r)
    gone = defaultdict(set)
    for r in coverage.dropped_records(spark, odd_dir).collect():
        gone[r.level, r.gisjoin, r.unit_id].add(r.name)
    expected = []
    for (level, key, unit), names in gone.items():
        name = min((n for n in names if n is not None), default=None)
        n = sum(any(r.unit_id == unit for r in found) for found in rolled.values())
        free = [(distance(name.lower(), found[0][NAME_COLUMN[level]].lower()), k) for (lv, k), found in rolled.items()
                if name and lv == level and k[1:3] == key[1:3] and all(r.unit_id == " " for r in found)]
        best = min(free, default=(None, None))
        expected.append((level, key, unit, name, n, "reduced" if n else "eliminated", best[1], best[0]))
    assert expected and rows(reviews.dropped_record_review(spark, odd_dir)) == sorted(expected, key=repr)

    pieces = {r.GISJOIN: r for r in atoms.load_atoms(spark, odd_dir).collect()}
    units = defaultdict(set)
    for r in atoms.atom_unit_assignment(spark, odd_dir).collect():
        units[r.GISJOIN] |= {r.unit_id} - {None}
    expected = []
    for (level, key), found in rolled.items():
        if all(r.new_record == "1" for r in found):
            codes = [found[0][c] for c in reviews.LIST_CODES[level]]
            mine = [a for a in pieces.values() if [a[c] for c in reviews.ATOM_CODES[level]] == codes]
            sums = [None if None in some else sum(some) for some in ([a.totpop for a in mine], [a.totpop for a in mine if not units[a.GISJOIN]])]
            expected.append((level, key, found[0][NAME_COLUMN[level]], *sums, ",".join(sorted(set().union(*(units[a.GISJOIN] for a in mine))))))
    assert expected and rows(reviews.new_record_review(spark, odd_dir)) == sorted(expected, key=repr)


def test_allocation_factors_match_a_plain_sum(spark, odd_dir):
    units = defaultdict(set)
    for r in blocks.block_unit_assignment(spark, odd_dir).collect():
        units[r.GEOCODE].add(r.unit_id)
    whole, part = defaultdict(int), defaultdict(int)
    for b in read_table(spark, odd_dir, "census_blocks").collect():
        county = b.STATEA + b.COUNTYA
        for area in (("county", county), ("tract", county + b.TRACTA)):
            whole[area] += b.U7B001
            for unit in units[b.GEOCODE]:
                part[(*area, unit)] += b.U7B001
    expected = [(*k, pop, pop / whole[k[:2]] if whole[k[:2]] else 0.0) for k, pop in part.items()]
    assert rows(blocks.unit_allocation_factors(spark, odd_dir)) == sorted(expected, key=repr)
