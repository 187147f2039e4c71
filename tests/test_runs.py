"""The yearly runs: every output is written, a rerun replaces rather than
appends, written lists read back exactly, and hand-kept CSV lists are read
and cleaned."""

from __future__ import annotations

import os

from arealkit.plans import checks, coverage, estimates
from arealkit.sources.coverage import read_coverage_csv, read_written_lists
from arealkit.sources.tables import read_table


def _counts(run_df):
    return {r["output"]: r["rows"] for r in run_df.collect()}


def _rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


ROLLOVERS = (("county", coverage.county_rollover), ("cousub", coverage.cousub_rollover),
             ("place", coverage.place_rollover))


def test_coverage_update_run_writes_and_replaces(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "coverage")
    first = _counts(coverage.coverage_update_run(spark, tiny_dir, out))
    for lv, job in ROLLOVERS:
        assert first[f"{lv}_lhds"] == job(spark, tiny_dir).count()
    assert sum(first[f"dropped_{lv}"] for lv, _ in ROLLOVERS) == coverage.dropped_records(spark, tiny_dir).count()
    assert first["duplicate_coverage"] == coverage.duplicate_coverage_check(spark, tiny_dir).count()
    assert first["unit_name_conflicts"] == coverage.unit_name_conflicts(spark, tiny_dir).count()
    assert first["rollover_change_summary"] == coverage.rollover_change_summary(spark, tiny_dir).count()
    assert first["coverage_clean"] == coverage.coverage_list_clean(spark, tiny_dir).count()
    assert first["denominator"] == coverage.concat_denominator(spark, tiny_dir).count()
    assert first["fips_denominator"] == coverage.wide_denominator(spark, tiny_dir).count()
    # Rerunning into the same folder replaces every state's list.
    assert _counts(coverage.coverage_update_run(spark, tiny_dir, out)) == first


def test_written_lists_read_back_exactly(spark, odd_dir, tmp_path):
    out = str(tmp_path / "coverage")
    coverage.coverage_update_run(spark, odd_dir, out)
    for lv, job in ROLLOVERS:
        back = read_written_lists(spark, os.path.join(out, f"{lv}_lhds"), lv, clean=False)
        assert back.columns == job(spark, odd_dir).columns
        assert _rows(back) == _rows(job(spark, odd_dir)), lv


def test_repeated_rows_report(spark, odd_dir, tmp_path):
    out = str(tmp_path / "coverage")
    got = _counts(coverage.coverage_update_run(spark, odd_dir, out))
    for lv, table in (("county", "cty_cover"), ("cousub", "cousub_cover"), ("place", "place_cover")):
        raw = read_table(spark, odd_dir, table)
        expected = raw.groupBy(*raw.columns).count().where("count > 1").count()
        assert got[f"repeated_{lv}"] == expected


def test_hand_kept_csv_lists(spark, tmp_path):
    # Made-up rows in the layout of the hand-kept per-state files.
    folder = tmp_path / "lists"
    (folder / "QQ").mkdir(parents=True)
    (folder / "QQ" / "QQ_county_lhds.csv").write_text(
        "GISJOIN_CTY,STATEA,COUNTYA,NAME_CTY,new_record,unit_id,unit_name,notes\n"
        'G120010,12,1,Alder County, ,U1 , Alder Health ,"first line\nsecond line"\n'
        "G120030,12,3,Birch County,NA,,NA,\n",
        encoding="utf-8",
    )
    rows = read_coverage_csv(spark, str(folder), "county").orderBy("GISJOIN_CTY").collect()
    assert [r["list_state"] for r in rows] == ["QQ", "QQ"]
    assert rows[0]["unit_id"] == "U1" and rows[0]["unit_name"] == "Alder Health"
    assert rows[0]["notes"] == "first line\nsecond line"
    assert rows[0]["new_record"] is None and rows[0]["COUNTYA"] == "1"
    assert rows[1]["unit_id"] is None and rows[1]["unit_name"] is None and rows[1]["new_record"] is None
    # No state keeps a place list here: the level reads as empty, with its columns.
    places = read_coverage_csv(spark, str(folder), "place")
    assert places.count() == 0 and "GISJOIN_PL" in places.columns


def test_estimation_run_writes_every_file(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "estimates")
    got = _counts(estimates.estimation_run(spark, tiny_dir, out, resumable=True))
    assert got["ipf_sex"] == estimates.sex_estimates(spark, tiny_dir).count()
    assert got["ipf_hhincome"] == estimates.hhincome_estimates(spark, tiny_dir).count()
    assert got["estimates_long"] == estimates.estimates_long(spark, tiny_dir).count()
    assert got["bin_total_check"] == checks.bin_total_check(spark, tiny_dir).count()
    failing = checks.bin_total_check(spark, tiny_dir)
    for table, source in (("cousub_est", "cousub"), ("place_est", "place")):
        n_bad = failing.where(f"source = '{source}'").select("GISJOIN").distinct().count()
        assert got[f"quarantine_{table}"] == n_bad
        kept, bad = checks.quarantine(read_table(spark, tiny_dir, table), source)
        assert kept.count() + bad.count() == read_table(spark, tiny_dir, table).count()


def _clean(v):
    if v is None:
        return None
    v = v.strip()
    return None if v in ("", "NA") else v


def test_wide_denominator_matches_plain_python(spark, odd_dir):
    import pyarrow.parquet as pq

    # level: (table, key column, name column, code from key)
    layout = {
        "county": ("cty_cover", "GISJOIN_CTY", "NAME_CTY", lambda k: k[4:7]),
        "cousub": ("cousub_cover", "GISJOIN_CS", "NAME_CS", lambda k: k[8:13]),
        "place": ("place_cover", "GISJOIN_PL", "NAME_PL", lambda k: k[4:9]),
    }
    per_unit = {}
    for lv, (table, key, name, code) in layout.items():
        rows = pq.read_table(os.path.join(odd_dir, f"{table}.parquet")).to_pylist()
        distinct = {tuple(sorted((c, _clean(v)) for c, v in r.items())) for r in rows}
        for r in map(dict, distinct):
            if r["unit_id"] is None:
                continue
            unit = (r[key][1:3], r["unit_id"], r["unit_name"])
            per_unit.setdefault(unit, {l: [] for l in layout})[lv].append(
                (r[key], r[name] if r[name] is not None else "NA", code(r[key])))
    widths = {lv: max((len(g[lv]) for g in per_unit.values()), default=0) for lv in layout}
    stems = {"county": ("NAME_CTY", "COUNTYA"), "cousub": ("NAME_CS", "COUSUB"), "place": ("NAME_PL", "PLACE")}
    expected = []
    for unit, groups in per_unit.items():
        row = ["" if v is None else v for v in unit]
        for lv in layout:
            items = sorted(groups[lv])
            row += [items[i][1] if i < len(items) else "" for i in range(widths[lv])]
            row += [items[i][2] if i < len(items) else "" for i in range(widths[lv])]
        expected.append(tuple(row))
    df = coverage.wide_denominator(spark, odd_dir)
    want_cols = ["STATEA", "unit_id", "unit_name"] + [
        f"{stem}_{i + 1}" for lv in layout for stem in stems[lv] for i in range(widths[lv])]
    assert df.columns == want_cols
    assert sorted(tuple(r) for r in df.collect()) == sorted(expected)
