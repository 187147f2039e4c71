"""Calibration: golden tables, the agreement gate, and a brute-force check of the
two-stage fit against a plain matrix implementation of the same rules."""

from __future__ import annotations

import math

import numpy as np
import pytest

from arealkit.operators import families as fam
from arealkit.operators import ipf
from arealkit.plans import atoms, estimates

ROWS_SCHEMA = ("STUSAB string, family string, unit_id string, seed array<double>, "
               "row_control double, has_control boolean")
COLS_SCHEMA = "STUSAB string, family string, col_control array<double>"

# Hand-checkable tables: (seed, row margins, column margins, fitted, iterations).
GOLDEN = {
    "A": ([[10, 20], [30, 40]], [40, 60], [45, 55],
          [[15.610722167, 24.389277833], [29.389276918, 30.610723082]], 4),
    "B": ([[10, 0], [30, 40]], [40, 60], [45, 55],
          [[39.967273845, 0.032726155], [5.034549294, 54.965450706]], 38),
    "C": ([[1, 2], [3, 4], [5, 6]], [0, 50, 50], [40, 60],
          [[0.000296529, 0.000703471], [19.368052078, 30.631947922], [20.632051960, 29.367948040]], 3),
    "D": ([[100, 0], [0, 100]], [40, 60], [50, 50],
          [[39.99999998, 0.00000002], [9.998677050, 50.001322950]], 47),
}


def _frames(spark, problems):
    rows, cols = [], []
    for name, (seed, r, c) in problems.items():
        for i, (s, rc) in enumerate(zip(seed, r)):
            rows.append((name, "f", f"u{i}", None if s is None else [None if x is None else float(x) for x in s],
                         None if rc is None else float(rc), True))
        cols.append((name, "f", [float(x) for x in c]))
    return spark.createDataFrame(rows, ROWS_SCHEMA), spark.createDataFrame(cols, COLS_SCHEMA)


def _cells(result):
    out = {}
    for r in result.cells.collect():
        out.setdefault(r["STUSAB"], {})[(r["unit_id"], r["pos"])] = (r["value"], r["fitted"])
    return out


def test_golden_tables(spark):
    rows, cols = _frames(spark, {k: v[:3] for k, v in GOLDEN.items()})
    res = ipf.fit(spark, rows, cols)
    cells = _cells(res)
    diag = {r["STUSAB"]: r for r in res.diagnostics.collect()}
    for name, (_, _, _, fitted, iters) in GOLDEN.items():
        assert diag[name]["iterations"] == iters
        for i, row in enumerate(fitted):
            for j, v in enumerate(row):
                got, flag = cells[name][(f"u{i}", j)]
                assert flag == 1
                assert math.isclose(got, v, abs_tol=2e-8), (name, i, j, got, v)


@pytest.mark.parametrize("stop_after", [1, 4])
def test_a_stopped_fit_goes_on_with_the_next_pass(spark, tmp_path, monkeypatch, stop_after):
    path, frames = str(tmp_path / "passes"), _frames(spark, {k: GOLDEN[k][:3] for k in "AC"})
    one_pass, seen, stopped = ipf._pass, [], []

    def interrupted(prepared, factors, pass_no):
        seen.append(pass_no)
        if not stopped and len(seen) > stop_after:
            stopped.append(pass_no)
            raise RuntimeError("stopped")
        return one_pass(prepared, factors, pass_no)

    monkeypatch.setattr(ipf, "_pass", interrupted)
    with pytest.raises(RuntimeError, match="stopped"):
        ipf.fit(spark, *frames, saved_passes=path)
    result = ipf.fit(spark, *frames, saved_passes=path)
    assert seen == [*range(1, stop_after + 2), *range(stop_after + 1, 6)]
    whole = ipf.fit(spark, *frames)
    assert _cells(result) == _cells(whole)
    assert sorted(result.diagnostics.collect()) == sorted(whole.diagnostics.collect())
    # Other margins are other problems: nothing saved is used for them.
    seen.clear()
    other = _frames(spark, {"A": ([[10, 20], [30, 40]], [41, 60], [45, 56])})
    ipf.fit(spark, *other, saved_passes=path)
    assert seen[0] == 1


def test_disagreeing_margins_keep_the_seed(spark):
    rows, cols = _frames(spark, {"G": ([[10, 20], [30, 40]], [40, 60], [45, 56])})
    res = ipf.fit(spark, rows, cols)
    cells = _cells(res)["G"]
    assert cells[("u0", 0)] == (10.0, 0) and cells[("u1", 1)] == (40.0, 0)
    gate = res.gate.collect()[0]
    assert gate["fitted"] == 0 and gate["row_total"] == 100.0 and gate["col_total"] == 101.0
    assert res.diagnostics.count() == 0


def test_null_seed_or_missing_margin_keeps_the_seed(spark):
    rows, cols = _frames(spark, {
        "N": ([[10, None], [30, 40]], [40, 60], [45, 55]),
        "M": ([[10, 20], [30, 40]], [40, None], [45, 55]),
    })
    res = ipf.fit(spark, rows, cols)
    assert {r["STUSAB"]: r["fitted"] for r in res.gate.collect()} == {"N": 0, "M": 0}
    assert _cells(res)["N"][("u0", 1)] == (None, 0)


def test_problems_are_independent(spark):
    together = _cells(ipf.fit(spark, *_frames(spark, {k: v[:3] for k, v in GOLDEN.items()})))
    alone = _cells(ipf.fit(spark, *_frames(spark, {"B": GOLDEN["B"][:3]})))
    for k, v in alone["B"].items():
        assert together["B"][k] == v


def test_row_margins_hold_after_fit(spark):
    rows, cols = _frames(spark, {k: v[:3] for k, v in GOLDEN.items()})
    cells = _cells(ipf.fit(spark, rows, cols))
    for name, (_, r, _, _, _) in GOLDEN.items():
        for i, rc in enumerate(r):
            total = sum(v for (u, _), (v, _) in cells[name].items() if u == f"u{i}")
            assert math.isclose(total, rc if rc else ipf.ZERO_REPLACEMENT, rel_tol=1e-9)


# --- brute force over the real tables -------------------------------------------------

def _matrix_ipf(seed, rowc, colc, maxiter=50, closure=1e-4):
    """Straight matrix form of the calibration rules (the slow, obvious version)."""
    seed, rowc, colc = seed.copy(), rowc.copy(), colc.copy()
    rowc[rowc == 0] = 0.001
    colc[colc == 0] = 0.001
    seed[seed == 0] = 0.001
    result, check, it = seed, 1.0, 0
    while check > closure and it < maxiter:
        cf = colc / result.sum(axis=0)
        result = result * cf[None, :]
        rf = rowc / result.sum(axis=1)
        result = result * rf[:, None]
        check = max(np.abs(1 - rf).sum(), np.abs(1 - cf).sum())
        it += 1
    return result, it


def _brute_force(seeds, margins, colc, families, sex_out=None):
    """Expected {(STUSAB, family, unit, bin): (value, fitted)} for the given families."""
    out = {}
    for f in families:
        for st in sorted({k[0] for k in seeds if k[1] == f.name}):
            units = sorted({k[2] for k in seeds if k[0] == st and k[1] == f.name}, key=lambda u: (u is None, u))
            seed = np.array([[seeds.get((st, f.name, u, b)) for b in f.bins] for u in units], dtype=object)
            if f.name in ("male_age", "female_age"):
                sex_bin = fam.SEX.bins[0] if f.name == "male_age" else fam.SEX.bins[1]
                rc = [sex_out.get((st, "sex", u, sex_bin), (None, 0))[0] for u in units]
                has = [(st, "sex", u, sex_bin) in sex_out for u in units]
            else:
                rc = [margins.get((st, u), {}).get(f.row_control) for u in units]
                has = [(st, u) in margins for u in units]
            cc = [colc.get((st, b)) for b in f.bins]
            ok = (all(has) and all(v is not None for v in rc) and all(v is not None for v in cc)
                  and all(v is not None for v in seed.ravel()) and float(sum(rc)) == float(sum(cc)))
            if ok:
                fitted, _ = _matrix_ipf(seed.astype(float), np.array(rc, float), np.array(cc, float))
            for i, u in enumerate(units):
                for j, b in enumerate(f.bins):
                    v = fitted[i, j] if ok else seed[i, j]
                    if f.rounded and v is not None:
                        v = float(np.round(v))
                    out[(st, f.name, u, b)] = (v, 1 if ok else 0)
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_two_stage_fit_matches_matrix_version(spark, tiny_dir, odd_dir, which):
    d = tiny_dir if which == "tiny" else odd_dir
    seeds = {(r["STUSAB"], r["family"], r["unit_id"], r["bin"]): r["value"]
             for r in estimates.seed_estimates(spark, d).collect()}
    margins = {(r["STUSAB"], r["unit_id"]): r.asDict() for r in atoms.unit_totals_all(spark, d).collect()}
    colc = {(r["STUSAB"], r["bin"]): r["value"] for r in estimates.column_controls(spark, d).collect()}
    expected = _brute_force(seeds, margins, colc, fam.FIRST_STAGE)
    expected.update(_brute_force(seeds, margins, colc, fam.SECOND_STAGE, sex_out=expected))
    got = {(r["STUSAB"], r["family"], r["unit_id"], r["bin"]): (r["value"], r["fitted"])
           for r in estimates.ipf_fit(spark, d).collect()}
    assert set(got) == set(expected)
    for k, (v, flag) in expected.items():
        gv, gflag = got[k]
        assert gflag == flag, k
        if v is None:
            assert gv is None, k
        else:
            assert math.isclose(gv, v, rel_tol=1e-7, abs_tol=1e-6), (k, gv, v)


def _matrix_ipf_check(seed, rowc, colc, maxiter=50, closure=1e-4):
    """Iterations and final check of the matrix version (same rules as ``_matrix_ipf``)."""
    seed, rowc, colc = seed.copy(), rowc.copy(), colc.copy()
    rowc[rowc == 0] = 0.001
    colc[colc == 0] = 0.001
    seed[seed == 0] = 0.001
    result, check, it = seed, 1.0, 0
    while check > closure and it < maxiter:
        cf = colc / result.sum(axis=0)
        result = result * cf[None, :]
        rf = rowc / result.sum(axis=1)
        result = result * rf[:, None]
        check = max(np.abs(1 - rf).sum(), np.abs(1 - cf).sum())
        it += 1
    return it, check


def _brute_problems(seeds, margins, colc, sex_out):
    """Expected gate and diagnostics row of every (STUSAB, family) problem."""
    out = {}
    for f in fam.FAMILIES:
        for st in sorted({k[0] for k in seeds if k[1] == f.name}):
            units = sorted({k[2] for k in seeds if k[0] == st and k[1] == f.name}, key=lambda u: (u is None, u))
            seed = [[seeds.get((st, f.name, u, b)) for b in f.bins] for u in units]
            if f.name in ("male_age", "female_age"):
                sex_bin = fam.SEX.bins[0] if f.name == "male_age" else fam.SEX.bins[1]
                has = [(st, "sex", u, sex_bin) in sex_out for u in units]
                rc = [sex_out[(st, "sex", u, sex_bin)][0] if h else None for u, h in zip(units, has)]
            else:
                has = [(st, u) in margins for u in units]
                rc = [margins[(st, u)][f.row_control] if h else None for u, h in zip(units, has)]
            cc = [colc.get((st, b)) for b in f.bins]
            row_total = float(sum(rc)) if all(v is not None for v in rc) else None
            col_total = float(sum(cc)) if all(v is not None for v in cc) else None
            flat = [v for r in seed for v in r]
            ok = (all(has) and all(v is not None for v in flat) and row_total is not None
                  and col_total is not None and row_total == col_total)
            p = {"row_total": row_total, "col_total": col_total, "n_rows": len(units),
                 "n_unmatched": sum(1 for h in has if not h), "fitted": 1 if ok else 0}
            if ok:
                it, check = _matrix_ipf_check(np.array(seed, float), np.array(rc, float), np.array(cc, float))
                p.update(iterations=it, tolerance=check, zero_seed=sum(1 for v in flat if v == 0),
                         zero_rows=sum(1 for v in rc if v == 0), zero_cols=sum(1 for v in cc if v == 0))
            out[(st, f.name)] = p
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_gate_report_and_diagnostics_match_matrix_version(spark, tiny_dir, odd_dir, which):
    d = tiny_dir if which == "tiny" else odd_dir
    seeds = {(r["STUSAB"], r["family"], r["unit_id"], r["bin"]): r["value"]
             for r in estimates.seed_estimates(spark, d).collect()}
    margins = {(r["STUSAB"], r["unit_id"]): r.asDict() for r in atoms.unit_totals_all(spark, d).collect()}
    colc = {(r["STUSAB"], r["bin"]): r["value"] for r in estimates.column_controls(spark, d).collect()}
    sex_out = _brute_force(seeds, margins, colc, (fam.SEX,))
    expected = _brute_problems(seeds, margins, colc, sex_out)
    gate = {(r["STUSAB"], r["family"]): r.asDict() for r in estimates.ipf_gate_report(spark, d).collect()}
    assert set(gate) == set(expected)
    for k, e in expected.items():
        g = gate[k]
        for c in ("row_total", "col_total", "n_rows", "n_unmatched", "fitted"):
            assert g[c] == e[c], (k, c, g[c], e[c])
    diag = {(r["STUSAB"], r["family"]): r.asDict() for r in estimates.fit_diagnostics(spark, d).collect()}
    assert set(diag) == {k for k, e in expected.items() if e["fitted"]}
    for k, g in diag.items():
        e = expected[k]
        assert g["iterations"] == e["iterations"], k
        assert math.isclose(g["tolerance"], e["tolerance"], rel_tol=1e-6, abs_tol=1e-12), k
        for c in ("zero_seed", "zero_rows", "zero_cols"):
            assert g[c] == e[c], (k, c)


def test_estimate_files_spread_the_fitted_cells(spark, odd_dir):
    cells = {(r["STUSAB"], r["family"], r["unit_id"], r["bin"]): (r["value"], r["fitted"])
             for r in estimates.ipf_fit(spark, odd_dir).collect()}
    names = estimates.bin_names(spark, odd_dir)
    for job, f in ((estimates.sex_estimates, fam.SEX), (estimates.hhincome_estimates, fam.HHINC),
                   (estimates.owner_value_estimates, fam.VALUE), (estimates.gross_rent_estimates, fam.RENT)):
        rows = job(spark, odd_dir).collect()
        units = {(k[0], k[2]) for k in cells if k[1] == f.name and k[2] is not None}
        assert {(r["STUSAB"], r["unit_id"]) for r in rows} == units
        for r in rows:
            for b in f.bins:
                assert r[names[b]] == cells[(r["STUSAB"], f.name, r["unit_id"], b)][0]
            assert r[f.flag] == cells[(r["STUSAB"], f.name, r["unit_id"], f.bins[0])][1]
    sexage = estimates.sexage_estimates(spark, odd_dir).collect()
    age_units = {(k[0], k[2]) for k in cells if k[1] in ("male_age", "female_age") and k[2] is not None}
    assert {(r["STUSAB"], r["unit_id"]) for r in sexage} == age_units
    for r in sexage:
        for f in (fam.MALE_AGE, fam.FEMALE_AGE):
            for b in f.bins:
                want = cells.get((r["STUSAB"], f.name, r["unit_id"], b), (None, None))[0]
                assert r[names[b]] == want


def test_long_table_and_state_summary(spark, odd_dir):
    cells = estimates.ipf_fit(spark, odd_dir).collect()
    names = estimates.bin_names(spark, odd_dir)
    expected = sorted((c["STUSAB"], c["family"], c["unit_id"], names[c["bin"]], c["value"],
                       "fitted" if c["fitted"] == 1 else "seed") for c in cells if c["unit_id"] is not None)
    got = sorted(tuple(r) for r in estimates.estimates_long(spark, odd_dir).collect())
    assert got == expected
    gate = estimates.ipf_gate_report(spark, odd_dir).collect()
    summary = {r["STUSAB"]: r for r in estimates.state_summary(spark, odd_dir).collect()}
    for st, r in summary.items():
        mine = [g for g in gate if g["STUSAB"] == st]
        assert r["n_fitted"] == sum(1 for g in mine if g["fitted"] == 1)
        assert r["n_seed"] == sum(1 for g in mine if g["fitted"] == 0)
    states = {r["STUSAB"] for r in atoms.load_atoms(spark, odd_dir).select("STUSAB").distinct().collect()}
    assert set(summary) == states


def test_column_residuals_match_matrix_version(spark, odd_dir):
    d = odd_dir
    seeds = {(r["STUSAB"], r["family"], r["unit_id"], r["bin"]): r["value"]
             for r in estimates.seed_estimates(spark, d).collect()}
    margins = {(r["STUSAB"], r["unit_id"]): r.asDict() for r in atoms.unit_totals_all(spark, d).collect()}
    colc = {(r["STUSAB"], r["bin"]): r["value"] for r in estimates.column_controls(spark, d).collect()}
    cells = _brute_force(seeds, margins, colc, fam.FIRST_STAGE)
    cells.update(_brute_force(seeds, margins, colc, fam.SECOND_STAGE, sex_out=cells))
    totals = {}
    for (st, f, _, b), (v, flag) in cells.items():
        if flag == 1:
            totals[(st, f, b)] = totals.get((st, f, b), 0.0) + v
    got = {(r["STUSAB"], r["family"], r["bin"]): r for r in estimates.fit_column_residuals(spark, d).collect()}
    assert set(got) == set(totals)
    for k, t in totals.items():
        r = got[k]
        c = float(colc[(k[0], k[2])])
        assert math.isclose(r["fitted_total"], t, rel_tol=1e-9, abs_tol=1e-6), k
        assert r["control"] == c and math.isclose(r["gap"], t - c, rel_tol=1e-6, abs_tol=1e-6), k
        assert (r["rel_gap"] is None) if c == 0 else math.isclose(r["rel_gap"], (t - c) / c, abs_tol=1e-9), k
