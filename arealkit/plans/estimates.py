"""Estimation jobs: seeds, margins, calibration and the estimate files.

Flow for one yearly run (all states in one plan):

1. assign atoms to units and compute their cousub shares;
2. seeds: down-weighted cousub bins per unit, replaced by direct place sums
   for place-list units; row margins: unit totals; column margins: state sums;
3. fit the sex, income, value and rent families; round the sex estimates
   and use them as the row margins of the two age families, then fit those;
4. spread each family's cells into its estimate file.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.functions.headers import CASH_RENT_QUALIFIER, MONEY_PREFIX, bin_name, column_code
from arealkit.operators import assign, families as fam, ipf, seeds, totals
from arealkit.plans.atoms import load_atoms, load_units
from arealkit.plans.sql_common import CLEAN_COVERS, UNITS, assignment, strict_sum as _ss
from arealkit.session import run_output_dir, stage, temporary_tables
from arealkit.sources import sinks
from arealkit.sources.survey import STANDARD, Vintage, read_survey

def header_standardisation(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Readable bin name of every coded survey column, from the variable dictionary."""
    vd = read_survey(spark, data_dir, "var_dict", vintage)
    return vd.select(
        "var_code",
        column_code("var_code").alias("column_code"),
        bin_name("description", "var_code").alias("name"),
    )


def bin_names(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> dict[str, str]:
    """``column_code -> name`` (the dictionary is a fixed, small table)."""
    return {r["column_code"]: r["name"] for r in header_standardisation(spark, data_dir, vintage).collect()}


@dataclass
class Inputs:
    assigned: DataFrame      # atoms x units with share weights
    totals_all: DataFrame    # unit totals incl. the null unit
    seeds: DataFrame         # (STUSAB, unit_id, family, bin, pos, value)
    col_cells: DataFrame     # (STUSAB, family, bin, pos, value)
    families: tuple          # families the seeds and margins cover


def estimation_inputs(spark: SparkSession, data_dir: str, families=fam.FAMILIES,
                      vintage: Vintage = STANDARD) -> Inputs:
    """Assigned atoms, unit totals, seeds and column margins for ``families``.

    Seeds and margins are built only for the bins of the requested families
    (plus the sex family when an age family is requested).
    """
    wanted = fam.required(families)
    atoms = load_atoms(spark, data_dir, vintage)
    units = load_units(spark, data_dir, vintage)
    cousub_est = read_survey(spark, data_dir, "cousub_est", vintage)
    place_est = read_survey(spark, data_dir, "place_est", vintage)
    shares = totals.share_weights(atoms)
    # Seeds, margins and reports all start from the assigned atoms: stage them once.
    assigned = stage(assign.assign_atoms(shares, units), "assigned-atoms")
    place_units = (
        units.where(F.col("level") == "place").select("gisjoin", "statea", "placea", "unit_id")
        .distinct().drop("gisjoin")
    )
    states = seeds.state_lookup(atoms, cousub_est, place_est)
    seed_cells = seeds.seed_cells(
        seeds.atom_seed(assigned, cousub_est, wanted),
        seeds.place_seed(place_units, place_est, states, wanted),
    )
    return Inputs(
        assigned=assigned,
        totals_all=totals.unit_totals_all(assigned),
        seeds=seed_cells,
        col_cells=seeds.column_control_cells(cousub_est, wanted),
        families=wanted,
    )


def seed_estimates(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Seed of every (state, family, unit, bin), null unit included."""
    cells = estimation_inputs(spark, data_dir, vintage=vintage).seeds
    return cells.select("STUSAB", "family", "unit_id", "bin", "value")


def column_controls(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """State total of every calibrated bin: the column margins."""
    return seeds.column_controls(read_survey(spark, data_dir, "cousub_est", vintage))


def _with_controls(rows: DataFrame, controls: DataFrame) -> DataFrame:
    """Attach row margins (null-safe on the unit, whose null is the remainder row)."""
    c = controls.select(
        F.col("STUSAB").alias("_s"), F.col("family").alias("_f"), F.col("unit_id").alias("_u"),
        "row_control", F.lit(True).alias("_matched"))
    j = rows.join(
        c,
        (rows["STUSAB"] == c["_s"]) & (rows["family"] == c["_f"]) & rows["unit_id"].eqNullSafe(c["_u"]),
        "left",
    )
    return j.select("STUSAB", "family", "unit_id", "seed", F.col("row_control").cast("double"),
                    F.coalesce(F.col("_matched"), F.lit(False)).alias("has_control"))


def _bin_of() -> F.Column:
    """Bin code of a cell from its family and position (one SQL expression)."""
    cases = " ".join(
        f"WHEN family = '{f.name}' THEN element_at(array({', '.join(repr(b) for b in f.bins)}), pos + 1)"
        for f in fam.FAMILIES)
    return F.expr(f"CASE {cases} END")


def _finish(cells: DataFrame) -> DataFrame:
    """Name bins and round the families that publish whole numbers."""
    rounded = [f.name for f in fam.FAMILIES if f.rounded]
    return cells.select(
        "STUSAB", "family", "unit_id", _bin_of().alias("bin"),
        F.when(F.col("family").isin(*rounded), F.bround("value", 0)).otherwise(F.col("value")).alias("value"),
        "fitted",
    )


@dataclass
class Calibration:
    cells: DataFrame        # (STUSAB, family, unit_id, bin, value, fitted)
    gate: DataFrame
    diagnostics: DataFrame


def calibrate(spark: SparkSession, inputs: Inputs, families=None, saved_passes: str | None = None) -> Calibration:
    """Two-stage calibration of ``families`` (default: all families of ``inputs``).

    The age families are fitted to the rounded sex estimates, so when they
    are wanted the sex family is fitted alone first; the other unit-margin
    families do not depend on it and share the passes of the second fit.
    ``saved_passes`` is a path where both fits save their passes, see :func:`arealkit.operators.ipf.fit`.
    """
    wanted = fam.required(families if families is not None else inputs.families)
    missing = [f.name for f in wanted if f not in inputs.families]
    if missing:
        raise ValueError(f"estimation inputs lack the families {missing}")
    # The seeds are shared by both fits: write them to the checkpoint folder
    # once so neither fit recomputes them and an executor lost during the
    # fit does not send the job back to the atoms.
    seed_cells = stage(inputs.seeds, "seeds")
    col_cells = inputs.col_cells

    def unit_margin_rows(families_):
        margins = inputs.totals_all.select(
            "STUSAB", "unit_id",
            F.explode(F.array(*[
                F.struct(F.lit(f.name).alias("family"), F.col(f.row_control).cast("double").alias("row_control"))
                for f in families_
            ])).alias("_m"),
        ).select("STUSAB", "_m.family", "unit_id", "_m.row_control")
        return _with_controls(seeds.family_rows(seed_cells, families_), margins)

    first = tuple(f for f in fam.FIRST_STAGE if f in wanted)
    second = tuple(f for f in fam.SECOND_STAGE if f in wanted)
    lead = (fam.SEX,) if second else first
    rest = tuple(f for f in first if f not in lead)

    fit1 = ipf.fit(spark, unit_margin_rows(lead), seeds.family_col_controls(col_cells, lead), saved_passes=saved_passes)
    cells1 = _finish(fit1.cells)
    if not (second or rest):
        return Calibration(cells=cells1, gate=fit1.gate, diagnostics=fit1.diagnostics)

    rows2 = []
    if rest:
        rows2.append(unit_margin_rows(rest))
    if second:
        # Rounded sex estimates are the row margins of the age families.
        sex_margins = cells1.where(F.col("family") == fam.SEX.name).select(
            "STUSAB", "unit_id",
            F.when(F.col("bin") == fam.SEX.bins[0], F.lit(fam.MALE_AGE.name))
            .otherwise(F.lit(fam.FEMALE_AGE.name)).alias("family"),
            F.col("value").alias("row_control"),
        )
        rows2.append(_with_controls(seeds.family_rows(seed_cells, second), sex_margins))
    union = rows2[0] if len(rows2) == 1 else rows2[0].unionByName(rows2[1])
    fit2 = ipf.fit(spark, union, seeds.family_col_controls(col_cells, rest + second), saved_passes=saved_passes)
    return Calibration(
        cells=cells1.unionByName(_finish(fit2.cells)),
        gate=fit1.gate.unionByName(fit2.gate),
        diagnostics=fit1.diagnostics.unionByName(fit2.diagnostics),
    )


def ipf_fit(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Calibrated (or, where margins disagree, seed) value of every cell."""
    return calibrate(spark, estimation_inputs(spark, data_dir, vintage=vintage)).cells


def ipf_gate_report(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Per state and family: margin totals, row counts and whether the fit ran."""
    return calibrate(spark, estimation_inputs(spark, data_dir, vintage=vintage)).gate


def fit_diagnostics(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Per fitted problem: iterations, final tolerance and zeros replaced."""
    return calibrate(spark, estimation_inputs(spark, data_dir, vintage=vintage)).diagnostics


def column_residuals(cells: DataFrame, controls: DataFrame) -> DataFrame:
    """Per fitted problem and bin: published column total against its margin.

    The fit ends on a row step, so row totals hold exactly and column totals
    only to the closure; rounding the sex family moves them further.  The
    null unit (uncovered remainder) is part of each column total.
    """
    fitted = cells.where(F.col("fitted") == 1).groupBy("STUSAB", "family", "bin").agg(
        F.sum("value").alias("fitted_total"))
    ctl = controls.select("STUSAB", "family", "bin", F.col("value").cast("double").alias("control"))
    j = fitted.join(ctl, ["STUSAB", "family", "bin"], "left")
    gap = F.col("fitted_total") - F.col("control")
    return j.select(
        "STUSAB", "family", "bin", "fitted_total", "control", gap.alias("gap"),
        F.when(F.col("control") != 0, gap / F.col("control")).alias("rel_gap"),
    )


def fit_column_residuals(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """How far each fitted bin's state total ends from its column margin."""
    cal = calibrate(spark, estimation_inputs(spark, data_dir, vintage=vintage))
    return column_residuals(cal.cells, column_controls(spark, data_dir, vintage))


def family_table(cells: DataFrame, family: fam.Family, names: dict[str, str]) -> DataFrame:
    """One row per covered unit with the family's bins spread into named columns.

    A unit has at most one cell per bin, so the spread is a grouped
    aggregation over groups of bounded size (the family's bin count).
    """
    c = cells.where((F.col("family") == family.name) & F.col("unit_id").isNotNull())
    g = c.groupBy("unit_id", "STUSAB").agg(
        *[F.max(F.when(F.col("bin") == b, F.col("value"))).alias(names.get(b, b)) for b in family.bins],
        F.max("fitted").cast("int").alias(family.flag),
    )
    return g.select("unit_id", *[names.get(b, b) for b in family.bins], family.flag, "STUSAB")


def _family_estimates(spark: SparkSession, data_dir: str, family: fam.Family, vintage: Vintage) -> DataFrame:
    cal = calibrate(spark, estimation_inputs(spark, data_dir, (family,), vintage))
    return family_table(cal.cells, family, bin_names(spark, data_dir, vintage))


def sex_estimates(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Male and female population of every unit (rounded)."""
    return _family_estimates(spark, data_dir, fam.SEX, vintage)


def hhincome_estimates(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Households by income bracket of every unit."""
    return _family_estimates(spark, data_dir, fam.HHINC, vintage)


def owner_value_estimates(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Owner-occupied homes by value bracket of every unit."""
    return _family_estimates(spark, data_dir, fam.VALUE, vintage)


def gross_rent_estimates(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Renter households by gross rent bracket of every unit."""
    return _family_estimates(spark, data_dir, fam.RENT, vintage)


def sexage_table(cells: DataFrame, names: dict[str, str]) -> DataFrame:
    """Male and female age tables side by side, one row per unit in either.

    Both families are spread in one grouped aggregation (a unit has at most
    one cell per family and bin), so the two sides need no join; a side a
    unit lacks leaves its columns and flag null.
    """
    sides = (fam.MALE_AGE, fam.FEMALE_AGE)
    c = cells.where(F.col("family").isin(*[f.name for f in sides]) & F.col("unit_id").isNotNull())
    aggs = []
    for f in sides:
        mine = F.col("family") == f.name
        aggs += [F.max(F.when(mine & (F.col("bin") == b), F.col("value"))).alias(names.get(b, b)) for b in f.bins]
        aggs.append(F.max(F.when(mine, F.col("fitted"))).cast("int").alias(f.flag))
    g = c.groupBy("unit_id", "STUSAB").agg(*aggs)
    m_cols = [names.get(b, b) for b in fam.MALE_AGE.bins]
    f_cols = [names.get(b, b) for b in fam.FEMALE_AGE.bins]
    return g.select("unit_id", *m_cols, fam.MALE_AGE.flag, "STUSAB", *f_cols, fam.FEMALE_AGE.flag)


def sexage_estimates(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Population by sex and age bin of every unit, calibrated to the rounded sex estimates."""
    cal = calibrate(spark, estimation_inputs(spark, data_dir, fam.SECOND_STAGE, vintage))
    cells = cal.cells.where(F.col("family").isin(*[f.name for f in fam.SECOND_STAGE]))
    return sexage_table(cells, bin_names(spark, data_dir, vintage))


def long_table(cells: DataFrame, header: DataFrame) -> DataFrame:
    names = header.select(F.col("column_code").alias("bin"), F.col("name").alias("bin_name"))
    return (
        cells.where(F.col("unit_id").isNotNull())
        .join(F.broadcast(names), "bin", "left")
        .select("STUSAB", "family", "unit_id", "bin_name", "value",
                F.when(F.col("fitted") == 1, F.lit("fitted")).otherwise(F.lit("seed")).alias("method"))
    )


def estimates_long(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """All unit estimates of all families in one long table with method flags.

    The dictionary is a fixed table of about a hundred rows, so the name
    lookup is broadcast.
    """
    cal = calibrate(spark, estimation_inputs(spark, data_dir, vintage=vintage))
    return long_table(cal.cells, header_standardisation(spark, data_dir, vintage))


def state_summary(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """One overview row per state: units, uncovered population, fitted and seed families."""
    inputs = estimation_inputs(spark, data_dir, vintage=vintage)
    atoms = load_atoms(spark, data_dir, vintage)
    cal = calibrate(spark, inputs)
    n_units = (
        inputs.totals_all.where(F.col("unit_id").isNotNull()).select("STUSAB", "unit_id").distinct()
        .groupBy("STUSAB").agg(F.count(F.lit(1)).alias("n_units"))
    )
    unc = totals.uncovered_population(atoms, inputs.assigned).select("STUSAB", "totpop_uncovered")
    fits = cal.gate.groupBy("STUSAB").agg(
        F.sum((F.col("fitted") == 1).cast("long")).alias("n_fitted"),
        F.sum((F.col("fitted") == 0).cast("long")).alias("n_seed"),
    )
    return (
        atoms.select("STUSAB").distinct()
        .join(n_units, "STUSAB", "left").join(unc, "STUSAB", "left").join(fits, "STUSAB", "left")
        .select(
            "STUSAB",
            F.coalesce(F.col("n_units"), F.lit(0)).cast("bigint").alias("n_units"),
            F.col("totpop_uncovered").cast("bigint").alias("totpop_uncovered"),
            F.coalesce(F.col("n_fitted"), F.lit(0)).cast("bigint").alias("n_fitted"),
            F.coalesce(F.col("n_seed"), F.lit(0)).cast("bigint").alias("n_seed"),
        )
    )


def estimation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   vintage: Vintage = STANDARD, resumable: bool = False) -> DataFrame:
    """Yearly estimation: compute every estimate once and write all estimate files.

    Writes unit totals, share weights, the five estimate files, the long
    table, the gate report, fit diagnostics, the column residuals of the
    fits, the urban/rural profile, the medians and the unit profile,
    plus the bin total check of the survey tables with their failing rows
    set aside in separate quarantine tables for review.  Quarantined rows
    still feed the estimates: the survey figures are published as they are,
    and the calibration absorbs small disagreements.
    ``vintage`` names the table codes of the survey tables and the states to run.
    A ``resumable`` run saves each pass of the calibration under ``out_dir``; started again after it was
    stopped, it goes on with the next pass.
    Returns one row per written output with its row count.
    """
    with temporary_tables():
        written = _write_estimates(spark, data_dir, run_output_dir(spark, out_dir), vintage, resumable)
    return spark.createDataFrame(written, "output string, path string, rows bigint")


def _write_estimates(spark: SparkSession, data_dir: str, out: str, vintage: Vintage,
                     resumable: bool) -> list[tuple[str, str, int]]:
    from arealkit.plans import blocks, checks, profiles

    inputs = estimation_inputs(spark, data_dir, vintage=vintage)
    cal = calibrate(spark, inputs, saved_passes=os.path.join(out, "calibration_passes") if resumable else None)
    cells = stage(cal.cells, "cells")
    names = bin_names(spark, data_dir, vintage)
    header = header_standardisation(spark, data_dir, vintage)
    outputs = {
        "acs_totals": totals.unit_totals(inputs.assigned),
        "share_weights": inputs.assigned.select("GISJOIN", "STUSAB", "perc_totpop", "perc_hu", "perc_hh")
        .dropDuplicates(["GISJOIN"]),
        "ipf_sex": family_table(cells, fam.SEX, names),
        "ipf_sexage": sexage_table(cells, names),
        "ipf_hhincome": family_table(cells, fam.HHINC, names),
        "ipf_ownoccvalue": family_table(cells, fam.VALUE, names),
        "ipf_grossrent": family_table(cells, fam.RENT, names),
        "estimates_long": long_table(cells, header),
        "ipf_gate_report": cal.gate,
        "fit_diagnostics": cal.diagnostics,
        "urban_rural": blocks.urban_rural_profile(spark, data_dir, vintage),
        "bin_total_check": checks.bin_total_check(spark, data_dir, vintage),
        "unit_medians": profiles.medians(cells, profiles.bin_starts(spark, data_dir, vintage)),
        "unit_profile": profiles.profile(spark, data_dir, inputs.assigned, cells, vintage),
        "fit_column_residuals": column_residuals(cells, column_controls(spark, data_dir, vintage)),
    }
    for table, source in (("cousub_est", "cousub"), ("place_est", "place")):
        _, failing = checks.quarantine(read_survey(spark, data_dir, table, vintage), source)
        outputs[f"quarantine_{table}"] = failing
    return [
        sinks.write_national_csv(df.orderBy(*[F.asc_nulls_last(c) for c in df.columns[:2]]),
                                 os.path.join(out, name), name, null_value="NA")
        for name, df in outputs.items()
    ]



# Reference SQL restating each job's rules, used by the tests.
def _first_removed(expr: str, literal: str) -> str:
    pos = f"strpos({expr}, '{literal}')"
    return (f"CASE WHEN {pos} > 0 THEN substr({expr}, 1, {pos} - 1) || substr({expr}, {pos} + {len(literal)}) "
            f"ELSE {expr} END")


_PREFIX_SQL = ("CASE substr(var_code, 1, 4) "
               + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MONEY_PREFIX.items()) + " ELSE '' END")

HEADER_STANDARDISATION_SQL = (
    "SELECT var_code, substr(var_code, 1, 4) || 'E' || substr(var_code, 5) AS column_code, "
    "lower(replace(replace(replace("
    + _first_removed(_first_removed("description", CASH_RENT_QUALIFIER), ":")
    + f", ',', ''), '$', {_PREFIX_SQL}), ' ', '_')) AS name FROM var_dict"
)


def _family_case() -> str:
    return "CASE " + " ".join(
        f"WHEN bin IN ({', '.join(repr(b) for b in f.bins)}) THEN '{f.name}'" for f in fam.FAMILIES) + " END"


_BIN_LIST = ", ".join(fam.ALL_BINS)

COLUMN_CONTROLS_SQL = (
    "WITH w AS (SELECT STUSAB, " + ", ".join(f"{_ss(b)} AS {b}" for b in fam.ALL_BINS)
    + " FROM cousub_est GROUP BY STUSAB), "
    f"l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR bin IN ({_BIN_LIST}))) "
    f"SELECT STUSAB, {_family_case()} AS family, bin, CAST(value AS BIGINT) AS value FROM l"
)


def _weight_of(b: str) -> str:
    return next(f.weight for f in fam.FAMILIES if b in f.bins)


SEED_ESTIMATES_SQL = (
    f"WITH {CLEAN_COVERS}, {UNITS}, "
    f"cst AS (SELECT STATEA, COUNTYA, COUSUBA, {_ss('totpop')} AS t, {_ss('hh')} AS h FROM geo_atoms GROUP BY ALL), "
    "sh AS (SELECT a.*, CASE WHEN a.totpop IS NULL OR cst.t IS NULL THEN NULL WHEN cst.t = 0 THEN 0.0 "
    "ELSE a.totpop / cst.t END AS perc_totpop, CASE WHEN a.hh IS NULL OR cst.h IS NULL THEN NULL "
    "WHEN cst.h = 0 THEN 0.0 ELSE a.hh / cst.h END AS perc_hh FROM geo_atoms a "
    "JOIN cst USING (STATEA, COUNTYA, COUSUBA)), "
    f"{assignment('sh', 'GISJOIN', 'asg')}, "
    "aseed AS (SELECT a.STUSAB, a.unit_id, "
    + ", ".join(f"{_ss(f'a.{_weight_of(b)} * e.{b}')} AS {b}" for b in fam.ALL_BINS)
    + " FROM asg a LEFT JOIN cousub_est e ON e.STATEA = a.STATEA AND e.COUNTYA = a.COUNTYA "
    "AND e.COUSUBA = a.COUSUBA GROUP BY a.STUSAB, a.unit_id), "
    "pu AS (SELECT DISTINCT statea, placea, unit_id FROM units WHERE level = 'place'), "
    "st AS (SELECT DISTINCT STATEA, STUSAB FROM (SELECT STATEA, STUSAB FROM geo_atoms UNION ALL "
    "SELECT STATEA, STUSAB FROM cousub_est UNION ALL SELECT STATEA, STUSAB FROM place_est) "
    "WHERE STATEA IS NOT NULL AND STUSAB IS NOT NULL), "
    "pseed AS (SELECT st.STUSAB, pu.unit_id, "
    + ", ".join(f"CAST({_ss(f'p.{b}')} AS DOUBLE) AS {b}" for b in fam.ALL_BINS)
    + " FROM pu LEFT JOIN st ON st.STATEA = pu.statea LEFT JOIN place_est p ON p.STATEA = pu.statea "
    "AND p.PLACEA = pu.placea GROUP BY st.STUSAB, pu.unit_id), "
    "seeds AS (SELECT * FROM aseed a WHERE NOT EXISTS (SELECT 1 FROM pseed p WHERE p.STUSAB IS NOT DISTINCT FROM "
    "a.STUSAB AND p.unit_id = a.unit_id) UNION ALL SELECT * FROM pseed), "
    f"l AS (SELECT * FROM seeds UNPIVOT INCLUDE NULLS (value FOR bin IN ({_BIN_LIST}))) "
    f"SELECT STUSAB, {_family_case()} AS family, unit_id, bin, CAST(value AS DOUBLE) AS value FROM l"
)
