"""Jobs over the survey atoms: assignment, totals, shares and their reports.

Each public function takes a session and the folder holding the tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.functions.nulls import strict_sum
from arealkit.functions.codes import NO_PLACE
from arealkit.operators import assign, totals
from arealkit.plans.sql_common import (ATOM_COUNTS_SQL, ATOM_TOTALS, CLEAN_COVERS, UNITS, assignment,
                                       strict_sum as _ss)
from arealkit.sources.coverage import coverage_long, unit_rows
from arealkit.sources.survey import STANDARD, Vintage, in_states, read_survey
from arealkit.sources.tables import ATOM_COUNTS, read_table

ATOM_ID_COLUMNS = ["GISJOIN", "STUSAB", "STATEA", "COUNTYA", "COUSUBA", "PLACEA"]


def load_atoms(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    return read_survey(spark, data_dir, "geo_atoms", vintage).select(*ATOM_ID_COLUMNS, *ATOM_COUNTS)


def load_units(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Membership relation (level, key, codes, unit) of all three lists."""
    return in_states(unit_rows(coverage_long(spark, data_dir)), vintage, "statea")


def assigned_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atoms with their unit(s) and the level that assigned them."""
    return assign.assign_atoms(load_atoms(spark, data_dir), load_units(spark, data_dir))


def atom_unit_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every atom's covering unit(s), by place over cousub over county."""
    return assigned_atoms(spark, data_dir).select("GISJOIN", "STUSAB", "unit_id", "level")


def unit_totals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit totals including the uncovered (null-unit) row of each state."""
    return totals.unit_totals_all(assigned_atoms(spark, data_dir))


def unit_totals(spark: SparkSession, data_dir: str, single_units: bool = False) -> DataFrame:
    """The twelve counts summed over each covered unit's atoms.

    With ``single_units`` a geography that is listed for several units stops the totals with its
    name, instead of counting for each of them.
    """
    units = load_units(spark, data_dir)
    return totals.unit_totals(assign.assign_atoms(
        load_atoms(spark, data_dir), assign.with_single_units(units) if single_units else units))


def share_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each atom's share of its cousub's population, housing units and households."""
    return totals.share_weights(load_atoms(spark, data_dir)).select(
        "GISJOIN", "STUSAB", "perc_totpop", "perc_hu", "perc_hh")


def unit_race_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each unit's population in each race group."""
    return totals.race_shares(unit_totals(spark, data_dir))


def unit_tenure_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner and renter shares of households and households per housing unit."""
    return totals.tenure_shares(unit_totals(spark, data_dir))


def top_units_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most populous units of every state."""
    return totals.top_units(unit_totals(spark, data_dir), 10)


def uncovered_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the atoms and population no unit covers at any level."""
    return totals.uncovered_population(load_atoms(spark, data_dir), assigned_atoms(spark, data_dir))


def uncovered_cousubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cousubs holding population that no unit covers."""
    return totals.uncovered_cousubs(read_table(spark, data_dir, "cousub_geo"), assigned_atoms(spark, data_dir))


def place_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose parts lie in more than one county or cousub.

    Distinct counts run as two aggregation levels (per place and part, then
    per place), each planned with a partial aggregation.
    """
    atoms = load_atoms(spark, data_dir).where(F.col("PLACEA") != NO_PLACE)
    per_part = atoms.groupBy("STATEA", "PLACEA", "COUNTYA", "COUSUBA").agg(
        F.count(F.lit(1)).alias("_n"), F.count("totpop").alias("_nn"), F.sum("totpop").alias("_pop"))
    per_place = per_part.groupBy("STATEA", "PLACEA").agg(
        F.countDistinct("COUNTYA").alias("n_counties"),
        F.count(F.lit(1)).alias("n_cousubs"),
        F.sum("_n").alias("_n"), F.sum("_nn").alias("_nn"), F.sum("_pop").alias("_pop"),
    )
    return per_place.where(F.col("n_cousubs") >= 2).select(
        "STATEA", "PLACEA",
        F.col("n_counties").cast("bigint").alias("n_counties"),
        F.col("n_cousubs").cast("bigint").alias("n_cousubs"),
        F.when(F.col("_n") == F.col("_nn"), F.col("_pop")).alias("totpop"),
    )


# Atom count and its matching survey table total.
CONSISTENCY_MEASURES = (("totpop", "QK7NE001"), ("hh", "QL2PE001"),
                        ("hh_own", "QM5RE001"), ("hh_rent", "QN8SE001"))


def atom_cousub_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cousub estimate totals that disagree with the atoms summed to the cousub.

    A cousub without atoms sums to 0; a null atom count makes the sum null.
    Rows that agree are dropped, so the result lists only the disagreements.
    """
    key = ["STATEA", "COUNTYA", "COUSUBA"]
    atoms = load_atoms(spark, data_dir)
    sums = atoms.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n_atoms"),
        *[strict_sum(m).alias(f"_a_{m}") for m, _ in CONSISTENCY_MEASURES])
    est = read_table(spark, data_dir, "cousub_est").select(
        "GISJOIN", "STUSAB", *key, *[c for _, c in CONSISTENCY_MEASURES])
    joined = est.join(sums, key, "left")
    no_atoms = F.col("_n_atoms").isNull()
    stacked = joined.select(
        "GISJOIN", "STUSAB",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"),
                     F.when(no_atoms, F.lit(0).cast("bigint")).otherwise(F.col(f"_a_{m}")).alias("atoms_sum"),
                     F.col(c).cast("bigint").alias("est"))
            for m, c in CONSISTENCY_MEASURES
        ])).alias("r"),
    ).select("GISJOIN", "STUSAB", "r.measure", "r.atoms_sum", "r.est")
    return stacked.where(~F.col("atoms_sum").eqNullSafe(F.col("est")) | F.col("atoms_sum").isNull()
                         | F.col("est").isNull())


# Reference SQL restating each job's rules, used by the tests.

ATOM_UNIT_ASSIGNMENT_SQL = (
    f"WITH {CLEAN_COVERS}, {UNITS}, {assignment('geo_atoms', 'GISJOIN', 'asg')} "
    "SELECT GISJOIN, STUSAB, unit_id, level FROM asg"
)

UNIT_TOTALS_SQL = (
    ATOM_TOTALS + " SELECT unit_id, STUSAB, " + ", ".join(ATOM_COUNTS_SQL)
    + " FROM totals_all WHERE unit_id IS NOT NULL"
)

SHARE_WEIGHTS_SQL = (
    "WITH cs AS (SELECT STATEA, COUNTYA, COUSUBA, "
    f"{_ss('totpop')} AS t, {_ss('hu')} AS u, {_ss('hh')} AS h FROM geo_atoms GROUP BY ALL) "
    "SELECT a.GISJOIN, a.STUSAB, "
    "CASE WHEN a.totpop IS NULL OR cs.t IS NULL THEN NULL WHEN cs.t = 0 THEN 0.0 ELSE a.totpop / cs.t END AS perc_totpop, "
    "CASE WHEN a.hu IS NULL OR cs.u IS NULL THEN NULL WHEN cs.u = 0 THEN 0.0 ELSE a.hu / cs.u END AS perc_hu, "
    "CASE WHEN a.hh IS NULL OR cs.h IS NULL THEN NULL WHEN cs.h = 0 THEN 0.0 ELSE a.hh / cs.h END AS perc_hh "
    "FROM geo_atoms a JOIN cs USING (STATEA, COUNTYA, COUSUBA)"
)


def _share_sql(num: str, den: str) -> str:
    return f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL WHEN {den} = 0 THEN 0.0 ELSE {num} / {den} END"


UNIT_RACE_SHARES_SQL = (
    ATOM_TOTALS + " SELECT unit_id, STUSAB, "
    + ", ".join(f"{_share_sql('race_' + g, 'totpop')} AS share_{g}" for g in totals.RACE_GROUPS)
    + " FROM totals_all WHERE unit_id IS NOT NULL"
)

UNIT_TENURE_SHARES_SQL = (
    ATOM_TOTALS + " SELECT unit_id, STUSAB, "
    f"{_share_sql('hh_own', 'hh')} AS own_share, {_share_sql('hh_rent', 'hh')} AS rent_share, "
    f"{_share_sql('hh', 'hu')} AS occupancy FROM totals_all WHERE unit_id IS NOT NULL"
)

TOP_UNITS_BY_POPULATION_SQL = (
    ATOM_TOTALS + " SELECT STUSAB, rank, unit_id, totpop FROM ("
    "SELECT STUSAB, CAST(row_number() OVER (PARTITION BY STUSAB ORDER BY totpop DESC, unit_id ASC) AS INTEGER) AS rank, "
    "unit_id, totpop FROM totals_all WHERE unit_id IS NOT NULL AND totpop IS NOT NULL) WHERE rank <= 10"
)

UNCOVERED_POPULATION_SQL = (
    f"WITH {CLEAN_COVERS}, {UNITS}, {assignment('geo_atoms', 'GISJOIN', 'asg')}, "
    f"st AS (SELECT STUSAB, count(*) AS n_atoms, {_ss('totpop')} AS pop FROM geo_atoms GROUP BY STUSAB), "
    f"unc AS (SELECT STUSAB, count(*) AS n, {_ss('totpop')} AS pop FROM asg WHERE unit_id IS NULL GROUP BY STUSAB) "
    "SELECT st.STUSAB, st.n_atoms, coalesce(unc.n, 0) AS n_uncovered, "
    "CASE WHEN unc.n IS NULL THEN 0 ELSE unc.pop END AS totpop_uncovered, "
    + _share_sql("CASE WHEN unc.n IS NULL THEN 0 ELSE unc.pop END", "st.pop")
    + " AS share_uncovered FROM st LEFT JOIN unc USING (STUSAB)"
)

UNCOVERED_COUSUBS_SQL = (
    f"WITH {CLEAN_COVERS}, {UNITS}, {assignment('geo_atoms', 'GISJOIN', 'asg')}, "
    "per AS (SELECT STATEA, COUNTYA, COUSUBA, max(CASE WHEN unit_id IS NOT NULL THEN 1 ELSE 0 END) AS cov, "
    f"{_ss('totpop')} AS totpop FROM asg GROUP BY ALL) "
    "SELECT g.GISJOIN, g.STATEA, g.COUNTYA, g.COUSUBA, per.totpop FROM cousub_geo g "
    "JOIN per ON per.STATEA = g.STATEA AND per.COUNTYA = g.COUNTYA AND per.COUSUBA = g.COUSUBA "
    "WHERE per.cov = 0 AND (per.totpop IS NULL OR per.totpop <> 0)"
)

PLACE_SPANS_SQL = (
    "SELECT STATEA, PLACEA, count(DISTINCT COUNTYA) AS n_counties, "
    "count(DISTINCT (COUNTYA, COUSUBA)) AS n_cousubs, " + _ss("totpop") + " AS totpop "
    "FROM geo_atoms WHERE PLACEA <> '99999' GROUP BY STATEA, PLACEA "
    "HAVING count(DISTINCT (COUNTYA, COUSUBA)) >= 2"
)

ATOM_COUSUB_CONSISTENCY_SQL = (
    "WITH s AS (SELECT STATEA, COUNTYA, COUSUBA, "
    + ", ".join(f"{_ss(m)} AS {m}" for m, _ in CONSISTENCY_MEASURES)
    + " FROM geo_atoms GROUP BY ALL), "
    "j AS (SELECT e.GISJOIN, e.STUSAB, s.STATEA IS NULL AS none, "
    + ", ".join(f"s.{m} AS a_{m}, e.{c} AS e_{m}" for m, c in CONSISTENCY_MEASURES)
    + " FROM cousub_est e LEFT JOIN s ON s.STATEA = e.STATEA AND s.COUNTYA = e.COUNTYA AND s.COUSUBA = e.COUSUBA), "
    "l AS ("
    + " UNION ALL ".join(
        f"SELECT GISJOIN, STUSAB, '{m}' AS measure, CASE WHEN none THEN 0 ELSE a_{m} END AS atoms_sum, "
        f"e_{m} AS est FROM j" for m, _ in CONSISTENCY_MEASURES)
    + ") SELECT * FROM l WHERE atoms_sum IS NULL OR est IS NULL OR atoms_sum <> est"
)
