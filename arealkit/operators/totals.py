"""Unit totals, atom shares and the profiles derived from them.

Totals group the assigned atoms by ``(STUSAB, unit_id)``.  The null unit (the
uncovered remainder of a state) is a real group: it is the remainder row of
every calibration problem, so it is kept here and dropped only by reports.
All sums are strict (:func:`arealkit.functions.nulls.strict_sum`) and are
planned as partial aggregations, so a state holding a large share of the
atoms is pre-aggregated on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealkit.functions.nulls import safe_ratio, strict_sum
from arealkit.sources.tables import ATOM_COUNTS

COUSUB_KEY = ["STATEA", "COUNTYA", "COUSUBA"]

# Race groups reported as shares of unit population.
RACE_GROUPS = ("white_alone", "black_alone", "aian_alone", "asian_alone",
               "nhopi_alone", "sor_alone", "two_more")

# Atom counts each share weight divides by its cousub total.
SHARE_WEIGHTS = {"perc_totpop": "totpop", "perc_hu": "hu", "perc_hh": "hh"}


def unit_totals_all(assigned_atoms: DataFrame) -> DataFrame:
    """Strict sums of the twelve counts per ``(STUSAB, unit_id)``, null unit included."""
    return assigned_atoms.groupBy("STUSAB", "unit_id").agg(
        *[strict_sum(c).alias(c) for c in ATOM_COUNTS]
    )


def unit_totals(assigned_atoms: DataFrame) -> DataFrame:
    """Reported unit totals: covered units only, in the published column order."""
    return (
        unit_totals_all(assigned_atoms)
        .where(F.col("unit_id").isNotNull())
        .select("unit_id", "STUSAB", *ATOM_COUNTS)
    )


def share_weights(atoms: DataFrame) -> DataFrame:
    """Each atom's share of its cousub's population, housing units and households.

    Written as an aggregate joined back rather than a window: a window puts a
    whole cousub in one task, while the aggregate is computed partially on
    every task and the join back can be split by AQE when one cousub is huge.
    """
    sums = atoms.groupBy(*COUSUB_KEY).agg(
        *[strict_sum(src).alias(f"_sum_{src}") for src in SHARE_WEIGHTS.values()]
    )
    joined = atoms.join(sums, COUSUB_KEY, "left")
    return joined.select(
        *atoms.columns,
        *[safe_ratio(F.col(src), F.col(f"_sum_{src}")).alias(name) for name, src in SHARE_WEIGHTS.items()],
    )


def race_shares(totals: DataFrame) -> DataFrame:
    """Share of unit population in each race group (0.0 for empty units)."""
    return totals.select(
        "unit_id", "STUSAB",
        *[safe_ratio(F.col(f"race_{g}"), F.col("totpop")).alias(f"share_{g}") for g in RACE_GROUPS],
    )


def tenure_shares(totals: DataFrame) -> DataFrame:
    """Owner and renter shares of households, and households per housing unit."""
    return totals.select(
        "unit_id", "STUSAB",
        safe_ratio("hh_own", "hh").alias("own_share"),
        safe_ratio("hh_rent", "hh").alias("rent_share"),
        safe_ratio("hh", "hu").alias("occupancy"),
    )


def top_units(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most populous units of each state (ties by unit id).

    The limit is the report itself.  Each state's candidates are first cut to
    ``k`` per task by Spark's group-limit rule, so a state with very many
    units is never gathered into one task.
    """
    w = Window.partitionBy("STUSAB").orderBy(F.col("totpop").desc(), F.col("unit_id").asc())
    return (
        totals.where(F.col("totpop").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("STUSAB", F.col("rank").cast("int").alias("rank"), "unit_id", "totpop")
    )


def uncovered_population(atoms: DataFrame, assigned_atoms: DataFrame) -> DataFrame:
    """Per state: atoms, atoms no unit covers, and their population and share.

    An uncovered atom has exactly one assignment row (with a null unit), so
    the uncovered side needs no per-atom de-duplication.
    """
    state_pop = atoms.groupBy("STUSAB").agg(
        F.count(F.lit(1)).alias("n_atoms"), strict_sum("totpop").alias("_state_pop"))
    unc = (
        assigned_atoms.where(F.col("unit_id").isNull())
        .groupBy("STUSAB")
        .agg(F.count(F.lit(1)).alias("_n_unc"), strict_sum("totpop").alias("_pop_unc"))
    )
    none_found = F.col("_n_unc").isNull()
    pop_unc = F.when(none_found, F.lit(0).cast("bigint")).otherwise(F.col("_pop_unc"))
    return state_pop.join(unc, "STUSAB", "left").select(
        "STUSAB",
        F.col("n_atoms").cast("bigint").alias("n_atoms"),
        F.coalesce(F.col("_n_unc"), F.lit(0)).cast("bigint").alias("n_uncovered"),
        pop_unc.alias("totpop_uncovered"),
        safe_ratio(pop_unc, F.col("_state_pop")).alias("share_uncovered"),
    )


def uncovered_cousubs(cousub_geo: DataFrame, assigned_atoms: DataFrame) -> DataFrame:
    """Current cousubs with population none of whose atoms any unit covers.

    Atoms of such a cousub each have exactly one (null-unit) row, so the
    strict sum over assignment rows is the cousub's atom population.
    """
    per_cousub = assigned_atoms.groupBy(*COUSUB_KEY).agg(
        F.max(F.col("unit_id").isNotNull().cast("int")).alias("_any_covered"),
        strict_sum("totpop").alias("totpop"),
    )
    cand = per_cousub.where(F.col("_any_covered") == 0)
    geo = cousub_geo.select("GISJOIN", *COUSUB_KEY)
    return (
        geo.join(cand, COUSUB_KEY)
        .where(F.col("totpop").isNull() | (F.col("totpop") != 0))
        .select("GISJOIN", "STATEA", "COUNTYA", "COUSUBA", "totpop")
    )
