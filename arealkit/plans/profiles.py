"""Medians and profiles of units, derived from the calibrated estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealkit.functions.headers import column_code
from arealkit.functions.nulls import safe_ratio
from arealkit.operators import families as fam, totals
from arealkit.operators.peers import nearest_peers
from arealkit.plans import blocks, estimates
from arealkit.session import stage
from arealkit.sources.coverage import coverage_long
from arealkit.sources.survey import STANDARD, Vintage, read_survey

UNIT = ["unit_id", "STUSAB"]
# Name of each bracketed family's median.
MEDIANS = {fam.HHINC: "median_income", fam.VALUE: "median_value", fam.RENT: "median_rent"}
AGES = (fam.MALE_AGE, fam.FEMALE_AGE)


def bin_starts(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """``(bin, starts)``: the age or amount at which each bin of the variable dictionary begins.

    ``'$12,500 to $17,499'`` starts at 12500 and ``'Less than $12,500'`` at 0; bins
    without a number, such as totals, are left out.
    """
    first = "try_cast(regexp_extract(replace(description, ',', ''), '[0-9]+', 0) AS double)"
    return read_survey(spark, data_dir, "var_dict", vintage).select(
        column_code("var_code").alias("bin"),
        F.expr(f"if(description LIKE '%Less than%', 0.0D, {first})").alias("starts"),
    ).where("starts IS NOT NULL")


def medians(cells: DataFrame, starts: DataFrame) -> DataFrame:
    """Median income, home value and rent per unit, spreading each bracket's count evenly.

    The open top bracket gives its lower amount.  A null count or a total of 0 gives
    null.  A unit's brackets are a group of at most a few dozen rows.
    """
    top_down = Window.partitionBy(F.substring("bin", 1, 4)).orderBy("starts")
    brackets = starts.withColumn("ends", F.lead("starts").over(top_down))
    group = Window.partitionBy(*UNIT, "family").orderBy("starts")
    rest = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = (
        cells.where(F.col("unit_id").isNotNull() & F.col("family").isin(*[f.name for f in MEDIANS]))
        .join(F.broadcast(brackets), "bin")
        .withColumn("_before", F.coalesce(F.sum("value").over(group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_half", F.when(F.count("value").over(rest) == F.count(F.lit(1)).over(rest), F.sum("value").over(rest) / 2))
    )
    holds = "_half > 0 AND _before < _half AND _before + value >= _half"
    inside = F.expr(f"CASE WHEN {holds} THEN coalesce(starts + (ends - starts) * (_half - _before) / value, starts) END")
    return counted.groupBy(*UNIT).agg(*[F.max(F.when(F.col("family") == f.name, inside)).alias(name) for f, name in MEDIANS.items()])


def unit_medians(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Every unit's median household income, owner-occupied home value and gross rent."""
    cal = estimates.calibrate(spark, estimates.estimation_inputs(spark, data_dir, tuple(MEDIANS), vintage))
    return medians(cal.cells, bin_starts(spark, data_dir, vintage))


def age_shares(cells: DataFrame, starts: DataFrame) -> DataFrame:
    """Per unit: shares under 20 and from 64 on, and whether every published family was fitted."""
    published = [f for f in fam.FAMILIES if f is not fam.SEX]
    is_age = F.col("family").isin(*[f.name for f in AGES])

    def people(when: str) -> F.Column:
        return F.coalesce(F.sum(F.when(is_age & F.expr(when), F.col("value"))), F.lit(0.0))

    whole = F.when(F.count(F.when(is_age, F.col("value"))) == sum(len(f.bins) for f in AGES), people("true"))
    fitted = reduce(lambda a, b: a & b, [
        F.coalesce(F.max(F.when(F.col("family") == f.name, F.col("fitted"))) == 1, F.lit(False)) for f in published])
    return cells.where("unit_id IS NOT NULL").join(F.broadcast(starts), "bin", "left").groupBy(*UNIT).agg(
        safe_ratio(people("starts < 20"), whole).alias("share_under_20"),
        safe_ratio(people("starts >= 64"), whole).alias("share_64_over"),
        fitted.cast("int").alias("all_fitted"),
    )


def profile(spark: SparkSession, data_dir: str, assigned: DataFrame, cells: DataFrame,
            vintage: Vintage = STANDARD) -> DataFrame:
    """One record per unit total: name, size, age structure, tenure, urban share and medians.

    ``assigned`` holds the atoms with their units, ``cells`` the calibrated cells of all
    families.  A figure is null where the unit is absent from its source.
    """
    starts = bin_starts(spark, data_dir, vintage)
    of_units = totals.unit_totals(assigned)
    names = coverage_long(spark, data_dir).groupBy("unit_id").agg(F.min("unit_name").alias("unit_name"))
    sources = (
        totals.tenure_shares(of_units).select(*UNIT, "own_share"),
        blocks.urban_rural_profile(spark, data_dir, vintage).select(*UNIT, "prop_urban20"),
        medians(cells, starts),
        age_shares(cells, starts),
    )
    joined = reduce(lambda a, b: a.join(b, UNIT, "left"), sources, of_units.select(*UNIT, "totpop", "hh").join(names, "unit_id", "left"))
    return joined.select(*UNIT, "unit_name", "totpop", "hh", "share_under_20", "share_64_over", "own_share", "prop_urban20",
                         *MEDIANS.values(), F.coalesce("all_fitted", F.lit(0)).alias("all_fitted"))


def unit_profile(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """One analysis-ready record per unit; the yearly estimation writes it as a national file."""
    inputs = estimates.estimation_inputs(spark, data_dir, vintage=vintage)
    cells = stage(estimates.calibrate(spark, inputs).cells, "cells")
    return profile(spark, data_dir, inputs.assigned, cells, vintage)


def unit_peers(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """The five units of any state that are most like each unit in size, ages, tenure, urban share and income.

    Units without people or without one of these figures are left out.
    """
    features = ["size", "share_under_20", "share_64_over", "own_share", "prop_urban20", "median_income"]
    units = unit_profile(spark, data_dir, vintage).where("totpop > 0").withColumn("size", F.ln("totpop"))
    return nearest_peers(units, UNIT, features).select(
        *UNIT, "rank", F.col("peer.unit_id").alias("peer_id"), F.col("peer.STUSAB").alias("peer_state"), "distance")


def compare_vintages(spark: SparkSession, old_dir: str, new_dir: str, old: Vintage = STANDARD,
                     new: Vintage = STANDARD) -> DataFrame:
    """Every unit estimate of two vintages side by side, bins matched by their readable name."""
    key = ["STUSAB", "family", "unit_id", "bin_name"]

    def side(data_dir: str, vintage: Vintage, name: str) -> DataFrame:
        return estimates.estimates_long(spark, data_dir, vintage).select(
            *key, F.col("value").alias(f"{name}_value"), F.col("method").alias(f"{name}_method"))

    both = side(old_dir, old, "old").join(side(new_dir, new, "new"), key, "full")
    return both.withColumn("ratio", F.expr("CASE WHEN old_value <> 0 THEN new_value / old_value END"))
