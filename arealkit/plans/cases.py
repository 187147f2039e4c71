"""Case records per unit, compared with what the ages of its people would lead one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.operators import assign, families as fam
from arealkit.plans import estimates
from arealkit.plans.atoms import load_units
from arealkit.sources.survey import STANDARD, Vintage, read_survey

UNIT = ["unit_id", "STUSAB"]
AGES = (fam.MALE_AGE, fam.FEMALE_AGE)
PART = ["STUSAB", "STATEA", "COUNTYA", "COUSUBA", "PLACEA"]


def age_bins() -> F.Column:
    """The age bin, from 1, of a coded survey column; men and women of one age share it."""
    return F.create_map(*[F.lit(x) for f in AGES for at, b in enumerate(f.bins, 1) for x in (b, at)])[F.col("bin")]


def national_rates(cases: DataFrame, cousub_est: DataFrame) -> DataFrame:
    """``(age_bin, rate)``: cases per person of each age, over all cases and people; 0 without people."""
    people = F.array(*[F.struct(F.lit(b).alias("bin"), F.col(b).alias("people")) for f in AGES for b in f.bins])
    people = cousub_est.select(F.inline(people)).groupBy("bin").agg(F.sum("people").alias("people"))
    people = people.groupBy(age_bins().alias("age_bin")).agg(F.sum("people").alias("people"))
    return people.join(cases.groupBy("age_bin").agg(F.count(F.lit(1)).alias("n")), "age_bin", "left").select(
        "age_bin", F.expr("if(people > 0, coalesce(n, 0) / people, 0.0D)").alias("rate"))


def cases_and_expected(cases: DataFrame, units: DataFrame, cells: DataFrame, cousub_est: DataFrame) -> DataFrame:
    """Cases, crude rate and the ratio to the expected number for every unit with age estimates.

    ``cases`` has one row per case: ``STUSAB``, the codes of the block where it lies, and
    ``age_bin`` (from 1); ``cells`` holds the calibrated age cells.  A case in the territory of two units counts for both.  A
    missing age count makes the unit's population and expected cases null.
    """
    counted = cases.groupBy(*PART).agg(F.count(F.lit(1)).alias("n"))
    of_units = assign.assign_units(counted, units).groupBy(*UNIT).agg(F.sum("n").alias("cases"))
    n_ages = sum(len(f.bins) for f in AGES)
    # One rate per age bin, so the table may be broadcast whatever the data volume.
    ages = cells.where(F.col("family").isin(*[f.name for f in AGES]) & F.col("unit_id").isNotNull()).withColumn("age_bin", age_bins())
    people = ages.join(F.broadcast(national_rates(cases, cousub_est)), "age_bin", "left").groupBy(*UNIT).agg(
        F.when(F.count("value") == n_ages, F.sum("value")).alias("population"),
        F.when(F.count("value") == n_ages, F.sum(F.expr("value * coalesce(rate, 0.0D)"))).alias("expected"))
    return people.join(of_units, UNIT, "left").withColumn("cases", F.expr("coalesce(cases, 0L)")).selectExpr(
        *UNIT, "cases", "population", "100000 * cases / nullif(population, 0) AS crude_rate", "expected",
        "cases / nullif(expected, 0) AS ratio")


def age_adjusted_cases(spark: SparkSession, data_dir: str, cases: DataFrame, vintage: Vintage = STANDARD) -> DataFrame:
    """The comparison for a register of geocoded cases, with age estimates calibrated from the tables."""
    inputs = estimates.estimation_inputs(spark, data_dir, fam.SECOND_STAGE, vintage)
    return cases_and_expected(cases, load_units(spark, data_dir, vintage), estimates.calibrate(spark, inputs).cells,
                              read_survey(spark, data_dir, "cousub_est", vintage))
