"""Reviews of the yearly rollover: what an analyst decides about new and dropped geographies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.functions.codes import key_state
from arealkit.functions.nulls import strict_sum
from arealkit.operators.names import closest_names
from arealkit.plans import atoms, coverage
from arealkit.sources.coverage import KEY_COLUMN, LEVELS, NAME_COLUMN

# The codes that name a geography of each level within the survey atoms.
ATOM_CODES = {"county": ("STATEA", "COUNTYA"), "cousub": ("STATEA", "COUNTYA", "COUSUBA"), "place": ("STATEA", "PLACEA")}
# The same codes under the names of the rolled-over lists.
LIST_CODES = {"county": ("STATEA", "COUNTYA"), "cousub": ("STATEA", "COUNTYA", "COUSUB"), "place": ("STATEA", "PLACE")}


def rolled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(level, gisjoin, codes, name, new_record, unit_id)`` of the three rolled-over lists; a blank unit is null."""
    jobs = {"county": coverage.county_rollover, "cousub": coverage.cousub_rollover, "place": coverage.place_rollover}
    return reduce(DataFrame.unionByName, [
        jobs[lv](spark, data_dir).select(
            F.lit(lv).alias("level"), F.col(KEY_COLUMN[lv]).alias("gisjoin"), F.concat_ws("/", *LIST_CODES[lv]).alias("codes"),
            F.col(NAME_COLUMN[lv]).alias("name"), "new_record", F.expr("nullif(unit_id, ' ')").alias("unit_id"))
        for lv in LEVELS
    ])


def new_record_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new geography with its population, how much of it no unit covers, and the units of the rest."""
    new = rolled_rows(spark, data_dir).groupBy("level", "gisjoin", "codes").agg(
        F.min("name").alias("name"), F.min("new_record").alias("_least")).where("_least = '1'").drop("_least")
    areas = F.explode(F.array(*[
        F.struct(F.lit(lv).alias("level"), F.concat_ws("/", *codes).alias("codes")) for lv, codes in ATOM_CODES.items()]))
    # An atom with two units has two rows here, so population is summed over the atoms themselves.
    assigned = atoms.assigned_atoms(spark, data_dir).select("unit_id", "totpop", areas.alias("_a")).select("_a.*", "unit_id", "totpop")
    everyone = atoms.load_atoms(spark, data_dir).select("totpop", areas.alias("_a")).select("_a.*", "totpop")
    key = ["level", "codes"]
    wanted = new.select(*key)
    people = everyone.join(wanted, key, "left_semi").groupBy(*key).agg(strict_sum("totpop").alias("totpop"), F.lit(True).alias("_any"))
    alone = assigned.where("unit_id IS NULL").join(wanted, key, "left_semi").groupBy(*key).agg(
        strict_sum("totpop").alias("totpop_uncovered"), F.lit(True).alias("_alone"))
    units = assigned.where("unit_id IS NOT NULL").join(wanted, key, "left_semi").select(*key, "unit_id").distinct().groupBy(*key).agg(
        F.array_join(F.array_sort(F.collect_list("unit_id")), ",").alias("units"))
    return new.join(people, key, "left").join(alone, key, "left").join(units, key, "left").select(
        "level", "gisjoin", "name",
        F.expr("if(_any, totpop, 0L)").alias("totpop"),
        F.expr("if(_alone, totpop_uncovered, 0L)").alias("totpop_uncovered"),
        F.coalesce("units", F.lit("")).alias("units"))


def dropped_record_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dropped record: whether its unit lives on, and the uncovered geography with the closest name.

    Names are compared within a level and state only, without case.
    """
    gone = coverage.dropped_records(spark, data_dir).groupBy("level", "gisjoin", "unit_id").agg(F.min("name").alias("name"))
    rolled = rolled_rows(spark, data_dir)
    living = rolled.where("unit_id IS NOT NULL").select("unit_id", "level", "gisjoin").distinct().groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_current"))
    free = rolled.groupBy("level", "gisjoin").agg(F.min("name").alias("_name"), F.count("unit_id").alias("_n")).where("_n = 0").select(
        "level", key_state("gisjoin").alias("_state"), F.col("gisjoin").alias("candidate"), F.lower("_name").alias("name"))
    names = gone.select("level", key_state("gisjoin").alias("_state"), F.lower("name").alias("wanted")).distinct()
    closest = closest_names(names, free, ["level", "_state"])
    return (
        gone.withColumns({"_state": key_state("gisjoin"), "wanted": F.lower("name")})
        .join(closest, ["level", "_state", "wanted"], "left").join(living, "unit_id", "left")
        .select("level", "gisjoin", "unit_id", "name", F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
                F.expr("if(n_current IS NULL, 'eliminated', 'reduced')").alias("outcome"), "candidate", "distance")
    )
