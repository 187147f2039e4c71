"""How units share territory: who keeps what another one lists, and what an edit of the lists moves.

Assignment depends only on an atom's state, county, cousub and place.  These jobs therefore
compare units on the distinct parts and join the atoms once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.functions.nulls import safe_ratio, strict_sum, strict_sum_if
from arealkit.operators import assign
from arealkit.plans.atoms import load_atoms, load_units
from arealkit.plans.sql_common import CLEAN_COVERS, UNITS, assignment, strict_sum as _ss
from arealkit.session import stage

CODES = ["STATEA", "COUNTYA", "COUSUBA", "PLACEA"]
# Codes that a list of each level names, as (list column, atom column).
LISTED_BY = {
    "place": (("statea", "STATEA"), ("placea", "PLACEA")),
    "cousub": (("statea", "STATEA"), ("countya", "COUNTYA"), ("cousuba", "COUSUBA")),
    "county": (("statea", "STATEA"), ("countya", "COUNTYA")),
}


def with_part(df: DataFrame) -> DataFrame:
    """Add the key ``part`` of the row's codes, in which missing codes are equal."""
    return df.withColumn("part", F.concat_ws("/", *[F.coalesce(c, F.lit("")) for c in CODES]))


def listed_parts(parts: DataFrame, units: DataFrame) -> DataFrame:
    """``(part, unit_id)`` for every unit that lists a part at any level, whoever receives it."""
    def at(level: str) -> DataFrame:
        codes = LISTED_BY[level]
        listed = units.where(F.col("level") == level).select(*[F.col(c).alias(atom) for c, atom in codes], "unit_id").distinct()
        keys = [atom for _, atom in codes]
        if level != "place":
            return parts.join(listed, keys)
        # Most parts lie outside any place, under one code.  The few lists that name this remainder are
        # looked up by state.
        outside = F.col("PLACEA") == assign.OUTSIDE_PLACES
        remainder = parts.where(outside).join(F.broadcast(listed.where(outside)), keys)
        return parts.where(~outside).join(listed.where(~outside), keys).unionByName(remainder)

    return reduce(DataFrame.unionByName, [at(level).select("part", "unit_id") for level in LISTED_BY]).distinct()


def received_parts(parts: DataFrame, units: DataFrame) -> DataFrame:
    """``(part, unit_id)`` for every unit that receives a part."""
    return assign.assign_units(parts, units).where("unit_id IS NOT NULL").select("part", "unit_id").distinct()


def overlap(atoms: DataFrame, units: DataFrame) -> DataFrame:
    """Territory that ``unit_id`` lists and ``kept_by`` receives instead: atoms, population and share.

    ``share`` is the part of the population of all that the unit lists.
    """
    atoms = with_part(atoms).select("STUSAB", "part", *CODES, "totpop")
    parts = atoms.select("part", *CODES).distinct()
    listed, received = stage(listed_parts(parts, units), "listed-parts"), stage(received_parts(parts, units), "received-parts")
    lost = listed.join(received, ["part", "unit_id"], "left_anti").join(received.withColumnRenamed("unit_id", "kept_by"), "part")
    people = atoms.select("STUSAB", "part", "totpop")
    whole = people.join(listed, "part").groupBy("STUSAB", "unit_id").agg(strict_sum("totpop").alias("_listed"))
    return people.join(lost, "part").groupBy("STUSAB", "unit_id", "kept_by").agg(
        F.count(F.lit(1)).alias("n_atoms"), strict_sum("totpop").alias("totpop")).join(whole, ["STUSAB", "unit_id"]).select(
        "STUSAB", "unit_id", "kept_by", "n_atoms", "totpop", safe_ratio("totpop", "_listed").alias("share"))


def coverage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that lose listed territory to others, because places go before cousubs and counties."""
    return overlap(load_atoms(spark, data_dir), load_units(spark, data_dir))


def edit_review(atoms: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Population that each unit gained and lost between two states of the coverage lists.

    ``before`` and ``after`` are memberships as of :func:`arealkit.sources.coverage.unit_rows`.
    """
    atoms = with_part(atoms).select("STUSAB", "part", *CODES, "totpop")
    parts = stage(atoms.select("part", *CODES).distinct(), "parts")
    sides = [received_parts(parts, units).withColumn(name, F.lit(True)) for name, units in (("had", before), ("has", after))]
    both = sides[0].join(sides[1], ["part", "unit_id"], "full").na.fill(False, ["had", "has"])
    moved = atoms.select("STUSAB", "part", "totpop").join(both, "part").groupBy("unit_id", "STUSAB").agg(
        *[strict_sum_if(F.expr(when), "totpop").alias(name) for name, when in (
            ("pop_before", "had"), ("pop_after", "has"), ("pop_lost", "had AND NOT has"), ("pop_gained", "has AND NOT had"))],
        *[F.bool_or(F.expr(when)).alias(name) for name, when in (("_had", "had"), ("_has", "has"), ("_moved", "had <> has"))])
    outcome = F.expr("CASE WHEN NOT _had THEN 'new' WHEN NOT _has THEN 'gone' WHEN _moved THEN 'changed' ELSE 'same' END")
    return moved.select("unit_id", "STUSAB", outcome.alias("outcome"), "pop_before", "pop_after", "pop_lost", "pop_gained")


# Reference SQL restating the rules, used by the tests.
COVERAGE_OVERLAP_SQL = (
    f"WITH {CLEAN_COVERS}, {UNITS}, a AS (SELECT *, row_number() OVER () AS id FROM geo_atoms), {assignment('a', 'id', 'asg')}, "
    "listed AS (SELECT DISTINCT k AS id, unit_id FROM asg_cand), "
    "got AS (SELECT DISTINCT id, unit_id FROM asg WHERE unit_id IS NOT NULL), "
    f"whole AS (SELECT a.STUSAB, l.unit_id, {_ss('a.totpop')} AS pop FROM a JOIN listed l USING (id) GROUP BY ALL), "
    f"lost AS (SELECT a.STUSAB, l.unit_id, g.unit_id AS kept_by, count(*) AS n_atoms, {_ss('a.totpop')} AS totpop "
    "FROM a JOIN listed l USING (id) JOIN got g USING (id) "
    "WHERE NOT EXISTS (SELECT 1 FROM got o WHERE o.id = l.id AND o.unit_id = l.unit_id) GROUP BY ALL) "
    "SELECT STUSAB, unit_id, kept_by, n_atoms, totpop, "
    "CASE WHEN totpop IS NULL OR pop IS NULL THEN NULL WHEN pop = 0 THEN 0.0 ELSE totpop / pop END AS share "
    "FROM lost JOIN whole USING (STUSAB, unit_id)"
)
