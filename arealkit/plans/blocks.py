"""Jobs over the decennial census blocks, the largest table.

Blocks are assigned to units on their distinct geography parts (see
:func:`arealkit.operators.assign.assign_blocks`).  The block-to-crosswalk
match is the one join of two large tables; it is a plain equi-join on the
block GEOCODE, shuffled once on both sides, with AQE splitting skewed
partitions.  Reports that only need counts aggregate blocks down to
(geography part, urban/rural) first, so the assignment joins run on a table
the size of the survey atoms rather than on every block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.functions.codes import block_geocode
from arealkit.functions.nulls import nan_ratio, safe_ratio, strict_sum
from arealkit.operators import assign
from arealkit.plans.atoms import assigned_atoms, load_units
from arealkit.operators.totals import unit_totals
from arealkit.plans.sql_common import ATOM_TOTALS, CLEAN_COVERS, UNITS, assignment, strict_sum as _ss
from arealkit.sources.survey import STANDARD, Vintage, read_survey
from arealkit.sources.tables import read_table

PART = ["STUSAB", "STATEA", "COUNTYA", "COUSUBA", "PLACEA"]


def load_blocks(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    return read_survey(spark, data_dir, "census_blocks", vintage).select("GEOCODE", *PART, "U7B001")


def crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk rows keyed by block GEOCODE; repeated copies of a row count once."""
    xw = read_table(spark, data_dir, "ur_xwalk")
    return (
        xw.select(block_geocode("county", "tract", "block").alias("GEOCODE"), "ur", "pop20")
        .dropDuplicates(["GEOCODE"])
    )


def blocks_with_ur(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Blocks with their crosswalk urban/rural flag (null when unmatched)."""
    xw = crosswalk(spark, data_dir).select("GEOCODE", "ur", F.lit(True).alias("_in_xwalk"))
    return load_blocks(spark, data_dir, vintage).join(xw, "GEOCODE", "left")


def block_unit_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block's covering unit(s), by place over cousub over county."""
    b = load_blocks(spark, data_dir)
    return assign.assign_blocks(b, load_units(spark, data_dir)).select("GEOCODE", "STUSAB", "unit_id", "level")


def _part_rollup(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Blocks aggregated to (part, urban/rural flag): counts and strict population sums."""
    b = blocks_with_ur(spark, data_dir, vintage)
    return b.groupBy(*PART, "ur", "_in_xwalk").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum((F.col("U7B001") > 0).cast("long")).alias("n_populated"),
        F.count("U7B001").alias("_n_nonnull"),
        F.sum("U7B001").alias("_pop"),
    )


def _assigned_rollup(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    # A null PLACEA (block outside any place) matches no place list entry.
    return assign.assign_units(_part_rollup(spark, data_dir, vintage), load_units(spark, data_dir, vintage))


def _strict(n_col: str, nn_col: str, sum_col: str) -> F.Column:
    return F.when(F.sum(n_col) == F.sum(nn_col), F.sum(sum_col))


def urban_rural_profile(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Each covered unit's decennial population split into urban and rural."""
    a = _assigned_rollup(spark, data_dir, vintage).where(F.col("unit_id").isNotNull())
    def side(flag: str) -> F.Column:
        is_side = F.col("ur") == flag
        n = F.sum(F.when(is_side, F.col("n_blocks")).otherwise(0))
        nn = F.sum(F.when(is_side, F.col("_n_nonnull")).otherwise(0))
        s = F.sum(F.when(is_side, F.col("_pop")).otherwise(0))
        return F.when(n == nn, s)
    g = a.groupBy("unit_id", "STUSAB").agg(side("U").alias("urban20"), side("R").alias("rural20"))
    return g.select(
        "unit_id",
        F.col("urban20").cast("bigint").alias("urban20"),
        F.col("rural20").cast("bigint").alias("rural20"),
        (F.col("urban20") + F.col("rural20")).cast("bigint").alias("pop20"),
        nan_ratio(F.col("urban20"), F.col("urban20") + F.col("rural20")).alias("prop_urban20"),
        "STUSAB",
    )


def unit_block_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and level: blocks, populated blocks, population, blocks missing from the crosswalk."""
    a = _assigned_rollup(spark, data_dir).where(F.col("unit_id").isNotNull())
    g = a.groupBy("unit_id", "level").agg(
        F.sum("n_blocks").alias("n_blocks"),
        F.sum("n_populated").alias("n_populated"),
        _strict("n_blocks", "_n_nonnull", "_pop").alias("pop"),
        F.sum(F.when(F.col("_in_xwalk").isNull(), F.col("n_blocks")).otherwise(0)).alias("n_no_xwalk"),
    )
    return g.select("unit_id", "level", *[F.col(c).cast("bigint").alias(c)
                                          for c in ("n_blocks", "n_populated", "pop", "n_no_xwalk")])


def unmatched_blocks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks without a crosswalk row and crosswalk rows without a block, with population."""
    blocks = load_blocks(spark, data_dir).select("GEOCODE", "STUSAB", "U7B001", F.lit(True).alias("_is_block"))
    # Every crosswalk row counts on its side, repeated copies included.
    listed = (
        read_table(spark, data_dir, "ur_xwalk")
        .groupBy(block_geocode("county", "tract", "block").alias("_listed"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count("pop20").alias("_n_nonnull"), F.sum("pop20").alias("_pop"),
             F.lit(True).alias("_is_listed"))
    )
    alone = blocks.join(listed, F.col("GEOCODE") == F.col("_listed"), "full").where(
        "_is_block is null or _is_listed is null")
    return (
        alone.groupBy("STUSAB", F.expr("if(_is_block, 'block_only', 'xwalk_only')").alias("side"))
        .agg(F.sum(F.coalesce("_n", F.lit(1))).alias("n"),
             F.sum(F.coalesce("_n_nonnull", F.col("U7B001").isNotNull().cast("long"))).alias("_nn"),
             F.sum(F.coalesce("_pop", "U7B001")).alias("_sum"))
        .select("STUSAB", "side", F.col("n").cast("bigint").alias("n"),
                F.when(F.col("n") == F.col("_nn"), F.col("_sum")).cast("bigint").alias("pop"))
    )


def population_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's survey population next to its decennial population from blocks."""
    acs = unit_totals(assigned_atoms(spark, data_dir)).select("unit_id", "STUSAB", F.col("totpop").alias("acs_pop"))
    parts = load_blocks(spark, data_dir).groupBy(*PART).agg(
        F.count(F.lit(1)).alias("n_blocks"), F.count("U7B001").alias("_n_nonnull"), F.sum("U7B001").alias("_pop"))
    blk = (
        assign.assign_units(parts, load_units(spark, data_dir)).where(F.col("unit_id").isNotNull())
        .groupBy("unit_id", "STUSAB")
        .agg(_strict("n_blocks", "_n_nonnull", "_pop").alias("census_pop"))
    )
    j = acs.join(blk, ["unit_id", "STUSAB"], "full")
    return j.select(
        "unit_id", "STUSAB",
        F.col("acs_pop").cast("bigint").alias("acs_pop"),
        F.col("census_pop").cast("bigint").alias("census_pop"),
        F.when(F.col("census_pop") == 0, F.lit(None).cast("double"))
        .otherwise(safe_ratio("acs_pop", "census_pop")).alias("ratio"),
    )


def unit_allocation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every county's and tract's population that belongs to each unit.

    Statistics published by county or tract are carried over to units with these
    factors.  Blocks are summed per tract and geography part before anything is joined;
    population without a unit has a row of its own with a null unit.
    """
    part = ["STATEA", "COUNTYA", "COUSUBA", "PLACEA", "TRACTA"]
    parts = read_table(spark, data_dir, "census_blocks").groupBy(*part).agg(
        F.count(F.lit(1)).alias("n_blocks"), F.count("U7B001").alias("_n_nonnull"), F.sum("U7B001").alias("_pop"))

    def summed(rows: DataFrame, *by: str) -> DataFrame:
        areas = rows.selectExpr("*", "stack(2, 'county', STATEA || COUNTYA, 'tract', STATEA || COUNTYA || TRACTA) AS (geo_level, geocode)")
        return areas.groupBy("geo_level", "geocode", *by).agg(_strict("n_blocks", "_n_nonnull", "_pop").cast("bigint").alias("pop"))

    of_units = summed(assign.assign_units(parts, load_units(spark, data_dir)), "unit_id")
    whole = summed(parts).withColumnRenamed("pop", "_all")
    return of_units.join(whole, ["geo_level", "geocode"]).select(
        "geo_level", "geocode", "unit_id", "pop", safe_ratio("pop", "_all").alias("afact"))


# Reference SQL restating each job's rules, used by the tests.
_XW = ("xw AS (SELECT county || replace(tract, '.', '') || block AS g, any_value(ur) AS ur "
       "FROM ur_xwalk GROUP BY 1)")
_BLOCK_ASG = f"WITH {CLEAN_COVERS}, {UNITS}, {assignment('census_blocks', 'GEOCODE', 'basg')}"

BLOCK_UNIT_ASSIGNMENT_SQL = _BLOCK_ASG + " SELECT GEOCODE, STUSAB, unit_id, level FROM basg"


def _side_sql(flag: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE ur = '{flag}') = count(U7B001) FILTER (WHERE ur = '{flag}') "
            f"THEN coalesce(sum(U7B001) FILTER (WHERE ur = '{flag}'), 0) END")


URBAN_RURAL_PROFILE_SQL = (
    _BLOCK_ASG + f", {_XW}, g AS (SELECT unit_id, STUSAB, {_side_sql('U')} AS urban20, "
    f"{_side_sql('R')} AS rural20 FROM basg LEFT JOIN xw ON xw.g = basg.GEOCODE "
    "WHERE unit_id IS NOT NULL GROUP BY unit_id, STUSAB) "
    "SELECT unit_id, urban20, rural20, urban20 + rural20 AS pop20, "
    "CASE WHEN urban20 IS NULL OR rural20 IS NULL THEN NULL WHEN urban20 + rural20 = 0 THEN 'NaN'::DOUBLE "
    "ELSE urban20 / (urban20 + rural20) END AS prop_urban20, STUSAB FROM g"
)

UNIT_BLOCK_DENSITY_SQL = (
    _BLOCK_ASG + f", {_XW} SELECT unit_id, level, count(*) AS n_blocks, "
    "count(*) FILTER (WHERE U7B001 > 0) AS n_populated, "
    f"{_ss('U7B001')} AS pop, count(*) FILTER (WHERE xw.g IS NULL) AS n_no_xwalk "
    "FROM basg LEFT JOIN xw ON xw.g = basg.GEOCODE WHERE unit_id IS NOT NULL GROUP BY unit_id, level"
)

UNMATCHED_BLOCKS_REPORT_SQL = (
    "WITH xk AS (SELECT county || replace(tract, '.', '') || block AS g, pop20 FROM ur_xwalk) "
    f"SELECT STUSAB, 'block_only' AS side, count(*) AS n, {_ss('U7B001')} AS pop FROM census_blocks b "
    "WHERE NOT EXISTS (SELECT 1 FROM xk WHERE xk.g = b.GEOCODE) GROUP BY STUSAB "
    "UNION ALL SELECT * FROM (SELECT CAST(NULL AS VARCHAR) AS STUSAB, 'xwalk_only' AS side, count(*) AS n, "
    f"{_ss('CAST(pop20 AS BIGINT)')} AS pop FROM xk "
    "WHERE NOT EXISTS (SELECT 1 FROM census_blocks b WHERE b.GEOCODE = xk.g)) WHERE n > 0"
)

POPULATION_COMPARE_SQL = (
    ATOM_TOTALS + f", {assignment('census_blocks', 'GEOCODE', 'basg')}, "
    f"cp AS (SELECT unit_id, STUSAB, {_ss('U7B001')} AS census_pop FROM basg WHERE unit_id IS NOT NULL "
    "GROUP BY unit_id, STUSAB), "
    "ap AS (SELECT unit_id, STUSAB, totpop AS acs_pop FROM totals_all WHERE unit_id IS NOT NULL) "
    "SELECT coalesce(ap.unit_id, cp.unit_id) AS unit_id, coalesce(ap.STUSAB, cp.STUSAB) AS STUSAB, "
    "ap.acs_pop, cp.census_pop, CASE WHEN ap.acs_pop IS NULL OR cp.census_pop IS NULL OR cp.census_pop = 0 "
    "THEN NULL ELSE ap.acs_pop / cp.census_pop END AS ratio "
    "FROM ap FULL JOIN cp ON ap.unit_id = cp.unit_id AND ap.STUSAB = cp.STUSAB"
)
