"""How far the down-weighting method can be trusted: a test on places, whose true counts are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.functions.codes import NO_PLACE
from arealkit.operators import families as fam, seeds, totals
from arealkit.plans.atoms import load_atoms
from arealkit.plans.sql_common import strict_sum as _ss
from arealkit.sources.survey import STANDARD, Vintage, read_survey


def place_errors(atoms: DataFrame, cousub_est: DataFrame, place_est: DataFrame) -> DataFrame:
    """Every place and family with its published counts and their down-weighted estimates, as arrays in bin order.

    ``STUSAB, GISJOIN, family, published, estimate``; the estimate is null for a place without atoms.
    """
    place = F.concat_ws("/", "STATEA", "PLACEA")
    # Each place stands in for a unit that consists of its atoms.
    as_unit = totals.share_weights(atoms.where(F.col("STATEA").isNotNull())).where(F.col("PLACEA") != NO_PLACE).withColumns(
        {"unit_id": place, "STUSAB": F.lit("")})
    estimates = seeds.family_rows(seeds.atom_seed(as_unit, cousub_est), fam.FAMILIES).select(
        F.col("unit_id").alias("_place"), "family", F.col("seed").alias("estimate"))
    counts = F.array(*[F.struct(F.lit(f.name).alias("family"), F.array(*[F.col(b).cast("double") for b in f.bins]).alias("published"))
                       for f in fam.FAMILIES])
    published = place_est.select("STUSAB", "GISJOIN", place.alias("_place"), F.inline(counts))
    return published.join(estimates, ["_place", "family"], "left").drop("_place")


def error_summary(errors: DataFrame) -> DataFrame:
    """Per state and family: places compared and skipped, published counts and the sum of absolute errors.

    A place is skipped if it has no atoms or any of its counts or estimates is null.
    """
    def total(values: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_whole"), F.aggregate(F.expr(values), F.lit(0.0), lambda a, b: a + b))), F.lit(0.0))

    whole = F.expr("estimate IS NOT NULL AND NOT exists(estimate, x -> x IS NULL) AND NOT exists(published, x -> x IS NULL)")
    sums = errors.withColumn("_whole", whole).groupBy("STUSAB", "family").agg(
        F.count_if("_whole").alias("n_places"), F.count_if(~F.col("_whole")).alias("n_skipped"),
        total("published").cast("bigint").alias("published"),
        total("zip_with(estimate, published, (e, p) -> abs(e - p))").alias("abs_error"))
    return sums.withColumn("rel_error", F.expr("abs_error / nullif(published, 0)"))


def downweighting_accuracy(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Error of the down-weighting method per state and family, measured on places."""
    return error_summary(place_errors(load_atoms(spark, data_dir, vintage), read_survey(spark, data_dir, "cousub_est", vintage),
                                      read_survey(spark, data_dir, "place_est", vintage)))


# Reference SQL restating the rules, used by the tests.
_BINS = [(f, b) for f in fam.FAMILIES for b in f.bins]
_NAMES = ", ".join(b for _, b in _BINS)
_FAMILY = "CASE " + " ".join(f"WHEN bin IN ({', '.join(repr(b) for b in f.bins)}) THEN '{f.name}'" for f in fam.FAMILIES) + " END"

DOWNWEIGHTING_ACCURACY_SQL = (
    f"WITH cst AS (SELECT STATEA, COUNTYA, COUSUBA, {_ss('totpop')} AS t, {_ss('hh')} AS h FROM geo_atoms GROUP BY ALL), "
    "sh AS (SELECT a.*, CASE WHEN t = 0 AND a.totpop IS NOT NULL THEN 0.0 ELSE a.totpop / t END AS perc_totpop, "
    "CASE WHEN h = 0 AND a.hh IS NOT NULL THEN 0.0 ELSE a.hh / h END AS perc_hh "
    "FROM geo_atoms a JOIN cst USING (STATEA, COUNTYA, COUSUBA)), "
    "est AS (SELECT a.STATEA, a.PLACEA, " + ", ".join(f"{_ss(f'a.{f.weight} * e.{b}')} AS {b}" for f, b in _BINS)
    + " FROM sh a LEFT JOIN cousub_est e USING (STATEA, COUNTYA, COUSUBA) WHERE a.PLACEA <> '99999' GROUP BY ALL), "
    f"e AS (SELECT STATEA, PLACEA, bin, value FROM est UNPIVOT INCLUDE NULLS (value FOR bin IN ({_NAMES}))), "
    "p AS (SELECT id, STUSAB, STATEA, PLACEA, bin, value FROM (SELECT row_number() OVER () AS id, * FROM place_est) "
    f"UNPIVOT INCLUDE NULLS (value FOR bin IN ({_NAMES}))), "
    f"per AS (SELECT p.STUSAB, {_FAMILY} AS family, id, count(*) = count(p.value + e.value) AS whole, sum(p.value) AS published, "
    "sum(abs(e.value - p.value)) AS abs_error FROM p LEFT JOIN e USING (STATEA, PLACEA, bin) GROUP BY ALL) "
    "SELECT STUSAB, family, count(*) FILTER (WHERE whole) AS n_places, count(*) FILTER (WHERE NOT whole) AS n_skipped, "
    "CAST(coalesce(sum(published) FILTER (WHERE whole), 0) AS BIGINT) AS published, "
    "coalesce(sum(abs_error) FILTER (WHERE whole), 0.0) AS abs_error, "
    "coalesce(sum(abs_error) FILTER (WHERE whole), 0.0) / nullif(coalesce(sum(published) FILTER (WHERE whole), 0), 0) AS rel_error "
    "FROM per GROUP BY ALL"
)
