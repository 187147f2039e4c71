"""Validation reports over the coverage lists.

The lists are maintained by hand, so the yearly run checks them before any
estimate is built: malformed keys, codes that disagree with their key,
geographies claimed by two units (their population would count twice) and
units spelled differently in different places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealkit.functions.codes import (COUNTY_WIDTH, COUSUB_WIDTH, PLACE_WIDTH, STATE_WIDTH,
                                      key_is_wellformed, zero_pad)

# Text written in place of a null unit name in name listings.
NULL_NAME = "NA"


def _differs(own: F.Column, width: int, from_key: F.Column) -> F.Column:
    return ~zero_pad(own, width).eqNullSafe(from_key)


def clean_long(cov: DataFrame) -> DataFrame:
    """Distinct (level, key, unit, unit name) rows with key codes and a mismatch flag."""
    lv = F.col("level")
    mismatch = (
        ~key_is_wellformed(F.col("gisjoin"), "county") & (lv == "county")
        | ~key_is_wellformed(F.col("gisjoin"), "cousub") & (lv == "cousub")
        | ~key_is_wellformed(F.col("gisjoin"), "place") & (lv == "place")
        | _differs(F.col("own_statea"), STATE_WIDTH, F.col("statea"))
        | ((lv != "place") & _differs(F.col("own_countya"), COUNTY_WIDTH, F.col("countya")))
        | ((lv == "cousub") & _differs(F.col("own_cousuba"), COUSUB_WIDTH, F.col("cousuba")))
        | ((lv == "place") & _differs(F.col("own_placea"), PLACE_WIDTH, F.col("placea")))
    )
    return (
        cov.withColumn("_mismatch", mismatch)
        .groupBy("level", "gisjoin", "unit_id", "unit_name")
        .agg(
            F.first("statea").alias("statea"),
            F.first("countya").alias("countya"),
            F.first("cousuba").alias("cousuba"),
            F.first("placea").alias("placea"),
            F.min("name").alias("name"),
            F.max("_mismatch").alias("code_mismatch"),
        )
        .select("level", "gisjoin", "statea", "countya", "cousuba", "placea", "name",
                "unit_id", "unit_name", "code_mismatch")
    )


def malformed_keys(cov: DataFrame) -> DataFrame:
    """Rows whose GISJOIN key is not ``G`` plus the level's digit count (quarantine)."""
    lv = F.col("level")
    ok = (
        (lv == "county") & key_is_wellformed(F.col("gisjoin"), "county")
        | (lv == "cousub") & key_is_wellformed(F.col("gisjoin"), "cousub")
        | (lv == "place") & key_is_wellformed(F.col("gisjoin"), "place")
    )
    return cov.where(~ok)


def repeated_rows(cov: DataFrame) -> DataFrame:
    """Exact repeated rows, with how often each appears."""
    return (
        cov.groupBy(*cov.columns).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_coverage(cov: DataFrame) -> DataFrame:
    """Geographies listed for two or more distinct units at one level."""
    pairs = cov.where(F.col("unit_id").isNotNull()).select("level", "gisjoin", "unit_id").distinct()
    return (
        pairs.groupBy("level", "gisjoin")
        .agg(F.count(F.lit(1)).alias("n_units"), F.array_sort(F.collect_list("unit_id")).alias("_u"))
        .where(F.col("n_units") >= 2)
        .select("level", "gisjoin", F.col("n_units").cast("bigint").alias("n_units"),
                F.array_join("_u", ",").alias("units"))
    )


def unit_name_conflicts(cov: DataFrame) -> DataFrame:
    """Units whose name is not written the same way everywhere."""
    names = cov.where(F.col("unit_id").isNotNull()).select("unit_id", "unit_name").distinct()
    return (
        names.groupBy("unit_id")
        .agg(F.count(F.lit(1)).alias("n_names"),
             F.array_sort(F.collect_list(F.coalesce(F.col("unit_name"), F.lit(NULL_NAME)))).alias("_n"))
        .where(F.col("n_names") >= 2)
        .select("unit_id", F.col("n_names").cast("bigint").alias("n_names"),
                F.array_join("_n", " | ").alias("names"))
    )


def unit_geography_long(cov: DataFrame) -> DataFrame:
    """Every (unit, level, key) listed, with how many spellings the unit has there."""
    rows = cov.where(F.col("unit_id").isNotNull()).select(
        "unit_id", "level", "gisjoin", "statea", "unit_name").distinct()
    return (
        rows.groupBy("unit_id", "level", "gisjoin")
        .agg(F.first("statea").alias("statea"), F.count(F.lit(1)).alias("n_names"))
        .select("unit_id", "level", "gisjoin", "statea", F.col("n_names").cast("bigint").alias("n_names"))
    )


def units_per_level(geo_long: DataFrame) -> DataFrame:
    """Distinct covering units per state and level.

    Distinct counts are computed as a distinct projection followed by a
    count, so each stage is a plain partial aggregation.
    """
    pairs = geo_long.select("statea", "level", "unit_id").distinct()
    per_level = pairs.groupBy("statea").agg(
        *[F.sum((F.col("level") == lv).cast("long")).alias(f"{lv}_units") for lv in ("county", "cousub", "place")])
    all_units = (
        pairs.select("statea", "unit_id").distinct()
        .groupBy("statea").agg(F.count(F.lit(1)).alias("all_units"))
    )
    return per_level.join(all_units, "statea").select(
        "statea",
        *[F.col(c).cast("bigint").alias(c) for c in ("county_units", "cousub_units", "place_units", "all_units")])
