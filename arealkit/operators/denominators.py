"""Denominator files: every unit with the geographies it covers.

Two shapes are produced from the three coverage lists:

* concatenated — one text column per level listing the names;
* wide — the names and codes spread over numbered columns.

Both are one grouping over the union of the three lists (a level tag picks
the column), rather than three aggregates stitched together with null-safe
full joins: one shuffle, and the null unit name is an ordinary group key.
A unit is ``(STATEA, unit_id, unit_name)``, so a unit spelled two ways
yields two rows, which is what the list maintainers need to see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealkit.functions.codes import key_county, key_cousub, key_place, key_state
from arealkit.sources.coverage import KEY_COLUMN, LEVELS, NAME_COLUMN

UNIT_KEY = ["STATEA", "unit_id", "unit_name"]
# Output column stems of each level: (name column, code column, concat column).
LEVEL_COLUMNS = {
    "county": ("NAME_CTY", "COUNTYA", "COUNTIES"),
    "cousub": ("NAME_CS", "COUSUB", "COUSUBS"),
    "place": ("NAME_PL", "PLACE", "PLACES"),
}
_CODE_FROM_KEY = {"county": key_county, "cousub": key_cousub, "place": key_place}


def unit_geographies(covers: dict[str, DataFrame]) -> DataFrame:
    """Distinct covered rows of all lists as (level, unit, key, name, code)."""
    parts = []
    for lv in LEVELS:
        c = covers[lv].where(F.col("unit_id").isNotNull()).distinct()
        key = F.col(KEY_COLUMN[lv])
        parts.append(c.select(
            F.lit(lv).alias("level"),
            key_state(key).alias("STATEA"), "unit_id", "unit_name",
            key.alias("gisjoin"), F.col(NAME_COLUMN[lv]).alias("name"),
            _CODE_FROM_KEY[lv](key).alias("code"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _ordered(level: str) -> F.Column:
    """Sorted (key, name, code) structs of one level within a unit group."""
    return F.array_sort(F.collect_list(F.when(
        F.col("level") == level,
        F.struct(F.col("gisjoin").alias("k"), F.coalesce(F.col("name"), F.lit("NA")).alias("n"),
                 F.col("code").alias("c")),
    )))


def concat_denominator(covers: dict[str, DataFrame]) -> DataFrame:
    """One row per unit with comma-separated names of its counties, cousubs, places."""
    g = unit_geographies(covers).groupBy(*UNIT_KEY).agg(
        *[_ordered(lv).alias(f"_{lv}") for lv in LEVELS])
    return g.select(
        *UNIT_KEY,
        *[F.array_join(F.transform(F.col(f"_{lv}"), lambda s: s["n"]), ", ").alias(LEVEL_COLUMNS[lv][2])
          for lv in LEVELS],
    )


def wide_denominator(covers: dict[str, DataFrame], widths: dict[str, int]) -> DataFrame:
    """One row per unit, names and codes spread over ``<NAME>_i`` / ``<CODE>_i`` columns.

    ``widths`` gives the number of numbered columns per level (the largest
    number of geographies any unit has there, see :func:`level_widths`).
    Missing cells are written as empty text.
    """
    g = unit_geographies(covers).groupBy(*UNIT_KEY).agg(
        *[_ordered(lv).alias(f"_{lv}") for lv in LEVELS])
    cols = []
    for lv in LEVELS:
        name_stem, code_stem, _ = LEVEL_COLUMNS[lv]
        arr = F.col(f"_{lv}")
        k = widths.get(lv, 0)
        cols += [F.coalesce(F.get(arr, i)["n"], F.lit("")).alias(f"{name_stem}_{i + 1}") for i in range(k)]
        cols += [F.coalesce(F.get(arr, i)["c"], F.lit("")).alias(f"{code_stem}_{i + 1}") for i in range(k)]
    return g.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in UNIT_KEY], *cols)


def level_widths(covers: dict[str, DataFrame]) -> dict[str, int]:
    """Largest number of geographies of one unit, per level (one small aggregate)."""
    counts = (
        unit_geographies(covers).groupBy("level", *UNIT_KEY).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("level").agg(F.max("n").alias("k"))
    )
    found = {r["level"]: int(r["k"]) for r in counts.collect()}
    return {lv: found.get(lv, 0) for lv in LEVELS}
