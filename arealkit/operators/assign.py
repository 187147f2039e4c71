"""Hierarchical assignment of geographic pieces to covering units.

A piece (survey atom or census block) lies in one state, county, cousub and
possibly one place.  Its units are those listing its place; if no list names
its place, those listing its cousub; if none, those listing its county.  A
geography listed for two units gives the piece to both, so output can hold
more than one row per piece; a piece nobody covers keeps one row with a null
unit, because totals must still account for it.

Plan shape: the coverage lists are turned into key sets and a single unit
lookup keyed on ``(level, state, k2, k3)``.  Pieces are flagged with three
left joins against the distinct key sets (one row per key, so no fan-out),
choose their level, and then make one left join to the lookup.  None of the
joins carries a broadcast hint: coverage lists grow with the data, so the
choice between broadcast and shuffle is left to AQE's runtime size check.
Large piece tables (blocks) are first reduced to their distinct geography
parts, assigned, and joined back, so the wide table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join key that stands for "no place" so block parts outside any place can be
# matched back with a plain equi-join; real place codes are never empty.
_NO_PLACE_KEY = ""
# Place code of the parts outside any place in the survey tables.
OUTSIDE_PLACES = "99999"


def unit_lookup(units: DataFrame) -> DataFrame:
    """``(level, STATEA, _k2, _k3, unit_id)``, one row per distinct (level, key, unit)."""
    return units.selectExpr(
        "level", "gisjoin",
        "statea AS STATEA",
        "CASE WHEN level = 'place' THEN placea ELSE countya END AS _k2",
        "CASE WHEN level = 'cousub' THEN cousuba ELSE '' END AS _k3",
        "unit_id",
    ).distinct().drop("gisjoin")


def with_single_units(units: DataFrame) -> DataFrame:
    """The same memberships, but reading a geography that is listed for several units is an error naming them.

    A piece of such a geography counts for each of the units, so that national totals count it twice.
    The test is part of the plan: it costs one aggregation and no job of its own.
    """
    listed = units.groupBy("level", "gisjoin", "statea", "countya", "cousuba", "placea").agg(
        F.min("unit_id").alias("_first"), F.max("unit_id").alias("_last"))
    message = F.format_string("%s %s is listed for the units %s and %s", "level", "gisjoin", "_first", "_last")
    unit = F.when(F.col("_first") == F.col("_last"), F.col("_first")).otherwise(F.raise_error(message))
    return listed.select("level", "gisjoin", "statea", "countya", "cousuba", "placea", unit.alias("unit_id"))


def assign_units(parts: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``unit_id`` and ``level`` to each row of ``parts``.

    ``parts`` needs ``STATEA, COUNTYA, COUSUBA, PLACEA``; ``units`` is the
    membership relation from :func:`arealkit.sources.coverage.unit_rows`.
    """
    pl_keys = units.where("level = 'place'").selectExpr(
        "statea AS STATEA", "placea AS PLACEA").distinct().selectExpr("*", "true AS _has_place")
    cs_keys = units.where("level = 'cousub'").selectExpr(
        "statea AS STATEA", "countya AS COUNTYA", "cousuba AS COUSUBA").distinct().selectExpr(
        "*", "true AS _has_cousub")
    ct_keys = units.where("level = 'county'").selectExpr(
        "statea AS STATEA", "countya AS COUNTYA").distinct().selectExpr("*", "true AS _has_county")
    # Over half of all parts lie outside any place.  They get a key of their own that matches
    # no list entry, so they spread over the tasks; a list that names the remainder of its
    # state as a place is looked up by state, of which there are few.
    outside = f"(PLACEA IS NULL OR PLACEA = '{OUTSIDE_PLACES}')"
    parts_keyed = parts.withColumn(
        "_place", F.expr(f"CASE WHEN {outside} THEN concat_ws('/', '', COUNTYA, COUSUBA) ELSE PLACEA END"))
    named_remainder = pl_keys.where(F.col("PLACEA") == OUTSIDE_PLACES).select("STATEA", F.lit(True).alias("_named"))
    pl_keys = pl_keys.withColumnRenamed("PLACEA", "_place")
    flagged = (
        parts_keyed.join(pl_keys, ["STATEA", "_place"], "left")
        .join(F.broadcast(named_remainder), "STATEA", "left")
        .withColumn("_has_place", F.expr(f"_has_place OR (_named AND PLACEA = '{OUTSIDE_PLACES}')"))
        .join(cs_keys, ["STATEA", "COUNTYA", "COUSUBA"], "left")
        .join(ct_keys, ["STATEA", "COUNTYA"], "left")
        .selectExpr(
            *[f"`{c}`" for c in parts.columns],
            "CASE WHEN _has_place THEN 'place' WHEN _has_cousub THEN 'cousub' "
            "WHEN _has_county THEN 'county' END AS level",
            "CASE WHEN _has_place THEN PLACEA ELSE COUNTYA END AS _k2",
            "CASE WHEN _has_place IS NULL AND _has_cousub THEN COUSUBA ELSE '' END AS _k3",
        )
    )
    return flagged.join(unit_lookup(units), ["level", "STATEA", "_k2", "_k3"], "left").drop("_k2", "_k3")


def assign_atoms(atoms: DataFrame, units: DataFrame) -> DataFrame:
    """Atoms (one row each) with their units; see :func:`assign_units`."""
    return assign_units(atoms, units)


def assign_blocks(blocks: DataFrame, units: DataFrame) -> DataFrame:
    """Blocks with their units, assigned on distinct geography parts.

    Blocks are by far the largest table.  Assignment depends only on the
    block's (state, county, cousub, place), so it runs on the distinct parts
    (a table the size of the survey atoms) and is joined back to the blocks
    with one equi-join.  A hot part is split by AQE's skew-join handling.
    """
    keyed = blocks.withColumn("_pk", F.coalesce(F.col("PLACEA"), F.lit(_NO_PLACE_KEY)))
    parts = keyed.select("STATEA", "COUNTYA", "COUSUBA", "PLACEA", "_pk").distinct()
    assigned = assign_units(parts, units).drop("PLACEA")
    return keyed.join(assigned, ["STATEA", "COUNTYA", "COUSUBA", "_pk"], "left").drop("_pk")
