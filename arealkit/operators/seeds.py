"""Seed estimates and margins for calibration.

Seed: survey bins are published per cousub and per place.  A unit made of
cousub parts gets, for every bin, the sum over its atoms of
``share x cousub bin``.  A unit that lists places is instead given the direct
place counts summed over its listed places (its other parts are dropped, as
the place figures are the better estimate for such units).

Plan shape:

* shares are first summed per (unit, cousub): ``sum_a share_a x bin_c`` equals
  ``bin_c x sum_a share_a`` within one cousub, so the atoms are reduced to one
  row per unit and cousub before any bin is touched (strict sums keep the
  null behaviour: a null share or bin still nulls the total);
* each (unit, cousub) row is joined to its cousub's bins and exploded into
  one cell per bin, then summed per (state, unit, bin) with a small strict
  aggregate that Spark combines on the map side.

Margins: column controls are state sums of each bin over all cousub rows
(the sentinel cousubs included); row controls are unit totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealkit.functions.nulls import strict_sum
from arealkit.operators.families import FAMILIES, Family

COUSUB_KEY = ["STATEA", "COUNTYA", "COUSUBA"]
CELL = ["family", "bin", "pos"]

# Share weights used by the families, summed per (unit, cousub).
WEIGHTS = tuple(sorted({f.weight for f in FAMILIES}))


def _bins(families) -> list[str]:
    return [b for f in families for b in f.bins]


def _cells(value_sql, families) -> str:
    """SQL generator exploding one row into ``(family, bin, pos, v)`` cells, one per bin.

    Written as one ``stack`` expression string: it is parsed once on the JVM
    side instead of being assembled from hundreds of small column objects.
    """
    parts = []
    for f in families:
        for i, b in enumerate(f.bins):
            parts += [f"'{f.name}'", f"'{b}'", str(i), f"CAST({value_sql(f, b)} AS DOUBLE)"]
    return f"stack({len(parts) // 4}, {', '.join(parts)}) AS (family, bin, pos, v)"


def state_lookup(*tables: DataFrame) -> DataFrame:
    """Distinct ``(STATEA, STUSAB)`` pairs of the given tables.

    Its size is bounded by the number of two-digit state codes, so it may be
    broadcast safely whatever the data volume.
    """
    pairs = None
    for t in tables:
        p = t.select("STATEA", "STUSAB")
        pairs = p if pairs is None else pairs.unionByName(p)
    return pairs.where(F.col("STATEA").isNotNull() & F.col("STUSAB").isNotNull()).distinct()


def atom_seed(assigned_shares: DataFrame, cousub_est: DataFrame, families=FAMILIES) -> DataFrame:
    """Down-weighted cousub bins per ``(STUSAB, unit_id, family, bin, pos)``.

    ``assigned_shares`` holds one row per atom and unit with the share
    weights.  A missing cousub row or a null share or bin makes the sum null.
    """
    pairs = assigned_shares.groupBy("STUSAB", "unit_id", *COUSUB_KEY).agg(
        *[strict_sum(w).alias(w) for w in WEIGHTS])
    est = cousub_est.select(*COUSUB_KEY, *_bins(families))
    joined = pairs.join(est, COUSUB_KEY, "left")
    cells = joined.selectExpr("STUSAB", "unit_id", _cells(lambda f, b: f"`{f.weight}` * `{b}`", families))
    return cells.groupBy("STUSAB", "unit_id", "family", "bin", "pos").agg(strict_sum("v").alias("value"))


def place_seed(place_units: DataFrame, place_est: DataFrame, states: DataFrame, families=FAMILIES) -> DataFrame:
    """Direct place bins summed per place-list unit and bin.

    ``place_units`` is ``(statea, placea, unit_id)``, one row per listed place
    and unit.  A listed place without a place row gives null bins, so the
    unit's sum is null rather than silently short.
    """
    est = place_est.select(F.col("STATEA").alias("statea"), F.col("PLACEA").alias("placea"), *_bins(families))
    st = F.broadcast(states.select(F.col("STATEA").alias("statea"), "STUSAB"))
    joined = place_units.join(st, "statea", "left").join(est, ["statea", "placea"], "left")
    cells = joined.selectExpr("STUSAB", "unit_id", _cells(lambda f, b: f"`{b}`", families))
    return cells.groupBy("STUSAB", "unit_id", "family", "bin", "pos").agg(strict_sum("v").alias("value"))


def seed_cells(atom_seeds: DataFrame, place_seeds: DataFrame) -> DataFrame:
    """Atom-based seeds with place-list units replaced by their direct place sums.

    The anti join keeps the null unit (the uncovered remainder): a null key
    never matches.
    """
    place_units = place_seeds.select("STUSAB", "unit_id").distinct()
    kept = atom_seeds.join(place_units, ["STUSAB", "unit_id"], "left_anti")
    return kept.unionByName(place_seeds)


def column_control_cells(cousub_est: DataFrame, families=FAMILIES) -> DataFrame:
    """State sums of every bin over all cousub rows (strict): ``(STUSAB, family, bin, pos, value)``."""
    cells = cousub_est.selectExpr("STUSAB", _cells(lambda f, b: f"`{b}`", families))
    return cells.groupBy("STUSAB", "family", "bin", "pos").agg(strict_sum("v").alias("value"))


def column_controls(cousub_est: DataFrame, families=FAMILIES) -> DataFrame:
    """Column margins ``(STUSAB, family, bin, value)`` as bigint."""
    return column_control_cells(cousub_est, families).select(
        "STUSAB", "family", "bin", F.col("value").cast("bigint").alias("value"))


def _ordered_values(value_col: str = "value") -> F.Column:
    """Values of a bounded group (one family's bins) as an array in bin order."""
    return F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col(value_col).alias("v")))),
        lambda s: s["v"])


def family_rows(seeds: DataFrame, families: tuple[Family, ...]) -> DataFrame:
    """One row per (STUSAB, family, unit) with the family's seed bins as an array."""
    names = [f.name for f in families]
    return (
        seeds.where(F.col("family").isin(*names))
        .groupBy("STUSAB", "family", "unit_id")
        .agg(_ordered_values().alias("seed"))
    )


def family_col_controls(col_cells: DataFrame, families: tuple[Family, ...]) -> DataFrame:
    """One row per (STUSAB, family) with the family's column margins as an array."""
    names = [f.name for f in families]
    return (
        col_cells.where(F.col("family").isin(*names))
        .groupBy("STUSAB", "family")
        .agg(_ordered_values().alias("col_control"))
    )
