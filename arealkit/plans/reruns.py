"""A stored national table of unit totals in which single states can be replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arealkit.operators import assign, totals
from arealkit.sources.survey import Vintage, in_states
from arealkit.sources.tables import ATOM_COUNTS

_SCHEMA = ", ".join(["unit_id string", *[f"{c} bigint" for c in ATOM_COUNTS], "STUSAB string"])


def store_unit_totals(atoms: DataFrame, units: DataFrame, path: str, states: tuple[str, ...] | None = None) -> None:
    """Write the unit totals of ``states`` (codes; None: all), replacing only their part of the table at ``path``.

    Each state's uncovered remainder is stored beside its units, so a state that lost all
    its units still replaces what was stored for it.
    """
    chosen = Vintage(states=states)
    assigned = assign.assign_atoms(in_states(atoms, chosen), in_states(units, chosen, "statea"))
    (totals.unit_totals_all(assigned).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("STUSAB").parquet(path))


def stored_unit_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored totals of all covered units."""
    return spark.read.schema(_SCHEMA).parquet(path).where("unit_id IS NOT NULL").select("unit_id", "STUSAB", *ATOM_COUNTS)
