"""First results from a newly delivered survey archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.functions.nulls import strict_sum
from arealkit.operators import assign
from arealkit.sources.extracts import UNREADABLE, load_archive
from arealkit.sources.survey import STANDARD, Vintage, in_states
from arealkit.sources.tables import ATOM_COUNTS, read_table


def totals_with_unreadable(atoms: DataFrame, units: DataFrame) -> DataFrame:
    """Unit totals of loaded atoms, and how many of the unit's counts could not be read."""
    lost = F.when(F.col(UNREADABLE).isNull(), 0).otherwise(F.size(UNREADABLE))
    assigned = assign.assign_atoms(atoms.withColumn("_lost", lost), units)
    return assigned.where("unit_id IS NOT NULL").groupBy("unit_id", "STUSAB").agg(
        *[strict_sum(c).alias(c) for c in ATOM_COUNTS], F.sum("_lost").alias("n_unreadable"))


def archive_unit_totals(spark: SparkSession, archive: str, out_dir: str, units: DataFrame, vintage: Vintage = STANDARD) -> DataFrame:
    """Load a zip archive of survey extracts into ``out_dir`` and total its atoms per unit.

    A unit's total is null where one of its counts could not be read; ``n_unreadable`` tells this from a
    count that was missing in the delivery, and the table ``unreadable_cells`` has the original text.
    """
    load_archive(spark, archive, out_dir, vintage)
    return totals_with_unreadable(read_table(spark, out_dir, "geo_atoms"), in_states(units, vintage, "statea"))
