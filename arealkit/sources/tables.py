"""Readers for the estimation and coverage tables.

Every reader takes the folder that holds the tables as an argument and reads
one Parquet table per name (``<dir>/<name>.parquet``).  Parquet scans keep
Catalyst's column pruning and filter pushdown, so callers select only what
they need and the scan reads only those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of one yearly run.
GEOGRAPHY_TABLES = ("cty_geo", "cousub_geo", "place_geo")
COVERAGE_TABLES = ("cty_cover", "cousub_cover", "place_cover")
ESTIMATE_TABLES = ("geo_atoms", "cousub_est", "place_est", "var_dict")
BLOCK_TABLES = ("census_blocks", "ur_xwalk")

# The twelve population and housing counts carried by every atom.
ATOM_COUNTS = (
    "totpop",
    "race_white_alone",
    "race_black_alone",
    "race_aian_alone",
    "race_asian_alone",
    "race_nhopi_alone",
    "race_sor_alone",
    "race_two_more",
    "hu",
    "hh",
    "hh_own",
    "hh_rent",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
