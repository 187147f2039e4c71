"""Validation of the survey tables before estimation.

Every estimate row should have bins that add up to the table totals.  Rows
that do not are reported and can be set aside (quarantined) so an analyst
sees them before they feed a calibration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.operators.families import _codes
from arealkit.sources.survey import STANDARD, Vintage, read_survey

# (check name, bins that must add up, total column) for each estimate table row.
BIN_CHECKS = (
    ("sex", ("QK7NE002", "QK7NE026"), "QK7NE001"),
    ("male_age", _codes("QK7N", 3, 25), "QK7NE002"),
    ("female_age", _codes("QK7N", 27, 49), "QK7NE026"),
    ("hhinc", _codes("QL2P", 2, 17), "QL2PE001"),
    ("value", _codes("QM5R", 2, 27), "QM5RE001"),
    ("rent_cash", _codes("QN8S", 3, 26), "QN8SE002"),
    ("rent", ("QN8SE002", "QN8SE027"), "QN8SE001"),
)


def failing_bins(est: DataFrame, source: str) -> DataFrame:
    """Rows of one estimate table whose bins do not add up to their total.

    Sums use plain ``+`` so a null bin gives a null sum, which is reported.
    """
    checks = [
        F.struct(F.lit(name).alias("check"),
                 reduce(lambda a, b: a + b, [F.col(c) for c in bins]).cast("bigint").alias("bins_sum"),
                 F.col(total).cast("bigint").alias("total"))
        for name, bins, total in BIN_CHECKS
    ]
    stacked = est.select("GISJOIN", F.explode(F.array(*checks)).alias("c")).select(
        F.lit(source).alias("source"), "GISJOIN", "c.check", "c.bins_sum", "c.total")
    return stacked.where(
        F.col("bins_sum").isNull() | F.col("total").isNull() | (F.col("bins_sum") != F.col("total")))


def bin_total_check(spark: SparkSession, data_dir: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Failing (source, row, check) triples of the cousub and place estimate tables."""
    return failing_bins(read_survey(spark, data_dir, "cousub_est", vintage), "cousub").unionByName(
        failing_bins(read_survey(spark, data_dir, "place_est", vintage), "place"))


def quarantine(est: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Split an estimate table into (rows passing every check, failing rows)."""
    bad = failing_bins(est, source).select("GISJOIN").distinct()
    return est.join(bad, "GISJOIN", "left_anti"), est.join(bad, "GISJOIN", "left_semi")


def _sql_for(table: str, source: str) -> str:
    parts = []
    for name, bins, total in BIN_CHECKS:
        parts.append(
            f"SELECT '{source}' AS source, GISJOIN, '{name}' AS \"check\", "
            f"CAST({' + '.join(bins)} AS BIGINT) AS bins_sum, CAST({total} AS BIGINT) AS total FROM {table}")
    return " UNION ALL ".join(parts)


BIN_TOTAL_CHECK_SQL = (
    f"SELECT * FROM ({_sql_for('cousub_est', 'cousub')} UNION ALL {_sql_for('place_est', 'place')}) "
    "WHERE bins_sum IS NULL OR total IS NULL OR bins_sum <> total"
)
