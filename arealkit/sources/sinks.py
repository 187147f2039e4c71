"""File sinks for the yearly outputs.

Outputs are CSV with a header, as the people reviewing them open them in a
spreadsheet.  Per-state lists are partitioned by state; dynamic partition
overwrite makes a rerun replace each state's file instead of appending.
Rows are counted while they are written, so the DataFrame is computed once
and no file is read back.  Cell text is written as
it is: the CSV writer's default trimming is turned off, since the lists mark
empty cells with a single space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` and the number of its rows, known once it has been written."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def _csv_writer(df: DataFrame, null_value: str = ""):
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_per_state_csv(df: DataFrame, path: str, state_col: str, label: str) -> tuple[str, str, int]:
    """Write one CSV folder per state under ``path``; replaces states that are rewritten."""
    df, seen = _counted(df)
    _csv_writer(df).option("partitionOverwriteMode", "dynamic").partitionBy(state_col).csv(path)
    return (label, path, seen.get["rows"])


def write_national_csv(df: DataFrame, path: str, label: str, null_value: str = "",
                       single_file: bool = False) -> tuple[str, str, int]:
    """Write one national CSV folder.

    By default each task writes its own part file; for a sorted input the
    part files follow the sort order, so the folder reads as one ordered
    national file without funnelling all rows through one task.
    ``single_file`` opts into a single part file for small outputs.
    """
    out, seen = _counted(df.coalesce(1) if single_file else df)
    _csv_writer(out, null_value).csv(path)
    return (label, path, seen.get["rows"])


def write_parquet(df: DataFrame, path: str, label: str) -> tuple[str, str, int]:
    """Write a Parquet table (the native format for downstream Spark jobs)."""
    df, seen = _counted(df)
    df.write.mode("overwrite").parquet(path)
    return (label, path, seen.get["rows"])
