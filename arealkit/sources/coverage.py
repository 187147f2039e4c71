"""Coverage lists: which unit covers which county, cousub or place.

The lists are kept by hand as one spreadsheet per state and level, so they
arrive dirty: blank cells in several spellings, stray spaces, codes that lost
their leading zeros, repeated rows.  ``coverage_rows`` turns one raw list
into a normalised table keyed on the cleaned GISJOIN key, with the geography
codes parsed from the key (the key keeps leading zeros, the code columns may
not).

Normalised columns::

    level, gisjoin, statea, countya, cousuba, placea,   -- from the key
    name, county_name, unit_id, unit_name, notes, new_record, list_state,
    own_statea, own_countya, own_cousuba, own_placea    -- the list's own codes
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from arealkit.sources.tables import read_table

LEVELS = ("county", "cousub", "place")

# Table name of each level's coverage list and current geography.
COVER_TABLE = {"county": "cty_cover", "cousub": "cousub_cover", "place": "place_cover"}
GEO_TABLE = {"county": "cty_geo", "cousub": "cousub_geo", "place": "place_geo"}

# Column layout of each level's list, in file order.
COVER_COLUMNS = {
    "county": ["GISJOIN_CTY", "STATEA", "COUNTYA", "NAME_CTY", "new_record",
               "unit_id", "unit_name", "notes", "list_state"],
    "cousub": ["GISJOIN_CS", "STATEA", "COUNTYA", "NAME_CTY", "COUSUB", "NAME_CS",
               "new_record", "unit_id", "unit_name", "notes", "list_state"],
    "place": ["GISJOIN_PL", "STATEA", "PLACE", "NAME_PL", "new_record",
              "unit_id", "unit_name", "notes", "list_state"],
}
KEY_COLUMN = {"county": "GISJOIN_CTY", "cousub": "GISJOIN_CS", "place": "GISJOIN_PL"}
NAME_COLUMN = {"county": "NAME_CTY", "cousub": "NAME_CS", "place": "NAME_PL"}

# All-string schema used when lists are read from their CSV files.
COVER_CSV_SCHEMA = {
    level: T.StructType([T.StructField(c, T.StringType()) for c in cols if c != "list_state"])
    for level, cols in COVER_COLUMNS.items()
}

NORMALISED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "level", "gisjoin", "statea", "countya", "cousuba", "placea", "name", "county_name",
        "unit_id", "unit_name", "notes", "new_record", "list_state",
        "own_statea", "own_countya", "own_cousuba", "own_placea")]
)


def _clean_sql(name: str) -> str:
    c = f"`{name}`"
    return f"CASE WHEN trim({c}) IN ('', 'NA') THEN NULL ELSE trim({c}) END AS {c}"


def clean_all_text(df: DataFrame) -> DataFrame:
    """Trim every string column and map blank tokens to null.

    Built as one projection of SQL expressions, the same rule as
    :func:`arealkit.functions.nulls.clean_text`, so a wide list is cleaned
    with a single plan step.
    """
    return df.selectExpr(*[
        _clean_sql(f.name) if isinstance(f.dataType, T.StringType) else f"`{f.name}`"
        for f in df.schema.fields
    ])


def read_coverage(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Raw coverage list of one level (all states), cells cleaned."""
    return clean_all_text(read_table(spark, data_dir, COVER_TABLE[level]))


def read_coverage_csv(spark: SparkSession, folder: str, level: str) -> DataFrame:
    """Read per-state CSV lists ``<folder>/<ST>/<ST>_<level>_lhds.csv`` as all-string rows.

    The state abbreviation comes from the file name, so one glob reads every
    state in one scan; a state without a file simply contributes no rows.
    Notes are free text and may span lines, so records are parsed across
    line breaks.  Cells are cleaned like the Parquet lists.
    """
    suffix = {"county": "county", "cousub": "cousub", "place": "place"}[level]
    pattern = f"{folder}/*/*_{suffix}_lhds.csv"
    try:
        df = (
            spark.read.schema(COVER_CSV_SCHEMA[level])
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("multiLine", True)
            .csv(pattern)
        )
        list_state = F.regexp_extract(F.col("_metadata.file_name"), rf"^(.*)_{suffix}_lhds\.csv$", 1)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # No state keeps a list at this level: an empty list with the same columns.
        df = spark.createDataFrame([], COVER_CSV_SCHEMA[level])
        list_state = F.lit(None).cast("string")
    return clean_all_text(df.withColumn("list_state", list_state))


def read_written_lists(spark: SparkSession, path: str, level: str, clean: bool = True) -> DataFrame:
    """Read the per-state lists a rollover run wrote under ``path`` (one ``list_state=<ST>`` folder each).

    The rolled-over lists are next year's coverage input, so they read back
    with the same all-string layout as the original lists.  ``clean=False``
    returns the cells exactly as written.
    """
    schema = T.StructType(COVER_CSV_SCHEMA[level].fields + [T.StructField("list_state", T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
        .select(*COVER_COLUMNS[level])
    )
    return clean_all_text(df) if clean else df


def coverage_rows(raw: DataFrame, level: str) -> DataFrame:
    """Normalise one cleaned coverage list to the shared long layout.

    Codes are parsed from the key: state 2-3, county 5-7, cousub 9-13,
    place 5-9 (see :mod:`arealkit.functions.codes`).
    """
    key = f"`{KEY_COLUMN[level]}`"
    none = "CAST(NULL AS STRING)"
    county = f"substring({key}, 5, 3)" if level in ("county", "cousub") else none
    return raw.selectExpr(
        f"'{level}' AS level",
        f"{key} AS gisjoin",
        f"substring({key}, 2, 2) AS statea",
        f"{county} AS countya",
        f"{'substring(' + key + ', 9, 5)' if level == 'cousub' else none} AS cousuba",
        f"{'substring(' + key + ', 5, 5)' if level == 'place' else none} AS placea",
        f"`{NAME_COLUMN[level]}` AS name",
        f"{'NAME_CTY' if level == 'cousub' else none} AS county_name",
        "unit_id", "unit_name", "notes", "new_record", "list_state",
        "STATEA AS own_statea",
        f"{'COUNTYA' if level in ('county', 'cousub') else none} AS own_countya",
        f"{'COUSUB' if level == 'cousub' else none} AS own_cousuba",
        f"{'PLACE' if level == 'place' else none} AS own_placea",
    )


def coverage_long(spark: SparkSession, data_dir: str, levels=LEVELS) -> DataFrame:
    """All coverage rows of the given levels in the normalised layout."""
    parts = [coverage_rows(read_coverage(spark, data_dir, lv), lv) for lv in levels]
    return reduce(DataFrame.unionByName, parts)


def unit_rows(cov: DataFrame) -> DataFrame:
    """Coverage rows that name a unit: the membership relation used for assignment.

    Repeats are not removed here; each consumer removes them on the columns
    it needs, so every key set costs one shuffle instead of two.  A
    geography listed twice for the same unit counts once, listed for two
    units counts for both.
    """
    return cov.where(F.col("unit_id").isNotNull()).select(
        "level", "gisjoin", "statea", "countya", "cousuba", "placea", "unit_id")
