"""Loading a vintage's CSV extracts into the typed tables that the yearly jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealkit.functions.nulls import clean_text
from arealkit.sources.csv_files import read_archived_csv, read_csv
from arealkit.sources.survey import STANDARD, TEXT_COLUMNS, Vintage, in_states, with_atom_counts, with_standard_codes
from arealkit.sources.tables import read_table, table_path

SURVEY_EXTRACTS = ("geo_atoms", "cousub_est", "place_est")
EXTRACTS = (*SURVEY_EXTRACTS, "census_blocks", "ur_xwalk")

# Column of the loaded tables with the cells that could not be read: their field and original text.
UNREADABLE = "unreadable"


def typed(raw: DataFrame, vintage: Vintage = STANDARD) -> DataFrame:
    """Typed rows of an extract that was read as text.

    Text is trimmed, and empty cells and ``NA`` are null.  A count that is no whole number
    becomes null too, and ``unreadable`` lists such cells of the row (null if there are none).
    """
    raw = with_standard_codes(raw.select(*[clean_text(F.col(f"`{c}`")).alias(c) for c in raw.columns]), vintage)
    counts = [c for c in raw.columns if c not in TEXT_COLUMNS]
    lost = F.filter(F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").alias("value")) for c in counts]),
                    lambda cell: cell.value.isNotNull() & cell.value.try_cast("bigint").isNull())
    rows = raw.select(*[F.col(f"`{c}`") if c in TEXT_COLUMNS else F.col(f"`{c}`").try_cast("bigint").alias(c) for c in raw.columns],
                      F.when(F.size(lost) > 0, lost).alias(UNREADABLE))
    return in_states(rows, vintage, "STATEA" if "STATEA" in raw.columns else "substring(county, 1, 2)")


def read_extract(spark: SparkSession, path: str, vintage: Vintage = STANDARD) -> DataFrame:
    """Typed rows of one extract: a CSV file, compressed or not, or a folder of them."""
    return typed(read_csv(spark, path), vintage)


def unreadable_cells(table: DataFrame, name: str) -> DataFrame:
    """The cells of a loaded table that could not be read: file, row_key, field and value."""
    key = F.concat_ws("/", *(["GISJOIN"] if "GISJOIN" in table.columns else ["county", "tract", "block"]))
    lost = table.where(F.col(UNREADABLE).isNotNull())
    return lost.select(F.lit(name).alias("file"), key.alias("row_key"), F.inline(UNREADABLE))


def _load(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str, vintage: Vintage) -> None:
    for name, cells in raw.items():
        if name == "geo_atoms" and vintage.atoms:
            cells = with_atom_counts(cells, vintage.atoms)
        typed(cells, vintage).write.parquet(table_path(out_dir, name))
    lost = [unreadable_cells(read_table(spark, out_dir, name), name) for name in raw]
    reduce(DataFrame.unionByName, lost).write.parquet(table_path(out_dir, "unreadable_cells"))


def load_extracts(spark: SparkSession, csv_dir: str, out_dir: str, vintage: Vintage = STANDARD) -> None:
    """Write ``<csv_dir>/<name>.csv.gz`` (file or folder) of every extract as a typed table in ``out_dir``.

    The tables carry the library's table codes.  Cells that could not be read are null there, and
    the table ``unreadable_cells`` lists them for review.  A table that exists already is an error.
    """
    _load(spark, {name: read_csv(spark, f"{csv_dir}/{name}.csv.gz") for name in EXTRACTS}, out_dir, vintage)


def load_archive(spark: SparkSession, archive: str, out_dir: str, vintage: Vintage = STANDARD) -> None:
    """Write the survey tables of a zip archive as typed tables in ``out_dir``, like :func:`load_extracts`.

    Each table is the archive's CSV file, or files, with the table's name in its own.
    """
    _load(spark, {name: read_archived_csv(spark, archive, name) for name in SURVEY_EXTRACTS}, out_dir, vintage)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """What arrived in every column of one table, from a single pass over it."""
    def seen(field: T.StructField) -> str:
        c, is_text = f"`{field.name}`", isinstance(field.dataType, T.StringType)
        return (f"named_struct('field', '{field.name}', 'n_rows', count(1), 'n_null', count(1) - count({c}), "
                f"'smallest', cast(min({c}) as string), 'largest', cast(max({c}) as string), "
                f"'total', {'cast(null as bigint)' if is_text else f'cast(sum({c}) as bigint)'})")
    columns = table.selectExpr(f"array({', '.join(map(seen, table.schema))}) AS columns")
    return columns.selectExpr(f"'{name}' AS file", "inline(columns)")


def arrival_report(spark: SparkSession, data_dir: str, header: DataFrame) -> DataFrame:
    """Rows, nulls, extremes and totals of every column of the loaded tables.

    ``header`` gives the readable ``name`` of each ``column_code``; it is as small as
    the variable dictionary.
    """
    found = reduce(DataFrame.unionByName, [column_report(read_table(spark, data_dir, n).drop(UNREADABLE), n) for n in EXTRACTS])
    names = header.select(F.col("column_code").alias("field"), "name")
    return found.join(F.broadcast(names), "field", "left").select(
        "file", "field", "name", "n_rows", "n_null", "smallest", "largest", "total")
