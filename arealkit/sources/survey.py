"""Settings of one survey vintage, and readers that apply them.

The survey publishes the same tables every year under new four-character table
codes.  The library works with one set of codes throughout; a vintage with other
codes is renamed as it is read, so a new year needs new settings and no new code.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.sources.tables import read_table

# Codes and names; every other column of an extract is a whole number.
TEXT_COLUMNS = ("GISJOIN", "STUSAB", "STATEA", "COUNTYA", "COUSUBA", "PLACEA", "NAME_E", "GEOCODE", "TRACTA", "BLOCKA",
                "county", "tract", "block", "cntyname", "ur")


@dataclass(frozen=True)
class AtomTables:
    """Table codes of the atoms' counts, for extracts whose columns have coded names."""

    population: str
    race: str
    housing_units: str
    tenure: str


# Table and column number of each count of the atoms.
ATOM_COLUMNS = {
    "totpop": ("population", 1),
    "race_white_alone": ("race", 2),
    "race_black_alone": ("race", 3),
    "race_aian_alone": ("race", 4),
    "race_asian_alone": ("race", 5),
    "race_nhopi_alone": ("race", 6),
    "race_sor_alone": ("race", 7),
    "race_two_more": ("race", 8),
    "hu": ("housing_units", 1),
    "hh": ("tenure", 1),
    "hh_own": ("tenure", 2),
    "hh_rent": ("tenure", 3),
}


@dataclass(frozen=True)
class Vintage:
    """Table codes of a vintage, and the state codes to work on (None: all states).

    ``atoms`` is needed only where the atoms' extract has coded column names.
    """

    sex_by_age: str = "QK7N"
    income: str = "QL2P"
    home_value: str = "QM5R"
    gross_rent: str = "QN8S"
    states: tuple[str, ...] | None = None
    atoms: AtomTables | None = None


STANDARD = Vintage()


def in_states(df: DataFrame, vintage: Vintage, state: str = "STATEA") -> DataFrame:
    """Rows of the vintage's states; ``state`` is an SQL expression of the state code."""
    return df if vintage.states is None else df.where(F.expr(state).isin(*vintage.states))


def with_standard_codes(df: DataFrame, vintage: Vintage) -> DataFrame:
    """Name coded columns, and the codes of a variable dictionary, by the library's table codes."""
    codes = dict(zip(astuple(vintage)[:4], astuple(STANDARD)[:4], strict=True))
    df = df.withColumnsRenamed({c: codes[c[:4]] + c[4:] for c in df.columns if c[:4] in codes and c[4:5] == "E"})
    if "var_code" in df.columns:
        table = F.substring("var_code", 1, 4)
        df = df.withColumn("var_code", F.concat(
            F.coalesce(*[F.when(table == own, F.lit(code)) for own, code in codes.items()], table), F.expr("substring(var_code, 5)")))
    return df


def with_atom_counts(df: DataFrame, tables: AtomTables) -> DataFrame:
    """Give the atoms' counts their plain names; other coded columns, such as margins of error, are left out.

    A count's column has its table code, an ``E`` and its three-digit number somewhere in its
    name.  A count for which no column or several match is an error that names it.
    """
    codes = {count: f"{getattr(tables, table)}E{number:03}" for count, (table, number) in ATOM_COLUMNS.items()}
    found = {count: [c for c in df.columns if code in c] for count, code in codes.items()}
    if unclear := [f"{count} ({codes[count]}: {', '.join(cs) or 'no column'})" for count, cs in found.items() if len(cs) != 1]:
        raise ValueError(f"no single column for {'; '.join(unclear)}")
    return df.select(*[c for c in df.columns if c in TEXT_COLUMNS], *[F.col(f"`{c}`").alias(count) for count, (c,) in found.items()])


def read_survey(spark: SparkSession, data_dir: str, name: str, vintage: Vintage = STANDARD) -> DataFrame:
    """One survey table (or the variable dictionary) of a vintage, for its states."""
    df = with_standard_codes(read_table(spark, data_dir, name), vintage)
    return in_states(df, vintage) if "STATEA" in df.columns else df
