"""CSV deliveries: coded headers, archive members, unreadable cells.  All rows are made up."""

from __future__ import annotations

import gzip
from zipfile import ZipFile

import pytest
from pyspark.errors import PySparkException

from arealkit.plans.deliveries import archive_unit_totals
from arealkit.sources.csv_files import read_archived_csv, read_csv
from arealkit.sources.extracts import load_extracts, read_extract, unreadable_cells
from arealkit.sources.survey import AtomTables, Vintage, with_atom_counts
from arealkit.sources.tables import ATOM_COUNTS, read_table

TABLES = AtomTables(population="AP1X", race="AR2X", housing_units="AH3X", tenure="AT4X")
COUNTS = ["AP1XE001", *(f"AR2XE{n:03}" for n in range(2, 9)), "AH3XE001", "AT4XE001", "AT4XE002", "AT4XE003"]
CODES = ["GISJOIN", "STUSAB", "STATEA", "COUNTYA", "COUSUBA", "PLACEA", "NAME_E"]
UNITS = "level string, gisjoin string, statea string, countya string, cousuba string, placea string, unit_id string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def csv_text(columns, *lines) -> str:
    return "\n".join(",".join(map(str, line)) for line in [columns, *lines]) + "\n"


def test_counts_are_found_by_table_and_number(spark):
    coded = [f"X_{c}" for c in COUNTS] + [c.replace("E", "M") for c in COUNTS]
    df = spark.createDataFrame([("G1", *range(24))], ["GISJOIN", *coded])
    assert with_atom_counts(df, TABLES).columns == ["GISJOIN", *ATOM_COUNTS]
    assert rows(with_atom_counts(df, TABLES)) == [("G1", *range(12))]
    with pytest.raises(ValueError, match=r"hu \(AH3XE001: no column\); hh_own \(AT4XE002: X_AT4XE002, AT4XE002B\)"):
        with_atom_counts(df.drop("X_AH3XE001").withColumnRenamed("AT4XM002", "AT4XE002B"), TABLES)


def test_archive_members_match_the_unpacked_files(spark, tmp_path):
    first = csv_text(["GISJOIN", "n"], ["G1", 1], ['"G,""2\nx"', ""])
    second = csv_text(["n", "GISJOIN"], [3, "G3"])
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "cty_1.csv").write_text(first)
    (tmp_path / "parts" / "cty_2.csv.gz").write_bytes(gzip.compress(second.encode()))
    with ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("cty_folder/readme.txt", "nothing to load")
        archive.writestr("x/cty_1.csv", first)
        archive.writestr("x/cty_2.csv", second)
        archive.writestr("x/place.csv", csv_text(["GISJOIN", "other"], ["G9", 9]))
    chosen = read_archived_csv(spark, str(tmp_path / "a.zip"), "cty_")
    assert chosen.rdd.getNumPartitions() == 2
    unpacked = read_csv(spark, str(tmp_path / "parts"))
    assert [[v or None for v in r] for r in rows(chosen)] == [list(r) for r in rows(unpacked)]
    assert len(rows(unpacked)) == 3
    for name, told in (("csv", "place.csv"), ("absent", "nothing")):
        with pytest.raises(PySparkException, match=told):
            read_archived_csv(spark, str(tmp_path / "a.zip"), name).collect()


def test_unreadable_cells_are_null_and_reported(spark, tmp_path):
    (tmp_path / "b.csv").write_text(csv_text(["GISJOIN", "STATEA", "U7B001", "pop"], ["G1", "05", "7", " 8 "], ["G2", "05", "1O", "2.5"], ["NA", "05", "NA", "-"]))
    table = read_extract(spark, str(tmp_path / "b.csv"))
    assert rows(table.drop("unreadable")) == [("G1", "05", 7, 8), ("G2", "05", None, None), (None, "05", None, None)]
    assert rows(unreadable_cells(table, "b")) == [("b", "", "pop", "-"), ("b", "G2", "U7B001", "1O"), ("b", "G2", "pop", "2.5")]


def test_a_folder_of_extracts_is_loaded_with_its_report(spark, tmp_path):
    survey = csv_text([*CODES, "totpop"], ["G1", "AA", "05", "001", "00007", "", "Ash", "x"])
    for name in ("geo_atoms", "cousub_est", "place_est", "census_blocks"):
        (tmp_path / f"{name}.csv.gz").write_bytes(gzip.compress(survey.encode()))
    (tmp_path / "ur_xwalk.csv.gz").write_bytes(gzip.compress(csv_text(["county", "tract", "block", "afact"], ["05001", "1.00", "2", "?"]).encode()))
    load_extracts(spark, str(tmp_path), str(tmp_path / "out"))
    lost = rows(read_table(spark, str(tmp_path / "out"), "unreadable_cells"))
    assert len(lost) == 5 and ("ur_xwalk", "05001/1.00/2", "afact", "?") in lost


def test_totals_of_an_archive(spark, tmp_path):
    atoms = [["G1", "AA", "05", "001", "00007", "99999", "Ash", *range(12)], ["G2", "AA", "05", "001", "00008", "99999", "Birch", *range(8), "7*", 9, "", 11],
             ["G3", "AA", "05", "003", "00007", "99999", "Cedar", *range(12)]]
    with ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("x_geo_atoms_2025.csv", csv_text([*CODES, *COUNTS], *atoms))
        for name in ("cousub_est", "place_est"):
            archive.writestr(f"{name}.csv", csv_text([*CODES, "QK7NE001"], ["G1", "AA", "05", "001", "00007", "", "Ash", 1]))
    units = spark.createDataFrame([("county", "G050001", "05", "001", None, None, "U1"), ("county", "G120001", "12", "001", None, None, "U2")], UNITS)
    got = archive_unit_totals(spark, str(tmp_path / "a.zip"), str(tmp_path / "out"), units, Vintage(atoms=TABLES)).collect()
    assert [tuple(r) for r in got] == [("U1", "AA", *(2 * n for n in range(8)), None, 18, None, 22, 1)]
