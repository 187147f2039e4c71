"""Small cases with literal input and expected rows. All units and places are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arealkit import session
from arealkit.operators.assign import assign_units
from arealkit.operators.rollover import rollover
from arealkit.plans import blocks, estimates
from arealkit.sources.sinks import write_national_csv, write_parquet

UNITS = "level string, gisjoin string, statea string, countya string, cousuba string, placea string, unit_id string"


@pytest.mark.parametrize("level, geo, cover", [
    ("county", "'G010001' GISJOIN, '01' STATEA, '001' COUNTYA, 'Ash' COUNTY", "'G010001' GISJOIN_CTY"),
    ("cousub", "'G01000100005' GISJOIN, '01' STATEA, '001' COUNTYA, 'Ash' COUNTY, '00005' COUSUBA, 'Elm' COUSUB",
     "'G01000100005' GISJOIN_CS"),
    ("place", "'G01000007' GISJOIN, '01' STATEA, '00007' PLACEA, 'Oak' PLACE", "'G01000007' GISJOIN_PL"),
])
def test_rows_of_an_unnamed_list_file_keep_their_unit(spark, level, geo, cover):
    old = spark.sql(f"select {cover}, '1' STATEA, 'u1' unit_id, 'Unit' unit_name, cast(null as string) list_state")
    row = rollover(spark.sql(f"select {geo}"), old, level).collect()
    assert [(r.new_record, r.unit_id, r.list_state) for r in row] == [(" ", "u1", None)]


def test_written_rows_are_counted_with_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([("a", "one\ntwo"), ("b", "three")], "id string, note string")
    assert write_national_csv(rows, str(tmp_path / "csv"), "x")[2] == 2
    assert write_parquet(rows.where("id = 'c'"), str(tmp_path / "none"), "x")[2] == 0


def test_parts_outside_places(spark):
    parts = spark.createDataFrame(
        [(1, "01", "001", "00005", "99999"), (2, "02", "001", "00005", "99999"), (3, "01", "001", "00005", None),
         (4, "01", "009", "00009", "00007")],
        "id int, STATEA string, COUNTYA string, COUSUBA string, PLACEA string")
    units = spark.createDataFrame(
        [("place", "p", "01", None, None, "99999", "rest"), ("place", "q", "01", None, None, "00007", "town"),
         ("county", "c", "01", "001", None, None, "county"), ("county", "d", "02", "001", None, None, "other")], UNITS)
    got = {r.id: (r.level, r.unit_id) for r in assign_units(parts, units).collect()}
    assert got == {1: ("place", "rest"), 2: ("county", "other"), 3: ("county", "county"), 4: ("place", "town")}


def test_unmatched_blocks_count_repeated_crosswalk_rows(spark, tmp_path):
    spark.createDataFrame([("010010001001000", "AA", 5), ("010010001001001", "AA", None), ("010010001001002", "AA", 7)],
                          "GEOCODE string, STUSAB string, U7B001 long").select(
        "*", *[F.lit("0").alias(c) for c in ("STATEA", "COUNTYA", "COUSUBA", "PLACEA")]).write.parquet(str(tmp_path / "census_blocks.parquet"))
    spark.createDataFrame([("01001", "0001.00", "1002", "U", 7), ("01001", "0001.00", "9999", "R", 3), ("01001", "0001.00", "9999", "R", 3)],
                          "county string, tract string, block string, ur string, pop20 int").write.parquet(str(tmp_path / "ur_xwalk.parquet"))
    got = {tuple(r) for r in blocks.unmatched_blocks_report(spark, str(tmp_path)).collect()}
    assert got == {("AA", "block_only", 2, None), (None, "xwalk_only", 2, 6)}


def test_population_compare_leaves_the_crosswalk_alone(spark, tiny_dir):
    files = blocks.population_compare(spark, tiny_dir).inputFiles()
    assert files and not any("ur_xwalk" in os.fspath(f) for f in files)


def test_estimation_run_leaves_nothing_behind(spark, tiny_dir, tmp_path):
    before = dict(session._staged)
    written = estimates.estimation_run(spark, tiny_dir, str(tmp_path / "out"))
    assert written.count() > 10 and session._staged == before
