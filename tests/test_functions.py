"""Helper functions and hand-checkable mini cases built in the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from arealkit.functions.codes import zero_pad
from arealkit.functions.headers import bin_name, column_code
from arealkit.functions.nulls import clean_text, safe_ratio, strict_sum
from arealkit.operators import assign, rollover
from arealkit.sources.coverage import coverage_rows, unit_rows


def test_clean_text_blank_tokens(spark):
    df = spark.createDataFrame([(" ",), ("",), ("NA",), (" q ",), (None,), (" NA ",)], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == [None, None, None, "q", None, None]


def test_strict_sum_and_ratio(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 1), ("b", 2)], "k string, v long")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(strict_sum("v").alias("s")).collect()}
    assert got == {"a": None, "b": 3}
    r = spark.createDataFrame([(0, 0), (3, 4), (None, 4), (1, None)], "n long, d long")
    assert [x[0] for x in r.select(safe_ratio("n", "d")).collect()] == [0.0, 0.75, None, None]


def test_zero_pad_keeps_long_values(spark):
    df = spark.createDataFrame([("1",), ("01",), ("123",)], "v string")
    assert [r[0] for r in df.select(zero_pad(F.col("v"), 2)).collect()] == ["01", "01", "123"]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-2.5,)], "v double")
    assert [r[0] for r in df.select(F.bround("v", 0)).collect()] == [0.0, 2.0, 2.0, -2.0]


def test_header_names(spark):
    df = spark.createDataFrame([
        ("QK7N003", "Male: 0 to 3 years"),
        ("QL2P003", "$12,500 to $17,499"),
        ("QN8S003", "With cash rent: Less than $150"),
        ("QK7N002", "Male:"),
        ("QM5R027", "$1,600,000 or more"),
    ], "var_code string, description string")
    got = [(r[0], r[1]) for r in df.select(column_code("var_code"), bin_name("description", "var_code")).collect()]
    assert got == [("QK7NE003", "male_0_to_3_years"), ("QL2PE003", "hhinc_12500_to_hhinc_17499"),
                   ("QN8SE003", "less_than_rent_150"), ("QK7NE002", "male"),
                   ("QM5RE027", "val_1600000_or_more")]


def _units(spark, county=(), cousub=(), place=()):
    """Coverage rows built for the test: (key, unit) pairs per level."""
    cty = spark.createDataFrame(
        [(k, k[1:3], k[4:7], "n", " ", u, "name", " ", "ZZ") for k, u in county],
        "GISJOIN_CTY string, STATEA string, COUNTYA string, NAME_CTY string, new_record string, "
        "unit_id string, unit_name string, notes string, list_state string")
    cs = spark.createDataFrame(
        [(k, k[1:3], k[4:7], "n", k[8:13], "n", " ", u, "name", " ", "ZZ") for k, u in cousub],
        "GISJOIN_CS string, STATEA string, COUNTYA string, NAME_CTY string, COUSUB string, NAME_CS string, "
        "new_record string, unit_id string, unit_name string, notes string, list_state string")
    pl = spark.createDataFrame(
        [(k, k[1:3], k[4:9], "n", " ", u, "name", " ", "ZZ") for k, u in place],
        "GISJOIN_PL string, STATEA string, PLACE string, NAME_PL string, new_record string, "
        "unit_id string, unit_name string, notes string, list_state string")
    return unit_rows(coverage_rows(cty, "county").unionByName(coverage_rows(cs, "cousub"))
                     .unionByName(coverage_rows(pl, "place")))


def test_precedence_place_over_cousub_over_county(spark):
    atoms = spark.createDataFrame([("A1", "01", "001", "00001", "00007")],
                                  "GISJOIN string, STATEA string, COUNTYA string, COUSUBA string, PLACEA string")
    full = dict(county=[("G010001", "C")], cousub=[("G010001000001", "S")], place=[("G01000007", "P")])

    def unit_of(**lists):
        return [(r["unit_id"], r["level"]) for r in assign.assign_atoms(atoms, _units(spark, **lists)).collect()]

    assert unit_of(**full) == [("P", "place")]
    assert unit_of(county=full["county"], cousub=full["cousub"]) == [("S", "cousub")]
    assert unit_of(county=full["county"]) == [("C", "county")]
    assert unit_of() == [(None, None)]
    # A place listed for two units gives the atom to both; a repeat counts once.
    two = sorted(unit_of(place=[("G01000007", "P"), ("G01000007", "Q"), ("G01000007", "P")]))
    assert two == [("P", "place"), ("Q", "place")]


def test_rollover_flags_new_and_drops_retired(spark):
    geo = spark.createDataFrame([("G010001", "01", "001", "One"), ("G010003", "01", "003", "Three")],
                                "GISJOIN string, STATEA string, COUNTYA string, COUNTY string")
    old = spark.createDataFrame(
        [("G010001", "1", "001", "One", " ", "u1", "Unit 1", " ", "ZZ"),
         ("G010002", "1", "002", "Two", " ", "u2", "Unit 2", " ", "ZZ")],
        "GISJOIN_CTY string, STATEA string, COUNTYA string, NAME_CTY string, new_record string, "
        "unit_id string, unit_name string, notes string, list_state string")
    rolled = {r["GISJOIN_CTY"]: (r["new_record"], r["unit_id"]) for r in rollover.rollover(geo, old, "county").collect()}
    # The state code lost its leading zero in the list ("1"), the key did not.
    assert rolled == {"G010001": (" ", "u1"), "G010003": ("1", " ")}
    gone = [(r["gisjoin"], r["unit_id"]) for r in rollover.dropped(geo, old, "county").collect()]
    assert gone == [("G010002", "u2")]
