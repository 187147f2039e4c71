"""Runs for chosen or changed states, and the gate on geographies with two units."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from arealkit.operators.rollover import input_digests
from arealkit.plans import atoms, coverage
from arealkit.sources.coverage import GEO_TABLE, LEVELS, read_coverage, read_written_lists
from arealkit.sources.tables import read_table, table_path


def counts(run) -> dict[str, int]:
    return {r.output: r.rows for r in run.collect()}


def files(out: str) -> dict[str, list[str]]:
    return {os.path.join(lv, state): sorted(os.listdir(os.path.join(out, f"{lv}_lhds", state)))
            for lv in LEVELS for state in os.listdir(os.path.join(out, f"{lv}_lhds")) if "=" in state}


def lists(spark, out: str) -> list[tuple]:
    return sorted((lv, *map(str, r)) for lv in LEVELS for r in read_written_lists(spark, f"{out}/{lv}_lhds", lv, clean=False).collect())


def test_only_changed_states_are_written_again(spark, odd_dir, tmp_path):
    tables, out, fresh = (str(tmp_path / name) for name in ("tables", "out", "fresh"))
    edited = read_table(spark, odd_dir, "cty_cover").where("list_state IS NOT NULL AND STATEA IS NOT NULL").orderBy("list_state").first()
    for lv in LEVELS:
        read_table(spark, odd_dir, GEO_TABLE[lv]).write.parquet(table_path(tables, GEO_TABLE[lv]))
        df = read_table(spark, odd_dir, coverage.COVER_TABLE[lv])
        df.repartition(3).write.parquet(table_path(tables, coverage.COVER_TABLE[lv]))
    whole = counts(coverage.coverage_update_run(spark, odd_dir, out))
    before = files(out)
    again = counts(coverage.coverage_update_run(spark, tables, out, only_changed=True))  # the same rows in another order
    assert [again[f"{lv}_lhds"] for lv in LEVELS] == [0, 0, 0] and files(out) == before
    assert {k: n for k, n in again.items() if not k.endswith("_lhds")} == {k: n for k, n in whole.items() if not k.endswith("_lhds")}

    # One county of one state gets another unit.
    other = F.when(F.col("GISJOIN_CTY") == edited.GISJOIN_CTY, F.lit("U-new")).otherwise(F.col("unit_id"))
    changed = read_table(spark, odd_dir, "cty_cover").withColumn("unit_id", other)
    changed.write.mode("overwrite").parquet(table_path(tables, "cty_cover"))
    counts(coverage.coverage_update_run(spark, tables, out, states=("none such",), only_changed=True))
    assert files(out) == before
    counts(coverage.coverage_update_run(spark, tables, out, only_changed=True))
    states = {f"list_state={r[0]}" for r in changed.where(F.col("GISJOIN_CTY") == edited.GISJOIN_CTY).select("list_state").distinct().collect()}
    assert {k for k, names in files(out).items() if names != before[k]} == {os.path.join("county", s) for s in states}
    coverage.coverage_update_run(spark, tables, fresh)
    assert lists(spark, out) == lists(spark, fresh)


def test_chosen_states(spark, tiny_dir, tmp_path):
    cover = read_coverage(spark, tiny_dir, "county")
    state = cover.agg(F.min("list_state")).first()[0]
    got = counts(coverage.coverage_update_run(spark, tiny_dir, str(tmp_path / "out"), states=(state,)))
    assert {k.rpartition("=")[2] for k in files(str(tmp_path / "out"))} == {state}
    assert got["county_lhds"] == coverage.county_rollover(spark, tiny_dir).where(F.col("list_state") == state).count()


def test_digests_tell_repeated_rows_and_geography(spark, tiny_dir):
    cover, geo = read_coverage(spark, tiny_dir, "county"), read_table(spark, tiny_dir, "cty_geo")
    one = dict(input_digests(geo, cover, "county").collect())
    assert one == dict(input_digests(geo.repartition(4), cover.select(*reversed(cover.columns)), "county").collect())
    assert not one.items() & dict(input_digests(geo, cover.unionAll(cover), "county").collect()).items()
    renamed = geo.withColumn("COUNTY", F.concat("COUNTY", F.lit("s")))
    assert one.items() & dict(input_digests(renamed, cover, "county").collect()).items() == set()


def test_totals_stop_at_a_geography_with_two_units(spark, odd_dir, tmp_path):
    for name in ("geo_atoms", "cty_cover", "cousub_cover", "place_cover"):
        read_table(spark, odd_dir, name).write.parquet(table_path(str(tmp_path), name))
    single, plain = (sorted(map(str, atoms.unit_totals(spark, str(tmp_path), single_units=s).collect())) for s in (True, False))
    assert single == plain
    listed = read_coverage(spark, odd_dir, "county").where("unit_id IS NOT NULL").orderBy("GISJOIN_CTY").limit(1)
    listed.withColumn("unit_id", F.lit("~other")).write.mode("append").parquet(table_path(str(tmp_path), "cty_cover"))
    key, unit = listed.select("GISJOIN_CTY", "unit_id").first()
    with pytest.raises(PySparkException, match=f"county {key} is listed for the units {unit} and ~other"):
        atoms.unit_totals(spark, str(tmp_path), single_units=True).collect()
    assert atoms.unit_totals(spark, str(tmp_path)).where("unit_id = '~other'").count() == 1
