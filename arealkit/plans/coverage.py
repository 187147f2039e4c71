"""Coverage maintenance jobs: rollover, dropped records, denominators, checks.

``coverage_update_run`` is the yearly entry point; the other functions return
one result each as a lazy DataFrame, for review or for tests.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.operators import coverage_checks, denominators, rollover
from arealkit.plans.sql_common import CLEAN_COVERS, pad
from arealkit.session import run_output_dir
from arealkit.sources import sinks
from arealkit.sources.coverage import COVER_TABLE, GEO_TABLE, LEVELS, coverage_long, read_coverage
from arealkit.sources.tables import read_table


def _covers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {lv: read_coverage(spark, data_dir, lv) for lv in LEVELS}


def _rolled(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    geo = read_table(spark, data_dir, GEO_TABLE[level])
    return rollover.rollover(geo, read_coverage(spark, data_dir, level), level)


def county_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last vintage's county list rolled over to the current counties."""
    return _rolled(spark, data_dir, "county")


def cousub_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last vintage's cousub list rolled over to the current cousubs."""
    return _rolled(spark, data_dir, "cousub")


def place_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last vintage's place list rolled over to the current places."""
    return _rolled(spark, data_dir, "place")


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered geographies of last vintage that no longer exist, all levels."""
    return reduce(DataFrame.unionByName, [
        rollover.dropped(read_table(spark, data_dir, GEO_TABLE[lv]), read_coverage(spark, data_dir, lv), lv)
        for lv in LEVELS
    ])


def rollover_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, added, dropped and covered counts per state file and level."""
    covers = _covers(spark, data_dir)
    rolled = {lv: rollover.rollover(read_table(spark, data_dir, GEO_TABLE[lv]), covers[lv], lv) for lv in LEVELS}
    return rollover.change_summary(rolled, dropped_records(spark, data_dir), covers)


def concat_denominator(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit with its county, cousub and place names as text."""
    return denominators.concat_denominator(_covers(spark, data_dir))


def wide_denominator(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit with names and codes over numbered columns."""
    covers = _covers(spark, data_dir)
    return denominators.wide_denominator(covers, denominators.level_widths(covers))


def coverage_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lists as one typed long table with codes taken from the key."""
    return coverage_checks.clean_long(coverage_long(spark, data_dir))


def duplicate_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographies claimed by two or more units at the same level."""
    return coverage_checks.duplicate_coverage(coverage_long(spark, data_dir))


def unit_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units written with more than one name across or within the lists."""
    return coverage_checks.unit_name_conflicts(coverage_long(spark, data_dir))


def unit_geography_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit's listed geographies across the three levels."""
    return coverage_checks.unit_geography_long(coverage_long(spark, data_dir))


def units_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct covering units per state and level."""
    return coverage_checks.units_per_level(unit_geography_long(spark, data_dir))


def changed_lists(spark: SparkSession, digests: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """List files whose digest differs from the one stored at ``path``, and all digests known after this run.

    There is one digest per list file and level, so they are kept on the driver while
    the table that they came from is replaced.
    """
    schema = "level string, list_state string, digest string"
    new = digests.select("level", "list_state", "digest").collect()
    try:
        old = spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        old = []
    changed = [r for r in new if r not in old]
    known = {(r.level, r.list_state): r for r in [*old, *new]}
    return spark.createDataFrame(changed, schema), spark.createDataFrame(list(known.values()), schema)


def coverage_update_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        states: tuple[str, ...] | None = None, only_changed: bool = False) -> DataFrame:
    """Yearly coverage update: write rolled-over lists, dropped lists, denominators and list checks.

    Per-state lists are written partitioned by state with dynamic partition
    overwrite, so a rerun replaces each state's list instead of appending;
    :func:`arealkit.sources.coverage.read_written_lists` reads them back as
    next year's input.  Beside them go the checks an analyst works through
    before estimation: rows with malformed keys (quarantined), exact repeated
    rows of each list, geographies claimed by two units, units spelled two
    ways, the per-state change counts, and the cleaned long table (Parquet).

    ``states`` names the list files to roll over (their state abbreviations; None: all), and
    ``only_changed`` leaves out those whose list and geography are the same as in the last run into
    ``out_dir``.  Other states keep the lists written before.  The national files always cover all
    states.  Returns one row per written output with its row count.
    """
    out = run_output_dir(spark, out_dir)
    covers = _covers(spark, data_dir)
    geos = {lv: read_table(spark, data_dir, GEO_TABLE[lv]) for lv in LEVELS}
    cov_long = coverage_long(spark, data_dir)
    chosen = F.lit(True) if states is None else F.col("list_state").isin(*states)
    digests = reduce(DataFrame.unionByName, [
        rollover.input_digests(geos[lv], covers[lv], lv).withColumn("level", F.lit(lv)) for lv in LEVELS]).where(chosen)
    changed, known = changed_lists(spark, digests, os.path.join(out, "input_digests"))
    written = []
    rolled_all, dropped_all = {}, []
    for lv in LEVELS:
        rolled = rolled_all[lv] = rollover.rollover(geos[lv], covers[lv], lv)
        if only_changed:
            mine = changed.where(F.col("level") == lv).select(F.col("list_state").alias("_file"))
            rolled = rolled.join(F.broadcast(mine), F.col("list_state").eqNullSafe(F.col("_file")), "left_semi")
        path = os.path.join(out, f"{lv}_lhds")
        written.append(sinks.write_per_state_csv(rolled.where(chosen), path, "list_state", f"{lv}_lhds"))
        gone = rollover.dropped(geos[lv], covers[lv], lv)
        dropped_all.append(gone)
        written.append(sinks.write_national_csv(gone, os.path.join(out, f"dropped_{lv}"), f"dropped_{lv}",
                                                null_value="NA"))
        repeats = coverage_checks.repeated_rows(read_table(spark, data_dir, COVER_TABLE[lv]))
        written.append(sinks.write_national_csv(repeats, os.path.join(out, f"repeated_{lv}"), f"repeated_{lv}",
                                                null_value="NA"))
    # Stored once the lists are written, so that a run that stopped before is done again.
    known.write.mode("overwrite").parquet(os.path.join(out, "input_digests"))
    written.append(sinks.write_national_csv(
        coverage_checks.malformed_keys(cov_long), os.path.join(out, "quarantine_keys"), "quarantine_keys"))
    checks = {
        "duplicate_coverage": coverage_checks.duplicate_coverage(cov_long),
        "unit_name_conflicts": coverage_checks.unit_name_conflicts(cov_long),
        "rollover_change_summary": rollover.change_summary(
            rolled_all, reduce(DataFrame.unionByName, dropped_all), covers),
    }
    for name, df in checks.items():
        written.append(sinks.write_national_csv(df, os.path.join(out, name), name, null_value="NA"))
    written.append(sinks.write_parquet(coverage_checks.clean_long(cov_long), os.path.join(out, "coverage_clean"),
                                       "coverage_clean"))
    widths = denominators.level_widths(covers)
    wide = denominators.wide_denominator(covers, widths).orderBy(
        F.asc_nulls_last("STATEA"), F.asc_nulls_last("unit_id"))
    written.append(sinks.write_national_csv(wide, os.path.join(out, "fips_denominator"), "fips_denominator"))
    concat = denominators.concat_denominator(covers).na.fill("").orderBy(
        F.asc_nulls_last("STATEA"), F.asc_nulls_last("unit_id"))
    written.append(sinks.write_national_csv(concat, os.path.join(out, "denominator"), "denominator"))
    return spark.createDataFrame(written, "output string, path string, rows bigint")


# Reference SQL restating each job's rules, used by the tests.
_GEO_OUT = {
    "county": ("cty", "cty_geo", "GISJOIN_CTY",
               "g.GISJOIN AS GISJOIN_CTY, g.STATEA, g.COUNTYA, g.COUNTY AS NAME_CTY", ""),
    "cousub": ("cs", "cousub_geo", "GISJOIN_CS",
               "g.GISJOIN AS GISJOIN_CS, g.STATEA, g.COUNTYA, g.COUNTY AS NAME_CTY, g.COUSUBA AS COUSUB, "
               "g.COUSUB AS NAME_CS", " AND g.COUSUBA NOT IN ('00000', '99999')"),
    "place": ("pl", "place_geo", "GISJOIN_PL",
              "g.GISJOIN AS GISJOIN_PL, g.STATEA, g.PLACEA AS PLACE, g.PLACE AS NAME_PL", ""),
}


def _rollover_sql(level: str) -> str:
    cte, geo, key, cols, extra = _GEO_OUT[level]
    return (
        f"WITH {CLEAN_COVERS}, "
        f"fs AS (SELECT DISTINCT list_state, {pad('STATEA', 2)} AS st FROM {cte} WHERE STATEA IS NOT NULL), "
        f"old AS (SELECT DISTINCT list_state, {key} AS k, unit_id, unit_name FROM {cte}) "
        f"SELECT {cols}, CASE WHEN o.k IS NULL THEN '1' ELSE ' ' END AS new_record, "
        "coalesce(o.unit_id, ' ') AS unit_id, coalesce(o.unit_name, ' ') AS unit_name, ' ' AS notes, "
        f"fs.list_state FROM {geo} g JOIN fs ON fs.st = g.STATEA{extra} "
        "LEFT JOIN old o ON o.list_state IS NOT DISTINCT FROM fs.list_state AND o.k = g.GISJOIN"
    )


COUNTY_ROLLOVER_SQL = _rollover_sql("county")
COUSUB_ROLLOVER_SQL = _rollover_sql("cousub")
PLACE_ROLLOVER_SQL = _rollover_sql("place")

_LEVEL_SRC = {"county": ("cty", "GISJOIN_CTY", "NAME_CTY", "cty_geo"),
              "cousub": ("cs", "GISJOIN_CS", "NAME_CS", "cousub_geo"),
              "place": ("pl", "GISJOIN_PL", "NAME_PL", "place_geo")}

DROPPED_RECORDS_SQL = f"WITH {CLEAN_COVERS} " + " UNION ALL ".join(
    f"SELECT '{lv}' AS level, {k} AS gisjoin, substr({k}, 2, 2) AS statea, min({n}) AS name, unit_id, "
    f"unit_name, notes FROM {c} WHERE unit_id IS NOT NULL AND {k} NOT IN (SELECT GISJOIN FROM {g}) "
    f"GROUP BY {k}, unit_id, unit_name, notes"
    for lv, (c, k, n, g) in _LEVEL_SRC.items()
)

_LONG = f"WITH {CLEAN_COVERS}, lng AS (" + " UNION ALL ".join(
    f"SELECT '{lv}' AS level, {k} AS gisjoin, substr({k}, 2, 2) AS statea, {n} AS name, unit_id, unit_name "
    f"FROM {c}" for lv, (c, k, n, g) in _LEVEL_SRC.items()) + ")"

DUPLICATE_COVERAGE_CHECK_SQL = (
    _LONG + " SELECT level, gisjoin, count(DISTINCT unit_id) AS n_units, "
    "string_agg(DISTINCT unit_id, ',' ORDER BY unit_id) AS units FROM lng WHERE unit_id IS NOT NULL "
    "GROUP BY level, gisjoin HAVING count(DISTINCT unit_id) >= 2"
)

UNIT_NAME_CONFLICTS_SQL = (
    _LONG + ", nm AS (SELECT DISTINCT unit_id, coalesce(unit_name, 'NA') AS n FROM lng WHERE unit_id IS NOT NULL) "
    "SELECT unit_id, count(*) AS n_names, string_agg(n, ' | ' ORDER BY n) AS names FROM nm "
    "GROUP BY unit_id HAVING count(*) >= 2"
)

UNIT_GEOGRAPHY_LONG_SQL = (
    _LONG + " SELECT unit_id, level, gisjoin, min(statea) AS statea, "
    "count(DISTINCT coalesce(unit_name, chr(0))) AS n_names FROM lng WHERE unit_id IS NOT NULL "
    "GROUP BY unit_id, level, gisjoin"
)

UNITS_PER_LEVEL_SQL = (
    _LONG + ", u AS (SELECT DISTINCT statea, level, unit_id FROM lng WHERE unit_id IS NOT NULL) "
    "SELECT statea, count(DISTINCT unit_id) FILTER (WHERE level = 'county') AS county_units, "
    "count(DISTINCT unit_id) FILTER (WHERE level = 'cousub') AS cousub_units, "
    "count(DISTINCT unit_id) FILTER (WHERE level = 'place') AS place_units, "
    "count(DISTINCT unit_id) AS all_units FROM u GROUP BY statea"
)

_DENOM = {"county": ("cty", "GISJOIN_CTY", "NAME_CTY", "COUNTIES"),
          "cousub": ("cs", "GISJOIN_CS", "NAME_CS", "COUSUBS"),
          "place": ("pl", "GISJOIN_PL", "NAME_PL", "PLACES")}

CONCAT_DENOMINATOR_SQL = (
    f"WITH {CLEAN_COVERS}, "
    + ", ".join(
        f"{c}_d AS (SELECT DISTINCT * FROM {c} WHERE unit_id IS NOT NULL), "
        f"{c}_a AS (SELECT substr({k}, 2, 2) AS STATEA, unit_id, unit_name, "
        f"string_agg(coalesce({n}, 'NA'), ', ' ORDER BY {k}, coalesce({n}, 'NA')) AS {o} FROM {c}_d "
        f"GROUP BY ALL)"
        for c, k, n, o in _DENOM.values())
    + ", units AS (SELECT STATEA, unit_id, unit_name FROM cty_a UNION SELECT STATEA, unit_id, unit_name FROM cs_a "
    "UNION SELECT STATEA, unit_id, unit_name FROM pl_a) "
    "SELECT u.STATEA, u.unit_id, u.unit_name, coalesce(a.COUNTIES, '') AS COUNTIES, "
    "coalesce(b.COUSUBS, '') AS COUSUBS, coalesce(c.PLACES, '') AS PLACES FROM units u "
    "LEFT JOIN cty_a a ON a.STATEA = u.STATEA AND a.unit_id = u.unit_id AND a.unit_name IS NOT DISTINCT FROM u.unit_name "
    "LEFT JOIN cs_a b ON b.STATEA = u.STATEA AND b.unit_id = u.unit_id AND b.unit_name IS NOT DISTINCT FROM u.unit_name "
    "LEFT JOIN pl_a c ON c.STATEA = u.STATEA AND c.unit_id = u.unit_id AND c.unit_name IS NOT DISTINCT FROM u.unit_name"
)

ROLLOVER_CHANGE_SUMMARY_SQL = (
    f"WITH {CLEAN_COVERS}, "
    f"ro AS (SELECT list_state, 'county' AS level, new_record, unit_id FROM ({COUNTY_ROLLOVER_SQL}) "
    f"UNION ALL SELECT list_state, 'cousub', new_record, unit_id FROM ({COUSUB_ROLLOVER_SQL}) "
    f"UNION ALL SELECT list_state, 'place', new_record, unit_id FROM ({PLACE_ROLLOVER_SQL})), "
    "files AS (SELECT DISTINCT list_state, 'county' AS level, GISJOIN_CTY AS gisjoin FROM cty "
    "UNION SELECT DISTINCT list_state, 'cousub', GISJOIN_CS FROM cs "
    "UNION SELECT DISTINCT list_state, 'place', GISJOIN_PL FROM pl), "
    f"dr AS (SELECT * FROM ({DROPPED_RECORDS_SQL})), "
    "pairs AS (SELECT DISTINCT list_state, level FROM files) "
    "SELECT p.list_state, p.level, "
    "(SELECT count(*) FROM ro WHERE ro.list_state IS NOT DISTINCT FROM p.list_state AND ro.level = p.level "
    "AND new_record = ' ') AS kept, "
    "(SELECT count(*) FROM ro WHERE ro.list_state IS NOT DISTINCT FROM p.list_state AND ro.level = p.level "
    "AND new_record = '1') AS added, "
    "(SELECT count(*) FROM dr JOIN files f ON f.level = dr.level AND f.gisjoin = dr.gisjoin "
    "WHERE f.list_state IS NOT DISTINCT FROM p.list_state AND f.level = p.level) AS dropped, "
    "(SELECT count(*) FROM ro WHERE ro.list_state IS NOT DISTINCT FROM p.list_state AND ro.level = p.level "
    "AND unit_id <> ' ') AS covered FROM pairs p"
)


def _differs_sql(own: str, width: int, from_key: str) -> str:
    return f"({pad(own, width)}) IS DISTINCT FROM {from_key}"


COVERAGE_LIST_CLEAN_SQL = (
    f"WITH {CLEAN_COVERS}, "
    "lng AS (SELECT 'county' AS level, GISJOIN_CTY AS gisjoin, NAME_CTY AS name, unit_id, unit_name, "
    "STATEA AS o_st, COUNTYA AS o_cty, CAST(NULL AS VARCHAR) AS o_cs, CAST(NULL AS VARCHAR) AS o_pl FROM cty "
    "UNION ALL SELECT 'cousub', GISJOIN_CS, NAME_CS, unit_id, unit_name, STATEA, COUNTYA, COUSUB, NULL FROM cs "
    "UNION ALL SELECT 'place', GISJOIN_PL, NAME_PL, unit_id, unit_name, STATEA, NULL, NULL, PLACE FROM pl), "
    "k AS (SELECT *, substr(gisjoin, 2, 2) AS statea, "
    "CASE WHEN level IN ('county', 'cousub') THEN substr(gisjoin, 5, 3) END AS countya, "
    "CASE WHEN level = 'cousub' THEN substr(gisjoin, 9, 5) END AS cousuba, "
    "CASE WHEN level = 'place' THEN substr(gisjoin, 5, 5) END AS placea FROM lng), "
    "m AS (SELECT *, ("
    "NOT coalesce(regexp_full_match(gisjoin, CASE level WHEN 'county' THEN 'G[0-9]{6}' "
    "WHEN 'cousub' THEN 'G[0-9]{12}' ELSE 'G[0-9]{8}' END), false) "
    f"OR {_differs_sql('o_st', 2, 'statea')} "
    f"OR (level <> 'place' AND {_differs_sql('o_cty', 3, 'countya')}) "
    f"OR (level = 'cousub' AND {_differs_sql('o_cs', 5, 'cousuba')}) "
    f"OR (level = 'place' AND {_differs_sql('o_pl', 5, 'placea')})) AS bad FROM k) "
    "SELECT level, gisjoin, any_value(statea) AS statea, any_value(countya) AS countya, "
    "any_value(cousuba) AS cousuba, any_value(placea) AS placea, min(name) AS name, unit_id, unit_name, "
    "bool_or(bad) AS code_mismatch FROM m GROUP BY level, gisjoin, unit_id, unit_name"
)
