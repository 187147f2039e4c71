"""Shared SQL fragments for the reference queries that test the Spark jobs.

The reference queries restate each job's rules in plain SQL over the same
tables (registered as views under their table names) and are run with an
embedded SQL engine in the tests.  They are written independently of the
DataFrame plans — e.g. precedence by ``min(priority)`` rather than key-set
joins — so that agreement means something.
"""

from __future__ import annotations


def clean(col: str) -> str:
    """Trimmed text with '' and 'NA' as NULL."""
    return f"CASE WHEN trim({col}) IN ('', 'NA') THEN NULL ELSE trim({col}) END"


def pad(col: str, width: int) -> str:
    """Zero-pad up to width, keeping longer values whole."""
    return f"CASE WHEN length({col}) <= {width} THEN lpad({col}, {width}, '0') ELSE {col} END"


def strict_sum(expr: str) -> str:
    return f"CASE WHEN count({expr}) = count(*) THEN sum({expr}) END"


_COVER_COLS = {
    "cty_cover": ["GISJOIN_CTY", "STATEA", "COUNTYA", "NAME_CTY", "new_record", "unit_id", "unit_name",
                  "notes", "list_state"],
    "cousub_cover": ["GISJOIN_CS", "STATEA", "COUNTYA", "NAME_CTY", "COUSUB", "NAME_CS", "new_record",
                     "unit_id", "unit_name", "notes", "list_state"],
    "place_cover": ["GISJOIN_PL", "STATEA", "PLACE", "NAME_PL", "new_record", "unit_id", "unit_name",
                    "notes", "list_state"],
}


def _clean_select(table: str) -> str:
    return ", ".join(f"{clean(c)} AS {c}" for c in _COVER_COLS[table])


# Cleaned coverage lists: cty, cs, pl.
CLEAN_COVERS = (
    f"cty AS (SELECT {_clean_select('cty_cover')} FROM cty_cover), "
    f"cs AS (SELECT {_clean_select('cousub_cover')} FROM cousub_cover), "
    f"pl AS (SELECT {_clean_select('place_cover')} FROM place_cover)"
)

# Distinct memberships (level, key, codes from the key, unit).
UNITS = (
    "units AS ("
    "SELECT DISTINCT 'county' AS level, GISJOIN_CTY AS gisjoin, substr(GISJOIN_CTY, 2, 2) AS statea, "
    "substr(GISJOIN_CTY, 5, 3) AS countya, CAST(NULL AS VARCHAR) AS cousuba, CAST(NULL AS VARCHAR) AS placea, "
    "unit_id FROM cty WHERE unit_id IS NOT NULL "
    "UNION "
    "SELECT DISTINCT 'cousub', GISJOIN_CS, substr(GISJOIN_CS, 2, 2), substr(GISJOIN_CS, 5, 3), "
    "substr(GISJOIN_CS, 9, 5), NULL, unit_id FROM cs WHERE unit_id IS NOT NULL "
    "UNION "
    "SELECT DISTINCT 'place', GISJOIN_PL, substr(GISJOIN_PL, 2, 2), NULL, NULL, substr(GISJOIN_PL, 5, 5), "
    "unit_id FROM pl WHERE unit_id IS NOT NULL)"
)


def assignment(source: str, key: str, name: str) -> str:
    """CTEs ``{name}_cand``, ``{name}_best`` and ``{name}`` assigning rows of ``source``."""
    return (
        f"{name}_cand AS ("
        f"SELECT s.{key} AS k, 1 AS pri, 'place' AS level, u.unit_id FROM {source} s JOIN units u "
        f"ON u.level = 'place' AND u.statea = s.STATEA AND u.placea = s.PLACEA "
        f"UNION ALL SELECT s.{key}, 2, 'cousub', u.unit_id FROM {source} s JOIN units u "
        f"ON u.level = 'cousub' AND u.statea = s.STATEA AND u.countya = s.COUNTYA AND u.cousuba = s.COUSUBA "
        f"UNION ALL SELECT s.{key}, 3, 'county', u.unit_id FROM {source} s JOIN units u "
        f"ON u.level = 'county' AND u.statea = s.STATEA AND u.countya = s.COUNTYA), "
        f"{name}_best AS (SELECT k, min(pri) AS pri FROM {name}_cand GROUP BY k), "
        f"{name} AS (SELECT s.*, c.unit_id, c.level FROM {source} s "
        f"LEFT JOIN {name}_best b ON b.k = s.{key} "
        f"LEFT JOIN {name}_cand c ON c.k = s.{key} AND c.pri = b.pri)"
    )


ATOM_COUNTS_SQL = ["totpop", "race_white_alone", "race_black_alone", "race_aian_alone", "race_asian_alone",
                   "race_nhopi_alone", "race_sor_alone", "race_two_more", "hu", "hh", "hh_own", "hh_rent"]

# Atom assignment and unit totals (null unit kept) as CTEs: asg, totals_all.
ATOM_TOTALS = (
    f"WITH {CLEAN_COVERS}, {UNITS}, {assignment('geo_atoms', 'GISJOIN', 'asg')}, "
    "totals_all AS (SELECT unit_id, STUSAB, "
    + ", ".join(f"{strict_sum(c)} AS {c}" for c in ATOM_COUNTS_SQL)
    + " FROM asg GROUP BY unit_id, STUSAB)"
)
