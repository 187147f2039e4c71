"""Geography code helpers.

GISJOIN keys carry the codes with their leading zeros:

* county  ``G`` + state(2) + ``0`` + county(3)
* cousub  county key + ``0`` + cousub(5)
* place   ``G`` + state(2) + ``0`` + place(5)

Spreadsheet round trips strip leading zeros from the separate code columns,
so the key is the trusted source and the code columns are only checked
against it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code widths of each geography component.
STATE_WIDTH = 2
COUNTY_WIDTH = 3
COUSUB_WIDTH = 5
PLACE_WIDTH = 5

# Length of a well-formed GISJOIN key per level.
KEY_LENGTH = {"county": 7, "cousub": 13, "place": 9}

# Cousub codes that are not real subdivisions: 00000 (not defined), 99999 (water).
SENTINEL_COUSUBS = ("00000", "99999")

# PLACEA of an atom that lies outside every place.
NO_PLACE = "99999"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def zero_pad(col: Column | str, width: int) -> Column:
    """Left-pad with zeros up to ``width``; longer values are kept whole.

    ``lpad`` alone would truncate a longer value, which would hide a bad code.
    """
    c = _c(col)
    return F.when(F.length(c) <= width, F.lpad(c, width, "0")).otherwise(c)


def key_state(key: Column | str) -> Column:
    """State code: characters 2-3 of any GISJOIN key."""
    return F.substring(_c(key), 2, STATE_WIDTH)


def key_county(key: Column | str) -> Column:
    """County code: characters 5-7 of a county or cousub key."""
    return F.substring(_c(key), 5, COUNTY_WIDTH)


def key_cousub(key: Column | str) -> Column:
    """Cousub code: characters 9-13 of a cousub key."""
    return F.substring(_c(key), 9, COUSUB_WIDTH)


def key_place(key: Column | str) -> Column:
    """Place code: characters 5-9 of a place key."""
    return F.substring(_c(key), 5, PLACE_WIDTH)


def key_is_wellformed(key: Column | str, level: str) -> Column:
    """True when the key is ``G`` plus the right number of digits for the level."""
    n = KEY_LENGTH[level] - 1
    return F.coalesce(_c(key).rlike(f"^G[0-9]{{{n}}}$"), F.lit(False))


def block_geocode(county: Column | str, tract: Column | str, block: Column | str) -> Column:
    """Block GEOCODE from a crosswalk row: county(5) + tract without '.' + block."""
    return F.concat(_c(county), F.regexp_replace(_c(tract), r"\.", ""), _c(block))
