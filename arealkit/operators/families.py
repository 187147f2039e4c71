"""Estimate families: which survey bins are calibrated, with which weight and margin.

Each family is one calibration problem per state: rows are the state's units
(the uncovered remainder included), columns the family's bins.  Bins are the
coded survey columns (code with the ``E`` marker), listed in code order.
"""

from __future__ import annotations

from dataclasses import dataclass


def _codes(table: str, first: int, last: int) -> tuple[str, ...]:
    return tuple(f"{table}E{i:03d}" for i in range(first, last + 1))


@dataclass(frozen=True)
class Family:
    name: str
    bins: tuple[str, ...]
    weight: str          # atom share used to down-weight cousub bins
    row_control: str     # unit total the rows are calibrated to
    rounded: bool = False
    flag: str = ""       # name of the fitted-flag column in the estimate file


# Families of the yearly run.  The sex family is fitted first; its rounded
# male and female values are the row margins of the two age families.
SEX = Family("sex", ("QK7NE002", "QK7NE026"), "perc_totpop", "totpop", rounded=True, flag="ipf_sex")
MALE_AGE = Family("male_age", _codes("QK7N", 3, 25), "perc_totpop", "sex:QK7NE002", flag="ipf_male")
FEMALE_AGE = Family("female_age", _codes("QK7N", 27, 49), "perc_totpop", "sex:QK7NE026", flag="ipf_female")
HHINC = Family("hhinc", _codes("QL2P", 2, 17), "perc_hh", "hh", flag="ipf_hhinc")
VALUE = Family("value", _codes("QM5R", 2, 27), "perc_hh", "hh_own", flag="ipf_value")
RENT = Family("rent", _codes("QN8S", 3, 27), "perc_hh", "hh_rent", flag="ipf_rent")

FAMILIES = (SEX, MALE_AGE, FEMALE_AGE, HHINC, VALUE, RENT)
BY_NAME = {f.name: f for f in FAMILIES}

# Families whose margins are unit totals (fitted in the first stage).
FIRST_STAGE = (SEX, HHINC, VALUE, RENT)
# Families whose margins are the rounded first-stage sex estimates.
SECOND_STAGE = (MALE_AGE, FEMALE_AGE)

ALL_BINS = tuple(b for f in FAMILIES for b in f.bins)


def required(families) -> tuple[Family, ...]:
    """Families that must be fitted to estimate ``families``, in run order.

    An age family needs the sex fit, whose rounded values are its row margins.
    """
    names = {f.name for f in families}
    if names & {f.name for f in SECOND_STAGE}:
        names.add(SEX.name)
    return tuple(f for f in FAMILIES if f.name in names)
