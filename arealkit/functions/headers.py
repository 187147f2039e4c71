"""Readable column names for coded survey columns.

A dictionary row ``(var_code, description)`` describes the data column whose
code has an ``E`` (estimate) inserted after the 4th character.  The readable
name is derived from the description with a fixed recipe so every yearly
extract maps onto the same output headers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that replaces '$' in money descriptions, per table code.
MONEY_PREFIX = {"QL2P": "hhinc_", "QM5R": "val_", "QN8S": "rent_"}

# Leading qualifier dropped from the gross rent bin descriptions.
CASH_RENT_QUALIFIER = "With cash rent: "


def column_code(var_code: Column | str) -> Column:
    """``QK7N003`` -> ``QK7NE003``: insert the estimate marker after the 4th character."""
    c = F.col(var_code) if isinstance(var_code, str) else var_code
    return F.concat(F.substring(c, 1, 4), F.lit("E"), c.substr(F.lit(5), F.length(c)))


def _remove_first(c: Column, literal: str) -> Column:
    """Remove the first occurrence of ``literal`` (plain text, not a pattern)."""
    pos = F.instr(c, literal)
    return F.when(
        pos > 0,
        F.concat(c.substr(F.lit(1), pos - 1), c.substr(pos + len(literal), F.length(c))),
    ).otherwise(c)


def money_prefix(var_code: Column | str) -> Column:
    """Money prefix for the table of ``var_code``; empty for non-money tables."""
    c = F.col(var_code) if isinstance(var_code, str) else var_code
    table = F.substring(c, 1, 4)
    expr = F.lit("")
    for code, prefix in MONEY_PREFIX.items():
        expr = F.when(table == code, F.lit(prefix)).otherwise(expr)
    return expr


def bin_name(description: Column | str, var_code: Column | str) -> Column:
    """Readable snake-case name of a dictionary description.

    'Male: 0 to 3 years' -> 'male_0_to_3_years';
    '$12,500 to $17,499' -> 'hhinc_12500_to_hhinc_17499';
    'With cash rent: Less than $150' -> 'less_than_rent_150'.
    """
    d = F.col(description) if isinstance(description, str) else description
    s = _remove_first(d, CASH_RENT_QUALIFIER)
    s = _remove_first(s, ":")
    s = F.regexp_replace(s, ",", "")
    s = F.replace(s, F.lit("$"), money_prefix(var_code))
    s = F.regexp_replace(s, " ", "_")
    return F.lower(s)
