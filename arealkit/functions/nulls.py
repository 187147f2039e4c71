"""Null handling that matches how the estimation rules treat missing data.

Coverage lists are hand-edited spreadsheets: an empty cell can arrive as null,
``""``, ``" "`` or ``"NA"``.  Counts follow strict arithmetic: one missing term
makes a total missing, because a partial total would silently understate a
population.  Ratios treat 0/0 as 0 (an empty area has no share) but keep a
missing side missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "empty" once surrounding spaces are trimmed.
BLANK_TOKENS = ("", "NA")


def clean_text(col: Column | str) -> Column:
    """Trim a text cell and map blank tokens to null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t.isin(*BLANK_TOKENS), F.lit(None).cast("string")).otherwise(t)


def strict_sum(col: Column | str) -> Column:
    """Sum that is null when any input row is null.

    ``count(x)`` skips nulls while ``count(1)`` does not, so the two differ
    exactly when a null is present.  Both are plain aggregates, so Spark still
    plans a partial (map-side) aggregation.  Over no rows the result is null,
    as for ``sum``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_sum_if(condition: Column, col: str) -> Column:
    """Strict sum over the rows that meet the condition; 0 if none does."""
    missing = F.count(F.when(condition & F.col(col).isNull(), 1))
    return F.when(missing == 0, F.coalesce(F.sum(F.when(condition, F.col(col))), F.lit(0)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; 0.0 when ``den`` is 0; null when either is null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.lit(0.0))
        .otherwise(n.cast("double") / d.cast("double"))
    )


def nan_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double with 0/0 giving NaN, the way a plain division would."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.lit(float("nan")))
        .otherwise(n.cast("double") / d.cast("double"))
    )


def blank_fill(col: Column | str, fill: str = " ") -> Column:
    """Write a blank placeholder for null text, as the yearly lists expect."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(fill))
