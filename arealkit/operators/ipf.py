"""Iterative proportional fitting of many two-way tables at once, on Spark.

Each problem (a state and estimate family) is a table: rows are units, columns
bins.  Given row margins ``R``, column margins ``C`` and a seed ``s``, each
iteration scales every column to its margin, then every row to its margin,
until ``max(sum|1 - row factor|, sum|1 - column factor|) <= closure`` or
``maxiter`` iterations have run.  Zeros in seed and margins are replaced by
0.001 first (after the margins were checked to agree), so no division by zero
can occur.

Factor form.  After any iteration the table equals ``s[r,c] * a[r] * b[c]``,
and because the row step comes last, ``a[r] = R[r] / sum_c s[r,c] * b[c]``.
So the whole state of a problem is its column-factor vector ``b`` (one value
per bin), and one iteration is::

    colsum[c] = sum_r s[r,c] * a(b_prev)[r]      (distributed aggregation)
    b[c]      = C[c] / colsum[c]                 (tiny, per problem)

Each pass is a single Spark job: unit rows (seed bins as an array, margin as a
column) are joined to the broadcast factor table (one row per active problem,
bounded by states x families), every row computes its own ``a`` locally and
emits its scaled bins, and a grouped aggregation with map-side combining
produces the column sums.  No problem is ever gathered into one task: a state
with a third of all units is spread over all tasks like any other.  The
driver only keeps the factor vectors, whose size does not grow with the data.
The same pass also returns ``sum |1 - a_new/a_old|`` of the previous iteration,
so the stopping test costs no extra job.

Converged problems drop out of later passes (their factor row is no longer
sent), so each problem's result and iteration count equal a solo run.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arealkit.session import keep
from pyspark.sql import types as T

# Default iteration cap, closure and zero replacement of the calibration.
MAXITER = 50
CLOSURE = 0.0001
ZERO_REPLACEMENT = 0.001

PROBLEM = ["STUSAB", "family"]

_FINAL_SCHEMA = T.StructType([
    T.StructField("STUSAB", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("b_final", T.ArrayType(T.DoubleType())),
    T.StructField("fitted", T.IntegerType()),
])

_DIAG_SCHEMA = T.StructType([
    T.StructField("STUSAB", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("tolerance", T.DoubleType()),
    T.StructField("zero_seed", T.LongType()),
    T.StructField("zero_rows", T.LongType()),
    T.StructField("zero_cols", T.LongType()),
])


@dataclass
class FitResult:
    """Outputs of :func:`fit`.

    ``cells``: ``(STUSAB, family, unit_id, pos, value, fitted)`` — value is the
    fitted cell, or the untouched seed when the problem was not fitted.
    ``gate``: per problem margins, row counts and whether it was fitted.
    ``diagnostics``: per fitted problem iterations, tolerance and zero counts.
    """

    cells: DataFrame
    gate: DataFrame
    diagnostics: DataFrame


def _replace_zero(c):
    return F.when(c == 0, F.lit(ZERO_REPLACEMENT)).otherwise(c)


def _dot(seed_col, b_col):
    return F.aggregate(F.zip_with(seed_col, b_col, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def problem_summary(rows: DataFrame, col_controls: DataFrame) -> DataFrame:
    """Gate inputs per problem: margin totals, unmatched rows, nulls and zeros.

    ``rows``: ``(STUSAB, family, unit_id, seed, row_control, has_control)``;
    ``col_controls``: ``(STUSAB, family, col_control)``.
    """
    per = rows.groupBy(*PROBLEM).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(~F.col("has_control"), 1).otherwise(0)).alias("n_unmatched"),
        F.sum(F.when(F.col("row_control").isNull(), 1).otherwise(0)).alias("_null_rows"),
        F.sum(F.col("row_control")).alias("_row_sum"),
        F.sum(F.when(F.col("seed").isNull() | F.exists("seed", lambda x: x.isNull()), 1).otherwise(0))
        .alias("_null_seed_rows"),
        F.sum(F.size(F.filter("seed", lambda x: x == 0))).alias("zero_seed"),
        F.sum(F.when(F.col("row_control") == 0, 1).otherwise(0)).alias("zero_rows"),
    )
    cols = col_controls.select(
        *PROBLEM,
        F.col("col_control"),
        F.exists("col_control", lambda x: x.isNull()).alias("_null_cols"),
        F.aggregate("col_control", F.lit(0.0), lambda acc, v: acc + v).alias("_col_sum"),
        F.size(F.filter("col_control", lambda x: x == 0)).alias("zero_cols"),
    )
    j = per.join(cols, PROBLEM, "left")
    row_total = F.when(F.col("_null_rows") == 0, F.col("_row_sum"))
    col_total = F.when(F.col("col_control").isNotNull() & ~F.col("_null_cols"), F.col("_col_sum"))
    gate = (
        (F.col("n_unmatched") == 0) & (F.col("_null_seed_rows") == 0)
        & row_total.isNotNull() & col_total.isNotNull() & (row_total == col_total)
    )
    return j.select(
        *PROBLEM,
        row_total.alias("row_total"),
        col_total.alias("col_total"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_unmatched").cast("bigint").alias("n_unmatched"),
        F.coalesce(gate, F.lit(False)).alias("gate"),
        F.col("col_control"),
        F.col("zero_seed").cast("bigint").alias("zero_seed"),
        F.col("zero_rows").cast("bigint").alias("zero_rows"),
        F.coalesce(F.col("zero_cols"), F.lit(0)).cast("bigint").alias("zero_cols"),
    )


_FACTOR_MAP_TYPE = T.MapType(T.StringType(), T.StructType([
    T.StructField("c", T.ArrayType(T.DoubleType())),
    T.StructField("p", T.ArrayType(T.DoubleType())),
]))


def _json_number(v) -> str:
    v = float(v)
    if math.isfinite(v):
        return repr(v)
    return "NaN" if math.isnan(v) else ("Infinity" if v > 0 else "-Infinity")


def _factor_map(factor_rows) -> F.Column:
    """Map ``problem -> (b_cur, b_prev)`` for the active problems, as one constant.

    The map holds one short vector pair per problem (bounded by states x
    families, never by data volume), so it travels inside the plan and the
    pass needs no broadcast job of its own.  It is written as a single JSON
    string literal that the optimizer folds once, which keeps the plan small
    however many problems are active; ``repr`` of a float is its shortest
    exact decimal form, so every factor arrives unchanged.
    """
    entries = []
    for stusab, fam, b_cur, b_prev in factor_rows:
        c = ", ".join(_json_number(v) for v in b_cur)
        p = ", ".join(_json_number(v) for v in b_prev)
        entries.append(f'"{stusab}|{fam}": {{"c": [{c}], "p": [{p}]}}')
    return F.from_json(F.lit("{" + ", ".join(entries) + "}"), _FACTOR_MAP_TYPE)


def _pass(prepared: DataFrame, factor_rows, pass_no: int) -> list:
    """One pass over the rows of the active problems; returns per-problem sums."""
    f = _factor_map(factor_rows)[F.concat_ws("|", F.col("STUSAB"), F.col("family"))]
    j = prepared.select(*PROBLEM, "s", "R", f.alias("_f")).where(F.col("_f").isNotNull())
    a_cur = F.lit(1.0) if pass_no == 1 else F.col("R") / _dot(F.col("s"), F.col("_f.c"))
    a_prev = F.lit(1.0) if pass_no <= 2 else F.col("R") / _dot(F.col("s"), F.col("_f.p"))
    j = j.select(*PROBLEM, "s", a_cur.alias("a_cur"), a_prev.alias("a_prev"))
    row_dev = F.lit(0.0) if pass_no == 1 else F.abs(1 - F.col("a_cur") / F.col("a_prev"))
    items = F.concat(
        F.array(F.struct(F.lit(-1).alias("pos"), row_dev.alias("v"))),
        F.transform("s", lambda x, i: F.struct(i.alias("pos"), (x * F.col("a_cur")).alias("v"))),
    )
    sums = (
        j.select(*PROBLEM, F.explode(items).alias("it"))
        .groupBy(*PROBLEM, F.col("it.pos").alias("pos"))
        .agg(F.sum("it.v").alias("v"))
    )
    return sums.collect()


class SavedPasses:
    """The factor vectors after each pass of a fit, so that a stopped run can go on where it was.

    They are kept as one row a pass in a table at ``path``, and only used again for problems with the
    same margins, size and zeros.  A few short vectors per problem are all that is stored.
    """

    def __init__(self, spark: SparkSession, path: str, summary: list[Row]):
        self.spark, self.path = spark, path
        self.problems = hashlib.sha256("\n".join(sorted(map(str, summary))).encode()).hexdigest()

    def last(self) -> tuple[int, dict, dict]:
        """Number, state and results of the last pass that was saved for these problems."""
        try:
            saved = self.spark.read.schema("problems string, pass int, state string").parquet(self.path)
            row = saved.where(F.col("problems") == self.problems).orderBy(F.desc("pass")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        if row is None:
            return 0, {}, {}
        state, results = json.loads(row.state)
        return row["pass"], {
            tuple(key): {"C": np.array(c), "b": [np.array(v) for v in b], "colcheck": colcheck, "done": done}
            for key, c, b, colcheck, done in state
        }, {tuple(key): (np.array(b), iterations, check) for key, b, iterations, check in results}

    def save(self, pass_no: int, state: dict, results: dict) -> None:
        stored = json.dumps([
            [[key, st["C"].tolist(), [b.tolist() for b in st["b"]], st["colcheck"], st["done"]] for key, st in state.items()],
            [[key, b.tolist(), iterations, check] for key, (b, iterations, check) in results.items()]])
        row = self.spark.createDataFrame([(self.problems, pass_no, stored)], "problems string, pass int, state string")
        row.coalesce(1).write.mode("append").parquet(self.path)


def fit(spark: SparkSession, rows: DataFrame, col_controls: DataFrame,
        maxiter: int = MAXITER, closure: float = CLOSURE, saved_passes: str | None = None) -> FitResult:
    """Fit every problem of ``rows`` to its margins, or keep its seed when they disagree.

    ``rows``: ``(STUSAB, family, unit_id, seed array<double>, row_control double,
    has_control boolean)``, one row per unit of each problem.
    ``col_controls``: ``(STUSAB, family, col_control array<double>)``.
    A problem is fitted only when every seed and margin is present, every row
    has a margin, and the row margins sum exactly to the column margins.
    With ``saved_passes``, a path, each pass is saved there, and a run that was stopped
    goes on after its last saved pass.
    """
    # Rows are read once per pass; keep them cached (their lineage is short:
    # the checkpointed seeds plus a join, so a lost block is cheap to rebuild).
    rows = keep(rows)
    summary = problem_summary(rows, col_controls).collect()

    # Driver-side state: one factor vector per problem (bounded by states x families).
    state = {}
    for p in summary:
        if p["gate"]:
            c = np.array(p["col_control"], dtype=float)
            c[c == 0] = ZERO_REPLACEMENT
            state[(p["STUSAB"], p["family"])] = {
                "C": c, "b": [np.ones_like(c)], "colcheck": [], "done": False,
            }

    prepared = rows.select(
        *PROBLEM, "unit_id",
        F.transform("seed", _replace_zero).alias("s"),
        _replace_zero(F.col("row_control")).alias("R"),
    )

    results = {}
    pass_no = 0
    if saved_passes:
        passes = SavedPasses(spark, saved_passes, summary)
        pass_no, saved_state, results = passes.last()
        state.update(saved_state)
    while any(not st["done"] for st in state.values()):
        pass_no += 1
        active = [(k, st) for k, st in state.items() if not st["done"]]
        factor_rows = []
        for (stusab, fam), st in active:
            b_cur = st["b"][-1]
            b_prev = st["b"][-2] if len(st["b"]) > 1 else b_cur
            factor_rows.append((stusab, fam, b_cur.tolist(), b_prev.tolist()))
        sums = {}
        for r in _pass(prepared, factor_rows, pass_no):
            sums.setdefault((r["STUSAB"], r["family"]), {})[r["pos"]] = r["v"]
        for key, st in active:
            got = sums.get(key, {})
            n = len(st["C"])
            colsum = np.array([got.get(i, 0.0) for i in range(n)], dtype=float)
            b_cur = st["b"][-1]
            with np.errstate(divide="ignore", invalid="ignore"):
                b_new = st["C"] / colsum
                st["colcheck"].append(float(np.sum(np.abs(1 - b_new / b_cur))))
            if pass_no >= 2:
                it = pass_no - 1
                check = max(float(got.get(-1, 0.0)), st["colcheck"][it - 1])
                if not check > closure or it >= maxiter:
                    st["done"] = True
                    results[key] = (st["b"][it], it, check)
                    continue
            # b[t] is the column factor vector after iteration t (b[0] = ones);
            # at most maxiter + 1 short vectors per problem.
            st["b"].append(b_new)
        if saved_passes:
            passes.save(pass_no, state, results)

    final_rows = [(k[0], k[1], v[0].tolist(), 1) for k, v in results.items()]
    final = spark.createDataFrame(final_rows, _FINAL_SCHEMA)
    diag_rows = []
    by_key = {(p["STUSAB"], p["family"]): p for p in summary}
    for key, (_, iters, tol) in results.items():
        p = by_key[key]
        diag_rows.append((key[0], key[1], int(iters), float(tol),
                          int(p["zero_seed"] or 0), int(p["zero_rows"] or 0), int(p["zero_cols"] or 0)))
    diagnostics = spark.createDataFrame(diag_rows, _DIAG_SCHEMA)

    with_factors = rows.join(F.broadcast(final), PROBLEM, "left")
    s = F.transform("seed", _replace_zero)
    a = _replace_zero(F.col("row_control")) / _dot(s, F.col("b_final"))
    fitted_vals = F.transform(
        s, lambda x, i: x * F.col("_a") * F.element_at(F.col("b_final"), i + 1))
    cells = (
        with_factors.withColumn("_a", a)
        .select(
            *PROBLEM, "unit_id",
            F.when(F.col("fitted") == 1, fitted_vals).otherwise(F.col("seed")).alias("_vals"),
            F.coalesce(F.col("fitted"), F.lit(0)).cast("int").alias("fitted"),
        )
        .select(*PROBLEM, "unit_id", "fitted", F.posexplode("_vals").alias("pos", "value"))
        .select(*PROBLEM, "unit_id", "pos", "value", "fitted")
    )
    gate = spark.createDataFrame(
        [(p["STUSAB"], p["family"], p["row_total"], p["col_total"], p["n_rows"], p["n_unmatched"],
          1 if (p["STUSAB"], p["family"]) in results else 0) for p in summary],
        "STUSAB string, family string, row_total double, col_total double, n_rows bigint, "
        "n_unmatched bigint, fitted int",
    )
    return FitResult(cells=cells, gate=gate, diagnostics=diagnostics)
