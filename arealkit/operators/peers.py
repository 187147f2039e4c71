"""The nearest peers of every row by a few features: an exact search that compares neighbouring regions only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from arealkit.session import stage

# Distinct points per region on average, and the most regions, as a power of two.
POINTS_IN_REGION = 2048
MOST_SPLITS = 14
# Points that decide where the regions' borders run; they have no effect on results.
SAMPLE = 50_000
# Distances held at one time while regions are compared.
DISTANCES_AT_ONCE = 1 << 20


def standardised(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` whose features are all known, with ``at``: the features less their mean, in standard deviations.

    A feature that is equal in all rows counts as 0.
    """
    known = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in features)
    rows = stage(rows.where(known), "peers")
    parts = [agg(f).cast("double").alias(f"{name}_{f}") for f in features
             for name, agg in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]
    of = rows.agg(*parts).first()
    return rows.withColumn("at", F.array(*[
        (F.col(f) - of[f"mean_{f}"]) / of[f"sd_{f}"] + 0.0 if of[f"low_{f}"] != of[f"high_{f}"] else F.lit(0.0) for f in features]))


class Regions:
    """A space cut in half again and again, each time across the widest side of the points in it."""

    def __init__(self, sample: np.ndarray, splits: int):
        low, high = np.full((1, sample.shape[1]), -np.inf), np.full((1, sample.shape[1]), np.inf)
        self.cuts, parts = [], [sample]
        for _ in range(splits):
            side = np.array([np.ptp(p, axis=0).argmax() if len(p) else 0 for p in parts])
            cut = np.array([np.median(p[:, s]) if len(p) else 0.0 for p, s in zip(parts, side)])
            self.cuts.append((side, cut))
            parts = [half for p, s, c in zip(parts, side, cut) for half in (p[p[:, s] <= c], p[p[:, s] > c])]
            low, high, at = low.repeat(2, axis=0), high.repeat(2, axis=0), np.arange(len(side))
            high[2 * at, side], low[2 * at + 1, side] = cut, cut
        self.low, self.high = low, high

    def of(self, points: np.ndarray) -> np.ndarray:
        """The region that each point is in."""
        region = np.zeros(len(points), np.int64)
        for side, cut in self.cuts:
            region = 2 * region + (points[np.arange(len(points)), side[region]] > cut[region])
        return region

    def within(self, point: np.ndarray, distance: float) -> np.ndarray:
        """The regions that reach to within ``distance`` of the point."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        # A little more, so that rounding loses no region at exactly that distance.
        return np.flatnonzero((gap * gap).sum(axis=1) <= distance * distance * (1 + 1e-9))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _compare(visits: pa.Table, points: pa.Table, wanted: int, schema: pa.Schema) -> pa.Table:
    """For each visit the ``wanted`` nearest points of the region, ties by their first member."""
    if not visits.num_rows or not points.num_rows:
        return schema.empty_table()
    members = points.column("members").to_pylist()
    points = points.take(sorted(range(len(members)), key=lambda i: tuple(members[i][0].values())))
    places, here, limits = _matrix(points.column("at")), _matrix(visits.column("point")), visits.column("reach").to_numpy()
    out, last, step = [], min(wanted, len(places)) - 1, max(1, DISTANCES_AT_ONCE // len(places))
    for start in range(0, len(here), step):
        some = here[start : start + step]
        squares = np.zeros((len(some), len(places)))
        for one, other in zip(some.T, places.T):
            squares += (one[:, None] - other) ** 2
        far = np.sqrt(squares)
        rows, columns = np.nonzero(far <= np.minimum(np.partition(far, last, axis=1)[:, last], limits[start : start + step])[:, None])
        order = np.lexsort((columns, far[rows, columns], rows))
        rows, columns = rows[order], columns[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < wanted
        rows, columns = rows[kept], columns[kept]
        out.append(pa.table([visits.column("point").take(rows + start), pa.array(far[rows, columns]),
                             points.column("members").take(columns)], names=schema.names).cast(schema))
    return pa.concat_tables(out)


def nearest_peers(rows: DataFrame, key: list[str], features: list[str], k: int = 5) -> DataFrame:
    """For every row the ``k`` others nearest to it by their standardised features.

    Rows with equal features are one point, of which only the first k + 1 can be anyone's peers.
    Space is cut into regions of a few thousand points.  Each point is compared with those
    of its own region first; how far it must look after that tells which other regions it
    visits.  The result is that of comparing all pairs.

    ``key`` identifies a row and is never null.  Returns the key, ``rank`` from 1, ``peer`` (a struct of the
    other row's key) and ``distance``, the straight line between them; ties go by key.  Rows with an
    unknown feature take no part, and there are fewer peers if there are fewer other rows.
    """
    rows = standardised(rows.select(*key, *features), features).select(F.struct(*key).alias("row"), "at")
    first = rows.withColumn("place", F.expr("row_number() over (partition by at order by row)")).where(F.col("place") <= k + 1)
    points = stage(first.groupBy("at").agg(F.array_sort(F.collect_list("row")).alias("members")), "peer-points")
    n_points = points.count()
    splits = min(MOST_SPLITS, max(0, (n_points - 1) // POINTS_IN_REGION).bit_length())
    sample = points.where(F.pmod(F.xxhash64("at"), F.lit(n_points // SAMPLE + 1)) == 0).select("at").toArrow() if splits else None
    regions = Regions(_matrix(sample.column("at")) if splits else np.empty((0, len(features))), splits)

    @F.arrow_udf("long")
    def region_of(at: pa.Array) -> pa.Array:
        return pa.array(regions.of(_matrix(at)))

    placed = stage(points.withColumn("region", region_of("at")), "peer-regions")
    members = placed.schema["members"].dataType
    out = StructType().add("at", ArrayType(DoubleType())).add("distance", "double").add("members", members)
    arrow = to_arrow_schema(out)

    def search(visits: DataFrame) -> DataFrame:
        return visits.groupBy("visited").cogroup(placed.groupBy("region")).applyInArrow(
            lambda mine, theirs: _compare(mine, theirs, k + 1, arrow), out)

    found = search(placed.select(F.col("at").alias("point"), F.col("region").alias("visited"), F.lit(float("inf")).alias("reach")))
    if splits:
        found = stage(found, "peers-nearby")
        reach = F.when(F.count("*") > k, F.max("distance")).otherwise(float("inf"))
        near = found.groupBy("at").agg(reach.alias("reach"))
        visit = StructType().add("point", ArrayType(DoubleType())).add("visited", "long").add("reach", "double")
        visit_arrow = to_arrow_schema(visit)

        def other_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, reach = _matrix(batch.column("at")), batch.column("reach").to_numpy()
                own = regions.of(at)
                visited = [w[w != o] for w, o in zip(map(regions.within, at, reach), own)]
                rows = np.repeat(np.arange(len(at)), list(map(len, visited)))
                if len(rows):
                    columns = [batch.column("at").take(pa.array(rows)), pa.array(np.concatenate(visited)), pa.array(reach[rows])]
                    yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, visit_arrow)], schema=visit_arrow)

        found = found.unionByName(search(near.mapInArrow(other_regions, visit)))

    each = found.select("at", F.transform("members", lambda m: F.struct(F.col("distance"), m.alias("peer"))).alias("peers"))
    nearest = each.groupBy("at").agg(F.slice(F.array_sort(F.flatten(F.collect_list("peers"))), 1, k + 1).alias("peers"))
    # Staged, so that the join reads it as it is and Spark can split a point with many rows.
    joined = rows.join(stage(nearest, "nearest-peers"), "at")
    others = F.slice(F.filter("peers", lambda p: p["peer"] != F.col("row")), 1, k)
    return joined.select("row", F.posexplode(others).alias("place", "found")).select(
        "row.*", (F.col("place") + 1).alias("rank"), "found.peer", "found.distance")
