"""Nearest neighbours by collision counting: sorted projections and windows that grow around each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Vectors and queries that one task compares on average: what bounds its memory.
VECTORS_AT_ONCE = 16_384  # a place in a block is a 16-bit number
QUERIES_AT_ONCE = 4_096
# Queries that share one pass over an index, and vectors that they count windows for at a time:
# few enough that both stay in the processor's cache.
QUERIES_TOGETHER = 32
VECTORS_TOGETHER = 1024
# The shortest vector of an index has at least this part of the longest one's length.
SIMILAR_LENGTH = 0.8


class CollisionIndex:
    """Vectors of similar length: for each of many random directions, the vectors sorted along it."""

    def __init__(self, vectors: np.ndarray, projections: int, seed: int = 11):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        longest = lengths.max() or 1.0
        # With one more coordinate all vectors are equally long, and the nearest to a
        # query is the one with the largest inner product.  The coordinate tells nothing
        # about the direction, so it must stay small.
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, projections))
        rest = np.sqrt(np.clip(1 - (lengths / longest) ** 2, 0, None))
        along = ((vectors / longest) @ self.lines[:-1] + rest[:, None] * self.lines[-1]).T.copy()
        self.sample = along[:, :: len(vectors) // 256 + 1].T.copy()
        order = np.argsort(along, axis=1)
        self.sorted = np.take_along_axis(along, order, axis=1)
        # Each vector's place in every sorted array tells whether a window holds it.
        places = np.empty(order.shape, np.uint16)
        np.put_along_axis(places, order, np.arange(len(vectors), dtype=np.uint16)[None], axis=1)
        self.places = [places[:, at : at + VECTORS_TOGETHER].copy() for at in range(0, len(vectors), VECTORS_TOGETHER)]

    def candidates(self, queries: np.ndarray, wanted: int, threshold: float) -> np.ndarray:
        """For each query, which vectors lie in its window along at least ``threshold`` of the directions.

        The windows are centred on the query and grow together until there are ``wanted``
        such vectors, or until they hold all.  They start as wide as a sample of the vectors needs.
        """
        lines, n = self.sorted.shape
        wanted, least = min(wanted, n), int(np.ceil(threshold * lines))
        centres = np.array([(query / np.linalg.norm(query)) @ self.lines[:-1] for query in queries])
        needed = [np.partition(np.abs(self.sample - centre), least - 1, axis=1)[:, least - 1] for centre in centres]
        widths = np.maximum(0.8, np.quantile(needed, wanted / n, axis=1))  # never zero, however many copies there are
        found = np.empty((len(queries), n), bool)
        growing = np.arange(len(queries))
        while len(growing):
            found[growing] = self._hits(centres[growing], widths[growing, None]) >= least
            growing = growing[np.count_nonzero(found[growing], axis=1) < wanted]
            widths[growing] *= 1.05
        return found

    def _hits(self, centres: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """For each query and vector, along how many directions the query's window holds the vector."""
        low = np.array([s.searchsorted(c) for s, c in zip(self.sorted, (centres - widths).T)])
        high = np.array([s.searchsorted(c, "right") for s, c in zip(self.sorted, (centres + widths).T)])
        # One column for each query.  Places below its window wrap around to large numbers.
        windows = list(zip(low.astype(np.uint16).T[:, :, None], (high - low).astype(np.uint16).T[:, :, None]))
        counts = np.min_scalar_type(len(self.sorted))
        return np.hstack([[np.add.reduce((places - start < size).view(np.uint8), axis=0, dtype=counts) for start, size in windows]
                          for places in self.places])


def _best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k vectors with the largest inner product, ties by smaller id."""
    rough = vectors @ query
    if len(rough) > k:
        least = np.partition(rough, -k)[-k]
        close = rough >= least - 1e-9 * (1 + abs(least))
        vectors, ids = vectors[close], ids[close]
    scores = (vectors * query).sum(axis=1)  # equal vectors get equal sums
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


class Block:
    """One block of vectors, indexed in parts of similar length."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, projections: int, threshold: float, share: float, least: int):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -lengths))
        vectors, ids, lengths = vectors[order], ids[order], lengths[order]
        self.threshold, self.parts, start = threshold, [], 0
        while start < len(ids):
            end = int(np.searchsorted(-lengths, -SIMILAR_LENGTH * lengths[start], "right"))
            wanted = max(least, int(share * (end - start)))
            index = CollisionIndex(vectors[start:end], projections) if wanted < end - start else None
            self.parts.append((lengths[start], vectors[start:end], ids[start:end], index, wanted))
            start = end

    def nearest(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the k vectors found with the largest inner product, itself left out."""
        found = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        lengths = [np.linalg.norm(query) for query in queries]
        for longest, vectors, ids, index, wanted in self.parts:
            # No inner product exceeds the product of the lengths, and all parts to come are shorter.
            still = [i for i, (best, scores) in enumerate(found)
                     if not (len(best) == k and longest * lengths[i] * (1 + 1e-9) < scores[-1])]
            if not still:
                break
            near = index.candidates(queries[still], wanted, self.threshold) if index else [True] * len(still)
            for i, mine in zip(still, near):
                at = np.flatnonzero(mine & (ids != query_ids[i]))
                more, more_scores = _best(vectors.take(at, axis=0), ids[at], queries[i], k)
                best, scores = np.append(found[i][0], more), np.append(found[i][1], more_scores)
                order = np.lexsort((best, -scores))[:k]
                found[i] = best[order], scores[order]
        return found


def _search(table: pa.Table, k: int, projections: int, threshold: float, share: float, schema: pa.Schema) -> pa.Table:
    ids = table.column("vec_id").to_numpy()
    values = table.column("embedding").combine_chunks()
    vectors = values.flatten().to_numpy().reshape(len(ids), -1)
    is_query = table.column("is_query").to_numpy()
    queries, query_ids = vectors[is_query], ids[is_query]
    vectors, ids = vectors[~is_query], ids[~is_query]
    out = []
    if len(ids) and len(queries):
        block = Block(vectors, ids, projections, threshold, share, 20 * (k + 1))
        for at in range(0, len(queries), QUERIES_TOGETHER):
            some = query_ids[at : at + QUERIES_TOGETHER]
            found = block.nearest(queries[at : at + QUERIES_TOGETHER], some, k)
            out += [(np.full(len(best), query_id), best, scores) for query_id, (best, scores) in zip(some, found)]
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, projections: int = 128,
            threshold: float = 0.6, share: float = 0.4) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, found by collision counting.

    Vectors are indexed in blocks, all of them, and in each block those of similar length
    together, so that long vectors don't hide the differences between short ones.  Along each
    of ``projections`` random directions such a part is sorted once; a query opens a window
    around itself on each and widens them all until ``share`` of the part, and 20 vectors for
    each one wanted, collide with it in a ``threshold`` part of the windows.  Those vectors are
    compared exactly, in double precision.  Parts whose vectors are too short to reach the
    results so far are passed over.  Lower ``share`` for speed, raise it for recall.

    ``vectors`` and ``queries`` have vec_id and embedding; other columns are ignored.  Returns
    query_id, rank (from 1), vec_id and score, nearest first and ties by smaller vec_id; a
    query has fewer rows if there are fewer others.  Its own vec_id is never a result.
    Null, empty and zero vectors, those with null or non-finite parts and those without an id take no part;
    vectors of different lengths are not compared.  A repeated vec_id counts once,
    with its largest embedding.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        df = df.where(f"vec_id is not null and {finite} and exists(embedding, x -> x <> 0)")
        return df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    blocks = vectors.count() // VECTORS_AT_ONCE + 1
    query_blocks = queries.count() // QUERIES_AT_ONCE + 1

    def dealt(df: DataFrame, n: int, copies: int, own: str, other: str, is_query: bool) -> DataFrame:
        return df.select("*", F.size("embedding").alias("parts"), F.lit(is_query).alias("is_query"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    both = dealt(vectors, blocks, query_blocks, "block", "query_block", False).unionByName(
        dealt(queries, query_blocks, blocks, "query_block", "block", True))
    out = StructType.fromDDL("query_id long, vec_id long, score double")
    arrow = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    found = both.groupBy("parts", "block", "query_block").applyInArrow(
        lambda table: _search(table, k, projections, threshold, share, arrow), out)
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
