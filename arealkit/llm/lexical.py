"""Ranked lexical search: many short queries against all documents, by dense matrix products.

The score is BM25 with k1 = 0.8 and b = 0.75 in whole numbers, so that equal documents get equal
scores on every machine: a term's weight is in thousandths, its impact on a
document in millionths.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arealkit.llm.text import limit_batches, map_texts, plain_words
from arealkit.session import drop_staged, stage

# Items that are searched for in one pass over the documents, and items of one matrix.
ITEMS_AT_ONCE = 1024
ITEMS_IN_TILE = 64

MOST_IMPACT = 10**6
# A document's score is exact in floating point while it stays within 2**53.
MOST_WEIGHT = 2**53 // MOST_IMPACT


class Tile:
    """Some items over the terms that they have: a row for each term and a column for each item."""

    def __init__(self, first: int, terms: list[Counter], weight: np.ndarray):
        self.items = slice(first, first + len(terms))
        self.used = np.array(sorted(set().union(*terms)), np.int64)
        self.place = np.full(len(weight) + 1, -1)
        self.place[self.used] = np.arange(len(self.used))
        left = np.zeros((len(self.used), len(terms)), np.int64)
        for column, counts in enumerate(terms):
            for term, n in counts.items():
                left[self.place[term], column] = n * weight[term]
        # Longer items are spread over several matrices, each of which keeps their scores exact.
        self.matrices = []
        while left.any():
            part = np.clip(MOST_WEIGHT - (np.cumsum(left, 0) - left), 0, left)
            self.matrices.append(part.astype(np.float64))
            left -= part

    def scores(self, n_docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The score of each document (row) for each item (column)."""
        at = self.place[term]
        dense = np.zeros((n_docs, len(self.used)))
        dense[doc[at >= 0], at[at >= 0]] = impact[at >= 0]
        return sum(((dense @ m).astype(np.int64) for m in self.matrices), np.zeros((n_docs, self.items.stop - self.items.start), np.int64))


def _first_k(found: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    """The ``k`` best rows of each item, equal scores by doc_id, and the place of each row in its item."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    item = found.column("item").to_numpy()
    place = np.arange(len(item)) - np.searchsorted(item, item)
    return found.filter(pa.array(place < k)), place[place < k]


def _search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best documents for a block of items, staged: item (its place in the block), doc_id, score and rank."""
    found = [Counter(plain_words(i.text)) for i in items]
    vocabulary = {word: at for at, word in enumerate(sorted(set().union(*found)))}

    def make():
        def count(texts: list[str]) -> Iterator[tuple[int, list[int], list[int]]]:
            for words in map(plain_words, texts):
                counts = Counter(words)
                known = counts.keys() & vocabulary.keys()
                yield len(words), [vocabulary[w] for w in known], [counts[w] for w in known]

        return count

    counted = stage(map_texts(docs, "n long, terms array<int>, counts array<int>", make), "term-counts")
    n_docs, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    found = [Counter({vocabulary[w]: n for w, n in counts.items()}) for counts in found]
    tiles = [Tile(at, found[at : at + ITEMS_IN_TILE], weight) for at in range(0, len(found), ITEMS_IN_TILE)]

    schema = StructType().add("item", "integer").add("score", "long").add(docs.schema["doc_id"])
    arrow, n_items = to_arrow_schema(schema), len(items)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, least = arrow.empty_table(), np.ones(n_items, np.int64)  # least: what a document must reach
        for batch in batches:
            terms, doc_ids = batch.column("terms"), batch.column("doc_id").cast(arrow.field("doc_id").type)
            doc = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
            tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
            relative = 25 + 75 * batch.column("n").to_numpy() * n_docs // max(length, 1)
            impact = 1000 * MOST_IMPACT * tf // (1000 * tf + 8 * relative[doc])
            for tile in tiles:
                scores = tile.scores(batch.num_rows, doc, terms.flatten().to_numpy(), impact)
                row, item = np.nonzero(scores >= least[tile.items])
                more = [pa.array(item + tile.items.start, pa.int32()), pa.array(scores[row, item]), doc_ids.take(pa.array(row))]
                top = pa.concat_tables([top, pa.Table.from_arrays(more, schema=arrow)])
            top, place = _first_k(top, k)
            full = place == k - 1
            least[top.column("item").to_numpy()[full]] = top.column("score").to_numpy()[full]
        yield from top.to_batches()

    ranked = counted.where("size(terms) > 0").mapInArrow(best, schema).withColumn("part", F.spark_partition_id() % 100)
    for key in (["item", "part"], ["item"]):  # in two steps, however many tasks there are
        order = Window.partitionBy(*key).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ranked = stage(ranked.drop("part"), "ranked")
    drop_staged(counted)
    return ranked


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.  Up to ``k`` rows
    come back per item: item_id, rank (from 1), doc_id and score, best first, equal
    scores by ascending doc_id (null last).  Only documents that share a term with the item
    are returned.  Repeated rows of ``docs`` count as documents of their own; different texts of one item are
    searched for together.  Null and empty texts match nothing.

    The driver holds one block of items at a time, never any documents, and each block takes one
    pass over all texts.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    docs = docs.select("doc_id", "text")
    items = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    items = stage(items, "items")
    ids = StructType().add("item", "integer").add(items.schema["item_id"])
    found = []
    for block in batched(items.toLocalIterator(), ITEMS_AT_ONCE):
        names = spark.createDataFrame([(at, i.item_id) for at, i in enumerate(block)], ids)
        found.append(_search_block(docs, block, k).join(names, "item").select("item_id", "rank", "doc_id", "score"))
    result = StructType([items.schema["item_id"]]).add("rank", "integer").add(docs.schema["doc_id"]).add("score", "long")
    return reduce(DataFrame.unionAll, found, spark.createDataFrame([], result))
