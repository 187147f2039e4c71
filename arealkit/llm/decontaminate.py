"""Benchmark decontamination: MinHash containment search by item size, checked on the shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealkit.llm.text import map_texts, plain_words, run_hashes, word_hashes
from arealkit.session import stage

# Bits of the filter that every task holds, as a power of two: 16 MB at most, however many items there are.
MOST_FILTER_BITS = 27


def _shingles(words: list[bytes], size: int, places: np.ndarray) -> list[bytes]:
    return [b" ".join(words[i : i + size]) for i in places.tolist()]


def _item_shingles(texts: list[str], shingle_words: int) -> Iterator[tuple]:
    """Number of words, number of distinct shingles, and those with their hashes."""
    for text in texts:
        words = plain_words(text)
        size = min(shingle_words, len(words))
        hashes = run_hashes(word_hashes(words), size) if words else np.empty(0, np.uint64)
        distinct = dict(zip(_shingles(words, size, np.arange(len(hashes))), hashes.view(np.int64).tolist()))
        yield len(words), len(distinct), list(distinct.items())


def _sketched(items: DataFrame, shingle_words: int, min_containment: float) -> DataFrame:
    """One row per item and distinct shingle, and whether the shingle is in the item's sketch.

    A document that contains the least part of an item's n shingles lacks n minus that many,
    so it has at least one of any set with one more.  The sketch is such a set: the
    shingles with the least hashes, but those that fewer items share go first.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    found = map_texts(items.withColumn("item", F.monotonically_increasing_id()),
                      "n_words long, n long, shingles array<struct<shingle: binary, hash: long>>",
                      lambda: lambda texts: _item_shingles(texts, shingle_words))
    found = stage(found.select("item", "item_id", "n_words", "n", F.inline("shingles")), "item-shingles")
    shared = stage(found.groupBy("shingle").agg(F.count("*").alias("items")), "shared-shingles")
    place = F.expr("row_number() over (partition by item order by items, hash, shingle)")
    least = F.ceil(F.lit(float(min_containment)) * F.col("n"))
    ranked = found.join(shared, "shingle").withColumn("in_sketch", place <= F.col("n") - least + 1)
    return stage(ranked.drop("items"), "item-sketches")


def _filter_bits(wanted: DataFrame) -> tuple[np.ndarray, int]:
    """A bitmap with a bit set for the leading bits of every shingle's hash, and how many bits those are."""
    size = min(MOST_FILTER_BITS, max(16, (64 * wanted.count()).bit_length()))
    at = wanted.select(F.shiftrightunsigned("hash", 64 - size).alias("at"))
    cells = at.groupBy(F.shiftright("at", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (size - 6), np.int64)
    bitmap[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return bitmap.view(np.uint64), size


def _known_shingles(texts: list[str], sizes: list[int], bitmap: np.ndarray, bits: int) -> Iterator[tuple]:
    """The distinct shingles of each text that pass the filter."""
    for text in texts:
        words, found = plain_words(text), set()
        hashes = word_hashes(words)
        for size in sizes:
            at = run_hashes(hashes, size) >> np.uint64(64 - bits)
            passed = bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)
            found.update(_shingles(words, size, np.flatnonzero(passed)))
        yield (list(found),)


def find_contained(docs: DataFrame, items: DataFrame, shingle_words: int = 5,
                   min_containment: float = 0.8) -> DataFrame:
    """Find documents that contain most of a benchmark item's word shingles.

    Each item has a MinHash sketch, whose length follows from the item's size so that no
    document that contains the item can miss it, however long the document is.  The documents
    are read once: a filter of bounded size passes the shingles that items may have, a small part of all.
    Those that meet a sketch make candidates, and each candidate's common shingles are
    then counted, word for word.  Neither items nor documents go through the driver.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns doc_id, item_id, n_shingles (distinct ones found) and containment, one row per
    document row and item.  Words are compared without case and punctuation.  Null, empty
    and wordless texts contain nothing and are contained in nothing; an item shorter than
    a shingle counts as one shingle.  Items without an id take no part, and repeated items count once.
    """
    wanted = _sketched(items, shingle_words, min_containment)
    short = wanted.where(F.col("n_words") < shingle_words).select("n_words").distinct().collect()
    sizes = [shingle_words, *(r.n_words for r in short)]  # short items are one shingle of their own length
    bitmap, bits = _filter_bits(wanted)

    # Rows are numbered as they are written, so that repeated ids and texts stay apart.
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    hits = map_texts(rows, "shingles array<binary>", lambda: lambda texts: _known_shingles(texts, sizes, bitmap, bits))
    hits = stage(hits.select("doc_id", "row", F.explode("shingles").alias("shingle")), "document-shingles")

    met = hits.join(wanted.where("in_sketch"), "shingle").select("row", "item").distinct()
    common = met.join(wanted.select("item", "item_id", "n", "shingle"), "item").join(hits, ["row", "shingle"])
    counted = common.groupBy("row", "item", "doc_id", "item_id", "n").agg(F.count("*").alias("n_shingles"))
    return counted.where(F.col("n_shingles") >= F.lit(float(min_containment)) * F.col("n")).select(
        "doc_id", "item_id", "n_shingles", (F.col("n_shingles") / F.col("n")).alias("containment"))
