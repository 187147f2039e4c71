"""SimHash near-duplicates: fingerprints within a few bits, found on a grid of bit counts."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arealkit.llm.graph import components
from arealkit.llm.text import map_texts
from arealkit.session import stage

SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit i is 1 if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8)
        count += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) for every row of ``docs``."""
    return map_texts(docs.select("doc_id", "text"), "fingerprint long",
                     lambda: lambda texts: ((fingerprint(t, shingle_words),) for t in texts))


def segment_counts(bits: Column) -> Column:
    """The number of ones in each of the 16 four-bit segments, in four bits each."""
    upper, odd = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    both = F.shiftleft(bits.bitwiseAND(upper).bitwiseAND(odd), 1)
    pairs = both.bitwiseOR(bits.bitwiseXOR(upper).bitwiseAND(odd))
    low = F.lit(0x3333333333333333)
    return pairs.bitwiseAND(low) + F.shiftrightunsigned(pairs, 2).bitwiseAND(low)


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits."""
    flips = [sum(1 << i for i in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*(F.lit(f - (1 << 64) if f >> 63 else f) for f in flips))
    halfway = F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))

    # Grid search: two fingerprints within the distance lie in balls of half that
    # Manhattan distance around a common cell of segment counts.
    cells = prints.select("*", F.explode(F.array_distinct(F.transform(halfway, segment_counts))).alias("cell"))
    shared = cells.groupBy(F.col("cell").alias("met")).count().where("count > 1")
    # A merge join, as Spark takes the exploded cells to be as small as the file they come
    # from and would send them through the driver to every executor.
    near = cells.join(shared.hint("merge"), F.col("cell") == F.col("met")).drop("met", "count")

    # Exact check: they are within the distance if they reach a common bit pattern
    # by half as many flips each.  At most 64 over that many reach one pattern.
    reached = near.select("fingerprint", F.explode(F.filter(halfway, lambda x: segment_counts(x) == F.col("cell"))).alias("at"))
    groups = reached.groupBy("at").agg(F.collect_set("fingerprint").alias("nodes")).where("size(nodes) > 1")
    return groups.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by steps of ``max_distance`` bits or fewer.

    Copies are folded into one node per fingerprint first, so a group of any size
    costs no more than its different fingerprints, and no pairs of rows are made.
    ``max_distance`` is even, since the search meets halfway between two fingerprints.

    ``docs`` has doc_id and text; other columns are ignored.  One row comes back
    per row: doc_id, fingerprint and component_id, the smallest doc_id in the
    group, the text's own included.  Null and empty texts have fingerprint 0 and are linked
    like any other.  A null doc_id stays and never names a group, unless all of its
    group are null.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be an even number of bits")
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprint-nodes")
    groups = components(_links(nodes.select("fingerprint"), max_distance))
    members = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), "least_id", F.coalesce("component", "fingerprint").alias("component"))
    # Both sides are staged, so that the join reads them as they are and Spark can split a
    # group of many fingerprints.
    members = stage(members, "group-members")
    names = stage(members.groupBy("component").agg(F.min("least_id").alias("component_id")), "group-names")
    labels = members.join(names, "component").select("of", "component_id")
    # Fingerprints of copies make a small file of many rows, too many to send to every executor.
    return prints.join(labels.hint("merge"), F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")
