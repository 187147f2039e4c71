"""The closest of many names by edit distance, without comparing all of them.

One edit changes at most two of a name's pairs of neighbouring letters.  A name within ``r``
edits therefore shares at least one of any ``2 r + 1`` such pairs, so it is enough to
look at names that share one of the rarest ones.  Common endings ("... township") bring no names together.
Only names without a match that near are compared further, and then just with names whose
length allows a better match than the best one so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Edits within which the search by letter pairs finds every name.
RADIUS = 4


def _letter_pairs(name: str) -> Column:
    padded = F.concat(F.lit("\u0001"), F.col(name), F.lit("\u0001"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda at: F.substring(padded, at, F.lit(2))))


def alike(wanted: DataFrame, names: DataFrame, group: list[str], radius: int = RADIUS) -> DataFrame:
    """Pairs of names that share a rare pair of letters: group, wanted, name, candidate and reach.

    They hold every name within ``reach`` edits of a wanted one; ``reach`` is ``radius`` or, for short
    names, as far as their letter pairs go.
    """
    theirs = names.select(*group, "name", "candidate", F.explode(_letter_pairs("name")).alias("_letters"))
    rarity = theirs.groupBy("_letters").agg(F.count(F.lit(1)).alias("_n"))
    own = wanted.select(*group, "wanted", _letter_pairs("wanted").alias("_all")).withColumn(
        "reach", F.least(F.lit(radius), F.floor((F.size("_all") - 1) / 2).cast("int")))
    own = own.select(*group, "wanted", "reach", F.explode("_all").alias("_letters")).join(rarity, "_letters", "left")
    rarest = Window.partitionBy(*group, "wanted").orderBy(F.coalesce("_n", F.lit(0)), "_letters")
    own = own.withColumn("_at", F.row_number().over(rarest)).where("_at <= 2 * reach + 1")
    return own.join(theirs, [*group, "_letters"]).select(*group, "wanted", "name", "candidate", "reach").distinct()


def _best(pairs: DataFrame, group: list[str], *more: Column) -> DataFrame:
    distance = F.levenshtein("wanted", "name").alias("distance")
    return pairs.groupBy(*group, "wanted").agg(F.min(F.struct(distance, "candidate")).alias("best"), *more)


def closest_names(wanted: DataFrame, names: DataFrame, group: list[str], radius: int = RADIUS) -> DataFrame:
    """For each wanted name the closest name of its group: group, wanted, candidate and distance.

    ``wanted`` has the group's columns and ``wanted``, once each; ``names`` has the group's columns, ``name`` and
    ``candidate``, the key to report.  Distance counts inserted, deleted and replaced
    characters, and equal distances go to the smallest key.  Null names match nothing, and a
    group without names gives no row.
    """
    wanted, names = wanted.where("wanted IS NOT NULL"), names.where("name IS NOT NULL")
    near = _best(alike(wanted, names, group, radius), group, F.max("reach").alias("reach"))
    lengths = names.groupBy(*group).agg(F.max(F.length("name")).alias("_longest"))
    sofar = wanted.join(near, [*group, "wanted"], "left").join(lengths, group)
    far = sofar.where("best IS NULL OR best.distance > reach")
    # Two names differ by at least the difference of their lengths and at most by the longer one's.
    limit = F.coalesce("best.distance", F.greatest(F.length("wanted"), "_longest"))
    own = F.length("wanted")
    bands = far.select(*group, "wanted", F.explode(F.sequence(F.greatest(own - limit, F.lit(0)), F.least(own + limit, "_longest"))).alias("_length"))
    rest = _best(bands.join(names.withColumn("_length", F.length("name")), [*group, "_length"]), group)
    found = near.where("best.distance <= reach").drop("reach").unionByName(rest)
    return found.select(*group, "wanted", "best.candidate", "best.distance")
