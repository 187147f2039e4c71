"""The closest name by edit distance against a comparison of all pairs.  All names are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from arealkit.operators.names import alike, closest_names


def made_names(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["al", "ber", "cor", "dan", "el", "fal", "gri", "hol", "is", "jor", "ken", "lom", "mor", "nes", "ost", "pel", "qu", "ré", "sta", "ton"]
    return ["".join(rng.choices(parts, k=rng.randint(2, 4))) + rng.choice([" township", " village", " city", ""]) for _ in range(n)]


def edited(name: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "é"]) + name[at + rng.randint(0, 1) :]
    return name


def tables(spark, n: int):
    rng = random.Random(3)
    current = [("a" if i % 3 else "b", name, f"K{i:05}") for i, name in enumerate(made_names(n, 1))] + [("b", None, "K9"), ("b", "", "K8")]
    gone = {(g, edited(name, rng)) for g, name, _ in rng.sample(current[:n], n // 4)} | {("a", "ü"), ("a", ""), ("b", "nothing alike 0123456789"), ("c", "alone"), ("a", None)}
    return (spark.createDataFrame(list(gone), "grp string, wanted string"), spark.createDataFrame(current, "grp string, name string, candidate string"))


def test_closest_names_match_all_pairs(spark):
    wanted, names = tables(spark, 400)
    expected = wanted.join(names.where("name IS NOT NULL"), "grp").groupBy("grp", "wanted").agg(
        F.min(F.struct(F.levenshtein("wanted", "name").alias("distance"), "candidate")).alias("best")).where("wanted IS NOT NULL")
    expected = sorted(map(tuple, expected.select("grp", "wanted", "best.candidate", "best.distance").collect()))
    for radius in (1, 4):
        assert sorted(map(tuple, closest_names(wanted, names, ["grp"], radius).collect())) == expected
    assert closest_names(wanted, names.limit(0), ["grp"]).collect() == closest_names(wanted.limit(0), names, ["grp"]).collect() == []


def test_few_pairs_are_compared(spark):
    wanted, names = tables(spark, 4000)
    everything = wanted.join(names, "grp").count()
    assert alike(wanted, names, ["grp"], 2).count() < everything / 5
