"""Ranked search against a plain computation of every score.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from arealkit.llm import lexical, queries
from arealkit.llm.lexical import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores.append((-score, i is None, i))
        out |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1) if s}
    return out


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("Ta", "é", "漢", "no", "7") for b in range(25)]
    made = [" ".join(rng.choices(words, range(125, 0, -1), k=rng.randint(1, 90))) for _ in range(400)]
    made += made[:15] * 3 + [None, "", "...", "ta0 " * 9000, "Ta0_TA0-ta0"]
    return [(i if i % 50 else None, t) for i, t in enumerate(made, 1)]


@pytest.mark.parametrize(("at_once", "most_weight"), [(1024, lexical.MOST_WEIGHT), (7, 20_000)])
def test_results_match_a_plain_search(spark, docs, monkeypatch, at_once, most_weight):
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical, "ITEMS_IN_TILE", 5)
    monkeypatch.setattr(lexical, "MOST_WEIGHT", most_weight)  # so low that long items need several matrices
    items = {i: docs[i * 9][1] for i in range(20)} | {20: None, 21: "", 22: "unknown words", 23: "ta0 " * 300, None: "Ta1 no3"}
    found = search(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item int, n int").repartition(5),
                   spark.createDataFrame([(i, t, 1) for i, t in items.items()] * 2, "item_id int, text string, score int"), k=6)
    got = found.collect()
    expected = plain_search(docs, items, 6)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_empty_tables(spark, docs):
    some, none = spark.createDataFrame(docs[:9], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert search(none, items).collect() == search(some, items.limit(0)).collect() == []


def test_query_over_a_folder_of_tables(spark, docs, tmp_path):
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", docs[3][1])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {tuple(r) for r in queries.benchmark_matches(spark, str(tmp_path)).collect()} == plain_search(docs, {"a": docs[3][1]}, 10)
