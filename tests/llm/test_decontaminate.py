"""Benchmark items in repeated, nameless and very long documents.  All texts are made up for the test."""

from __future__ import annotations

from arealkit.llm import queries

ITEM = "Which of the following rivers is the longest one of the whole northern plain, and where does it end?"
OTHER = "Which of the following rivers is the longest one of the southern hills"


def test_every_row_is_reported_over_a_folder_of_tables(spark, tmp_path):
    filler = " ".join(f"w{i}" for i in range(60_000))
    docs = [(1, f"Quiz: {ITEM.upper()}"), (1, f"Quiz: {ITEM.upper()}"), (1, ITEM), (None, ITEM), (2, f"{filler} {ITEM} {filler}"),
            (3, "Which of the following rivers is the longest one"), (4, None), (5, ""), (6, "Yes, no!"), (7, f"{ITEM} {OTHER}")]
    items = [(10, ITEM), (10, ITEM), (10, "yes no"), (11, OTHER), (12, None), (13, "..."), (None, ITEM)]
    spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, row int, item int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, shingle string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_leaks(spark, str(tmp_path)).collect()
    assert sorted(((r.doc_id or 0, r.item_id) for r in found)) == [(0, 10), (1, 10), (1, 10), (1, 10), (2, 10), (6, 10), (7, 10), (7, 11)]
    assert all(r.containment == 1 and r.n_shingles == (1 if r.doc_id == 6 else 9 if r.item_id == 11 else 15) for r in found)
