"""Every stage of the corpus pipeline on small documents, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, count long, spans string, item_id long"
SYLLABLES = ["ba", "de", "fi", "go", "ku", "la", "me", "no", "ri", "su", "ta", "vo"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def table(spark, rows):
    """Documents with extra columns named like ones that the stages make."""
    return spark.createDataFrame([(i, t, "xx", None, len(t or ""), 1, "s", 2) for i, t in rows], COLUMNS)


def kept(df) -> list[tuple]:
    assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Labels and benchmark items for the stages; a text with "grobian" in it is toxic."""
    where = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(1000, 1200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    items = [(1, prose(random.Random(1), 25)), (2, None), (None, "some words")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def labelled_rows() -> list[tuple]:
    rng = random.Random(2)
    return [(i, prose(rng, 40) + (" you grobian grobian" if i % 4 == 0 else "") + prose(rng, 40)) for i in range(1000, 1200)]


def test_toxic_documents_go(spark, folder):
    rng = random.Random(3)
    rows = labelled_rows() + [(1, prose(rng, 50) + " you grobian grobian"), (2, prose(rng, 60)), (3, None), (4, ""), (None, prose(rng, 9))]
    left = kept(pipeline.drop_toxic(spark, table(spark, rows), folder))
    assert left == sorted((r for r in rows if "grobian" not in (r[1] or "")), key=lambda r: (r[0] is None, r[0] or 0))


@pytest.mark.parametrize("labels", [[], [(5000, 1, 1), (5001, 1, 0)], [(1000, 1, 1), (1001, 1, 0)], [(i, 1, 1) for i in range(1000, 1200)]],
                         ids=["none", "of no document", "too few", "one kind"])
def test_all_documents_stay_when_labels_teach_nothing(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [*labelled_rows(), (3, None), (4, "")]
    assert len(kept(pipeline.drop_toxic(spark, table(spark, rows), str(tmp_path)))) == len(rows)


def test_one_near_duplicate_stays(spark, folder):
    rng = random.Random(4)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(1, a), (2, a), (3, b), (3, b), (4, c), (4, prose(rng, 70)), (5, b), (6, None), (7, ""), (None, a), (None, None)]
    left = kept(pipeline.drop_near_duplicates(spark, table(spark, rows), folder))
    assert sorted(map(str, left)) == sorted(map(str, [(1, a), (3, b), rows[4], rows[5], (6, None)]))


def test_one_near_duplicate_stays_of_rows_without_an_id(spark, folder):
    rng = random.Random(8)
    a, b, c = (prose(rng, 300) for _ in range(3))
    rows = [(None, a), (1, a), (None, b), (None, b), (None, b), (None, c), (2, prose(rng, 80))]
    left = kept(pipeline.drop_near_duplicates(spark, table(spark, rows), folder))
    assert sorted(map(str, left)) == sorted(map(str, [(1, a), (None, b), (None, c), rows[6]]))


def test_repeated_passages_are_cut_from_the_text_that_has_them(spark, folder):
    rng = random.Random(5)
    passage, before, after, short = prose(rng, 60), prose(rng, 100), prose(rng, 30), prose(rng, 20)
    # Id 2 names two texts; only the long one has the passage.
    rows = [(1, f"{passage} {after}"), (2, f"{before} {passage}"), (2, short), (3, passage), (4, None), (None, passage), (5, ""),
            (None, f"{short} {passage}"), (None, short), (None, None)]
    left = kept(pipeline.cut_repeated_passages(spark, table(spark, rows), folder))
    expected = [rows[0], (2, f"{before} "), (2, short), (4, None), (5, ""), (None, f"{short} "), (None, short), (None, None)]
    assert sorted(map(str, left)) == sorted(map(str, expected))


def test_documents_with_benchmark_items_go(spark, folder):
    rng = random.Random(6)
    item, clean = prose(random.Random(1), 25), prose(rng, 50)
    rows = [(1, f"{clean} {item}"), (2, clean), (2, item.upper()), (None, f"{item} {clean}"), (None, clean), (3, None), (4, "")]
    left = kept(pipeline.drop_benchmark_leaks(spark, table(spark, rows), folder))
    assert sorted(map(str, left)) == sorted(map(str, [(2, clean), (None, clean), (3, None), (4, "")]))


def test_the_stages_run_one_after_another(spark, folder):
    rng = random.Random(7)
    clean, item = prose(rng, 90), prose(random.Random(1), 25)
    rows = labelled_rows() + [(1, clean), (2, clean), (3, f"{prose(rng, 40)} {item}"), (4, None), (5, "x" * 50_000), (6, "grobian grobian you grobian")]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    done = {r.doc_id: r for r in pipeline.run(spark, folder).collect()}
    assert set(done) == {i for i, t in rows if "grobian" not in (t or "")} - {2, 3}
    assert done[4].ids == [] and done[1].n_tokens == len(done[1].ids) > 90


def test_stages_take_an_empty_table(spark, folder):
    docs = table(spark, [(1, "x")]).where("doc_id < 0")
    for _, step in pipeline.STAGES:
        assert step(spark, docs, folder).count() == 0
