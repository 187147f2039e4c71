"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from arealkit.llm.spelling import SYMBOLS, _near, latin_words, neighbourhood, reduced, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(counts: dict[str, int], min_length: int, min_count: int, ratio: float) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v.encode()), default=None) for w in words}
    form = {w: f if f and words[f] >= ratio * words[w] else None for w, f in form.items()}
    out = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return out


def test_variants_match_all_pairs(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choices("aibéł\U0001f600", [5, 5, 3, 2, 1, 1], k=rng.randint(3, 7))): int(2 ** rng.uniform(0, 12)) for _ in range(900)}
    counts |= {"x" * 400: 9, "x" * 399 + "y": 20, "x" * 401: 90, "": 50, "alone": 4}
    # Extra columns carry names that the job uses inside, and some words come in several rows.
    rows = [(w, n - n // 2, 1, "r") for w, n in counts.items()] + [(w, n // 2, 1, "r") for w, n in counts.items()] + [(None, 7, 1, "r"), ("alone", None, 1, "r")]
    words = spark.createDataFrame(rows, "word string, n long, other int, root string")
    got = spelling_variants(words).collect()
    expected = plain_variants(counts, 5, 3, 2)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(r.form and r.root != r.form for r in got)
    assert {tuple(r) for r in spelling_variants(words, 3, 1, 1.5).collect()} == plain_variants(counts, 3, 1, 1.5)


def test_words_of_texts(spark):
    texts = [None, "", "One oNE, two-Two Été Łata 3rd", "x" * 70_000, "One oNE, two-Two"]
    docs = spark.createDataFrame([(i % 4, t, 5, "w") for i, t in enumerate(texts)], "doc_id int, text string, n int, word string")
    got = Counter((r.doc_id, r.word, r.n) for r in latin_words(docs).collect())
    expected = Counter()
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        expected.update((i % 4, w, n) for w, n in Counter(re.findall("[a-zÀ-ÿ]+", lower)).items())
    assert got == expected


def test_no_words_give_no_rows(spark):
    assert spelling_variants(latin_words(spark.createDataFrame([], "doc_id long, text string"))).collect() == []


def test_any_character_may_stand_beside_a_word(spark):
    text = "".join(f"a{chr(c)}B" for c in [*range(0xD800), *range(0xE000, 0x11000)])
    expected = Counter(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
    docs = spark.createDataFrame([(None, text), (1, None)], "doc_id long, text string")
    assert {(r.doc_id, r.word): r.n for r in latin_words(docs).collect()} == {(None, w): n for w, n in expected.items()}


def test_neighbourhoods_name_each_shape_once():
    for word in ("", "a", "aabbb", "hello", "x" * 40, "banaanna"):
        shape, *near = neighbourhood(word)
        expected = {shape[:i] + shape[i + 1 :] for i in range(len(shape))}
        expected |= {shape[:i] + s + shape[i + 1 :] for i, old in enumerate(shape) for s in SYMBOLS if s > old}
        assert shape == reduced(word) and sorted(near) == sorted(expected)


def test_neighbourhoods_are_made_for_one_side_only(spark, tmp_path):
    spark.createDataFrame([("hello", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    plan = _near(spark.read.parquet(f"{tmp_path}/words"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython [shapes(") == 1
