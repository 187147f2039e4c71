"""The training-data jobs against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from arealkit.llm import queries, simhash
from arealkit.llm.decontaminate import find_contained
from arealkit.llm.graph import components
from arealkit.llm.licences import PHRASES, scan_licences
from arealkit.llm.neighbours import nearest
from arealkit.llm.passages import repeated_passages, without_repeats
from arealkit.llm.pieces import encode_pieces
from arealkit.llm.quality import fit_quality, score_quality
from arealkit.llm.sharding import assign_shards
from arealkit.llm.simhash import _links, near_duplicates
from arealkit.llm.text import Memo, plain_words
from arealkit.llm.token_counts import Counter as TokenCounter
from arealkit.llm.token_counts import count_tokens
from arealkit.llm.toxicity import fit_toxicity, toxicity

# Extra columns carry names that the jobs use inside.
DOCS = "doc_id long, text string, node long, hash string, label string"
ODD_TEXTS = [None, "", " ", "\n", "a", "a b", "▁x ▁", "  two  spaces \n\n tab\t end ", "naïve ÉCOLE 漢字 😀\x00\x1f", "<|endoftext|> <s>",
             "x" * 5000, "don't  Don'T 1234 ½ ٣", "A b c\x85d \r\n e"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["th", "er", "on", "an", "re", "he", "ing", "É"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "h", "l") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Clean texts, exact and near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    clean = [" ".join(words(rng, rng.randint(20, 400))) for _ in range(60)]
    near = [" ".join(w if i != at else "changed" for i, w in enumerate(clean[0].split())) for at in range(0, 20, 2)]
    passage = " ".join(words(rng, 64))
    shared = [" ".join([*words(rng, rng.randint(0, 90)), passage, *words(rng, rng.randint(0, 90))]) for _ in range(12)]
    return [*ODD_TEXTS, *clean, *near, *clean[:5], *clean[:5], *shared, " ".join(["again and"] * 300)]


def test_licences_match_a_plain_search(spark):
    rng = random.Random(1)
    parts = [*PHRASES.values(), "Released under the MIT License.", "all rights", "CC-BY", "general public", "word", "License", "rights"]
    made = [*ODD_TEXTS, *("\n".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(200))]
    rows = {r.doc_id: r for r in scan_licences(table(spark, made)).collect()}
    assert len(rows) == len(made)
    for i, text in enumerate(made):
        found = plain_words(text)
        expected = sorted((at, label) for label, phrase in PHRASES.items() for at in range(len(found))
                          if found[at : at + len(phrase.split())] == phrase.encode().split())
        assert [(p.first_word, p.label) for p in rows[i].phrases] == expected
        assert rows[i].n_words == len(found)
        assert (b"released under the mit license" in b" ".join(found)) <= ("mit" in {s.label for s in rows[i].spans})


def test_a_notice_with_a_changed_word_is_still_found(spark):
    made = ["x Permission is hereby granted, free of charge, to any individual obtaining a copy of this software and "
            "associated documentation files, to deal in the software without restriction y", "permission to copy a file"]
    one, other = scan_licences(table(spark, made)).orderBy("doc_id").collect()
    assert [(s.label, s.first_word) for s in one.spans] == [("mit", 1)]
    assert 0.75 <= one.spans[0].coverage < 1 and not other.spans


def plain_fingerprint(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(n: int, linked) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(a):
                if label[a] != label[b] and linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_near_duplicates_match_all_pairs(spark, texts):
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = sorted(near_duplicates(table(spark, texts)).collect())
    assert [r.fingerprint % (1 << 64) for r in rows] == prints
    assert [r.component_id for r in rows] == expected
    assert len(set(expected)) < len(texts) - 15


def test_near_duplicates_are_linked_through_texts_without_an_id(spark, monkeypatch):
    # Each text stands for its fingerprint: 1 and 2 are linked only through a text without an id.
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, _: docs.selectExpr("doc_id", "cast(text as long) as fingerprint"))
    top = -(1 << 63)
    rows = [(2, top), (None, top + 3), (1, top + 15), (3, 31 << 40), (3, 31 << 50), (None, 31 << 20), (None, 7 << 20), (4, 7 << 50)]
    docs = spark.createDataFrame([(i, str(f)) for i, f in rows], "doc_id long, text string")
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(docs).collect()}
    assert got == dict(zip(rows, [1, 1, 1, 3, 3, None, None, 3], strict=True))


def test_cells_of_fingerprints_are_not_sent_through_the_driver(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    plan = _links(spark.read.parquet(f"{tmp_path}/prints"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, None), (2, 1), (1, 2), (1, 2)]
    rows = components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (2, 1)] + [(i, 100) for i in range(100, 161)]


def test_passages_match_all_windows(spark, texts):
    split = [(t or "").encode().split() for t in texts]
    first: dict[tuple, int] = {}
    covered = Counter()
    for i, found in enumerate(split):
        marks = set()
        for at in range(len(found) - 49):
            if first.setdefault(tuple(found[at : at + 50]), i) < i:
                marks |= set(range(at, at + 50))
        covered[i] = marks
    got = {i: set() for i in range(len(texts))}
    for r in repeated_passages(table(spark, texts)).collect():
        got[r.doc_id] |= set(range(r.first_word, r.first_word + r.n_words))
        assert r.kept_doc_id < r.doc_id
    assert got == dict(covered)
    left = {r.doc_id: r.text for r in without_repeats(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        if not covered[i]:
            assert left[i] == text
        else:
            kept = [w for at, w in enumerate(split[i]) if at not in covered[i]]
            assert left.get(i, "").encode().split() == kept and (i in left) == bool(kept)


def test_pieces_match_the_library(spark, texts):
    model = queries.tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    rows = encode_pieces(table(spark, texts), model).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or "")
        assert row.decoded == library.decode(row.ids) and row.agreed


def test_token_counts_match_the_library_and_reuse_the_cache(spark, texts, tmp_path):
    file, ranks = queries.tokenizer_path("byte_bpe_50k.json"), queries.tokenizer_path("byte_bpe_50k.tiktoken")
    library = Tokenizer.from_file(file)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    docs = table(spark, texts)
    for folder, ranks_file in (("a", ranks), ("b", None)):
        assert sorted(map(tuple, count_tokens(docs, file, str(tmp_path / folder), ranks_file).collect())) == expected
    more = docs.unionAll(table(spark, ["one more text"]))
    assert count_tokens(more, file, str(tmp_path / "a"), ranks).count() == len(texts) + 1
    cached = spark.read.parquet(str(tmp_path / "a"))
    assert cached.count() == len({t or "" for t in texts}) + 1


def test_repeated_rows_are_counted_once(spark, tmp_path):
    made = [(None, "one text"), (7, "one text"), (7, "another"), (None, None), (None, ""), (8, "x" * 90)] * 20
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(7)
    file = queries.tokenizer_path("byte_bpe_50k.json")
    assert count_tokens(docs, file, str(tmp_path)).count() == len(made)
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_only_texts_with_unsettled_characters_are_taken_apart(texts):
    file, ranks = queries.tokenizer_path("byte_bpe_50k.json"), queries.tokenizer_path("byte_bpe_50k.tiktoken")
    counter, library, apart = TokenCounter(file, ranks), Tokenizer.from_file(file), []

    def encode(pieces):
        apart.extend(pieces)
        return counter.encode(pieces)

    made = [t or "" for t in texts] + ["a “quoted” word", "one <|endoftext|> two", "less < more | all\xa0 \n "]
    counts = counter.count(made, Memo(encode))
    assert counts == [(len(library.encode(t, add_special_tokens=False)),) for t in made]
    assert {" “quoted”", " <|endoftext|>"} <= set(apart)
    assert not {"less", " and", "again"} & set(apart) and len(apart) < 60


def test_a_memo_of_long_pieces_stays_small():
    memo = Memo(lambda pieces: map(len, pieces), limit=10_000)
    for i in range(100):
        piece = str(i) * 1000
        assert memo.of({piece, "x"})[piece] == len(piece)
        assert sum(map(len, memo.known | memo.older)) < 15_000


def test_shards_keep_their_records(spark, texts):
    docs = table(spark, texts * 5)
    rows = assign_shards(docs, [1.0, 2.0, 0.0, 1.0]).collect()
    assert len(rows) == 5 * len(texts)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and bool(slots) == (shard != 2)
    grown = {r.doc_id: r.shard for r in assign_shards(docs, [1.0, 2.0, 0.0, 1.0, 1.0]).collect()}
    assert all(grown[r.doc_id] in (r.shard, 4) and grown[r.doc_id] == r.grown_shard for r in rows)
    assert all(r.size == len((texts * 5)[r.doc_id] or "") + 16 for r in rows if ((texts * 5)[r.doc_id] or "").isascii())
    assert all(r.text_crc32 == zlib.crc32(((texts * 5)[r.doc_id] or "").encode()) for r in rows)


def test_nearest_vectors_have_high_recall(spark):
    rng = np.random.default_rng(3)
    made = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    made[1000:1040] = made[7]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(None, [1.0] * 24), (2000, None), (2001, []), (2002, [0.0] * 24), (2003, [float("nan")] * 24), (2004, [None] * 24), (2005, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 1999"), k=20).orderBy("query_id", "rank").collect()
    queries_made = range(0, 1500, 20)
    hits = 0
    for at, query in enumerate(queries_made):
        mine = got[20 * at : 20 * at + 20]
        scores = (made * made[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len({r.vec_id for r in mine} & set(map(int, order)))
        assert [r["rank"] for r in mine] == list(range(1, 21)) and {r.query_id for r in mine} == {query}
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in mine)
        assert mine == sorted(mine, key=lambda r: (-r.score, r.vec_id))
    assert hits >= 0.95 * 20 * len(queries_made)
    assert {r.query_id for r in got} == set(queries_made)
    few = vectors.where("vec_id < 3")
    assert nearest(few, few).count() == 6


@pytest.mark.parametrize("lengths", ["as given", "one twice as long", "lognormal"])
def test_nearest_vectors_have_high_recall_whatever_their_lengths(spark, tiny_dir, lengths):
    rows = spark.read.parquet(os.path.join(os.path.dirname(tiny_dir), "sf0.1", "embeddings.parquet")).orderBy("vec_id").collect()
    ids, made = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    if lengths == "one twice as long":
        made[5] *= 2
    elif lengths == "lognormal":
        made *= np.random.default_rng(8).lognormal(0, 0.5, (len(made), 1))
    vectors = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, made)], "vec_id long, embedding array<double>")
    got: dict[int, set] = {}
    for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(got[query] & set([i for i in ids[np.argsort(-made @ made[at])] if i != query][:20]))
            for at, query in enumerate(ids) if query % 20 == 0]
    assert len(hits) == len(got) and np.mean(hits) >= 0.95 * 20


def test_contained_items_match_exact_containment(spark, texts):
    rng = random.Random(9)
    made = [words(rng, rng.randint(15, 50)) for _ in range(40)]
    items = [" ".join(w) for w in made] + ["three short words", "", None, "...", " ".join(made[0])]
    docs = list(texts)
    for w in made:
        kept = w[: rng.randint(len(w) * 7 // 10, len(w))]
        docs.append(" ".join([*words(rng, rng.randint(0, 3000)), " ".join(kept).upper(), *words(rng, 100)]))
    docs.append("Three, short words!")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def shingles(text, size):
        found = plain_words(text)
        return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}

    expected = set()
    for i, item in enumerate(items):
        size = min(5, len(plain_words(item)))
        if size:
            wanted = shingles(item, size)
            expected |= {(d, i) for d, text in enumerate(docs) if len(wanted & shingles(text, size)) >= 0.8 * len(wanted)}
    got = find_contained(table(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected) > 20


def test_short_items_are_found_in_every_document(spark):
    rng = random.Random(10)
    items = [" ".join(words(rng, n)) for n in (2, 4, 5, 6, 7, 9) for _ in range(20)]
    docs = [" ".join([*words(rng, rng.randint(50, 500)), item, *words(rng, 50)]) for item in items]
    found = find_contained(table(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(i, i) for i in range(len(items))} <= {(r.doc_id, r.item_id) for r in found}


def held_out_accuracy(scores: dict, labels: list, parts: int, rest: int, column: str) -> float:
    held = [r for r in labels if r.doc_id in scores and zlib.crc32(str(r.doc_id).encode()) % parts == rest]
    return np.mean([(scores[r.doc_id] >= 0.5) == (r[column] == 1) for r in held])


def test_classifiers_on_held_out_labels(spark, tiny_dir):
    folder = os.path.join(os.path.dirname(tiny_dir), "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()
    for job, column, parts, rest in ((queries.toxicity_scores, "toxic", 5, 0), (queries.quality_scores, "quality", 3, 1)):
        rows = job(spark, folder).collect()
        assert all((zlib.crc32(str(r.doc_id).encode()) % parts == rest) == r.held_out and 0 <= r.score <= 1 for r in rows)
        assert held_out_accuracy({r.doc_id: r.score for r in rows}, labels, parts, rest, column) > 0.98


def test_classifiers_take_odd_texts_and_one_sided_labels(spark):
    docs = table(spark, ODD_TEXTS)
    for labels in ([], [(4, 1), (5, 1), (None, 0), (999, 0), (6, None)], [(4, 1), (4, 1), (5, 0), (6, 0), (7, 1)]):
        given = spark.createDataFrame(labels, "doc_id long, label int")
        scores = [r.quality for r in score_quality(docs, fit_quality(docs, given)).collect()]
        scores += [r.score for r in docs.select(toxicity(docs.text, fit_toxicity(docs, given)).alias("score")).collect()]
        assert len(scores) == 2 * len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = table(spark, ["x"]).where("doc_id < 0")
    items = docs.selectExpr("doc_id as item_id", "text")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    file = queries.tokenizer_path("byte_bpe_50k.json")
    for made in (scan_licences(docs), near_duplicates(docs), repeated_passages(docs), without_repeats(docs), assign_shards(docs, [1.0]),
                 encode_pieces(docs, queries.tokenizer_path("piece_bpe_32k.model")), count_tokens(docs, file, str(tmp_path)),
                 nearest(vectors, vectors), find_contained(docs, items), find_contained(table(spark, ["x"]), items)):
        assert made.count() == 0
