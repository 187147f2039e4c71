"""Byte-level BPE against the tiktoken library and an exact round trip.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealkit.llm import byte_pairs, queries
from arealkit.llm.byte_pairs import decode_bytes, encode_bytes

ODD = [None, "", " ", "\n", "  a  b \n\n c", "don't DON'T it's'll", "\x1c\x1d a\x1f!", "\x85 x\u3000y \u2028", "漢字 かな😀 \u0558 a\u058b1٣½",
       "x" * 20_000, " " * 3000 + "z", "<|endoftext|>", "a\x00b", "naïve Ünïcode"]


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return queries.tokenizer_path("byte_bpe_50k.tiktoken")


def made_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = ["a", "th", "ing", "É", "漢", "1", "٣", "'s", "'", "!", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u2003", "\u200b", "\U00032400"]
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(n)]


@pytest.mark.parametrize("block_chars", [byte_pairs.BLOCK_CHARS, 2000])
def test_ids_match_the_library_and_decode_to_the_text(spark, ranks_file, monkeypatch, block_chars):
    monkeypatch.setattr(byte_pairs, "BLOCK_CHARS", block_chars)
    texts = [*ODD, *made_texts(3, 300), *made_texts(3, 20)]
    docs = spark.createDataFrame([(i % 300 or None, t, i, "p") for i, t in enumerate(texts)], "doc_id long, text string, block long, part string")
    rows = encode_bytes(docs.repartition(3), ranks_file).withColumn("back", decode_bytes(F.col("ids"), ranks_file)).collect()
    library = byte_pairs._encoding(ranks_file)
    expected = [(i % 300 or -1, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)]
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.back)) for r in rows) == sorted(expected)


def test_no_texts_give_no_rows(spark, ranks_file):
    assert encode_bytes(spark.createDataFrame([], "doc_id string, text string"), ranks_file).collect() == []


def test_digests_of_a_folder_of_tables(spark, ranks_file, tmp_path):
    spark.createDataFrame([(7, "two words"), (8, None)], "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    ids = np.array(byte_pairs._encoding(ranks_file).encode_ordinary("two words"), "<u4")
    empty = hashlib.sha256().hexdigest()
    assert sorted(map(tuple, queries.byte_pair_digests(spark, str(tmp_path)).collect())) == [
        (7, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(b"two words").hexdigest()), (8, 0, empty, empty)]
