"""Spelling variants: words one edit apart, found through neighbourhoods over a reduced alphabet."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arealkit.llm.text import TEXTS_AT_ONCE, limit_batches
from arealkit.session import drop_staged, stage

# Letters are hashed to this many symbols.  More symbols mean more neighbours of each word,
# fewer mean more words that look alike and have to be compared.
SYMBOLS = "abcdefgh"
_HIGHER = {symbol: SYMBOLS[at + 1 :] for at, symbol in enumerate(SYMBOLS)}

# In Latin-1: A-Z to lower case, anything but letters to a space.
_LETTERS = bytes(b if chr(b) in "abcdefghijklmnopqrstuvwxyz" or b >= ord("À") else 32 for b in bytes(range(256)).lower())


def _words(text: str | None) -> list[str]:
    """The longest runs of Latin letters; what Latin-1 lacks is no letter."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).decode("latin-1").split()


def latin_words(docs: DataFrame) -> DataFrame:
    """How often each document has each of its words: doc_id, word and n.

    Words are the longest runs of Latin letters, with A-Z in lower case.  ``docs`` has doc_id and
    text; other columns are ignored.  Null and empty texts have no words, and repeated rows
    count as often as they come.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"]]).add("word", "string").add("n", "long")
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                counts = [Counter(_words(t)) for t in batch.column("text").to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(counts)), list(map(len, counts))))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").cast(arrow.field(0).type).take(rows),
                    pa.array(chain.from_iterable(counts), pa.string()),
                    pa.array(chain.from_iterable(c.values() for c in counts), pa.int64())], schema=arrow)

    return docs.mapInArrow(count, schema)


def reduced(word: str) -> str:
    """The word in the reduced alphabet."""
    return "".join([SYMBOLS[ord(c) % len(SYMBOLS)] for c in word])


def neighbourhood(word: str) -> list[str]:
    """The reduced word itself, then those one deletion or one raised symbol away from it.

    Insertions and lowered symbols are the same steps seen from the other word, so that two
    words one edit apart always meet, and in one direction only unless they look the same.
    """
    shape = reduced(word)
    near = [shape]
    for i, old in enumerate(shape):
        before, after = shape[:i], shape[i + 1 :]
        if after[:1] != old:  # of equal symbols in a row, any deletion gives the same
            near.append(before + after)
        near += [before + symbol + after for symbol in _HIGHER[old]]
    return near


def _near(words: DataFrame) -> DataFrame:
    """Both directions of each pair of words exactly one edit apart: word, n, other, other_n."""

    @F.arrow_udf("array<string>")
    def shapes(column: pa.Array) -> pa.Array:
        return pa.array(map(neighbourhood, column.to_pylist()), pa.list_(pa.string()))

    @F.arrow_udf("string")
    def own_shape(column: pa.Array) -> pa.Array:
        return pa.array(map(reduced, column.to_pylist()), pa.string())

    reach = words.select("word", "n", F.posexplode(shapes("word")).alias("step", "shape"))
    there = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), own_shape("word").alias("shape"))
    met = reach.join(there.hint("shuffle_hash"), "shape").where("step > 0 or word < other")
    near = met.where(F.levenshtein("word", "other", 1) == 1)
    ways = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return near.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms of each word (word, form) lead in the end: word, root.

    Each pass doubles the steps that are taken at once.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        drop_staged(roots)
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Tie rare spellings to the common word they are most likely meant to be.

    ``words`` has word and n, how often it was counted; the counts of repeated words add up, and
    other columns, null words and null counts are ignored.  Words of at least ``min_length`` characters
    and ``min_count`` occurrences come back, one row each: word, n, n_near (words exactly
    one inserted, deleted or replaced character away), form and form_n (the most frequent of these, the
    smallest of equals, if it occurs at least ``ratio`` times as often as the word) and
    root (where following the forms ends; the word itself without a form).
    """
    limit_batches(words.sparkSession)
    total = words.groupBy("word").agg(F.sum("n").alias("n"))
    total = stage(total.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct(-F.col("other_n"), F.col("other")))
    near = _near(total).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    near = stage(near.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"),
                             F.when(usual, -F.col("best.col1")).alias("form_n")), "near-words")
    out = total.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                      F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
