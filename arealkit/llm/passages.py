"""Repeated passages: a sparse suffix array over all texts, sorted and compared by neighbours."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from arealkit.llm.text import BASE, SECOND_BASE, id_or_text_key, map_texts, run_hashes, word_hashes
from arealkit.session import stage

# The words at the start of a suffix by which suffixes are chosen and sorted.
LEAD_WORDS = 10

_WORD = re.compile(rb"[^ \t\n\r\x0b\x0c]+")


def _suffix_of_windows(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """For each window of ``min_words`` words, the lead hash of the suffix retained for it.

    That is the suffix whose lead has the smallest hash among those inside the
    window.  Equal windows retain equal suffixes, whatever stands around them,
    and neighbouring windows mostly retain the same one.
    """
    leads = run_hashes(hashes, LEAD_WORDS)
    inside = min_words - LEAD_WORDS + 1
    if len(leads) < inside:
        return np.empty(0, np.uint64)
    return sliding_window_view(leads, inside).min(axis=1)


def _suffixes(texts: list[str], min_words: int) -> Iterator[tuple]:
    for text in texts:
        body = text.encode("utf-8", "replace")
        leads = np.unique(_suffix_of_windows(word_hashes(body.split()), min_words))
        yield xxh3_128_digest(body), len(body.split()), leads.view(np.int64)


def _with_equal_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition whose lead equals a neighbour's, and its first and last row.

    The border rows may have their equals in another partition; the next step
    compares all words and drops them if not.
    """
    held = None  # the last row so far, not yet decided, and whether it is kept anyway
    for batch in batches:
        if not batch.num_rows:
            continue
        lead = batch.column("lead").to_numpy()
        same = np.append(lead[1:] == lead[:-1], False)
        keep = same | np.append(False, same[:-1])
        if held is None:
            keep[0] = True
        else:
            meets = held[0].column("lead")[0].as_py() == lead[0]
            keep[0] |= meets
            if held[1] or meets:
                yield held[0]
        held = batch.slice(batch.num_rows - 1), bool(keep[-1])
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1]))
    if held:
        yield held[0]


def _windows(texts: list[str], leads: list[list[int]], min_words: int) -> Iterator[tuple]:
    """Starts and hashes of the windows around retained suffixes that have equals.

    Two hashes of 64 bits each: with one, different windows would agree by chance in a very large corpus.
    """
    for text, wanted in zip(texts, leads, strict=True):
        hashes = word_hashes(text.encode("utf-8", "replace").split())
        retained = _suffix_of_windows(hashes, min_words)
        starts = np.flatnonzero(np.isin(retained, np.array(wanted, np.int64).view(np.uint64)))
        windows = [run_hashes(hashes, min_words, base)[starts].view(np.int64).tolist() for base in (BASE, SECOND_BASE)]
        yield (list(zip(starts.tolist(), *windows)),)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document has too.

    Suffixes are retained where the text itself selects them, about one in
    twenty.  Sorting them by a hash of their leading words brings equal ones side by side.
    All windows around those with an equal neighbour are then compared by their
    hashes, so a passage is found from its first to its last word.
    Exact copies are set aside first and reported as one passage each.

    ``docs`` has doc_id and text; other columns are ignored.  Returns one row per
    passage: doc_id, first_word, n_words (words are separated by white space),
    kept_doc_id, the smallest doc_id that has the beginning of the passage, and
    text_hash, the XXH64 of the text it is in.  A document's own repetitions don't
    count, nor do shorter texts, null and empty ones included.  Rows with a null
    doc_id are left out.  Different texts under one doc_id are searched one by one,
    and none is a repetition of another.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("doc_id is not null")
    sketch = stage(map_texts(docs, "digest binary, n_words long, leads array<long>",
                             lambda: lambda texts: _suffixes(texts, min_words)), "suffixes")
    sketch = sketch.where(F.col("n_words") >= min_words)
    groups = sketch.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.count("*").alias("copies"))
    # Staged, so that the join reads it as it is and Spark can split a text with many copies.
    groups = stage(groups.where("copies > 1").drop("copies"), "copied-texts")
    copied = sketch.join(groups, "digest", "left")
    copies = copied.where("doc_id > kept_doc_id").select(
        "doc_id", F.lit(0).cast("long").alias("first_word"), "n_words", "kept_doc_id", "text_hash")
    singles = copied.where("kept_doc_id is null or doc_id = kept_doc_id")

    ordered = singles.select(F.explode("leads").alias("lead"), "doc_id", "text_hash")
    ordered = ordered.repartitionByRange("lead", "doc_id").sortWithinPartitions("lead", "doc_id")
    shared = ordered.mapInArrow(_with_equal_neighbour, ordered.schema)
    shared = shared.groupBy("doc_id", "text_hash").agg(F.collect_set("lead").alias("leads"))

    around = docs.join(shared.hint("shuffle_hash"), ["doc_id", "text_hash"])
    windows = map_texts(around, "windows array<struct<start: long, hash: long, second: long>>",
                        lambda: lambda texts, leads: _windows(texts, leads, min_words), beside="leads")
    windows = stage(windows.select("doc_id", "text_hash", F.inline("windows")), "passage-windows")
    first = windows.groupBy("hash", "second").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last"))
    # Staged, so that the join reads it as it is and Spark can split a passage that many documents share.
    first = stage(first.where("last > kept_doc_id").drop("last"), "passage-firsts")
    repeated = windows.join(first, ["hash", "second"]).where("doc_id > kept_doc_id")

    # Windows that touch or overlap form one passage.
    starts = repeated.groupBy("doc_id", "text_hash", "start").agg(F.min("kept_doc_id").alias("kept_doc_id"))
    runs = starts.withColumn("jump", F.expr(
        f"start - lag(start, 1, -{min_words} - 1) over (partition by doc_id, text_hash order by start) > {min_words}"))
    runs = runs.withColumn("run", F.expr("count_if(jump) over (partition by doc_id, text_hash order by start)"))
    passages = runs.groupBy("doc_id", "text_hash", "run").agg(
        F.min("start").alias("first_word"), (F.max("start") - F.min("start") + min_words).alias("n_words"),
        F.min_by("kept_doc_id", "start").alias("kept_doc_id"))
    return copies.unionByName(passages.drop("run"))


def _cut(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    body = text.encode("utf-8", "replace")
    words = [m.span() for m in _WORD.finditer(body)]
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["first_word"]):
        kept.append(body[at : words[span["first_word"]][0]])
        at = words[span["first_word"] + span["n_words"] - 1][1]
    return b"".join([*kept, body[at:]]).decode()


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the passages that an earlier document has too.

    The earliest document keeps the passage.  A text of which nothing but white
    space is left goes; all other rows and columns stay, and texts without such
    passages stay as they are, null ones included.  Rows without a doc_id are searched
    too, as documents that come after those with usual ids; equal texts among them count as one document.
    """
    found = repeated_passages(docs.select(id_or_text_key().alias("doc_id"), "text"), min_words).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("spans"))
    spans = found.select(F.struct("doc_id", "text_hash").alias("_cut_from"), F.col("spans").alias("_cut_spans"))
    own = F.struct(id_or_text_key().alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    joined = docs.join(spans.hint("shuffle_hash"), own == F.col("_cut_from"), "left")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_cut, texts.to_pylist(), spans.to_pylist()), pa.string())

    left = joined.withColumn("text", cut("text", "_cut_spans"))
    return left.where(F.isnull("_cut_spans") | F.col("text").rlike(r"\S")).select(*docs.columns)
