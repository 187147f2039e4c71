"""Token counts behind a cache of digests: a text is encoded once per tokenizer version."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arealkit.llm.text import Memo, map_texts
from arealkit.session import stage

# A space between two visible characters always begins a new token.
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
# Characters whose classes no Unicode version has changed.
_SETTLED = re.compile(r"[\x00-\x1b\x20-ſ]*")
# How the byte-level vocabulary splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _settled(text: str) -> bool:
    """Whether the text has settled characters only and no start of a special token."""
    return "<|" not in text and _SETTLED.fullmatch(text) is not None


class Counter:
    """Counts the tokens of texts exactly as the tokenizer file's own library does.

    With the same vocabulary as a rank file, texts of settled characters are counted whole
    by a faster library that merges alike.  Others are taken apart into words, and only
    words with other characters go to the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str, ranks_file: str | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.fast = None
        if ranks_file:
            with open(ranks_file, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            self.fast = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[int]:
        settled = [bool(self.fast and _settled(w)) for w in words]
        rest = [w for w, fast in zip(words, settled) if not fast]
        slow = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [len(self.fast.encode_ordinary(w)) if fast else len(next(slow)) for w, fast in zip(words, settled)]

    def count(self, texts: list[str], memo: Memo) -> list[tuple[int]]:
        split = [None if self.fast and _settled(t) else _BEFORE_WORD.split(t) for t in texts]
        known = memo.of(set().union(*filter(None, split)))
        return [(len(self.fast.encode_ordinary(t)) if words is None else sum(map(known.__getitem__, words)),)
                for t, words in zip(texts, split)]


@lru_cache(maxsize=1)
def _counter(tokenizer_file: str, ranks_file: str | None) -> Counter:
    """One counter for all tasks of a worker process."""
    return Counter(tokenizer_file, ranks_file)


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of the tokenizer file, which names its part of the cache."""
    with open(tokenizer_file, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _exists(spark, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Count the tokens of whole texts, encoding only texts that the cache lacks.

    The cache is a Parquet table in ``cache_dir`` (shared storage), one folder per
    tokenizer version, with the digest of each text and its count.  Each distinct
    text that it lacks is encoded once and appended.  Runs may append the same text
    at the same time; readers take one of the equal counts.

    ``docs`` has doc_id and text; other columns are ignored.  One row comes back per
    row: doc_id, n_bytes and n_tokens.  Null and empty texts have 0 of both.

    ``ranks_file`` may name the same vocabulary as byte ranks; it changes the speed
    and no count.
    """
    spark = docs.sparkSession
    cache = os.path.join(cache_dir, f"tokenizer={tokenizer_version(tokenizer_file)}")
    body = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", body.alias("text"), F.unhex(F.sha2(body, 256)).alias("digest"))
    small = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))

    # One row stands for all copies of a text, and its text travels once.  Rows that repeat
    # an id with its text meet in one partition, where all but one of them go.
    row = F.xxhash64("doc_id", "digest")
    misses = keyed.groupBy("digest").agg(F.min(row).alias("row"))
    if _exists(spark, cache):
        misses = misses.join(spark.read.parquet(cache).select("digest"), "digest", "left_anti")
    misses = misses.select("row").hint("shuffle_hash")
    texts = keyed.withColumn("row", row).join(misses, "row", "left_semi")
    texts = texts.dropDuplicates(["row", "digest"]).select("digest", "text")

    def make():
        counter = _counter(tokenizer_file, ranks_file)
        memo = Memo(counter.encode)  # goes with the task, and so does its memory
        return lambda texts: counter.count(texts, memo)

    counted = map_texts(texts, "n_tokens long", make)
    counted.write.mode("append").parquet(cache)

    # Staged, so that the join reads it as it is and Spark can split a digest with many copies.
    stored = stage(spark.read.parquet(cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    return small.join(stored, "digest").select("doc_id", "n_bytes", "n_tokens")
