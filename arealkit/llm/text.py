"""Helpers the text jobs share: Arrow batches of texts, words, hashes of words and of runs of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from xxhash import xxh64_intdigest

# Texts that a task holds as Python objects at one time, and rows of an Arrow batch:
# texts can be long, and Spark's own default is 10,000 rows.
TEXTS_AT_ONCE = 128
ROWS_PER_BATCH = 1024

# Upper-case ASCII letters to lower case; ASCII that is neither letter nor digit to a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

# Multipliers of the hashes of runs: any two odd numbers give hashes that have nothing in common.
BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def plain_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and any non-ASCII characters; A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def limit_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches small enough for long texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, ROWS_PER_BATCH)


def map_texts(docs: DataFrame, schema: str | StructType,
              make: Callable[[], Callable[..., Iterable[tuple]]], beside: str | None = None) -> DataFrame:
    """Replace the column ``text`` of ``docs`` by columns computed from each whole text.

    ``make`` runs once in each task and returns the function that turns a list
    of texts into one tuple of new values per text.  A null text counts as empty.
    The function also gets the values of the column ``beside``, if one is named,
    which is then replaced too.
    """
    limit_batches(docs.sparkSession)
    added = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    kept = [f for f in docs.schema.fields if f.name not in ("text", beside)]
    out = StructType([StructField(f.name, f.dataType) for f in [*kept, *added.fields]])
    arrow = to_arrow_schema(out)
    names, n_kept = [f.name for f in kept], len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                more = [batch.column(beside).to_pylist()] if beside else []
                made = list(zip(*work(texts, *more), strict=True))
                columns = [batch.column(n).cast(arrow.field(n).type) for n in names]
                columns += [pa.array(v, arrow.field(n_kept + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.mapInArrow(run, out)


def id_or_text_key() -> Column:
    """The doc_id, or for a row without one a number from 2**62 up that its text determines."""
    key = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce("doc_id", key)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(words: np.ndarray, size: int, base: int = BASE) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, in one pass whatever the size."""
    n = len(words)
    if n < size:
        return np.empty(0, np.uint64)
    room = 1 << n.bit_length()
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * _powers(pow(base, -1, 1 << 64), room)[:n], out=total[1:])
    return mixed((total[size:] - total[:-size]) * _powers(base, room)[: n - size + 1])


def mixed(x: np.ndarray) -> np.ndarray:
    """The same hashes with all bits spread, so that their order says nothing about the words."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Memo:
    """Results for pieces of text that keep coming back; those not met lately go first.

    It holds pieces of about ``limit`` characters together, where each piece counts
    64 more for what it takes besides, so a few very long pieces fill it like many short ones.
    """

    def __init__(self, work: Callable[[list[str]], Iterable], limit: int = 72_000_000):
        self.work, self.limit, self.size, self.known, self.older = work, limit, 0, {}, {}

    def of(self, pieces: set[str]) -> dict:
        """A mapping that holds at least ``pieces``."""
        if 2 * self.size > self.limit:
            self.known, self.older, self.size = {}, self.known, 0
        missing = pieces - self.known.keys()
        self.size += sum(map(len, missing)) + 64 * len(missing)
        again = missing & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        if missing := list(missing - again):
            self.known.update(zip(missing, self.work(missing), strict=True))
        return self.known
