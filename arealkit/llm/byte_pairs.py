"""Byte-level BPE: each distinct word of all texts is encoded once, and texts are put together from the results."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from arealkit.llm.text import TEXTS_AT_ONCE, Memo, limit_batches

# How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same at white space only, so that a word may hold several matches of SPLIT but never a
# part of one.  The characters are those that Unicode counts as white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# Texts are taken apart in blocks of about this many characters: the larger, the fewer
# words come up again in other blocks; a task holds one block at a time.
BLOCK_CHARS = 1 << 24


@lru_cache(maxsize=2)
def _ranks(ranks_file: str) -> dict[bytes, int]:
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=_ranks(ranks_file), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks_file: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(ranks_file).items()}


def _pack(numbers: Iterable[int]) -> bytes:
    """Numbers under 2**32, compressed by their first bytes, their second bytes, and so on."""
    return zstandard.compress(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 7)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _take_apart(ids: list, texts: list[pa.DictionaryArray], sizes: list[int], block: int, parts: int) -> Iterator[dict]:
    """A block as one row with the places of its words, and one row of distinct words for each part."""
    words = pa.chunked_array(texts, pa.dictionary(pa.int32(), pa.string())).unify_dictionaries().combine_chunks()
    words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
    at, distinct = words.indices.to_numpy(), [w.encode() for w in words.dictionary.to_pylist()]
    order = np.argsort(-np.bincount(at, minlength=len(distinct)), kind="stable")  # small numbers for frequent words
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    home = np.array([crc32(distinct[i]) % parts for i in order], np.uint32)
    yield {"block": block, "part": block % parts, "ids": ids, "packed": [_pack(sizes), _pack(rank[at]), _pack(home)]}
    by_home = np.argsort(home, kind="stable")
    ends = np.cumsum(np.bincount(home, minlength=parts))
    for part, (start, end) in enumerate(zip([0, *ends], ends)):
        if start < end:
            mine = [distinct[i] for i in order[by_home[start:end]]]
            yield {"block": block, "part": part, "ids": None,
                   "packed": [_pack(list(map(len, mine))), zstandard.compress(b"".join(mine), 7)]}


def _encoded(row: dict, memo: Memo) -> dict:
    """The row of distinct words with their ids instead; rows of places stay."""
    if row["ids"] is not None:
        return row | {"part": -1}
    text, ends = zstandard.decompress(row["packed"][1]), np.cumsum(_unpack(row["packed"][0])).tolist()
    words = [text[a:b].decode() for a, b in zip([0, *ends], ends)]
    known = memo.of(set(words))
    ids = list(map(known.__getitem__, words))
    return row | {"packed": [_pack([len(i) // 4 for i in ids]), _pack(np.frombuffer(b"".join(ids), "<u4"))]}


def _put_together(rows: Iterator[dict]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids of the texts of a block, some texts at a time: (doc_ids, their token ids)."""
    first = next(rows)
    sizes, places, home = map(_unpack, first["packed"])
    counts, tokens = [np.empty(0, np.uint32)], [np.empty(0, np.uint32)]
    for row in rows:
        n, ids = map(_unpack, row["packed"])
        counts.append(n)
        tokens.append(ids)
    counts = np.concatenate(counts)
    table = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(np.concatenate(tokens)))
    arrived = np.empty(len(home), np.uint32)
    arrived[np.argsort(home, kind="stable")] = np.arange(len(home))  # the words came sorted by their part
    ends = np.cumsum(sizes, dtype=np.int64)
    for at in range(0, len(sizes), TEXTS_AT_ONCE):
        upto = ends[at : at + TEXTS_AT_ONCE]
        start = int(upto[0]) - int(sizes[at])
        words = arrived[places[start : int(upto[-1])]]
        ids = table.take(pa.array(words)).flatten().to_numpy().tobytes()
        cut = 4 * np.append(0, np.cumsum(counts[words], dtype=np.int64))[np.append(start, upto) - start]
        yield first["ids"][at : at + TEXTS_AT_ONCE], [ids[a:b] for a, b in zip(cut.tolist(), cut[1:].tolist())]


def encode_bytes(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode whole texts by the ranks of a vocabulary file, as tiktoken does, without special tokens.

    Texts are taken apart into words at their white space.  The distinct words of each
    block of texts go to the task that their hash names, which encodes each once; the ids return
    to the block, where the places of the words put the texts together again.  A word
    of any frequency travels once a block, so that no task gets more of a frequent one.

    ``docs`` has doc_id and text; other columns are ignored.  One row comes back per row:
    doc_id and ids, the token ids as little-endian unsigned 32-bit numbers
    (``numpy.frombuffer(ids, "<u4")``).  Null and empty texts have no ids.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    moved = StructType.fromDDL("block long, part int, packed array<binary>")
    moved.add(StructField("ids", ArrayType(docs.schema["doc_id"].dataType)))
    coded = StructType([docs.schema["doc_id"]]).add("ids", "binary")
    moved_arrow, coded_arrow = to_arrow_schema(moved), to_arrow_schema(coded)

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, texts, sizes, chars = [], [], [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE).to_pydict()
                words = [_WORDS.findall(t or "") for t in batch["text"]]
                texts.append(pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode())
                ids += batch["doc_id"]
                sizes += map(len, words)
                chars += sum(len(t or "") for t in batch["text"])
                if chars >= BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist(list(_take_apart(ids, texts, sizes, block, parts)), moved_arrow)
                    ids, texts, sizes, chars, block = [], [], [], 0, block + 1
        if ids:
            yield pa.RecordBatch.from_pylist(list(_take_apart(ids, texts, sizes, block, parts)), moved_arrow)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = _encoding(ranks_file).encode_ordinary
        memo = Memo(lambda words: [np.array(one(w), "<u4").tobytes() for w in words])
        for batch in batches:
            for at in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist([_encoded(batch.slice(at, 1).to_pylist()[0], memo)], moved_arrow)

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows))
        for _, block in groupby(rows, lambda row: row["block"]):
            for ids, tokens in _put_together(block):
                yield pa.RecordBatch.from_arrays([pa.array(ids, coded_arrow.field(0).type), pa.array(tokens, pa.binary())],
                                                 schema=coded_arrow)

    apart = docs.mapInArrow(take_apart, moved).repartitionById(parts, F.col("part"))
    back = apart.mapInArrow(encode, moved).repartition(parts, "block").sortWithinPartitions("block", "part")
    return back.mapInArrow(put_together, coded)


def decode_bytes(ids: Column, ranks_file: str) -> Column:
    """The bytes that packed token ids stand for, looked up in the vocabulary's table of tokens.

    Null gives null.  An id that the vocabulary lacks is an error.
    """
    limit_batches(SparkSession.active())

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        token = _token_bytes(ranks_file).__getitem__
        return pa.array([None if i is None else b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in column.to_pylist()], pa.binary())

    return decoded(ids)
