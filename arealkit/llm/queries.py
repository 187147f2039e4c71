"""The jobs over a folder of tables: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.llm.byte_pairs import decode_bytes, encode_bytes
from arealkit.llm.decontaminate import find_contained
from arealkit.llm.lexical import search
from arealkit.llm.licences import scan_licences
from arealkit.llm.neighbours import nearest
from arealkit.llm.passages import repeated_passages
from arealkit.llm.pieces import encode_pieces
from arealkit.llm.quality import fit_quality, score_quality
from arealkit.llm.sharding import assign_shards
from arealkit.llm.simhash import near_duplicates
from arealkit.llm.token_counts import count_tokens
from arealkit.llm.toxicity import fit_toxicity, toxicity
from arealkit.session import ensure_checkpoint_dir
from arealkit.sources.tables import read_table

TOKEN_LIMIT = 512
SHARDS = 40


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the best coverage of any as its score."""
    found = scan_licences(read_table(spark, data_dir, "documents"))
    starts = F.col("phrases.first_word")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", "spans.label")), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))).alias("score"),
        "spans")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it is in."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def _with_split(docs: DataFrame, parts: int, held_out: int) -> DataFrame:
    key = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8"))
    return docs.withColumn("held_out", F.coalesce(F.pmod(key, F.lit(parts)) == held_out, F.lit(False)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = _with_split(read_table(spark, data_dir, "labels"), 3, 1).where("not held_out")
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = score_quality(_with_split(docs.select("doc_id", "text"), 3, 1), model)
    return scored.select("doc_id", "held_out", F.col("quality").alias("score"),
                         F.expr("if(quality >= 0.5, 1, 0)").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = _with_split(read_table(spark, data_dir, "labels"), 5, 0).where("not held_out")
    model = fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scored = _with_split(docs, 5, 0).select("doc_id", "held_out", toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.expr("if(score >= 0.5, 1, 0)"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "agreed")


def passages_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(read_table(spark, data_dir, "documents"), min_words=50).drop("text_hash")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt over equal shards by their id, with a gapless number in each shard."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), [1.0] * SHARDS)
    return placed.withColumn("law", F.lit("key")).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed the context length.

    The cache starts empty here; give ``count_tokens`` a lasting folder to reuse it between runs.
    """
    cache = os.path.join(ensure_checkpoint_dir(spark), f"token-counts-{uuid.uuid4().hex[:12]}")
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), cache,
                          ranks_file=tokenizer_path("byte_bpe_50k.tiktoken"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    ranks_file = tokenizer_path("byte_bpe_50k.tiktoken")
    coded = encode_bytes(read_table(spark, data_dir, "documents"), ranks_file)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decode_bytes(F.col("ids"), ranks_file), 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
