"""Corpus pipeline: from raw documents to documents ready for training, stage by stage.

Each stage takes (spark, docs, data_dir), with the documents its predecessor kept, and
returns a DataFrame.  ``run`` writes every result as Parquet to the shared checkpoint
folder and reads it back, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealkit.llm.decontaminate import find_contained
from arealkit.llm.passages import without_repeats
from arealkit.llm.pieces import encode_pieces
from arealkit.llm.queries import tokenizer_path
from arealkit.llm.simhash import near_duplicates
from arealkit.llm.text import id_or_text_key
from arealkit.llm.toxicity import fit_toxicity, toxicity
from arealkit.session import drop_staged, stage, temporary_tables
from arealkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the classifier, learned from all labels, does not call toxic.

    All documents stay if the labels teach it nothing that tells texts apart: when there are
    none, none of a document here, too few, or only labels of one kind.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity(F.col("text"), model) < 0.5) if model.weights.any() else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat that id and its text become one row; different texts under that id
    all stay.  Rows without an id are compared like all others, by a key made from their
    text that comes after usual ids.
    """
    groups = near_duplicates(docs.select(id_or_text_key().alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    kept = stage(groups.where("doc_id = component_id").groupBy("doc_id").count(), "kept-ids")

    def rows_of(ids: DataFrame) -> DataFrame:
        ids = ids.select(F.col("doc_id").alias("_kept"))
        return docs.join(ids.hint("shuffle_hash"), id_or_text_key() == F.col("_kept"), "left_semi")

    # Only ids that come back are compared by their texts.
    again = rows_of(kept.where("count > 1")).dropDuplicates(["doc_id", "text"])
    return rows_of(kept.where("count = 1")).unionByName(again)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too; n_chars follows the text."""
    return without_repeats(docs, min_words=50).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item.

    Each text is judged by itself, whether its id is null, repeated or neither.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaked = find_contained(texts, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked.hint("shuffle_hash"), F.xxhash64("text") == F.col("_leaked"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with its language and source."""
    coded = encode_pieces(docs.select("doc_id", "lang", "source", "text"), tokenizer_path("piece_bpe_32k.model"))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Once a stage is written, its predecessor's result and all that it staged on the way go.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        with temporary_tables() as spared:
            done = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
            spared.add(done)
        drop_staged(docs)
        docs = done
    return docs
