"""Sharding by rendezvous hashing: a record's key and the shards' weights decide where it goes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins ``key``: each shard draws from the key, and heavier shards draw better.

    The draw of a shard depends on the key and that shard alone, so a new shard
    takes records into itself and moves none between the others.  A weight of 0
    closes a shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    key = F.coalesce(key.cast("string"), F.lit("null"))
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash as a number strictly between 0 and 1.
            part = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(1 << 52)
            draws.append(F.struct((F.lit(float(weight)) / -F.log(part)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Put every record into a shard and number the records of each shard without gaps.

    ``docs`` has doc_id and text; other columns are ignored.  One row comes back
    per row: doc_id, size (bytes of the text plus 16), text_crc32, shard, grown_shard
    (its shard after one more of average weight is added) and slot (from 0 in each shard).
    A null text has no bytes; records with a null doc_id share one shard, and so do
    repeated ids.

    Slots are counted in many small buckets per shard, whose sizes are then summed,
    so no shard is ever sorted or counted in one task.
    """
    spark = docs.sparkSession
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    average = sum(weights) / len(weights)
    body = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(body) + F.lit(16)).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        rendezvous(F.col("doc_id"), weights).alias("shard"),
        rendezvous(F.col("doc_id"), [*weights, average]).alias("grown_shard"),
    ).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(buckets)).cast("int"))
    counts = placed.groupBy("shard", "bucket").count()
    # One row for each shard and bucket at most: its size follows the cluster, not the data.
    before = counts.select(F.col("shard").alias("in_shard"), F.col("bucket").alias("in_bucket"),
                           F.expr("sum(count) over (partition by shard order by bucket) - count").alias("before"))
    return placed.join(F.broadcast(before), F.expr("shard = in_shard and bucket = in_bucket")).select(
        "doc_id", "size", "text_crc32", "shard", "grown_shard",
        F.expr("before + row_number() over (partition by shard, bucket order by doc_id, text_crc32, size) - 1")
        .alias("slot"))
