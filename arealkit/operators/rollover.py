"""Yearly rollover of coverage lists onto the current geography.

For each state file of last vintage's list, the current geographies of the
states named in that file are full-joined with the file's rows on the GISJOIN
key, and only rows with a current geography survive.  Units carry over;
geographies new this year get ``new_record = '1'``.  Rows whose key no longer
exists are reported separately as dropped records.

All states run in one plan: the per-state loop of a spreadsheet workflow
becomes a ``list_state`` column that is part of every join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealkit.functions.codes import SENTINEL_COUSUBS, STATE_WIDTH, key_state, zero_pad
from arealkit.functions.nulls import blank_fill
from arealkit.sources.coverage import KEY_COLUMN, LEVELS, NAME_COLUMN

# Output layout of each level's rolled-over list (geography columns first).
GEO_OUTPUT = {
    "county": [("GISJOIN_CTY", "GISJOIN"), ("STATEA", "STATEA"), ("COUNTYA", "COUNTYA"),
               ("NAME_CTY", "COUNTY")],
    "cousub": [("GISJOIN_CS", "GISJOIN"), ("STATEA", "STATEA"), ("COUNTYA", "COUNTYA"),
               ("NAME_CTY", "COUNTY"), ("COUSUB", "COUSUBA"), ("NAME_CS", "COUSUB")],
    "place": [("GISJOIN_PL", "GISJOIN"), ("STATEA", "STATEA"), ("PLACE", "PLACEA"),
              ("NAME_PL", "PLACE")],
}
TAIL_COLUMNS = ["new_record", "unit_id", "unit_name", "notes", "list_state"]


def current_geography(geo: DataFrame, level: str) -> DataFrame:
    """Current rows of a level; sentinel cousubs are not real geographies."""
    if level == "cousub":
        geo = geo.where(~F.col("COUSUBA").isin(*SENTINEL_COUSUBS))
    return geo


def file_states(cover: DataFrame) -> DataFrame:
    """States each list file speaks for, with codes repaired to two digits: (list_state, STATEA)."""
    return (
        cover.where(F.col("STATEA").isNotNull())
        .select("list_state", zero_pad(F.col("STATEA"), STATE_WIDTH).alias("STATEA"))
        .distinct()
    )


def input_digests(geo: DataFrame, cover: DataFrame, level: str) -> DataFrame:
    """``(list_state, digest)``: changes whenever a file's list or the geography of its states does.

    The digest adds up hashes of rows, so it doesn't depend on their order, and each task sums its own
    rows before anything is shuffled.
    """
    cur = current_geography(geo, level).join(F.broadcast(file_states(cover)), "STATEA")
    # Sorted, since files may list their columns in any order.
    parts = [df.select("list_state", F.lit(part).alias("_part"), F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)").alias("_hash"))
             for part, df in enumerate((cover, cur))]
    sums = [F.concat_ws("/", F.count(F.when(F.col("_part") == part, 1)), F.sum(F.when(F.col("_part") == part, F.col("_hash"))))
            for part in range(2)]
    return parts[0].unionByName(parts[1]).groupBy("list_state").agg(F.concat_ws(";", *sums).alias("digest"))


def rollover(geo: DataFrame, cover: DataFrame, level: str) -> DataFrame:
    """Roll one level's cleaned list over to the current geography.

    ``cover`` is the raw list with cells cleaned; ``geo`` the current table.
    """
    key = KEY_COLUMN[level]
    cur = current_geography(geo, level)
    # At most one row per (list file, two-digit state code), whatever the data
    # volume: broadcast it, so the geography is never shuffled on the few
    # state codes (one task per state, with one state far larger than the rest).
    cur_per_file = cur.join(F.broadcast(file_states(cover)), "STATEA")
    old = (
        cover.select("list_state", F.col(key).alias("GISJOIN"), "unit_id", "unit_name")
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    # Rows of a file without a state name belong together like those of any other file.
    old = old.withColumnsRenamed({"list_state": "_old_state", "GISJOIN": "_old_key"})
    same = F.col("list_state").eqNullSafe(F.col("_old_state")) & (F.col("GISJOIN") == F.col("_old_key"))
    joined = cur_per_file.join(old, same, "left")
    return joined.select(
        *[F.col(src).alias(out) for out, src in GEO_OUTPUT[level]],
        F.when(F.col("_matched").isNull(), F.lit("1")).otherwise(F.lit(" ")).alias("new_record"),
        blank_fill("unit_id").alias("unit_id"),
        blank_fill("unit_name").alias("unit_name"),
        F.lit(" ").alias("notes"),
        "list_state",
    )


def dropped(geo: DataFrame, cover: DataFrame, level: str) -> DataFrame:
    """Covered rows of last vintage whose geography no longer exists."""
    key = KEY_COLUMN[level]
    gone = cover.where(F.col("unit_id").isNotNull()).join(
        geo.select(F.col("GISJOIN").alias(key)), key, "left_anti")
    return (
        gone.groupBy(F.col(key).alias("gisjoin"), "unit_id", "unit_name", "notes")
        .agg(F.min(NAME_COLUMN[level]).alias("name"))
        .select(
            F.lit(level).alias("level"), "gisjoin", key_state("gisjoin").alias("statea"),
            "name", "unit_id", "unit_name", "notes",
        )
    )


# Stand-in for a missing file state while grouping and joining, so rows of an
# unnamed file are counted together instead of never matching.
_NO_STATE = "\u0000"


def change_summary(rolled: dict[str, DataFrame], dropped_rows: DataFrame,
                   covers: dict[str, DataFrame]) -> DataFrame:
    """Kept, added, dropped and covered counts per (list_state, level)."""
    ls = F.coalesce(F.col("list_state"), F.lit(_NO_STATE)).alias("_ls")
    files = reduce(DataFrame.unionByName, [
        covers[lv].select(ls, F.lit(lv).alias("level"), F.col(KEY_COLUMN[lv]).alias("gisjoin"))
        for lv in LEVELS
    ]).distinct()
    roll_counts = reduce(DataFrame.unionByName, [
        rolled[lv].select(ls, F.lit(lv).alias("level"), "new_record", "unit_id") for lv in LEVELS
    ]).groupBy("_ls", "level").agg(
        F.sum((F.col("new_record") == " ").cast("long")).alias("kept"),
        F.sum((F.col("new_record") == "1").cast("long")).alias("added"),
        F.sum((F.col("unit_id") != " ").cast("long")).alias("covered"),
    )
    drop_counts = (
        dropped_rows.join(files, ["level", "gisjoin"])
        .groupBy("_ls", "level").agg(F.count(F.lit(1)).alias("dropped"))
    )
    pairs = files.select("_ls", "level").distinct()
    return (
        pairs.join(roll_counts, ["_ls", "level"], "left")
        .join(drop_counts, ["_ls", "level"], "left")
        .select(
            F.when(F.col("_ls") != _NO_STATE, F.col("_ls")).alias("list_state"), "level",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("kept", "added", "dropped", "covered")],
        )
    )
