"""Spark session settings and the shared work folder.

The jobs rely on adaptive query execution: it picks broadcast joins from
measured sizes (the coverage lists grow with the data, so no fixed broadcast
hint is safe), coalesces small shuffle partitions, and splits skewed join
partitions (one state holds a large share of all blocks).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library expects.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.arealkit.outputDir"


def build_session(master: str | None = None, app_name: str = "arealkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    (tests, a laptop run) gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arealkit-ckpt-"))
    return sc.getCheckpointDir()


def run_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder for a run's output files.

    An explicit ``out_dir`` wins, then ``spark.arealkit.outputDir``; otherwise
    a fresh folder next to the checkpoints (shared storage on a cluster).
    """
    if out_dir:
        return out_dir
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"run-{uuid.uuid4().hex[:12]}")


# What stage() wrote and keep() cached in this process and nothing has dropped yet;
# cached frames have no path.
_staged: dict[DataFrame, str | None] = {}


def keep(df: DataFrame) -> DataFrame:
    """Cache ``df`` until ``drop_staged`` or the end of a ``temporary_tables`` block."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    _staged[df] = None
    return df


@contextmanager
def temporary_tables() -> Iterator[set[DataFrame]]:
    """Drop at the end all that was staged or kept inside the block, but for frames added to the set it gives.

    For runs that write their results; a lazy result returned from the block
    would lose the tables it reads.
    """
    spared = set(_staged)
    try:
        yield spared
    finally:
        if made := [f for f in _staged if f not in spared]:
            drop_staged(*made)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Used for intermediate results that several later steps read (assigned
    atoms, seeds): they are computed once, the later plans start from a
    plain file scan with real size statistics, and a lost executor does not
    send the job back to the raw tables.  The folder is the shared one the
    cluster names in ``spark.checkpoint.dir``.  ``drop_staged`` removes the
    tables once the results built on them have been written.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), "stage", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _staged[staged] = path
    return staged


def drop_staged(*frames: DataFrame) -> int:
    """Remove the given staged tables and kept frames, or all of this process; returns how many."""
    gone = [f for f in (frames or list(_staged)) if f in _staged]
    for frame in gone:
        spark, path = frame.sparkSession, _staged.pop(frame)
        if spark.sparkContext._jsc is None:  # the session has ended, its folder is out of reach
            continue
        if path is None:
            frame.unpersist()
            continue
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
    return len(gone)
