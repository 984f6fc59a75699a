"""Session helpers: where iterative jobs cut lineage and where jobs write tables.

Iterative operators (breadth-first search, PageRank, label propagation) cut
their lineage every round by writing the round's result to a fresh folder and
reading it back (``materialize``), one Spark job per round.  Write jobs put
their tables under the same shared folder: the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aulanet-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "iterative graph jobs checkpoint there every round"
    )


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a write job."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def round_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh folder for the rounds of one loop, deleted with all it holds when the block ends.

    What outlives the loop has to be written elsewhere before that.
    """
    folder = run_dir(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def pin(df: DataFrame) -> DataFrame:
    """Cache a loop-invariant frame (memory, spilling to disk) so that every round
    reuses it with its partitioning instead of recomputing and reshuffling it.
    Lost blocks are recomputed from the short lineage of the source."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def materialize(df: DataFrame, label: str, within: str | None = None, **metrics) -> tuple:
    """Write ``df`` once to a fresh folder under the shared folder, or ``within`` another, and read it back.

    This is how loops cut lineage: one job per round, and a lost executor only
    repeats that round.  Keyword ``metrics`` are aggregate Columns computed in
    the same job (``Observation``); the call returns (frame, metric dict).
    The folder is read with the frame's own schema, so an empty result is fine.
    """
    spark = df.sparkSession
    path = os.path.join(within, f"{label}-{uuid.uuid4().hex[:12]}") if within else run_dir(spark, label)
    obs = None
    if metrics:
        obs = Observation(label)
        df = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), (obs.get if obs else {})


def materialize_split(df: DataFrame, label: str, flag: str, **metrics) -> tuple:
    """Like ``materialize``, but returns the rows with ``flag`` true and false as two frames.

    One job writes both halves, partitioned by the boolean column ``flag``.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    obs = None
    if metrics:
        obs = Observation(label)
        df = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    df.write.mode("errorifexists").partitionBy(flag).parquet(path)
    both = spark.read.schema(df.schema).parquet(path)
    rest = [c for c in df.columns if c != flag]
    yes = both.filter(F.col(flag)).select(*rest)
    no = both.filter(~F.col(flag)).select(*rest)
    return yes, no, (obs.get if obs else {})
