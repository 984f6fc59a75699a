"""The keyed interaction table: cleaning raw writes, last-write-wins upserts and
versioned storage that readers always see whole.

Raw writes arrive with padded, inconsistently spelled values and may repeat.
``clean_columns`` trims every text column and reads '' and 'null' as NULL;
``latest_per_id`` keeps, for each id, the write with the highest
``ingest_seq``.  It is the first row of a window, which Spark looks for in each
task before the shuffle, so an id written a million times costs one row per
task, not a million rows in one task.  Columns that a job doesn't use are left
out of the scan and the shuffle.

``KeyedTable`` stores each state of the table as a new version folder under
one root: the whole table, or only the rows that were written since.  A version counts once its row is in the table's commit log,
readers take the newest committed version, and older versions stay until a
new one is complete.  The version name also records the correction batch
that produced it, which makes batch-by-batch merges restartable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from aulanet.functions.text import clean_text
from aulanet.sources.tables import ATTRIBUTE_KEYS, INTERACTION_COLUMNS, KEYED_SCHEMA

KEY = "idinteraccion"


def clean_columns(raw: DataFrame, extra: tuple = ("ingest_seq",)) -> DataFrame:
    """The eleven text columns, the id too, cleaned (trim spaces; '' and 'null' are NULL), plus ``extra``."""
    return raw.select(*[clean_text(c).alias(c) for c in INTERACTION_COLUMNS], *[F.col(c) for c in extra if c in raw.columns])


def latest_per_id(rows: DataFrame, order: str = "ingest_seq") -> DataFrame:
    """One row per id: the one with the highest ``order`` value (ties are identical replays)."""
    others = [c for c in rows.columns if c not in (KEY, order)]
    newest_first = Window.partitionBy(KEY).orderBy(F.col(order).desc())
    return rows.withColumn("place", F.row_number().over(newest_first)).filter("place = 1").select(KEY, *others, order)


def load_log(log: DataFrame) -> DataFrame:
    """The keyed table of a raw write log: cleaned columns, last write per id wins."""
    keyed = latest_per_id(clean_columns(log))
    return keyed.select(*INTERACTION_COLUMNS, "ingest_seq")


def merge_updates(keyed: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert cleaned correction rows into a keyed table; the highest ingest_seq wins.

    New ids are inserted and no id is removed.  Applying the same updates again,
    or the batches one by one in any grouping, gives the same table.
    """
    fresh = clean_columns(updates).select(*INTERACTION_COLUMNS, "ingest_seq")
    merged = latest_per_id(keyed.select(*INTERACTION_COLUMNS, "ingest_seq").unionByName(fresh))
    return merged.select(*INTERACTION_COLUMNS, "ingest_seq")


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Every column cast to text, values exactly as stored; NULL stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def pack_attributes(keyed: DataFrame, keys: dict = ATTRIBUTE_KEYS) -> DataFrame:
    """Flat keyed rows to (idinteraccion, atributos): one map entry per non-NULL column."""
    pairs = []
    for column, key in keys.items():
        pairs += [F.lit(key), F.col(column)]
    packed = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return keyed.select(KEY, packed.alias("atributos"))


def duplicate_report(log: DataFrame) -> DataFrame:
    """Ids, as they are spelled, written more than once in a raw log: writes, versions, course change, first and last seq."""
    # Each course is a number here, as groups of fixed width need a third of the memory of distinct texts.
    course = clean_text("idcurso")
    rows = log.select(KEY, "ingest_seq", F.xxhash64(course.isNull(), course).alias("course"))
    writes = rows.groupBy(KEY, "ingest_seq").agg(F.count(F.lit(1)).alias("n"), F.min("course").alias("low"), F.max("course").alias("high"))
    return (
        writes.groupBy(KEY)
        .agg(
            F.sum("n").alias("writes"),
            F.count("ingest_seq").alias("versions"),
            (F.min("low") != F.max("high")).alias("changed_course"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
        .filter(F.col("writes") > 1)
    )


def moved_interactions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids in both tables whose course, sender or recipient differs (NULL equals only NULL)."""
    b = before.select(KEY, F.col("idcurso").alias("old_course"), F.col("idorigen").alias("old_sender"),
                      F.col("iddestino").alias("old_recipient"))
    a = after.select(KEY, F.col("idcurso").alias("new_course"), F.col("idorigen").alias("new_sender"),
                     F.col("iddestino").alias("new_recipient"))
    changed = (
        ~F.col("old_course").eqNullSafe(F.col("new_course"))
        | ~F.col("old_sender").eqNullSafe(F.col("new_sender"))
        | ~F.col("old_recipient").eqNullSafe(F.col("new_recipient"))
    )
    return b.join(a, KEY).filter(changed).select(
        KEY, "old_course", "new_course", "old_sender", "new_sender", "old_recipient", "new_recipient"
    )


class KeyedTable:
    """A keyed table stored as committed version folders under ``root``.

    ``write`` never touches the current version: it writes the next version
    folder and then appends one row (sequence, batch, path, added) to the commit log
    ``root/commits``.  ``append`` writes only the new rows, so its cost doesn't grow with the
    table; readers merge them into the last whole version with ``latest``.  Spark makes appended files visible only at job commit,
    so readers, who take the newest logged version, never see a version that
    is half written.  A folder left by a write that was stopped is never logged and
    never read, and the next attempt takes a new name.  Each version records the batch number that produced it
    (-1 for a full load).
    """

    def __init__(self, spark: SparkSession, root: str, schema=KEYED_SCHEMA, latest: Callable[[DataFrame], DataFrame] = latest_per_id):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.latest = latest

    def versions(self) -> list:
        """Committed versions as (sequence, batch, path), oldest first; one small row each."""
        return [version[:3] for version in self._commits()]

    def _commits(self) -> list:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(os.path.join(self.root, "commits"))
            rows = log.collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((r.seq, r.batch, r.path, bool(r.added)) for r in rows)

    def create_if_absent(self) -> None:
        """Create an empty first version unless the table already has one."""
        if not self.versions():
            self.write(self.spark.createDataFrame([], self.schema), batch=-1)

    def read(self) -> DataFrame:
        paths = []
        for _, _, path, added in self._commits():
            paths = [*paths, path] if added else [path]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return rows if len(paths) == 1 else self.latest(rows).select(*self.schema.names)

    def applied_batches(self) -> set:
        return {b for _, b, _ in self.versions() if b >= 0}

    def write(self, rows: DataFrame, batch: int = -1) -> None:
        """Write ``rows`` as the next version, then log it as committed."""
        self._commit(rows, batch, added=False)

    def append(self, rows: DataFrame, batch: int = -1) -> None:
        """Upsert ``rows``: write the latest of each id as the next version, which adds to those before."""
        if not self.versions():
            self.create_if_absent()
        self._commit(self.latest(rows), batch, added=True)

    def _commit(self, rows: DataFrame, batch: int, added: bool) -> None:
        found = self.versions()
        seq = found[-1][0] + 1 if found else 1
        path = os.path.join(self.root, f"v{seq:08d}-b{batch}-{uuid.uuid4().hex[:12]}")
        rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        entry = self.spark.createDataFrame([(seq, batch, path, added)], _COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "commits"))


_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("added", T.BooleanType()),
    ]
)
